"""Tests that winnowing-based decontamination exactly matches a brute-force window comparison."""

import re

import pytest
from pyspark.sql.functions import lit, size

from farelane.llm.decontamination import drop_contaminated, find_contamination
from farelane.llm.runtime import store
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    create_docs_df,
    edge_case_rows,
    generate_overlapping_docs,
    generate_text,
)

EDGE_CASE_ITEMS = [
    (1, None),
    (2, "?!"),
    (3, "ONE"),
    (4, "in it, İ"),
    (10, "ha " * 20),
    (10, "ha " * 20),
    (10, " ".join(generate_text(1, 120).split()[5:14])),
    (11, ", ".join(generate_text(1, 120).split()[-13:])),
    (None, " ".join(generate_text(2, 90).split()[:30])),
]


@pytest.mark.parametrize(
    ("rows", "items", "window", "gram", "broadcast_rows"),
    [
        (
            edge_case_rows() + generate_overlapping_docs(9, 60, 30),
            EDGE_CASE_ITEMS + generate_overlapping_docs(9, 6, 30),
            13,
            7,
            10**6,
        ),
        (
            generate_overlapping_docs(10, 60, 8),
            generate_overlapping_docs(11, 8, 8),
            4,
            2,
            0,
        ),
    ],
)
def test_contamination_matches_brute_force(
    spark, monkeypatch, rows, items, window, gram, broadcast_rows
):
    monkeypatch.setattr("farelane.operators.joins.BROADCAST_LIMIT_ROWS", broadcast_rows)
    result_df = find_contamination(
        create_docs_df(spark, rows),
        create_docs_df(spark, items, "item_id"),
        window,
        gram,
    )
    assert_same_rows(
        result_df.drop("text"), brute_force.contamination(rows, items, window)
    )


def test_contamination_requires_five_percent_overlap_and_full_window_match(spark):
    item = generate_text(12, 13)
    rows = [
        (1, f"{generate_text(13, 247)} {item}"),
        (2, f"{generate_text(13, 248)} {item}"),
        (3, item.partition(" ")[2]),
    ]
    docs_df = create_docs_df(spark, rows).withColumn("contaminated", lit("mine"))
    clean_df = drop_contaminated(docs_df, create_docs_df(spark, [(1, item)], "item_id"))
    assert_same_rows(clean_df, [(*row, "mine") for row in rows[1:]])


def test_empty_benchmark_drops_no_documents(spark):
    rows = [(1, "some words"), (2, None)]
    assert_same_rows(
        drop_contaminated(
            create_docs_df(spark, rows), create_docs_df(spark, [], "item_id")
        ),
        rows,
    )


def test_saturated_bloom_filter_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr("farelane.llm.decontamination._FILTER_CELLS", 1)
    rows = generate_overlapping_docs(14, 40, 60)
    items = generate_overlapping_docs(14, 12, 60)
    result_df = find_contamination(
        create_docs_df(spark, rows), create_docs_df(spark, items, "item_id")
    )
    assert_same_rows(result_df.drop("text"), brute_force.contamination(rows, items, 13))


def test_handles_document_containing_entire_large_benchmark(spark):
    items = [(n, " ".join(f"q{n}w{i}" for i in range(15))) for n in range(20_000)]
    docs_df = create_docs_df(spark, [(1, " next ".join(text for _, text in items))])
    result_df = find_contamination(docs_df, create_docs_df(spark, items, "item_id"))
    counts_df = result_df.select(
        "n_words", "n_hit", size("hit_words"), size("item_ids")
    )
    assert_same_rows(
        counts_df, [(16 * len(items) - 1, 15 * len(items), len(items), len(items))]
    )


def test_text_is_not_shuffled_when_matches_exceed_broadcast_limit(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr("farelane.operators.joins.BROADCAST_LIMIT_ROWS", 0)
    rows = [
        (1, generate_text(15, 20)),
        (None, generate_text(15, 20)),
        (None, None),
        (1, generate_text(16, 20)),
    ]
    docs_df = store(create_docs_df(spark, rows))
    benchmark_df = create_docs_df(spark, rows[:1], "item_id")
    find_contamination(docs_df, benchmark_df).drop("text").explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    assert exchange_inputs and not any(
        "text#" in columns for columns in exchange_inputs
    )
    assert_same_rows(drop_contaminated(docs_df, benchmark_df), rows[2:])
