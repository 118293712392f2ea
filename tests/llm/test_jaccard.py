"""Tests for the Jaccard similarity join and connected components against brute-force references."""

import random
from fractions import Fraction

import pyarrow as pa
import pytest

from farelane.llm.components import connected_components
from farelane.llm.jaccard import (
    drop_near_duplicates,
    count_overlaps,
    cluster_near_duplicates,
)
from farelane.operators.frames import create_small_df
from farelane.operators.joins import join_salted
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    replace_random_words,
    create_docs_df,
    edge_case_rows,
    generate_overlapping_docs,
    generate_text,
)


def make_near_duplicates() -> list[tuple]:
    """Build near-duplicate groups above and below typical thresholds, plus a chain with disjoint ends."""
    texts = [
        replace_random_words(generate_text(n % 3 + 20, 80), n, n % 4)
        for n in range(150)
    ]
    chain_words = generate_text(30, 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 4)]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts, 100))


@pytest.mark.parametrize(
    ("rows", "width", "threshold", "tile_rows"),
    [
        (edge_case_rows() + make_near_duplicates(), 3, "0.9", 512),
        (make_near_duplicates(), 5, "0.8", 4),
        (generate_overlapping_docs(8, 200, 14), 2, "0.5", 3),
    ],
)
def test_clusters_match_brute_force(
    spark, monkeypatch, rows, width, threshold, tile_rows
):
    monkeypatch.setattr("farelane.llm.jaccard.bucket_count", lambda num_keys: 5)
    result_df = cluster_near_duplicates(
        create_docs_df(spark, rows), width, float(threshold), tile_rows, 20_000
    )
    expected = brute_force.jaccard_classes(rows, width, Fraction(threshold))
    assert_same_rows(result_df.drop("is_first"), expected)


def test_clusters_match_brute_force_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr("farelane.operators.joins.BROADCAST_LIMIT_ROWS", 0)
    monkeypatch.setattr("farelane.operators.joins._HOT_KEYS", 2)
    rows = [(1, None), *make_near_duplicates()[:90]]
    result_df = cluster_near_duplicates(create_docs_df(spark, rows), tile_rows=8).drop(
        "is_first"
    )
    assert_same_rows(result_df, brute_force.jaccard_classes(rows, 5, Fraction("0.8")))


@pytest.mark.parametrize(
    ("rows", "width", "threshold", "broadcast_rows"),
    [
        (edge_case_rows() + make_near_duplicates(), 5, "0.8", 10**6),
        (generate_overlapping_docs(8, 120, 14), 2, "0.5", 0),
        ([], 5, "0.8", 10**6),
    ],
)
def test_counts_each_link_once(
    spark, monkeypatch, rows, width, threshold, broadcast_rows
):
    monkeypatch.setattr("farelane.operators.joins.BROADCAST_LIMIT_ROWS", broadcast_rows)
    docs_df = create_docs_df(spark, rows)
    result_df = cluster_near_duplicates(
        docs_df, width, float(threshold), tile_rows=4, count_links=True
    )
    expected = brute_force.jaccard_links(rows, width, Fraction(threshold))
    assert_same_rows(result_df.select("doc_id", "n_links"), expected)


def test_shared_template_below_threshold_yields_no_tile_join_matches(
    spark, monkeypatch
):
    join_row_counts = []

    def spy_join_salted(*args, **kwargs):
        joined_df = join_salted(*args, **kwargs)
        join_row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr("farelane.llm.jaccard.join_salted", spy_join_salted)
    rows = [
        (n, f"{generate_text(31, 170)} page{n} {generate_text(100 + n, 30)}")
        for n in range(200)
    ]
    result_df = cluster_near_duplicates(create_docs_df(spark, rows), tile_rows=4).drop(
        "is_first"
    )
    assert_same_rows(result_df, brute_force.jaccard_classes(rows, 5, Fraction("0.8")))
    assert join_row_counts == [0]


def test_keeps_one_row_per_cluster_with_inclusive_threshold(spark):
    rows = [
        (3, "a b c d E", "four of five in common with 4"),
        (4, "A b c d", "dropped"),
        (5, "a b c", "three of four in common with 4"),
        (6, "x y", "twice"),
        (6, "x y", "twice"),
        (None, "y x", "dropped"),
        (7, "", "blank"),
        (8, None, None),
    ]
    docs_df = create_small_df(spark, rows, "doc_id long, text string, row string")
    deduped_df = drop_near_duplicates(
        docs_df.select("row", "text", "doc_id"), shingle_words=1
    )
    assert_same_rows(deduped_df, [rows[i][::-1] for i in (0, 2, 3, 6, 7)])


def test_overlap_counts_accumulate_across_column_blocks():
    rng = random.Random(1)
    sets = [set(rng.sample(range(9000), rng.randint(1, 4000))) for _ in range(9)]
    overlaps = count_overlaps(pa.array(map(list, sets)), left_from=4, right_until=4)
    assert overlaps.tolist() == [[len(a & b) for b in sets[:4]] for a in sets[4:]]


def test_connected_components_of_path_star_and_self_loop(spark):
    path = random.Random(2).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((199, leaf) for leaf in range(100, 199)),
        (500, 500),
    ]
    roots_df, count = connected_components(
        create_small_df(spark, edges * 2, "a long, b long")
    )
    expected = [(node, 0) for node in range(1, 40)] + [
        (node, 100) for node in range(101, 200)
    ]
    assert_same_rows(roots_df, expected)
    assert count == len(expected)
