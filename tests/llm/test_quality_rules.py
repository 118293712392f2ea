"""Tests for quality rule metrics and the false rejection bound on calibrated thresholds."""

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from farelane.llm.quality_rules import (
    max_allowed_failures,
    calibrate_thresholds,
    drop_rejected,
    judge,
    measure,
)
from farelane.operators.frames import create_small_df
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    create_docs_df,
    edge_case_rows,
    generate_overlapping_docs,
    generate_text,
)

LABELS_SCHEMA = "doc_id long, quality int"


def make_symbol_metrics_df(spark, rows):
    """Build quality metrics for 1000-word documents from (doc_id, lang, n_symbols) rows."""
    zero_metrics = dict.fromkeys(["n_dup_lines", "n_stutter_words", "n_capitals"], 0)
    default_metrics = {
        "n_words": 1000,
        "word_chars": 5000,
        "n_lines": 9,
        "base_failed": False,
    } | zero_metrics
    docs_df = create_small_df(spark, rows, "doc_id long, lang string, n_symbols long")
    return docs_df.withColumns(
        {name: lit(value) for name, value in default_metrics.items()}
    )


def test_metrics_match_brute_force(spark):
    boundary_text = f"a b c d e {generate_text(1, 40)} a b c d e"
    duplicate_lines_text = "x <y>\n \nx <y>\r\n \nx <y>\n#$%&|*\nx <y>"
    rows = (
        edge_case_rows()
        + generate_overlapping_docs(13, 80, 15)
        + [(20, boundary_text), (21, duplicate_lines_text)]
    )
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    metrics_df = measure(create_docs_df(spark, rows)).select("doc_id", *metric_columns)
    assert_same_rows(
        metrics_df, [(n, *brute_force.quality_counts(text)) for n, text in rows]
    )


def test_counts_consecutive_repeated_words_and_uppercase_letters(spark):
    metrics_df = measure(create_docs_df(spark, [(1, "Él Él Él dice\n\nSÍ sí")]))
    assert_same_rows(
        metrics_df.select("n_stutter_words", "n_capitals", "n_lines"), [(2, 5, 2)]
    )


def test_max_allowed_failures_matches_exact_binomial_tail(spark):
    def compute_exact_max_failures(n):
        tail, risk = 0, Fraction(1, 50)
        for k in range(n + 1):
            tail += math.comb(n, k) * risk**k * (1 - risk) ** (n - k)
            if tail > Fraction(1, 100):
                return k - 1

    sample_sizes = [1, 227, 228, 1000, 4000]
    trials_df = create_small_df(spark, [(n,) for n in [*sample_sizes, 10**7]], "n long")
    actual = dict(
        trials_df.select("n", max_allowed_failures(col("n"), 0.02, 0.01)).collect()
    )
    assert actual.pop(10**7) == pytest.approx(
        200_000 - 2.326 * math.sqrt(196_000), abs=3
    )
    assert actual == {n: compute_exact_max_failures(n) for n in sample_sizes}


def test_false_rejection_rate_is_bounded_per_stratum_despite_class_imbalance(spark):
    rng = random.Random(1)
    symbol_limits = {"plain": 400, "code": 1000, "rare": 400, None: 400}
    stratum_sizes = {"plain": 1500, "code": 1500, "rare": 20, None: 20}
    good_rows = [
        (lang, rng.randrange(symbol_limits[lang]), 1)
        for lang in stratum_sizes
        for _ in range(stratum_sizes[lang])
    ]
    bad_rows = [
        (lang, rng.randrange(3 * symbol_limits[lang]), 0)
        for lang, _, _ in good_rows * 4
    ]
    metrics_df = make_symbol_metrics_df(
        spark, [(n, *row[:2]) for n, row in enumerate(good_rows + bad_rows)]
    )
    labels = [(n, row[2]) for n, row in enumerate(good_rows + bad_rows)] + [
        (0, 0),
        (1, None),
        (None, 0),
    ]
    thresholds_df = calibrate_thresholds(
        metrics_df, create_small_df(spark, labels, LABELS_SCHEMA), rejection_cost=0.1
    )

    threshold_by_stratum = {
        row.stratum: row.cutoff
        for row in thresholds_df.filter("cutoff IS NOT NULL").collect()
    }
    assert set(threshold_by_stratum) == {"plain", "code", None}
    for lang in ("plain", "code"):
        assert 0 < 1 - 1000 * threshold_by_stratum[lang] / symbol_limits[lang] <= 0.02

    passing_rows = [(1, "code", 600), (2, "rare", 600)]
    failing_rows = [(3, "plain", 600), (4, "new", 2000), (5, None, 2000)]
    result_df = judge(
        make_symbol_metrics_df(spark, passing_rows + failing_rows), thresholds_df
    )
    assert_same_rows(
        result_df.select("doc_id", "failed_rules", "kept"),
        [(row[0], [], True) for row in passing_rows]
        + [(row[0], ["symbols"], False) for row in failing_rows],
    )


def test_only_base_rules_apply_without_labels(spark):
    rows = [
        (1, "too short"),
        (2, None),
        (3, generate_text(1, 20).replace(" ", " ### ")),
    ]
    docs_df = create_docs_df(spark, rows).withColumns(
        {"lang": lit("en"), "kept": lit("mine")}
    )
    filtered_df = drop_rejected(docs_df, create_small_df(spark, [], LABELS_SCHEMA))
    assert_same_rows(filtered_df, [(*rows[2], "en", "mine")])
