"""Tests for PPM against a reference trie, and for the language and quality classifiers on unseen text."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from farelane.llm import quality_classifier
from farelane.llm.language import identify_language, train_dictionaries
from farelane.llm.ppm import compute_log_probabilities, score_documents
from farelane.operators.frames import create_small_df
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    create_docs_df,
    edge_case_rows,
    generate_overlapping_docs,
    generate_text,
)


@pytest.mark.parametrize("order", [2, 5])
def test_scores_match_brute_force(spark, monkeypatch, order):
    monkeypatch.setattr("farelane.llm.ppm.bucket_count", lambda *sizes: 5)
    rows = edge_case_rows() + generate_overlapping_docs(14, 40, 20)
    scored_df = score_documents(
        create_docs_df(spark, rows), col("doc_id") % 2 != 0, order, block_bytes=3000
    )
    ids, texts = zip(*rows)
    train_texts = [text for doc_id, text in rows if doc_id is not None and doc_id % 2]

    unigram_df = scored_df.select(
        "doc_id", "n_tokens", "n_known", "train_tokens", "base_score"
    )
    expected = brute_force.unigram_scores(train_texts, texts)
    assert_same_rows(
        unigram_df, [(row[0], *scores) for row, scores in zip(rows, expected)]
    )
    expected = sorted(
        zip(brute_force.ppm_scores(train_texts, texts, order), map(str, ids))
    )
    scores = sorted((row.score, str(row.doc_id)) for row in scored_df.collect())
    assert scores == [
        (pytest.approx(score, rel=1e-6), doc_id) for score, doc_id in expected
    ]


@pytest.mark.parametrize("context", [b"abr", b"zra", b"zza", b"zzz"])
def test_next_byte_probabilities_sum_to_one(context):
    train_ngrams = [
        int.from_bytes(ngram)
        for ngram in brute_force.windows(b"abracadabra abrupt cobra", 4)
    ]
    ngrams = np.array(
        [*train_ngrams, *(int.from_bytes(context) << 8 | byte for byte in range(256))]
    )
    counts = np.array([1] * len(train_ngrams) + [0] * 256)
    log_probs = compute_log_probabilities(ngrams, counts, 3, ngrams & 0xFFFF, counts)
    assert np.sum(10 ** log_probs[-256:]) == pytest.approx(1)


def test_byte_distribution_is_uniform_without_training_data(spark):
    row = score_documents(
        create_docs_df(spark, [(1, " Two\n words ")]), lit(False)
    ).first()
    assert (row.n_bytes, row.n_tokens, row.n_known, row.base_score) == (10, 3, 0, 0)
    assert (row.score, row.bits_per_byte) == pytest.approx((-10 * math.log10(256), 8))


def test_identifies_languages_and_rejects_low_confidence_predictions(spark):
    def to_second_language(text):
        return text.translate(str.maketrans("klmnrstvxz山ß", "pqbdfghjwycç"))

    labelled_rows = [(n, generate_text(n, 200), "aa") for n in range(20)]
    labelled_rows += [
        (n, to_second_language(generate_text(n, 200)), "bb") for n in range(20)
    ]
    labelled_rows += [
        (1, generate_text(1, 9), None),
        (2, None, "cc"),
        (3, "12 34", "dd"),
    ]
    dictionaries = train_dictionaries(
        create_small_df(spark, labelled_rows, "doc_id long, text string, lang string"),
        15,
        8000,
    )
    assert list(dictionaries) == ["aa", "bb"]
    assert all(7900 < len(content) <= 8000 for content in dictionaries.values())

    texts = [
        generate_text(50, 30).upper(),
        to_second_language(generate_text(51, 30_000)),
        "это другой язык",
        "12 + 3",
        "",
        None,
    ]
    result_df = identify_language(
        create_docs_df(spark, list(enumerate(texts))), dictionaries
    )
    result_df = result_df.select(
        "doc_id", "language", "best_language", "rejected", F.round("score", 2)
    )
    identified_rows = [(0, "aa", "aa", False, 1.0), (1, "bb", "bb", False, 1.0)]
    no_letter_rows = [(n, "und", "und", False, 0.0) for n in (3, 4, 5)]
    assert_same_rows(
        result_df, [*identified_rows, (2, "und", "aa", True, 0.5), *no_letter_rows]
    )


def test_language_is_undetermined_without_labels(spark):
    docs_df = create_docs_df(spark, [(1, "words")]).withColumn(
        "lang", lit(None).cast("string")
    )
    result_df = identify_language(docs_df, train_dictionaries(docs_df))
    assert_same_rows(
        result_df.select("language", "best_language", "score"), [("und", "und", 0.0)]
    )


def test_classifier_detects_low_quality_text_without_negative_labels(spark):
    def generate_mixed_quality_rows(first_seed, count):
        # Every fourth text is deliberately corrupted.
        texts = (
            generate_text(n, 30 + n % 50) for n in range(first_seed, first_seed + count)
        )
        return [
            (n, t if n % 4 else t.replace(" ", " ## ")) for n, t in enumerate(texts)
        ]

    trusted_df = create_docs_df(
        spark, [row for row in generate_mixed_quality_rows(0, 800) if row[0] % 4]
    )
    model = quality_classifier.fit(
        trusted_df,
        create_docs_df(spark, generate_mixed_quality_rows(1000, 1200)),
        sample_rows=1000,
    )
    assert model.prior == pytest.approx(0.75, abs=0.06)
    scored_rows = quality_classifier.score_quality(
        create_docs_df(spark, generate_mixed_quality_rows(5000, 400)), model
    ).collect()
    assert sum((row.score >= 0.5) == bool(row.doc_id % 4) for row in scored_rows) >= 392


def test_quality_score_is_one_half_without_trusted_documents(spark):
    docs_df = create_docs_df(spark, [(1, "words"), (2, None)])
    scored_df = quality_classifier.score_quality(
        docs_df, quality_classifier.fit(create_docs_df(spark, []), docs_df)
    )
    assert_same_rows(scored_df.select("score"), [(0.5,), (0.5,)])
