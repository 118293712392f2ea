"""Tests for the built-in text queries and the pipeline on realistic, edge-case and empty tables."""

import struct
import zlib
from collections import Counter
from fractions import Fraction
from itertools import accumulate
from pathlib import Path

import pytest

import corpus_pipeline
from farelane.llm import queries
from farelane.llm.runtime import store
from farelane.sources.scratch import get_shared_folder
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    replace_random_words,
    edge_case_rows,
    generate_text,
    sha256,
    read_stored_rows,
    write_tables,
)

QUERIES = [
    queries.benchmark_contamination,
    queries.bpe_round_trip,
    queries.jaccard_classes,
    queries.quality_verdicts,
    queries.repeated_bytes,
    queries.document_languages,
    queries.repeated_passages,
    queries.ppm_scores,
    queries.quality_scores,
    queries.token_files,
]


def is_in_fold(doc_id, fold, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds == fold


@pytest.fixture(scope="module")
def documents(small_dir):
    return sorted(read_stored_rows(small_dir, "documents", "doc_id", "text"))


@pytest.mark.parametrize(
    "rows", [edge_case_rows(), [(None, None)], []], ids=["odd", "null", "empty"]
)
@pytest.mark.parametrize("query", QUERIES)
def test_query_returns_one_result_per_input_row(spark, tmp_path, query, rows):
    result = query(
        spark, write_tables(tmp_path, rows, [text for _, text in rows[:5]])
    ).toArrow()
    assert Counter(result["doc_id"].to_pylist()) == Counter(
        doc_id for doc_id, _ in rows
    )
    non_null_columns = set(result.column_names) - {"doc_id", "component_id"}
    assert not any(result[name].null_count for name in non_null_columns)


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_contamination,
        queries.jaccard_classes,
        queries.repeated_passages,
    ],
)
def test_query_matches_reference_sql(spark, small_dir, query):
    assert_matches_sql(spark, query, small_dir)


def test_token_digests_match_reference_tokenizer(spark, small_dir, documents):
    token_ids = brute_force.reference_token_ids(
        queries.TOKENIZER_FILE, [text for _, text in documents]
    )
    expected = [
        (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(text))
        for (doc_id, text), ids in zip(documents, token_ids)
    ]
    assert_same_rows(queries.bpe_round_trip(spark, small_dir), expected)

    token_ids = [[*ids, 0] for ids in token_ids]
    expected = [
        (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for (doc_id, _), start, ids in zip(
            documents, accumulate(map(len, token_ids), initial=0), token_ids
        )
    ]
    assert_same_rows(queries.token_files(spark, small_dir), expected)


def test_jaccard_clusters_match_brute_force_on_sample(spark, small_dir, documents):
    expected = brute_force.jaccard_classes(documents, 3, Fraction(9, 10))
    assert_same_rows(queries.jaccard_classes(spark, small_dir), expected)


def test_repeated_bytes_match_brute_force_on_sample(spark, small_dir, documents):
    encoded = [(doc_id, text.encode()) for doc_id, text in documents]
    expected = []
    for (doc_id, data), mask in zip(
        encoded, brute_force.duplicate_window_masks(encoded, 50)
    ):
        deduped_bytes = bytes(
            byte for byte, is_duplicate in zip(data, mask) if not is_duplicate
        )
        expected.append(
            (
                doc_id,
                len(data),
                sum(mask),
                len(brute_force.mask_to_spans(mask)),
                sha256(deduped_bytes),
            )
        )
    assert_same_rows(queries.repeated_bytes(spark, small_dir), expected)


def test_held_out_documents_are_excluded_from_training(spark, small_dir, documents):
    train_texts = [text for doc_id, text in documents if not is_in_fold(doc_id, 2, 7)]
    scores = brute_force.unigram_scores(train_texts, [text for _, text in documents])
    expected = [
        (n, is_in_fold(n, 2, 7), *doc_scores)
        for (n, _), doc_scores in zip(documents, scores)
    ]
    assert_same_rows(
        queries.ppm_scores(spark, small_dir).drop("score", "bits_per_byte"), expected
    )


def test_identifies_language_of_held_out_documents(spark, medium_dir):
    lang_by_doc_id = dict(read_stored_rows(medium_dir, "documents", "doc_id", "lang"))
    predictions = (
        queries.document_languages(spark, medium_dir).filter("held_out").collect()
    )
    assert {row.doc_id for row in predictions} == {
        n for n in lang_by_doc_id if is_in_fold(n, 2, 4)
    }
    assert sum(
        row.lang_pred == lang_by_doc_id[row.doc_id] for row in predictions
    ) >= 0.98 * len(predictions)


def test_rules_and_classifier_separate_high_and_low_quality_documents(
    spark, medium_dir
):
    rules_df = queries.quality_verdicts(spark, medium_dir).filter("NOT base_failed")
    classifier_df = queries.quality_scores(spark, medium_dir).filter("held_out")
    labels_df = queries.read_table(spark, medium_dir, "labels")
    for predictions_df in (
        rules_df,
        classifier_df.withColumnRenamed("predicted", "kept"),
    ):
        labelled_df = predictions_df.join(labels_df, "doc_id").selectExpr(
            "quality", "int(kept) AS kept"
        )
        pass_rates = dict(labelled_df.groupBy("quality").avg("kept").collect())
        assert pass_rates[1] >= 0.98 and pass_rates[0] <= 0.1


def test_each_pipeline_stage_removes_expected_content(spark, tmp_path):
    clean_text = generate_text(40, 200)
    passage = generate_text(41, 60)
    item = generate_text(42, 20)
    rows = [
        (1, f"{clean_text}\n{passage}"),
        (1, f"{clean_text}\n{passage}"),
        (2, None),
        (3, "ha " * 50),
        (4, f"{replace_random_words(clean_text, 1, 2)}\n{passage}"),
        (5, f"{generate_text(43, 90)}\n{passage}"),
        (6, f"{item} {generate_text(44, 90)}"),
        (None, generate_text(45, 30_000)),
    ]
    data_dir = write_tables(tmp_path, rows, [item])
    docs_df = queries.read_table(spark, data_dir, "documents")
    expected_ids_by_stage = [
        [1, 1, 4, 5, 6, None],
        [1, 5, 6, None],
        [1, 5, 6, None],
        [1, 5, None],
    ]
    for (_, stage), expected_ids in zip(corpus_pipeline.STAGES, expected_ids_by_stage):
        input_dtypes = docs_df.dtypes
        docs_df = store(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_dtypes
        assert_same_rows(docs_df.select("doc_id"), zip(expected_ids))
    expected_rows = [rows[0], (5, generate_text(43, 90)), rows[-1]]
    assert_same_rows(
        docs_df.select("doc_id", "text", "n_chars"),
        [(*r, len(r[1])) for r in expected_rows],
    )
    assert_same_rows(
        docs_df.filter("doc_id IS NULL").select("row", "kept", "`a.b`"), [("mine",) * 3]
    )
    encoded_df = corpus_pipeline.tokenize(spark, docs_df, data_dir).select(
        "doc_id", "decoded_sha256"
    )
    assert_same_rows(
        encoded_df, [(doc_id, sha256(text)) for doc_id, text in expected_rows]
    )


def test_pipeline_returns_empty_output_for_empty_input(spark, tmp_path):
    encoded_df = corpus_pipeline.run(spark, write_tables(tmp_path, [], []))
    assert "token_ids" in encoded_df.columns and encoded_df.isEmpty()


def test_pipeline_leaves_only_stage_outputs_in_scratch_dir(spark, tmp_path):
    scratch_dir = Path(get_shared_folder(spark))
    rows = [(1, generate_text(46, 80))]
    existing_paths = set(scratch_dir.glob("farelane-*/*"))
    encoded_df = corpus_pipeline.run(spark, write_tables(tmp_path, rows, []))
    assert len(set(scratch_dir.glob("farelane-*/*")) - existing_paths) == len(
        corpus_pipeline.STAGES
    )
    assert_same_rows(
        encoded_df.select("doc_id", "decoded_sha256"), [(1, sha256(rows[0][1]))]
    )
