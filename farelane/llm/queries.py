"""Queries that run each text operator on a dataset, replacing large outputs with digests."""

import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, sha2, size, sort_array

from farelane.llm import bpe, columns, quality_classifier
from farelane.llm.decontamination import find_contamination
from farelane.llm.jaccard import cluster_near_duplicates
from farelane.llm.language import identify_language, train_dictionaries
from farelane.llm.ppm import score_documents
from farelane.llm.quality_rules import apply_quality_rules
from farelane.llm.runtime import materialize_and_count_rows, with_computed_columns
from farelane.llm.substring_dedup import remove_repeated_passages
from farelane.llm.suffix_dedup import remove_repeated_bytes
from farelane.llm.token_store import read_token_store, write_token_store
from farelane.operators.joins import broadcast_or_merge_hint
from farelane.sources.scratch import new_scratch_path

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the table `<name>.parquet` from `sf_dir`."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(tokenizer_dir, name)


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's word 13-gram overlap with the benchmark and the items it matches."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    contamination_df = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(concat_ws(",", item_ids), 256).alias("items_sha256"),
        "contaminated",
    )


def bpe_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """BPE-encode and decode each document, returning its token count and digests."""
    docs = read_table(spark, sf_dir, "documents")
    return encode_with_digests(docs, tokenizer_dir).drop("token_ids")


def encode_with_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's `token_ids`, with digests of the ids and the decoded bytes."""
    vocabulary = bpe.Vocabulary.from_file(tokenizer_path(RANKS_FILE, tokenizer_dir))
    decimal_ids = concat_ws(" ", col("token_ids").cast("array<string>"))
    return bpe.round_trip(docs.select("doc_id", "text"), vocabulary).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(decimal_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def jaccard_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 90% Jaccard similarity over 3-word shingles."""
    docs = read_table(spark, sf_dir, "documents")
    return cluster_near_duplicates(docs, shingle_words=3, threshold=0.9).drop(
        "is_first"
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's metrics and whether it passes the base and per-language rules."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    quality_df = apply_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    return quality_df.select("doc_id", *metric_cols, "base_failed", "kept")


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each document after removing 50-byte substrings found in earlier documents."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return remove_repeated_bytes(docs).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_bytes").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, training on three quarters of the corpus."""
    docs = read_table(spark, sf_dir, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    predictions_df = identify_language(
        docs, train_dictionaries(docs.filter("NOT held_out"))
    )
    predicted_lang = col("best_language").alias("lang_pred")
    return predictions_df.select(
        "doc_id", "held_out", predicted_lang, "score", "margin", "rejected"
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each document after removing 50-word passages found in earlier documents."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    digest = sha2(concat_ws(" ", columns.extract_words(col("kept_text"))), 256).alias(
        "kept_sha256"
    )
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", digest
    )


def ppm_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's log probability under PPM models trained on 6/7 of the corpus."""
    scored_df = score_documents(
        read_table(spark, sf_dir, "documents"), ~_in_fold(2, of=7)
    )
    held_out = (~col("trained_on")).alias("held_out")
    count_cols = "n_tokens", "n_known", "train_tokens"
    return scored_df.select(
        "doc_id", held_out, *count_cols, "base_score", "score", "bits_per_byte"
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's similarity to those labelled good, training on 80% of the corpus."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    docs = docs.withColumn("held_out", _in_fold(0, of=5))
    positive_ids = (
        read_table(spark, sf_dir, "labels").filter("quality = 1").select("doc_id")
    )
    unlabelled_df = docs.filter("NOT held_out")
    positive_df = unlabelled_df.join(
        broadcast_or_merge_hint(*materialize_and_count_rows(positive_ids)),
        "doc_id",
        "semi",
    )
    scored_df = quality_classifier.score_quality(
        docs, quality_classifier.fit(positive_df, unlabelled_df)
    )
    predicted = (col("score") >= 0.3).cast("int").alias("predicted")
    return scored_df.select("doc_id", "held_out", "score", predicted)


def token_files(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token store, read it back, and return each document's location and token checksum."""
    docs = read_table(spark, sf_dir, "documents")
    store_dir = new_scratch_path(spark, "tokens")
    write_token_store(
        docs, store_dir, tokenizer_path(TOKENIZER_FILE, tokenizer_dir), end_id=0
    )
    tokens_df = read_token_store(spark, store_dir)
    return with_computed_columns(
        tokens_df, col("token_ids"), _compute_checksums, "ids_crc32 long"
    ).drop("token_ids")


def _compute_checksums(lists: pa.ListArray) -> tuple:
    ids = lists.flatten().to_numpy().astype("<u4")
    arrays = np.split(ids, np.cumsum(lists.value_lengths().to_numpy())[:-1])
    return (np.fromiter(map(zlib.crc32, arrays), np.int64),)


def _in_fold(fold: int, of: int) -> Column:
    """Check whether `doc_id` hashes to `fold`, given `of` folds. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
