"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

`sf_dir` contains `documents.parquet`, `labels.parquet` and `benchmark.parquet`. Each stage consumes
the previous stage's output. The first stage drops null texts; see `farelane.llm` for how null ids,
duplicate rows, empty tables and extra columns are handled.

When run as a script with `python` or `spark-submit`, it checkpoints each stage's output to a work
directory, so rerunning the same command resumes an interrupted run.
"""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from farelane.llm.decontamination import drop_contaminated
from farelane.llm.jaccard import drop_near_duplicates
from farelane.llm.quality_rules import drop_rejected
from farelane.llm.queries import encode_with_digests, read_table
from farelane.llm.runtime import materialize_result
from farelane.llm.stages import PipelineRun
from farelane.llm.substring_dedup import apply_passage_dedup
from farelane.session import build_session, tune_shuffle_partitions
from farelane.sources.files import FileSystemClient

TABLES = ("documents", "labels", "benchmark")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or calibrated per-language thresholds."""
    return drop_rejected(docs, read_table(spark, sf_dir, "labels"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (Jaccard >= 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word passages found in an earlier document, and drop documents left empty."""
    return apply_passage_dedup(docs, window=50, length_column="n_chars")


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps with the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as `token_ids`, with digests of the ids and their decoded bytes."""
    return encode_with_digests(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, retaining only each stage's output in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run stages missing from the work directory, and print each output's summary and path."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument(
        "--work", required=True, help="shared folder for the results of the stages"
    )
    parser.add_argument("--master", help="Spark master, unless started by spark-submit")
    options = parser.parse_args(arguments)
    spark = spark or build_session(options.master)
    tune_shuffle_partitions(
        spark, FileSystemClient(spark).size(f"{options.data}/documents.parquet")
    )
    PipelineRun(spark, STAGES, options.data, TABLES, options.work).complete().show(
        truncate=False
    )


if __name__ == "__main__":
    main()
