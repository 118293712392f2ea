"""Deterministic, partition-independent sampling to a target size, for fitting small models."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, shiftrightunsigned, xxhash64

from farelane.llm import columns


def sampling_key() -> Column:
    """Hash a document's id and text to a deterministic value in [0, 1)."""
    return shiftrightunsigned(xxhash64("doc_id", "text"), 11) / 2**53


def sampling_threshold(sample_size: int, population_size: int) -> float:
    """Return the `sampling_key` threshold expected to select slightly over `sample_size` rows."""
    return (sample_size + 5 * math.sqrt(sample_size)) / max(population_size, 1)


def presample_documents(docs: DataFrame, sample_size: int) -> DataFrame:
    """Sample slightly more than `sample_size` documents, or all of them if there are fewer.

    Returns `draw` (the sampling key) and `text`. Prefiltering keeps a later top-k on `draw` from
    sending `sample_size` rows from every task.
    """
    keyed_df = docs.select(sampling_key().alias("draw"), columns.text().alias("text"))
    return keyed_df.filter(col("draw") < sampling_threshold(sample_size, docs.count()))
