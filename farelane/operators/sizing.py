"""Partition sizing and skew handling to keep task sizes bounded as inputs grow."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, call_function, col, count, lit, xxhash64

from farelane.session import shuffle_partitions

# Target Parquet bytes per partition; expands to about 100 MB of rows.
SHARE_BYTES = 8 * 1024 * 1024

# This many rows also use about 100 MB in a task that sorts them several times.
MAX_ROWS_PER_PARTITION = 250_000

_MAX_PARTITIONS = 100_000
_HOT_KEY_FRACTION = 0.001

# Keeps the sketch error below half of `_HOT_KEY_FRACTION`, so no hot key is missed.
_NUM_COUNTERS = 6000

# Spark reports an unrealistically large size for sources without statistics.
_UNKNOWN_BYTES = 2**55


def estimated_bytes(rows: DataFrame) -> int:
    """Return the size of `rows` from Spark's plan statistics, based on source file sizes."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_large(rows: DataFrame) -> bool:
    """Return whether `rows` may exceed the target partition size."""
    return estimated_bytes(rows) > SHARE_BYTES


def estimate_partitions(rows: DataFrame) -> int:
    """Estimate the partition count needed to meet the target partition size and use every core."""
    spark = rows.sparkSession
    size_bytes = estimated_bytes(rows)
    if size_bytes >= _UNKNOWN_BYTES:
        return shuffle_partitions(spark)
    return max(
        min(size_bytes // SHARE_BYTES + 1, _MAX_PARTITIONS),
        spark.sparkContext.defaultParallelism,
    )


def estimate_partitions_by_count(rows: DataFrame) -> int:
    """Return `estimate_partitions`, increased if needed to respect `MAX_ROWS_PER_PARTITION`.

    Triggers a count. Byte size is a poor proxy for row count in highly compressed files, and some
    sources report no size.
    """
    return max(
        estimate_partitions(rows),
        min(rows.count() // MAX_ROWS_PER_PARTITION + 1, _MAX_PARTITIONS),
    )


def split_hot_keys(rows: DataFrame, key: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split `rows` by the frequency of `key` into (hot-key rows, remaining rows).

    No remaining key accounts for more than 0.1% of `rows`. Hot keys are detected eagerly in one
    scan that shuffles no input rows, so `rows` should be cheap to rescan. Usually there are no hot
    keys, in which case the first DataFrame is empty and requires no scan.
    """
    key_hash = xxhash64(*key)
    sketch = call_function(
        "approx_top_k", key_hash, lit(_NUM_COUNTERS), lit(_NUM_COUNTERS)
    )
    row_count, top_hashes = rows.agg(count("*"), sketch).first()
    hot_hashes = [
        value
        for value, max_count in top_hashes
        if max_count > row_count * _HOT_KEY_FRACTION
    ]
    if not hot_hashes:
        return rows.limit(0), rows
    arrow_table = pa.table({"_frequent": pa.array(hot_hashes, pa.int64())})
    hot_hashes_df = broadcast(rows.sparkSession.createDataFrame(arrow_table))
    is_hot_key = key_hash == col("_frequent")
    return rows.join(hot_hashes_df, is_hot_key, "semi"), rows.join(
        hot_hashes_df, is_hot_key, "anti"
    )
