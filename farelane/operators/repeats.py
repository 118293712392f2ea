"""Hash-based detection of candidate duplicates in large, mostly unique columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    collect_list,
    explode,
    get,
    lit,
    shiftright,
    sort_array,
    when,
    xxhash64,
)

from farelane.operators.joins import can_broadcast
from farelane.operators.sizing import is_large
from farelane.sources.scratch import materialize_and_count

# Target rows per hash bucket. At this size, expect about one 32-bit fingerprint collision.
GROUP_ROWS = 100_000


def flag_possible_duplicates(
    rows: DataFrame, column: str, name: str, size: int | None = None
) -> DataFrame:
    """Add a boolean column `name` flagging all duplicates in `column`, allowing false positives.

    Values are compared as strings, and nulls are never flagged. Only four bytes of each hash are
    shuffled, bucketed by the other four. If the input is small, or there are too many candidates to
    broadcast, every non-null value is flagged. `rows` should be cheap to rescan. It is counted
    unless an approximate row count is passed as `size`, which only sets the number of buckets.
    """
    has_value = col(column).isNotNull()
    num_buckets = (size or rows.count()) // GROUP_ROWS if is_large(rows) else 0
    if not num_buckets:
        return rows.withColumn(name, has_value)
    value_hash = xxhash64(col(column).cast("string"))
    hashed_df = rows.withColumns(
        {
            "_group": value_hash.bitwiseAND(2**32 - 1) % num_buckets,
            "_fingerprint": when(has_value, shiftright(value_hash, 32).cast("int")),
        }
    )
    buckets_df = hashed_df.groupBy("_group").agg(
        sort_array(collect_list("_fingerprint")).alias("all")
    )
    duplicates = F.filter("all", lambda x, i: x == get("all", i + 1))
    duplicates_df, duplicate_count = materialize_and_count(
        buckets_df.select(
            "_group", explode(array_distinct(duplicates)).alias("_fingerprint")
        )
    )
    if not can_broadcast(duplicate_count):
        return rows.withColumn(name, has_value)
    flags_df = broadcast(duplicates_df.withColumn(name, lit(True)))
    return (
        hashed_df.join(flags_df, duplicates_df.columns, "left")
        .drop(*duplicates_df.columns)
        .fillna(False, name)
    )
