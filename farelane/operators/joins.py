"""Join hints, skew handling, lookup joins and as-of joins."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    last,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from farelane.operators.sizing import estimated_bytes
from farelane.session import shuffle_partitions
from farelane.sources.scratch import materialize, materialize_and_count

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024
BROADCAST_LIMIT_ROWS = 1_000_000

_HOT_KEYS = 1000


def broadcast_if_small(
    rows: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add a broadcast hint if Spark's size estimate is within `limit_bytes`.

    Use this for join sides bounded by the number of locations or dates. Anything larger, or of
    unknown size, uses a shuffle join, where adaptive execution handles skew.
    """
    return broadcast(rows) if estimated_bytes(rows) <= limit_bytes else rows


def broadcast_or_merge_hint(rows: DataFrame, count: int, width: int = 1) -> DataFrame:
    """Add a broadcast hint if the measured row `count` is small, else a sort-merge join hint.

    Use this for join sides that grow with trip volume. Spark's estimates rely on compressed file
    sizes and can mistake many millions of rows for a small table, so the strategy is set explicitly.
    """
    return broadcast(rows) if can_broadcast(count, width) else rows.hint("merge")


def can_broadcast(count: int, width: int = 1) -> bool:
    """Check whether `count` rows, each `width` times as wide as a trip key, can be broadcast."""
    return count * width <= BROADCAST_LIMIT_ROWS


def join_skewed(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    count: int,
    how: str = "inner",
    width: int = 1,
) -> DataFrame:
    """Inner or left join `rows`, which may be skewed on `key`, to a `lookup` of `count` rows.

    If the lookup is too large to broadcast, only its entries for hot keys are broadcast. The other
    keys are shuffled, and none of them accounts for more than 0.1% of `rows`. `lookup` must have a
    bounded number of rows per key, and `rows` should be cheap to rescan.
    """
    if can_broadcast(count, width):
        return rows.join(broadcast(lookup), key, how)
    key_counts = rows.groupBy(col(key).alias("_hot")).count()
    top_keys = key_counts.orderBy(desc("count"), "_hot").limit(_HOT_KEYS).select("_hot")
    hot_keys = broadcast(materialize(top_keys))
    is_hot_key = col(key).eqNullSafe(col("_hot"))
    hot_joined_df = rows.join(hot_keys, is_hot_key, "semi").join(
        broadcast(lookup.join(hot_keys, is_hot_key, "semi")), key, how
    )
    return hot_joined_df.unionByName(
        rows.join(hot_keys, is_hot_key, "anti").join(lookup.hint("merge"), key, how)
    )


def join_salted(
    rows: DataFrame, lookup: DataFrame, key: str, count: int, width: int = 1
) -> DataFrame:
    """Inner join `rows` to a `lookup` of `count` rows, where both sides may be skewed on `key`."""
    if can_broadcast(count, width):
        return rows.join(broadcast(lookup), key)
    rows, lookup = salt_join_keys(rows, lookup, key)
    return rows.join(lookup.hint("merge"), [key, "_salt"]).drop("_salt")


def salt_join_keys(
    rows: DataFrame, lookup: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Add a `_salt` to both join sides, splitting hot keys in `rows` into partition-sized buckets.

    `lookup` entries are replicated to every salt bucket of their key. Fewer keys are split than
    there are shuffle partitions, which bounds the broadcast. The salt is derived from a row's file
    name and row index, so it also distributes identical rows and is stable across task retries.
    """
    rows, row_count = materialize_and_count(rows)
    rows_per_partition = row_count // shuffle_partitions(rows.sparkSession) + 1
    bucket_counts = rows.groupBy(key).agg(
        ceil(F.count("*") / rows_per_partition).alias("_parts")
    )
    hot_keys = broadcast(materialize(bucket_counts.filter("_parts > 1")))
    num_buckets = coalesce("_parts", lit(1))
    hashed_df = rows.withColumn(
        "_salt", xxhash64("_metadata.file_name", "_metadata.row_index")
    )
    salted_df = hashed_df.join(hot_keys, key, "left").withColumn(
        "_salt", pmod("_salt", num_buckets)
    )
    salt_values = explode(sequence(lit(0).cast("long"), num_buckets - 1))
    replicated_lookup = lookup.join(hot_keys, key, "left").withColumn(
        "_salt", salt_values
    )
    return salted_df.drop("_parts"), replicated_lookup.drop("_parts")


def look_up(
    rows: DataFrame,
    lookup: DataFrame,
    on: tuple[str, str],
    columns: Mapping[str, str],
    how: str = "left",
) -> DataFrame:
    """Join columns of `lookup` under new names, so it can serve as a role-playing dimension.

    `on` pairs the foreign key in `rows` with the key of `lookup`; `columns` maps lookup columns to
    their aliases. Duplicate lookup keys fan out the matching rows.
    """
    foreign_key, key = on
    aliased_cols = [col(name).alias(alias) for name, alias in columns.items()]
    aliased_lookup = lookup.select(col(key).alias(foreign_key), *aliased_cols)
    return rows.join(broadcast_if_small(aliased_lookup), foreign_key, how)


def as_of_join(
    rows: DataFrame, history: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Join each row to the latest `history` entry for its key at or before its timestamp.

    `history` must have at most one entry per key and timestamp. Both sides are unioned and forward
    filled per key, avoiding a range join. Each key is sorted by one task, so aggregate `rows` to
    the grain of `time_col` first.
    """
    value_cols = [name for name in history.columns if name not in (key, time_col)]
    entries = history.filter(col(key).isNotNull() & col(time_col).isNotNull()).select(
        key, time_col, struct(*value_cols).alias("_entry")
    )
    is_left_row = col("_entry").isNull()
    fill_window = (
        Window.partitionBy(key)
        .orderBy(time_col, is_left_row)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        rows.unionByName(entries, allowMissingColumns=True)
        .withColumn("_in_force", last("_entry", ignorenulls=True).over(fill_window))
        .filter(is_left_row)
        .select(*rows.columns, "_in_force.*")
    )
