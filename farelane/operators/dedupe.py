"""Deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, row_number

from farelane.operators.sizing import is_large, split_hot_keys


def deduplicate_by_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, sorted by `order_cols` ascending with nulls last.

    Only `key_cols` and `order_cols` are returned, so the result is deterministic regardless of row
    order or task retries. Rows are reduced map-side before the single shuffle, so even a key with
    a billion duplicates shuffles only one row per task. List the most selective key column first:
    sorting compares a prefix of it before anything else.
    """
    if not order_cols:
        return df.select(*key_cols).distinct()
    if len(order_cols) == 1:
        return df.groupBy(*key_cols).agg(F.min(order_cols[0]).alias(order_cols[0]))
    window = Window.partitionBy(*key_cols).orderBy(
        *(asc_nulls_last(name) for name in order_cols)
    )
    ranked_df = df.select(
        *key_cols, *order_cols, row_number().over(window).alias("_rank")
    )
    return ranked_df.filter(col("_rank") == 1).drop("_rank")


def deduplicate_hot_keys(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate only the hot keys of `df`, which must have just `key_cols` and `order_cols`.

    Use this when repartitioning manually before `deduplicate_by_key`. It prevents skew after the
    shuffle without making each task sort its whole input before the shuffle.
    """
    if not is_large(df):
        return df
    hot_df, remaining_df = split_hot_keys(df, key_cols)
    return remaining_df.unionByName(deduplicate_by_key(hot_df, key_cols, order_cols))
