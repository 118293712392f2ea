"""Helpers for creating, combining and repartitioning DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farelane.operators.ranking import top_k
from farelane.session import shuffle_partitions


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same column names, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few metadata rows, using Arrow to avoid starting Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def spread(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition by `key_cols` across all shuffle partitions before a step that multiplies rows.

    Adaptive execution sizes partitions by their input and would run such a step in too few tasks.
    """
    return df.repartition(shuffle_partitions(df.sparkSession), *key_cols)


def rebalance_by(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Rebalance by `partition_cols` before a write that is partitioned by those columns.

    Adaptive execution coalesces small shuffle partitions and splits skewed ones, so each output
    partition gets a few evenly sized files.
    """
    return df.hint("rebalance", *partition_cols)


def lowercase_column_names(df: DataFrame) -> DataFrame:
    """Convert all column names to lowercase."""
    return df.toDF(*(name.lower() for name in df.columns))


def upsert(
    existing_df: DataFrame, updates_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Upsert `updates_df` into `existing_df` by `key_cols`. Each side must have one row per key.

    Unlike an anti-join and a union, this evaluates `updates_df` only once.
    """
    combined_df = existing_df.withColumn("_stale", lit(True)).unionByName(
        updates_df.withColumn("_stale", lit(False))
    )
    return top_k(combined_df, ["_stale"], 1, per=key_cols).select(*existing_df.columns)
