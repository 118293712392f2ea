"""Top-k, full ranking and fraction-of-total operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from farelane.operators.joins import broadcast_or_merge_hint
from farelane.sources.scratch import materialize, materialize_and_count


def top_k(
    df: DataFrame, order_by: Sequence[Column | str], k: int, per: Sequence[str] = ()
) -> DataFrame:
    """Return the first `k` rows by `order_by`, overall or `per` group, with a 1-based `position`.

    For `k` up to 1000, Spark keeps only `k` rows per task and group before the shuffle. `order_by`
    should break all ties.
    """
    position = row_number().over(Window.partitionBy(*per).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= k)


def rank_all(
    df: DataFrame, order_by: Sequence[Column | str], per: Sequence[str]
) -> DataFrame:
    """Add a 1-based `position` by `order_by` within each group, scaling to groups of any size.

    Rows are range-partitioned evenly, then sorted and numbered within each partition. The window
    runs only over the per-partition row counts. `order_by` should break all ties.
    """
    sorted_df = df.repartitionByRange(*per, *order_by).sortWithinPartitions(
        *per, *order_by
    )
    index_cols = {
        "_slice": struct(
            spark_partition_id().alias("number"), struct(*per).alias("group")
        ),
        "_row": monotonically_increasing_id(),
    }
    indexed_df = materialize(sorted_df.withColumns(index_cols))
    partition_stats_df = indexed_df.groupBy("_slice").agg(
        count("*").alias("size"), F.min("_row").alias("first")
    )
    running_count = F.sum("size").over(
        Window.partitionBy("_slice.group").orderBy("_slice.number")
    )
    offset = (running_count - col("size") - col("first") + 1).alias("_shift")
    offsets_df = broadcast_or_merge_hint(
        *materialize_and_count(partition_stats_df.select("_slice", offset))
    )
    position = (col("_row") + col("_shift")).alias("position")
    return indexed_df.join(offsets_df, "_slice").select(*df.columns, position)


def share_of(value_col: str, within: Sequence[str] = ()) -> Column:
    """Return `value_col` as a fraction of its sum `within` a group. Use on aggregated rows only."""
    return col(value_col) / F.sum(value_col).over(Window.partitionBy(*within))
