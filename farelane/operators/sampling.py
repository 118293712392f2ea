"""Deterministic sampling with exact sample sizes."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, greatest, least, lit, row_number, when, xxhash64

from farelane.operators.quantiles import locate_ranks


def stratified_sample(
    df: DataFrame,
    stratum_col: str,
    key_col: str,
    size_fn: Callable[[Column], Column],
    seed: int = 0,
) -> DataFrame:
    """Sample `size_fn(n)` of each stratum's `n` rows (at least one), uniformly without replacement.

    Rows with the lowest hash of the unique `key_col` are selected, so reruns and task retries
    return the same sample. Only rows near the cutoff are ranked, never a whole stratum. Adds
    `stratum_rows` and `weight`, the number of input rows each sampled row represents.

    The input is scanned at least twice, so it should be stored or materialized.
    """

    def get_sample_size(n: Column) -> Column:
        return greatest(lit(1), least(n, size_fn(n)))

    hashed_df = df.withColumn("_draw", xxhash64(key_col, lit(seed)).cast("double"))
    cutoffs_df = locate_ranks(
        hashed_df, [stratum_col], "_draw", lambda n: [get_sample_size(n) - 1]
    )
    candidates_df = hashed_df.join(
        cutoffs_df.withColumnRenamed(stratum_col, "_stratum"),
        col(stratum_col).eqNullSafe(col("_stratum")) & (col("_draw") <= col("high")),
    )
    is_below_cutoff = col("_draw") < col("low")
    window = Window.partitionBy(
        stratum_col, when(is_below_cutoff, col("_draw"))
    ).orderBy("_draw", key_col)
    return (
        candidates_df.withColumn("_rank", col("before") + row_number().over(window))
        .filter(is_below_cutoff | (col("_rank") <= get_sample_size(col("n"))))
        .select(
            *df.columns,
            col("n").alias("stratum_rows"),
            (col("n") / get_sample_size(col("n"))).alias("weight"),
        )
    )
