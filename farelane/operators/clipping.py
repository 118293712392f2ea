"""Robust means using iterative sigma clipping."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    sqrt,
    when,
)

from farelane.functions.numbers import is_finite
from farelane.operators.frames import union_all
from farelane.operators.joins import broadcast_or_merge_hint
from farelane.sources.scratch import materialize, materialize_and_measure

# Relative error of a variance that is computed from sums of doubles.
_VARIANCE_EPSILON = 1e-15

# Groups with a magnitude above _HUGE are scaled down by _HUGE_UNIT so squares do not overflow.
_HUGE, _HUGE_UNIT = 1e100, 2.0**600


def sigma_clip(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    sigmas: float,
    tolerance: float,
) -> DataFrame:
    """Remove outliers from each group and recompute its statistics until no outliers remain.

    An outlier is more than `sigmas` population standard deviations plus `tolerance` from the mean.
    Non-finite values and rows with a null in `group_cols` are ignored. The result has the initial
    count `n`; the count `kept` of retained values with their `mean`, `lowest` and `highest`; and
    the number of `passes` that removed outliers.

    The input is scanned once and aggregated to counts per value. Retained values always form a
    range, so each iteration only joins the counts to one range per unconverged group and aggregates.
    """
    value_counts = materialize(
        df.dropna(subset=list(group_cols))
        .filter(is_finite(col(value_col)))
        .groupBy(*group_cols, col(value_col).alias("_value"))
        .agg(count("*").alias("_copies"))
    )
    remaining_df = value_counts.withColumn("n", lit(None).cast("long"))
    has_outliers = (col("lowest") < col("floor")) | (col("highest") > col("ceiling"))
    converged_dfs = []
    for iteration in itertools.count():
        stats_df, metrics = materialize_and_measure(
            _compute_group_stats(remaining_df, group_cols, sigmas, tolerance),
            unsettled=count_if(has_outliers),
        )
        converged_dfs.append(
            stats_df.filter(~has_outliers).withColumn("passes", lit(iteration))
        )
        if not metrics["unsettled"]:
            break
        bounds_df = stats_df.filter(has_outliers).select(
            *group_cols,
            "n",
            greatest("lowest", "floor").alias("_from"),
            least("highest", "ceiling").alias("_to"),
        )
        remaining_df = value_counts.join(
            broadcast_or_merge_hint(bounds_df, metrics["unsettled"]), list(group_cols)
        ).filter(col("_value").between(col("_from"), col("_to")))
    return union_all(converged_dfs).drop("floor", "ceiling")


def _compute_group_stats(
    value_counts: DataFrame, group_cols: Sequence[str], sigmas: float, tolerance: float
) -> DataFrame:
    """Compute each group's statistics and its outlier bounds, `floor` and `ceiling`."""
    value = col("_value")
    frequency = col("_copies")

    def compute_mean_and_stddev(scale: float) -> Column:
        scaled = value / scale
        mean = F.sum(frequency * scaled) / F.sum(frequency)
        mean_square = F.sum(frequency * scaled * scaled) / F.sum(frequency)
        variance = greatest(mean_square - mean * mean, _VARIANCE_EPSILON * mean_square)
        return array(mean * scale, sqrt(variance) * scale)

    needs_scaling = F.max(F.abs(value)) > _HUGE
    moments = when(needs_scaling, compute_mean_and_stddev(_HUGE_UNIT)).otherwise(
        compute_mean_and_stddev(1.0)
    )
    mean = moments[0]
    max_deviation = sigmas * moments[1] + tolerance
    return value_counts.groupBy(*group_cols).agg(
        coalesce(F.max("n"), F.sum(frequency)).alias("n"),
        F.sum(frequency).alias("kept"),
        mean.alias("mean"),
        F.min(value).alias("lowest"),
        F.max(value).alias("highest"),
        (mean - max_deviation).alias("floor"),
        (mean + max_deviation).alias("ceiling"),
    )
