"""Exact order statistics for groups of any size.

Spark's exact `percentile` holds each group's distinct values in the memory of one task. Here a
histogram first finds the narrow value ranges (spans) that contain the target ranks, and only the
rows in those spans are sorted. Each pass shuffles only histogram buckets or those few rows.

The input is read once per pass, usually twice, so it should be stored or materialized.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    log1p,
    rint,
    signum,
    when,
    width_bucket,
)

from farelane.functions.logic import all_of, any_of
from farelane.operators.joins import broadcast_or_merge_hint
from farelane.sources.scratch import materialize_and_measure

MAX_SPAN_ROWS = 2_000_000

_CELLS_PER_LOG_UNIT = 64
_CELLS_PER_SPAN = 1024

# Maps a group's value count to its zero-based target ranks.
Ranks = Callable[[Column], Sequence[Column]]


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    max_span_rows: int = MAX_SPAN_ROWS,
) -> DataFrame:
    """Return each group's non-null value count `n` and a column for each named quantile.

    Quantile `p` is interpolated linearly at position `p * (n - 1)` among the sorted values.
    """

    def get_ranks(n: Column) -> list[Column]:
        return [
            to_rank(p * (n - 1))
            for p in quantiles.values()
            for to_rank in (floor, ceil)
        ]

    def get_value_at(rank: Column) -> Column:
        return F.max(when(_contains_rank(rank), col("low")))

    def interpolate_quantile(p: float) -> Column:
        position = p * (col("n") - 1)
        lower = get_value_at(floor(position))
        upper = get_value_at(ceil(position))
        weight = position - floor(position)
        return when(lower == upper, lower).otherwise(
            lower * (1 - weight) + upper * weight
        )

    spans = locate_ranks(df, group_cols, value_col, get_ranks, max_span_rows)
    single_value_spans = _refine_spans(
        _join_to_spans(df, spans, group_cols, value_col),
        group_cols,
        col("_value"),
        get_ranks,
    )
    return single_value_spans.groupBy(*group_cols, "n").agg(
        *(interpolate_quantile(p).alias(name) for name, p in quantiles.items())
    )


def locate_ranks(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    get_ranks: Ranks,
    max_span_rows: int = MAX_SPAN_ROWS,
) -> DataFrame:
    """Find the spans of values, from `low` to `high`, that contain each group's target ranks.

    A span has `size` rows and `before` rows below it, out of the group's `n`. Spans are split
    until each holds at most `max_span_rows` rows or a single value. The result has a join hint.
    """
    values_df = _select_non_null_values(df, group_cols, value_col).withColumns(
        {"n": lit(None).cast("long"), "before": lit(0).cast("long")}
    )
    bucket = signum("_value") * rint(log1p(F.abs("_value")) * _CELLS_PER_LOG_UNIT)
    needs_split = (col("size") > max_span_rows) & (col("low") < col("high"))
    while True:
        spans, metrics = materialize_and_measure(
            _refine_spans(values_df, group_cols, bucket, get_ranks),
            spans=count("*"),
            too_wide=count_if(needs_split),
        )
        spans = broadcast_or_merge_hint(spans, metrics["spans"])
        if not metrics["too_wide"]:
            return spans
        values_df = _join_to_spans(df, spans, group_cols, value_col)
        bucket = width_bucket("_value", "low", "high", _CELLS_PER_SPAN)


def _select_non_null_values(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    numeric_value = col(value_col).cast("double")
    return df.filter(numeric_value.isNotNull()).select(
        *group_cols, numeric_value.alias("_value")
    )


def _contains_rank(rank: Column) -> Column:
    return (rank >= col("before")) & (rank < col("before") + col("size"))


def _join_to_spans(
    df: DataFrame, spans: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Inner join each value to the span in its group that contains it."""
    spans = spans.withColumnsRenamed({name: f"_span_{name}" for name in group_cols})
    same_group = all_of(
        col(name).eqNullSafe(col(f"_span_{name}")) for name in group_cols
    )
    in_span = col("_value").between(col("low"), col("high"))
    return _select_non_null_values(df, group_cols, value_col).join(
        spans, same_group & in_span
    )


def _refine_spans(
    values_df: DataFrame, group_cols: Sequence[str], bucket: Column, get_ranks: Ranks
) -> DataFrame:
    """Split each span into buckets and keep those that contain a target rank.

    `bucket` must be monotonically non-decreasing in the value.
    """
    histogram = values_df.groupBy(
        *group_cols, "n", "before", bucket.alias("_cell")
    ).agg(
        count("*").alias("size"),
        F.min("_value").alias("low"),
        F.max("_value").alias("high"),
    )
    running_window = Window.partitionBy(*group_cols, "before").orderBy("_cell")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_buckets = histogram.withColumns(
        {
            "n": coalesce("n", F.sum("size").over(full_window)),
            "before": col("before") + F.sum("size").over(running_window) - col("size"),
        }
    )
    return ranked_buckets.filter(any_of(map(_contains_rank, get_ranks(col("n"))))).drop(
        "_cell"
    )
