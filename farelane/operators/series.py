"""Operators for daily time series.

Inputs have one row per group and day, so window size is bounded by the number of days regardless
of the source data volume.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    date_sub,
    explode,
    lag,
    lead,
    sequence,
    when,
)


def moving_average(
    value_col: str, date_col: str, window_size: int, partition_by: Sequence[str] = ()
) -> Column:
    """Average the current row and up to `window_size - 1` preceding rows, ignoring missing days."""
    window = Window.partitionBy(*partition_by).orderBy(asc_nulls_last(date_col))
    return avg(value_col).over(window.rowsBetween(1 - window_size, Window.currentRow))


def running_total(
    value_col: str, date_col: str, partition_by: Sequence[str] = ()
) -> Column:
    """Return the cumulative sum up to and including the current row."""
    window = Window.partitionBy(*partition_by).orderBy(asc_nulls_last(date_col))
    return F.sum(value_col).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def previous_day_value(
    value_col: str, date_col: str, partition_by: Sequence[str] = ()
) -> Column:
    """Return the value for the previous calendar day, or null if that day has no row."""
    window = Window.partitionBy(*partition_by).orderBy(date_col)
    return when(
        lag(date_col).over(window) == date_sub(date_col, 1), lag(value_col).over(window)
    )


def fill_missing_days(
    daily_df: DataFrame,
    partition_by: Sequence[str],
    date_col: str,
    period: tuple[Column, Column],
    defaults: Mapping[str, object],
) -> DataFrame:
    """Return one row per group and day in `period`, filling missing days with `defaults`.

    All rows of `daily_df` must fall within the period. Each row is exploded across the date gap
    that follows it, which avoids joining to a calendar table.
    """
    period_start, period_end = period
    window = Window.partitionBy(*partition_by).orderBy(date_col)
    fill_start = when(lag(date_col).over(window).isNull(), period_start).otherwise(
        col(date_col)
    )
    fill_end = coalesce(date_sub(lead(date_col).over(window), 1), period_end)
    exploded_df = daily_df.withColumn(
        "_days", sequence(fill_start, fill_end)
    ).withColumn("_day", explode("_days"))
    value_cols = [
        when(col("_day") == col(date_col), col(name)).otherwise(default).alias(name)
        for name, default in defaults.items()
    ]
    return exploded_df.select(*partition_by, col("_day").alias(date_col), *value_cols)
