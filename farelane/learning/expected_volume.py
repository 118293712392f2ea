"""Detect volume anomalies per borough using historical baselines instead of fixed thresholds."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    last_day,
    lit,
    percentile,
    row_number,
    sqrt,
    try_divide,
    weekday,
    when,
)

from farelane.domain import REPORTING_START
from farelane.functions.labels import first_matching_label
from farelane.functions.numbers import is_finite, sum_where
from farelane.models.enrichment import with_pickup_borough
from farelane.operators.series import fill_missing_days
from farelane.sources.scratch import checkpoint

# The level is a two-week rolling median; weekday effects and residuals use an eight-week lookback.
# Anomaly checks start after a four-week warm-up.
_LEVEL_DAYS = 14
_SEASONALITY_WEEKS = 8
_WARM_UP_DAYS = 28

# Converts a median absolute deviation (MAD) to a standard deviation.
_MAD_SCALE_FACTOR = 1.4826

_SERIES_KEYS = ("pickup_borough", "measure")


def get_delivery_end_date(raw_df: DataFrame) -> date:
    """Return the last day of the latest valid `source_month`, or `date.max` if there is none."""
    month_end = last_day(col("source_month").try_cast("date"))
    return (
        raw_df.select("source_month").distinct().agg(F.max(month_end)).first()[0]
        or date.max
    )


def aggregate_daily_by_borough(
    trips: DataFrame,
    zones: DataFrame,
    since: date = REPORTING_START,
    until: date = date.max,
) -> DataFrame:
    """Aggregate daily trips and finite revenue per pickup borough from `since`, zero-filling gaps.

    Dates after `until` come from clock errors. They are included but do not extend the gap filling.
    """
    amount = col("total_amount")
    daily_df = checkpoint(
        with_pickup_borough(trips.filter(col("pickup_date") >= since), zones)
        .groupBy("pickup_borough", col("pickup_date").alias("day"))
        .agg(
            count("*").alias("trips"),
            sum_where(amount, is_finite(amount)).alias("revenue"),
        )
    )
    in_range_df = daily_df.filter(col("day") <= until)
    future_df = daily_df.filter(col("day") > until)
    period = (lit(since), in_range_df.agg(F.max("day")).scalar())
    filled_df = fill_missing_days(
        in_range_df, ["pickup_borough"], "day", period, {"trips": 0, "revenue": 0.0}
    )
    return filled_df.unionByName(future_df)


def compute_expected_ranges(
    daily_df: DataFrame, num_stddevs: float = 4.0, until: date = date.max
) -> DataFrame:
    """Compute the `expected` value and its bounds for each borough, day and measure.

    `daily_df` is the output of `aggregate_daily_by_borough`. Each day is evaluated against earlier
    days only, which avoids look-ahead bias. The expected value is a rolling level that tracks the
    trend, plus a weekday effect. Bounds come from recent residuals, but are never narrower than
    the Poisson noise for that trip volume. Medians keep a single outlier from shifting the next
    day's bounds. `status` is `learning`, `low`, `high` or `ok`; days after `until` are labeled
    `stray` and are not evaluated.
    """
    borough_window = _lookback_window(
        Window.partitionBy("pickup_borough"), _SEASONALITY_WEEKS * 7
    )
    revenue_per_trip = try_divide(
        F.sum("revenue").over(borough_window), F.sum("trips").over(borough_window)
    )
    series_df = (
        daily_df.withColumns(
            {"ticket": revenue_per_trip, "trips": col("trips").cast("double")}
        )
        .unpivot(
            ["pickup_borough", "day", "ticket"],
            ["trips", "revenue"],
            "measure",
            "actual",
        )
        .withColumn(
            "per_trip", when(col("measure") == "trips", 1.0).otherwise(col("ticket"))
        )
    )

    daily_window = Window.partitionBy(*_SERIES_KEYS)
    weekday_window = Window.partitionBy(*_SERIES_KEYS, weekday("day"))
    actual = col("actual")
    level = col("level")
    expected = col("expected")
    weekday_effect = _rolling_median(actual - level).over(
        _lookback_window(weekday_window, _SEASONALITY_WEEKS)
    )
    mad = _rolling_median(F.abs(actual - expected)).over(
        _lookback_window(daily_window, _SEASONALITY_WEEKS * 7)
    )
    poisson_stddev = sqrt(col("per_trip") * (expected + col("per_trip")))
    is_future = col("day") > until
    fitted_df = (
        series_df.withColumn(
            "level",
            _rolling_median(actual).over(_lookback_window(daily_window, _LEVEL_DAYS)),
        )
        .withColumn("expected", _clip_at_zero(level + weekday_effect))
        .withColumn("spread", greatest(_MAD_SCALE_FACTOR * mad, poisson_stddev))
        .withColumn(
            "ready",
            (row_number().over(daily_window.orderBy("day")) > _WARM_UP_DAYS)
            & ~is_future,
        )
    )

    margin = when(col("ready"), num_stddevs * col("spread"))
    lower = _clip_at_zero(expected - margin)
    upper = expected + margin
    status_rules = {
        "learning": ~col("ready"),
        "low": actual < lower,
        "high": actual > upper,
    }
    return fitted_df.select(
        "pickup_borough",
        "day",
        "measure",
        "actual",
        when(col("ready"), expected).alias("expected"),
        lower.alias("lower_bound"),
        upper.alias("upper_bound"),
        first_matching_label({"stray": is_future, **status_rules}, default="ok").alias(
            "status"
        ),
    )


def _lookback_window(window: WindowSpec, num_rows: int) -> WindowSpec:
    return window.orderBy("day").rowsBetween(-num_rows, -1)


def _rolling_median(value: Column) -> Column:
    """Compute the median with `percentile`, as Spark's `median` does not support window frames."""
    return percentile(value, 0.5)


def _clip_at_zero(value: Column) -> Column:
    return when(value < 0, 0.0).otherwise(value)
