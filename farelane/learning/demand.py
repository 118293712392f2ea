"""Week-ahead demand forecasting and demand profile clustering for pickup locations."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    count_distinct,
    count_if,
    date_add,
    desc,
    explode,
    lit,
    median,
    pmod,
    sequence,
    transform,
    try_divide,
)

from farelane.functions.clock import DAYS_PER_WEEK, HOURS_PER_DAY, at_hour
from farelane.operators.clustering import refine_clusters
from farelane.operators.ranking import share_of, top_k
from farelane.sources.scratch import materialize

# Marginal totals used to fit the weekly seasonality, from coarse to fine, as (grouping columns,
# prior weight). The prior weight is the number of trips at which a group's observed count carries
# as much weight as the estimate from the coarser groups.
_PATTERN_MARGINS = (
    (("pu_location_id",), 1),
    (("weekday",), 1),
    (("is_weekend", "hour"), 1),
    (("pu_location_id", "hour"), 10),
    (("pu_location_id", "is_weekend", "hour"), 30),
    (("weekday", "hour"), 300),
    (("pu_location_id", "weekday", "hour"), 300),
)

# Length of the time blocks that initialize clustering; each location starts in its busiest block.
_BLOCK_HOURS = 6


def count_hourly_trips(trips: DataFrame) -> DataFrame:
    """Count trips per pickup location, `day` and `hour`."""
    day = col("pickup_date").alias("day")
    hour = col("pickup_hour").alias("hour")
    return trips.groupBy("pu_location_id", day, hour).agg(F.count("*").alias("trips"))


def backtest_week(trips: DataFrame, since: date, week_start: date) -> DataFrame:
    """Forecast the week from `week_start` using only earlier trips, and join the actual counts."""
    week_end = week_start + timedelta(days=DAYS_PER_WEEK - 1)
    counts_df = materialize(
        count_hourly_trips(trips.filter(col("pickup_date").between(since, week_end)))
    )
    forecast_df = forecast_week(counts_df.filter(col("day") < week_start), week_start)
    actual_df = counts_df.filter(col("day") >= week_start)
    return forecast_df.join(
        actual_df, ["pu_location_id", "day", "hour"], "left"
    ).select(
        "pu_location_id",
        at_hour(col("day"), col("hour")).alias("hour_start"),
        coalesce("trips", lit(0)).alias("actual_trips"),
        "forecast_trips",
    )


def forecast_week(history_df: DataFrame, week_start: date) -> DataFrame:
    """Forecast one week of hourly trips for each location in `history_df`.

    `history_df` is the materialized output of `count_hourly_trips`. Each forecast is the expected
    daily volume multiplied by the location and hour's seasonal share of that weekday.
    """
    day = date_add(lit(week_start), pmod(col("weekday") - week_start.weekday(), 7))
    avg_daily_trips = history_df.agg(
        try_divide(F.sum("trips"), count_distinct("day"))
    ).scalar()
    return (
        _compute_weekly_seasonality(history_df)
        .join(_estimate_weekday_volumes(history_df), "weekday", "left")
        .select(
            "pu_location_id",
            day.alias("day"),
            "hour",
            (col("share") * coalesce("volume", avg_daily_trips)).alias(
                "forecast_trips"
            ),
        )
    )


def _compute_weekly_seasonality(history_df: DataFrame) -> DataFrame:
    """Compute each location and hour's `share` of each weekday's trips.

    Low-volume locations are shrunk toward the citywide profile.
    """
    hour_of_week = F.weekday("day") * HOURS_PER_DAY + col("hour")
    all_slots = explode(sequence(lit(0), lit(DAYS_PER_WEEK * HOURS_PER_DAY - 1)))
    spine_df = (
        history_df.select("pu_location_id").distinct().withColumn("slot", all_slots)
    )
    weekday = (col("slot") / HOURS_PER_DAY).cast("int")
    counts_df = (
        history_df.select("pu_location_id", hour_of_week.alias("slot"), "trips")
        .unionByName(spine_df.withColumn("trips", lit(0)))
        .groupBy("pu_location_id", "slot")
        .agg(F.sum("trips").alias("trips"))
        .withColumns(
            {
                "weekday": weekday,
                "is_weekend": weekday >= 5,
                "hour": col("slot") % HOURS_PER_DAY,
                "expected": lit(1.0),
            }
        )
    )
    for group_cols, prior in _PATTERN_MARGINS:
        window = Window.partitionBy(*group_cols)
        correction = (F.sum("trips").over(window) + prior) / (
            F.sum("expected").over(window) + prior
        )
        counts_df = counts_df.withColumn("expected", col("expected") * correction)
    return counts_df.withColumn("share", share_of("expected", within=["weekday"]))


def _estimate_weekday_volumes(history_df: DataFrame) -> DataFrame:
    """Estimate trips per weekday, scaled to the latest week, using medians to resist outliers."""
    weekday_median = median("trips").over(Window.partitionBy("weekday"))
    daily_df = (
        history_df.groupBy("day", F.weekday("day").alias("weekday"))
        .agg(F.sum("trips").alias("trips"))
        .withColumn("usual", weekday_median)
    )
    latest_week_df = top_k(daily_df, [desc("day")], DAYS_PER_WEEK)
    scale_factor = latest_week_df.agg(median(col("trips") / col("usual"))).scalar()
    return daily_df.select(
        "weekday", (col("usual") * scale_factor).alias("volume")
    ).distinct()


def cluster_locations_by_demand(trips: DataFrame, min_trips: int = 20) -> DataFrame:
    """Group pickup locations into four clusters by hourly demand profile.

    Clusters are initialized by peak period (night, morning, afternoon or evening), and refinement
    only improves on that assignment. Each `cluster_id` is the lowest location ID in the cluster.
    """
    hours = range(HOURS_PER_DAY)
    hourly_counts = array(*(count_if(col("pickup_hour") == hour) for hour in hours))
    locations_df = trips.groupBy("pu_location_id").agg(
        F.count("*").alias("trips"), hourly_counts.alias("per_hour")
    )
    block_starts = hours[::_BLOCK_HOURS]
    block_counts = array(
        *(
            sum(col("per_hour")[start + n] for n in range(_BLOCK_HOURS))
            for start in block_starts
        )
    )
    profiles_df = locations_df.filter(col("trips") >= min_trips).select(
        "pu_location_id",
        "trips",
        transform("per_hour", lambda count: count / col("trips")).alias("profile"),
        (array_position(block_counts, array_max(block_counts)) - 1)
        .cast("int")
        .alias("cluster"),
    )
    clustered_df = refine_clusters(
        profiles_df, "pu_location_id", "profile", "cluster", len(block_starts)
    )
    cluster_id = F.min("pu_location_id").over(Window.partitionBy("cluster"))
    return clustered_df.select(
        "pu_location_id", "trips", cluster_id.alias("cluster_id"), "distance"
    )
