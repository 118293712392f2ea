"""Revenue and volume trends. Trips are aggregated before any window functions are applied."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    lag,
    lit,
    rank,
    when,
)

from farelane.domain import PAYMENT_CODES
from farelane.functions.clock import DAYS_PER_WEEK, month_label, start_of_month
from farelane.functions.numbers import round_to_cents
from farelane.maintenance.zones import build_zone_history
from farelane.operators.joins import as_of_join, look_up
from farelane.operators.ranking import share_of
from farelane.operators.series import fill_missing_days, moving_average, running_total


def compute_category_mix(trips: DataFrame) -> DataFrame:
    """Compute the monthly mix of short, medium and long trips. Only card payments record tips."""
    tip = col("tip_amount")
    has_card_tip = (
        col("payment_type") == PAYMENT_CODES["Credit Card"]
    ) & tip.isNotNull()
    tip_rate = F.sum(when(has_card_tip, tip)) / F.sum(
        when(has_card_tip, col("fare_amount"))
    )
    category_stats = trips.groupBy(
        start_of_month(col("pickup_date")).alias("month"), "trip_category"
    ).agg(
        count("*").alias("trips"),
        F.sum("total_amount").alias("revenue"),
        avg("fare_amount").alias("avg_fare"),
        tip_rate.alias("card_tip_rate"),
    )
    return category_stats.select(
        month_label(col("month")).alias("pickup_month"),
        "trip_category",
        "trips",
        share_of("trips", within=["month"]).alias("share"),
        "revenue",
        "avg_fare",
        "card_tip_rate",
    )


def monthly_zone_ranking(trips: DataFrame) -> DataFrame:
    """Rank pickup locations by monthly revenue and compare with the previous calendar month."""
    rank_window = Window.partitionBy("month").orderBy(
        round_to_cents(col("revenue")).desc()
    )
    ranked_zones = (
        trips.groupBy(
            start_of_month(col("pickup_date")).alias("month"), "pu_location_id"
        )
        .agg(F.sum("total_amount").alias("revenue"))
        .withColumn("revenue_rank", rank().over(rank_window))
    )
    lag_window = Window.partitionBy("pu_location_id").orderBy("month")
    has_prev_month = lag("month").over(lag_window) == add_months("month", -1)
    return ranked_zones.select(
        month_label(col("month")).alias("pickup_month"),
        "pu_location_id",
        "revenue",
        "revenue_rank",
        when(has_prev_month, lag("revenue_rank").over(lag_window)).alias(
            "previous_rank"
        ),
        when(has_prev_month, col("revenue") / lag("revenue").over(lag_window)).alias(
            "revenue_ratio"
        ),
    )


def compute_borough_revenue_as_of(
    trips: DataFrame, zones: DataFrame, revisions: DataFrame
) -> DataFrame:
    """Compute daily trips and revenue per borough using an as-of join to the zone history."""
    zone_history = build_zone_history(revisions).select(
        col("location_id").alias("pu_location_id"),
        col("effective_date").alias("day"),
        col("borough").alias("revised"),
    )
    daily_totals = as_of_join(
        _aggregate_by_location_day(trips), zone_history, "pu_location_id", "day"
    )
    enriched_totals = look_up(
        daily_totals, zones, ("pu_location_id", "location_id"), {"borough": "original"}
    )
    return enriched_totals.groupBy(
        "day", coalesce("revised", "original").alias("pickup_borough")
    ).agg(F.sum("trips").alias("trips"), F.sum("revenue").alias("revenue"))


def zone_daily_stats(trips: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Compute gap-filled daily totals, 7-day average trips and cumulative revenue per location."""
    partition_cols = ["pu_location_id"]
    daily_totals = fill_missing_days(
        _aggregate_by_location_day(
            trips.filter(col("pickup_date").between(start_date, end_date))
        ),
        partition_cols,
        "day",
        period=(lit(start_date), lit(end_date)),
        defaults={"trips": 0, "revenue": 0.0},
    )
    return daily_totals.withColumns(
        {
            "avg_trips_7d": moving_average(
                "trips", "day", DAYS_PER_WEEK, partition_cols
            ),
            "revenue_to_date": running_total("revenue", "day", partition_cols),
        }
    )


def _aggregate_by_location_day(trips: DataFrame) -> DataFrame:
    return trips.groupBy("pu_location_id", col("pickup_date").alias("day")).agg(
        count("*").alias("trips"), F.sum("total_amount").alias("revenue")
    )
