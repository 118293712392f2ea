"""Monitors for mart freshness and daily trip volume anomalies."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_add,
    date_sub,
    explode,
    lit,
    max_by,
    when,
)

from farelane.domain import REPORTING_START
from farelane.functions.clock import DAYS_PER_WEEK
from farelane.functions.labels import first_matching_label
from farelane.functions.numbers import relative_change
from farelane.operators.intervals import find_event_gaps
from farelane.operators.series import previous_day_value
from farelane.schemas import PICKUP_TIME
from farelane.sources.scratch import checkpoint
from farelane.warehouse import Warehouse

log = logging.getLogger(__name__)

# Trip count changes above this percentage are flagged as anomalies.
MAX_VOLUME_CHANGE_PERCENT = 20


@dataclass(frozen=True)
class MonitorRun:
    """Stored monitor results. Only a failed freshness check fails the run."""

    passed: bool
    freshness: DataFrame
    volume: DataFrame


def run_monitors(warehouse: Warehouse, expected_day: date | None = None) -> MonitorRun:
    """Run the freshness and volume checks on the stored daily mart, and store both results."""
    passed, freshness_df = check_freshness(warehouse, expected_day)
    volume_df = warehouse.store(
        "monitor_volume", get_latest_volume_status(warehouse.daily_stats.read())
    )
    result = volume_df.first()
    if result.status == "anomaly":
        log.warning(
            "%s has %d trips after %d", result.day, result.trips, result.previous_trips
        )
    return MonitorRun(passed, freshness_df, volume_df)


def check_freshness(
    warehouse: Warehouse, expected_day: date | None = None
) -> tuple[bool, DataFrame]:
    """Check the daily mart's freshness and return whether it passed, with the stored result."""
    freshness_df = warehouse.store(
        "monitor_freshness",
        compute_freshness(warehouse.daily_stats.read(), expected_day),
    )
    status = freshness_df.first().status
    if status != "fresh":
        log.error("the monitor run failed: the daily mart is %s", status)
    return status == "fresh", freshness_df


def compute_freshness(
    daily_df: DataFrame, expected_day: date | None = None
) -> DataFrame:
    """Return one row with the `latest_day` and a `status` of `fresh` or `empty`.

    The current time is not used. Pass `expected_day` to mark a mart that ends earlier as `stale`.
    """
    latest_day = col("latest_day")
    status_conditions = {
        "empty": latest_day.isNull(),
        "stale": latest_day < lit(expected_day),
    }
    return daily_df.agg(F.max("day").alias("latest_day")).withColumn(
        "status", first_matching_label(status_conditions, default="fresh")
    )


def compute_volume_history(daily_df: DataFrame) -> DataFrame:
    """Compute each day's volume status by comparing `trips` with the previous calendar day."""
    return _with_volume_status(_with_previous_trips(daily_df))


def get_latest_volume_status(daily_df: DataFrame) -> DataFrame:
    """Return one row with the latest day's volume status, or `no_data` if the input is empty."""
    latest_df = _with_previous_trips(daily_df).agg(
        F.max("day").alias("day"),
        max_by("trips", "day").alias("trips"),
        date_sub(F.max("day"), 1).alias("previous_day"),
        max_by("previous_trips", "day").alias("previous_trips"),
    )
    return _with_volume_status(latest_df)


def _with_previous_trips(daily_df: DataFrame) -> DataFrame:
    return daily_df.select(
        "day", "trips", previous_day_value("trips", "day").alias("previous_trips")
    )


def _with_volume_status(daily_df: DataFrame) -> DataFrame:
    change = relative_change(col("trips"), col("previous_trips"))
    status_conditions = {
        "no_data": col("day").isNull(),
        "incomplete": col("previous_trips").isNull(),
        "anomaly": change > MAX_VOLUME_CHANGE_PERCENT / 100,
    }
    return daily_df.withColumns(
        {
            "relative_change": change,
            "status": first_matching_label(status_conditions, "ok"),
        }
    )


def detect_zone_volume_anomalies(
    trips_df: DataFrame, lookback_weeks: int = 4
) -> DataFrame:
    """Find days when a pickup location's trip count deviates from its same-weekday mean.

    A day is evaluated if the location had trips on that weekday in each of the preceding
    `lookback_weeks`, so a drop to zero trips is also reported. Each count is exploded to the later
    days whose baseline includes it, replacing one self-join per week with a single aggregation.
    """
    counts_df = checkpoint(trips_df.groupBy("pu_location_id", "pickup_date").count())
    is_history = col("weeks_ahead") > 0
    daily_df = (
        counts_df.withColumn(
            "weeks_ahead", explode(lit(list(range(lookback_weeks + 1))))
        )
        .withColumn("day", date_add("pickup_date", col("weeks_ahead") * DAYS_PER_WEEK))
        .filter(col("day") <= counts_df.agg(F.max("pickup_date")).scalar())
        .groupBy("pu_location_id", "day")
        .agg(
            F.sum(when(is_history, 0).otherwise(col("count"))).alias("trips"),
            F.sum(when(is_history, col("count"))).alias("history"),
            count_if(is_history).alias("weeks_seen"),
        )
    )
    # Use integer arithmetic so rounding cannot misclassify a change exactly at the threshold.
    deviation = col("trips") * lookback_weeks - col("history")
    is_anomaly = F.abs(deviation) * 100 > col("history") * MAX_VOLUME_CHANGE_PERCENT
    return daily_df.filter((col("weeks_seen") == lookback_weeks) & is_anomaly).select(
        "pu_location_id",
        "day",
        "trips",
        (col("history") / lookback_weeks).alias("baseline"),
        when(deviation > 0, "spike").otherwise("drop").alias("direction"),
    )


def find_vendor_gaps(
    raw_df: DataFrame, threshold_hours: int = 3, start_date: date = REPORTING_START
) -> DataFrame:
    """Find gaps over `threshold_hours` in which a vendor reported no pickups, valid or invalid."""
    pickups_df = raw_df.select(col("VendorID").alias("vendorid"), PICKUP_TIME).filter(
        col("vendorid").isNotNull()
        & (col(PICKUP_TIME) >= lit(start_date).cast("timestamp_ntz"))
    )
    return find_event_gaps(pickups_df, "vendorid", PICKUP_TIME, threshold_hours)
