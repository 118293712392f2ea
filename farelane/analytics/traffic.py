"""Trip speed and concurrency metrics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from farelane.domain import MAX_TRIP_SECONDS
from farelane.functions.numbers import is_finite
from farelane.models.enrichment import with_pickup_borough
from farelane.operators.intervals import daily_peak_overlap
from farelane.operators.quantiles import exact_quantiles
from farelane.schemas import DROPOFF_TIME, PICKUP_TIME
from farelane.sources.scratch import materialize

SPEED_QUANTILES = {"p10_mph": 0.1, "median_mph": 0.5, "p90_mph": 0.9}


def compute_speed_quantiles(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute exact speed quantiles per pickup borough and hour of day, including outliers."""
    valid_trips = trips.filter(
        is_finite(col("trip_distance")) & (col(DROPOFF_TIME) > col(PICKUP_TIME))
    )
    group_cols = ["pickup_borough", "pickup_hour"]
    speeds = materialize(
        with_pickup_borough(valid_trips, zones).select(*group_cols, "trip_speed_mph")
    )
    quantiles = exact_quantiles(speeds, group_cols, "trip_speed_mph", SPEED_QUANTILES)
    return quantiles.withColumnRenamed("n", "trips")


def compute_peak_concurrent_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute daily peak concurrent trips (the number of cabs required) per pickup borough."""
    duration_sec = col("trip_duration_sec")
    valid_trips = trips.filter((duration_sec > 0) & (duration_sec <= MAX_TRIP_SECONDS))
    interval_cols = ("pickup_borough", PICKUP_TIME, DROPOFF_TIME)
    intervals = materialize(
        with_pickup_borough(valid_trips, zones).select(*interval_cols)
    )
    return daily_peak_overlap(intervals, *interval_cols).withColumnRenamed(
        "peak", "peak_trips"
    )
