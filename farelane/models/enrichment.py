"""Enrich trips with derived measures and with pickup and dropoff zone names."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, hour

from farelane.domain import ORDINARY_TRIP_MAX_MILES, ORDINARY_TRIP_SECONDS
from farelane.functions.clock import SECONDS_PER_HOUR, seconds_between
from farelane.functions.labels import first_matching_label
from farelane.functions.numbers import ieee_divide
from farelane.operators.joins import look_up
from farelane.schemas import DROPOFF_TIME, PICKUP_TIME

# A trip is short below SHORT_TRIP_MILES and long at or above LONG_TRIP_MILES.
SHORT_TRIP_MILES = 1
LONG_TRIP_MILES = 10

# Column prefixes for the pickup and dropoff locations.
TRIP_ENDS = {"pickup": "pu", "dropoff": "do"}


def pickup_date() -> Column:
    """Return the pickup timestamp cast to a date."""
    return col(PICKUP_TIME).cast("date")


def with_measures(trips: DataFrame) -> DataFrame:
    """Add duration, speed, pickup date and hour, and the distance category.

    Existing measure columns are not recomputed, so Spark retains any known sort order on them.
    """
    existing = set(trips.columns)
    return trips.withColumns(
        {name: c for name, c in _measures().items() if name not in existing}
    )


@cache
def _measures() -> dict[str, Column]:
    pickup = col(PICKUP_TIME)
    dropoff = col(DROPOFF_TIME)
    miles = col("trip_distance")
    seconds = seconds_between(pickup, dropoff)
    categories = {
        "Short Trip": miles < SHORT_TRIP_MILES,
        "Long Trip": miles >= LONG_TRIP_MILES,
    }
    return {
        "trip_duration": dropoff - pickup,
        "trip_duration_sec": seconds,
        "trip_speed_mph": ieee_divide(miles, seconds / SECONDS_PER_HOUR),
        "pickup_date": pickup_date(),
        "pickup_hour": hour(pickup),
        "trip_category": first_matching_label(categories, default="Medium Trip"),
    }


def is_plausible_trip() -> Column:
    """Return a filter that excludes distance and duration outliers from analysis."""
    miles = col("trip_distance")
    seconds = col("trip_duration_sec")
    return (miles <= ORDINARY_TRIP_MAX_MILES) & seconds.between(*ORDINARY_TRIP_SECONDS)


def with_zone_names(
    trips: DataFrame, zones: DataFrame, columns: Sequence[str] = ("zone", "borough")
) -> DataFrame:
    """Add pickup and dropoff zone `columns` as `pu_...` and `do_...`; null if no zone matches."""
    for prefix in TRIP_ENDS.values():
        aliases = {name: f"{prefix}_{name}" for name in columns}
        trips = look_up(trips, zones, (f"{prefix}_location_id", "location_id"), aliases)
    return trips


def with_pickup_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add `pickup_borough`, dropping trips with no matching pickup zone."""
    join_keys = ("pu_location_id", "location_id")
    return look_up(trips, zones, join_keys, {"borough": "pickup_borough"}, how="inner")


def enrich_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add derived measures and zone names to staged trips."""
    return with_zone_names(with_measures(trips), zones)
