"""Builders for synthetic trip and zone test data."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from farelane.operators.frames import create_small_df
from farelane.schemas import RAW_TRIPS_SCHEMA, ZONE_LOOKUP_SCHEMA

ZONES = (
    (1, "Queens", "Airfield", "Airfield"),
    (2, "Manhattan", "Midtown", "Core"),
    (3, "Brooklyn", "Quay", "Outer"),
)

REVISIONS_SCHEMA = (
    "revision_id long, LocationID long, Borough string, Zone string, service_zone string, "
    "effective_date date"
)


def day(text: str) -> date:
    """Parse an ISO 8601 date."""
    return date.fromisoformat(text)


def moment(text: str) -> datetime:
    """Parse an ISO 8601 wall-clock timestamp."""
    return datetime.fromisoformat(text)


def record(
    pickup: str = "2023-01-10 08:00", seconds: float = 600, **overrides: object
) -> dict:
    """Build a valid raw trip record with `source_month` set to its pickup month, then apply `overrides`."""
    pickup_time = moment(pickup)
    defaults = {
        "VendorID": 1,
        "tpep_pickup_datetime": pickup_time,
        "tpep_dropoff_datetime": pickup_time + timedelta(seconds=seconds),
        "passenger_count": 1.0,
        "trip_distance": 2.0,
        "RatecodeID": 1.0,
        "store_and_fwd_flag": "N",
        "PULocationID": 1,
        "DOLocationID": 2,
        "payment_type": 1,
        "fare_amount": 10.0,
        "extra": 0.0,
        "mta_tax": 0.0,
        "tip_amount": 2.0,
        "tolls_amount": 0.0,
        "improvement_surcharge": 0.0,
        "total_amount": 12.0,
        "congestion_surcharge": 0.0,
        "airport_fee": 0.0,
        "source_month": pickup[:7],
    }
    assert overrides.keys() <= defaults.keys()
    return defaults | overrides


def make_trip_records(pickup_date: str, count: int, **overrides: object) -> list[dict]:
    """Build `count` distinct trip records with the same pickup date."""
    return [record(f"{pickup_date} 08:00", 600 + i, **overrides) for i in range(count)]


def make_raw_df(spark: SparkSession, *records: dict) -> DataFrame:
    """Create a raw trips DataFrame from `records`."""
    return create_small_df(
        spark, [tuple(trip.values()) for trip in records], RAW_TRIPS_SCHEMA
    )


def make_zone_lookup_df(spark: SparkSession, *zones: tuple) -> DataFrame:
    """Create a zone lookup DataFrame. The default zones pass all validation checks for `record`."""
    return create_small_df(spark, zones or ZONES, ZONE_LOOKUP_SCHEMA)


def make_zone_lookup_csv(*zones: tuple) -> str:
    """Return the zone lookup as CSV text with a header row, defaulting to `ZONES`."""
    rows = [ZONE_LOOKUP_SCHEMA.names, *(zones or ZONES)]
    return "".join(",".join(map(str, row)) + "\n" for row in rows)
