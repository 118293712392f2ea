"""The marts: trip facts, the zone dimension and daily statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat, count, lit

from farelane.models.enrichment import enrich_trips, with_measures
from farelane.models.packing import pack_trips, unpack_trips
from farelane.models.staging import (
    TRIP_DETAILS,
    TRIP_NATURAL_KEY,
    order_columns_for_shuffle,
    with_surrogate_key,
    surrogate_key,
)
from farelane.operators.frames import rebalance_by
from farelane.operators.series import moving_average
from farelane.schemas import DROPOFF_TIME, PICKUP_TIME

# The columns of the fact table, in schema order.
FACT_COLUMNS = (
    "surrogate_key",
    "vendorid",
    PICKUP_TIME,
    DROPOFF_TIME,
    "pickup_date",
    "pickup_hour",
    "passenger_count",
    "trip_distance",
    "rate_code_id",
    "pu_location_id",
    "do_location_id",
    "pu_zone",
    "do_zone",
    "pu_borough",
    "do_borough",
    "payment_type",
    "fare_amount",
    "tip_amount",
    "total_amount",
    "trip_duration_sec",
    "trip_speed_mph",
    "trip_category",
)

# The detail columns that staging must provide for the fact table and for the daily mart.
FACT_DETAILS = tuple(name for name in TRIP_DETAILS if name in FACT_COLUMNS)
DAILY_DETAILS = ("total_amount", "fare_amount", "tip_amount")

ZONE_NAME_COLUMNS = ("pu_zone", "pu_borough", "do_zone", "do_borough")

MOVING_AVERAGE_ROWS = 7


def build_enhanced_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Enrich `trips` and select the available fact columns, plus the duration as an interval."""
    enriched = enrich_trips(trips, zones)
    return enriched.select(
        *(c for c in FACT_COLUMNS if c in enriched.columns), "trip_duration"
    )


def build_trip_facts(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Build fact rows from staged trips."""
    return build_enhanced_trips(trips, zones).drop("trip_duration")


def arrange_for_write(trips: DataFrame) -> DataFrame:
    """Rebalance `trips` by pickup date and sort each partition by time for the fact table write."""
    rebalanced = unpack_trips(rebalance_by(pack_trips(trips), "pickup_date")).select(
        trips.columns
    )
    return rebalanced.sortWithinPartitions("pickup_date", PICKUP_TIME)


def facts_by_date(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Build write-ready fact rows from trips already sorted by time or partitioned by date.

    Keys, measures and zone names are added only here, which keeps them out of the shuffle.
    """
    return build_trip_facts(with_surrogate_key(trips), zones)


def drop_derived_columns(facts: DataFrame) -> DataFrame:
    """Drop the surrogate key and measures before a shuffle, as they dominate the row size."""
    columns = ["pickup_date", *ZONE_NAME_COLUMNS, *TRIP_NATURAL_KEY, *FACT_DETAILS]
    return facts.select(order_columns_for_shuffle(columns))


def restore_derived_columns(pruned: DataFrame) -> DataFrame:
    """Recompute the fact columns removed by `drop_derived_columns`."""
    return (
        with_measures(pruned)
        .withColumn("surrogate_key", surrogate_key())
        .select(*FACT_COLUMNS)
    )


def zone_label() -> Column:
    """Return the `Borough - Zone` label, or null if the zone has no name."""
    return concat("borough", lit(" - "), "zone").alias("borough_zone_name")


def build_zone_dimension(zones: DataFrame) -> DataFrame:
    """Return the distinct staged zones with their labels."""
    return zones.select(
        "location_id", "borough", "zone", "service_zone", zone_label()
    ).distinct()


def aggregate_daily_totals(trips: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate by pickup date: trip count, metrics whose source column exists and `extra_aggs`."""
    metrics = {
        "total_amount": F.sum("total_amount").alias("revenue"),
        "fare_amount": avg("fare_amount").alias("avg_fare"),
        "tip_amount": avg("tip_amount").alias("avg_tip"),
    }
    return trips.groupBy(col("pickup_date").alias("day")).agg(
        count("*").alias("trips"),
        *(metric for column, metric in metrics.items() if column in trips.columns),
        *extra_aggs,
    )


def with_moving_average(days: DataFrame) -> DataFrame:
    """Add the trailing seven-row moving average of trip counts. Missing dates are not filled."""
    return days.withColumn(
        "avg_trips_7d_ma", moving_average("trips", "day", MOVING_AVERAGE_ROWS)
    )


def daily_stats(trips: DataFrame) -> DataFrame:
    """Build the daily mart from trips with a `pickup_date` column."""
    return with_moving_average(aggregate_daily_totals(trips))
