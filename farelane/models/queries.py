"""Model queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from farelane.dataset import Dataset
from farelane.models import build, marts
from farelane.models.staging import (
    NUMERIC_COLUMNS,
    stage_trips,
    stage_trips_with_all_details,
    typed_columns,
)
from farelane.warehouse import Warehouse


def stg_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed, validated row per trip, with its surrogate key."""
    return stage_trips_with_all_details(Dataset(spark, data_dir).raw)


def stg_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zones with a valid id and borough."""
    return Dataset(spark, data_dir).zones


def trips_enhanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enrichment columns and register the full rows as the `trips_enhanced` view."""
    data = Dataset(spark, data_dir)
    view = marts.build_enhanced_trips(
        stage_trips(data.raw, marts.FACT_DETAILS), data.zones
    )
    view.createOrReplaceTempView("trips_enhanced")
    # The added columns derive from the natural key, so no detail columns need to be shuffled.
    return marts.build_enhanced_trips(
        stage_trips(data.raw, details=()), data.zones
    ).select(
        "surrogate_key",
        "pu_zone",
        "do_zone",
        "pu_borough",
        "do_borough",
        "trip_duration_sec",
        "trip_speed_mph",
        "pickup_date",
        "pickup_hour",
        "trip_category",
    )


def fct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table partitioned by pickup date and read it back."""
    data = Dataset(spark, data_dir)
    return build.write_facts(Warehouse.scratch(spark), data.raw, data.lookup).read()


def dim_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the zone dimension and read it back."""
    return build.write_dimension(
        Warehouse.scratch(spark), Dataset(spark, data_dir).lookup
    ).read()


def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily metrics directly from raw records, sorted by day, without writing a mart."""
    return Dataset(spark, data_dir).daily_stats().orderBy("day")


def agg_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily mart and read it back."""
    trips = Dataset(spark, data_dir).trips(*marts.DAILY_DETAILS)
    return build.write_daily_stats(Warehouse.scratch(spark), trips).read()


def tolerant_cast_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast a text delivery's numeric columns to staging types; malformed values become null."""
    delivery = Dataset(spark, data_dir).table("trips_text")
    typed = typed_columns(delivery.schema)
    return delivery.select("record_id", *(typed[name] for name in NUMERIC_COLUMNS))
