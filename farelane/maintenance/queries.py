"""Maintenance queries over an input directory. Each builds a mart, then updates it in place."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from farelane.dataset import Dataset
from farelane.functions.labels import first_matching_label
from farelane.ingest.conform import union_deliveries
from farelane.maintenance import comparison, daily, deliveries, facts, zones
from farelane.models.build import write_daily_stats, write_dimension, write_facts
from farelane.models.enrichment import pickup_date
from farelane.models.marts import DAILY_DETAILS, FACT_DETAILS
from farelane.models.staging import TRIP_NATURAL_KEY, surrogate_key
from farelane.operators.joins import look_up
from farelane.sources.scratch import materialize
from farelane.warehouse import Warehouse


def fct_trips_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the next delivery and return the fact table with each trip's merge action."""
    data = Dataset(spark, data_dir)
    table = write_facts(Warehouse.scratch(spark), data.raw, data.lookup)
    changes = facts.merge_delivery(table, data.table("trips_delta"), data.zones)
    return facts.with_merge_actions(table.read(), changes).select(
        "surrogate_key",
        "pickup_date",
        "pu_borough",
        "passenger_count",
        "payment_type",
        "fare_amount",
        "tip_amount",
        "total_amount",
        "action",
    )


def agg_daily_stats_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the next delivery and return the daily mart with each day's merge action."""
    data = Dataset(spark, data_dir)
    mart = Warehouse.scratch(spark).daily_stats.replace(data.daily_stats())
    return daily.merge_delivery(
        mart, data.trips(*DAILY_DETAILS), data.table("trips_delta")
    )


def dim_zones_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the zone revisions and return the dimension with each zone's merge action."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    write_dimension(warehouse, data.lookup)
    return zones.merge_revisions(warehouse, data.table("zone_revisions"))


def fct_zone_relabel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate zone revisions to the fact table and return the trips whose zone names changed."""
    data = Dataset(spark, data_dir)
    table = write_facts(Warehouse.scratch(spark), data.raw, data.lookup)
    revised = zones.apply_revisions(data.dimension, data.table("zone_revisions"))
    return facts.relabel_zones(table, materialize(revised))


def fct_date_backfill(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2023, 3, 25),
    last: date = date(2023, 3, 31),
) -> DataFrame:
    """Backfill a date range from all deliveries and return a per-date summary of the fact table."""
    data = Dataset(spark, data_dir)
    table = write_facts(Warehouse.scratch(spark), data.raw, data.lookup)
    return facts.backfill(
        table, [data.raw, data.table("trips_delta")], data.zones, first, last
    )


def fct_rebuild_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips that a full fact rebuild with the next delivery would insert or update."""
    data = Dataset(spark, data_dir)
    combined_raw = union_deliveries(
        {"trips_raw": data.raw, "next": data.table("trips_delta")}
    )
    live = write_facts(Warehouse.scratch(spark), data.raw, data.lookup)
    candidate = write_facts(Warehouse.scratch(spark), combined_raw, data.lookup)
    return comparison.diff_trips(live.read(), candidate.read())


def withdraw_delivery(
    spark: SparkSession, data_dir: str, month: str = "2023-03"
) -> DataFrame:
    """Roll back a delivery and return each trip's action with its day's updated metrics."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    raw = union_deliveries(
        {"trips_raw": data.raw, "2023-04": data.table("trips_delta")}
    )
    table = write_facts(warehouse, warehouse.raw_trips.replace(raw).read(), data.lookup)
    write_dimension(warehouse, data.lookup)
    write_daily_stats(warehouse, table.read())
    # With the zones unchanged, all other fact columns are determined by the natural key.
    before = materialize(
        table.read().select(*TRIP_NATURAL_KEY, *FACT_DETAILS), compact=True
    )

    deliveries.withdraw_delivery(warehouse, month)

    actions = {"removed": col("is").isNull(), "replaced": col("is") != col("was")}
    trips = comparison.compare_trip_details(before, table.read()).select(
        surrogate_key(),
        pickup_date().alias("pickup_date"),
        first_matching_label(actions, default="kept").alias("action"),
        "is.payment_type",
        "is.fare_amount",
        "is.total_amount",
    )
    aliases = {
        "trips": "day_trips",
        "revenue": "day_revenue",
        "avg_trips_7d_ma": "day_trips_7d_ma",
    }
    joined = look_up(
        trips, warehouse.daily_stats.read(), ("pickup_date", "day"), aliases
    )
    return joined.select(*trips.columns, *aliases.values())
