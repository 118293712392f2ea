"""Build all models, either as lazy DataFrames or as warehouse tables."""

from pyspark.sql import DataFrame

from farelane.models import marts
from farelane.models.staging import (
    stage_trips,
    stage_zones,
    deduplicate_trips_in_time_order,
    valid_records,
)
from farelane.sources.tables import Table
from farelane.warehouse import Warehouse

MARTS = ("fct_trips", "dim_zones", "agg_daily_stats")


def build_view_models(raw: DataFrame, lookup: DataFrame) -> dict[str, DataFrame]:
    """Return the non-materialized models, keyed by name."""
    zones = stage_zones(lookup)
    return {
        "stg_trips": stage_trips(raw),
        "stg_zones": zones,
        "trips_enhanced": marts.build_enhanced_trips(
            stage_trips(raw, marts.FACT_DETAILS), zones
        ),
    }


def build_lazy_models(trips: DataFrame, zones: DataFrame) -> dict[str, DataFrame]:
    """Return the staged trips and zones and their marts, keyed by name, without writing them.

    The daily mart includes only the metrics whose source columns were staged.
    """
    facts = marts.build_trip_facts(trips, zones)
    return {
        "stg_trips": trips,
        "stg_zones": zones,
        "fct_trips": facts,
        "dim_zones": marts.build_zone_dimension(zones),
        "agg_daily_stats": marts.daily_stats(facts),
    }


def read_marts(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the three live marts from `warehouse`, keyed by name."""
    live = warehouse.live()
    return {name: live.table(name).read() for name in MARTS}


def stage_for_facts(raw: DataFrame) -> DataFrame:
    """Return valid, deduplicated trips in time order, with fact details but no surrogate key."""
    return deduplicate_trips_in_time_order(valid_records(raw), marts.FACT_DETAILS)


def write_facts(warehouse: Warehouse, raw: DataFrame, lookup: DataFrame) -> Table:
    """Stage raw records and overwrite the fact table with the resulting trips."""
    return write_staged_facts(warehouse, stage_for_facts(raw), lookup)


def write_staged_facts(
    warehouse: Warehouse, trips: DataFrame, lookup: DataFrame
) -> Table:
    """Overwrite the fact table from the output of `stage_for_facts`, without a shuffle."""
    return warehouse.facts.replace(marts.facts_by_date(trips, stage_zones(lookup)))


def write_dimension(warehouse: Warehouse, lookup: DataFrame) -> Table:
    """Overwrite the zone dimension."""
    return warehouse.dimension.replace(marts.build_zone_dimension(stage_zones(lookup)))


def write_daily_stats(warehouse: Warehouse, trips: DataFrame) -> Table:
    """Overwrite the daily metrics from `trips`, then copy that small table to the published mart.

    This keeps the previous mart available to readers while the trips are being aggregated.
    """
    metrics = warehouse.daily_metrics.replace(marts.daily_stats(trips))
    return warehouse.daily_stats.replace(metrics.read())
