"""What the nightly run builds, and making it available to SQL."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from farelane.models.build import build_view_models
from farelane.warehouse import Warehouse


class Relation(NamedTuple):
    """How a relation is kept, what it is built from, and what a row of it is."""

    kind: str
    built_from: tuple[str, ...]
    description: str


# In dependency order.
RELATIONS = {
    "taxi_zone_lookup": Relation(
        "seed", (), "A line of the published list of locations."
    ),
    "stg_trips": Relation(
        "view", ("trips_raw",), "A typed, valid and unique trip with its key."
    ),
    "stg_zones": Relation(
        "view", ("taxi_zone_lookup",), "A location with a usable id and borough."
    ),
    "trips_enhanced": Relation(
        "view",
        ("stg_trips", "stg_zones"),
        "A trip with its zone names and derived measures.",
    ),
    "fct_trips": Relation(
        "table", ("trips_enhanced",), "A trip, stored under its pickup date."
    ),
    "dim_zones": Relation(
        "table", ("stg_zones",), "A zone with its borough-and-zone label."
    ),
    "daily_metrics": Relation(
        "table", ("fct_trips",), "A pickup day's trips, revenue and means."
    ),
    "agg_daily_stats": Relation(
        "table", ("daily_metrics",), "A day's metrics as published."
    ),
}


def register_views(raw: DataFrame, lookup: DataFrame) -> dict[str, DataFrame]:
    """Declare the models that are not stored as views of the session, and return them by name."""
    views = build_view_models(raw, lookup)
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return views


def register_tables(warehouse: Warehouse) -> None:
    """Declare the raw table, the lookup, the marts and their test results, as far as written."""
    tables = {
        name: warehouse.table(name)
        for name in (*RELATIONS, "trips_raw", "test_results")
    }
    written = {name: table.read() for name, table in tables.items() if table.exists()}
    for name, rows in written.items():
        rows.createOrReplaceTempView(name)
    if "trips_raw" in written and "taxi_zone_lookup" in written:
        register_views(written["trips_raw"], written["taxi_zone_lookup"])
