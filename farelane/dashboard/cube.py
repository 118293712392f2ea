"""Pre-aggregated cube over the dashboard's three filter dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, grouping_id

from farelane.dashboard.panels import (
    Panels,
    join_pickup_zones,
    build_rollup_aggregates,
    build_trip_aggregates,
)
from farelane.dashboard.selection import Selection

CUBE_DIMENSIONS = ("pickup_date", "pickup_borough", "payment_type")


def build_cube(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Aggregate totals for every grouping set of date, borough and payment code.

    `subtotal_level` is a bitmask of the rolled-up dimensions (4, 2 and 1), distinguishing subtotals
    from null payment codes. Trips are pre-aggregated, so only base aggregates expand eightfold.
    """
    base_aggregates = (
        join_pickup_zones(facts, dimension)
        .groupBy(*CUBE_DIMENSIONS)
        .agg(*build_trip_aggregates())
    )
    subtotal_level = grouping_id().cast("int").alias("subtotal_level")
    cube = base_aggregates.cube(*CUBE_DIMENSIONS).agg(
        subtotal_level, *build_rollup_aggregates()
    )
    return cube.select("subtotal_level", *base_aggregates.columns)


def compute_kpis_from_cube(
    cube: DataFrame, selection: Selection = Selection()
) -> DataFrame:
    """Compute a selection's KPIs from the cube without scanning the fact table."""
    selected_aggregates = cube.filter(
        (col("subtotal_level") == 0)
        & selection.covers_day("pickup_date")
        & selection.covers_borough("pickup_borough")
        & selection.covers_payment("payment_type")
    )
    return Panels(selected_aggregates).kpi_summary()
