"""Dashboard queries over a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from farelane.dashboard import cube, panels, requests
from farelane.dashboard.panels import Panels
from farelane.dashboard.selection import Selection
from farelane.dataset import Dataset
from farelane.models.build import write_facts
from farelane.schemas import PICKUP_TIME
from farelane.warehouse import Warehouse

# Trip detail columns that the dashboard needs for the fact table and for the daily mart.
_DETAIL_COLUMNS = ("total_amount", "passenger_count", "payment_type")
_TREND_DETAIL_COLUMNS = ("total_amount",)

# Default selection for drill-down queries.
FEBRUARY_CASH_AND_DISPUTES = Selection(
    start=date(2023, 2, 1),
    end=date(2023, 2, 28),
    boroughs=("Brooklyn", "Queens"),
    payment_methods=("Cash", "Dispute"),
)


def kpi_summary(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Return passengers, miles, revenue, mean total amount and trip count for a selection."""
    return _build_panels(spark, data_dir, selection).kpi_summary()


def daily_trend(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Return the trip count and revenue for each selected day."""
    return panels.get_daily_trend(
        Dataset(spark, data_dir).daily_stats(_TREND_DETAIL_COLUMNS), selection
    )


def top_zones(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Return the top ten pickup zones by revenue for a selection."""
    return _build_panels(spark, data_dir, selection).top_zones()


def payment_breakdown(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Return the breakdown of trips by payment method for a selection."""
    return _build_panels(spark, data_dir, selection).payment_breakdown()


def demand_by_hour_borough(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Return trip counts by hour of day and pickup borough for a selection."""
    return _build_panels(spark, data_dir, selection).demand()


def demand_matrix(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Return the demand heat map for a selection, with hours as rows and boroughs as columns."""
    return _build_panels(spark, data_dir, selection).demand_matrix()


def filter_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the available filter options: boroughs, payment methods and date bounds."""
    dataset = Dataset(spark, data_dir)
    return panels.filter_domains(dataset.dimension, dataset.daily_stats(details=()))


def filtered_trips(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = FEBRUARY_CASH_AND_DISPUTES,
) -> DataFrame:
    """Write the fact table and return the matching trips, scanning only the selected dates."""
    dataset = Dataset(spark, data_dir)
    facts = write_facts(Warehouse.scratch(spark), dataset.raw, dataset.lookup).read()
    return panels.filter_trips_by_selection(facts, dataset.dimension, selection).select(
        "surrogate_key", PICKUP_TIME, "pickup_zone", "payment_type", "total_amount"
    )


def requests_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs for each logged request."""
    return requests.kpi_per_request(*_load_star_schema_and_requests(spark, data_dir))


def requests_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily trip counts and revenue for each logged request."""
    dataset = Dataset(spark, data_dir)
    requests_df = dataset.table("dashboard_requests")
    return requests.compute_trend_per_request(
        dataset.daily_stats(_TREND_DETAIL_COLUMNS), requests_df
    )


def requests_top_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten pickup zones by revenue for each logged request."""
    return requests.top_zones_per_request(
        *_load_star_schema_and_requests(spark, data_dir)
    )


def requests_payment_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the breakdown of trips by payment method for each logged request."""
    return requests.payments_per_request(
        *_load_star_schema_and_requests(spark, data_dir)
    )


def requests_demand_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the demand heat map for each logged request."""
    return requests.demand_per_request(*_load_star_schema_and_requests(spark, data_dir))


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a cube of totals and subtotals by date, borough and payment code, and read it back."""
    dataset = Dataset(spark, data_dir)
    cube_df = cube.build_cube(dataset.facts(*_DETAIL_COLUMNS), dataset.dimension)
    return Warehouse.scratch(spark).store("dashboard_cube", cube_df)


def cube_kpi_summary(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = FEBRUARY_CASH_AND_DISPUTES,
) -> DataFrame:
    """Return the KPIs for a selection, computed from the materialized cube."""
    return cube.compute_kpis_from_cube(dashboard_cube(spark, data_dir), selection)


def _build_panels(spark: SparkSession, data_dir: str, selection: Selection) -> Panels:
    dataset = Dataset(spark, data_dir)
    return Panels.select(dataset.facts(*_DETAIL_COLUMNS), dataset.dimension, selection)


def _load_star_schema_and_requests(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    dataset = Dataset(spark, data_dir)
    return (
        dataset.facts(*_DETAIL_COLUMNS),
        dataset.dimension,
        dataset.table("dashboard_requests"),
    )
