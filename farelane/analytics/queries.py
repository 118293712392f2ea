"""Analytics queries over a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from farelane.analytics import estimates, flows, network, traffic, trends
from farelane.dataset import Dataset
from farelane.domain import REPORTING_START
from farelane.warehouse import Warehouse


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count, revenue and mean duration for each pair of boroughs."""
    return flows.aggregate_borough_flows(Dataset(spark, data_dir).facts("total_amount"))


def top_routes_per_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest routes per pickup borough, with revenue and median total amount."""
    dataset = Dataset(spark, data_dir)
    return flows.get_top_routes(dataset.trips("total_amount"), dataset.zones)


def route_fare_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline fare for each route, excluding outliers."""
    return flows.route_fare_norms(Dataset(spark, data_dir).trips("fare_amount"))


def trip_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly mix of short, medium and long trips, with revenue, fares and tip rates."""
    extra_cols = ("total_amount", "payment_type", "fare_amount", "tip_amount")
    return trends.compute_category_mix(Dataset(spark, data_dir).trips(*extra_cols))


def monthly_zone_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all pickup locations by monthly revenue, with a month-over-month comparison."""
    return trends.monthly_zone_ranking(Dataset(spark, data_dir).trips("total_amount"))


def borough_revenue_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per borough, using the zone definitions effective on each day."""
    dataset = Dataset(spark, data_dir)
    revisions = dataset.table("zone_revisions")
    return trends.compute_borough_revenue_as_of(
        dataset.trips("total_amount"), dataset.zones, revisions
    )


def zone_daily_stats(
    spark: SparkSession,
    data_dir: str,
    first: date = REPORTING_START,
    last: date = date(2023, 3, 31),
) -> DataFrame:
    """Return a gap-filled daily time series for each pickup location."""
    return trends.zone_daily_stats(
        Dataset(spark, data_dir).trips("total_amount"), first, last
    )


def speed_by_hour_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact speed percentiles per pickup borough and hour of day."""
    dataset = Dataset(spark, data_dir)
    return traffic.compute_speed_quantiles(dataset.trips(), dataset.zones)


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily peak number of concurrent trips per pickup borough."""
    dataset = Dataset(spark, data_dir)
    return traffic.compute_peak_concurrent_trips(dataset.trips(), dataset.zones)


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's PageRank in the graph of observed trips."""
    return network.compute_zone_pagerank(Dataset(spark, data_dir).trips())


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest travel times between all locations, allowing multi-hop paths."""
    return network.compute_shortest_travel_times(Dataset(spark, data_dir).trips())


def zone_flow_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect zone communities: service areas within which most trips start and end."""
    dataset = Dataset(spark, data_dir)
    return network.detect_zone_communities(dataset.trips(), dataset.zones)


def approx_trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of total amount, distance and duration per pickup borough."""
    dataset = Dataset(spark, data_dir)
    return estimates.estimate_trip_quantiles(
        dataset.trips("total_amount"), dataset.zones
    )


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trip counts per delivery and overall from stored HLL sketches."""
    sketches = estimates.build_delivery_sketches(Dataset(spark, data_dir).raw)
    return estimates.estimate_distinct_trips(
        Warehouse.scratch(spark).store("delivery_sketches", sketches)
    )


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing 7-day distinct route counts from stored HLL sketches."""
    sketches = estimates.build_route_sketches(Dataset(spark, data_dir).raw)
    return estimates.estimate_distinct_routes(
        Warehouse.scratch(spark).store("route_sketches", sketches)
    )


def approx_kpi_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate revenue KPIs per pickup borough from a stored sample."""
    dataset = Dataset(spark, data_dir)
    sample = estimates.build_preview_sample(
        dataset.facts("total_amount", "payment_type"), dataset.dimension
    )
    return estimates.estimate_kpis(
        Warehouse.scratch(spark).store("preview_sample", sample)
    )
