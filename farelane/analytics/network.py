"""Graph analytics with locations as nodes and trip routes as edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from farelane.domain import ORDINARY_TRIP_SECONDS
from farelane.operators.communities import refine_communities
from farelane.operators.graph import shortest_paths, stationary_distribution
from farelane.operators.quantiles import exact_quantiles
from farelane.sources.scratch import materialize

# Probability that a cab picks up its next fare at its current location instead of relocating empty.
DAMPING_FACTOR = 0.85

# Minimum number of trips for a route's median duration to be considered reliable.
MIN_EDGE_TRIPS = 3

_EDGE_COLUMN_MAPPING = {"pu_location_id": "source", "do_location_id": "target"}


def compute_zone_pagerank(trips: DataFrame) -> DataFrame:
    """Compute each location's pickup count, dropoff count and PageRank (long-run share of cabs)."""
    edges = materialize(_count_trips_per_route(trips))
    node_stats = stationary_distribution(edges, DAMPING_FACTOR)
    for endpoint_col, count_col in (("source", "pickups"), ("target", "dropoffs")):
        counts = edges.groupBy(col(endpoint_col).alias("node")).agg(
            F.sum("weight").alias(count_col)
        )
        node_stats = node_stats.join(counts, "node", "left").fillna({count_col: 0})
    return node_stats.select(
        col("node").alias("location_id"), "pickups", "dropoffs", "score"
    )


def compute_shortest_travel_times(trips: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths over observed routes, weighted by median duration."""
    valid_trips = trips.withColumnsRenamed(_EDGE_COLUMN_MAPPING).filter(
        (col("source") != col("target"))
        & col("trip_duration_sec").between(*ORDINARY_TRIP_SECONDS)
    )
    durations = materialize(valid_trips.select("source", "target", "trip_duration_sec"))
    edges = exact_quantiles(
        durations, ["source", "target"], "trip_duration_sec", {"weight": 0.5}
    )
    return shortest_paths(edges.filter(col("n") >= MIN_EDGE_TRIPS)).select(
        col("source").alias("from_location_id"),
        col("target").alias("to_location_id"),
        col("distance").alias("best_seconds"),
        col("direct").alias("direct_seconds"),
    )


def detect_zone_communities(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Detect communities of locations that are densely connected by trips.

    Communities are initialized from the boroughs and only improving moves are applied, so the
    result always scores at least as well as grouping by borough.
    """
    initial_labels = zones.groupBy(col("location_id").alias("node")).agg(
        F.min("borough").alias("label")
    )
    communities = refine_communities(_count_trips_per_route(trips), initial_labels)
    return communities.withColumnsRenamed(
        {"node": "location_id", "degree": "trip_ends"}
    )


def _count_trips_per_route(trips: DataFrame) -> DataFrame:
    trips_by_route = trips.withColumnsRenamed(_EDGE_COLUMN_MAPPING).groupBy(
        "source", "target"
    )
    return trips_by_route.agg(count("*").alias("weight"))
