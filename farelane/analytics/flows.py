"""Origin-destination trip volumes and fares, by borough pair and by route."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, when

from farelane.models.enrichment import with_pickup_borough
from farelane.operators.clipping import sigma_clip
from farelane.operators.joins import broadcast_if_small
from farelane.operators.quantiles import exact_quantiles
from farelane.operators.ranking import share_of, top_k
from farelane.schemas import ROUTE
from farelane.sources.scratch import materialize


def aggregate_borough_flows(facts: DataFrame) -> DataFrame:
    """Aggregate trips, revenue and mean positive duration by borough pair, keeping null keys."""
    duration_sec = col("trip_duration_sec")
    flows = facts.groupBy("pu_borough", "do_borough").agg(
        count("*").alias("trips"),
        F.sum("total_amount").alias("revenue"),
        avg(when(duration_sec > 0, duration_sec)).alias("avg_duration_sec"),
    )
    return flows.withColumn("share_of_origin", share_of("trips", within=["pu_borough"]))


def get_top_routes(trips: DataFrame, zones: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` busiest routes per pickup borough, computing medians only for those routes."""
    trip_amounts = materialize(trips.select(*ROUTE, "total_amount"))
    routes = trip_amounts.groupBy(*ROUTE).agg(
        count("*").alias("trips"), F.sum("total_amount").alias("revenue")
    )
    routes_with_borough = with_pickup_borough(routes, zones)
    top_routes = materialize(
        top_k(routes_with_borough, [desc("trips"), *ROUTE], k, ["pickup_borough"])
    )
    top_route_trips = trip_amounts.join(
        broadcast_if_small(top_routes), list(ROUTE), "left_semi"
    )
    medians = exact_quantiles(
        top_route_trips, ROUTE, "total_amount", {"median_total": 0.5}
    )
    return top_routes.join(medians, list(ROUTE)).select(
        "pickup_borough", "position", *ROUTE, "trips", "revenue", "median_total"
    )


def route_fare_norms(
    trips: DataFrame, sigmas: float = 3.0, tolerance: float = 0.01
) -> DataFrame:
    """Compute each route's baseline fare, removing outliers by iterative sigma clipping.

    The one-cent `tolerance` prevents rounding errors from clipping trips on flat-fare routes.
    """
    return sigma_clip(
        trips, ROUTE, "fare_amount", sigmas, tolerance
    ).withColumnsRenamed(
        {
            "n": "trips",
            "kept": "kept_trips",
            "mean": "usual_fare",
            "lowest": "lowest_fare",
            "highest": "highest_fare",
            "passes": "rounds",
        }
    )
