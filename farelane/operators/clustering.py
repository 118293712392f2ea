"""K-means clustering from a given initial assignment."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_min,
    avg,
    col,
    count_if,
    from_json,
    lit,
    map_entries,
    max_by,
    posexplode,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from farelane.sources.scratch import materialize, materialize_and_measure

# Floating-point tolerance for comparing squared distances.
_EPSILON = 1e-18


def refine_clusters(
    points: DataFrame, key: str, vector_col: str, cluster_col: str, k: int
) -> DataFrame:
    """Reassign points to the nearest centroid until convergence, and add their `distance` to it.

    `cluster_col` holds the initial assignment, numbered `0 .. k - 1`. The sum of squared distances
    never exceeds its initial value, which Spark's k-means cannot guarantee because it does its own
    initialization. An empty cluster is reseeded with the point farthest from its own centroid, so
    there are `k` clusters whenever there are `k` distinct points. Only the `k` centroids are
    collected to the driver.
    """
    points = materialize(points)
    while True:
        centroids = _compute_centroids(points, vector_col, cluster_col)
        if not centroids:
            return points.withColumn("distance", lit(0.0))
        if len(centroids) < k:
            farthest_point = max_by(
                vector_col,
                struct(
                    _squared_distance_to_centroid(vector_col, cluster_col, centroids),
                    key,
                ),
            )
            centroids[min(set(range(k)) - set(centroids))] = points.agg(
                farthest_point
            ).first()[0]

        distances_df = points.withColumns(
            {
                "_own": _squared_distance_to_centroid(
                    vector_col, cluster_col, centroids
                ),
                "_nearest": _nearest_centroid(vector_col, centroids),
            }
        )
        should_reassign = col("_nearest.gap") < col("_own") - _EPSILON
        assigned_df = distances_df.withColumns(
            {
                "_moved": should_reassign,
                cluster_col: when(should_reassign, col("_nearest.cluster")).otherwise(
                    col(cluster_col)
                ),
                "distance": sqrt("_own"),
            }
        ).drop("_own", "_nearest")
        points, metrics = materialize_and_measure(assigned_df, moved=count_if("_moved"))
        if not metrics["moved"]:
            return points.drop("_moved")


def _compute_centroids(
    points: DataFrame, vector_col: str, cluster_col: str
) -> dict[int, list[float]]:
    coordinates = (
        points.select(cluster_col, posexplode(vector_col).alias("axis", "coordinate"))
        .groupBy(cluster_col, "axis")
        .agg(avg("coordinate"))
    )
    centroids: dict[int, list[float]] = {}
    for cluster_id, _, coordinate in sorted(coordinates.collect()):
        centroids.setdefault(cluster_id, []).append(coordinate)
    return centroids


def _centroids_to_map(centroids: dict[int, list[float]]) -> Column:
    return from_json(lit(json.dumps(centroids)), "map<string,array<double>>")


def _squared_distance(vector_col: str, centroid: Column) -> Column:
    squared_diffs = zip_with(vector_col, centroid, lambda a, b: (a - b) * (a - b))
    return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)


def _squared_distance_to_centroid(
    vector_col: str, cluster_col: str, centroids: dict[int, list[float]]
) -> Column:
    return _squared_distance(
        vector_col, _centroids_to_map(centroids)[col(cluster_col).cast("string")]
    )


def _nearest_centroid(vector_col: str, centroids: dict[int, list[float]]) -> Column:
    def build_candidate(entry: Column) -> Column:
        squared_distance = _squared_distance(vector_col, entry["value"])
        return struct(
            squared_distance.alias("gap"), entry["key"].cast("int").alias("cluster")
        )

    return array_min(
        transform(map_entries(_centroids_to_map(centroids)), build_candidate)
    )
