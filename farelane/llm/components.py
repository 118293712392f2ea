"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from farelane.llm.runtime import materialize_and_count_rows
from farelane.operators.joins import join_skewed


def connected_components(edges: DataFrame) -> tuple[DataFrame, int]:
    """Return a (`node`, `root`) row per non-root node in `edges` (`a`, `b`), and the row count.

    The root is the smallest node in the component. The number of iterations is polylogarithmic in
    the component size, and a node's neighbours are never collected into a single task.
    """
    oriented = edges.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    links, num_edges = materialize_and_count_rows(
        oriented.filter("node != root").distinct()
    )
    while num_edges and not _is_star_forest(links):
        links, num_edges = materialize_and_count_rows(_large_star(links, num_edges))
        links, num_edges = materialize_and_count_rows(_small_star(links, num_edges))
    return links, num_edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    nodes = edges.select(posexplode(array("root", "node")).alias("points", "node"))
    degrees = nodes.groupBy("node").agg(
        F.max("points").alias("points"), count("*").alias("links")
    )
    return degrees.filter("points = 1 AND links > 1").count() == 0


def _large_star(edges: DataFrame, num_edges: int) -> DataFrame:
    """Point the larger neighbours of each node to its smallest neighbour."""
    min_roots = _min_root_per_node(edges).withColumnRenamed("node", "root")
    joined = join_skewed(edges, min_roots, "root", num_edges, "left")
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame, num_edges: int) -> DataFrame:
    """Point each node and its smaller neighbours to the smallest of them."""
    source = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined = join_skewed(edges, _min_root_per_node(edges), "node", num_edges)
    return joined.select(source.alias("node"), col("lowest").alias("root")).distinct()


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))
