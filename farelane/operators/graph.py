"""PageRank and shortest paths over edges with the columns `source`, `target` and `weight`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    least,
    lit,
    struct,
    when,
)

from farelane.operators.joins import broadcast_if_small
from farelane.sources.scratch import materialize, materialize_and_measure

_STEPS_PER_CHECK = 8


def stationary_distribution(
    edges: DataFrame, damping: float, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the weighted PageRank `score` of each `node` by power iteration.

    With probability `damping` the random walk follows an edge chosen by weight. Otherwise, or at a
    dangling node, it teleports to any node. Scores are within `tolerance` of their limit in L1 norm.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    transitions = materialize(_build_transitions(materialize(edges), damping))
    scores = transitions.filter(col("source").isNull()).select(
        col("target").alias("node"), col("chance").alias("score")
    )
    while True:
        for _ in range(_STEPS_PER_CHECK):
            scores = _power_iteration_step(scores, transitions)
        scores, metrics = materialize_and_measure(
            scores, moved=F.sum(F.abs(col("score") - col("previous")))
        )
        if (metrics["moved"] or 0.0) <= tolerance * (1 - damping):
            break
    node_scores = scores.filter(col("node").isNotNull())
    total_score = node_scores.agg(F.sum("score")).scalar()
    return node_scores.select("node", (col("score") / total_score).alias("score"))


def _build_transitions(edges: DataFrame, damping: float) -> DataFrame:
    """Build transition probabilities (`chance`), routing teleports through a null hub node.

    The hub needs two transitions per node instead of one per pair of nodes, and leaves the relative
    scores of real nodes unchanged. Every node also has a self-loop, possibly with zero probability,
    which carries its previous score through an iteration.
    """
    endpoints = array(
        struct(col("source").alias("node"), col("weight").cast("double").alias("out")),
        struct(col("target").alias("node"), lit(0.0).alias("out")),
    )
    nodes = (
        edges.select(inline(endpoints)).groupBy("node").agg(F.sum("out").alias("out"))
    )
    node = col("node")
    hub = lit(None).cast(edges.schema["source"].dataType)

    def build_transition(source, target, probability, carries_score=False):
        return struct(
            source.alias("source"),
            target.alias("target"),
            probability.alias("chance"),
            lit(carries_score).alias("stays"),
        )

    edge_transitions = edges.join(
        broadcast_if_small(nodes), col("source") == node
    ).select(
        inline(
            array(
                build_transition(
                    node, col("target"), damping * col("weight") / col("out")
                )
            )
        )
    )
    synthetic_transitions = array(
        build_transition(node, hub, when(col("out") > 0, 1 - damping).otherwise(1.0)),
        build_transition(hub, node, 0.5 / col("nodes")),
        build_transition(hub, hub, 0.5 / col("nodes"), carries_score=True),
        build_transition(node, node, lit(0.0), carries_score=True),
    )
    nodes_with_count = nodes.withColumn("nodes", nodes.agg(count("*")).scalar())
    return edge_transitions.unionByName(
        nodes_with_count.select(inline(synthetic_transitions))
    )


def _power_iteration_step(scores: DataFrame, transitions: DataFrame) -> DataFrame:
    return (
        scores.join(
            broadcast_if_small(transitions), col("node").eqNullSafe(col("source"))
        )
        .groupBy(col("target").alias("node"))
        .agg(
            F.sum(col("score") * col("chance")).alias("score"),
            coalesce(F.max(when(col("stays"), col("score"))), lit(0.0)).alias(
                "previous"
            ),
        )
    )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the shortest-path `distance` for each pair of distinct nodes connected by a path.

    Weights must be non-negative. `direct` holds the weight of the pair's direct edge, if any. Each
    iteration extends by one edge only the paths that improved in the previous iteration.
    """
    has_distinct_endpoints = col("source") != col("target")
    paths = materialize(
        edges.filter(has_distinct_endpoints)
        .groupBy("source", "target")
        .agg(F.min("weight").alias("direct"))
        .withColumns({"distance": col("direct"), "improved": lit(True)})
    )
    next_hops = paths.select(
        col("source").alias("via"), "target", col("direct").alias("weight")
    )
    while True:
        candidate_paths = (
            paths.filter("improved")
            .select("source", col("target").alias("via"), "distance")
            .repartition("source")
            .join(broadcast_if_small(next_hops), "via")
            .filter(has_distinct_endpoints)
            .select(
                "source", "target", (col("distance") + col("weight")).alias("offer")
            )
        )
        min_distance = least(F.min("distance"), F.min("offer"))
        paths, metrics = materialize_and_measure(
            paths.unionByName(candidate_paths, allowMissingColumns=True)
            .groupBy("source", "target")
            .agg(
                F.min("direct").alias("direct"),
                min_distance.alias("distance"),
                (~min_distance.eqNullSafe(F.min("distance"))).alias("improved"),
            ),
            improved=count_if("improved"),
        )
        if not metrics["improved"]:
            return paths.drop("improved")
