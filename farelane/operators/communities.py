"""Community detection by weighted modularity optimization."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
)

from farelane.operators.joins import broadcast_if_small
from farelane.sources.scratch import materialize_and_measure


def refine_communities(
    edges: DataFrame, initial_labels: DataFrame, min_gain: float = 1e-6
) -> DataFrame:
    """Reassign nodes until no single move improves modularity by more than `min_gain`.

    `edges` has `source`, `target` and a positive `weight`; direction and self-loops are ignored.
    `initial_labels` gives each `node` at most one `label` of any type, and unlabelled nodes start
    in one shared community. The result has each non-isolated `node`, its weighted `degree`, and
    its `community`, identified by the community's minimum node.

    All improving moves are applied in parallel. If they conflict and modularity does not improve,
    the step is retried with fewer nodes, down to the single best move, whose gain is guaranteed.
    Modularity therefore increases monotonically, and the result is deterministic.
    """
    symmetric_edges, graph_metrics = materialize_and_measure(
        _build_symmetric_edges(edges), weight=F.sum("weight")
    )
    degrees = symmetric_edges.groupBy("node").agg(F.sum("weight").alias("degree"))
    assignments = _relabel_by_min_node(
        degrees.join(initial_labels, "node", "left"), "label"
    )
    if not graph_metrics["weight"]:
        return assignments

    current_df, metrics = _find_best_moves(
        symmetric_edges, assignments, graph_metrics["weight"]
    )
    move_fraction = 1.0
    while metrics["best_gain"] > min_gain:
        can_move = col("node") == metrics["best_node"]
        if move_fraction * metrics["nodes"] >= 1:
            sampling_hash = F.abs(xxhash64("node", "community") / 2.0**63)
            can_move |= (col("gain") > min_gain) & (sampling_hash <= move_fraction)
        new_community = when(can_move, col("preferred")).otherwise(col("community"))
        candidate_df, candidate_metrics = _find_best_moves(
            symmetric_edges,
            current_df.select("node", "degree", new_community.alias("community")),
            graph_metrics["weight"],
        )
        if candidate_metrics["modularity"] > metrics["modularity"] + min_gain / 2:
            current_df = candidate_df
            metrics = candidate_metrics
            move_fraction = 1.0
        else:
            move_fraction /= 4
    return _relabel_by_min_node(current_df, "community")


def _build_symmetric_edges(edges: DataFrame) -> DataFrame:
    """Symmetrize edges, adding zero-weight self-loops so each node's own community is scored."""
    source = col("source")
    target = col("target")
    weight = col("weight")
    directed_edges = [(source, target, weight), (target, source, weight)]
    self_loops = [(source, source, weight * 0), (target, target, weight * 0)]
    edge_structs = (
        struct(
            node.alias("node"),
            neighbour.alias("neighbour"),
            edge_weight.alias("weight"),
        )
        for node, neighbour, edge_weight in directed_edges + self_loops
    )
    return (
        edges.filter(source != target)
        .select(inline(array(*edge_structs)))
        .groupBy("node", "neighbour")
        .agg(F.sum("weight").alias("weight"))
    )


def _relabel_by_min_node(assignments: DataFrame, label_col: str) -> DataFrame:
    min_nodes = assignments.groupBy(col(label_col).alias("_label")).agg(
        F.min("node").alias("_lowest")
    )
    return assignments.join(min_nodes, col(label_col).eqNullSafe(col("_label"))).select(
        "node", "degree", col("_lowest").alias("community")
    )


def _find_best_moves(
    symmetric_edges: DataFrame, assignments: DataFrame, total_weight: float
) -> tuple[DataFrame, dict]:
    """Return each node's `preferred` community and modularity `gain`, plus graph-level metrics."""
    neighbours = assignments.select(
        col("node").alias("neighbour"), col("community").alias("group")
    )
    volumes = assignments.groupBy(col("community").alias("group")).agg(
        F.sum("degree").alias("volume")
    )
    node_community_weights = (
        symmetric_edges.join(broadcast_if_small(neighbours), "neighbour")
        .groupBy("node", "group")
        .agg(F.sum("weight").alias("tie"))
        .join(broadcast_if_small(volumes), "group")
        .join(broadcast_if_small(assignments), "node")
    )
    is_current_community = col("group") == col("community")
    degree_fraction = col("degree") / total_weight
    volume_without_node = col("volume") - when(
        is_current_community, col("degree")
    ).otherwise(0)
    affinity = (col("tie") - degree_fraction * volume_without_node) / total_weight
    current_affinity = F.max(when(is_current_community, affinity))
    best_moves = node_community_weights.groupBy("node", "degree", "community").agg(
        min_by("group", struct(-affinity, "group")).alias("preferred"),
        (2 * (F.max(affinity) - current_affinity)).alias("gain"),
        (current_affinity - degree_fraction * degree_fraction).alias("contribution"),
    )
    return materialize_and_measure(
        best_moves,
        nodes=count("*"),
        modularity=F.sum("contribution"),
        best_gain=F.max("gain"),
        best_node=max_by("node", struct("gain", "node")),
    )
