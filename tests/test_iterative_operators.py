"""Tests for graph and clustering operators against dense linear algebra reference results."""

import random

import numpy as np
import pytest

from farelane.operators.clustering import refine_clusters
from farelane.operators.communities import refine_communities
from farelane.operators.frames import create_small_df
from farelane.operators.graph import shortest_paths, stationary_distribution
from tests.brute_force import assert_locally_optimal_communities, distances_to_centroids
from tests.compare import assert_same_rows


def make_edges_df(spark, edges):
    return create_small_df(spark, edges, "source int, target int, weight long")


def generate_random_edges(seed, num_nodes, max_edges):
    rng = random.Random(seed)
    pairs = {
        (rng.randrange(num_nodes), rng.randrange(num_nodes)) for _ in range(max_edges)
    }
    return [(*pair, rng.randint(1, 20)) for pair in sorted(pairs)]


def test_stationary_distribution_solves_balance_equations(spark):
    sink_edge = (0, 10, 5)
    self_loop = (11, 11, 1)
    source_only_edge = (12, 0, 1)
    edges = [*generate_random_edges(5, 10, 50), sink_edge, self_loop, source_only_edge]
    num_nodes = 13
    weights = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        weights[source, target] = weight
    weights[weights.sum(1) == 0] = 1
    damped_transitions = 0.85 * weights / weights.sum(1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(num_nodes) - damped_transitions.T, np.full(num_nodes, 0.15 / num_nodes)
    )
    result_df = stationary_distribution(make_edges_df(spark, edges), 0.85)
    assert_same_rows(result_df, enumerate(scores.tolist()))


def test_shortest_paths_match_floyd_warshall(spark):
    chain = [(node, node + 1, 1) for node in range(9, 17)]
    edges = [*generate_random_edges(6, 10, 25), *chain, (10, 17, 99), (18, 19, 4)]
    num_nodes = 20
    edge_weights = {(source, target): weight for source, target, weight in edges}
    distances = np.array(
        [
            [edge_weights.get((a, b), np.inf) for b in range(num_nodes)]
            for a in range(num_nodes)
        ]
    )
    for via in range(num_nodes):
        distances = np.minimum(distances, distances[:, [via]] + distances[[via]])
    pairs = [
        (a, b)
        for a in range(num_nodes)
        for b in range(num_nodes)
        if a != b and distances[a, b] < np.inf
    ]
    expected = [(*pair, edge_weights.get(pair), int(distances[pair])) for pair in pairs]
    assert_same_rows(shortest_paths(make_edges_df(spark, edges)), expected)


@pytest.mark.parametrize(
    ("edges", "start"),
    [
        (generate_random_edges(7, 20, 60), {node: node % 4 for node in range(17)}),
        ([(1, 2, 1), (3, 4, 1), (5, 5, 9)], {1: 1, 2: 2, 3: 3, 4: 4}),
    ],
    ids=["random", "pairs that would swap forever"],
)
def test_refine_communities_reaches_local_optimum(spark, edges, start):
    labels_df = create_small_df(spark, list(start.items()), "node int, label int")
    result_df = refine_communities(make_edges_df(spark, edges), labels_df).select(
        "node", "community"
    )
    assert_locally_optimal_communities(
        edges, dict(result_df.collect()), start, tolerance=1e-6
    )


def test_refine_communities_reassigns_mislabeled_node_to_its_clique(spark):
    clique_edges = [(a, b, 5) for a in range(8) for b in range(a) if a // 4 == b // 4]
    labels_df = create_small_df(
        spark, [(node, node > 4) for node in range(8)], "node int, label boolean"
    )
    result_df = refine_communities(
        make_edges_df(spark, [*clique_edges, (0, 4, 1)]), labels_df
    )
    assert_same_rows(
        result_df.select("node", "community"), [(n, n // 4 * 4) for n in range(8)]
    )


@pytest.mark.parametrize(
    ("points", "start", "clusters"),
    [
        (
            np.random.default_rng(8).random((30, 3)).tolist(),
            [n % 4 for n in range(30)],
            4,
        ),
        ([[0.0], [0.1], [5.0], [5.1], [9.0], [20.0]], [2] * 6, 4),
        ([[0.1]] * 3 + [[0.7]] * 3, [0] * 6, 2),
    ],
    ids=["random", "all start in one cluster", "two distinct points"],
)
def test_refine_clusters_converges_without_increasing_inertia(
    spark, points, start, clusters
):
    points_df = create_small_df(
        spark, list(zip(range(99), points, start)), "k int, v array<double>, c int"
    )
    result_pdf = refine_clusters(points_df, "k", "v", "c", 4).orderBy("k").toPandas()
    assigned_dist, nearest_dist = distances_to_centroids(points, result_pdf.c)
    assert result_pdf.c.nunique() == clusters
    assert np.allclose(result_pdf.distance, assigned_dist) and np.allclose(
        assigned_dist, nearest_dist
    )
    assert (assigned_dist**2).sum() <= (
        distances_to_centroids(points, start)[0] ** 2
    ).sum()
