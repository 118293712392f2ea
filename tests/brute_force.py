"""Brute-force checks on dense matrices, for results that have no SQL reference."""

import numpy as np


def modularity_matrix(edges, nodes):
    """Build the modularity matrix, whose within-community entries sum to the modularity."""
    index = {node: position for position, node in enumerate(nodes)}
    adjacency = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        if source != target:
            adjacency[index[source], index[target]] += weight
    adjacency = (adjacency + adjacency.T) / (2 * adjacency.sum())
    return adjacency - np.outer(adjacency.sum(0), adjacency.sum(0))


def assert_locally_optimal_communities(
    edges, communities, initial_communities, tolerance
):
    """Assert that `communities` is a local modularity optimum no worse than `initial_communities`.

    No single node move may gain more than `tolerance`, and each community must be labeled with its
    lowest node id.
    """
    nodes = sorted({node for a, b, _ in edges if a != b for node in (a, b)})
    assert sorted(communities) == nodes
    if not nodes:
        return
    matrix = modularity_matrix(edges, nodes)

    def modularity(assignment):
        labels = np.array([repr(assignment.get(node)) for node in nodes])
        return matrix[labels[:, None] == labels].sum()

    score = modularity(communities)
    assert score >= modularity(initial_communities) - 1e-12
    for label in set(communities.values()):
        assert label == min(node for node in nodes if communities[node] == label)
        assert all(
            modularity(communities | {node: label}) <= score + tolerance
            for node in nodes
        )


def distances_to_centroids(points, labels):
    """Return each point's distance to its assigned centroid and to the nearest centroid."""
    points, (clusters, assignments) = np.array(points), np.unique(
        labels, return_inverse=True
    )
    centroids = np.array(
        [points[assignments == index].mean(0) for index in range(len(clusters))]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    return distances[np.arange(len(points)), assignments], distances.min(1)
