"""Brute-force reference implementations of the models, written from their definitions for small inputs."""

import math
from collections import Counter
from itertools import pairwise

import numpy as np


def squared_distances(points: np.ndarray, row: int) -> np.ndarray:
    return sum((column - column[row]) ** 2 for column in points.T)


def silhouette(points: np.ndarray, labels: np.ndarray) -> float:
    _, labels, sizes = np.unique(labels, return_inverse=True, return_counts=True)
    scores = []
    for row, label in enumerate(labels):
        distance_sums = np.bincount(
            labels, weights=np.sqrt(squared_distances(points, row))
        )
        intra_dist = distance_sums[label] / max(sizes[label] - 1, 1)
        inter_dist = np.delete(distance_sums / sizes, label).min()
        scores.append(
            0.0
            if sizes[label] == 1 or intra_dist == inter_dist
            else (inter_dist - intra_dist) / max(intra_dist, inter_dist)
        )
    return float(np.mean(scores))


def assign_nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)


def lloyd_kmeans(
    points: np.ndarray, centres: np.ndarray, max_iterations: int = 300
) -> np.ndarray:
    centres, labels = centres.copy(), None
    for _ in range(max_iterations):
        previous_labels = labels
        labels = assign_nearest_centres(points, centres)
        if np.array_equal(previous_labels, labels):
            break
        for label in np.unique(labels):
            centres[label] = points[labels == label].mean(axis=0)
    return labels


def mutual_reachability_mst(
    points: np.ndarray, n_neighbours: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return Prim's visit order and the squared edge weight that adds each point; components are contiguous in that order."""
    n_points = len(points)
    core_distances = np.array(
        [
            np.partition(squared_distances(points, row), n_neighbours)[n_neighbours]
            for row in range(n_points)
        ]
    )
    order = [0]
    edge_weights = [np.inf]
    min_distances = np.full(n_points, np.inf)
    unvisited = np.ones(n_points, dtype=bool)
    for _ in range(n_points - 1):
        row = order[-1]
        unvisited[row] = False
        reachability = np.maximum(
            squared_distances(points, row),
            np.maximum(core_distances, core_distances[row]),
        )
        min_distances = np.where(
            unvisited, np.minimum(min_distances, reachability), np.inf
        )
        order.append(int(min_distances.argmin()))
        edge_weights.append(min_distances.min())
    return np.array(order), np.maximum(edge_weights, 1e-24)


def hdbscan(points: np.ndarray, min_cluster_size: int, n_neighbours: int) -> np.ndarray:
    """Cut the longest MST edges top-down, and select the clusters with the greatest excess of mass."""
    order, edge_weights = mutual_reachability_mst(points, n_neighbours)

    def select_clusters(
        members: range, birth_density: float, is_root: bool = False
    ) -> tuple[float, list[range]]:
        stability, large_components = 0.0, [members]
        while len(large_components) == 1:
            (component,) = large_components
            weights = edge_weights[component.start + 1 : component.stop]
            density = 1 / math.sqrt(weights.max())
            cuts = [
                component.start,
                *(component.start + 1 + np.flatnonzero(weights == weights.max())),
                component.stop,
            ]
            large_components = [
                range(start, stop)
                for start, stop in pairwise(cuts)
                if stop - start >= min_cluster_size
            ]
            n_remaining = len(large_components[0]) if len(large_components) == 1 else 0
            stability += (len(component) - n_remaining) * (density - birth_density)
        children = [select_clusters(child, density) for child in large_components]
        subtree_stability = sum(child_stability for child_stability, _ in children)
        if stability >= subtree_stability and not is_root:
            return stability, [members]
        return subtree_stability, [
            cluster for _, clusters in children for cluster in clusters
        ]

    labels = np.full(len(points), -1)
    for label, cluster in enumerate(
        select_clusters(range(len(points)), 0.0, is_root=True)[1]
    ):
        labels[order[cluster.start : cluster.stop]] = label
    return labels


def adjusted_rand_index(labels_a: np.ndarray, labels_b: np.ndarray) -> float:
    def count_pairs(labels) -> int:
        return sum(math.comb(size, 2) for size in Counter(labels).values())

    shared_pairs = count_pairs(zip(labels_a, labels_b, strict=True))
    pairs_a = count_pairs(labels_a)
    pairs_b = count_pairs(labels_b)
    expected_index = pairs_a * pairs_b / math.comb(len(labels_a), 2)
    max_index = (pairs_a + pairs_b) / 2
    return (
        1.0
        if max_index == expected_index
        else (shared_pairs - expected_index) / (max_index - expected_index)
    )
