"""Geometry for the subspace pigeonhole join: random rotation, k-d tree partitioning and range search."""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Unit vectors and the rotation matrix are quantized to integers at this scale. Their dot products are then exact
# in float64, so every task computes identical block distances regardless of BLAS summation order.
_SCALE = 2.0**20
_PAIRS_PER_BATCH = 1 << 19


class Subspaces:
    """Blocks of rotated coordinates, each with a budget: its share of the squared distance a cosine threshold allows.

    Two vectors that exceed the budget in every block also exceed the total, so every similar pair is within budget
    in at least one block. Each block is partitioned into cells by a k-d tree that splits on sample medians.
    """

    def __init__(
        self,
        sample: np.ndarray,
        min_cosine: float,
        block_dims: int,
        depth: int,
        seed: int,
    ) -> None:
        dims = sample.shape[1]
        rotation, _ = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(dims, dims))
        )
        self._rotation = np.rint(rotation * _SCALE)
        self._cuts = np.arange(block_dims, dims - block_dims + 1, block_dims)
        # The second term is an upper bound on the distance added by rounding error.
        radius = math.sqrt(2 - 2 * min_cosine) * _SCALE + 4 * dims
        self.budgets = radius**2 * np.diff([0, *self._cuts, dims]) / dims
        self._depth = depth
        self._trees = [
            _build_median_tree(points, depth) for points in self.project(sample)
        ]

    def project(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Normalize, quantize and rotate the vectors, then split their coordinates into blocks."""
        normalized = np.rint(
            vectors * (_SCALE / np.linalg.norm(vectors, axis=1, keepdims=True))
        )
        return np.split(
            np.rint(normalized @ self._rotation / _SCALE), self._cuts, axis=1
        )

    def cells(
        self, block: int, points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Assign points to cells, returning row indices, cell ids and whether each point lies in that cell.

        Each point is assigned to its own cell and also probes every higher-numbered cell within its budget. For two
        nearby points in different cells, exactly one therefore probes the other's cell.
        """
        rows = np.arange(len(points))
        nodes = np.ones(len(points), np.int64)
        is_resident = np.ones(len(points), bool)
        sq_dists = np.zeros_like(points)
        for level in range(self._depth):
            axis = level % points.shape[1]
            split_delta = points[rows, axis] - self._trees[block][nodes]
            far_sq_dists = sq_dists.copy()
            far_sq_dists[:, axis] = np.maximum(sq_dists[:, axis], split_delta**2)
            probe_far = (far_sq_dists.sum(axis=1) <= self.budgets[block]) & ~(
                is_resident & (split_delta >= 0)
            )
            near_nodes = 2 * nodes + (split_delta >= 0)
            rows = np.append(rows, rows[probe_far])
            nodes = np.append(near_nodes, near_nodes[probe_far] ^ 1)
            is_resident = np.append(is_resident, np.zeros(probe_far.sum(), bool))
            sq_dists = np.vstack([sq_dists, far_sq_dists[probe_far]])
        return rows, nodes, is_resident


def _build_median_tree(points: np.ndarray, depth: int) -> np.ndarray:
    """Return the split value of each internal k-d tree node. Node ``n`` has children ``2n`` and ``2n + 1``."""
    splits = np.zeros(2**depth)
    nodes = np.ones(len(points), np.int64)
    for level in range(depth):
        values = points[:, level % points.shape[1]]
        order = np.lexsort((values, nodes))
        unique_nodes, starts, counts = np.unique(
            nodes[order], return_index=True, return_counts=True
        )
        splits[unique_nodes] = values[order[starts + counts // 2]]
        nodes = 2 * nodes + (values >= splits[nodes])
    return splits


class Pairs(NamedTuple):
    """Row pairs stored as a boolean matrix: ``left[i]`` is paired with ``right[j]`` where ``marks[i, j]`` is true.

    A cluster of similar vectors yields a dense matrix, which is checked by matrix multiplication, not pair by pair.
    """

    left: np.ndarray
    right: np.ndarray
    marks: np.ndarray

    def where(self, condition: np.ndarray) -> "Pairs":
        """Filter the pairs by a boolean mask over the matrix."""
        return _crop_to_matches(self.left, self.right, self.marks & condition)

    def products(self, points: np.ndarray) -> np.ndarray:
        """Return the matrix of pairwise dot products."""
        return points[self.left] @ points[self.right].T

    def squared_distances(self, points: np.ndarray) -> np.ndarray:
        """Return the matrix of pairwise squared distances."""
        left_sq_norms, right_sq_norms = (
            (points[rows] ** 2).sum(axis=1) for rows in (self.left, self.right)
        )
        return left_sq_norms[:, None] + right_sq_norms - 2 * self.products(points)


def _crop_to_matches(left: np.ndarray, right: np.ndarray, matches: np.ndarray) -> Pairs:
    """Drop the matrix rows and columns that contain no matches."""
    row_mask = matches.any(axis=1)
    column_mask = matches.any(axis=0)
    return Pairs(
        left[row_mask],
        right[column_mask],
        matches[row_mask].compress(column_mask, axis=1),
    )


def range_join(
    points: np.ndarray, probes: np.ndarray, targets: np.ndarray, max_sq_dist: float
) -> Iterator[Pairs]:
    """Yield all probe-target row pairs within squared distance ``max_sq_dist``, in batches of bounded size.

    Both sides are sorted along the highest-variance axis, so each batch of probes is compared only with the targets
    in range on that axis.
    """
    coords = points[:, points.var(axis=0).argmax()]
    probes = probes[np.argsort(coords[probes])]
    targets = targets[np.argsort(coords[targets])]
    sq_norms = (points**2).sum(axis=1)
    target_coords = coords[targets]
    radius = math.sqrt(max_sq_dist) + 1
    # Augment both matrices so that a single matrix product gives the squared distances.
    left = np.column_stack(
        [-2 * points[probes], np.ones(len(probes)), sq_norms[probes]]
    )
    right = np.column_stack([points[targets], sq_norms[targets], np.ones(len(targets))])
    batch_size = max(_PAIRS_PER_BATCH // max(len(targets), 1), 1)
    for start in range(0, len(probes), batch_size):
        batch = probes[start : start + batch_size]
        low, high = np.searchsorted(
            target_coords, [coords[batch[0]] - radius, coords[batch[-1]] + radius]
        )
        yield _crop_to_matches(
            batch,
            targets[low:high],
            left[start : start + batch_size] @ right[low:high].T <= max_sq_dist,
        )
