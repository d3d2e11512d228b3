"""Spatial indexing and distance helpers that run within a single task. All distances are squared."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

BLOCK_POINTS = 32
# Limits on array sizes during a search: block-to-box distances, candidate boxes per block, and queries per batch.
_DISTANCES_PER_BATCH = 2**17
_BOXES_PER_BATCH = 32
_QUERIES_PER_BATCH = 1_024

# A k-d tree node: either a leaf ID or (split dimension, threshold, left subtree, right subtree).
Cuts = int | tuple[int, float, "Cuts", "Cuts"]
# Maps a column vector of block IDs and a row vector of box IDs to lower bounds on the distance to any valid candidate.
LowerBoundFn = Callable[[np.ndarray, np.ndarray], np.ndarray]


class Boxes(NamedTuple):
    """Min and max corners of bounding boxes, with one row per dimension. A point is a box with equal corners."""

    lows: np.ndarray
    highs: np.ndarray

    def take(self, indices: np.ndarray) -> "Boxes":
        return Boxes(self.lows.take(indices, axis=1), self.highs.take(indices, axis=1))


class Blocks(NamedTuple):
    """Points grouped into small blocks of neighbours. The first axis of each coordinate array is the dimension.

    Short blocks are padded: ``rows`` with the last row index, and ``members`` with infinite coordinates.
    """

    points: np.ndarray
    rows: np.ndarray
    members: np.ndarray
    boxes: Boxes


def box_distances(first: Boxes, second: Boxes) -> np.ndarray:
    """Compute the minimum distances between bounding boxes.

    Dimensions are summed in the same order as in `distances`, so the lower bound holds under floating-point rounding.
    """
    total = 0.0
    for low, high, other_low, other_high in zip(*first, *second, strict=True):
        gap = low - other_high
        np.maximum(gap, other_low - high, out=gap)
        total += np.square(gap.clip(0.0, np.inf, out=gap), out=gap)
    return total


def distances(
    seekers: Blocks, rows: np.ndarray, targets: Blocks, blocks: np.ndarray
) -> np.ndarray:
    """Compute the distances from each selected query point to every point in its paired target block."""
    total = 0.0
    for query_coords, target_coords in zip(
        seekers.points, targets.members, strict=True
    ):
        delta = target_coords.take(blocks, axis=0)
        delta -= query_coords[rows, None]
        total += np.square(delta, out=delta)
    return total


def build_kd_tree(points: np.ndarray, leaf_size: int) -> tuple[Cuts, list[np.ndarray]]:
    """Build a k-d tree by median splits on the most dispersed dimension; return it and each leaf's row indices."""
    leaves = []

    def build_subtree(rows: np.ndarray) -> Cuts:
        if len(rows) > leaf_size:
            node_points = points[rows]
            median = np.partition(node_points, len(rows) // 2, axis=0)[len(rows) // 2]
            dimension = int(np.abs(node_points - median).sum(axis=0).argmax())
            values = node_points[:, dimension]
            # Values equal to the median go to whichever side gives the more balanced split.
            thresholds = median[dimension], np.nextafter(median[dimension], -np.inf)
            threshold = min(
                thresholds,
                key=lambda candidate: abs((values <= candidate).mean() - 0.5),
            )
            is_left = values <= threshold
            if is_left.any() and not is_left.all():
                return (
                    dimension,
                    float(threshold),
                    build_subtree(rows[is_left]),
                    build_subtree(rows[~is_left]),
                )
        leaves.append(rows)
        return len(leaves) - 1

    return build_subtree(np.arange(len(points))), leaves


def assign_leaves(tree: Cuts, points: np.ndarray) -> np.ndarray:
    """Return the ID of the k-d tree leaf that contains each point."""
    if isinstance(tree, int) or not len(points):
        return np.full(len(points), tree if len(points) else 0, dtype=np.int64)
    dimension, threshold, left, right = tree
    is_left = points[:, dimension] <= threshold
    leaf_ids = np.empty(len(points), dtype=np.int64)
    leaf_ids[is_left], leaf_ids[~is_left] = assign_leaves(
        left, points[is_left]
    ), assign_leaves(right, points[~is_left])
    return leaf_ids


def assign_block_ids(points: np.ndarray) -> np.ndarray:
    """Assign each point a zero-based block ID, grouping nearby points together."""
    block_ids = np.empty(len(points), dtype=np.int64)
    for block_id, rows in enumerate(build_kd_tree(points, BLOCK_POINTS)[1]):
        block_ids[rows] = block_id
    return block_ids


def group_into_blocks(points: np.ndarray, block_ids: np.ndarray) -> Blocks:
    """Group points (one row per dimension) by block ID, splitting blocks larger than `BLOCK_POINTS`."""
    order = np.argsort(block_ids, kind="stable")
    starts = np.flatnonzero(_index_within_group(block_ids[order]) % BLOCK_POINTS == 0)
    sizes = np.diff(starts, append=len(order))[:, None]
    slots = np.arange(sizes.max())
    rows = order[starts[:, None] + np.minimum(slots, sizes - 1)]
    ordered = points.take(order, axis=1)
    boxes = Boxes(
        np.minimum.reduceat(ordered, starts, axis=1),
        np.maximum.reduceat(ordered, starts, axis=1),
    )
    return Blocks(
        points, rows, np.where(slots < sizes, points.take(rows, axis=1), np.inf), boxes
    )


def _index_within_group(sorted_keys: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run of equal keys."""
    positions = np.arange(len(sorted_keys))
    return positions - np.maximum.accumulate(
        positions * (sorted_keys != np.roll(sorted_keys, 1))
    )


def find_boxes_in_radius(
    seekers: Blocks,
    boxes: Boxes,
    radii: np.ndarray,
    lower_bound: LowerBoundFn | None = None,
) -> np.ndarray:
    """Return the query row index and box ID for every box within a query point's search radius."""
    return np.hstack(
        [
            np.empty((2, 0), dtype=np.int64),
            *iter_nearest_boxes(seekers, boxes, radii.take, lower_bound),
        ]
    )


def iter_nearest_boxes(
    seekers: Blocks,
    boxes: Boxes,
    get_radii: Callable[[np.ndarray], np.ndarray],
    lower_bound: LowerBoundFn | None = None,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (query rows, box IDs) within the search radius, nearer boxes first.

    Rows are unique within a batch. ``get_radii`` is re-evaluated between batches, so the caller can
    shrink the radii as the search progresses.
    """
    chunk_size = int(
        np.clip(_DISTANCES_PER_BATCH // boxes.lows.shape[1], 1, _QUERIES_PER_BATCH)
    )
    for start in range(0, len(seekers.rows), chunk_size):
        chunk = np.arange(start, min(start + chunk_size, len(seekers.rows)))
        for blocks, box_ids in _iter_block_pairs(
            seekers, chunk, boxes, get_radii, lower_bound
        ):
            members = seekers.members.take(blocks, axis=1)
            dists = box_distances(Boxes(members, members), boxes.take(box_ids[:, None]))
            pairs, slots = np.nonzero(
                (dists <= get_radii(seekers.rows[blocks])) & (dists < np.inf)
            )
            rows = seekers.rows[blocks[pairs], slots]
            box_ids = box_ids[pairs]
            dists = dists[pairs, slots]
            pending = np.argsort(rows, kind="stable")
            while len(pending):
                is_first = np.diff(rows[pending], prepend=-1) > 0
                for batch in np.array_split(
                    pending[is_first], 1 + is_first.sum() // _QUERIES_PER_BATCH
                ):
                    yield rows[batch], box_ids[batch]
                pending = pending[~is_first]
                pending = pending[dists[pending] <= get_radii(rows[pending])]


def _iter_block_pairs(
    seekers: Blocks,
    blocks: np.ndarray,
    boxes: Boxes,
    get_radii: Callable[[np.ndarray], np.ndarray],
    lower_bound: LowerBoundFn | None,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each query block with its nearest box, then with growing batches of boxes still within a member's radius."""
    query_boxes = seekers.boxes.take(blocks[:, None])
    envelope = Boxes(query_boxes.lows.min(axis=1), query_boxes.highs.max(axis=1))
    candidates = np.flatnonzero(
        box_distances(envelope, boxes) <= get_radii(seekers.rows[blocks]).max()
    )
    if not len(candidates):
        return
    dists = box_distances(query_boxes, boxes.take(candidates))
    top_k = 1
    if lower_bound:
        np.maximum(dists, lower_bound(blocks[:, None], candidates), out=dists)
    while True:
        max_radii = np.minimum(
            get_radii(seekers.rows[blocks]).max(axis=1), np.finfo(float).max
        )
        is_active = dists.min(axis=1) <= max_radii
        if not is_active.any():
            return
        blocks = blocks[is_active]
        dists = dists[is_active]
        max_radii = max_radii[is_active]
        nearest = (
            dists.argmin(axis=1)[:, None]
            if top_k == 1
            else dists.argpartition(top_k - 1, axis=1)[:, :top_k]
        )
        matches, ranks = np.nonzero(
            np.take_along_axis(dists, nearest, axis=1) <= max_radii[:, None]
        )
        yield blocks[matches], candidates[nearest[matches, ranks]]
        np.put_along_axis(dists, nearest, np.inf, axis=1)
        top_k = min(6 * top_k, _BOXES_PER_BATCH, len(candidates))
