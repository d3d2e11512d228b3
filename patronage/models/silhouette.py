"""Approximate the mean Euclidean silhouette with a guaranteed error bound, without computing pairwise distances.

Each segment's points are aggregated into grid cells, summarised by count, moments and bounding radius. Let ``D`` be
the distance from a point to a cell's members and ``s**2`` the mean of ``D**2``. The following identity is exact:

    mean(D) = s - mean((D**2 - s**2)**2 / (2 * s * (D + s)**2))

The moments give ``s`` and the variance of ``D**2``, and the radius bounds the remaining ``D``. Scoring every point
against the summary therefore gives lower and upper bounds on the exact silhouette. The grid is refined until the error
is within tolerance. The number of cells required depends on the data's distribution and very little on its row count.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.models.arrays import list_column, list_column_to_matrix, matrix
from patronage.models.scaling import Z_COLUMNS
from patronage.runtime import materialize_table, choose_partition_count

TOLERANCE = 0.018
# Larger summaries are sent to the tasks in chunks, and distance sums are accumulated across chunks.
CELLS_AT_ONCE = 50_000
_INITIAL_CELL_WIDTH = 1.5
# Tile dimensions for the distance computation, sized to fit in the CPU cache.
_TILE_CELLS = 256
_TILE_POINTS = 96
# Mean distances below this are floating-point noise between identical points.
_ZERO_DISTANCE = 1e-6
_MIN_TASK_ROWS = 2_000
_BOUND_COLUMNS = ("least", "most")


class Silhouette(NamedTuple):
    """A mean silhouette estimate, accurate to within ``error``. ``value`` is None for fewer than two segments."""

    people: int
    segments: int
    value: float | None
    error: float


class _SegmentIndex(NamedTuple):
    """Parallel arrays of each segment's labeling index, code and size, sorted by labeling and code."""

    labelings: np.ndarray
    codes: np.ndarray
    sizes: np.ndarray


class _Tile(NamedTuple):
    """A block of summary cells, one per column. Cells with the same segment codes form a group."""

    places: np.ndarray
    moments: np.ndarray
    variances: np.ndarray
    radii: np.ndarray
    # Cell-by-group member counts and the group-by-segment membership mask.
    members: np.ndarray
    segments: np.ndarray


def silhouettes(
    points: DataFrame,
    label_columns: Sequence[str],
    columns: Sequence[str] = Z_COLUMNS,
    tolerance: float = TOLERANCE,
) -> list[Silhouette]:
    """Estimate the silhouette of each non-null integer label column, sharing the same passes over the points."""
    points = points.select(
        F.array(*label_columns).cast("array<long>").alias("codes"),
        F.array(*columns).alias("point"),
    )
    segment_sizes = (
        points.select(F.posexplode("codes")).groupBy("pos", "col").count().collect()
    )
    if not segment_sizes:
        return [Silhouette(0, 0, None, 0.0) for _ in label_columns]
    segments = _SegmentIndex(*np.array(sorted(segment_sizes)).T)
    cell_width = _INITIAL_CELL_WIDTH
    while True:
        results = _estimate_silhouettes(
            points, segments, _summarise_cells(points, len(columns), cell_width)
        )
        max_error = max(result.error for result in results)
        if max_error <= tolerance:
            return results
        cell_width *= min(0.7, (tolerance / max_error) ** 0.5)


def _summarise_cells(points: DataFrame, dims: int, cell_width: float) -> DataFrame:
    """Compute each cell's count, centroid, bounding radius and covariances of the coordinates and squared norm."""
    axes = [f"point[{axis}]" for axis in range(dims)]
    terms = [*axes, " + ".join(f"{axis} * {axis}" for axis in axes)]
    squared_extents = [
        f"pow(greatest(max({axis}) - avg({axis}), avg({axis}) - min({axis})), 2)"
        for axis in axes
    ]
    moments = [
        f"covar_pop({terms[i]}, {terms[j]})"
        for i, j in zip(*np.triu_indices(dims + 1), strict=True)
    ]
    return points.groupBy(
        "codes",
        F.transform("point", lambda value: F.floor(value / cell_width)).alias("cell"),
    ).agg(
        F.count("*").alias("members"),
        F.expr(f"array({', '.join(f'avg({axis})' for axis in axes)}) AS mean"),
        F.expr(f"sqrt({' + '.join(squared_extents)}) AS radius"),
        F.expr(f"array({', '.join(moments)}) AS moments"),
    )


def _iter_summary_chunks(summary: DataFrame) -> Iterator[pa.Table]:
    head = summary.limit(CELLS_AT_ONCE + 1).toArrow()
    if len(head) <= CELLS_AT_ONCE:
        yield head
        return
    materialized = materialize_table(summary)
    num_chunks = math.ceil(materialized.count() / CELLS_AT_ONCE)
    for chunk_id in range(num_chunks):
        yield materialized.where(
            F.pmod(F.xxhash64("codes", "cell"), num_chunks) == chunk_id
        ).toArrow()


def _estimate_silhouettes(
    points: DataFrame, segments: _SegmentIndex, summary: DataFrame
) -> list[Silhouette]:
    labeling_spans = [
        np.flatnonzero(segments.labelings == labeling)
        for labeling in np.unique(segments.labelings)
    ]
    num_points = int(segments.sizes[labeling_spans[0]].sum())
    partitioned_points = points.repartition(
        choose_partition_count(points.sparkSession, num_points, _MIN_TASK_ROWS)
    )
    chunks = filter(len, _iter_summary_chunks(summary))
    tiles = _build_tiles(next(chunks), segments)
    for cells in chunks:
        partitioned_points = materialize_table(
            _add_distance_bounds(partitioned_points, tiles)
        )
        tiles = _build_tiles(cells, segments)

    # Compute and reduce the last chunk's sums in one step: a separate step would need a second Python worker per task.
    def sum_silhouette_bounds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        lower, upper = np.zeros((2, len(labeling_spans)))
        for batch in batches:
            codes, (min_sums, max_sums) = list_column_to_matrix(
                batch["codes"]
            ), _accumulate_distance_bounds(batch, tiles)
            for index, span in enumerate(labeling_spans):
                assignments = np.searchsorted(segments.codes[span], codes[:, index])
                sizes = segments.sizes[span]
                lower[index] += _silhouette_sum(
                    max_sums[:, span], min_sums[:, span], assignments, sizes
                )
                upper[index] += _silhouette_sum(
                    min_sums[:, span], max_sums[:, span], assignments, sizes
                )
        yield pa.record_batch(
            {"labeling": np.arange(len(labeling_spans)), "lower": lower, "upper": upper}
        )

    partial_sums = partitioned_points.mapInArrow(
        sum_silhouette_bounds, "labeling long, lower double, upper double"
    )
    bounds = sorted(
        partial_sums.groupBy("labeling")
        .agg(F.sum("lower") / num_points, F.sum("upper") / num_points)
        .collect()
    )
    return [
        Silhouette(
            num_points,
            len(span),
            round((lower + upper) / 2, 6) if len(span) > 1 else None,
            (upper - lower) / 2,
        )
        for span, (_, lower, upper) in zip(labeling_spans, bounds, strict=True)
    ]


def _build_tiles(cells: pa.Table, segments: _SegmentIndex) -> list[_Tile]:
    """Split cells into tiles, sorted by segment codes so each tile has few groups. Zero-radius cells come first."""
    member_counts, radii = matrix(cells, ["members", "radius"]).T
    codes, means, moments = (
        list_column_to_matrix(cells[name]) for name in ("codes", "mean", "moments")
    )
    row_idx, col_idx = np.triu_indices(means.shape[1] + 1)
    variances = (
        moments @ ((row_idx == col_idx) & (row_idx < means.shape[1]))
        + _ZERO_DISTANCE**6
    )
    augmented_means = np.column_stack(
        [means, (means**2).sum(axis=1), np.ones(len(means))]
    )

    def build_tile(rows: np.ndarray) -> _Tile:
        groups, group_ids = np.unique(codes[rows], axis=0, return_inverse=True)
        weights = member_counts[rows, None] * (
            group_ids[:, None] == np.arange(len(groups))
        )
        segment_mask = groups[:, segments.labelings] == segments.codes
        return _Tile(
            augmented_means[rows].T.copy(),
            moments[rows].T.copy(),
            variances[rows],
            radii[rows],
            weights,
            segment_mask,
        )

    sort_order = np.lexsort([*codes.T, radii > 0])
    return [
        build_tile(rows)
        for rows in np.array_split(sort_order, math.ceil(len(cells) / _TILE_CELLS))
    ]


def _add_distance_bounds(points: DataFrame, tiles: Sequence[_Tile]) -> DataFrame:
    """Store each point's `_accumulate_distance_bounds` result as ``least`` and ``most`` for the next summary chunk."""

    def append_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds = map(list_column, _accumulate_distance_bounds(batch, tiles))
            yield pa.record_batch(
                [batch["codes"], batch["point"], *bounds],
                ["codes", "point", *_BOUND_COLUMNS],
            )

    return points.mapInArrow(
        append_bounds,
        "codes array<long>, point array<double>, least array<double>, most array<double>",
    )


def _accumulate_distance_bounds(
    batch: pa.RecordBatch, tiles: Sequence[_Tile]
) -> np.ndarray:
    """Return lower and upper bounds on each point-to-segment distance sum, over these tiles and earlier chunks."""
    points = list_column_to_matrix(batch["point"])
    # Up to a constant, D**2 is the dot product of these coefficients with a member's coordinates and squared norm.
    coeffs = np.column_stack([-2 * points, np.ones(len(points))])
    row_idx, col_idx = np.triu_indices(coeffs.shape[1])
    products = (
        coeffs.take(row_idx, axis=1)
        * coeffs.take(col_idx, axis=1)
        * np.where(row_idx == col_idx, 0.5, 1)
    )
    augmented_points = np.column_stack([coeffs, (points**2).sum(axis=1)])

    distance_sums = np.zeros((2, len(points), tiles[0].segments.shape[1]))
    if _BOUND_COLUMNS[0] in batch.column_names:
        distance_sums += [list_column_to_matrix(batch[name]) for name in _BOUND_COLUMNS]
    for tile in tiles:
        _add_tile_bounds(distance_sums, augmented_points, products, tile)
    return distance_sums


def _add_tile_bounds(
    distance_sums: np.ndarray, places: np.ndarray, products: np.ndarray, tile: _Tile
) -> None:
    """Add bounds on each mean point-to-cell distance, weighted by member count, to ``distance_sums`` in place."""
    buffers = np.empty((7, _TILE_POINTS, len(tile.radii)))
    # NumPy is faster on arrays of equal shape than when broadcasting a row or a scalar.
    buffers[4], buffers[5], buffers[6] = tile.variances, tile.radii, 0.0
    segment_mask = tile.segments.astype(np.float64)
    is_exact = not tile.radii.any()
    for start in range(0, len(places), _TILE_POINTS):
        rows = slice(start, start + _TILE_POINTS)
        centroid_dist, rms_dist, scaled_var, bound, variances, radii, zeros = buffers[
            :, : len(places[rows])
        ]
        np.abs(
            np.matmul(places[rows], tile.places, out=centroid_dist), out=centroid_dist
        )
        np.sqrt(np.add(centroid_dist, variances, out=rms_dist), out=rms_dist)
        if is_exact:
            distance_sums[:, rows] += rms_dist @ tile.members @ segment_mask
            continue
        np.sqrt(centroid_dist, out=centroid_dist)
        np.divide(
            np.abs(
                np.matmul(products[rows], tile.moments, out=scaled_var), out=scaled_var
            ),
            rms_dist,
            out=scaled_var,
        )
        np.maximum(np.subtract(centroid_dist, radii, out=bound), zeros, out=bound)
        for side in range(2):
            if side:
                np.add(centroid_dist, radii, out=bound)
            np.divide(
                scaled_var,
                np.square(np.add(bound, rms_dist, out=bound), out=bound),
                out=bound,
            )
            # By Jensen's inequality, the mean distance is at least the distance to the centroid.
            np.maximum(
                np.subtract(rms_dist, bound, out=bound), centroid_dist, out=bound
            )
            distance_sums[side, rows] += bound @ tile.members @ segment_mask


def _silhouette_sum(
    intra_sums: np.ndarray,
    inter_sums: np.ndarray,
    assignments: np.ndarray,
    sizes: np.ndarray,
) -> float:
    """Sum ``(b - a) / max(a, b)`` over the points, deriving ``a`` from ``intra_sums`` and ``b`` from ``inter_sums``."""
    if len(sizes) < 2:
        return 0.0
    rows = np.arange(len(assignments))
    intra_dist = intra_sums[rows, assignments] / np.maximum(sizes[assignments] - 1, 1)
    inter_dists = inter_sums / sizes
    inter_dists[rows, assignments] = np.inf
    nearest_dist = inter_dists.min(axis=1)
    denominator = np.maximum(intra_dist, nearest_dist)
    is_valid = (sizes[assignments] > 1) & (denominator > _ZERO_DISTANCE)
    return float(((nearest_dist - intra_dist)[is_valid] / denominator[is_valid]).sum())
