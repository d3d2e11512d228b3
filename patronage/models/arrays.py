"""NumPy helpers for processing Arrow batches in Spark tasks."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def matrix(batch: pa.RecordBatch | pa.Table, column_names: Sequence[str]) -> np.ndarray:
    """Stack the named columns into a float64 array of shape (rows, columns)."""
    return np.column_stack(
        [np.asarray(batch[name], dtype=np.float64) for name in column_names]
    )


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between rows of ``left`` and ``right``, with bit-exact symmetry."""
    distances = np.zeros((len(left), len(right)))
    for left_column, right_column in zip(
        left.T, np.ascontiguousarray(right.T), strict=True
    ):
        diff = left_column[:, None] - right_column
        diff *= diff
        distances += diff
    return distances


def list_column(rows: np.ndarray) -> pa.ListArray:
    """Convert a 2D array to an Arrow list column, with one Spark array value per row."""
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(offsets, rows.ravel())


def list_column_to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty list column to a 2D array. This is the inverse of `list_column`."""
    return np.asarray(pc.list_flatten(column)).reshape(len(column), -1)
