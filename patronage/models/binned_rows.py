"""Compact cached blocks of binned training rows, and the residual histograms used to grow trees.

A block stores one input partition as three arrays: the feature bin indices, the residuals, and a per-tree bitmask
of the rows in that tree's subsample. A histogram holds the count, sum and sum of squares of a node's residuals
for each feature and bin.
"""

import gc
import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from patronage.models.arrays import list_column_to_matrix
from patronage.runtime import get_checkpoint_dir
from patronage.sources.files import get_filesystem_and_path

# Node ids must fit in one byte.
MAX_DEPTH = 7
# Partitioning determines the floating-point summation order, so it must not depend on cluster size.
BLOCKS_PER_TASK = 8
MAX_MERGED_HISTOGRAMS = 64
# Cached residuals are updated every REFRESH_TREES trees and checkpointed to shared storage every RESTART_TREES.
# Checkpointing truncates the lineage, so recovering from a lost executor takes only a few steps.
REFRESH_TREES = 8
RESTART_TREES = 64
# Adjacent rows often share a bin. Accumulating them into separate histogram copies halves the runtime.
_COPIES = 4
_MANY_OBJECTS = 20_000
_WORK_SPACE_BYTES = 16 << 20

Block = tuple[np.ndarray, np.ndarray, np.ndarray]
# (node id, feature index, last bin routed left). Split k of a tree creates nodes 2k + 1 and 2k + 2.
Split = tuple[int, int, int]
# One boosting step: a tree's splits and each node's contribution to the prediction.
Step = tuple[Sequence[Split], np.ndarray]


class BinnedRows:
    """The binned training rows and current residuals of one fit. `close` releases the cache and checkpoint."""

    def __init__(
        self,
        rows: DataFrame,
        features: Column,
        label: str,
        sample_conditions: Sequence[str],
        thresholds: Sequence[np.ndarray],
    ) -> None:
        """``features`` is an array column, and ``sample_conditions`` has one SQL subsampling predicate per tree."""
        self._width = 1 + max(map(len, thresholds))
        bin_type = np.min_scalar_type(self._width - 1)
        # The lambda also stops whole-stage codegen from fusing all sampling predicates into one large, slow method.
        is_finite = F.forall(
            F.array_append(features, F.col(label)),
            lambda value: F.abs(value) < math.inf,
        )
        packed = rows.select(
            features,
            label,
            is_finite.alias("finite"),
            _pack_conditions(sample_conditions).alias("draws"),
        ).mapInArrow(
            partial(_serialize_blocks, thresholds, bin_type),
            "number int, bins binary, labels binary, draws binary",
        )
        keyed_blocks = packed.rdd.map(partial(_deserialize_block, bin_type))
        num_tasks = math.ceil(keyed_blocks.getNumPartitions() / BLOCKS_PER_TASK)
        self._start = _persist_blocks(
            keyed_blocks.repartitionAndSortWithinPartitions(num_tasks, int).values()
        )
        self._steps: list[Step] = []
        self._superseded: RDD | None = None
        self._spark = rows.sparkSession
        self._saved: RDD | None = None
        self._blocks = _persist_blocks(
            self._start.map(partial(_advance_block, (), slice(RESTART_TREES)))
        )

    def histograms(self, splits: Sequence[Split], nodes: Sequence[int]) -> np.ndarray:
        """Compute histograms for the given nodes of the next tree in a single pass over its subsample."""
        recent = self._steps[len(self._steps) // REFRESH_TREES * REFRESH_TREES :]
        compute_block_histograms = partial(
            _compute_histograms, self._width, recent, splits, nodes
        )
        return _total(self._blocks.map(compute_block_histograms))

    def add_tree(self, step: Step) -> None:
        """Subtract a fitted tree's predictions from the residuals and advance to the next tree's subsample."""
        self._steps.append(step)
        if self._superseded:
            self._superseded.unpersist()
            self._superseded = None
        if len(self._steps) % RESTART_TREES == 0:
            self._superseded, self._blocks = self._blocks, self._restarted()
        elif len(self._steps) % REFRESH_TREES == 0:
            advance = partial(
                _advance_block, self._steps[-REFRESH_TREES:], slice(REFRESH_TREES, None)
            )
            self._superseded, self._blocks = self._blocks, _persist_blocks(
                self._blocks.map(advance)
            )

    def close(self) -> None:
        for blocks in filter(None, (self._blocks, self._superseded, self._start)):
            blocks.unpersist()
        self._replace_saved(None)

    def _restarted(self) -> RDD:
        """Checkpoint the residuals to truncate their lineage, and rebuild the blocks with the next sample masks."""
        recent = self._steps[-REFRESH_TREES:]
        upcoming = slice(len(self._steps), len(self._steps) + RESTART_TREES)
        residuals = self._blocks.map(lambda block: _unexplained(recent, *block[:2]))
        get_checkpoint_dir(self._spark)
        residuals.checkpoint()
        residuals.count()
        self._replace_saved(residuals)
        bins_and_masks = self._start.map(lambda block: (block[0], block[2][upcoming]))
        return _persist_blocks(bins_and_masks.zip(residuals).map(_restore_block))

    def _replace_saved(self, residuals: RDD | None) -> None:
        if self._saved:
            file_system, old_checkpoint_path = get_filesystem_and_path(
                self._spark, self._saved.getCheckpointFile()
            )
            file_system.delete(old_checkpoint_path, True)
        self._saved = residuals


def _pack_conditions(conditions: Sequence[str]) -> Column:
    """Bit-pack conditions into an array, eight per byte and LSB first, as Arrow is slow with hundreds of columns."""
    byte_exprs = (
        " + ".join(
            f"if({condition}, {1 << bit}, 0)" for bit, condition in enumerate(group)
        )
        for group in batched(conditions, 8)
    )
    return F.expr(f"array({', '.join(byte_exprs)})")


def _persist_blocks(blocks: RDD) -> RDD:
    # The default storage level compresses the blocks, so every pass would have to decompress them.
    return blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)


def _total(arrays: RDD) -> np.ndarray:
    """Sum the arrays in a deterministic order, which `RDD.treeReduce` does not guarantee."""
    subtotals = arrays.mapPartitionsWithIndex(_sum_partition)
    while (
        num_partitions := math.ceil(
            subtotals.getNumPartitions() / MAX_MERGED_HISTOGRAMS
        )
    ) > 1:
        subtotals = (
            subtotals.repartitionAndSortWithinPartitions(num_partitions, int)
            .values()
            .mapPartitionsWithIndex(_sum_partition)
        )
    return sum(subtotals.values().collect())


def _sum_partition(
    task: int, arrays: Iterable[np.ndarray]
) -> Iterator[tuple[int, np.ndarray]]:
    # Python workers run garbage collection after every task. Scanning the imported modules each time
    # would take as long as the task itself, so freeze them once.
    if len(gc.get_objects()) > _MANY_OBJECTS:
        gc.freeze()
    # Allocating and freeing a large array makes the C allocator retain smaller buffers for reuse. Otherwise it
    # returns each block's scratch memory to the OS, and reallocating it takes a third of the runtime.
    np.empty(_WORK_SPACE_BYTES, np.uint8)
    yield task, sum(arrays)


def _serialize_blocks(
    thresholds: Sequence[np.ndarray],
    bin_type: np.dtype,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    features, labels, is_finite, sample_flags = pa.Table.from_batches(batches).columns
    if not pc.all(is_finite, skip_nulls=False).as_py():
        raise ValueError("Features and labels must be finite numbers")
    values, labels = list_column_to_matrix(features).T, np.asarray(
        labels, dtype=np.float64
    )
    bins = np.array(
        [np.searchsorted(*feature) for feature in zip(thresholds, values, strict=True)],
        dtype=bin_type,
    )
    flag_bytes = np.ascontiguousarray(
        list_column_to_matrix(sample_flags).T, dtype=np.uint8
    )
    sample_masks = np.array(
        [np.packbits(flags & (1 << bit)) for flags in flag_bytes for bit in range(8)]
    )
    columns = [[array.tobytes()] for array in (bins, labels, sample_masks)]
    partition_id = pa.array([TaskContext.get().partitionId()], pa.int32())
    yield pa.record_batch(
        [partition_id, *columns], names=["number", "bins", "labels", "draws"]
    )


def _deserialize_block(bin_type: np.dtype, packed: Row) -> tuple[int, Block]:
    labels = np.frombuffer(packed.labels)
    bins = np.frombuffer(packed.bins, bin_type).reshape(-1, len(labels))
    sample_masks = np.frombuffer(packed.draws, np.uint8).reshape(
        -1, math.ceil(len(labels) / 8)
    )
    return packed.number, (bins, labels, sample_masks)


def _advance_block(steps: Sequence[Step], upcoming: slice, block: Block) -> Block:
    bins, residuals, sample_masks = block
    return bins, _unexplained(steps, bins, residuals), sample_masks[upcoming]


def _restore_block(parts: tuple[tuple[np.ndarray, np.ndarray], np.ndarray]) -> Block:
    (bins, sample_masks), residuals = parts
    return bins, residuals, sample_masks


def _unexplained(
    steps: Sequence[Step], bins: np.ndarray, residuals: np.ndarray
) -> np.ndarray:
    residuals = residuals.copy()
    for splits, node_values in steps:
        residuals -= node_values.take(_route_rows_to_nodes(splits, bins))
    return residuals


def _route_rows_to_nodes(splits: Sequence[Split], bins: np.ndarray) -> np.ndarray:
    """Return each row's leaf id. Splits are evaluated bottom-up, so each only selects between its children's results."""
    leaf_ids_by_node = {}
    for split_index, (node, feature, last_left_bin) in reversed(
        list(enumerate(splits))
    ):
        left = 2 * split_index + 1
        right = 2 * split_index + 2
        leaf_ids = (bins[feature] > last_left_bin).view(np.uint8)
        if left in leaf_ids_by_node or right in leaf_ids_by_node:
            left = leaf_ids_by_node.pop(left, left)
            right = leaf_ids_by_node.pop(right, right)
            leaf_ids *= right - left
        leaf_ids += left
        leaf_ids_by_node[node] = leaf_ids
    return leaf_ids_by_node[0] if splits else np.zeros(bins.shape[1], np.uint8)


def _compute_histograms(
    width: int,
    recent: Sequence[Step],
    splits: Sequence[Split],
    nodes: Sequence[int],
    block: Block,
) -> np.ndarray:
    bins, residuals, sample_masks = block
    leaf_ids = _route_rows_to_nodes(splits, bins)
    is_sampled = np.unpackbits(sample_masks[len(recent)], count=len(residuals)).view(
        bool
    )
    rows_by_node = [np.flatnonzero(is_sampled & (leaf_ids == node)) for node in nodes]
    rows = np.concatenate(rows_by_node)
    bins = bins.take(rows, axis=1)
    residuals = _unexplained(recent, bins, residuals.take(rows))
    # Pack each residual and its square into a complex number to accumulate both in one operation.
    moments = np.empty(len(rows), complex)
    moments.real, moments.imag = residuals, residuals * residuals

    first_copy = np.repeat(
        np.arange(len(nodes)) * _COPIES, [len(node_rows) for node_rows in rows_by_node]
    )
    offsets = (first_copy + (rows & (_COPIES - 1))) * width
    size = len(nodes) * _COPIES * width
    flat_indices = np.empty_like(offsets)
    counts, sums = np.zeros((len(bins), size)), np.zeros((len(bins), size), complex)
    for feature, feature_bins in enumerate(bins):
        np.add(offsets, feature_bins, out=flat_indices)
        counts[feature] = np.bincount(flat_indices, minlength=size)
        np.add.at(sums[feature], flat_indices, moments)
    counts, sums = (
        stats.reshape(len(bins), len(nodes), _COPIES, width).sum(axis=2)
        for stats in (counts, sums)
    )
    return np.stack([counts, sums.real, sums.imag], axis=-1).swapaxes(0, 1)
