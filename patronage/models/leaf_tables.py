"""Vectorized tree ensemble inference using lookup tables of reachable leaves per feature value.

Traversing hundreds of trees costs thousands of hard-to-predict branches per row. Following Lucchese et al.,
"QuickScorer" (2015), each tree's leaves are encoded as a bitmask instead. Each feature looks up one mask per
tree, and the bitwise AND of a tree's masks leaves a single bit set, which identifies the exit leaf.
"""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, Row, SparkSession
from pyspark.sql import functions as F

from patronage.runtime import scratch_folder

# With fewer trees, traversal is faster than the round trip to a Python worker.
MIN_TREES = 50
# A tree's leaf bitmask must fit in one machine word.
MAX_DEPTH = 6
# Limit the table size because every task holds the tables in memory.
MAX_WORDS = 8_000_000
# Rows times trees per tile, sized to fit in the CPU cache.
_TILE_WORDS = 65_536

Nodes = Mapping[tuple[int, int], Row]


class _LookupTables(NamedTuple):
    """Per-feature thresholds and reachable-leaf bitmasks (by bin and tree), plus each tree's weighted leaf values."""

    thresholds: list[np.ndarray]
    open_leaves: list[np.ndarray]
    values: np.ndarray


def should_use_lookup_tables(trees: GBTRegressionModel) -> bool:
    """Return whether a model has enough trees to benefit from lookup tables and is within their size limits."""
    num_words = trees.getNumTrees * trees.numFeatures * trees.getMaxBins()
    return (
        trees.getNumTrees >= MIN_TREES
        and trees.getMaxDepth() <= MAX_DEPTH
        and num_words <= MAX_WORDS
    )


def load_saved_nodes(
    spark: SparkSession, trees: GBTRegressionModel
) -> dict[tuple[int, int], Row]:
    """Return the nodes keyed by tree and node id. MLlib only exposes them to Python through a saved model."""
    path = scratch_folder(spark)
    trees.save(path)
    nodes = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").collect()
    return {(node.treeID, node.id): node for node in nodes}


def prediction(
    spark: SparkSession, trees: GBTRegressionModel, features: Sequence[Column]
) -> Column:
    """Predict from double feature columns, matching ``trees.transform`` up to rounding in the sum over trees."""
    tables = _build_lookup_tables(
        load_saved_nodes(spark, trees), trees.treeWeights, len(features)
    )

    @F.arrow_udf("double")
    def predict(*columns: pa.Array) -> pa.Array:
        return pa.array(_predict_from_tables(tables, np.array(columns)))

    return predict(*features)


def _build_lookup_tables(
    nodes: Nodes, weights: Sequence[float], features: int
) -> _LookupTables:
    leaves_by_tree = [
        list(_iter_leaves(nodes, nodes[tree_id, 0], ()))
        for tree_id in range(len(weights))
    ]
    splits = {
        (feature, threshold)
        for leaves in leaves_by_tree
        for _, path in leaves
        for feature, threshold, _ in path
    }
    thresholds = [
        sorted(
            threshold for split_feature, threshold in splits if split_feature == feature
        )
        for feature in range(features)
    ]
    first_right_bin = [
        {threshold: bin_idx for bin_idx, threshold in enumerate(edges, 1)}
        for edges in thresholds
    ]

    leaf_values = np.zeros((len(weights), max(map(len, leaves_by_tree))))
    full_masks = np.array(
        [2 ** len(leaves) - 1 for leaves in leaves_by_tree],
        np.min_scalar_type(2 ** leaf_values.shape[1] - 1),
    )
    leaf_masks = [np.tile(full_masks, (len(edges) + 1, 1)) for edges in thresholds]
    for tree_id, weight in enumerate(weights):
        for leaf_idx, (value, path) in enumerate(leaves_by_tree[tree_id]):
            leaf_values[tree_id, leaf_idx] = weight * value
            clear_mask = ~full_masks.dtype.type(1 << leaf_idx)
            for feature, threshold, goes_left in path:
                split_bin = first_right_bin[feature][threshold]
                leaf_masks[feature][
                    slice(split_bin, None) if goes_left else slice(split_bin), tree_id
                ] &= clear_mask
    return _LookupTables(
        [np.array(edges) for edges in thresholds], leaf_masks, leaf_values
    )


def _iter_leaves(nodes: Nodes, node: Row, path: tuple) -> Iterator[tuple[float, tuple]]:
    """Yield each leaf's value and its decision path as (feature, threshold, goes_left) tuples."""
    if node.leftChild < 0:
        yield node.prediction, path
        return
    feature = node.split.featureIndex
    threshold = node.split.leftCategoriesOrThreshold[0]
    for child, goes_left in ((node.leftChild, True), (node.rightChild, False)):
        yield from _iter_leaves(
            nodes, nodes[node.treeID, child], (*path, (feature, threshold, goes_left))
        )


def _predict_from_tables(tables: _LookupTables, features: np.ndarray) -> np.ndarray:
    if np.isnan(features).any():
        raise ValueError("Features must not be NaN")
    bins = np.array(
        [
            np.searchsorted(*feature)
            for feature in zip(tables.thresholds, features, strict=True)
        ]
    )
    tree_offsets = np.arange(0, tables.values.size, tables.values.shape[1])
    predictions = np.empty(bins.shape[1])
    tile_size = max(1, _TILE_WORDS // len(tree_offsets))
    for start in range(0, len(predictions), tile_size):
        tile = slice(start, start + tile_size)
        masks = (
            table.take(feature_bins, axis=0)
            for table, feature_bins in zip(
                tables.open_leaves, bins[:, tile], strict=True
            )
        )
        exit_leaf_mask = next(masks)
        for mask in masks:
            exit_leaf_mask &= mask
        predictions[tile] = tables.values.take(
            tree_offsets + np.bitwise_count(exit_leaf_mask - 1)
        ).sum(axis=1)
    return predictions
