"""Histogram-based `GBTRegressor` training for large tables, using compact blocks of binned rows.

MLlib allocates several objects per row for every tree and aggregates every row at every level. This module
aggregates only the smaller child of each split and derives its sibling by histogram subtraction. Bins, row
samples and feature subsets match MLlib's for the same seed, so the trees match too. Only floating-point
rounding differs, which can change the choice between equally good splits.
"""

import json
import math
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.models.arrays import list_column_to_matrix
from patronage.models.binned_rows import BinnedRows, Split
from patronage.runtime import create_local_dataframe, scratch_folder

_EPSILON = np.finfo(np.float64).eps
_MIN_THRESHOLD_SAMPLE = 10_000
_NODE_SCHEMA = """
    treeID int,
    nodeData struct<
        id int, prediction double, impurity double, impurityStats array<double>, rawCount long, gain double,
        leftChild int, rightChild int,
        split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>
    >
"""


@dataclass
class _Tree:
    """A regression tree: per-node target count, sum and sum of squares, plus the splits and their gains."""

    moments: list[np.ndarray]
    splits: list[Split] = field(default_factory=list)
    gains: list[float] = field(default_factory=list)

    def predictions(self) -> np.ndarray:
        counts, sums, _ = np.transpose(self.moments)
        return sums / np.maximum(counts, 1)


def fit(regressor: GBTRegressor, train_df: DataFrame) -> GBTRegressionModel:
    """Fit a model like ``regressor.fit(train_df)``, for squared error, numeric features and fractional feature subsets."""
    spark = train_df.sparkSession
    seed = regressor.getSeed()
    weights = [1.0] + [regressor.getStepSize()] * (regressor.getMaxIter() - 1)
    thresholds = _compute_bin_thresholds(
        train_df.select(regressor.getFeaturesCol()), regressor.getMaxBins(), seed
    )
    features_per_node = math.ceil(
        float(regressor.getFeatureSubsetStrategy()) * len(thresholds)
    )
    subsample_exprs = [
        f"rand({seed + tree_id + 1}) < {regressor.getSubsamplingRate()}D"
        for tree_id in range(len(weights))
    ]
    features = vector_to_array(F.col(regressor.getFeaturesCol()))
    trees = []
    with closing(
        BinnedRows(
            train_df, features, regressor.getLabelCol(), subsample_exprs, thresholds
        )
    ) as binned_rows:

        def compute_histograms(
            splits: Sequence[Split], nodes: Sequence[int]
        ) -> np.ndarray:
            # After the first tree, the target is twice the residual.
            return binned_rows.histograms(splits, nodes) * ((1, 2, 4) if trees else 1)

        for tree_id, weight in enumerate(weights):
            feature_subsets = _sample_feature_subsets(
                spark, seed + tree_id, len(thresholds), features_per_node
            )
            tree = _grow_tree(
                compute_histograms, feature_subsets, regressor.getMaxDepth()
            )
            binned_rows.add_tree((tree.splits, weight * tree.predictions()))
            trees.append(tree)
    return _to_mllib_model(spark, regressor, trees, weights, thresholds)


def _create_mllib_rng(spark: SparkSession, seed: int):
    """Create the same random number generator that MLlib uses."""
    return spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed)


def _sample_feature_subsets(
    spark: SparkSession, seed: int, num_features: int, features_per_node: int
) -> Iterator[list[int]]:
    """Yield the candidate split features for each successive tree node, using reservoir sampling."""
    seed_rng = spark._jvm.java.util.Random(seed)
    rng = _create_mllib_rng(spark, seed)
    while True:
        rng.setSeed(seed_rng.nextLong())
        reservoir = list(range(features_per_node))
        for feature in range(features_per_node, num_features):
            if (slot := int(rng.nextDouble() * (feature + 1))) < features_per_node:
                reservoir[slot] = feature
        yield reservoir


def _compute_bin_thresholds(
    vectors_df: DataFrame, max_bins: int, seed: int
) -> list[np.ndarray]:
    """Compute each feature's bin thresholds from the same sample as MLlib, about ``max_bins`` squared rows."""
    spark = vectors_df.sparkSession
    row_count = vectors_df.count()
    max_bins = min(max_bins, row_count)
    fraction = min(1.0, max(max_bins * max_bins, _MIN_THRESHOLD_SAMPLE) / row_count)
    if fraction < 1:
        # Sample the RDD to match MLlib; `DataFrame.sample` would select different rows.
        sample_rdd = vectors_df._jdf.javaRDD().sample(
            False, fraction, _create_mllib_rng(spark, seed).nextInt()
        )
        vectors_df = DataFrame(
            spark._jsparkSession.createDataFrame(sample_rdd, vectors_df._jdf.schema()),
            spark,
        )
    values = list_column_to_matrix(
        vectors_df.select(vector_to_array(vectors_df[0])).toArrow()[0]
    )
    return [
        _compute_bin_edges(feature, fraction * row_count, max_bins)
        for feature in values.T
    ]


def _compute_bin_edges(
    sample: np.ndarray, expected_rows: float, max_bins: int
) -> np.ndarray:
    """Return midpoints that split a sample, zero-padded to its expected size, into roughly equal-frequency bins."""
    nonzero = sample[sample != 0]
    values, counts = np.unique(nonzero, return_counts=True)
    if (zero_count := expected_rows - len(nonzero)) > _EPSILON * len(nonzero) * 100:
        zero_idx = np.searchsorted(values, 0)
        values = np.insert(values, zero_idx, 0)
        counts = np.insert(counts.astype(float), zero_idx, zero_count)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < max_bins:
        return midpoints
    edges = []
    cumulative_counts = np.cumsum(counts).tolist()
    target_count = stride = expected_rows / max_bins
    for midpoint, current_count, next_count in zip(
        midpoints, cumulative_counts[:-1], cumulative_counts[1:], strict=True
    ):
        if abs(current_count - target_count) < abs(next_count - target_count):
            edges.append(midpoint)
            target_count += stride
    return np.array(edges)


def _grow_tree(
    compute_histograms: Callable[[Sequence[Split], Sequence[int]], np.ndarray],
    feature_subsets: Iterator[list[int]],
    max_depth: int,
) -> _Tree:
    """Grow one tree, with one pass over the rows per level."""
    (root_histogram,) = compute_histograms([], [0])
    tree, frontier = _Tree([root_histogram[0].sum(axis=0)]), {0: root_histogram}
    for remaining_depth in reversed(range(max_depth)):
        level_splits = []
        # Feature subsets are assigned in descending node id order.
        for node in sorted(frontier, reverse=True):
            if children := _split_node(
                tree, node, frontier[node], next(feature_subsets)
            ):
                level_splits.append(
                    (
                        frontier[node],
                        *sorted(children, key=lambda child: tree.moments[child][0]),
                    )
                )
        if not (remaining_depth and level_splits):
            break
        child_histograms, frontier = (
            compute_histograms(
                tree.splits, [smaller_child for _, smaller_child, _ in level_splits]
            ),
            {},
        )
        for (parent_histogram, smaller_child, larger_child), histogram in zip(
            level_splits, child_histograms, strict=True
        ):
            frontier |= {
                smaller_child: histogram,
                larger_child: parent_histogram - histogram,
            }
        frontier = {
            node: histogram
            for node, histogram in frontier.items()
            if not _is_pure_node(node, tree.moments[node])
        }
    return tree


def _split_node(
    tree: _Tree, node: int, histogram: np.ndarray, features: list[int]
) -> tuple[int, int] | None:
    """Apply the split with the largest variance reduction and return the child ids, or None if no gain is positive."""
    left = histogram[features].cumsum(axis=1)
    right = left[:, -1:] - left
    gains = _variance(tree.moments[node])
    count = max(tree.moments[node][0], 1)
    for side in (left, right):
        gains = np.where(
            side[..., 0] > 0, gains - side[..., 0] / count * _variance(side), -np.inf
        )
    best_split = np.unravel_index(gains.argmax(), gains.shape)
    if gains[best_split] <= 0:
        return None
    tree.splits.append((node, features[best_split[0]], int(best_split[1])))
    tree.gains.append(gains[best_split])
    tree.moments += [left[best_split].copy(), right[best_split].copy()]
    return len(tree.moments) - 2, len(tree.moments) - 1


def _variance(moments: np.ndarray) -> np.ndarray:
    count = np.maximum(moments[..., 0], 1)
    return (moments[..., 2] - moments[..., 1] ** 2 / count) / count


def _is_pure_node(node: int, moments: np.ndarray) -> bool:
    """Return whether MLlib treats a node as pure and skips its feature sampling. Single-row left children always qualify."""
    return abs(_variance(moments)) < _EPSILON or (moments[0] == 1 and node % 2 == 1)


def _to_mllib_model(
    spark: SparkSession,
    regressor: GBTRegressor,
    trees: Sequence[_Tree],
    weights: Sequence[float],
    thresholds: Sequence[np.ndarray],
) -> GBTRegressionModel:
    """Convert the trees to a model via MLlib's persistence format, the only way to supply them from Python."""
    param_map = {
        param.name: value for param, value in regressor.extractParamMap().items()
    }
    header = {
        "timestamp": int(time.time() * 1000),
        "sparkVersion": spark.version,
        "defaultParamMap": {},
    }

    def serialize_metadata(
        model_type: str, uid: str, params: dict, **extra_metadata: int
    ) -> str:
        class_name = f"org.apache.spark.ml.regression.{model_type}RegressionModel"
        return json.dumps(
            {
                "class": class_name,
                "uid": uid,
                "paramMap": params,
                **header,
                **extra_metadata,
            }
        )

    model_metadata = serialize_metadata(
        "GBT",
        regressor.uid,
        param_map,
        numFeatures=len(thresholds),
        numTrees=len(trees),
    )
    trees_metadata = [
        (tree_id, serialize_metadata("DecisionTree", f"tree_{tree_id}", {}), weight)
        for tree_id, weight in enumerate(weights)
    ]
    nodes = [
        (tree_id, node)
        for tree_id, tree in enumerate(trees)
        for node in _serialize_nodes(tree, thresholds)
    ]
    path = scratch_folder(spark)
    create_local_dataframe(spark, [(model_metadata,)], "value string").coalesce(
        1
    ).write.text(f"{path}/metadata")
    create_local_dataframe(
        spark, trees_metadata, "treeID int, metadata string, weights double"
    ).write.parquet(f"{path}/treesMetadata")
    create_local_dataframe(spark, nodes, _NODE_SCHEMA).write.parquet(f"{path}/data")
    return GBTRegressionModel.load(path)


def _serialize_nodes(tree: _Tree, thresholds: Sequence[np.ndarray]) -> Iterator[tuple]:
    split_fields = {
        node: (
            tree.gains[split_idx],
            2 * split_idx + 1,
            2 * split_idx + 2,
            (feature, [thresholds[feature][last_left_bin]], -1),
        )
        for split_idx, (node, feature, last_left_bin) in enumerate(tree.splits)
    }
    leaf_fields = (-1.0, -1, -1, (-1, [], -1))
    for node, (moments, prediction) in enumerate(
        zip(tree.moments, tree.predictions(), strict=True)
    ):
        yield node, prediction, float(_variance(moments)), moments.tolist(), int(
            moments[0]
        ), *split_fields.get(node, leaf_fields)
