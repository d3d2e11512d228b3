"""Exact SHAP values for the predictions of a gradient-boosted tree model.

Uses the value function from Lundberg et al., "Consistent Individualized Feature Attribution for Tree
Ensembles" (2018): at a split on a feature outside the coalition, both branches are weighted by
their training row counts. A leaf's contribution depends only on which of its few path
conditions a customer satisfies, so it is precomputed in a lookup table.
"""

import math
from collections.abc import Iterator, Mapping
from itertools import combinations, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from patronage.columns import CUSTOMER_UNIQUE_ID, PREDICTION
from patronage.models.arrays import list_column
from patronage.models.boosting import ValueModel, model_input
from patronage.models.leaf_tables import load_saved_nodes


class _Condition(NamedTuple):
    """The path condition ``low < feature <= high``. ``cover`` is the fraction of training rows that satisfy it."""

    low: float = -math.inf
    high: float = math.inf
    cover: float = 1.0


class _Leaf(NamedTuple):
    value: float
    conditions: dict[int, _Condition]


def explain_predictions(model: ValueModel, customers: DataFrame) -> DataFrame:
    """Return each customer's predicted spend, the model's ``base_value``, and one ``shap_`` column per feature.

    The base value and the SHAP values sum to the prediction.
    """
    leaves = _leaves(customers.sparkSession, model)
    tables = [
        (leaf.conditions, _build_shapley_table(leaf))
        for leaf in leaves
        if leaf.conditions
    ]
    base_value = sum(
        leaf.value
        * math.prod(condition.cover for condition in leaf.conditions.values())
        for leaf in leaves
    )

    @F.arrow_udf("array<double>")
    def compute_shap_values(*columns: pa.Array) -> pa.Array:
        values = np.array(columns)
        shap_values = np.zeros_like(values)
        for conditions, table in tables:
            bitmask = np.zeros(values.shape[1], dtype=np.intp)
            for feature, (low, high, _) in conditions.items():
                bitmask = 2 * bitmask + (
                    (values[feature] > low) & (values[feature] <= high)
                )
            shap_values[list(conditions)] += table[:, bitmask]
        return list_column(shap_values.T)

    explained = model.predict(customers).withColumn(
        "_shap", compute_shap_values(*map(model_input, model.features))
    )
    return explained.select(
        CUSTOMER_UNIQUE_ID,
        PREDICTION,
        F.lit(base_value).alias("base_value"),
        *[
            F.col("_shap")[index].alias(f"shap_{name}")
            for index, name in enumerate(model.features)
        ],
    )


def load_tree_nodes(
    spark: SparkSession, model: ValueModel
) -> dict[tuple[int, int], Row]:
    """Load the model's nodes, keyed by (tree id, node id)."""
    return load_saved_nodes(spark, model.trees)


def _leaves(spark: SparkSession, model: ValueModel) -> list[_Leaf]:
    nodes = load_tree_nodes(spark, model)
    return [
        leaf
        for tree_id, weight in enumerate(model.trees.treeWeights)
        for leaf in _iter_leaves(nodes, nodes[tree_id, 0], weight, {})
    ]


def _iter_leaves(
    nodes: Mapping[tuple[int, int], Row],
    node: Row,
    weight: float,
    conditions: dict[int, _Condition],
) -> Iterator[_Leaf]:
    if node.leftChild < 0:
        yield _Leaf(weight * node.prediction, conditions)
        return
    feature = node.split.featureIndex
    threshold = node.split.leftCategoriesOrThreshold[0]
    low, high, cover = conditions.get(feature, _Condition())
    branches = {
        node.leftChild: (low, min(high, threshold)),
        node.rightChild: (max(low, threshold), high),
    }
    for child_id, bounds in branches.items():
        child = nodes[node.treeID, child_id]
        child_condition = _Condition(*bounds, cover * child.rawCount / node.rawCount)
        yield from _iter_leaves(
            nodes, child, weight, {**conditions, feature: child_condition}
        )


def _build_shapley_table(leaf: _Leaf) -> np.ndarray:
    """Compute the Shapley value of each path feature (rows) for each bitmask of satisfied conditions (columns)."""
    covers = np.array([condition.cover for condition in leaf.conditions.values()])
    num_features = len(covers)
    satisfied = np.array(list(product((0.0, 1.0), repeat=num_features))).T
    table = np.zeros_like(satisfied)
    for feature in range(num_features):
        other_features = set(range(num_features)) - {feature}
        for size in range(num_features):
            weight = 1 / (num_features * math.comb(num_features - 1, size))
            for coalition in combinations(other_features, size):
                path_prob = (
                    satisfied[list(coalition)].prod(axis=0)
                    * covers[list(other_features - set(coalition))].prod()
                )
                table[feature] += (
                    weight * path_prob * (satisfied[feature] - covers[feature])
                )
    return leaf.value * table
