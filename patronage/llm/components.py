"""Connected components of a graph whose nodes are integer ids."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.batches import rebatch_by_key
from patronage.operators.joins import salted_lookup_join
from patronage.runtime import IterativeCheckpoint

LINK_SCHEMA = "node long, parent long"


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components of each index pair (union-find). ``roots`` maps each index to its component's smallest."""
    roots = roots.copy()
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``component_id``, the smallest id in its component.

    Each edge points from a ``node`` to a smaller ``parent``. Every iteration repartitions the edges by node,
    which avoids skew from high-degree parents, and contracts them into star graphs within each task. Pointer
    jumping then redirects each edge to its grandparent, halving the paths that cross partitions.
    """
    checkpoint = IterativeCheckpoint()
    while True:
        partitioned_edges = edges.repartition("node").sortWithinPartitions("node")
        stars = checkpoint.replace(
            partitioned_edges.mapInArrow(_contract_components, LINK_SCHEMA)
        )
        if _are_disjoint_stars(stars):
            return stars.withColumnRenamed("parent", "component_id")
        grandparents = (
            stars.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
        )
        edges = salted_lookup_join(stars, grandparents, ["parent"], "left").select(
            "node", F.coalesce("grandparent", "parent").alias("parent")
        )


def _contract_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in rebatch_by_key(batches, "node"):
        nodes, endpoint_idx = np.unique(
            np.concatenate([edges["node"], edges["parent"]]), return_inverse=True
        )
        parents = nodes[
            union_components(np.arange(len(nodes)), *endpoint_idx.reshape(2, -1))
        ]
        yield pa.record_batch({"node": nodes, "parent": parents}).filter(
            nodes != parents
        )


def _are_disjoint_stars(stars: DataFrame) -> bool:
    """Check that no node has multiple parent edges or is both a child and a parent."""
    endpoints = stars.select(
        F.posexplode(F.array("node", "parent")).alias("is_parent", "id")
    )
    role_counts = endpoints.groupBy("id").agg(
        (F.count_if(F.col("is_parent") == 0) + F.max("is_parent")).alias("roles")
    )
    return role_counts.where(F.col("roles") > 1).count() == 0
