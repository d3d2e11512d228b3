"""Excess-of-mass cluster selection from the minimum spanning tree.

Merging along the spanning tree's trunk edges produces a hierarchy of components. Edges are processed in bounded
batches, shortest first, so the full hierarchy is never held in memory. Each batch forms a merge forest; Spark assigns
sites to its nodes and aggregates weight and density per node. Each tree is then contracted to a single component for
the next batch, carrying the three statistics that later selection needs: size, mass and best descendant stability.
"""

import math
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.operators.joins import salted_lookup_join
from patronage.operators.ordering import with_running_totals
from patronage.operators.profiles import NOISE_LABEL
from patronage.runtime import materialize, materialize_table

# Edges per batch. A batch also includes any further edges tied with its longest.
BAND_LINKS = 500_000
# Duplicate points are at distance 0; this floor on the squared distance keeps their density finite.
_MIN_LEVEL = 1e-24


class _Forest(NamedTuple):
    """A merge forest. Anchor (leaf) nodes come first, children precede parents, and a root is its own parent."""

    anchors: np.ndarray
    parents: np.ndarray
    formed_at: np.ndarray
    # The anchor that represents each node's tree in later batches.
    successors: np.ndarray

    @property
    def is_root(self) -> np.ndarray:
        return self.parents == np.arange(len(self.parents))


class _SubtreeStats(NamedTuple):
    """Statistics aggregated from each node's descendants: point count, mass and best total stability."""

    size: np.ndarray
    mass: np.ndarray
    best_inside: np.ndarray


def with_clusters(
    sites: DataFrame, edges: DataFrame, min_cluster_size: int
) -> DataFrame:
    """Add each site's ``cluster``, given the sites and trunk edges from `spanning.build_spanning_tree`."""
    sites = sites.withColumn("cluster", F.lit(None).cast("long"))
    components, label_offset = None, 0
    while len(batch := edges.orderBy("length").limit(BAND_LINKS).toArrow()):
        in_batch = F.col("length") <= batch["length"][-1].as_py()
        is_last = len(batch) < BAND_LINKS
        forest = _build_merge_forest(
            batch if is_last else edges.where(in_batch).toArrow()
        )
        sites = materialize(
            sites.withColumn(
                "node", _ancestor_at_level(forest, "anchor", F.col("level"))
            )
        )
        stats = _init_subtree_stats(forest, components)
        sizes, mass = _compute_size_and_mass(sites, forest, stats, min_cluster_size)
        clusters = _assign_cluster_labels(
            forest,
            _select_stable_clusters(forest, stats, sizes, mass, min_cluster_size),
        )
        # A cluster selected in this batch overrides any of its descendants selected in earlier batches.
        new_label = _lookup_node_value(
            pa.array(clusters + label_offset, mask=clusters == NOISE_LABEL),
            F.col("node"),
        )
        sites = sites.withColumn("cluster", F.coalesce(new_label, "cluster"))
        label_offset += clusters.max() + 1
        if is_last:
            break
        sites, edges, components = _contract_forest(
            forest, stats, sites, edges.where(~in_batch), components
        )

    if components is not None:
        ranks = with_running_totals(
            sites.select("cluster").dropna().distinct(), ["cluster"], {"rank": F.lit(1)}
        )
        sites = salted_lookup_join(sites, ranks, ["cluster"], "left").withColumn(
            "cluster", F.col("rank") - 1
        )
    return sites.withColumn(
        "cluster", F.coalesce("cluster", F.lit(NOISE_LABEL)).cast("int")
    )


def _build_merge_forest(links: pa.Table) -> _Forest:
    """Merge anchors with union-find in order of edge length. Edges of equal length are merged in a single step."""
    links = links.sort_by("length")
    anchors, endpoints = np.unique(
        np.concatenate([links["fragment"], links["root"]]), return_inverse=True
    )
    parents = list(range(len(anchors)))
    formed_at = [0.0] * len(anchors)
    set_parents = parents.copy()
    top_nodes = parents.copy()
    representatives = parents.copy()

    def find_set(anchor: int) -> int:
        while set_parents[anchor] != anchor:
            set_parents[anchor] = set_parents[set_parents[anchor]]
            anchor = set_parents[anchor]
        return anchor

    edges = zip(
        links["length"].to_pylist(), *endpoints.reshape(2, -1).tolist(), strict=True
    )
    for length, tied_edges in groupby(edges, key=lambda edge: edge[0]):
        pairs = [(find_set(src), find_set(dst)) for _, src, dst in tied_edges]
        children = {set_id: top_nodes[set_id] for pair in pairs for set_id in pair}
        for pair in pairs:
            lower, higher = sorted(map(find_set, pair))
            set_parents[higher] = lower
        for merged_id in sorted({find_set(set_id) for set_id in children}):
            top_nodes[merged_id] = len(parents)
            parents.append(len(parents))
            formed_at.append(length)
            representatives.append(merged_id)
        for set_id, child in children.items():
            parents[child] = top_nodes[find_set(set_id)]
    return _Forest(
        anchors,
        np.array(parents),
        np.array(formed_at),
        anchors[[*map(find_set, representatives)]],
    )


def _ancestor_at_level(
    forest: _Forest, anchor: str, level: Column | None = None
) -> Column:
    """Return the anchor's leaf node, or its highest ancestor formed at or below ``level``; null for unknown anchors."""
    anchors, parents, formed_at, _ = forest

    @F.arrow_udf("long")
    def find_ancestor(anchor_ids: pa.Array, levels: pa.Array) -> pa.Array:
        nodes = np.searchsorted(anchors, anchor_ids) % len(anchors)
        levels = np.asarray(levels)
        is_missing = anchors[nodes] != np.asarray(anchor_ids)
        active = np.flatnonzero(~is_missing)
        while len(active):
            parent_nodes = parents[nodes[active]]
            active = active[
                (parent_nodes != nodes[active])
                & (formed_at[parent_nodes] <= levels[active])
            ]
            nodes[active] = parents[nodes[active]]
        return pa.array(nodes, mask=is_missing)

    return find_ancestor(anchor, F.lit(-1.0) if level is None else level)


def _lookup_node_value(values: pa.Array, node: Column) -> Column:
    @F.arrow_udf("long")
    def look_up(nodes: pa.Array) -> pa.Array:
        return values.take(nodes)

    return look_up(node)


def _init_subtree_stats(forest: _Forest, components: DataFrame | None) -> _SubtreeStats:
    """Initialize anchor nodes with their statistics from earlier batches, and all other nodes with zeros."""
    stats = _SubtreeStats(*np.zeros((3, len(forest.parents))))
    if components is not None:
        previous_stats = (
            components.withColumn("node", _ancestor_at_level(forest, "anchor"))
            .dropna()
            .toArrow()
        )
        for name, values in stats._asdict().items():
            values[np.asarray(previous_stats["node"])] = previous_stats[name]
    return stats


def _compute_size_and_mass(
    sites: DataFrame, forest: _Forest, stats: _SubtreeStats, min_cluster_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's size and the mass of its directly assigned sites, updating ``stats.size`` in place.

    Sites assigned to a root are deferred to a later batch.
    """

    def sum_by_node(df: DataFrame, value: Column) -> np.ndarray:
        sums = (
            df.groupBy("node")
            .agg(F.coalesce(F.sum(value), F.lit(0.0)).alias("total"))
            .toArrow()
        )
        return (
            np.bincount(
                sums["node"], weights=sums["total"], minlength=len(forest.parents)
            )
            * ~forest.is_root
        )

    assigned_sites = sites.where(F.col("node").isNotNull() & (F.col("weight") > 0))
    own_weights = sum_by_node(assigned_sites, F.col("weight"))
    for node in np.flatnonzero(~forest.is_root):
        stats.size[forest.parents[node]] += stats.size[node] + own_weights[node]

    # Points only count towards a cluster from the level at which their component reaches min_cluster_size.
    level_weights = assigned_sites.groupBy("node", "level").agg(
        F.sum("weight").alias("weight")
    )
    cumulative_df = with_running_totals(
        level_weights, ["level"], {"joined": F.col("weight")}, ["node"]
    )
    size = _lookup_node_value(
        pa.array(stats.size.astype(np.int64)), F.col("node")
    ) + F.col("joined")
    added = F.when(size - F.col("weight") >= min_cluster_size, F.col("weight")).when(
        size >= min_cluster_size, size
    )
    return stats.size + own_weights, sum_by_node(
        cumulative_df, added / F.sqrt(F.greatest("level", F.lit(_MIN_LEVEL)))
    )


def _select_stable_clusters(
    forest: _Forest,
    stats: _SubtreeStats,
    sizes: np.ndarray,
    own_mass: np.ndarray,
    min_cluster_size: int,
) -> np.ndarray:
    """Return a mask of cluster nodes at least as stable as their best descendants, updating ``stats`` in place.

    Mass is the sum over points of the density (1 / distance) at which each point joined the cluster.
    Stability is that mass minus the mass of the same points at the density where the cluster merges with another.
    """
    non_roots = np.flatnonzero(~forest.is_root)
    meets_min_size = sizes >= min_cluster_size
    child_cluster_counts = np.bincount(
        forest.parents[non_roots],
        weights=meets_min_size[non_roots],
        minlength=len(sizes),
    )
    is_selected = np.zeros(len(sizes), dtype=bool)
    for node, parent in zip(non_roots, forest.parents[non_roots], strict=True):
        mass = stats.mass[node] + own_mass[node]
        descendant_stability = stats.best_inside[node]
        mass_at_merge = sizes[node] / math.sqrt(
            max(forest.formed_at[parent], _MIN_LEVEL)
        )
        if meets_min_size[node] and child_cluster_counts[parent] == 1:
            # A parent with only one child cluster is a continuation of that cluster.
            stats.mass[parent] += mass
            stats.best_inside[parent] += descendant_stability
        elif meets_min_size[node]:
            stability = mass - mass_at_merge
            is_selected[node] = stability >= descendant_stability
            stats.best_inside[parent] += max(stability, descendant_stability)
            stats.mass[parent] += mass_at_merge
        elif stats.size[parent] >= min_cluster_size:
            # The node is below min_cluster_size, so all its points join the parent cluster at the merge level.
            stats.mass[parent] += mass_at_merge
    return is_selected


def _assign_cluster_labels(forest: _Forest, is_selected: np.ndarray) -> np.ndarray:
    """Label each node with the zero-based cluster ID of its highest selected ancestor (itself included), or noise."""
    clusters = np.full(len(is_selected), NOISE_LABEL)
    next_label = 0
    for node in reversed(range(len(is_selected))):
        clusters[node] = clusters[forest.parents[node]]
        if is_selected[node] and clusters[node] == NOISE_LABEL:
            clusters[node] = next_label
            next_label += 1
    return clusters


def _contract_forest(
    forest: _Forest,
    stats: _SubtreeStats,
    sites: DataFrame,
    edges: DataFrame,
    components: DataFrame | None,
) -> list[DataFrame]:
    """Contract each tree to a single anchor and return the updated sites, remaining edges and component statistics."""

    def remap_anchor(anchor: str) -> Column:
        return F.coalesce(
            _lookup_node_value(
                pa.array(forest.successors), _ancestor_at_level(forest, anchor)
            ),
            anchor,
        )

    # Reset sites that have already been counted, so later batches only track their component membership.
    is_counted = (
        _lookup_node_value(pa.array(forest.is_root.astype(np.int64)), F.col("node"))
        == 0
    )
    resets = {
        name: F.when(is_counted, value).otherwise(F.col(name))
        for name, value in (("weight", 0), ("level", -1.0))
    }
    roots = pa.table({"anchor": forest.successors, **stats._asdict()}).filter(
        forest.is_root
    )
    stats_df = sites.sparkSession.createDataFrame(roots)
    if components is not None:
        stats_df = stats_df.union(
            components.where(_ancestor_at_level(forest, "anchor").isNull())
        )
    remapped_edges = edges.withColumns(
        {endpoint: remap_anchor(endpoint) for endpoint in ("fragment", "root")}
    )
    return [
        *map(
            materialize_table,
            (
                sites.withColumns({**resets, "anchor": remap_anchor("anchor")}),
                remapped_edges,
                stats_df,
            ),
        )
    ]
