"""Exact HDBSCAN as a sequence of Spark jobs.

Implements the algorithm from Campello, Moulavi and Sander, "Density-Based Clustering Based on
Hierarchical Density Estimates" (2013):

1. Points are deduplicated into weighted sites, which `cells` partitions into spatial cells of similar size.
2. `cores` computes each site's core distance.
3. `spanning` builds the minimum spanning tree under mutual reachability distance.
4. `hierarchy` extracts clusters from that tree and selects them by excess of mass.

A site searches another cell if and only if it could contain a nearer neighbour, so the
clustering is exact. Edges of equal length are cut together, which makes the result independent
of input order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.models.density import cells, cores, hierarchy, spanning
from patronage.models.scaling import Z_COLUMNS
from patronage.operators.joins import salted_lookup_join
from patronage.operators.profiles import NOISE_LABEL
from patronage.runtime import materialize


def with_density_clusters(
    points: DataFrame,
    label_col: str,
    min_cluster_size: int,
    core_neighbours: int,
    columns: Sequence[str] = Z_COLUMNS,
    min_cell_sites: int = cells.MIN_CELL_SITES,
) -> DataFrame:
    """Add ``label_col`` with each point's zero-based cluster ID, or -1 for noise.

    A point's core distance is the distance to its ``core_neighbours``-th nearest neighbour, excluding
    itself. The whole dataset is never selected as a single cluster.
    """
    if min_cluster_size < 2 or core_neighbours < 1:
        raise ValueError(
            "Clusters need at least two points, and core distances at least one neighbour"
        )
    sites = materialize(points.groupBy(*columns).agg(F.count("*").alias("weight")))
    site_count, point_count = sites.agg(F.count("*"), F.sum("weight")).first()
    if site_count < 2 or point_count < max(2 * min_cluster_size, core_neighbours + 1):
        return points.withColumn(label_col, F.lit(NOISE_LABEL))

    cells_df = cells.place(sites, columns, site_count, min_cell_sites)
    cells_df = cores.with_core_distances(cells_df, columns, core_neighbours)
    sites, trunk = spanning.build_spanning_tree(
        cells_df, sites.schema, columns, min_cluster_size
    )
    labels = hierarchy.with_clusters(sites, trunk, min_cluster_size).select(
        *columns, F.col("cluster").alias(label_col)
    )
    return salted_lookup_join(points, labels, columns).select(
        *points.columns, label_col
    )
