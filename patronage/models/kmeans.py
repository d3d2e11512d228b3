"""K-means segmentation: fit from scratch, compare values of k, or warm-start from existing segments."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.columns import CUSTOMER_UNIQUE_ID
from patronage.models.arrays import squared_distances
from patronage.models.scaling import Z_COLUMNS, get_z_score_columns
from patronage.models.silhouette import silhouettes
from patronage.runtime import repartition_and_sort, map_concurrently, materialize
from patronage.settings import PARTITION_ROWS

MAX_ITERATIONS = 300
# Number segments by their mean in this column (or the first, if absent) so ids are consistent across runs.
_SEGMENT_ORDER_COLUMN = "z_monetary"
# Means of the same points differ by less than this, regardless of summation order.
_CONVERGENCE_TOLERANCE = 1e-12

type Centres = Mapping[int, Sequence[float]]


@dataclass(frozen=True)
class Segmentation:
    """The centres of segments 0 to k-1 over the feature columns, with each segment's size and mean."""

    columns: Sequence[str]
    centres: Centres
    sizes: Sequence[int]
    means: Sequence[Sequence[float]]
    silhouette: float | None = None

    @property
    def k(self) -> int:
        return len(self.centres)

    def segment(self) -> Column:
        return nearest_centre(self.centres, self.columns)


def nearest_centre(centres: Centres, columns: Sequence[str] = Z_COLUMNS) -> Column:
    """Return the id of the centre nearest to each point, breaking ties by lowest id."""
    cluster_ids = np.array(sorted(centres), dtype=np.int32)

    @F.arrow_udf("int")
    def assign_cluster(*feature_arrays: pa.Array) -> pa.Array:
        return pa.array(
            cluster_ids[_squared_distances(centres, feature_arrays).argmin(axis=0)]
        )

    return assign_cluster(*[f"`{name}`" for name in columns])


def _squared_distances(
    centres: Centres, feature_arrays: Sequence[pa.Array]
) -> np.ndarray:
    """Compute the squared distance from each centre, in id order, to each point in a batch."""
    centre_matrix = np.array(
        [centres[cluster_id] for cluster_id in sorted(centres)], dtype=np.float64
    )
    return squared_distances(centre_matrix, np.column_stack(feature_arrays))


def _mean_point(points_df: DataFrame) -> Column:
    return F.expr(
        f"array({', '.join(f'avg(`{name}`)' for name in get_z_score_columns(points_df))})"
    ).alias("mean")


def _compute_cluster_stats(points_df: DataFrame, centres: Centres) -> DataFrame:
    """Assign points to their nearest ``centre`` and return the ``mean`` and ``size`` of each non-empty cluster."""
    assignment = nearest_centre(centres, get_z_score_columns(points_df)).alias("centre")
    return points_df.groupBy(assignment).agg(
        _mean_point(points_df), F.count("*").alias("size")
    )


def segment_means(
    points_df: DataFrame, segment: str, segment_ids: Sequence[int]
) -> Centres:
    """Return the mean point of each non-empty segment in ``segment_ids``."""
    return dict(
        points_df.where(F.col(segment).isin(*segment_ids))
        .groupBy(segment)
        .agg(_mean_point(points_df))
        .collect()
    )


def refine_centres(
    points_df: DataFrame, centres: Centres, max_iterations: int = MAX_ITERATIONS
) -> Centres:
    """Run Lloyd's algorithm from the given initial centres, which MLlib's DataFrame API does not support.

    Stops on convergence or at ``max_iterations`` and returns the centres used for the final
    assignment. The centre of an empty cluster is left unchanged.
    """
    for _ in range(max_iterations - 1):
        means = dict(_compute_cluster_stats(points_df, centres).drop("size").collect())
        if all(
            np.allclose(
                mean,
                centres[cluster_id],
                rtol=_CONVERGENCE_TOLERANCE,
                atol=_CONVERGENCE_TOLERANCE,
            )
            for cluster_id, mean in means.items()
        ):
            break
        centres = {**centres, **means}
    return centres


def fit_segmentations(
    points_df: DataFrame,
    k_values: Iterable[int],
    seed: int,
    partition_rows: int = PARTITION_ROWS,
) -> list[Segmentation]:
    """Fit k-means for each k concurrently. A result has fewer than k segments only with fewer than k distinct points."""
    partitioned_df = repartition_and_sort(
        points_df, CUSTOMER_UNIQUE_ID, points_df.count(), partition_rows
    )
    vectors_df = materialize(
        partitioned_df.select(
            array_to_vector(F.array(*get_z_score_columns(points_df))).alias("features")
        )
    )

    def fit(k: int) -> Segmentation:
        # The default block solver fails when fewer than k initial centres are found.
        model = KMeans(k=k, seed=seed, maxIter=MAX_ITERATIONS, solver="row").fit(
            vectors_df
        )
        return finalize_segmentation(
            points_df, dict(enumerate(model.clusterCenters())), k
        )

    return map_concurrently(points_df.sparkSession, fit, k_values)


def finalize_segmentation(
    points_df: DataFrame, centres: Centres, k: int
) -> Segmentation:
    """Reinitialize empty clusters, then assign segment ids in a consistent order."""
    columns = get_z_score_columns(points_df)
    sort_idx = (
        columns.index(_SEGMENT_ORDER_COLUMN) if _SEGMENT_ORDER_COLUMN in columns else 0
    )
    while True:
        clusters = sorted(
            _compute_cluster_stats(points_df, centres).collect(),
            key=lambda cluster: (cluster.mean[sort_idx], cluster.mean),
        )
        centres = {
            cluster_id: centres[cluster.centre]
            for cluster_id, cluster in enumerate(clusters)
        }
        farthest = (
            _find_farthest_point(points_df, centres) if len(clusters) < k else None
        )
        if farthest is None:
            return Segmentation(
                columns,
                centres,
                [cluster.size for cluster in clusters],
                [cluster.mean for cluster in clusters],
            )
        centres = refine_centres(points_df, {**centres, len(clusters): farthest})


def _find_farthest_point(
    points_df: DataFrame, centres: Centres
) -> Sequence[float] | None:
    columns = get_z_score_columns(points_df)

    @F.arrow_udf("double")
    def min_squared_distance(*feature_arrays: pa.Array) -> pa.Array:
        return pa.array(_squared_distances(centres, feature_arrays).min(axis=0))

    farthest = (
        points_df.withColumn("gap", min_squared_distance(*columns))
        .orderBy(F.desc("gap"), *columns)
        .first()
    )
    return (
        [farthest[name] for name in columns]
        if farthest.gap > np.finfo(float).eps
        else None
    )


def compare_segmentations(
    points_df: DataFrame,
    k_values: Sequence[int],
    seed: int,
    partition_rows: int = PARTITION_ROWS,
) -> list[Segmentation]:
    """Fit a segmentation and compute its silhouette score for each k below the number of distinct points."""
    columns = get_z_score_columns(points_df)
    distinct_count = len(
        points_df.select(*columns).distinct().take(max(k_values, default=0) + 1)
    )
    valid_k_values = [k for k in k_values if k < distinct_count]
    if not valid_k_values:
        return []
    segmentations = fit_segmentations(points_df, valid_k_values, seed, partition_rows)
    labels = {
        f"k{k}": segmentation.segment()
        for k, segmentation in zip(valid_k_values, segmentations, strict=True)
    }
    scores = silhouettes(
        materialize(points_df.drop(CUSTOMER_UNIQUE_ID).withColumns(labels)),
        list(labels),
        columns,
    )
    return [
        replace(segmentation, silhouette=score.value)
        for segmentation, score in zip(segmentations, scores, strict=True)
    ]


def select_best_segmentation(candidates: Sequence[Segmentation]) -> Segmentation | None:
    """Return the candidate with the highest silhouette score, breaking ties by smallest k."""
    return max(
        candidates,
        key=lambda candidate: (candidate.silhouette, -candidate.k),
        default=None,
    )
