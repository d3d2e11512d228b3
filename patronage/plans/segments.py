"""Customer segmentation and segment profiling jobs."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.columns import (
    DENSITY_SEGMENT,
    KMEANS_SEGMENT,
    CUSTOMER_UNIQUE_ID,
    PROFILE_FEATURES,
    SEGMENT,
)
from patronage.jobs import job
from patronage.models import kmeans
from patronage.models.density import with_density_clusters
from patronage.models.scaling import (
    get_z_score_columns,
    standardize,
    with_principal_components,
)
from patronage.models.silhouette import silhouettes
from patronage.operators import profiles
from patronage.operators.validation import require_columns
from patronage.plans.features import load_or_build_features, read_stored_features
from patronage.runtime import create_local_dataframe, materialize, run_concurrently
from patronage.settings import DEFAULTS, Settings
from patronage.sources.output import Output
from patronage.sources.tables import DENSITY_TABLE, KMEANS_TABLE, read_segments

logger = logging.getLogger(__name__)


@job
def standardized_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Standardize the clustering features to z-scores, excluding customers with any missing value."""
    return standardize(
        load_or_build_features(spark, data_dir, settings), settings.segment_features
    )


def _fit_kmeans_candidates(
    points: DataFrame, settings: Settings
) -> list[kmeans.Segmentation]:
    k_values = range(settings.min_segments, settings.max_segments + 1)
    return kmeans.compare_segmentations(
        points, k_values, settings.seed, settings.segment_partition_rows
    )


def _select_best_kmeans(
    points: DataFrame, output: Output, settings: Settings
) -> dict[str, Column]:
    """Write the silhouette score for each k, and return the best fit's segment, k and silhouette (null if no fit)."""
    candidates = _fit_kmeans_candidates(points, settings)
    scores = [(candidate.k, candidate.silhouette) for candidate in candidates]
    output.write_csv(
        "silhouettes",
        create_local_dataframe(output.spark, scores, "k int, silhouette double"),
        "k",
    )
    best = kmeans.select_best_segmentation(candidates)
    segment, k, score = map(
        F.lit, (best.segment(), best.k, best.silhouette) if best else (None, None, None)
    )
    return {
        KMEANS_SEGMENT: segment.cast("int"),
        "k": k.cast("int"),
        "silhouette": score.cast("double"),
    }


def _with_density_segments(
    points: DataFrame, output: Output, settings: Settings
) -> DataFrame:
    """Add the density segment column, then write and log the cluster count and noise fraction."""
    hdbscan_params = settings.min_cluster_size, settings.core_neighbours
    clustered = materialize(
        with_density_clusters(
            points, DENSITY_SEGMENT, *hdbscan_params, get_z_score_columns(points)
        )
    )
    summary = output.write_json(
        "density_summary", profiles.noise_summary(clustered, DENSITY_SEGMENT)
    ).first()
    logger.info(
        "Found %d dense clusters; the share of noise is %s",
        summary.segments,
        summary.noise_share,
    )
    return clustered


@job
def kmeans_k_selection(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare k-means fits across values of k, reporting silhouette scores, centroids and cluster sizes."""
    points = standardized_features(spark, data_dir, settings)
    candidates = _fit_kmeans_candidates(points, settings)
    best = kmeans.select_best_segmentation(candidates)
    rows = [
        (
            fit.k,
            segment,
            fit.sizes[segment],
            *fit.means[segment],
            fit.silhouette,
            fit is best,
        )
        for fit in candidates
        for segment in range(fit.k)
    ]
    metrics_ddl = ", ".join(
        f"{name} double" for name in (*get_z_score_columns(points), "silhouette")
    )
    return create_local_dataframe(
        spark,
        rows,
        f"k int, {KMEANS_SEGMENT} int, customers long, {metrics_ddl}, selected boolean",
    )


@job
def kmeans_segmentation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Segment customers with k-means, selecting k by silhouette score."""
    output = Output(spark, output_dir)
    features = load_or_build_features(spark, data_dir, settings)
    points = standardize(features, settings.segment_features)
    kmeans_cols = _select_best_kmeans(points, output, settings)
    segments = (
        points.withColumns(kmeans_cols)
        .select(CUSTOMER_UNIQUE_ID, *kmeans_cols)
        .dropna(subset="k")
    )
    output.write_table(
        KMEANS_TABLE,
        features.join(
            segments.select(CUSTOMER_UNIQUE_ID, KMEANS_SEGMENT), CUSTOMER_UNIQUE_ID
        ),
    )
    return segments


@job
def kmeans_segment_refresh(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Refit the marketing segments on current features, warm-starting from the CRM segments to keep IDs stable."""
    previous_segments = read_segments(spark, data_dir).withColumnRenamed(
        SEGMENT, "previous_segment"
    )
    points = materialize(
        standardized_features(spark, data_dir, settings).join(
            previous_segments, CUSTOMER_UNIQUE_ID, "left"
        )
    )
    initial_centroids = kmeans.segment_means(
        points, "previous_segment", range(settings.marketing_segments)
    )
    if not initial_centroids:
        return points.select(
            CUSTOMER_UNIQUE_ID,
            "previous_segment",
            F.lit(None).cast("int").alias(KMEANS_SEGMENT),
        ).limit(0)
    segment = kmeans.nearest_centre(
        kmeans.refine_centres(points, initial_centroids), get_z_score_columns(points)
    )
    return points.select(
        CUSTOMER_UNIQUE_ID, "previous_segment", segment.alias(KMEANS_SEGMENT)
    )


@job
def density_segmentation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find customer clusters of arbitrary shape with HDBSCAN, and label unclustered customers as noise."""
    output = Output(spark, output_dir)
    features = load_or_build_features(spark, data_dir, settings)
    clustered = _with_density_segments(
        standardize(features, settings.segment_features), output, settings
    )
    segments = clustered.select(CUSTOMER_UNIQUE_ID, DENSITY_SEGMENT)
    run_concurrently(
        spark,
        lambda: output.write_table(
            DENSITY_TABLE, features.join(segments, CUSTOMER_UNIQUE_ID)
        ),
        lambda: output.write_table(
            "density_map",
            with_principal_components(clustered).drop(*get_z_score_columns(clustered)),
        ),
    )
    return segments


@job
def chosen_feature_segmentation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Cluster the stored feature table on ``settings.segment_features`` with both k-means and HDBSCAN.

    A customer is excluded only if one of those features is null. The features and both segment labels are
    written to ``feature_segments``.
    """
    output = Output(spark, output_dir)
    features = read_stored_features(spark, data_dir, settings).drop(
        KMEANS_SEGMENT, DENSITY_SEGMENT
    )
    points = standardize(features, settings.segment_features)
    kmeans_cols, clustered = run_concurrently(
        spark,
        lambda: _select_best_kmeans(points, output, settings),
        lambda: _with_density_segments(points, output, settings),
    )
    segments = clustered.withColumns(kmeans_cols).select(
        CUSTOMER_UNIQUE_ID, *kmeans_cols, DENSITY_SEGMENT
    )
    output.write_table(
        "feature_segments",
        features.join(segments.drop("k", "silhouette"), CUSTOMER_UNIQUE_ID),
    )
    return segments


@job
def segment_silhouette(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the silhouette score of the CRM segments on the standardized features, excluding noise."""
    non_noise_segments = read_segments(spark, data_dir).where(F.col(SEGMENT) >= 0)
    points = materialize(
        standardized_features(spark, data_dir, settings)
        .join(non_noise_segments, CUSTOMER_UNIQUE_ID)
        .drop(CUSTOMER_UNIQUE_ID)
    )
    ((customer_count, segment_count, score, _),) = silhouettes(
        points, [SEGMENT], get_z_score_columns(points)
    )
    return create_local_dataframe(
        spark,
        [(customer_count, segment_count, score)],
        "people long, segments long, silhouette double",
    )


@job
def pca_projection(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Project customers onto the first two principal components for plotting the CRM segments."""
    projected = with_principal_components(
        standardized_features(spark, data_dir, settings)
    )
    return projected.select(CUSTOMER_UNIQUE_ID, "x", "y").join(
        read_segments(spark, data_dir), CUSTOMER_UNIQUE_ID, "left"
    )


@job
def segment_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Export each segment's feature means, size and share of customers, sorted by descending spend."""
    segmented = load_or_build_features(spark, data_dir, settings).join(
        read_segments(spark, data_dir), CUSTOMER_UNIQUE_ID
    )
    return export_profiles(segmented, Output(spark, output_dir))


@job
def stored_segment_profiles(
    spark: SparkSession, path: str, label: str, output_dir: str | None = None
) -> DataFrame:
    """Export segment profiles from any Parquet table of features and segments, grouped by the ``label`` column.

    Noise is profiled as its own segment, and customers with a null label are excluded.
    """
    features = require_columns(
        spark.read.parquet(path), [label, *PROFILE_FEATURES], path
    )
    segmented = features.select(F.col(label).alias(SEGMENT), *PROFILE_FEATURES).dropna(
        subset=SEGMENT
    )
    exported = export_profiles(
        segmented, Output(spark, output_dir), f"{label}_profiles"
    )
    return exported.select(F.lit(label).alias("label_column"), "*")


def export_profiles(
    segmented: DataFrame, output: Output, name: str = "segment_profiles"
) -> DataFrame:
    """Write the segment profiles to CSV, sorted by descending spend, and return the data read back from the file."""
    return output.write_csv(
        name, profiles.profile_segments(segmented), F.desc("monetary"), SEGMENT
    )


@job
def segment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers in each CRM segment."""
    return profiles.sizes(read_segments(spark, data_dir))


@job
def segment_noise_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of non-noise CRM segments and the fraction of customers labeled as noise."""
    return profiles.noise_summary(read_segments(spark, data_dir))
