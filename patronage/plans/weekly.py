"""Weekly end-to-end pipeline, from transactions to experiment allocation."""

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.columns import (
    EXPERIMENT_ARM,
    CUTOFF,
    KMEANS_SEGMENT,
    LABEL,
    CUSTOMER_UNIQUE_ID,
    SCORE,
    SCORE_DATE,
    SEGMENT,
    TIER,
)
from patronage.jobs import job
from patronage.models import kmeans
from patronage.models.scaling import standardize
from patronage.operators.features import build_labeled_features
from patronage.operators.tiers import CUTOFF_QUANTILES, label_customers
from patronage.operators.transactions import get_last_purchase_date
from patronage.plans.experiments import allocate_offers
from patronage.plans.scoring import publish_scores
from patronage.plans.segments import export_profiles
from patronage.plans.stages import StageRunner
from patronage.plans.tiers import export_matrix
from patronage.plans.value_model import train_at_cutoff
from patronage.runtime import run_concurrently
from patronage.settings import DEFAULTS, Settings
from patronage.sources.model_store import ModelStore
from patronage.sources.output import Output
from patronage.sources.snapshots import SnapshotStore
from patronage.sources.tables import (
    ALLOCATION_TABLE,
    FEATURE_TABLE,
    KMEANS_TABLE,
    SHOP_TABLES,
    read_shop,
    table_path,
)

DISSATISFIED_SEGMENT = 1


@job
def weekly_customer_value_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build features, retrain the model, score and segment customers, and assign tiers and experiment arms.

    Recency is relative to the reference date, and the label is spend after the training cutoff. If the
    orders do not cover that cutoff's full horizon, the run fails before writing any output.

    Each stage is persisted to the output directory. Rerunning with the same inputs and settings
    resumes after the last completed stage. Snapshots for other run dates are preserved.
    """
    settings = replace(settings, run_date=settings.score_date)
    cutoff = settings.training_cutoff or settings.reference_date
    shop = read_shop(spark, data_dir)
    _require_complete_horizon(shop.orders, cutoff, settings)
    output = Output(spark, output_dir)
    model_store = ModelStore(spark, output.folder)
    runner = StageRunner(
        output, "weekly", [table_path(data_dir, name) for name in SHOP_TABLES], settings
    )

    train_df = runner.table(
        "training_set",
        lambda: build_labeled_features(
            shop, settings.reference_date, [cutoff], settings.horizon_days
        ),
    )
    features_df = runner.table(FEATURE_TABLE, lambda: train_df.drop(CUTOFF, LABEL))
    runner.run(
        "model", lambda: model_store.save(train_at_cutoff(train_df, cutoff, settings))
    )
    runner.run(
        "scores",
        lambda: publish_scores(model_store.load(cutoff), features_df, output, settings),
    )
    scores_df = SnapshotStore(spark, output.folder).read(settings.run_date)
    segments_df = runner.table(
        KMEANS_TABLE, lambda: _with_segments(features_df, settings)
    )
    segments_df = segments_df.withColumnRenamed(KMEANS_SEGMENT, SEGMENT)
    labeled_df = runner.table(
        "labeled_customers",
        lambda: label_customers(segments_df, scores_df, settings.strategies).drop(
            *CUTOFF_QUANTILES
        ),
    )
    allocation_df = runner.table(
        ALLOCATION_TABLE, lambda: allocate_offers(labeled_df, settings)
    )
    runner.run("reports", lambda: _export_reports(labeled_df, output))

    return labeled_df.join(
        allocation_df.drop(SEGMENT, TIER), CUSTOMER_UNIQUE_ID, "left"
    ).select(
        CUSTOMER_UNIQUE_ID,
        SCORE_DATE,
        "monetary",
        SCORE,
        F.col(SEGMENT).alias(KMEANS_SEGMENT),
        TIER,
        "segment_strategy",
        EXPERIMENT_ARM,
        "policy_code",
        "expected_cost",
    )


def _require_complete_horizon(
    orders_df: DataFrame, cutoff: date, settings: Settings
) -> None:
    """Raise if orders do not cover the full horizon, since labels would be understated or even all zero."""
    horizon_end = cutoff + timedelta(settings.horizon_days)
    complete_until = settings.complete_until or get_last_purchase_date(orders_df)
    if complete_until is None or complete_until < horizon_end:
        raise ValueError(
            f"Labels at {cutoff} need orders until {horizon_end}, but they end on {complete_until}; set an earlier training_cutoff"
        )


def _with_segments(features_df: DataFrame, settings: Settings) -> DataFrame:
    """Add the k-means marketing segment, which is null for customers missing a clustering feature.

    Segment IDs match the strategy mapping: 1 has the lowest mean review score, and the rest are in ascending spend order.
    """
    scaled_df = standardize(features_df)
    if scaled_df.isEmpty():
        return features_df.withColumn(KMEANS_SEGMENT, F.lit(None).cast("int"))
    k_values = [settings.marketing_segments]
    (model,) = kmeans.fit_segmentations(
        scaled_df, k_values, settings.seed, settings.segment_partition_rows
    )
    mean_review_scores = [
        mean[model.columns.index("z_avg_review_score")] for mean in model.means
    ]
    centres = [model.centres[segment] for segment in range(model.k)]
    centres.insert(
        DISSATISFIED_SEGMENT,
        centres.pop(mean_review_scores.index(min(mean_review_scores))),
    )
    segment_col = kmeans.nearest_centre(dict(enumerate(centres)))
    return features_df.join(
        scaled_df.select(CUSTOMER_UNIQUE_ID, segment_col.alias(KMEANS_SEGMENT)),
        CUSTOMER_UNIQUE_ID,
        "left",
    )


def _export_reports(labeled_df: DataFrame, output: Output) -> None:
    run_concurrently(
        output.spark,
        lambda: export_profiles(labeled_df, output),
        lambda: export_matrix(labeled_df, output),
    )
