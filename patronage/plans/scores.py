"""Score monitoring jobs: summary statistics, distribution, concentration, drift and accuracy."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.columns import CUTOFF, CUSTOMER_UNIQUE_ID, PREDICTION, SCORE, SCORE_DATE
from patronage.jobs import job
from patronage.operators import accuracy, drift, labels, scores
from patronage.operators.joins import union_by_name
from patronage.runtime import map_concurrently
from patronage.settings import DEFAULTS, Settings
from patronage.shop import SalesTables
from patronage.sources.output import Output
from patronage.sources.snapshots import SnapshotStore
from patronage.sources.tables import (
    read_latest_scores,
    read_sales,
    read_segments,
    read_snapshots,
)


@job
def score_snapshot(
    spark: SparkSession, data_dir: str, score_date: date | None = None
) -> DataFrame:
    """Read the score snapshot for ``score_date`` (the latest by default); raise if it does not exist."""
    return SnapshotStore(spark, data_dir).read(score_date)


@job
def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each snapshot: moments, exact percentiles, and counts of null, zero and negative scores."""
    return scores.describe_scores(read_snapshots(spark, data_dir))


@job
def score_histogram(spark: SparkSession, data_dir: str, bins: int = 100) -> DataFrame:
    """Compute histograms of the latest scores, both raw and with negative scores clipped to zero."""
    latest_scores = read_latest_scores(spark, data_dir)
    variants = {"raw": F.col(SCORE), "clipped": scores.clipped_score()}

    def build_histogram(variant: str) -> DataFrame:
        return scores.histogram(latest_scores, variants[variant], bins).select(
            F.lit(variant).alias("variant"), "*"
        )

    return union_by_name(*map_concurrently(spark, build_histogram, variants))


@job
def above_median_histogram(
    spark: SparkSession, data_dir: str, bins: int = 50
) -> DataFrame:
    """Compute a histogram of the latest scores that are strictly above the median."""
    return scores.histogram(
        scores.filter_above_median(read_latest_scores(spark, data_dir)),
        F.col(SCORE),
        bins,
    )


@job
def top_scores(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the top ``count`` customers by predicted CLV."""
    return scores.get_top_scores(read_latest_scores(spark, data_dir), count)


@job
def value_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the concentration of predicted CLV in the top 1%, 10% and 20% of customers for each snapshot."""
    return scores.concentration(read_snapshots(spark, data_dir), [SCORE_DATE]).drop(
        "avg_clv"
    )


@job
def cumulative_clv_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full concentration curve for customers in the CRM segments table, ranked by descending score."""
    crm_scores = read_latest_scores(spark, data_dir).join(
        read_segments(spark, data_dir), CUSTOMER_UNIQUE_ID, "left_semi"
    )
    return scores.concentration_curve(crm_scores)


@job
def score_drift_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population stability index (PSI) of each snapshot, using the earliest as the baseline."""
    return drift.score_drift(read_snapshots(spark, data_dir))


def _join_future_spend(
    snapshots: DataFrame, sales: SalesTables, settings: Settings
) -> DataFrame:
    """Join known customers' non-null scores to their actual spend over the horizon following each score date."""
    cutoffs = scores.get_snapshot_dates(snapshots) or [settings.reference_date]
    scored = snapshots.dropna(subset=SCORE).withColumn(CUTOFF, F.col(SCORE_DATE))
    return labels.with_future_spend(scored, sales, cutoffs, settings.horizon_days)


def snapshot_accuracy(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Compute MAE and Spearman correlation per snapshot, after converting scores back to predicted spend."""
    outcomes = _join_future_spend(
        read_snapshots(spark, data_dir), read_sales(spark, data_dir), settings
    )
    metrics = accuracy.accuracy(
        outcomes.withColumn(PREDICTION, F.col(SCORE) / settings.margin_rate),
        [SCORE_DATE],
    )
    return metrics.select(SCORE_DATE, "people", "mae", "spearman")


@job
def score_accuracy_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Backtest each snapshot against actual future spend, and flag the best-performing one."""
    metrics = accuracy.flag_best_date(
        snapshot_accuracy(spark, data_dir, settings), SCORE_DATE, "is_best"
    )
    return Output(spark, output_dir).write_json("score_accuracy", metrics)


@job
def score_decile_lift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare predicted CLV with actual margin for each decile of the latest scores."""
    snapshots = read_snapshots(spark, data_dir)
    latest_snapshot = snapshots.where(
        F.col(SCORE_DATE) == F.lit(scores.get_latest_snapshot_date(snapshots))
    )
    return accuracy.decile_lift(
        _join_future_spend(latest_snapshot, read_sales(spark, data_dir), settings),
        settings.margin_rate,
    )
