"""Jobs that assign customer value tiers and compare them with CRM segments."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.columns import CUSTOMER_UNIQUE_ID, SCORE, SCORE_DATE, SEGMENT, TIER
from patronage.jobs import job
from patronage.operators import scores, tiers
from patronage.operators.quantiles import approximate_quantiles
from patronage.runtime import run_concurrently
from patronage.settings import DEFAULTS, Settings
from patronage.sources.output import Output
from patronage.sources.tables import read_latest_scores, read_segments, read_snapshots

TRACKED_QUANTILES = {"p50": 0.50, "p80": 0.80, "p95": 0.95, "p99": 0.99}


def labeled_customers(
    spark: SparkSession,
    data_dir: str,
    score_date: date | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return all CRM customers with their segment, score, tier, strategy and the tier cutoffs."""
    snapshot_df = scores.get_snapshot_scores(
        read_snapshots(spark, data_dir), score_date
    )
    if score_date and snapshot_df.isEmpty():
        raise ValueError(f"There are no scores for {score_date}")
    return tiers.label_customers(
        read_segments(spark, data_dir), snapshot_df, settings.strategies
    )


def export_matrix(labeled_df: DataFrame, output: Output) -> DataFrame:
    """Write the segment-tier matrix to CSV and read it back."""
    return output.write_csv(
        "segment_tier_matrix", tiers.tier_matrix(labeled_df), SEGMENT, F.desc("avg_clv")
    )


@job
def customer_tier_labeling(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    score_date: date | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Assign each CRM customer a value tier and marketing strategy, using the latest or a given date's scores.

    Also writes the segment-tier matrix and a report of tier cutoffs and shares.
    """
    output = Output(spark, output_dir)
    labeled_df = labeled_customers(spark, data_dir, score_date, settings)
    stored_df, _, _ = run_concurrently(
        spark,
        lambda: output.write_table(
            "labeled_customers", labeled_df.drop(*tiers.CUTOFF_QUANTILES)
        ),
        lambda: export_matrix(labeled_df, output),
        lambda: output.write_json("tier_shares", tiers.tier_shares(labeled_df)),
    )
    return stored_df


@job
def tier_cutoffs_and_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tier's exact score cutoff and actual share of customers."""
    return tiers.tier_shares(labeled_customers(spark, data_dir))


@job
def segment_tier_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the mean score and customer count per segment and tier to CSV."""
    return export_matrix(labeled_customers(spark, data_dir), Output(spark, output_dir))


@job
def segment_tier_pivot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the segment-tier matrix and pivot it into a heatmap table with one column per tier."""
    return tiers.pivot_matrix(segment_tier_matrix(spark, data_dir, output_dir))


@job
def segment_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact 95th, 80th and 50th percentiles of the latest scores per segment."""
    return scores.segment_quantiles(
        read_segments(spark, data_dir), read_latest_scores(spark, data_dir)
    )


@job
def tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer tier transitions between consecutive scoring runs."""
    snapshots_df = read_snapshots(spark, data_dir)
    return tiers.count_tier_transitions(
        read_segments(spark, data_dir),
        snapshots_df,
        scores.get_snapshot_dates(snapshots_df),
    )


@job
def budget_split(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each scored customer's share of the marketing budget, weighted towards high-value customers."""
    latest_scores_df = read_latest_scores(spark, data_dir)
    return tiers.allocate_budget(
        latest_scores_df, settings.high_value_quantile, settings.high_value_budget
    )


@job
def approx_customer_tiers(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Assign tiers using approximate quantile cutoffs with a relative rank error of at most ``rank_error``."""
    scored_df = read_latest_scores(spark, data_dir).join(
        read_segments(spark, data_dir), CUSTOMER_UNIQUE_ID, "left_semi"
    )
    return tiers.with_tiers(scored_df, rank_error=rank_error).select(
        CUSTOMER_UNIQUE_ID, SCORE, TIER, *tiers.CUTOFF_QUANTILES
    )


@job
def approx_score_percentiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.005
) -> DataFrame:
    """Estimate score percentiles per snapshot and segment with a relative rank error of at most ``rank_error``."""
    scored_df = read_snapshots(spark, data_dir).dropna(subset=SCORE)
    segmented_df = scored_df.join(
        read_segments(spark, data_dir).dropna(subset=SEGMENT), CUSTOMER_UNIQUE_ID
    )
    quantiles_df = approximate_quantiles(
        segmented_df, SCORE, TRACKED_QUANTILES, rank_error, [SCORE_DATE, SEGMENT]
    )
    return quantiles_df.withColumnRenamed("n", "scored")
