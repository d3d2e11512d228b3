"""Jobs that build labels and training sets for the customer value models."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from patronage.columns import CUTOFF
from patronage.functions.dates import month_end, rolling_cutoffs
from patronage.jobs import job
from patronage.operators import drift, labels
from patronage.operators.features import (
    build_point_in_time_features,
    fill_review_scores,
    build_labeled_features,
)
from patronage.settings import DEFAULTS, Settings
from patronage.shop import ShopTables
from patronage.sources.tables import FEATURE_HISTORY, read_sales, read_shop, table_path


def build_point_in_time_dataset(
    shop: ShopTables, cutoffs: Sequence[date], horizon_days: int = 0
) -> DataFrame:
    """Build point-in-time features per cutoff with imputed review scores, adding labels if a horizon is given."""
    return fill_review_scores(
        build_point_in_time_features(shop, cutoffs, horizon_days), [CUTOFF]
    )


@job
def customer_feature_history(
    spark: SparkSession, data_dir: str, output_dir: str, dates: Sequence[date]
) -> DataFrame:
    """Write point-in-time customer features for the given dates, overwriting only their partitions."""
    features_df = build_point_in_time_dataset(read_shop(spark, data_dir), dates)
    path = table_path(output_dir, FEATURE_HISTORY)
    features_df.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, mode="overwrite", partitionBy=CUTOFF
    )
    return (
        spark.read.schema(features_df.schema).parquet(path).select(*features_df.columns)
    )


@job
def future_spend_labels(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each known customer's spend and order count over the horizon after the reference date."""
    return labels.spend_labels(
        read_sales(spark, data_dir), settings.reference_date, settings.horizon_days
    )


@job
def rolling_label_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the positive label rate and total future spend for each backtest cutoff."""
    return labels.label_rates(
        read_sales(spark, data_dir), settings.cutoffs, settings.horizon_days
    )


@job
def clv_training_set(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the feature table with labels from the earliest cutoff.

    Features cover the full history, including the label window. Use `point_in_time_training_set` to avoid leakage.
    """
    shop = read_shop(spark, data_dir)
    earliest_cutoff = min(settings.cutoffs)
    return build_labeled_features(
        shop, settings.reference_date, [earliest_cutoff], settings.horizon_days
    ).drop(CUTOFF)


@job
def point_in_time_training_set(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build leakage-free training rows for each backtest cutoff."""
    return build_point_in_time_dataset(
        read_shop(spark, data_dir), settings.cutoffs, settings.horizon_days
    )


@job
def observation_window_rfm(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute recency, frequency and monetary value over the observation window ending at each backtest cutoff."""
    return labels.trailing_rfm(
        read_sales(spark, data_dir), settings.cutoffs, settings.observation_days
    )


@job
def discounted_future_margin(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each known customer's realised margin over the horizon and its present value at the reference date."""
    return labels.discounted_margin(
        read_sales(spark, data_dir),
        settings.reference_date,
        settings.horizon_days,
        settings.margin_rate,
        settings.annual_discount_rate,
    )


@job
def repeat_purchase_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate each customer's repeat purchases up to the reference date for the probabilistic baseline."""
    return labels.repeat_purchases(read_sales(spark, data_dir), settings.reference_date)


@job
def approx_rolling_buyers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, months: int = 24
) -> DataFrame:
    """Estimate distinct buyers in the horizon after each recent month end to find cutoffs with many positive labels."""
    month_ends = [
        month_end(settings.reference_date, months_back) for months_back in range(months)
    ]
    return labels.count_buyers_by_window(
        read_sales(spark, data_dir), month_ends, settings.horizon_days
    )


@job
def feature_drift_psi(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each feature's population stability index (PSI) between the previous cutoff and the reference date.

    Missing review scores are excluded rather than imputed, since a changing fill value would show spurious drift.
    """
    current_date, base_date = rolling_cutoffs(
        settings.reference_date, 2, settings.step_months
    )
    return drift.feature_drift(
        build_point_in_time_features(
            read_shop(spark, data_dir), [base_date, current_date]
        ),
        base_date,
        current_date,
    )
