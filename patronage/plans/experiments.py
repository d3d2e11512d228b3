"""Jobs that allocate new marketing experiments and evaluate completed ones."""

from pyspark.sql import DataFrame, SparkSession

from patronage.columns import CUSTOMER_UNIQUE_ID, SCORE
from patronage.jobs import job
from patronage.models.treatment_effect import predict_uplift
from patronage.operators import experiments, uplift
from patronage.plans.tiers import labeled_customers
from patronage.plans.training_data import build_point_in_time_dataset
from patronage.settings import DEFAULTS, Settings
from patronage.sources.output import Output
from patronage.sources.tables import (
    ALLOCATION_TABLE,
    read_campaign,
    read_latest_scores,
    read_shop,
)


def _read_scored_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_campaign(spark, data_dir).join(
        read_latest_scores(spark, data_dir), CUSTOMER_UNIQUE_ID
    )


def _load_pre_treatment_features(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Join members to their features as of the reference date, when the campaign began."""
    features = build_point_in_time_dataset(
        read_shop(spark, data_dir), [settings.reference_date]
    )
    return read_campaign(spark, data_dir).join(features, CUSTOMER_UNIQUE_ID)


def allocate_offers(customers: DataFrame, settings: Settings) -> DataFrame:
    """Randomly assign experiment arms and attach the configured offers."""
    offers = settings.offers, settings.standard_offer
    return experiments.assign_arms(
        customers, settings.treated_fraction, settings.seed, *offers
    )


@job
def experiment_allocation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Randomly assign customers to treatment or control, stratified by segment and tier."""
    allocation = allocate_offers(labeled_customers(spark, data_dir), settings)
    return Output(spark, output_dir).write_table(ALLOCATION_TABLE, allocation)


@job
def allocation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the experiment's members per segment, tier and arm."""
    return experiments.count_arms(read_campaign(spark, data_dir))


@job
def allocation_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate treatment and control counts by stratum to check arm balance."""
    return experiments.count_arms_by_stratum(read_campaign(spark, data_dir))


@job
def allocation_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count members by tier and arm, in total and as a mean per segment."""
    return experiments.count_arms_by_tier(read_campaign(spark, data_dir))


@job
def experiment_feature_balance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure pre-treatment covariate balance between the two arms."""
    return experiments.feature_balance(
        _load_pre_treatment_features(spark, data_dir, settings)
    )


@job
def qini_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative incremental revenue over members ranked by predicted CLV."""
    return uplift.compute_qini_curve(_read_scored_members(spark, data_dir))


@job
def campaign_targets(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the members at or above the target score quantile, with their arm, offer and cost."""
    targeted = uplift.select_targets(
        _read_scored_members(spark, data_dir), settings.target_quantile
    )
    treatment_flag = experiments.is_treated().cast("int").alias("treat")
    return targeted.select(
        CUSTOMER_UNIQUE_ID,
        SCORE,
        "threshold",
        treatment_flag,
        "policy_code",
        "expected_cost",
    )


@job
def uplift_evaluation(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    charge_control: bool = True,
) -> DataFrame:
    """Compute the Qini AUC and the profit from score-based targeting for a completed experiment."""
    return uplift.evaluate_campaign(
        _read_scored_members(spark, data_dir), settings.target_quantile, charge_control
    )


@job
def targeting_profit_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute profit and ROI for each top percentage of members, to help choose a targeting threshold."""
    return uplift.profit_curve(_read_scored_members(spark, data_dir))


@job
def stratum_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate revenue uplift per customer for each segment and tier, gross and net of the offer cost."""
    return uplift.stratum_effects(read_campaign(spark, data_dir))


@job
def uplift_model_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict revenue uplift so customers can be ranked by treatment effect instead of predicted CLV."""
    return predict_uplift(
        _load_pre_treatment_features(spark, data_dir, settings), settings.seed
    )
