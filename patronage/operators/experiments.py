"""Arm assignment and covariate balance checks for marketing experiments."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.columns import (
    EXPERIMENT_ARM,
    FEATURES,
    CUSTOMER_UNIQUE_ID,
    SEGMENT,
    TIER,
)
from patronage.functions.draws import uniform_draw
from patronage.operators.joins import union_by_name
from patronage.runtime import create_local_dataframe
from patronage.settings import OFFERS, Offer

TREATED = "T"
CONTROL = "C"


def is_treated() -> Column:
    """Return whether a member is in the treated arm; any other value counts as control."""
    return F.col(EXPERIMENT_ARM).eqNullSafe(TREATED)


def offer_columns(offers: Mapping[str, Offer], default_offer: Offer) -> list[Column]:
    """Return the ``policy_code`` and ``expected_cost`` columns for each row's tier."""

    def build_offer_column(field: str, data_type: str) -> Column:
        tier_overrides = [
            F.when(F.col(TIER) == tier, getattr(offer, field))
            for tier, offer in offers.items()
        ]
        return (
            F.coalesce(*tier_overrides, F.lit(getattr(default_offer, field)))
            .cast(data_type)
            .alias(field)
        )

    return [
        build_offer_column("policy_code", "string"),
        build_offer_column("expected_cost", "double"),
    ]


def assign_arms(
    customers: DataFrame,
    treated_fraction: float,
    seed: int,
    offers: Mapping[str, Offer] = OFFERS,
    default_offer: Offer = Offer(),
) -> DataFrame:
    """Randomly assign an arm to each customer with a segment and a tier, recording the tier's offer in both arms.

    The random draw is derived from the customer ID, so all strata are allocated together without a shuffle.
    """
    arm = F.when(
        uniform_draw(CUSTOMER_UNIQUE_ID, seed, "arm") < treated_fraction, TREATED
    ).otherwise(CONTROL)
    eligible = customers.dropna(subset=[SEGMENT, TIER])
    return eligible.select(
        CUSTOMER_UNIQUE_ID,
        SEGMENT,
        TIER,
        arm.alias(EXPERIMENT_ARM),
        *offer_columns(offers, default_offer)
    )


def count_arms(allocation: DataFrame) -> DataFrame:
    """Count members for each observed combination of segment, tier and arm."""
    return allocation.groupBy(SEGMENT, TIER, EXPERIMENT_ARM).agg(
        F.count("*").alias("members")
    )


def count_arms_by_stratum(allocation: DataFrame) -> DataFrame:
    """Count control, treated and total members, with one row per segment and tier."""
    return allocation.groupBy(SEGMENT, TIER).agg(
        F.count_if(F.col(EXPERIMENT_ARM) == CONTROL).alias("control"),
        F.count_if(is_treated()).alias("treated"),
        F.count("*").alias("members"),
    )


def count_arms_by_tier(allocation: DataFrame) -> DataFrame:
    """Count members per tier and arm, in total and averaged over the segments present."""
    return (
        count_arms(allocation)
        .groupBy(TIER, EXPERIMENT_ARM)
        .agg(F.sum("members").alias("members"), F.count("*").alias("segments"))
        .withColumn("mean_per_segment", F.col("members") / F.col("segments"))
    )


def feature_balance(
    members: DataFrame, feature_names: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute each feature's arm means and standardised mean difference, using the pooled standard deviation."""
    unpivoted = members.unpivot(EXPERIMENT_ARM, list(feature_names), "feature", "value")
    all_features = create_local_dataframe(
        members.sparkSession, [(name,) for name in feature_names], "feature string"
    )
    treated = F.when(is_treated(), F.col("value"))
    control = F.when(~is_treated(), F.col("value"))
    has_variance = (F.min(treated) < F.max(treated)) | (F.min(control) < F.max(control))
    pooled_std = F.sqrt((F.var_samp(treated) + F.var_samp(control)) / 2)
    std_difference = F.when(
        has_variance, F.try_divide(F.avg(treated) - F.avg(control), pooled_std)
    )
    by_feature = union_by_name(unpivoted, all_features).groupBy("feature")
    return by_feature.agg(
        *arm_means(treated, control), std_difference.alias("std_difference")
    )


def arm_means(treated: Column, control: Column) -> list[Column]:
    """Return aggregate expressions for the count and mean of each arm's non-null values."""
    return [
        F.count(treated).alias("treated"),
        F.count(control).alias("control"),
        F.avg(treated).alias("mean_treated"),
        F.avg(control).alias("mean_control"),
    ]
