"""Customer value tiers, marketing strategies and segment-by-tier crosstabs."""

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.columns import (
    BOTTOM_TIER,
    HIGH_TIER,
    MIDDLE_TIER,
    CUSTOMER_UNIQUE_ID,
    SCORE,
    SCORE_DATE,
    SEGMENT,
    TIER,
    TOP_TIER,
)
from patronage.operators.joins import join_summary, union_by_name
from patronage.operators.quantiles import approximate_quantiles, exact_quantiles
from patronage.runtime import create_local_dataframe, materialize
from patronage.settings import STRATEGIES

UNSCORED = "Unscored"
# Tier -> (column name, quantile) of its lower cutoff, ordered from the highest tier down.
TIER_CUTOFFS = {
    TOP_TIER: ("q95", 0.95),
    HIGH_TIER: ("q80", 0.80),
    MIDDLE_TIER: ("q50", 0.50),
}
CUTOFF_QUANTILES = dict(TIER_CUTOFFS.values())
PIVOT_COLUMNS = {
    TOP_TIER: "top_5",
    HIGH_TIER: "top_20",
    MIDDLE_TIER: "mid_50",
    BOTTOM_TIER: "bottom_50",
}


def _tier_column() -> Column:
    score = F.col(SCORE)
    tier_cases = [
        F.when(score >= F.col(cutoff), tier)
        for tier, (cutoff, _) in TIER_CUTOFFS.items()
    ]
    return F.coalesce(*tier_cases, F.when(score.isNotNull(), BOTTOM_TIER))


def with_tiers(
    scores: DataFrame, group_by: Sequence[str] = (), rank_error: float | None = None
) -> DataFrame:
    """Add the tier and its three cutoffs. Scores equal to a cutoff get the higher tier; null scores get no tier.

    The cutoffs are exact unless a ``rank_error`` tolerance is given.
    """
    scores = materialize(scores)
    if rank_error is None:
        cutoffs = exact_quantiles(scores, SCORE, CUTOFF_QUANTILES, group_by)
    else:
        cutoffs = approximate_quantiles(
            scores, SCORE, CUTOFF_QUANTILES, rank_error, group_by
        ).drop("n")
    return join_summary(scores, cutoffs, group_by).withColumn(TIER, _tier_column())


def label_customers(
    segments: DataFrame, scores: DataFrame, strategies: Mapping[int, str] = STRATEGIES
) -> DataFrame:
    """Add the score, tier and segment strategy to each customer in ``segments``."""
    strategy_map = F.create_map(
        *map(F.lit, chain.from_iterable(strategies.items()))
    ).cast("map<int,string>")
    tiered = with_tiers(segments.join(scores, CUSTOMER_UNIQUE_ID, "left"))
    return tiered.withColumn(
        "segment_strategy", F.try_element_at(strategy_map, F.col(SEGMENT))
    )


def tier_shares(tiered: DataFrame) -> DataFrame:
    """Compute each tier's lower cutoff, customer count and share. The denominator includes unscored customers."""
    cutoff = F.coalesce(
        *[
            F.when(F.col(TIER) == tier, F.col(name))
            for tier, (name, _) in TIER_CUTOFFS.items()
        ]
    )
    counts = tiered.groupBy(TIER).agg(
        F.max(cutoff).alias("cutoff"), F.count("*").alias("customers")
    )
    return counts.dropna(subset=TIER).withColumn(
        "share", F.col("customers") / tiered.groupBy().count().scalar()
    )


def tier_matrix(labeled: DataFrame) -> DataFrame:
    """Compute the mean score and customer count for each non-empty segment and tier combination."""
    grouped = labeled.dropna(subset=[SEGMENT, TIER]).groupBy(SEGMENT, TIER)
    return grouped.agg(F.avg(SCORE).alias("avg_clv"), F.count("*").alias("customers"))


def pivot_matrix(matrix: DataFrame) -> DataFrame:
    """Pivot `tier_matrix` output to one column per tier. Combinations with no customers are null."""
    tier_columns = [
        F.max(F.when(F.col(TIER) == tier, F.col("avg_clv"))).alias(name)
        for tier, name in PIVOT_COLUMNS.items()
    ]
    return matrix.groupBy(SEGMENT).agg(*tier_columns)


def count_tier_transitions(
    customers: DataFrame, snapshots: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Count the tier transitions of ``customers`` between consecutive ``dates``, which must be ascending.

    Only scored rows are joined. Customers unscored on both dates are counted by subtracting from the total.
    """
    tiered = with_tiers(
        snapshots.dropna(subset=SCORE).join(customers, CUSTOMER_UNIQUE_ID, "left_semi"),
        [SCORE_DATE],
    )
    date_pairs = F.broadcast(
        create_local_dataframe(
            customers.sparkSession,
            pairwise(dates),
            f"from_date date, {SCORE_DATE} date",
        )
    )
    previous = tiered.select(CUSTOMER_UNIQUE_ID, SCORE_DATE, TIER, SCORE).toDF(
        CUSTOMER_UNIQUE_ID, "from_date", "from_tier", "from_score"
    )
    current = tiered.select(
        CUSTOMER_UNIQUE_ID, SCORE_DATE, F.col(TIER).alias("to_tier"), SCORE
    ).join(date_pairs, SCORE_DATE, "semi")
    transitions = materialize(
        current.join(
            previous.join(date_pairs, "from_date"),
            [CUSTOMER_UNIQUE_ID, SCORE_DATE],
            "full",
        )
        .groupBy(SCORE_DATE, "from_tier", "to_tier")
        .agg(
            F.count("*").alias("customers"),
            F.avg(F.col(SCORE) - F.col("from_score")).alias("avg_change"),
        )
    )
    unscored_count = customers.groupBy().count().scalar() - F.coalesce(
        "moved", F.lit(0)
    )
    transition_totals = (
        union_by_name(transitions, date_pairs)
        .groupBy(SCORE_DATE)
        .agg(F.sum("customers").alias("moved"))
    )
    unscored = transition_totals.select(
        SCORE_DATE, unscored_count.alias("customers")
    ).where(F.col("customers") > 0)
    return union_by_name(transitions, unscored).fillna(
        UNSCORED, ["from_tier", "to_tier"]
    )


def diff_audiences(
    previous: DataFrame, current: DataFrame, score_date: date
) -> DataFrame:
    """Return the inserts, updates and deletes between two audiences of tiered customers.

    Only a tier change counts as an update. For deletes, all audience columns except the customer ID are null.
    """
    joined = previous.select(
        CUSTOMER_UNIQUE_ID, F.col(TIER).alias("previous_tier")
    ).join(current, CUSTOMER_UNIQUE_ID, "full")
    previous_tier = F.col("previous_tier")
    current_tier = F.col(TIER)
    change_type = (
        F.when(previous_tier.isNull(), "insert")
        .when(current_tier.isNull(), "delete")
        .otherwise("update")
        .alias("change_type")
    )
    changed = joined.where(~previous_tier.eqNullSafe(current_tier))
    return changed.select(
        F.lit(score_date).alias(SCORE_DATE),
        CUSTOMER_UNIQUE_ID,
        change_type,
        previous_tier,
        *current.drop(CUSTOMER_UNIQUE_ID).columns,
    )


def allocate_budget(
    scores: DataFrame, quantile: float, high_value_budget: float
) -> DataFrame:
    """Split ``high_value_budget`` evenly among customers at or above a score quantile, and the rest among the others."""
    cutoff = exact_quantiles(scores, SCORE, {"cutoff": quantile})
    flagged = join_summary(scores, cutoff).withColumn(
        "high_value", F.col(SCORE) >= F.col("cutoff")
    )
    is_high_value = F.col("high_value")
    counts = flagged.agg(
        F.count_if(is_high_value).alias("high"),
        F.count_if(~is_high_value).alias("others"),
    )
    share = (
        F.when(~is_high_value, F.try_divide(F.lit(1 - high_value_budget), "others"))
        .when(F.col("others") > 0, F.try_divide(F.lit(high_value_budget), "high"))
        .otherwise(F.try_divide(F.lit(1.0), "high"))
    )
    return join_summary(flagged, counts).select(
        CUSTOMER_UNIQUE_ID, SCORE, is_high_value, share.alias("budget_share")
    )
