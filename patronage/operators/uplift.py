"""Uplift evaluation for a completed experiment: Qini curve, targeting profit and per-stratum effects.

``members`` holds the enrolled customers with their arm, cost, observed revenue and, for ranked
metrics, their score. Null revenue is treated as 0.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.columns import EXPERIMENT_ARM, CUSTOMER_UNIQUE_ID, SCORE, SEGMENT, TIER
from patronage.functions.money import from_cents, to_cents
from patronage.operators.experiments import arm_means, is_treated
from patronage.operators.joins import join_summary
from patronage.operators.ordering import rank_by_score
from patronage.operators.quantiles import exact_quantiles, value_at, build_value_runs
from patronage.runtime import materialize, run_concurrently

# Avoids division by zero in the arm size ratio when the control arm is empty.
_ARM_RATIO_EPSILON = 1e-9


def revenue() -> Column:
    return F.coalesce("revenue", F.lit(0.0))


def _cents_if(condition: Column, amount: Column) -> Column:
    return F.when(condition, to_cents(amount)).otherwise(0.0)


def compute_qini_curve(members: DataFrame) -> DataFrame:
    """Compute cumulative treated revenue minus control revenue scaled to the treated count, by descending score."""
    running_totals = rank_by_score(
        members.select(CUSTOMER_UNIQUE_ID, SCORE, EXPERIMENT_ARM, "revenue"),
        treated=is_treated().cast("int"),
        treated_cents=_cents_if(is_treated(), revenue()),
        control_cents=_cents_if(~is_treated(), revenue()),
    )
    points = running_totals.select(
        CUSTOMER_UNIQUE_ID,
        "score_rank",
        SCORE,
        "treated",
        (F.col("score_rank") - F.col("treated")).alias("control"),
        from_cents("treated_cents").alias("treated_revenue"),
        from_cents("control_cents").alias("control_revenue"),
    )
    return points.withColumn(
        "qini",
        F.expr("treated_revenue - control_revenue * treated / greatest(control, 1)"),
    )


def compute_qini_area(points: DataFrame) -> DataFrame:
    """Integrate the output of `compute_qini_curve` using the trapezoidal rule with a step of 1 / member count."""
    endpoint_sum = F.min_by("qini", "score_rank") + F.max_by("qini", "score_rank")
    area = F.try_divide(F.sum("qini") - endpoint_sum / 2, F.count("*"))
    return points.agg(F.count("*").alias("members"), area.alias("qini_auc"))


def select_targets(members: DataFrame, quantile: float) -> DataFrame:
    """Return the members at or above the given score quantile, with its value as ``threshold``."""
    return _filter_by_score_quantile(materialize(members), quantile)


def _filter_by_score_quantile(members: DataFrame, quantile: float) -> DataFrame:
    threshold = exact_quantiles(members, SCORE, {"threshold": quantile})
    return join_summary(members, threshold).where(F.col(SCORE) >= F.col("threshold"))


def _campaign_aggregates() -> list[Column]:
    """Return aggregate expressions for the count, incremental revenue and cost of targeted members."""
    treated_share = F.avg(is_treated().cast("int"))
    arm_ratio = treated_share / (1 - treated_share + _ARM_RATIO_EPSILON)
    treated_revenue = from_cents(F.sum(_cents_if(is_treated(), revenue())))
    control_revenue = from_cents(F.sum(_cents_if(~is_treated(), revenue())))
    return [
        F.count("*").alias("targeted"),
        (treated_revenue - control_revenue * arm_ratio).alias("incremental_revenue"),
        (F.sum(to_cents(F.col("expected_cost"))) / 100).alias("cost"),
        (F.sum(_cents_if(is_treated(), F.col("expected_cost"))) / 100).alias(
            "treated_cost"
        ),
    ]


def evaluate_campaign(
    members: DataFrame, quantile: float, charge_control: bool = True
) -> DataFrame:
    """Compute the Qini AUC and the profit from targeting members at or above a score quantile.

    The offer cost is charged to both arms unless ``charge_control`` is False.
    """
    members = materialize(members)
    points, targeted = run_concurrently(
        members.sparkSession,
        lambda: compute_qini_curve(members),
        lambda: _filter_by_score_quantile(members, quantile),
    )
    metrics = targeted.agg(
        F.max("threshold").alias("threshold"), *_campaign_aggregates()
    )
    cost = F.col("cost" if charge_control else "treated_cost")
    metrics_with_profit = metrics.withColumns(
        {"cost": cost, "profit": F.col("incremental_revenue") - cost}
    )
    return join_summary(
        compute_qini_area(points), metrics_with_profit.drop("treated_cost")
    )


def profit_curve(
    members: DataFrame, percents: Sequence[int] = range(5, 101, 5)
) -> DataFrame:
    """Compute the profit and ROI from targeting each top percentage of members by score, including ties."""
    members = materialize(members.drop(CUSTOMER_UNIQUE_ID))
    thresholds = [
        F.struct(
            F.lit(percent).alias("top_percent"),
            value_at(F.expr(f"((n - 1) * {100 - percent} + 99) div 100")).alias(
                "min_score"
            ),
        )
        for percent in percents
    ]
    score_runs = build_value_runs(
        members, SCORE, [1 - percent / 100 for percent in percents]
    )
    exploded = members.select(
        "*", F.inline(materialize(score_runs.agg(F.array(*thresholds))).scalar())
    )
    grouped = exploded.where(F.col(SCORE) >= F.col("min_score")).groupBy(
        "top_percent", "min_score"
    )
    return grouped.agg(*_campaign_aggregates()).selectExpr(
        "top_percent",
        "min_score",
        "targeted",
        "incremental_revenue",
        "incremental_revenue - cost AS profit",
        "incremental_revenue - treated_cost AS treated_profit",
        "try_divide(incremental_revenue - treated_cost, treated_cost) AS roi",
    )


def stratum_effects(members: DataFrame) -> DataFrame:
    """Compute the difference in mean revenue between arms, and its standard error, per segment and tier."""
    treated = F.when(is_treated(), revenue())
    control = F.when(~is_treated(), revenue())
    uplift = F.avg(treated) - F.avg(control)
    variances = [
        F.try_divide(F.var_samp(arm), F.count(arm)) for arm in (treated, control)
    ]
    return members.groupBy(SEGMENT, TIER).agg(
        *arm_means(treated, control),
        uplift.alias("uplift"),
        F.sqrt(variances[0] + variances[1]).alias("std_error"),
        (uplift - F.avg(F.when(is_treated(), F.col("expected_cost")))).alias(
            "net_uplift"
        ),
    )
