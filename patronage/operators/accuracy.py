"""Evaluation metrics comparing predictions with actual spend."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.columns import LABEL, PREDICTION, SCORE
from patronage.functions.money import from_cents, to_cents
from patronage.operators.joins import salted_lookup_join
from patronage.operators.ordering import rank_by_score, with_running_totals
from patronage.runtime import materialize


def accuracy(
    predictions: DataFrame, by: Sequence[str] = (), baseline: Column | None = None
) -> DataFrame:
    """Compute the customer count, mean spend, mean absolute errors and Spearman's rank correlation per group.

    ``baseline_mae`` is the error of always predicting ``baseline``, by default the group's mean
    spend. Ties get their average rank, and the correlation is null if either variable is constant.
    Only distinct values are ranked, so the many zero-spend customers collapse into one row.
    """
    label, weight = F.col(LABEL), F.col("people")
    pair_counts = materialize(
        predictions.groupBy(*by, LABEL, PREDICTION).agg(F.count("*").alias("people"))
    )

    distinct_predictions = pair_counts.groupBy(*by, PREDICTION).agg(
        F.sum(weight).alias("people")
    )
    prediction_ranks = with_running_totals(
        distinct_predictions, [PREDICTION], {"seen": weight}, by
    ).select(*by, PREDICTION, _centred_rank().alias("rank"))
    distinct_labels = (
        salted_lookup_join(pair_counts, prediction_ranks, [*by, PREDICTION], "left")
        .groupBy(*by, LABEL)
        .agg(
            F.sum(weight).alias("people"),
            F.sum(weight * F.abs(label - F.col(PREDICTION))).alias("errors"),
            F.sum(weight * F.col("rank")).alias("ranks"),
            F.sum(weight * F.col("rank") ** 2).alias("squared_ranks"),
        )
    )
    ranked = with_running_totals(
        distinct_labels, [LABEL], {"seen": weight, "spend": weight * label}, by
    )

    mean_spend = F.col("spend_total") / F.col("seen_total")
    baseline_prediction = mean_spend if baseline is None else baseline
    sum_squares_product = F.sum(weight * _centred_rank() ** 2) * F.sum("squared_ranks")
    return ranked.groupBy(*by).agg(
        F.coalesce(F.sum(weight), F.lit(0)).alias("people"),
        F.max(mean_spend).alias("mean_spend"),
        (F.sum(weight * F.abs(label - baseline_prediction)) / F.sum(weight)).alias(
            "baseline_mae"
        ),
        (F.sum("errors") / F.sum(weight)).alias("mae"),
        F.try_divide(
            F.sum(_centred_rank() * F.col("ranks")), F.sqrt(sum_squares_product)
        ).alias("spearman"),
    )


def _centred_rank() -> Column:
    """Return a tie group's average rank minus the overall mean rank."""
    return F.col("seen") - (F.col("people") + F.col("seen_total")) / 2


def flag_best_date(metrics: DataFrame, date_column: str, flag_column: str) -> DataFrame:
    """Flag the date with the highest Spearman correlation, breaking ties by earliest date."""
    metrics = materialize(metrics)
    best_date = (
        metrics.orderBy(F.desc_nulls_last("spearman"), date_column)
        .select(date_column)
        .limit(1)
    )
    return metrics.withColumn(flag_column, F.col(date_column) == best_date.scalar())


def decile_lift(outcomes: DataFrame, margin_rate: float) -> DataFrame:
    """Compute mean score, mean realised margin and lift over the overall mean per score decile (1 is highest)."""
    ranked = rank_by_score(outcomes, cents=to_cents(F.col(LABEL)))
    decile = F.expr("int(10 * (score_rank - 1) div people) + 1").alias("decile")
    overall_mean_spend = F.max(from_cents("cents_total") / F.col("people"))
    return ranked.groupBy(decile).agg(
        F.count("*").alias("customers"),
        F.avg(SCORE).alias("avg_clv"),
        (margin_rate * F.avg(LABEL)).alias("avg_margin"),
        F.try_divide(F.avg(LABEL), overall_mean_spend).alias("lift"),
    )
