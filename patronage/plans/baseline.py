"""Probabilistic CLV baseline, used as an auditable benchmark for the boosted model."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.columns import LABEL, CUSTOMER_UNIQUE_ID, PREDICTION
from patronage.jobs import job
from patronage.models.repeat_buying import (
    PurchaseModel,
    SpendModel,
    fit_purchase_model,
    fit_spend_model,
)
from patronage.operators.accuracy import accuracy
from patronage.operators.labels import repeat_purchases
from patronage.plans.training_data import (
    build_point_in_time_dataset,
    repeat_purchase_summary,
)
from patronage.plans.value_model import holdout_split, filter_by_cutoff, train_at_cutoff
from patronage.runtime import materialize, run_concurrently
from patronage.settings import DEFAULTS, Settings
from patronage.sources import files
from patronage.sources.output import Output
from patronage.sources.tables import read_shop


@job
def bgnbd_purchase_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Predict each customer's P(alive) and purchases over the horizon; empty if there are no repeat buyers."""
    summary = materialize(repeat_purchase_summary(spark, data_dir, settings))
    model = fit_purchase_model(summary)
    if model is None:
        return _empty_result(
            summary, "p_alive", "expected_purchases", *PurchaseModel._fields
        )
    files.write_json(
        spark, Output(spark, output_dir).path("purchase_model.json"), model._asdict()
    )
    return summary.select(
        CUSTOMER_UNIQUE_ID,
        "repeat_days",
        model.p_alive().alias("p_alive"),
        model.expected_purchases(settings.horizon_days).alias("expected_purchases"),
        *_parameter_columns(model),
    )


@job
def probabilistic_clv_baseline(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Predict each customer's margin over the horizon; empty if no customer has repeat spend."""
    summary = materialize(repeat_purchase_summary(spark, data_dir, settings))
    purchase_model, spend_model = run_concurrently(
        spark, lambda: fit_purchase_model(summary), lambda: fit_spend_model(summary)
    )
    if spend_model is None:
        return _empty_result(
            summary,
            "expected_purchases",
            "expected_value",
            "clv_baseline",
            *SpendModel._fields,
        )
    output = Output(spark, output_dir)
    files.write_json(
        spark, output.path("purchase_model.json"), purchase_model._asdict()
    )
    files.write_json(spark, output.path("spend_model.json"), spend_model._asdict())
    predictions = summary.select(
        CUSTOMER_UNIQUE_ID,
        "repeat_days",
        purchase_model.expected_purchases(settings.horizon_days).alias(
            "expected_purchases"
        ),
        spend_model.expected_value().alias("expected_value"),
    )
    margin = (
        settings.margin_rate * F.col("expected_purchases") * F.col("expected_value")
    )
    return predictions.select(
        "*", margin.alias("clv_baseline"), *_parameter_columns(spend_model)
    )


@job
def clv_baseline_comparison(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the boosted model with the probabilistic baseline on spend after the reference date.

    Both models use only data up to that date and are evaluated on the same customers.
    """
    shop = read_shop(spark, data_dir)
    split = holdout_split(settings)
    labeled = build_point_in_time_dataset(shop, split, settings.horizon_days)
    summary = materialize(repeat_purchases(shop.sales, split.validation))
    boosted_model, purchase_model, spend_model = run_concurrently(
        spark,
        lambda: train_at_cutoff(labeled, split.train, settings),
        lambda: fit_purchase_model(summary),
        lambda: fit_spend_model(summary),
    )
    predictions = {"boosted_trees": F.col(PREDICTION)}
    if spend_model is not None:
        predictions["bgnbd_gamma_gamma"] = (
            purchase_model.expected_purchases(settings.horizon_days)
            * spend_model.expected_value()
        )
    holdout = (
        boosted_model.predict(filter_by_cutoff(labeled, split.validation))
        .join(summary, CUSTOMER_UNIQUE_ID)
        .withColumns(predictions)
    )
    return accuracy(
        holdout.unpivot(LABEL, list(predictions), "model", PREDICTION), ["model"]
    )


def _parameter_columns(model: PurchaseModel | SpendModel) -> list[Column]:
    return [F.lit(value).alias(name) for name, value in model._asdict().items()]


def _empty_result(summary: DataFrame, *metric_columns: str) -> DataFrame:
    return summary.select(
        CUSTOMER_UNIQUE_ID,
        "repeat_days",
        *[F.lit(None).cast("double").alias(name) for name in metric_columns],
    ).limit(0)
