"""Batch scoring with stored CLV models. These jobs require a model and never train or write to the model store."""

from collections import defaultdict
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.columns import (
    CUTOFF,
    CUSTOMER_UNIQUE_ID,
    PREDICTION,
    SCORE,
    SCORE_DATE,
    TIER,
    TOP_TIER,
)
from patronage.jobs import job
from patronage.models import attribution
from patronage.models.boosting import ValueModel
from patronage.operators.joins import union_by_name
from patronage.plans.features import load_or_build_features
from patronage.runtime import map_concurrently, materialize
from patronage.settings import DEFAULTS, Settings
from patronage.sources.model_store import ModelStore
from patronage.sources.output import Output
from patronage.sources.snapshots import SnapshotStore
from patronage.sources.tables import FEATURE_HISTORY, read_campaign, read_table


def publish_scores(
    model: ValueModel, features: DataFrame, output: Output, settings: Settings
) -> DataFrame:
    """Score customers and publish the snapshot for ``settings.score_date`` to the output directory."""
    score_date = settings.score_date
    scored = materialize(
        model.score(features, settings.margin_rate).select(
            CUSTOMER_UNIQUE_ID, PREDICTION, SCORE
        )
    )
    SnapshotStore(output.spark, output.folder).publish(scored, score_date)
    date_cols = F.lit(score_date).alias(SCORE_DATE), F.lit(model.cutoff).alias(
        "model_ref"
    )
    return scored.select(CUSTOMER_UNIQUE_ID, *date_cols, PREDICTION, SCORE)


@job
def score_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    settings: Settings = DEFAULTS,
    models_dir: str | None = None,
) -> DataFrame:
    """Score all customers with the latest model and publish the snapshot. ``models_dir`` defaults to ``output_dir``."""
    model = ModelStore(spark, models_dir or output_dir).load()
    return publish_scores(
        model,
        load_or_build_features(spark, data_dir, settings),
        Output(spark, output_dir),
        settings,
    )


@job
def clv_score_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    dates: Sequence[date],
    settings: Settings = DEFAULTS,
    models_dir: str | None = None,
) -> DataFrame:
    """Backfill score snapshots for ``dates`` using stored models and the ``feature_history`` table in ``data_dir``.

    To avoid data leakage, each date uses the latest model whose label window had closed by that date.
    If any date has no eligible model, nothing is published. ``models_dir`` defaults to ``output_dir``.
    """
    if not dates:
        raise ValueError("Give at least one date to score")
    store = ModelStore(spark, models_dir or output_dir)
    cutoffs = store.cutoffs()
    dates_by_cutoff = defaultdict(list)
    for score_date in sorted(set(dates)):
        eligible_cutoffs = [
            cutoff
            for cutoff in cutoffs
            if cutoff + timedelta(settings.horizon_days) <= score_date
        ]
        dates_by_cutoff[max(eligible_cutoffs, default=None)].append(score_date)
    if None in dates_by_cutoff:
        raise FileNotFoundError(
            f"{store.path} has no model old enough for {', '.join(map(str, dates_by_cutoff[None]))}"
        )
    history = read_table(spark, data_dir, FEATURE_HISTORY).withColumnRenamed(
        CUTOFF, SCORE_DATE
    )

    def score_with_model(cutoff: date) -> DataFrame:
        scores = store.load(cutoff).score(
            history.where(F.col(SCORE_DATE).isin(dates_by_cutoff[cutoff])),
            settings.margin_rate,
        )
        model_ref = F.lit(cutoff).alias("model_ref")
        return scores.select(
            SCORE_DATE,
            CUSTOMER_UNIQUE_ID,
            model_ref,
            "recency",
            "frequency",
            "monetary",
            SCORE,
        )

    scored = materialize(
        union_by_name(*map_concurrently(spark, score_with_model, dates_by_cutoff))
    )
    SnapshotStore(spark, output_dir).publish_dates(scored)
    return scored


@job
def clv_rescore_subset(
    spark: SparkSession,
    data_dir: str,
    models_dir: str | None = None,
    settings: Settings = DEFAULTS,
    list_path: str | None = None,
) -> DataFrame:
    """Predict spend for a subset of customers with the latest model, without applying the margin rate.

    ``list_path`` is a Parquet table of customer IDs; if omitted, the experiment's top tier is used.
    Customers without features are excluded. ``models_dir`` defaults to ``data_dir``.
    """
    model = ModelStore(spark, models_dir or data_dir).load()
    if list_path:
        customers = spark.read.parquet(list_path)
    else:
        customers = read_campaign(spark, data_dir).where(F.col(TIER) == TOP_TIER)
    features = load_or_build_features(spark, data_dir, settings).join(
        customers, CUSTOMER_UNIQUE_ID, "left_semi"
    )
    return model.predict(features).select(
        CUSTOMER_UNIQUE_ID, "frequency", "monetary", PREDICTION
    )


@job
def clv_feature_attribution(
    spark: SparkSession,
    data_dir: str,
    models_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute per-feature Shapley values for each customer's predicted spend using the latest model."""
    model = ModelStore(spark, models_dir or data_dir).load()
    return attribution.explain_predictions(
        model, load_or_build_features(spark, data_dir, settings)
    )
