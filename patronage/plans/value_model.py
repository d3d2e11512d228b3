"""Jobs that train and evaluate the gradient-boosted customer value model."""

from collections.abc import Sequence
from datetime import date
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.columns import CUTOFF, LABEL, CUSTOMER_UNIQUE_ID, PREDICTION, SCORE
from patronage.jobs import job
from patronage.models import boosting, tuning
from patronage.models.boosting import ValueModel
from patronage.operators.accuracy import accuracy, flag_best_date
from patronage.operators.features import build_labeled_features
from patronage.operators.joins import union_by_name
from patronage.operators.validation import require_columns
from patronage.plans.training_data import build_point_in_time_dataset
from patronage.runtime import map_concurrently, create_local_dataframe
from patronage.settings import DEFAULTS, Settings
from patronage.sources.model_store import ModelStore
from patronage.sources.output import Output
from patronage.sources.tables import read_shop


def build_labeled_dataset(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date], settings: Settings
) -> DataFrame:
    """Build one copy of the feature table per cutoff, with that cutoff's labels."""
    return build_labeled_features(
        read_shop(spark, data_dir),
        settings.reference_date,
        cutoffs,
        settings.horizon_days,
    )


def filter_by_cutoff(df: DataFrame, cutoff: date) -> DataFrame:
    """Return the rows for the given cutoff."""
    return df.where(F.col(CUTOFF) == cutoff)


def train_at_cutoff(
    labeled_df: DataFrame, cutoff: date, settings: Settings
) -> ValueModel:
    """Train the configured model on the rows for the given cutoff."""
    return boosting.train(
        filter_by_cutoff(labeled_df, cutoff),
        cutoff,
        settings.boosting,
        settings.model_features,
    )


def train_and_save_models(
    labeled_df: DataFrame, cutoffs: Sequence[date], models_dir: str, settings: Settings
) -> None:
    """Train one model per cutoff concurrently and save each to the model store in ``models_dir``."""
    store = ModelStore(labeled_df.sparkSession, models_dir)
    map_concurrently(
        store.spark,
        lambda cutoff: store.save(train_at_cutoff(labeled_df, cutoff, settings)),
        cutoffs,
    )


def holdout_split(settings: Settings) -> tuning.Split:
    """Return the temporal split that trains at an earlier cutoff and tests at the reference date."""
    if settings.training_cutoff is None:
        return tuning.build_temporal_splits(
            [settings.reference_date], settings.step_months, settings.horizon_days
        )[0]
    if (
        settings.reference_date - settings.training_cutoff
    ).days < settings.horizon_days:
        raise ValueError(
            "For a holdout, training_cutoff must lie a whole horizon before reference_date"
        )
    return tuning.Split(settings.training_cutoff, settings.reference_date)


@job
def clv_model_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train a model at each backtest cutoff, save the best one and use it to score all customers.

    The metrics are optimistic because they are in-sample and the features include the label window.
    Use `clv_holdout_evaluation` for out-of-sample metrics without leakage.
    """
    output = Output(spark, output_dir)
    labeled_df = build_labeled_dataset(spark, data_dir, settings.cutoffs, settings)
    models = dict(
        map_concurrently(
            spark,
            lambda cutoff: (cutoff, train_at_cutoff(labeled_df, cutoff, settings)),
            settings.cutoffs,
        )
    )
    scores_by_cutoff = {
        cutoff: model.score(filter_by_cutoff(labeled_df, cutoff), settings.margin_rate)
        for cutoff, model in models.items()
    }
    metrics_df = flag_best_date(
        accuracy(union_by_name(*scores_by_cutoff.values()), [CUTOFF]).drop(
            "mean_spend"
        ),
        CUTOFF,
        "selected",
    )
    stored_metrics_df = output.write_json(
        "backtest_metrics", metrics_df.withColumn("evaluation", F.lit("in_sample"))
    )

    best_row = stored_metrics_df.where("selected").drop("selected").first()
    ModelStore(spark, output.folder).save(models[best_row[CUTOFF]], best_row.asDict())
    output.write_table(
        "customer_values",
        scores_by_cutoff[best_row[CUTOFF]].select(CUSTOMER_UNIQUE_ID, SCORE),
    )
    return metrics_df


@job
def clv_leak_free_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    cutoffs: Sequence[date],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train and save a model on each cutoff's point-in-time data, and return customer counts per cutoff."""
    labeled_df = build_point_in_time_dataset(
        read_shop(spark, data_dir), cutoffs, settings.horizon_days
    )
    train_and_save_models(labeled_df, cutoffs, output_dir, settings)
    return labeled_df.groupBy(CUTOFF).agg(F.count("*").alias("people"))


@job
def clv_model_evaluation(
    spark: SparkSession, data_dir: str, models_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate the latest saved model against the labels for each backtest cutoff."""
    model = ModelStore(spark, models_dir).load()
    predictions_df = model.predict(
        build_labeled_dataset(spark, data_dir, settings.cutoffs, settings)
    )
    return accuracy(predictions_df, [CUTOFF]).withColumn(
        "model_ref", F.lit(model.cutoff)
    )


@job
def clv_holdout_evaluation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train on earlier point-in-time data and evaluate at the reference date, with non-overlapping label windows."""
    split = holdout_split(settings)
    labeled_df = build_point_in_time_dataset(
        read_shop(spark, data_dir), split, settings.horizon_days
    )
    mean_train_spend = (
        filter_by_cutoff(labeled_df, split.train).agg(F.avg(LABEL)).first()[0]
    )
    if mean_train_spend is None:
        predictions_df = labeled_df.withColumn(PREDICTION, F.lit(None).cast("double"))
    else:
        predictions_df = train_at_cutoff(labeled_df, split.train, settings).predict(
            labeled_df
        )
    holdout_df = filter_by_cutoff(predictions_df, split.validation).select(
        CUSTOMER_UNIQUE_ID, LABEL, PREDICTION
    )
    Output(spark, output_dir).write_table("holdout_predictions", holdout_df)

    metrics_df = accuracy(predictions_df, [CUTOFF], baseline=F.lit(mean_train_spend))
    splits_df = create_local_dataframe(
        spark,
        zip(("train", "holdout"), split, strict=True),
        f"sample_name string, {CUTOFF} date",
    )
    return (
        splits_df.join(metrics_df, CUTOFF, "left")
        .select("sample_name", *metrics_df.columns)
        .fillna({"people": 0})
    )


@job
def clv_chosen_feature_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train a model on each configured feature set and compare their predictions at the reference date.

    Each model is saved with its holdout metrics in a separate model store, ``feature_sets/<name>``.
    """
    output = Output(spark, output_dir)
    split = holdout_split(settings)
    labeled_df = build_point_in_time_dataset(
        read_shop(spark, data_dir), split, settings.horizon_days
    )
    required_features = dict.fromkeys(
        chain.from_iterable(settings.feature_sets.values())
    )
    require_columns(
        labeled_df.drop(CUSTOMER_UNIQUE_ID, CUTOFF, LABEL),
        required_features,
        "the feature table",
    )
    train_df = filter_by_cutoff(labeled_df, split.train)
    holdout_df = filter_by_cutoff(labeled_df, split.validation)

    def train_and_evaluate(name: str) -> DataFrame:
        store = ModelStore(spark, output.path(f"feature_sets/{name}"))
        model = boosting.train(
            train_df, split.train, settings.boosting, settings.feature_sets[name]
        )
        metrics_row = accuracy(model.predict(holdout_df), [CUTOFF]).first()
        metrics = {
            metric: metrics_row[metric] if metrics_row else None
            for metric in ("mae", "spearman")
        }
        store.save(
            model, {**metrics, CUTOFF: split.validation, "evaluation": "holdout"}
        )
        metric_cols = [
            F.lit(value).cast("double").alias(metric)
            for metric, value in metrics.items()
        ]
        predictions_df = store.load(split.train).predict(holdout_df)
        return predictions_df.select(
            F.lit(name).alias("feature_set"),
            CUSTOMER_UNIQUE_ID,
            LABEL,
            PREDICTION,
            *metric_cols,
        )

    schema = f"feature_set string, {CUSTOMER_UNIQUE_ID} string, {LABEL} double, {PREDICTION} double, mae double, spearman double"
    feature_set_names = [] if train_df.isEmpty() else settings.feature_sets
    return union_by_name(
        create_local_dataframe(spark, [], schema),
        *map_concurrently(spark, train_and_evaluate, feature_set_names),
    )


@job
def clv_hyperparameter_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run a hyperparameter grid search, validating each candidate on point-in-time data at every backtest cutoff."""
    splits = tuning.build_temporal_splits(
        settings.cutoffs, settings.step_months, settings.horizon_days
    )
    cutoffs = sorted({cutoff for split in splits for cutoff in split})
    labeled_df = build_point_in_time_dataset(
        read_shop(spark, data_dir), cutoffs, settings.horizon_days
    )
    trials_df = tuning.search(
        labeled_df, splits, settings.boosting, settings.search, settings.model_features
    )
    return Output(spark, output_dir).write_json("search_trials", trials_df)
