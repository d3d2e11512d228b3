"""Hyperparameter grid search for the boosted model, using out-of-time validation."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.columns import CUTOFF
from patronage.functions.dates import rolling_cutoffs
from patronage.models import boosting
from patronage.runtime import map_concurrently, create_local_dataframe
from patronage.settings import Boosting, SearchGrid

_TRIAL_SCHEMA = "depth int, learning_rate double, trees int, train_date date, validation_date date, rmse double, mae double"


class Split(NamedTuple):
    train: date
    validation: date


def build_temporal_splits(
    cutoffs: Sequence[date], step_months: int, horizon_days: int
) -> list[Split]:
    """Pair each validation cutoff with the latest earlier rolling cutoff whose labels are complete by then."""
    splits = []
    for cutoff in sorted(cutoffs):
        train_cutoff = cutoff
        while (cutoff - train_cutoff).days < horizon_days:
            train_cutoff = rolling_cutoffs(train_cutoff, 2, step_months)[-1]
        splits.append(Split(train_cutoff, cutoff))
    return splits


def search(
    labeled: DataFrame,
    splits: Sequence[Split],
    base_params: Boosting,
    grid: SearchGrid,
    features: Sequence[str],
) -> DataFrame:
    """Return one row per configuration and split, with its validation errors and the mean MAE across splits.

    ``selected`` flags the configuration with the lowest mean MAE, which is far less sensitive to an outlier
    customer than squared error. Ties go to the simplest configuration. One fit covers all tree counts, since
    a smaller ensemble is a prefix of a larger one. Empty splits are skipped.
    """
    spark = labeled.sparkSession
    cutoffs = sorted({cutoff for split in splits for cutoff in split})
    snapshots = [labeled.where(F.col(CUTOFF) == cutoff) for cutoff in cutoffs]
    prepared = map_concurrently(
        spark,
        lambda df: boosting.prepare_training_data(df, base_params, features),
        snapshots,
    )
    datasets = {
        cutoff: df
        for cutoff, df in zip(cutoffs, prepared, strict=True)
        if df is not None
    }

    def run_trial(trial: tuple[int, float, Split]) -> list[tuple]:
        depth, rate, split = trial
        model = boosting.fit(
            datasets[split.train],
            replace(
                base_params, depth=depth, learning_rate=rate, trees=max(grid.trees)
            ),
        )
        mse = model.evaluateEachIteration(datasets[split.validation], "squared")
        mae = model.evaluateEachIteration(datasets[split.validation], "absolute")
        return [
            (depth, rate, trees, *split, mse[trees - 1] ** 0.5, mae[trees - 1])
            for trees in grid.trees
        ]

    non_empty_splits = [
        split
        for split in splits
        if split.train in datasets and split.validation in datasets
    ]
    results = map_concurrently(
        spark, run_trial, product(grid.depths, grid.learning_rates, non_empty_splits)
    )
    trials = create_local_dataframe(
        spark, [trial for result in results for trial in result], _TRIAL_SCHEMA
    )

    params = F.struct("trees", "depth", "learning_rate")
    metrics = trials.withColumn(
        "mean_mae", F.avg("mae").over(Window.partitionBy(params))
    )
    best_params = metrics.orderBy("mean_mae", params).select(params).limit(1)
    return metrics.withColumn("selected", params == best_params.scalar())
