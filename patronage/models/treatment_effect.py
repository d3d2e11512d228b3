"""Uplift modelling: predict an offer's effect on each customer's revenue from a completed randomised experiment."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.columns import FEATURES, CUSTOMER_UNIQUE_ID
from patronage.functions.draws import uniform_draw
from patronage.operators.experiments import is_treated
from patronage.operators.uplift import revenue
from patronage.runtime import materialize

NUM_FOLDS = 5
# The ridge penalty, as a fraction of each predictor's variance.
RIDGE_PENALTY = 0.1
MIN_ARM_SIZE = 2


def predict_uplift(
    members: DataFrame, seed: int, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Predict each member's revenue under both arms, with the difference as ``uplift_score``.

    Fits a ridge regression per arm on log-scaled features. Predictions are out-of-fold, so a
    member's own revenue never leaks into their score. The Gram matrices for all models are
    computed in one pass. Returns no rows if either arm has fewer than two members.
    """
    predictors = [f"_{name}" for name in features]
    training_data = materialize(
        members.select(
            CUSTOMER_UNIQUE_ID,
            is_treated().cast("int").alias("treat"),
            F.floor(uniform_draw(CUSTOMER_UNIQUE_ID, seed, "fold") * NUM_FOLDS).alias(
                "fold"
            ),
            revenue().alias("revenue"),
            *[
                F.asinh(F.coalesce(name, F.lit(0))).alias(f"_{name}")
                for name in features
            ],
        )
    )
    gram_matrices = _compute_gram_matrices(
        training_data, ["1D", *predictors, "revenue"]
    )

    def predict_revenue(arm: int) -> Column:
        when_clauses = []
        for fold in range(NUM_FOLDS):
            intercept, *slopes = _fit_ridge(
                np.delete(gram_matrices[arm], fold, axis=0).sum(axis=0)
            )
            terms = "".join(
                f" + {slope!r}D * {name}"
                for slope, name in zip(slopes, predictors, strict=True)
            )
            when_clauses.append(f"WHEN {fold} THEN {intercept!r}D{terms}")
        return F.expr(f"CASE fold {' '.join(when_clauses)} END")

    treated_pred = predict_revenue(1).alias("revenue_if_treated")
    control_pred = predict_revenue(0).alias("revenue_if_control")
    scored = training_data.select(
        CUSTOMER_UNIQUE_ID,
        "treat",
        treated_pred,
        control_pred,
        (treated_pred - control_pred).alias("uplift_score"),
    )
    smaller_arm_size = gram_matrices[:, :, 0, 0].sum(axis=1).min()
    return scored if smaller_arm_size >= MIN_ARM_SIZE else scored.limit(0)


def _compute_gram_matrices(df: DataFrame, terms: Sequence[str]) -> np.ndarray:
    """Compute the Gram matrix (sums of pairwise products) of ``terms`` for each arm and fold."""
    row_idx, col_idx = np.triu_indices(len(terms))
    sums_sql = ", ".join(
        f"sum({terms[i]} * {terms[j]})" for i, j in zip(row_idx, col_idx, strict=True)
    )
    gram_matrices = np.zeros((2, NUM_FOLDS, len(terms), len(terms)))
    for arm, fold, values in (
        df.groupBy("treat", "fold").agg(F.expr(f"array({sums_sql})")).collect()
    ):
        gram_matrices[arm, fold, row_idx, col_idx] = gram_matrices[
            arm, fold, col_idx, row_idx
        ] = values
    return gram_matrices


def _fit_ridge(gram_matrix: np.ndarray) -> list[float]:
    """Fit intercept and slopes from the Gram matrix of a constant, the predictors and the label; zeros if no rows."""
    moments = gram_matrix / max(gram_matrix[0, 0], 1)
    means = moments[0, 1:]
    covariance = moments[1:, 1:] - np.outer(means, means)
    cov_xx = covariance[:-1, :-1]
    cov_xy = covariance[:-1, -1]
    # The small constant on the diagonal gives zero-variance predictors a slope of 0.
    slopes = np.linalg.solve(
        cov_xx + np.diag(RIDGE_PENALTY * np.diag(cov_xx) + 1e-4), cov_xy
    )
    # Round to six decimals to remove floating-point noise from Spark's summation order.
    return np.round([means[-1] - slopes @ means[:-1], *slopes], 6).tolist()
