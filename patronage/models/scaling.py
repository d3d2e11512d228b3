"""Standardization of customer features and projection onto the first two principal components."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.columns import CLUSTER_FEATURES, CUSTOMER_UNIQUE_ID
from patronage.operators.validation import require_columns

Z_COLUMNS = tuple(f"z_{name}" for name in CLUSTER_FEATURES)
# A standard deviation this small relative to the mean is floating-point noise in a constant column.
_MIN_STDDEV = 1e-12


def standardize(
    features_df: DataFrame, columns: Sequence[str] = CLUSTER_FEATURES
) -> DataFrame:
    """Compute z-scores ``z_<name>`` using the population standard deviation, dropping rows with missing features."""
    complete_df = require_columns(features_df, columns, "the feature table").dropna(
        subset=list(columns)
    )
    column_stats = complete_df.agg(
        *[F.struct(F.avg(name), F.stddev_pop(name)) for name in columns]
    ).first()

    def z_score(name: str, mean: float | None, stddev: float | None) -> Column:
        has_variance = stddev and stddev > _MIN_STDDEV * abs(mean)
        return ((F.col(name) - mean) / stddev if has_variance else F.lit(0.0)).alias(
            f"z_{name}"
        )

    return complete_df.select(
        CUSTOMER_UNIQUE_ID,
        *[
            z_score(name, *stats)
            for name, stats in zip(columns, column_stats, strict=True)
        ],
    )


def get_z_score_columns(points_df: DataFrame) -> tuple[str, ...]:
    """Return the z-score column names of a DataFrame produced by `standardize`."""
    return tuple(name for name in points_df.columns if name.startswith("z_"))


def with_principal_components(points_df: DataFrame) -> DataFrame:
    """Add ``x`` and ``y``, the projections of centred points onto their first two principal components.

    Each component's sign is chosen so that its largest-magnitude loading is positive. Collinear points have ``y`` 0.
    """
    columns = get_z_score_columns(points_df)
    covariance_sql = ", ".join(
        f"coalesce(avg({left_col} * {right_col}), 0)"
        for left_col in columns
        for right_col in columns
    )
    covariance = np.reshape(
        points_df.selectExpr(f"array({covariance_sql})").first()[0], (len(columns), -1)
    )
    components = np.linalg.eigh(covariance).eigenvectors.T[::-1]

    def project(component: np.ndarray) -> Column:
        loadings = component * np.sign(component[np.abs(component).argmax()])
        return sum(
            F.col(name) * loading
            for name, loading in zip(columns, loadings.tolist(), strict=True)
        )

    return points_df.withColumns(
        {
            "x": project(components[0]),
            "y": project(components[1]) if len(components) > 1 else F.lit(0.0),
        }
    )
