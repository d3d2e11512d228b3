"""Score and feature drift, measured by the population stability index (PSI).

Values are binned at the deciles of a base population, and PSI compares the proportions of the
base and current populations in each bin.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.columns import CUTOFF, FEATURES, SCORE, SCORE_DATE
from patronage.operators.joins import join_summary, union_by_name
from patronage.operators.quantiles import value_at, build_value_runs
from patronage.runtime import create_local_dataframe, materialize

BINS = 10
# Lower bound on bin proportions, so an empty bin does not make the PSI infinite.
MIN_SHARE = 0.0001


def score_drift(snapshots: DataFrame) -> DataFrame:
    """Compute the score PSI of each later snapshot against the earliest one."""
    is_base = F.col(SCORE_DATE) == F.lit(snapshots.agg(F.min(SCORE_DATE)).first()[0])
    scores = snapshots.select(SCORE_DATE, F.col(SCORE).alias("value"))
    binned = _with_bins(scores, scores.where(is_base))
    counts = materialize(
        binned.groupBy(SCORE_DATE).agg(_bin_counts(F.lit(True)).alias("current"))
    )
    base_counts = counts.where(is_base).select(F.col("current").alias("base"))
    return join_summary(counts.where(~is_base), base_counts).select(
        SCORE_DATE, *_psi_columns()
    )


def feature_drift(
    features: DataFrame,
    base_date: date,
    current_date: date,
    feature_names: Sequence[str] = FEATURES,
) -> DataFrame:
    """Compute each feature's PSI between two cutoff dates."""
    # Quantise to millionths so floating-point noise cannot push a value across a bin edge.
    quantised = F.signum("value") * F.floor(F.abs("value") * 1e6 + 0.5)
    unpivoted = features.unpivot(
        CUTOFF, list(feature_names), "feature", "value"
    ).withColumn("value", quantised)
    is_base = F.col(CUTOFF) == F.lit(base_date)
    binned = _with_bins(unpivoted, unpivoted.where(is_base), ["feature"])
    all_features = create_local_dataframe(
        features.sparkSession, [(name,) for name in feature_names], "feature string"
    )
    aggregates = _bin_counts(is_base).alias("base"), _bin_counts(
        F.col(CUTOFF) == F.lit(current_date)
    ).alias("current")
    counts = union_by_name(binned, all_features).groupBy("feature").agg(*aggregates)
    return counts.select("feature", *_psi_columns())


def _with_bins(df: DataFrame, base_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add each non-null value's bin index: the number of base deciles strictly below it.

    Duplicate deciles produce bins that are empty in both populations and contribute nothing to the PSI.
    """
    steps = range(1, BINS)
    deciles = [
        value_at(F.expr(f"({step} * n - 1) div {BINS}")).alias(f"decile_{step}")
        for step in steps
    ]
    bin_edges = (
        build_value_runs(base_df, "value", [step / BINS for step in steps], by)
        .groupBy(*by)
        .agg(*deciles)
    )
    bin_index = F.expr(" + ".join(f"if(decile_{step} < value, 1, 0)" for step in steps))
    return join_summary(df, bin_edges, by).withColumn(
        "bin", F.when(F.col("value").isNotNull(), bin_index)
    )


def _bin_counts(condition: Column) -> Column:
    return F.array(
        *[
            F.count_if(condition & (F.col("bin") == bin_index))
            for bin_index in range(BINS)
        ]
    )


def _psi_columns() -> list[Column]:
    """Return columns for both population sizes and the PSI, from the ``base`` and ``current`` bin counts."""
    base_total, current_total = (
        F.aggregate(name, F.lit(0).cast("long"), lambda acc, count: acc + count)
        for name in ("base", "current")
    )

    def compute_psi_term(base_count: Column, current_count: Column) -> Column:
        base_share = F.greatest(F.try_divide(base_count, base_total), F.lit(MIN_SHARE))
        current_share = F.greatest(
            F.try_divide(current_count, current_total), F.lit(MIN_SHARE)
        )
        return (current_share - base_share) * F.log(current_share / base_share)

    psi = F.aggregate(
        F.zip_with("base", "current", compute_psi_term),
        F.lit(0.0),
        lambda acc, term: acc + term,
    )
    return [
        base_total.alias("base_people"),
        current_total.alias("current_people"),
        F.when((base_total > 0) & (current_total > 0), psi).alias("psi"),
    ]
