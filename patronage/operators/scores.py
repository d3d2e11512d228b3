"""Score snapshot selection and distribution statistics for predicted customer value."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.columns import CUSTOMER_UNIQUE_ID, SCORE, SCORE_DATE, SEGMENT
from patronage.operators.joins import join_summary
from patronage.operators.ordering import score_sort_order, rank_by_score
from patronage.operators.quantiles import exact_quantiles, sum_top_n, build_value_runs
from patronage.runtime import materialize

SUMMARY_QUANTILES = {
    "p25": 0.25,
    "p50": 0.5,
    "p75": 0.75,
    "p90": 0.9,
    "p99": 0.99,
    "p999": 0.999,
}
SEGMENT_QUANTILES = {"top5": 0.95, "top20": 0.80, "mid50": 0.50}


def get_snapshot_dates(snapshots: DataFrame) -> list[date]:
    """Return the distinct snapshot dates in ascending order. At most one row per calendar day is collected."""
    return sorted(
        row[SCORE_DATE] for row in snapshots.select(SCORE_DATE).distinct().collect()
    )


def get_latest_snapshot_date(snapshots: DataFrame) -> date | None:
    """Return the latest snapshot date, or None if the table is empty."""
    return snapshots.agg(F.max(SCORE_DATE)).first()[0]


def get_snapshot_scores(
    snapshots: DataFrame, score_date: date | None = None
) -> DataFrame:
    """Return the non-null scores for one date (default: latest), with no fallback to older snapshots."""
    matches_date = F.col(SCORE_DATE) == F.lit(
        score_date or get_latest_snapshot_date(snapshots)
    )
    return snapshots.where(matches_date & F.col(SCORE).isNotNull()).select(
        CUSTOMER_UNIQUE_ID, SCORE
    )


def describe_scores(
    snapshots: DataFrame, quantiles: Mapping[str, float] = SUMMARY_QUANTILES
) -> DataFrame:
    """Compute null, zero and negative score counts, summary statistics and exact quantiles per date."""
    score = F.col(SCORE)
    stats = snapshots.groupBy(SCORE_DATE).agg(
        F.count(score).alias("scored"),
        F.count_if(score.isNull()).alias("missing"),
        F.count_if(score == 0).alias("zeros"),
        F.count_if(score < 0).alias("negatives"),
        F.avg(score).alias("mean_clv"),
        F.stddev_samp(score).alias("std_clv"),
        F.min(score).alias("min_clv"),
        F.max(score).alias("max_clv"),
    )
    summary = stats.join(
        exact_quantiles(snapshots, SCORE, quantiles, [SCORE_DATE]), SCORE_DATE, "left"
    )
    return summary.select(*stats.drop("max_clv").columns, *quantiles, "max_clv")


def segment_quantiles(segments: DataFrame, scores: DataFrame) -> DataFrame:
    """Compute the scored customer count and exact score quantiles per segment."""
    segment_scores = materialize(
        segments.dropna(subset=SEGMENT)
        .join(scores, CUSTOMER_UNIQUE_ID, "left")
        .select(SEGMENT, SCORE)
    )
    counts = segment_scores.groupBy(SEGMENT).agg(F.count(SCORE).alias("scored"))
    return counts.join(
        exact_quantiles(segment_scores, SCORE, SEGMENT_QUANTILES, [SEGMENT]),
        SEGMENT,
        "left",
    )


def clipped_score() -> Column:
    """Clip negative scores to 0, preserving nulls."""
    return F.when(F.col(SCORE) < 0, 0.0).otherwise(F.col(SCORE))


def filter_above_median(scores: DataFrame) -> DataFrame:
    """Return the rows whose score is strictly above the exact median."""
    median = exact_quantiles(scores, SCORE, {"_median": 0.5})
    return (
        join_summary(scores, median)
        .where(F.col(SCORE) > F.col("_median"))
        .drop("_median")
    )


def histogram(df: DataFrame, value: Column, num_bins: int) -> DataFrame:
    """Count values in equal-width bins between their minimum and maximum, including empty bins.

    Bins include their lower bound, and the last also includes its upper bound. A constant column yields one bin.
    """
    values = df.select(value.cast("double").alias("value")).dropna()
    low, high = values.agg(F.min("value"), F.max("value")).first()
    if low == high:
        num_bins = 0 if low is None else 1
    low, high = F.lit(low).cast("double"), F.lit(high).cast("double")
    width = F.try_divide(high - low, F.lit(num_bins))

    def get_bin_edge(index: Column) -> Column:
        return F.when(index >= num_bins, high).otherwise(low + index * width)

    # Floating-point division can be off by one bin at an edge, so correct it against the reported bounds.
    value = F.col("value")
    estimated_bin = F.floor(F.try_divide(value - low, width))
    bin_number = (
        estimated_bin
        + (value >= get_bin_edge(estimated_bin)).cast("int")
        + (value >= get_bin_edge(estimated_bin + 1)).cast("int")
    )
    binned = values.select(
        F.least(bin_number, F.lit(num_bins)).alias("bin"), F.lit(1).alias("hits")
    )
    empty_bins = df.sparkSession.range(1, num_bins + 1, numPartitions=1).select(
        "id", F.lit(0)
    )
    counts = (
        binned.union(empty_bins)
        .groupBy(F.col("bin").cast("int").alias("bin"))
        .agg(F.sum("hits").alias("customers"))
    )
    return counts.select(
        "bin",
        get_bin_edge(F.col("bin") - 1).alias("bin_low"),
        get_bin_edge(F.col("bin")).alias("bin_high"),
        "customers",
    )


def get_top_scores(scores: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` highest-scoring customers with a one-based rank."""
    top_scores = scores.orderBy(*score_sort_order()).limit(top_n)
    sort_struct = F.struct(
        (-F.col(SCORE)).alias("descending"), CUSTOMER_UNIQUE_ID, SCORE
    )
    ranked = top_scores.agg(
        F.sort_array(F.collect_list(sort_struct)).alias("best")
    ).select(F.posexplode("best"))
    return ranked.select(
        (F.col("pos") + 1).alias("score_rank"),
        f"col.{CUSTOMER_UNIQUE_ID}",
        f"col.{SCORE}",
    )


def concentration(scores: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Compute the overall and top 1% mean scores, and the value shares of the top 10% and 20%, per group."""

    def compute_top_share(divisor: int) -> Column:
        return F.try_divide(
            sum_top_n(F.expr(f"greatest(1, n div {divisor})")), F.sum("amount")
        )

    top1_count = F.expr("n div 100")
    return (
        build_value_runs(scores, SCORE, (0.99, 0.9, 0.8), group_by)
        .groupBy(*group_by)
        .agg(
            F.coalesce(F.max("n"), F.lit(0)).alias("scored"),
            (F.sum("amount") / F.max("n")).alias("avg_clv"),
            F.try_divide(sum_top_n(top1_count), F.max(top1_count)).alias("top1_mean"),
            compute_top_share(10).alias("top10_share"),
            compute_top_share(5).alias("top20_share"),
        )
    )


def concentration_curve(scores: DataFrame) -> DataFrame:
    """Compute the cumulative share of predicted value by population share, in descending score order."""
    population_share = (F.col("score_rank") - 1) / F.greatest(
        F.col("people") - 1, F.lit(1)
    )
    return rank_by_score(scores, value=F.col(SCORE)).select(
        CUSTOMER_UNIQUE_ID,
        "score_rank",
        SCORE,
        population_share.alias("population_share"),
        F.try_divide("value", "value_total").alias("cum_share"),
    )
