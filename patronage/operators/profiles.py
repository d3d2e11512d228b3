"""Segment profiling: sizes, noise statistics and feature means."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.columns import PROFILE_FEATURES, SEGMENT
from patronage.runtime import materialize

NOISE_LABEL = -1


def sizes(segments: DataFrame, segment_col: str = SEGMENT) -> DataFrame:
    """Count the customers in each non-null segment, including noise."""
    return (
        segments.where(F.col(segment_col).isNotNull())
        .groupBy(segment_col)
        .agg(F.count("*").alias("customers"))
    )


def noise_summary(segments: DataFrame, segment_col: str = SEGMENT) -> DataFrame:
    """Return one row with the customer count, non-noise segment count, and noise count and share."""
    totals = (
        segments.groupBy(segment_col)
        .count()
        .agg(
            F.sum("count").alias("customers"),
            F.count_if(F.col(segment_col) >= 0).alias("segments"),
            F.sum(F.when(F.col(segment_col) == NOISE_LABEL, F.col("count"))).alias(
                "noise_customers"
            ),
        )
    )
    return totals.fillna(0).withColumn(
        "noise_share", F.try_divide("noise_customers", "customers")
    )


def profile_segments(segmented: DataFrame, segment_col: str = SEGMENT) -> DataFrame:
    """Compute each segment's feature means (rounded to two decimals), size and share of all rows."""
    means = [(F.rint(F.avg(name) * 100) / 100).alias(name) for name in PROFILE_FEATURES]
    profiles = materialize(
        segmented.groupBy(segment_col).agg(*means, F.count("*").alias("customers"))
    )
    total_customers = profiles.agg(F.sum("customers")).scalar()
    return profiles.dropna(subset=segment_col).withColumn(
        "share", F.col("customers") / total_customers
    )
