"""Build the tables for the customer dashboard."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.columns import CUSTOMER_UNIQUE_ID, PROFILE_FEATURES, SCORE, SEGMENT
from patronage.functions.draws import uniform_draw
from patronage.operators.scores import clipped_score, concentration
from patronage.runtime import materialize
from patronage.settings import Selection


def build_customer_view(segments: DataFrame, *detail_tables: DataFrame) -> DataFrame:
    """Left-join per-customer tables onto the segment assignments, keeping the first of any duplicate columns."""
    view = segments.select(CUSTOMER_UNIQUE_ID, SEGMENT)
    for table in detail_tables:
        new_columns = [name for name in table.columns if name not in view.columns]
        view = view.join(
            table.select(CUSTOMER_UNIQUE_ID, *new_columns), CUSTOMER_UNIQUE_ID, "left"
        )
    return view


def get_filter_options(view: DataFrame) -> DataFrame:
    """Return the distinct segment codes as a comma-separated string, and the score range."""
    segment_codes = F.sort_array(F.collect_set(SEGMENT)).cast("array<string>")
    return view.agg(
        F.array_join(segment_codes, ",").alias("segments"),
        F.min(SCORE).alias("min_clv"),
        F.max(SCORE).alias("max_clv"),
    )


def filter_customers(view: DataFrame, selection: Selection) -> DataFrame:
    """Keep customers whose segment and score are non-null and match the selection. The score range is inclusive."""
    filtered = view.dropna(subset=[SEGMENT, SCORE])
    if selection.segments is not None:
        filtered = filtered.where(F.col(SEGMENT).isin(*selection.segments))
    if selection.scores is not None:
        filtered = filtered.where(F.col(SCORE).between(*selection.scores))
    return filtered


def compute_kpis(view: DataFrame, selection: Selection) -> DataFrame:
    """Compute the customer count, mean score, top-decile share and segment count for a selection."""
    scores = materialize(filter_customers(view, selection).select(SCORE))
    num_segments = (
        view.select(SEGMENT).dropna().distinct().count()
        if selection.segments is None
        else len(selection.segments)
    )
    return concentration(scores).select(
        F.col("scored").alias("customers"),
        "avg_clv",
        "top10_share",
        F.lit(num_segments).alias("segments_shown"),
    )


def scatter_sample(view: DataFrame, size: int, seed: int) -> DataFrame:
    """Return a deterministic uniform sample of scored and segmented customers, with a non-negative plot size."""
    sample = (
        view.dropna(subset=[SEGMENT, SCORE])
        .orderBy(uniform_draw(CUSTOMER_UNIQUE_ID, seed, "sample"), CUSTOMER_UNIQUE_ID)
        .limit(size)
    )
    return sample.select(
        CUSTOMER_UNIQUE_ID,
        SEGMENT,
        "frequency",
        "monetary",
        SCORE,
        clipped_score().alias("plot_size"),
    )


def look_up_customers(view: DataFrame, customer_ids: Sequence[str]) -> DataFrame:
    """Return the segment, score and profile features of the given customers. Unknown IDs are ignored."""
    return view.where(F.col(CUSTOMER_UNIQUE_ID).isin(*customer_ids)).select(
        CUSTOMER_UNIQUE_ID, SEGMENT, SCORE, *PROFILE_FEATURES
    )
