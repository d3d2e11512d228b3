"""Distributed running totals and ranks over a global sort order."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.columns import CUSTOMER_UNIQUE_ID, SCORE
from patronage.operators.joins import broadcast_if_small
from patronage.runtime import materialize


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add a running total ``<name>`` and a group total ``<name>_total`` for each measure.

    A plain window would send a whole group to one task. Instead, rows are range-partitioned,
    each partition is summed independently, and the subtotals of preceding partitions are added
    as an offset. ``order_by`` must be unique within a group, and measures must not be null.
    """
    partitioned = materialize(
        df.withColumns(
            {**measures, "_group": F.struct(*group_by) if group_by else F.lit(0)}
        )
        .repartitionByRange(*group_by, *order_by)
        .withColumn("_range", F.spark_partition_id())
    )
    subtotals = partitioned.groupBy("_group", "_range").agg(
        *[F.sum(name).alias(name) for name in measures]
    )
    group_window = Window.partitionBy("_group")
    offset_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = subtotals.select(
        "_group",
        "_range",
        *[
            F.coalesce(F.sum(name).over(offset_window), F.lit(0)).alias(
                f"_{name}_offset"
            )
            for name in measures
        ],
        *[F.sum(name).over(group_window).alias(f"{name}_total") for name in measures],
    )
    running_window = (
        Window.partitionBy("_group", "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.join(broadcast_if_small(offsets), ["_group", "_range"])
        .withColumns(
            {
                name: F.sum(name).over(running_window) + F.col(f"_{name}_offset")
                for name in measures
            }
        )
        .drop("_group", "_range", *[f"_{name}_offset" for name in measures])
    )


def score_sort_order() -> list[Column]:
    """Return the sort order for all score rankings: score descending, with ties broken by customer ID."""
    return [F.desc(SCORE), F.asc(CUSTOMER_UNIQUE_ID)]


def rank_by_score(scores: DataFrame, **measures: Column) -> DataFrame:
    """Add a one-based ``score_rank``, the total row count as ``people``, and running totals of the measures."""
    ranked = with_running_totals(
        scores, score_sort_order(), {"score_rank": F.lit(1), **measures}
    )
    return ranked.withColumnRenamed("score_rank_total", "people")


def preview(df: DataFrame, keys: Sequence[str], num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` rows sorted by ``keys``."""
    return df.orderBy(*keys).limit(num_rows)
