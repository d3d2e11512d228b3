"""Time-windowed purchase aggregations: training labels, trailing RFM and repeat purchases."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.columns import CUTOFF, LABEL, CUSTOMER_UNIQUE_ID, PURCHASE_TIME
from patronage.functions.dates import (
    date_array,
    elapsed_days,
    in_window,
    utc_midnight,
    ceil_to_utc_midnight,
    utc_date,
)
from patronage.functions.money import from_cents
from patronage.operators import activity
from patronage.operators.features import rfm_columns
from patronage.operators.transactions import get_distinct_people
from patronage.runtime import create_local_dataframe
from patronage.shop import SalesTables

DAYS_PER_YEAR = 365
# 2**14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
_SKETCH_BITS = 14


def _get_orders_in_range(
    sales: SalesTables, cutoffs: Sequence[date], start_days: int, end_days: int
) -> DataFrame:
    """Return order sales from the first window's start to the last one's end. The filter is pushed down to the scan."""
    span_days = (max(cutoffs) - min(cutoffs)).days
    return activity.aggregate_order_sales(sales).where(
        in_window(PURCHASE_TIME, min(cutoffs), start_days, span_days + end_days)
    )


def _explode_windows(
    df: DataFrame, cutoffs: Sequence[date], start_days: int, end_days: int
) -> DataFrame:
    """Explode each row into one row per cutoff whose window contains its purchase time."""
    matching_cutoffs = F.filter(
        date_array(cutoffs),
        lambda cutoff: in_window(PURCHASE_TIME, cutoff, start_days, end_days),
    )
    return df.withColumn(CUTOFF, F.explode(matching_cutoffs))


def aggregate_by_window(
    sales: SalesTables, cutoffs: Sequence[date], start_days: int, end_days: int
) -> DataFrame:
    """Aggregate item measures per customer and cutoff over ``(cutoff + start_days, cutoff + end_days]``."""
    order_sales = _get_orders_in_range(sales, cutoffs, start_days, end_days)
    if len(cutoffs) == 1:
        return activity.aggregate_by_person(order_sales, sales.customers).withColumn(
            CUTOFF, F.lit(cutoffs[0])
        )
    return activity.aggregate_by_person(
        _explode_windows(order_sales, cutoffs, start_days, end_days),
        sales.customers,
        [CUTOFF],
    )


def future_spend(
    sales: SalesTables, cutoffs: Sequence[date], horizon_days: int
) -> DataFrame:
    """Compute spend and order count for customers who purchased in the horizon after each cutoff."""
    totals = aggregate_by_window(sales, cutoffs, 0, horizon_days)
    return totals.select(
        CUTOFF,
        CUSTOMER_UNIQUE_ID,
        from_cents("gross_cents").alias(LABEL),
        F.col("orders").alias("future_orders"),
    )


def spend_labels(sales: SalesTables, cutoff: date, horizon_days: int) -> DataFrame:
    """Build labels for all known customers at one cutoff, with zeros for those who did not purchase."""
    spend = future_spend(sales, [cutoff], horizon_days).drop(CUTOFF)
    labels = (
        get_distinct_people(sales.customers)
        .join(spend, CUSTOMER_UNIQUE_ID, "left")
        .fillna(0, [LABEL, "future_orders"])
    )
    return labels.withColumns(
        {CUTOFF: F.lit(cutoff), "horizon_days": F.lit(horizon_days)}
    )


def with_future_spend(
    df: DataFrame, sales: SalesTables, cutoffs: Sequence[date], horizon_days: int
) -> DataFrame:
    """Filter to known customers and add the future spend label. Each row's cutoff must be in ``cutoffs``."""
    spend = future_spend(sales, cutoffs, horizon_days).select(
        CUTOFF, CUSTOMER_UNIQUE_ID, LABEL
    )
    matched_rows = df.join(
        get_distinct_people(sales.customers), CUSTOMER_UNIQUE_ID, "left_semi"
    )
    return matched_rows.join(spend, [CUTOFF, CUSTOMER_UNIQUE_ID], "left").fillna(
        {LABEL: 0.0}
    )


def label_rates(
    sales: SalesTables, cutoffs: Sequence[date], horizon_days: int
) -> DataFrame:
    """Compute the positive label rate among known customers and total future spend and orders per cutoff."""
    spend_totals = (
        aggregate_by_window(sales, cutoffs, 0, horizon_days)
        .groupBy(CUTOFF)
        .agg(
            F.count_if(F.col("gross_cents") > 0).alias("spenders"),
            from_cents(F.sum("gross_cents")).alias("total_future_spend"),
            F.sum("orders").alias("total_future_orders"),
        )
    )
    population = get_distinct_people(sales.customers).agg(F.count("*").alias("people"))
    splits = population.select(
        "people", F.posexplode(date_array(cutoffs)).alias("position", CUTOFF)
    )
    return (
        splits.join(spend_totals, CUTOFF, "left")
        .fillna(0)
        .select(
            CUTOFF,
            (F.col("position") + 1).alias("split_no"),
            "people",
            "spenders",
            F.try_divide("spenders", "people").alias("label_rate"),
            "total_future_spend",
            "total_future_orders",
        )
    )


def trailing_rfm(
    sales: SalesTables, cutoffs: Sequence[date], observation_days: int
) -> DataFrame:
    """Compute RFM features over the observation window ending at each cutoff."""
    return aggregate_by_window(sales, cutoffs, -observation_days, 0).select(
        CUTOFF, CUSTOMER_UNIQUE_ID, *rfm_columns(F.col(CUTOFF))
    )


def discounted_margin(
    sales: SalesTables,
    cutoff: date,
    horizon_days: int,
    margin_rate: float,
    annual_discount_rate: float,
) -> DataFrame:
    """Compute each known customer's margin over the horizon, both nominal and discounted to the cutoff."""
    years = elapsed_days(utc_midnight(cutoff), PURCHASE_TIME) / DAYS_PER_YEAR
    order_sales = _get_orders_in_range(sales, [cutoff], 0, horizon_days)
    discounted_sales = order_sales.withColumn(
        "discounted_cents",
        F.col("gross_cents") / F.pow(1 + annual_discount_rate, years),
    )
    totals = get_distinct_people(sales.customers).join(
        activity.aggregate_by_person(discounted_sales, sales.customers),
        CUSTOMER_UNIQUE_ID,
        "left",
    )
    return totals.select(
        CUSTOMER_UNIQUE_ID,
        (margin_rate * from_cents("gross_cents")).alias("future_margin"),
        (margin_rate * from_cents("discounted_cents")).alias("discounted_margin"),
    )


def repeat_purchases(sales: SalesTables, as_of: date) -> DataFrame:
    """Compute each buyer's repeat purchase days, purchase span, tenure and mean repeat-day spend as of a date."""
    order_sales = activity.aggregate_order_sales(sales).where(
        F.col(PURCHASE_TIME) <= utc_midnight(as_of)
    )
    daily_totals = activity.aggregate_by_person(
        order_sales.withColumn("day", utc_date(PURCHASE_TIME)), sales.customers, ["day"]
    )
    gross_cents = F.coalesce("gross_cents", F.lit(0.0))
    repeat_days = F.count("*") - 1
    return daily_totals.groupBy(CUSTOMER_UNIQUE_ID).agg(
        repeat_days.alias("repeat_days"),
        F.datediff(F.max("day"), F.min("day")).cast("long").alias("span_days"),
        F.datediff(F.lit(as_of), F.min("day")).cast("long").alias("age_days"),
        F.try_divide(
            from_cents(F.sum(gross_cents) - F.min_by(gross_cents, "day")), repeat_days
        ).alias("avg_repeat_value"),
    )


def count_buyers_by_window(
    sales: SalesTables, cutoffs: Sequence[date], horizon_days: int
) -> DataFrame:
    """Count line items, orders and approximate distinct buyers in the horizon after each cutoff.

    Windows are aligned to midnight, so orders are pre-aggregated by account and day. They are
    exploded per window only in the final map stage, which feeds one small HLL sketch per cutoff.
    """
    order_sales = _get_orders_in_range(sales, cutoffs, 0, horizon_days).withColumn(
        PURCHASE_TIME, ceil_to_utc_midnight(PURCHASE_TIME)
    )
    daily_totals = activity.aggregate_by_account(
        order_sales, sales.customers, [PURCHASE_TIME]
    )
    counts = (
        _explode_windows(daily_totals, cutoffs, 0, horizon_days)
        .groupBy(CUTOFF)
        .agg(
            F.sum("lines").alias("line_count"),
            F.hll_sketch_estimate(
                F.hll_sketch_agg(F.xxhash64(CUSTOMER_UNIQUE_ID), _SKETCH_BITS)
            ).alias("buyers"),
            F.sum("orders").alias("order_count"),
        )
    )
    windows = create_local_dataframe(
        counts.sparkSession, [(cutoff,) for cutoff in cutoffs], f"{CUTOFF} date"
    )
    return windows.join(counts, CUTOFF, "left").fillna(0)
