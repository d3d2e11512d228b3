"""Customer-level features: purchases, timing, payments and reviews."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.columns import (
    ACCOUNT_ID,
    CUTOFF,
    FEATURES,
    LABEL,
    ORDER,
    CUSTOMER_UNIQUE_ID,
    PURCHASE_TIME,
)
from patronage.functions.dates import date_array, elapsed_days, in_window, utc_midnight
from patronage.functions.money import from_cents
from patronage.operators import activity
from patronage.operators.joins import join_summary, union_by_name
from patronage.operators.transactions import select_order_headers
from patronage.runtime import materialize
from patronage.shop import SalesTables, ShopTables

# Default feature values for customers with no reviews or payments.
FILL_DEFAULTS = {
    "bad_review_rate": 0.0,
    "avg_installments": 0.0,
    "credit_share": 0.0,
    "payment_variety": 1,
}
# In wide format, each cutoff adds columns to the rows being sorted, so use long format above this limit.
MAX_CUTOFFS_IN_COLUMNS = 3


def purchase_summary(totals: DataFrame, *extra_columns: str) -> DataFrame:
    """Build the customer purchase summary from per-customer item measures."""
    return totals.select(
        CUSTOMER_UNIQUE_ID,
        "first_purchase",
        "last_purchase",
        F.col("orders").alias("orders_count"),
        from_cents("gross_cents").alias("total_gross"),
        F.try_divide(from_cents("price_cents"), "priced_lines").alias("avg_item_price"),
        *extra_columns,
    )


def rfm_columns(as_of: date | Column) -> list[Column]:
    """Return RFM columns derived from item measures. Purchases after ``as_of`` give a negative recency."""
    return [
        elapsed_days("last_purchase", utc_midnight(as_of)).alias("recency"),
        F.col("orders").alias("frequency"),
        from_cents("gross_cents").alias("monetary"),
    ]


def review_columns() -> list[Column]:
    """Return the mean review score and bad review rate columns. Unscored reviews count as not bad."""
    return [
        F.try_divide("review_points", "scored_reviews").alias("avg_review_score"),
        F.try_divide("bad_reviews", "reviews").alias("bad_review_rate"),
    ]


def _time_columns() -> list[Column]:
    lifetime = elapsed_days("first_purchase", "last_purchase")
    return [
        lifetime.alias("lifetime_days"),
        F.try_divide(lifetime, "orders").alias("avg_purchase_interval"),
    ]


def _payment_columns() -> list[Column]:
    return [
        F.try_divide("installments", "installment_plans").alias("avg_installments"),
        F.try_divide("credit_payments", "payments").alias("credit_share"),
        F.when(F.col("payments") > 0, F.size("payment_types"))
        .cast("long")
        .alias("payment_variety"),
    ]


def customer_wide(sales: SalesTables) -> DataFrame:
    """Return each buyer's first and last purchase time, order count, gross spend and mean item price."""
    return purchase_summary(activity.aggregate_person_sales(sales))


def rfm(sales: SalesTables, as_of: date) -> DataFrame:
    """Compute each buyer's recency in days, order count and gross spend."""
    return activity.aggregate_person_sales(sales).select(
        CUSTOMER_UNIQUE_ID, *rfm_columns(as_of)
    )


def build_timing_features(sales: SalesTables) -> DataFrame:
    """Compute each buyer's lifetime (days from first to last purchase) and lifetime divided by order count."""
    return activity.aggregate_person_sales(sales).select(
        CUSTOMER_UNIQUE_ID, *_time_columns()
    )


def build_review_features(
    reviews: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Build review features for customers with at least one review."""
    totals = _aggregate_full_history(
        activity.review_measures(reviews), orders, customers
    )
    return totals.select(CUSTOMER_UNIQUE_ID, *review_columns())


def build_payment_features(
    payments: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Build payment features for customers with at least one payment."""
    totals = _aggregate_full_history(
        activity.payment_measures(payments), orders, customers
    )
    return totals.select(CUSTOMER_UNIQUE_ID, *_payment_columns())


def customer_features(shop: ShopTables, as_of: date) -> DataFrame:
    """Build the ten model features for each buyer over the full history, imputing missing values."""
    return _build_full_history_features(shop, as_of, {})


def build_labeled_features(
    shop: ShopTables, as_of: date, cutoffs: Sequence[date], horizon_days: int
) -> DataFrame:
    """Build `customer_features` for each cutoff in one pass, labeled with spend in the following horizon.

    The features include the label period. Use `build_point_in_time_features` to avoid target leakage.
    """
    features = _build_full_history_features(
        shop, as_of, _future_spend_measures(cutoffs, horizon_days)
    )
    return _explode_cutoffs(features, cutoffs).select(
        CUTOFF, CUSTOMER_UNIQUE_ID, *FEATURES, _label_column(cutoffs)
    )


def build_point_in_time_features(
    shop: ShopTables, cutoffs: Sequence[date], horizon_days: int = 0
) -> DataFrame:
    """Build buyer features in one pass, using only orders placed and reviews answered by each cutoff.

    If ``horizon_days`` is nonzero, spend in that horizon is added as the label. Missing review
    scores stay null; see `fill_review_scores`.
    """
    cutoffs = sorted(set(cutoffs))
    known_from = _first_eligible_cutoff(
        F.col("review_answer_timestamp"), cutoffs
    ).alias("known_from")
    answered_reviews = activity.review_measures(shop.reviews, known_from).dropna(
        subset="known_from"
    )
    future = _future_spend_measures(cutoffs, horizon_days) if horizon_days else {}
    orders = select_order_headers(shop.orders).where(
        F.col(PURCHASE_TIME) <= utc_midnight(max(cutoffs), horizon_days)
    )

    measures = union_by_name(
        activity.payment_measures(shop.payments),
        activity.item_measures(shop.items),
        answered_reviews,
    )
    totals = _aggregate_by_cutoff(measures, orders, shop.customers, cutoffs, future)
    return _build_buyer_features(
        totals,
        [CUTOFF, CUSTOMER_UNIQUE_ID],
        F.col(CUTOFF),
        [_label_column(cutoffs)] if future else [],
    )


def fill_review_scores(features: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Impute missing review scores with the mean of the per-customer averages in each group."""
    # Average as decimal for deterministic results; models are sensitive to floating-point differences.
    mean = F.avg(F.col("avg_review_score").cast("decimal(35,16)")).cast("double")
    with_mean = join_summary(
        features, features.groupBy(*group_by).agg(mean.alias("_mean")), group_by
    )
    return with_mean.withColumn(
        "avg_review_score", F.coalesce("avg_review_score", "_mean")
    ).drop("_mean")


def _build_full_history_features(
    shop: ShopTables, as_of: date, extra_measures: Mapping[str, Column]
) -> DataFrame:
    measures = union_by_name(
        activity.payment_measures(shop.payments),
        activity.item_measures(shop.items),
        activity.review_measures(shop.reviews),
    )
    totals = _aggregate_full_history(
        measures, shop.orders, shop.customers, **extra_measures
    )
    return fill_review_scores(
        _build_buyer_features(totals, [CUSTOMER_UNIQUE_ID], as_of, list(extra_measures))
    )


def _build_buyer_features(
    totals: DataFrame,
    keys: Sequence[str],
    as_of: date | Column,
    extra_columns: Sequence[Column | str],
) -> DataFrame:
    features = [
        *rfm_columns(as_of),
        *_time_columns(),
        *review_columns(),
        *_payment_columns(),
    ]
    return materialize(
        totals.where(F.col("orders") > 0)
        .select(*keys, *features, *extra_columns)
        .fillna(FILL_DEFAULTS)
    )


def _explode_cutoffs(rows: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    return rows.withColumn(CUTOFF, F.explode(date_array(cutoffs)))


def _future_spend_column_name(cutoff: date) -> str:
    return f"after_{cutoff:%Y%m%d}_cents"


def _future_spend_measures(
    cutoffs: Sequence[date], horizon_days: int
) -> dict[str, Column]:
    """Return one measure per cutoff: the order's gross value if it falls in that cutoff's horizon."""
    gross = F.col("gross_cents")
    return {
        _future_spend_column_name(cutoff): F.when(
            in_window(PURCHASE_TIME, cutoff, 0, horizon_days), gross
        )
        for cutoff in cutoffs
    }


def _label_column(cutoffs: Sequence[date]) -> Column:
    spend_cases = [
        F.when(F.col(CUTOFF) == cutoff, F.col(_future_spend_column_name(cutoff)))
        for cutoff in cutoffs
    ]
    return from_cents(F.coalesce(*spend_cases)).alias(LABEL)


def _first_eligible_cutoff(event_time: Column, cutoffs: Sequence[date]) -> Column:
    return F.coalesce(
        *[
            F.when(event_time <= utc_midnight(cutoff), F.lit(cutoff))
            for cutoff in sorted(cutoffs)
        ]
    )


def _aggregate_full_history(
    measures: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    **order_measures: Column,
) -> DataFrame:
    return activity.aggregate_by_person(
        activity.aggregate_by_order(measures, orders).withColumns(order_measures),
        customers,
    )


def _aggregate_by_cutoff(
    measures: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    cutoffs: Sequence[date],
    future: Mapping[str, Column],
) -> DataFrame:
    """Aggregate measures per customer as of each cutoff. Only the ``future`` measures include later data."""
    aggregate_fn = (
        _aggregate_by_cutoff_wide
        if len(cutoffs) <= MAX_CUTOFFS_IN_COLUMNS
        else _aggregate_by_cutoff_long
    )
    return aggregate_fn(measures, orders, customers, cutoffs, future)


def _aggregate_by_cutoff_wide(
    measures: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    cutoffs: Sequence[date],
    future: Mapping[str, Column],
) -> DataFrame:
    """Aggregate one set of measure columns per cutoff, then unpivot the sets into rows.

    At each level the grouping key matches the join key, so the aggregation and join share a shuffle.
    """

    def measure_as_of_sql(cutoff: date, measure: str) -> str:
        return f"if(known_from <= DATE '{cutoff}', {measure}, NULL)"

    def select_cutoff_measure(name: str) -> Column:
        cases = " ".join(
            f"WHEN DATE '{cutoff}' THEN {activity.as_of_column_name(name, cutoff)}"
            for cutoff in cutoffs
        )
        return F.expr(f"CASE {CUTOFF} {cases} END")

    review_names = activity.REVIEW_MEASURES
    review_exprs = {
        activity.as_of_column_name(name, cutoff): measure_as_of_sql(cutoff, name)
        for cutoff in cutoffs
        for name in review_names
    }
    order_totals = activity.aggregate_by_order(measures, orders, **review_exprs)
    measure_names = order_totals.drop(
        ORDER, ACCOUNT_ID, PURCHASE_TIME, *review_exprs
    ).columns
    # An order's measures are unavailable before its purchase time, even if a review has an earlier answer time.
    dated_orders = order_totals.withColumns(
        {"known_from": _first_eligible_cutoff(F.col(PURCHASE_TIME), cutoffs), **future}
    )
    as_of_exprs = {
        activity.as_of_column_name(name, cutoff): measure_as_of_sql(
            cutoff,
            activity.as_of_column_name(name, cutoff) if name in review_names else name,
        )
        for cutoff in cutoffs
        for name in measure_names
    }
    totals = activity.aggregate_by_person(dated_orders, customers, **as_of_exprs)
    return (
        _explode_cutoffs(totals, cutoffs)
        .withColumns({name: select_cutoff_measure(name) for name in measure_names})
        .drop(*as_of_exprs)
    )


def _aggregate_by_cutoff_long(
    measures: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    cutoffs: Sequence[date],
    future: Mapping[str, Column],
) -> DataFrame:
    """Aggregate measures by their first eligible cutoff, then explode and accumulate them across cutoffs.

    Rows stay narrow regardless of the number of cutoffs, at the cost of a second shuffle per level.
    """
    order_known_from = _first_eligible_cutoff(F.col(PURCHASE_TIME), cutoffs)
    known_from = F.when(
        order_known_from.isNotNull(), F.greatest("known_from", order_known_from)
    )
    group_by = ["known_from"]
    order_totals = activity.aggregate_by_order(measures, orders, group_by).withColumns(
        {"known_from": known_from, **future}
    )
    increments = activity.aggregate_by_person(order_totals, customers, group_by)
    is_known = F.col("known_from") <= F.col(CUTOFF)
    as_of_exprs = {
        name: F.when(is_known, F.col(name))
        for name in increments.drop(CUSTOMER_UNIQUE_ID, *group_by, *future).columns
    }
    return activity.merge(
        _explode_cutoffs(increments, cutoffs).withColumns(as_of_exprs),
        CUTOFF,
        CUSTOMER_UNIQUE_ID,
    )
