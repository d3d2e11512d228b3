"""Additive item, payment and review measures, rolled up from order to account to person level.

Each level is pre-aggregated before it is joined to the next, so each join key appears only once
per extra grouping value. Skewed keys, such as a bulk order or an account with a third of all orders,
are reduced map-side and never form a hot partition. Because all measures can be re-aggregated,
the same roll-up serves full builds, incremental updates and streaming.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.columns import ACCOUNT_ID, ORDER, CUSTOMER_UNIQUE_ID, PURCHASE_TIME
from patronage.functions.money import to_cents
from patronage.operators.joins import union_by_name
from patronage.operators.transactions import (
    gross_item_value,
    get_linked_accounts,
    select_order_headers,
)
from patronage.shop import SalesTables

CREDIT_CARD = "credit_card"
BAD_REVIEW_SCORE = 2
REVIEW_MEASURES = ("reviews", "scored_reviews", "review_points", "bad_reviews")

_SUM, _MIN, _MAX = "sum({})", "min({})", "max({})"
# collect_set deduplicates identical sorted arrays, so even a hot key buffers only a few.
_ARRAY_UNION = "sort_array(array_distinct(flatten(collect_set({}))))"
# The aggregate that merges each measure's partial values. Monetary columns (``*_cents``) are always summed.
_MERGE_RULES = {
    "lines": _SUM,
    "priced_lines": _SUM,
    "orders": _SUM,
    "buyers": _SUM,
    "first_purchase": _MIN,
    "last_purchase": _MAX,
    "payments": _SUM,
    "credit_payments": _SUM,
    "installment_plans": _SUM,
    "installments": _SUM,
    "payment_types": _ARRAY_UNION,
    "reviews": _SUM,
    "scored_reviews": _SUM,
    "review_points": _SUM,
    "bad_reviews": _SUM,
    "last_bad_review": _MAX,
    "last_batch": _MAX,
}
_AS_OF_SEPARATOR = "_as_of_"


def as_of_column_name(measure: str, as_of_date: date) -> str:
    """Return the column name for a measure as of a date. The column uses the base measure's merge rule."""
    return f"{measure}{_AS_OF_SEPARATOR}{as_of_date:%Y%m%d}"


def _get_merge_rule(column_name: str) -> str | None:
    measure = column_name.partition(_AS_OF_SEPARATOR)[0]
    return _SUM if measure.endswith("_cents") else _MERGE_RULES.get(measure)


def _indicator(condition: Column) -> Column:
    return F.when(condition, 1).otherwise(0)


def item_measures(items: DataFrame) -> DataFrame:
    """Return one row of measures per unit sold."""
    price = F.col("price")
    return items.select(
        ORDER,
        F.lit(1).alias("lines"),
        _indicator(price.isNotNull()).alias("priced_lines"),
        to_cents(price).alias("price_cents"),
        to_cents(gross_item_value(items)).alias("gross_cents"),
    )


def payment_measures(payments: DataFrame) -> DataFrame:
    """Return one row of measures per payment."""
    installments = F.col("payment_installments")
    return payments.select(
        ORDER,
        F.lit(1).alias("payments"),
        _indicator(F.col("payment_type") == CREDIT_CARD).alias("credit_payments"),
        _indicator(installments.isNotNull()).alias("installment_plans"),
        installments.cast("double").alias("installments"),
        F.array_compact(F.array("payment_type")).alias("payment_types"),
    )


def is_bad_review() -> Column:
    return F.col("review_score") <= BAD_REVIEW_SCORE


def review_measures(reviews: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Return one row of measures per review, with any ``extra_columns``."""
    score = F.col("review_score")
    return reviews.select(
        ORDER,
        F.lit(1).alias("reviews"),
        _indicator(score.isNotNull()).alias("scored_reviews"),
        score.cast("double").alias("review_points"),
        _indicator(is_bad_review()).alias("bad_reviews"),
        *extra_columns,
    )


def merge(measures: DataFrame, *keys: str, **derived: str) -> DataFrame:
    """Aggregate all measure columns into one row per key. Other columns are dropped.

    ``derived`` measures are SQL expressions. Unlike added columns, they do not widen the input rows.
    """
    expressions = {name: name for name in measures.columns} | derived
    aggregates = [
        f"{rule.format(expr)} {name}"
        for name, expr in expressions.items()
        if (rule := _get_merge_rule(name))
    ]
    return measures.groupBy(*keys).agg(*map(F.expr, aggregates))


def merge_stored_totals(
    new_totals: DataFrame, stored_totals: DataFrame, *keys: str
) -> DataFrame:
    """Merge the already computed ``new_totals`` with the stored totals for the same keys."""
    return merge(
        union_by_name(
            new_totals, stored_totals.join(new_totals, list(keys), "left_semi")
        ),
        *keys,
    )


def aggregate_by_order(
    measures: DataFrame, orders: DataFrame, by: Sequence[str] = (), **derived: str
) -> DataFrame:
    """Aggregate measures per order and join its account and purchase time, dropping unmatched orders.

    Only orders with items are purchases, so only they contribute to the ``orders`` count and first/last purchase times.
    """
    totals = merge(measures, ORDER, *by, **derived).join(
        select_order_headers(orders), ORDER
    )
    if "lines" not in totals.columns:
        return totals
    has_items = F.col("lines").isNotNull()
    purchased_at = F.when(has_items, F.col(PURCHASE_TIME))
    return totals.withColumns(
        {
            "orders": _indicator(has_items),
            "first_purchase": purchased_at,
            "last_purchase": purchased_at,
        }
    )


def aggregate_by_account(
    order_totals: DataFrame,
    customers: DataFrame,
    by: Sequence[str] = (),
    **derived: str,
) -> DataFrame:
    """Aggregate order totals per account and join its unique customer ID, dropping accounts without one."""
    return merge(order_totals, ACCOUNT_ID, *by, **derived).join(
        get_linked_accounts(customers), ACCOUNT_ID
    )


def aggregate_by_person(
    order_totals: DataFrame,
    customers: DataFrame,
    by: Sequence[str] = (),
    **derived: str,
) -> DataFrame:
    """Aggregate order totals per person, across all their accounts."""
    return merge(
        aggregate_by_account(order_totals, customers, by, **derived),
        CUSTOMER_UNIQUE_ID,
        *by,
    )


def aggregate_order_sales(sales: SalesTables) -> DataFrame:
    """Aggregate item measures for each known order that has items."""
    return aggregate_by_order(item_measures(sales.items), sales.orders)


def aggregate_person_sales(sales: SalesTables) -> DataFrame:
    """Aggregate item measures for each person with at least one purchase."""
    return aggregate_by_person(aggregate_order_sales(sales), sales.customers)
