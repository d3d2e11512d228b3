"""Order-level tables: line items, payment totals, the account map and order change detection."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.columns import ACCOUNT_ID, ORDER, CUSTOMER_UNIQUE_ID, PURCHASE_TIME
from patronage.functions.dates import utc_date
from patronage.functions.money import from_cents, to_cents
from patronage.operators.joins import salted_lookup_join
from patronage.operators.validation import (
    MissingColumnsError,
    validate_required_columns,
)
from patronage.runtime import materialize

_PURCHASE_TIME_COLUMNS = (PURCHASE_TIME, "order_purchase_timestamp")


def normalize_purchase_time(orders: DataFrame) -> DataFrame:
    """Keep one purchase time, ``purchase_ts``, falling back to ``order_purchase_timestamp``."""
    time_columns = [name for name in _PURCHASE_TIME_COLUMNS if name in orders.columns]
    if not time_columns:
        raise MissingColumnsError(
            {"the order table": [" or ".join(_PURCHASE_TIME_COLUMNS)]}
        )
    coalesced = orders.withColumn(
        time_columns[0], F.coalesce(*time_columns).cast("timestamp")
    )
    return coalesced.drop(*time_columns[1:]).withColumnRenamed(
        time_columns[0], PURCHASE_TIME
    )


def select_order_headers(orders: DataFrame) -> DataFrame:
    """Select the order ID, account ID and purchase time of each order."""
    return normalize_purchase_time(orders).select(ORDER, ACCOUNT_ID, PURCHASE_TIME)


def gross_item_value(items: DataFrame) -> Column:
    """Return price plus freight, or null if either is null. Freight is 0 if its column is missing."""
    return F.col("price") + (
        F.col("freight_value") if "freight_value" in items.columns else 0
    )


def deduplicate_accounts(customers: DataFrame) -> DataFrame:
    """Return one row per account with its customer. Grouping by account alone lets the next join reuse the shuffle."""
    return customers.groupBy(ACCOUNT_ID).agg(
        F.max(CUSTOMER_UNIQUE_ID).alias(CUSTOMER_UNIQUE_ID)
    )


def get_linked_accounts(customers: DataFrame) -> DataFrame:
    """Return one row per account that is linked to a customer."""
    return deduplicate_accounts(customers.where(F.col(CUSTOMER_UNIQUE_ID).isNotNull()))


def get_distinct_people(customers: DataFrame) -> DataFrame:
    """Return the distinct non-null ``customer_unique_id`` values, including customers with no purchases."""
    return (
        customers.select(CUSTOMER_UNIQUE_ID)
        .where(F.col(CUSTOMER_UNIQUE_ID).isNotNull())
        .distinct()
    )


def build_account_map(customers: DataFrame) -> DataFrame:
    """Map each account to its customer and that customer's account count."""
    accounts = materialize(deduplicate_accounts(customers))
    account_counts = accounts.groupBy(CUSTOMER_UNIQUE_ID).agg(
        F.count("*").alias("person_accounts")
    )
    return salted_lookup_join(
        accounts, account_counts, [CUSTOMER_UNIQUE_ID], "left"
    ).select(ACCOUNT_ID, CUSTOMER_UNIQUE_ID, "person_accounts")


def get_last_purchase_date(orders: DataFrame) -> date | None:
    """Return the UTC date of the latest order, or None if no order has a purchase time."""
    return select_order_headers(orders).agg(utc_date(F.max(PURCHASE_TIME))).first()[0]


def payment_totals(payments: DataFrame) -> DataFrame:
    """Aggregate payments per order: total paid, distinct payment types and maximum installment count."""
    return payments.groupBy(ORDER).agg(
        from_cents(F.sum(to_cents(F.col("payment_value")))).alias(
            "total_payment_value"
        ),
        F.array_join(F.sort_array(F.collect_set("payment_type")), ",").alias(
            "payment_types"
        ),
        F.max("payment_installments").alias("installments"),
    )


def line_items(items: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Join items to their order and payment totals and add gross value, dropping orders with no account.

    The payment totals repeat on every line item of an order, so they must not be summed.
    """
    validate_required_columns(
        {"order_items": items, "shop_orders": orders, "order_payments": payments}
    )
    valid_orders = normalize_purchase_time(orders).where(F.col(ACCOUNT_ID).isNotNull())
    orders_with_payments = valid_orders.join(payment_totals(payments), ORDER, "left")
    return salted_lookup_join(items, orders_with_payments, [ORDER]).withColumn(
        "gross_item_value", gross_item_value(items)
    )


def get_latest_records(df: DataFrame, key: str, version_column: str) -> DataFrame:
    """Return the row with the highest version for each non-null key, dropping ``version_column``."""
    value_columns = [name for name in df.columns if name not in (key, version_column)]
    latest_record = F.max_by(F.struct(*value_columns), version_column).alias("newest")
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(latest_record)
        .select(key, "newest.*")
    )


def detect_changes(incoming: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Return the new or changed incoming rows, with ``change_type`` set to ``inserted`` or ``updated``."""
    row_struct = F.struct(*incoming.columns)
    joined = incoming.join(stored.select(key, row_struct.alias("_stored")), key, "left")
    change_type = F.when(F.col("_stored").isNull(), "inserted").otherwise("updated")
    return joined.where(~row_struct.eqNullSafe(F.col("_stored"))).select(
        *incoming.columns, change_type.alias("change_type")
    )
