"""Data quality checks for orphaned, incomplete and duplicate rows in the shop tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.columns import ACCOUNT_ID, ORDER, CUSTOMER_UNIQUE_ID, PURCHASE_TIME
from patronage.functions.money import from_cents, to_cents
from patronage.operators.joins import union_by_name
from patronage.operators.transactions import gross_item_value, select_order_headers

# Check name -> (checked rows, failed rows), as SQL expressions over the per-key counts computed below.
_CHECKS_BY_ORDER = {
    "order_without_time": ("orders", "orders_incomplete"),
    "order_without_items": ("orders", "if(items = 0, orders, 0)"),
    "order_without_payment": ("orders", "if(payments = 0, orders, 0)"),
    "item_without_order": ("items", "if(orders = 0, items, 0)"),
    "item_without_gross": ("items", "items_incomplete"),
    "item_repeated": ("items", "items_repeated"),
    "payment_without_order": ("payments", "if(orders = 0, payments, 0)"),
    "payment_repeated": ("payments", "payments_repeated"),
    "review_without_order": ("reviews", "if(orders = 0, reviews, 0)"),
    "review_without_score": ("reviews", "reviews_incomplete"),
    "review_repeated": ("reviews", "reviews_repeated"),
}
_CHECKS_BY_ACCOUNT = {
    "order_without_person": (
        "orders",
        "if(customers = customers_incomplete, orders, 0)",
    ),
    "customer_repeated": ("customers", "customers_repeated"),
}


def run_quality_checks(
    items: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
) -> DataFrame:
    """Return one row per data quality check, with its checked and failed row counts.

    The tables are unioned into two aggregations, by order and by account, to avoid a join per check.
    """
    headers = select_order_headers(orders).withColumn("orders", F.lit(1))
    counts_by_order = union_by_name(
        headers.select(
            ORDER,
            "orders",
            F.col(PURCHASE_TIME).isNull().cast("int").alias("orders_incomplete"),
        ),
        _row_counts(items, "items", ORDER, gross_item_value(items).isNull()),
        _row_counts(payments, "payments", ORDER, F.lit(False)),
        _row_counts(reviews, "reviews", ORDER, F.col("review_score").isNull()),
    )
    counts_by_account = union_by_name(
        headers.select(ACCOUNT_ID, "orders"),
        _row_counts(
            customers, "customers", ACCOUNT_ID, F.col(CUSTOMER_UNIQUE_ID).isNull()
        ),
    )
    return _tally(counts_by_order, ORDER, _CHECKS_BY_ORDER).unionByName(
        _tally(counts_by_account, ACCOUNT_ID, _CHECKS_BY_ACCOUNT)
    )


def _row_counts(
    df: DataFrame, table_name: str, key: str, is_incomplete: Column
) -> DataFrame:
    """Count the total, duplicate and incomplete occurrences of each distinct row."""
    row_count = F.col("_copies")
    return (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("_copies"))
        .select(
            key,
            row_count.alias(table_name),
            (row_count - 1).alias(f"{table_name}_repeated"),
            F.when(is_incomplete, row_count).alias(f"{table_name}_incomplete"),
        )
    )


def _tally(
    counts: DataFrame, key: str, checks: dict[str, tuple[str, str]]
) -> DataFrame:
    counts_by_key = counts.groupBy(key).agg(
        *[_total(name).alias(name) for name in counts.columns if name != key]
    )
    results = [
        F.struct(
            F.lit(check_name).alias("check_name"),
            _total(checked_expr).alias("checked_rows"),
            _total(failed_expr).alias("failed_rows"),
        )
        for check_name, (checked_expr, failed_expr) in checks.items()
    ]
    return counts_by_key.agg(F.array(*results).alias("results")).select(
        F.inline("results")
    )


def _total(expression: str) -> Column:
    return F.expr(f"coalesce(sum({expression}), 0)")


def compute_table_stats(df: DataFrame, stage: str, amount_col: str) -> DataFrame:
    """Return one row with a stage table's row count, column count and sum of ``amount_col``."""
    return df.agg(
        F.lit(stage).alias("stage"),
        F.count("*").alias("row_count"),
        F.lit(len(df.columns)).alias("column_count"),
        from_cents(F.sum(to_cents(F.col(amount_col)))).alias("gross_total"),
    )
