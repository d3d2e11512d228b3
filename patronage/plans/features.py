"""Jobs that aggregate transactions into one row of features per customer."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.columns import ACCOUNT_ID, ORDER, CUSTOMER_UNIQUE_ID
from patronage.jobs import job
from patronage.operators import activity, features, transactions
from patronage.operators.ordering import preview
from patronage.operators.quality import compute_table_stats
from patronage.plans.ingest import read_source, write_source
from patronage.plans.stages import StageRunner
from patronage.runtime import map_concurrently, materialize
from patronage.settings import DEFAULTS, Settings
from patronage.shop import SalesTables
from patronage.sources.output import Output
from patronage.sources.tables import (
    FEATURE_TABLE,
    LANDING_TABLE,
    SHOP_TABLES,
    has_table,
    read_sales,
    read_shop,
    read_table,
    read_tables,
    table_path,
)
from patronage.sources.upsert_table import UpsertTable

# Deduplication key for each source that can contain multiple versions of a record.
_VERSIONED_SOURCES = {"shop_orders": ORDER, "shop_customers": ACCOUNT_ID}


def read_stored_features(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Read the feature table from ``settings.features_path`` if set, otherwise from ``data_dir``."""
    return spark.read.parquet(
        settings.features_path or table_path(data_dir, FEATURE_TABLE)
    )


def load_or_build_features(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Load features with `read_stored_features`, or build them from transactions if none are stored."""
    if settings.features_path or has_table(spark, data_dir, FEATURE_TABLE):
        return read_stored_features(spark, data_dir, settings)
    return features.customer_features(
        read_shop(spark, data_dir), settings.reference_date
    )


@job
def order_payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate split payments to one row per order."""
    return transactions.payment_totals(read_table(spark, data_dir, "order_payments"))


@job
def customer_id_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each account to its customer and that customer's account count."""
    return transactions.build_account_map(read_table(spark, data_dir, "shop_customers"))


def _write_line_items(spark: SparkSession, data_dir: str, output: Output) -> DataFrame:
    inputs = read_tables(
        spark, data_dir, "order_items", "shop_orders", "order_payments"
    )
    return output.write_table("line_items", transactions.line_items(*inputs))


@job
def line_items_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write line items with their order and payment totals. The returned DataFrame omits logistics timestamps."""
    line_items = _write_line_items(spark, data_dir, Output(spark, output_dir))
    output_columns = (
        "order_id order_item_id product_id seller_id customer_id order_status purchase_ts "
        "price freight_value gross_item_value total_payment_value payment_types installments"
    )
    return line_items.select(
        *[name for name in output_columns.split() if name in line_items.columns]
    )


@job
def customer_wide_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate purchases to one row per customer, across all of their accounts."""
    return Output(spark, output_dir).write_table(
        "customer_wide", features.customer_wide(read_sales(spark, data_dir))
    )


@job
def rfm_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write each customer's recency, frequency and monetary (RFM) features."""
    table = features.rfm(read_sales(spark, data_dir), settings.reference_date)
    return Output(spark, output_dir).write_table("rfm_features", table)


@job
def time_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each customer's purchase lifetime and days per order."""
    table = features.build_timing_features(read_sales(spark, data_dir))
    return Output(spark, output_dir).write_table("time_features", table)


@job
def payment_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each customer's payment features: installments, credit card share and payment type diversity."""
    inputs = read_tables(
        spark, data_dir, "order_payments", "shop_orders", "shop_customers"
    )
    return Output(spark, output_dir).write_table(
        "payment_features", features.build_payment_features(*inputs)
    )


@job
def review_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each customer's mean review score and bad review rate."""
    inputs = read_tables(
        spark, data_dir, "order_reviews", "shop_orders", "shop_customers"
    )
    return Output(spark, output_dir).write_table(
        "review_features", features.build_review_features(*inputs)
    )


@job
def customer_feature_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the ten model features for each buyer, with missing values imputed."""
    table = features.customer_features(
        read_shop(spark, data_dir), settings.reference_date
    )
    return Output(spark, output_dir).write_table(FEATURE_TABLE, table)


@job
def stage_table_shapes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the three stage tables, write a preview of each, and return their sizes and monetary totals."""
    output = Output(spark, output_dir)
    stages = {
        "line_items": (
            lambda: _write_line_items(spark, data_dir, output),
            "gross_item_value",
        ),
        "customer_wide": (
            lambda: customer_wide_build(spark, data_dir, output.folder),
            "total_gross",
        ),
        FEATURE_TABLE: (
            lambda: customer_feature_store(spark, data_dir, output.folder, settings),
            "monetary",
        ),
    }

    def profile_stage(stage: str) -> DataFrame:
        build_table, amount_column = stages[stage]
        table = build_table()
        keys = (
            [CUSTOMER_UNIQUE_ID]
            if CUSTOMER_UNIQUE_ID in table.columns
            else [ORDER, "order_item_id"]
        )
        output.subfolder("previews").write_table(stage, preview(table, keys))
        return compute_table_stats(table, stage, amount_column)

    return activity.union_by_name(*map_concurrently(spark, profile_stage, stages))


def merge_purchases(new_sales: SalesTables, batch: int, output_dir: str) -> DataFrame:
    """Upsert a batch of new orders into the stored customer totals and return the purchase summary.

    Only customers in the batch are written. Batches that were already applied are skipped, so
    retries are idempotent. Each order must appear in exactly one batch.
    """
    table = UpsertTable(
        new_sales.items.sparkSession,
        f"{output_dir}/customer_totals",
        [CUSTOMER_UNIQUE_ID],
    )
    applied_batches = table.batches()
    if batch not in applied_batches:
        totals = activity.aggregate_person_sales(new_sales).withColumn(
            "last_batch", F.lit(batch)
        )
        table.upsert(
            (
                activity.merge_stored_totals(
                    materialize(totals), table.read(), CUSTOMER_UNIQUE_ID
                )
                if applied_batches
                else totals
            ),
            batch,
        )
    return features.purchase_summary(table.read(), "last_batch")


@job
def customer_wide_update(
    spark: SparkSession, data_dir: str, output_dir: str, batch: int
) -> DataFrame:
    """Merge the orders in ``data_dir`` into the stored customer totals under the given batch number."""
    return merge_purchases(read_sales(spark, data_dir), batch, output_dir)


@job
def csv_to_customer_features(
    spark: SparkSession,
    data_dir: str | None = None,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    paths: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run the pipeline from raw CSV data to the feature table, resuming where an earlier run stopped.

    The input is either the landing table in ``data_dir`` or the per-source files in ``paths``.
    Orders and accounts are deduplicated, keeping the last version received.
    """
    if (data_dir is None) == (paths is None):
        raise ValueError("Give either data_dir or paths")
    output = Output(spark, output_dir)
    raw_output = output.subfolder("raw")
    input_paths = (
        [paths[source] for source in SHOP_TABLES]
        if paths
        else [table_path(data_dir, LANDING_TABLE)]
    )
    runner = StageRunner(
        output, "csv_to_features", input_paths, settings.reference_date
    )

    def ingest_source(source: str) -> None:
        parsed = read_source(spark, source, data_dir, paths)
        if key := _VERSIONED_SOURCES.get(source):
            parsed = parsed._replace(
                rows=transactions.get_latest_records(parsed.rows, key, "record_id")
            )
        write_source(raw_output, source, parsed)

    runner.run("raw", lambda: map_concurrently(spark, ingest_source, SHOP_TABLES))
    shop = read_shop(spark, raw_output.folder)
    line_items = runner.table(
        "line_items",
        lambda: transactions.line_items(shop.items, shop.orders, shop.payments),
    )
    shop = shop._replace(items=line_items)
    runner.table("customer_wide", lambda: features.customer_wide(shop.sales))
    return runner.table(
        FEATURE_TABLE, lambda: features.customer_features(shop, settings.reference_date)
    )
