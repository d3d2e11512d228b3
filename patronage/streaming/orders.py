"""Streaming ingestion of orders and their line items."""

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from patronage.columns import ACCOUNT_ID, ORDER
from patronage.jobs import job
from patronage.operators.joins import BatchJoins, union_by_name
from patronage.operators.transactions import gross_item_value, select_order_headers
from patronage.runtime import materialize, run_concurrently
from patronage.settings import DEFAULTS, Settings
from patronage.sources import csv_files
from patronage.sources.schemas import SOURCE_COLUMNS, to_ddl
from patronage.sources.tables import table_path
from patronage.streaming.runner import (
    BatchTable,
    file_reader,
    parquet_stream,
    run_batches,
)

_QUARANTINE_SCHEMA = (
    "file_name string, record_no bigint, reason string, record_text string"
)
_ORDER_HEADER_SCHEMA = "order_id string, customer_id string, purchase_ts timestamp"
_ITEM_SCHEMA = "order_id string, order_item_id bigint, gross_item_value double"
_ORDER_LINE_SCHEMA = "order_id string, order_item_id bigint, customer_id string, purchase_ts timestamp, gross_item_value double"


@job
def ingest_order_files(
    spark: SparkSession, source_dir: str, output_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Ingest order CSV files from a landing directory into a typed table, exactly once.

    Files must be written atomically. Rejected files and malformed records go to a quarantine table.
    """
    source = "shop_orders"
    orders_table = BatchTable(
        spark, table_path(output_dir, source), to_ddl(SOURCE_COLUMNS[source])
    )
    quarantine_table = BatchTable(
        spark, table_path(f"{output_dir}/quarantine", source), _QUARANTINE_SCHEMA
    )

    def process_batch(lines_df: DataFrame, batch_id: int) -> None:
        with csv_files.parse_files(lines_df, source).parsed_once() as parsed:
            orders_table.write(parsed.rows, batch_id)
            quarantine_table.write(parsed.quarantine, batch_id)

    run_batches(
        csv_files.read_lines(file_reader(spark, settings), source_dir),
        process_batch,
        output_dir,
        source,
        settings,
    )
    return orders_table.read()


@job
def join_line_items(
    spark: SparkSession,
    items_dir: str,
    orders_dir: str,
    output_dir: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Join each item to its order and append it to the line-item table once both have arrived.

    Either side may arrive arbitrarily late, so a stream-stream join would keep every item in state
    indefinitely. This job stores only order headers and items that arrived before their order, in
    append-only tables. Each micro-batch looks up its own join keys in them and shuffles no other rows.
    """
    items_df = parquet_stream(spark, items_dir, SOURCE_COLUMNS["order_items"], settings)
    items_df = items_df.select(
        ORDER, "order_item_id", gross_item_value(items_df).alias("gross_item_value")
    )
    orders_df = select_order_headers(
        parquet_stream(spark, orders_dir, SOURCE_COLUMNS["shop_orders"], settings)
    )
    line_items_table = BatchTable(
        spark, table_path(output_dir, "line_items"), _ORDER_LINE_SCHEMA
    )
    headers_table = BatchTable(
        spark, f"{output_dir}/line_items_state/orders", _ORDER_HEADER_SCHEMA
    )
    pending_table = BatchTable(
        spark, f"{output_dir}/line_items_state/waiting", _ITEM_SCHEMA
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Filters are not pushed down to a micro-batch's scans, so without caching each use would re-read both streams' files.
        batch_df.persist(StorageLevel.DISK_ONLY)
        try:
            append_line_items(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    def append_line_items(batch_df: DataFrame, batch_id: int) -> None:
        is_item = F.col("is_order").isNull()
        new_items_df = batch_df.where(is_item).select(*items_df.columns)
        new_orders_df = batch_df.where("is_order").select(*orders_df.columns)
        # Collect row counts during the writes. They are used only to choose the join strategy.
        batch_metrics = Observation()
        pending_metrics = Observation()
        count_exprs = F.count_if(is_item).alias("items"), F.count("is_order").alias(
            "orders"
        )
        headers_table.write(
            batch_df.observe(batch_metrics, *count_exprs).where("is_order"), batch_id
        )

        candidates_df = new_items_df
        candidate_count = batch_metrics.get["items"]
        if batch_id > 0 and batch_metrics.get["orders"]:
            pending_df = BatchJoins(batch_metrics.get["orders"]).narrow(
                pending_table.read_before(batch_id), new_orders_df, [ORDER]
            )
            pending_df = pending_df.join(new_orders_df, ORDER, "left_semi").observe(
                pending_metrics, F.count("*").alias("items")
            )
            candidates_df = union_by_name(materialize(pending_df), new_items_df)
            candidate_count += pending_metrics.get["items"]

        joins = BatchJoins(candidate_count)
        headers_df = joins.narrow(
            headers_table.read(), candidates_df, [ORDER]
        ).withColumn("found", F.lit(True))
        joined_df = materialize(joins.attach(candidates_df, headers_df, [ORDER]))
        matched_df = joined_df.dropna(subset=ACCOUNT_ID)
        unmatched_df = joined_df.where("found IS NULL")
        run_concurrently(
            spark,
            lambda: line_items_table.write(matched_df, batch_id),
            lambda: pending_table.write(unmatched_df, batch_id),
        )

    run_batches(
        union_by_name(items_df, orders_df.withColumn("is_order", F.lit(True))),
        process_batch,
        output_dir,
        "line_items",
        settings,
    )
    return line_items_table.read()
