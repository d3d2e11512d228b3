"""Per-customer and per-campaign tables updated from streams of order items, reviews and scores.

Orders, accounts and campaign members are static tables in ``data_dir``, reloaded for every micro-batch.
Rows with no matching order or account are buffered, then counted in full once a match exists.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.columns import (
    ACCOUNT_ID,
    EXPERIMENT_ARM,
    ORDER,
    CUSTOMER_UNIQUE_ID,
    PURCHASE_TIME,
    SCORE,
    SCORE_DATE,
)
from patronage.functions.dates import elapsed_days, in_window, utc_midnight
from patronage.functions.money import from_cents
from patronage.jobs import job
from patronage.operators import activity
from patronage.operators.features import review_columns, rfm_columns
from patronage.operators.joins import BatchJoins, union_by_name
from patronage.operators.transactions import get_linked_accounts, select_order_headers
from patronage.runtime import materialize, run_concurrently
from patronage.settings import DEFAULTS, Settings
from patronage.sources.schemas import SNAPSHOT_COLUMNS, SOURCE_COLUMNS
from patronage.sources.tables import read_campaign, read_tables
from patronage.sources.upsert_table import UpsertTable
from patronage.streaming.runner import (
    BatchTable,
    upsert_stream,
    parquet_stream,
    run_batches,
    with_startup_sentinel,
)

DAYS_PER_WEEK = 7


@dataclass(frozen=True)
class _AggregateTable:
    """A persisted table of measures aggregated by key, plus columns derived from them.

    ``prepare`` receives measures enriched with the order's customer and purchase time. ``distinct`` is an optional
    ``(measure, column)`` pair that adds a measure counting the column's distinct values per key across all batches.
    """

    name: str
    keys: Sequence[str]
    derived: Sequence[Column]
    prepare: Callable[[DataFrame, BatchJoins], DataFrame] = lambda rows, _: rows
    distinct: tuple[str, str] | None = None

    def follow(
        self, measures: DataFrame, data_dir: str, output_dir: str, settings: Settings
    ) -> DataFrame:
        """Merge a stream of per-order measures into the table and return the updated table."""
        spark = measures.sparkSession
        state_dir = f"{output_dir}/{self.name}_state"
        table = UpsertTable(spark, f"{output_dir}/{self.name}", self.keys)
        pending_table = BatchTable(
            spark, f"{state_dir}/waiting", activity.merge(measures, ORDER).schema
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The final upsert commits the batch; the preceding steps are simply rerun after an interruption.
            if batch_id in table.batches():
                return
            order_measures = materialize(
                activity.merge(
                    union_by_name(
                        pending_table.read(batch_id - 1), batch_df.dropna(subset=ORDER)
                    ),
                    ORDER,
                )
            )
            joins = BatchJoins(order_measures.count())
            enriched = _enrich_with_customers(order_measures, joins, data_dir)
            _, totals = run_concurrently(
                spark,
                lambda: pending_table.write(
                    enriched.where(F.col(CUSTOMER_UNIQUE_ID).isNull()), batch_id
                ),
                lambda: self._merge(
                    self.prepare(enriched.dropna(subset=CUSTOMER_UNIQUE_ID), joins),
                    joins,
                    state_dir,
                    batch_id,
                ),
            )
            if table.batches():
                stored_totals = table.read_where(
                    lambda rows: joins.narrow(rows, totals, self.keys)
                )
                totals = activity.merge_stored_totals(totals, stored_totals, *self.keys)
            table.upsert(totals.select("*", *self.derived), batch_id)

        run_batches(
            with_startup_sentinel(measures, f"{state_dir}/starts", settings),
            process_batch,
            output_dir,
            self.name,
            settings,
        )
        return table.read()

    def _merge(
        self, rows: DataFrame, joins: BatchJoins, state_dir: str, batch_id: int
    ) -> DataFrame:
        if self.distinct:
            measure, distinct_column = self.distinct
            batch_values = rows.select(*self.keys, distinct_column)
            seen_table = BatchTable(
                rows.sparkSession, f"{state_dir}/seen", batch_values.schema
            )
            seen_values = joins.narrow(
                seen_table.read_before(batch_id), batch_values, batch_values.columns
            )
            seen_table.write(
                batch_values.distinct().join(
                    seen_values, batch_values.columns, "left_anti"
                ),
                batch_id,
            )
            rows = union_by_name(
                rows, seen_table.read(batch_id).withColumn(measure, F.lit(1))
            )
        return materialize(activity.merge(rows, *self.keys))


def _enrich_with_customers(
    order_measures: DataFrame, joins: BatchJoins, data_dir: str
) -> DataFrame:
    """Add each order's purchase time and unique customer ID, which is null if the lookup tables have no match yet."""
    orders, customers = read_tables(
        order_measures.sparkSession, data_dir, "shop_orders", "shop_customers"
    )
    with_orders = materialize(
        order_measures.join(
            joins.narrow(select_order_headers(orders), order_measures, [ORDER]),
            ORDER,
            "left",
        )
    )
    return materialize(
        joins.attach(
            with_orders,
            get_linked_accounts(joins.narrow(customers, with_orders, [ACCOUNT_ID])),
            [ACCOUNT_ID],
        )
    )


def _item_stream(spark: SparkSession, source_dir: str, settings: Settings) -> DataFrame:
    items = parquet_stream(spark, source_dir, SOURCE_COLUMNS["order_items"], settings)
    return activity.item_measures(items).select(ORDER, "lines", "gross_cents")


@job
def keep_customer_rfm(
    spark: SparkSession,
    source_dir: str,
    data_dir: str,
    output_dir: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Update each customer's recency, frequency and monetary value (RFM) as order items arrive."""

    def rename_purchase_time(sales: DataFrame, _: BatchJoins) -> DataFrame:
        return sales.withColumnRenamed(PURCHASE_TIME, "last_purchase")

    aggregate_table = _AggregateTable(
        "customer_rfm",
        [CUSTOMER_UNIQUE_ID],
        rfm_columns(settings.reference_date),
        rename_purchase_time,
        ("orders", ORDER),
    )
    result = aggregate_table.follow(
        _item_stream(spark, source_dir, settings), data_dir, output_dir, settings
    )
    return result.select(
        CUSTOMER_UNIQUE_ID, "last_purchase", "recency", "frequency", "monetary"
    )


@job
def keep_review_features(
    spark: SparkSession,
    source_dir: str,
    data_dir: str,
    output_dir: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Update each customer's review features as reviews arrive, so that service recovery can start early."""
    reviews = parquet_stream(
        spark, source_dir, SOURCE_COLUMNS["order_reviews"], settings
    )
    bad_review_time = F.when(
        activity.is_bad_review(), F.col("review_answer_timestamp")
    ).alias("last_bad_review")
    aggregate_table = _AggregateTable(
        "review_features", [CUSTOMER_UNIQUE_ID], review_columns()
    )
    result = aggregate_table.follow(
        activity.review_measures(reviews, bad_review_time),
        data_dir,
        output_dir,
        settings,
    )
    return result.select(
        CUSTOMER_UNIQUE_ID,
        "reviews",
        "avg_review_score",
        "bad_review_rate",
        "last_bad_review",
    )


@job
def keep_latest_scores(
    spark: SparkSession, source_dir: str, output_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert each customer's latest non-null score into a serving table, even if scoring runs arrive out of order."""
    scores = parquet_stream(spark, source_dir, SNAPSHOT_COLUMNS, settings).dropna(
        subset=SCORE
    )
    latest_scores = scores.groupBy(CUSTOMER_UNIQUE_ID).agg(
        F.max(SCORE_DATE).alias(SCORE_DATE), F.max_by(SCORE, SCORE_DATE).alias(SCORE)
    )
    return upsert_stream(
        latest_scores, [CUSTOMER_UNIQUE_ID], output_dir, "latest_scores", settings
    )


@job
def monitor_campaign(
    spark: SparkSession,
    source_dir: str,
    data_dir: str,
    output_dir: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Update weekly order lines, buyers and spend per experiment arm for a campaign starting on the reference date."""
    start_date = settings.reference_date
    day_offset = elapsed_days(utc_midnight(start_date), PURCHASE_TIME).cast("int")

    def prepare_campaign_sales(sales: DataFrame, joins: BatchJoins) -> DataFrame:
        sales = sales.where(
            in_window(PURCHASE_TIME, start_date, 0, settings.horizon_days)
        )
        members = joins.narrow(
            read_campaign(spark, data_dir).select(CUSTOMER_UNIQUE_ID, EXPERIMENT_ARM),
            sales,
            [CUSTOMER_UNIQUE_ID],
        )
        member_sales = joins.attach(sales, members, [CUSTOMER_UNIQUE_ID]).dropna(
            subset=EXPERIMENT_ARM
        )
        return materialize(
            member_sales.withColumn(
                "week_start",
                F.date_add(F.lit(start_date), day_offset - day_offset % DAYS_PER_WEEK),
            )
        )

    keys = ["week_start", EXPERIMENT_ARM]
    metrics = [
        F.col("lines").alias("line_count"),
        from_cents("gross_cents").alias("gross"),
    ]
    aggregate_table = _AggregateTable(
        "campaign_weeks",
        keys,
        metrics,
        prepare_campaign_sales,
        ("buyers", CUSTOMER_UNIQUE_ID),
    )
    result = aggregate_table.follow(
        _item_stream(spark, source_dir, settings), data_dir, output_dir, settings
    )
    return result.select(*keys, "line_count", "buyers", "gross")
