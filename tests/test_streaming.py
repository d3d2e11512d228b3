"""Tests that streaming jobs match their batch results despite out-of-order rows, late data and crashes."""

import os
import time
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from patronage import Settings
from patronage.plans import ingest_sql
from patronage.sources.upsert_table import UpsertTable
from patronage.streaming import customers, customers_sql, orders, orders_sql, runner
from patronage.streaming.runner import BatchTable
from tests import shops
from tests.support import Stop, assert_matches_sql, assert_rows_equal, run_sql

ONE_FILE_PER_BATCH = Settings(files_per_batch=1, state_partitions=2)
SECONDS_PER_YEAR = 365 * 86_400


def split_into_files(data_dir: str, table_name: str, output_dir: Path) -> Path:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    (output_dir / table_name).mkdir()
    for i, row_indices in enumerate(
        np.array_split(np.random.default_rng(0).permutation(len(table)), 3)
    ):
        pq.write_table(
            table.take(row_indices), output_dir / table_name / f"{i}.parquet"
        )
    return output_dir / table_name


def write_source_file(source_dir: Path, table_name: str, *rows: tuple) -> str:
    source_dir.mkdir(exist_ok=True)
    pq.write_table(
        shops.make_arrow_table(table_name, rows),
        source_dir / f"{len(os.listdir(source_dir))}.parquet",
    )
    return str(source_dir)


@pytest.fixture
def run_with_a_crash(spark, tmp_path, monkeypatch):
    """Return a runner that crashes a stream after its second batch is written but not committed, then restarts it.

    One file per source arrives between the crash and the restart, with its modification time backdated by a year.
    """

    def inject_failure_after(write):
        def write_then_fail(table, batch_df, batch_id):
            write(table, batch_df, batch_id)
            if batch_id == 1 and "_state/" not in table.path:
                raise Stop

        return write_then_fail

    def run(job, *input_dirs):
        late_files = [
            max(input_dir.iterdir())
            for input_dir in input_dirs
            if isinstance(input_dir, Path)
        ]
        hidden_paths = {
            file: file.rename(file.with_name(f".{file.name}")) for file in late_files
        }
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="Stop"
        ):
            patch.setattr(
                UpsertTable, "upsert", inject_failure_after(UpsertTable.upsert)
            )
            patch.setattr(BatchTable, "write", inject_failure_after(BatchTable.write))
            job(spark, *map(str, input_dirs), tmp_path / "out", ONE_FILE_PER_BATCH)
        for file, hidden_path in hidden_paths.items():
            os.utime(hidden_path.rename(file), (time.time() - SECONDS_PER_YEAR,) * 2)
        return job(spark, *map(str, input_dirs), tmp_path / "out", ONE_FILE_PER_BATCH)

    return run


@pytest.mark.parametrize(
    ("job", "source", "sql"),
    [
        (customers.keep_customer_rfm, "order_items", customers_sql.CURRENT_RFM),
        (
            customers.keep_review_features,
            "order_reviews",
            customers_sql.CURRENT_SATISFACTION,
        ),
        (customers.monitor_campaign, "order_items", customers_sql.CAMPAIGN_WEEKS),
    ],
    ids=["rfm", "reviews", "campaign"],
)
def test_streaming_aggregates_match_batch_results(
    odd_dir, tmp_path, run_with_a_crash, job, source, sql
):
    assert_matches_sql(
        run_with_a_crash(job, split_into_files(odd_dir, source, tmp_path), odd_dir),
        odd_dir,
        sql,
    )


@pytest.mark.parametrize(
    "max_change_sets", [0, 16], ids=["always compacting", "never compacting"]
)
def test_keeps_latest_score_per_customer(
    spark, odd_dir, tmp_path, run_with_a_crash, monkeypatch, max_change_sets
):
    monkeypatch.setattr(
        runner, "UpsertTable", partial(UpsertTable, max_change_sets=max_change_sets)
    )
    original_conf = spark.conf.getAll
    scores_df = run_with_a_crash(
        customers.keep_latest_scores,
        split_into_files(odd_dir, "score_snapshots", tmp_path),
    )
    assert_matches_sql(scores_df, odd_dir, customers_sql.LATEST_SCORES)
    assert spark.conf.getAll == original_conf


def test_line_item_join_is_independent_of_arrival_order(
    odd_dir, tmp_path, run_with_a_crash
):
    source_dirs = [
        split_into_files(odd_dir, name, tmp_path)
        for name in ("order_items", "shop_orders")
    ]
    assert_matches_sql(
        run_with_a_crash(orders.join_line_items, *source_dirs),
        odd_dir,
        orders_sql.JOINED_LINES,
    )


def test_line_item_join_reads_input_once_and_leaves_nothing_cached(
    spark, odd_dir, tmp_path, monkeypatch
):
    progress, original_stop = [], StreamingQuery.stop

    def record_progress_and_stop(query):
        progress.extend(query.recentProgress)
        original_stop(query)

    monkeypatch.setattr(StreamingQuery, "stop", record_progress_and_stop)
    source_dirs = [
        split_into_files(odd_dir, name, tmp_path)
        for name in ("order_items", "shop_orders")
    ]
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    orders.join_line_items(
        spark, *map(str, source_dirs), tmp_path / "out", ONE_FILE_PER_BATCH
    )
    assert sum(batch.numInputRows for batch in progress) == sum(
        len(pq.read_table(path)) for path in source_dirs
    )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


def test_line_item_join_handles_null_keys_duplicates_and_empty_files(spark, tmp_path):
    noon = shops.parse_utc("2018-01-01 12:00")
    batches = [
        (
            ["early", "early", "again", "ownerless", "never", None],
            [("late", "c1"), (None, "c2")],
        ),
        ([], []),
        ([], [("unsold", "c3")]),
        (
            ["twice", "early"],
            [
                ("early", "c4"),
                ("again", "c5"),
                ("twice", "c6"),
                ("twice", "c6"),
                ("ownerless", None),
            ],
        ),
        (["late", None], []),
        ([], [("again", "c7"), (None, "c8")]),
    ]
    for item_keys, order_headers in batches:
        items_dir = write_source_file(
            tmp_path / "items",
            "order_items",
            *[shops.item(key, 5, 1) for key in item_keys],
        )
        orders_dir = write_source_file(
            tmp_path / "orders",
            "shop_orders",
            *[(*header, "new", noon) for header in order_headers],
        )
        line_items_df = orders.join_line_items(
            spark, items_dir, orders_dir, tmp_path / "out", ONE_FILE_PER_BATCH
        )
    # A redelivered order ID re-emits the items that were buffered for it, joined to every version of the order.
    redelivered = [("again", "c5"), ("again", "c5"), ("again", "c7")]
    expected_keys = [
        ("late", "c1"),
        *[("early", "c4")] * 3,
        *[("twice", "c6")] * 2,
        *redelivered,
    ]
    assert_rows_equal(
        line_items_df,
        [
            (order_id, 1, customer_id, noon, 6.0)
            for order_id, customer_id in expected_keys
        ],
    )


def test_order_files_are_ingested_exactly_once(
    spark, small_dir, tmp_path, run_with_a_crash
):
    loaded_df = run_with_a_crash(
        orders.ingest_order_files,
        Path(shops.write_landing_csv_files(small_dir, tmp_path)["shop_orders"]),
    )
    assert_matches_sql(loaded_df, small_dir, ingest_sql.LOADED_ORDERS)
    source_records = run_sql(
        small_dir,
        "FROM csv_records WHERE source_name = 'shop_orders' AND record_no > 0",
    )
    quarantined_df = spark.read.parquet(
        f"{tmp_path}/out/quarantine/shop_orders.parquet"
    )
    assert loaded_df.count() + quarantined_df.count() == len(source_records)


def test_rfm_includes_pending_items_once_order_and_customer_arrive(spark, tmp_path):
    def run_rfm(**tables):
        data_dir = shops.write_shop(tmp_path / "shop", tables)
        return customers.keep_customer_rfm(
            spark, f"{tmp_path}/in", data_dir, tmp_path / "out"
        ).drop("last_purchase")

    order_rows = [
        (order_id, customer_id, "delivered", shops.parse_utc("2018-08-30"))
        for order_id, customer_id in (("o1", "c1"), ("o2", "c2"))
    ]
    write_source_file(
        tmp_path / "in", "order_items", shops.item("o1", 100, 0), shops.item("o2", 7, 0)
    )
    assert run_rfm(shop_customers=[("c1", "U1")]).isEmpty()
    write_source_file(tmp_path / "in", "order_items", shops.item("o1", 5, 0))
    assert_rows_equal(
        run_rfm(shop_orders=order_rows, shop_customers=[("c1", "U1")]),
        [("U1", 1, 1, 105.0)],
    )
    assert_rows_equal(
        run_rfm(shop_orders=order_rows, shop_customers=[("c1", "U1"), ("c2", "U1")]),
        [("U1", 1, 2, 112.0)],
    )


def test_small_batch_does_not_shuffle_order_history(scattered, large_dir, tmp_path):
    def list_shuffle_files():
        local_dirs = (
            scattered._jvm.org.apache.spark.SparkEnv.get()
            .blockManager()
            .diskBlockManager()
            .localDirsString()
        )
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    order_history = pq.read_table(f"{large_dir}/shop_orders.parquet")
    orders_dir = write_source_file(tmp_path / "orders", "shop_orders")
    items_dir = write_source_file(tmp_path / "items", "order_items")
    pq.write_table(order_history, f"{orders_dir}/history.parquet")
    orders.join_line_items(scattered, items_dir, orders_dir, tmp_path / "out")
    customer_orders = run_sql(
        large_dir,
        "FROM shop_orders JOIN shop_customers USING (customer_id) ORDER BY customer_unique_id",
    )
    write_source_file(
        tmp_path / "items",
        "order_items",
        shops.item(customer_orders["order_id"][0].as_py(), 5, 0),
    )

    files_before = list_shuffle_files()
    line_items_df = orders.join_line_items(
        scattered, items_dir, orders_dir, tmp_path / "out"
    )
    rfm_df = customers.keep_customer_rfm(
        scattered, items_dir, large_dir, tmp_path / "out"
    )
    shuffle_bytes = sum(
        os.path.getsize(file)
        for file in list_shuffle_files() - files_before
        if file.exists()
    )
    assert line_items_df.count() == rfm_df.count() == 1
    assert shuffle_bytes < order_history["order_id"].nbytes / 100


def test_stream_without_input_files_returns_empty_table(spark, tmp_path):
    (tmp_path / "in").mkdir()
    assert customers.keep_latest_scores(
        spark, f"{tmp_path}/in", tmp_path / "out"
    ).isEmpty()
    assert orders.ingest_order_files(
        spark, f"{tmp_path}/in", tmp_path / "out"
    ).isEmpty()
