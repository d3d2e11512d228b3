import re
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage import Settings
from patronage.operators import features, labels, transactions
from patronage.operators.validation import MissingColumnsError
from patronage.plans import features as jobs
from patronage.plans import features_sql, training_data, training_data_sql
from patronage.runtime import materialize
from patronage.shop import SalesTables, ShopTables
from patronage.sources.tables import read_sales, read_shop
from tests import shops
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_query_plan,
    collect_rows,
    run_sql,
)

CUTOFF = date(2018, 2, 28)
QUARTERS = [CUTOFF, date(2018, 5, 31), date(2018, 8, 31)]
EXPECTED_SHUFFLE_KEYS = [
    "customer_id",
    "customer_id",
    "customer_unique_id",
    "order_id",
    "order_id",
]


def get_shuffle_keys(df: DataFrame) -> list[str]:
    """Return the hash partitioning keys of each shuffle in the query plan, sorted."""
    return sorted(
        re.findall(
            r"hashpartitioning\((.+?), \d+\)", re.sub(r"#\d+", "", get_query_plan(df))
        )
    )


def test_customer_features_match_worked_example(spark, worked_dir):
    assert_rows_equal(
        jobs.customer_feature_store(spark, worked_dir),
        [
            ("U1", 4, 2, 198.0, 237, 118.5, 3.5, 1 / 3, 5 / 3, 1 / 3, 3),
            ("U2", 184, 1, 220.0, 0, 0.0, 1.0, 1.0, 10.0, 1.0, 1),
            ("U3", -1, 1, 0.0, 0, 0.0, 2.25, 0.0, 0.0, 0.0, 1),
        ],
    )


def test_label_window_excludes_start_and_includes_end(spark, worked_dir):
    actual_df = training_data.future_spend_labels(
        spark, worked_dir, Settings(reference_date=CUTOFF)
    )
    zero_spend_rows = [
        (customer, 0.0, 0, CUTOFF, 180) for customer in ("U2", "U3", "U4")
    ]
    assert_rows_equal(actual_df, [("U1", 33.0, 1, CUTOFF, 180), *zero_spend_rows])


def test_job_overwrites_previous_output(spark, tiny_dir, worked_dir, tmp_path):
    jobs.line_items_build(spark, tiny_dir, tmp_path)
    jobs.line_items_build(spark, worked_dir, tmp_path)
    output_df = spark.read.parquet(str(tmp_path / "line_items.parquet"))
    assert (output_df.count(), len(output_df.columns)) == (5, 18)


def test_error_lists_all_missing_columns(spark, worked_dir):
    shop = read_shop(spark, worked_dir)
    items = shop.items.drop("price")
    payments = shop.payments.drop("payment_type", "payment_value")
    with pytest.raises(MissingColumnsError) as exc_info:
        transactions.line_items(items, shop.orders, payments)
    assert exc_info.value.missing == {
        "order_items": ["price"],
        "order_payments": ["payment_type", "payment_value"],
    }


def test_missing_freight_column_defaults_to_zero(spark, worked_dir):
    shop = read_shop(spark, worked_dir)
    line_items = transactions.line_items(
        shop.items.drop("freight_value"), shop.orders, shop.payments
    )
    assert_rows_equal(
        line_items.select("gross_item_value"),
        [(100.0,), (50.0,), (30.0,), (200.0,), (40.0,)],
    )


def test_purchase_time_prefers_purchase_ts_and_requires_a_timestamp_column(spark):
    first_ts = shops.parse_utc("2018-01-01")
    second_ts = shops.parse_utc("2018-01-02")
    orders = spark.createDataFrame(
        [(first_ts, second_ts), (None, second_ts)],
        ["purchase_ts", "order_purchase_timestamp"],
    )
    assert_rows_equal(
        transactions.normalize_purchase_time(orders), [(first_ts,), (second_ts,)]
    )
    with pytest.raises(
        MissingColumnsError, match="purchase_ts or order_purchase_timestamp"
    ):
        transactions.normalize_purchase_time(spark.range(1))


def test_numeric_keys_and_decimal_prices_preserve_totals(spark, worked_dir):
    items, orders, customers = read_sales(spark, worked_dir)
    numeric_id = F.substring("order_id", 2, 9).cast("long")
    items = items.withColumns(
        {"order_id": numeric_id, "price": F.col("price").cast("decimal(18,2)")}
    )
    actual_df = features.customer_wide(
        SalesTables(items, orders.withColumn("order_id", numeric_id), customers)
    )
    assert_matches_sql(actual_df, worked_dir, features_sql.CUSTOMER_WIDE)


def test_distinct_payment_type_count_is_exact_at_high_cardinality(spark, tmp_path):
    tables = shops.make_worked_example()
    tables["order_payments"] += [
        (f"o{1 + seq % 3}", seq, f"kind {seq % 100}") for seq in range(9, 259)
    ]
    data_dir = shops.write_shop(tmp_path, tables)
    for job, sql in [
        (jobs.payment_features, features_sql.PAYMENT_FEATURES),
        (jobs.customer_feature_store, features_sql.CUSTOMER_FEATURES),
        (training_data.clv_training_set, training_data_sql.TRAINING_SET),
        (
            training_data.point_in_time_training_set,
            training_data_sql.POINT_IN_TIME_TRAINING_SET,
        ),
    ]:
        assert_matches_sql(job(spark, data_dir), data_dir, sql)


def test_features_are_independent_of_partitioning(spark, scattered, odd_dir):
    repartitioned = ShopTables(
        *(table.repartition(7) for table in read_shop(scattered, odd_dir))
    )
    expected_df = features.customer_features(read_shop(spark, odd_dir), CUTOFF)
    assert set(collect_rows(features.customer_features(repartitioned, CUTOFF))) == set(
        collect_rows(expected_df)
    )


def test_point_in_time_features_ignore_data_after_cutoff(spark, odd_dir):
    shop = read_shop(spark, odd_dir)
    cutoff_ts = shops.parse_utc(str(CUTOFF))
    shop_at_cutoff = shop._replace(
        orders=shop.orders.where(F.col("order_purchase_timestamp") <= cutoff_ts),
        reviews=shop.reviews.where(F.col("review_answer_timestamp") <= cutoff_ts),
    )
    actual_df = training_data.build_point_in_time_dataset(
        shop, [CUTOFF, date(2019, 1, 1)]
    ).where(F.col("ref_date") == CUTOFF)
    assert_rows_equal(
        actual_df,
        collect_rows(
            training_data.build_point_in_time_dataset(shop_at_cutoff, [CUTOFF])
        ),
    )


def test_incremental_merge_with_retries_matches_full_build(spark, odd_dir, tmp_path):
    items, orders, customers = read_sales(spark, odd_dir)
    for batch_id in (2, 0, 2, 1, 0):
        new_orders = orders.where(F.pmod(F.hash("order_id"), 3) == batch_id)
        merged_df = jobs.merge_purchases(
            SalesTables(items, new_orders, customers), batch_id, tmp_path
        )
    assert_matches_sql(
        merged_df.drop("last_batch"), odd_dir, features_sql.CUSTOMER_WIDE
    )


def test_customer_wide_update_merges_new_orders(spark, worked_dir, tmp_path):
    jobs.customer_wide_update(spark, worked_dir, tmp_path / "out", batch=0)
    new_sale = {
        "shop_customers": [("c6", "U2")],
        "shop_orders": [("o6", "c6", "delivered", shops.parse_utc("2018-01-05"))],
        "order_items": [shops.item("o6", 100, 1)],
    }
    merged_df = jobs.customer_wide_update(
        spark, shops.write_shop(tmp_path / "new", new_sale), tmp_path / "out", batch=1
    )
    expected_row = (
        "U2",
        shops.parse_utc("2018-01-05"),
        shops.parse_utc("2018-02-28"),
        2,
        321.0,
        150.0,
        1,
    )
    assert_rows_equal(merged_df.where("last_batch = 1"), [expected_row])
    assert merged_df.count() == 3


def test_customer_wide_shuffles_once_per_table_and_aggregation_level(
    scattered, tiny_dir
):
    plan = get_query_plan(features.customer_wide(read_sales(scattered, tiny_dir)))
    shuffle_keys = re.findall(r"hashpartitioning\((\w+)#\d+, \d+\)", plan)
    assert sorted(shuffle_keys) == [
        "customer_id",
        "customer_id",
        "customer_unique_id",
        "order_id",
        "order_id",
    ]
    assert plan.count("hashpartitioning") == len(shuffle_keys)


def test_features_at_two_cutoffs_shuffle_once_per_aggregation_level(
    scattered, tiny_dir, monkeypatch
):
    monkeypatch.setattr(features, "materialize", lambda df: df)
    actual_df = features.build_point_in_time_features(
        read_shop(scattered, tiny_dir), QUARTERS[1:]
    )
    assert get_shuffle_keys(actual_df) == EXPECTED_SHUFFLE_KEYS


def test_point_in_time_training_set_shuffles_once_per_aggregation_level(
    scattered, odd_dir, monkeypatch
):
    shuffle_keys = []

    def materialize_spy(df):
        shuffle_keys.extend(get_shuffle_keys(df))
        return materialize(df)

    monkeypatch.setattr(features, "materialize", materialize_spy)
    actual_df = training_data.point_in_time_training_set(scattered, odd_dir)
    assert shuffle_keys == EXPECTED_SHUFFLE_KEYS
    assert_matches_sql(actual_df, odd_dir, training_data_sql.POINT_IN_TIME_TRAINING_SET)


def test_wide_and_long_cutoff_layouts_match_with_null_and_duplicate_keys(
    spark, tmp_path, monkeypatch
):
    tables = shops.generate_edge_case_shop(seed=2)
    early_ts = shops.parse_utc("2018-01-01")
    tables["shop_orders"] += [
        *tables["shop_orders"][::7],
        ("o1", "a2", "new", early_ts),
        (None, "busy", "new", early_ts),
    ]
    tables["shop_customers"] += [(None, "p1"), ("a2", "p2"), ("a2", "p3")]
    tables["order_items"].append(shops.item(None, 5, 1))
    tables["order_payments"].append((None, 1, "boleto", 1, 6))
    tables["order_reviews"].append(("r1", None, 1, None, None, None, early_ts))
    shop = read_shop(spark, shops.write_shop(tmp_path, tables))
    wide_result = collect_rows(
        features.build_point_in_time_features(shop, QUARTERS, 180)
    )
    monkeypatch.setattr(features, "MAX_CUTOFFS_IN_COLUMNS", 0)
    assert wide_result and Counter(wide_result) == Counter(
        collect_rows(features.build_point_in_time_features(shop, QUARTERS, 180))
    )


def test_cutoffs_are_deduplicated(spark, worked_dir):
    actual_df = features.build_point_in_time_features(
        read_shop(spark, worked_dir), [CUTOFF, CUTOFF]
    )
    assert_rows_equal(
        actual_df.select("customer_unique_id", "frequency", "monetary"),
        [("U1", 1, 165.0), ("U2", 1, 220.0)],
    )


def test_label_query_uses_predicate_pushdown_and_column_pruning(spark, tiny_dir):
    plan = get_query_plan(
        labels.future_spend(
            read_sales(spark, tiny_dir), [CUTOFF, date(2018, 5, 31)], 180
        )
    )
    assert (
        "GreaterThan(order_purchase_timestamp" in plan
        and "LessThanOrEqual(order_purchase_timestamp" in plan
    )
    assert "seller_id" not in plan and "customer_city" not in plan


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_approx_buyer_count_is_within_tolerance_and_other_counts_are_exact(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    approx = sorted(collect_rows(training_data.approx_rolling_buyers(spark, data_dir)))
    exact = sorted(
        collect_rows(run_sql(data_dir, training_data_sql.EXACT_MONTHLY_BUYERS))
    )
    assert approx == [
        (day, lines, pytest.approx(buyers, rel=0.03), orders)
        for day, lines, buyers, orders in exact
    ]
