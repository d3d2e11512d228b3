"""Tests for monitoring and experiment reports against hand-computed results on a small shop dataset."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from patronage import Offer, Selection, Settings
from patronage.plans import (
    crm,
    dashboard,
    experiments,
    features,
    ingest,
    report,
    scores,
    segments,
    tiers,
    training_data,
)
from patronage.sources import files
from tests import shops
from tests.support import Stop, assert_rows_equal, list_files_with_mtime, collect_rows

FEBRUARY = date(2018, 2, 28)
MAY = date(2018, 5, 31)
FIRST = date(2018, 8, 24)
NEWEST = date(2018, 8, 31)
TOP = "Top 5%"
MIDDLE = "Mid 50%"
BOTTOM = "Bottom 50%"


def make_marketing_example():
    tables = shops.make_worked_example()
    extra_orders = [
        ("o6", "c3", "2018-11-12", 100),
        ("o7", "c5", "2018-06-01", 50),
        ("o8", "c4", "2018-06-01", 10),
    ]
    tables["shop_orders"] += [
        ("o0",),
        *[
            (order_id, customer_id, "delivered", shops.parse_utc(day))
            for order_id, customer_id, day, _ in extra_orders
        ],
    ]
    tables["order_items"] += [
        shops.item("o9", 10, 1),
        *[shops.item(order_id, price, 0) for order_id, _, _, price in extra_orders],
    ]
    tables["order_payments"] += [("o9", 1, "boleto", 1, 5)] * 2
    tables["order_reviews"] += [("r9", "o9", 3)] * 2
    tables["shop_customers"] += [("c1", "U1")]
    customers = ("U1", "U2", "U3", "U4")
    scores_by_date = {FIRST: (4, 3, 2, None), NEWEST: (10, 40, None, 20)}
    outcomes = zip(customers, "TTCC", (30, 10, None, 8), strict=True)
    return tables | {
        "score_snapshots": [
            (customer, day, scores_by_date[day][i])
            for day in scores_by_date
            for i, customer in enumerate(customers)
        ],
        "crm_segments": [("U1", 0), ("U2", 2), ("U3", 0), ("U4", None), ("U5", -1)],
        "campaign_members": [
            (customer, 0, TOP, arm, "VIP", 5, revenue)
            for customer, arm, revenue in outcomes
        ],
    }


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return shops.write_shop(
        tmp_path_factory.mktemp("marketing"), make_marketing_example()
    )


def psi(*shares):
    return sum(
        (current - baseline) * math.log(current / baseline)
        for baseline, current in shares
    )


# Maps each job to a filter condition on its output and the expected rows.
CASES = {
    ingest.source_quality_audit: (
        "true",
        [
            *[
                (f"order_without_{missing}", 9, n)
                for missing, n in dict(person=1, time=1, items=2, payment=6).items()
            ],
            *[
                (f"item_{check}", 10, n)
                for check, n in dict(
                    without_order=2, without_gross=1, repeated=1
                ).items()
            ],
            *[
                (f"payment_{check}", 6, n)
                for check, n in dict(without_order=2, repeated=1).items()
            ],
            *[
                (f"review_{check}", 7, n)
                for check, n in dict(
                    without_order=2, without_score=1, repeated=1
                ).items()
            ],
            ("customer_repeated", 6, 1),
        ],
    ),
    training_data.feature_drift_psi: (
        "feature IN ('frequency', 'avg_review_score')",
        [
            ("frequency", 2, 4, psi((1, 0.75), (0.0001, 0.25))),
            ("avg_review_score", 0, 0, None),
        ],
    ),
    training_data.discounted_future_margin: (
        "true",
        [
            ("U1", 0.0, 0.0),
            ("U2", 35.0, 35 / 1.1 ** (73 / 365)),
            ("U3", 0.0, 0.0),
            ("U4", 0.0, 0.0),
        ],
    ),
    training_data.observation_window_rfm: (
        "true",
        [
            *[(FEBRUARY, "U1", 57, 1, 165.0), (FEBRUARY, "U2", 0, 1, 220.0)],
            *[(MAY, "U1", 149, 1, 165.0), (MAY, "U2", 92, 1, 220.0)],
            *[
                (NEWEST, "U1", 4, 1, 33.0),
                (NEWEST, "U3", 91, 1, 10.0),
                (NEWEST, "U4", 91, 1, 50.0),
            ],
        ],
    ),
    scores.score_drift_psi: (
        "true",
        [(NEWEST, 3, 3, psi(*[(1 / 3, 0.0001)] * 3, (0.0001, 1)))],
    ),
    scores.score_decile_lift: (
        "true",
        [(1, 1, 40.0, 35.0, 3.0), (4, 1, 20.0, 0.0, 0.0), (7, 1, 10.0, 0.0, 0.0)],
    ),
    tiers.tier_migration: (
        "true",
        [
            *[(NEWEST, TOP, BOTTOM, 1, 6.0), (NEWEST, MIDDLE, TOP, 1, 37.0)],
            *[
                (NEWEST, BOTTOM, "Unscored", 1, None),
                (NEWEST, "Unscored", MIDDLE, 1, None),
            ],
            (NEWEST, "Unscored", "Unscored", 1, None),
        ],
    ),
    experiments.stratum_uplift: (
        "true",
        [(0, TOP, 2, 2, 20.0, 4.0, 16.0, math.sqrt(200 / 2 + 32 / 2), 11.0)],
    ),
    experiments.experiment_feature_balance: (
        "feature IN ('frequency', 'monetary')",
        [
            ("frequency", 2, 2, 1.5, 1.0, 1.0),
            ("monetary", 2, 2, 209.0, 30.0, 179 / math.sqrt((242 + 800) / 2)),
        ],
    ),
    segments.segment_profiles: (
        "true",
        [
            (0, 1.5, 2.0, 104.0, 3.33, 0.17, 0.17, 2, 0.5),
            (2, -73.0, 2.0, 320.0, 1.0, 1.0, 1.0, 1, 0.25),
        ],
    ),
}


@pytest.mark.parametrize("job", CASES, ids=lambda job: job.__name__)
def test_job_output_matches_hand_computed_rows(spark, shop, job):
    condition, expected = CASES[job]
    assert_rows_equal(job(spark, shop).where(condition), expected)


def test_profit_curve_when_targeting_one_two_or_three_scored_members(spark, shop):
    curve = {
        row[0]: row[1:]
        for row in collect_rows(experiments.targeting_profit_curve(spark, shop))
    }
    assert curve[5] == curve[45] == pytest.approx((40, 1, 10, 5, 5, 1))
    assert curve[50] == curve[95] == pytest.approx((20, 2, 2, -8, -3, -0.6))
    assert curve[100] == pytest.approx((10, 3, 24, 9, 14, 1.4))


def test_report_writes_all_sections(spark, shop, tmp_path):
    report_df = report.report_deck_tables(spark, shop, tmp_path)
    sections = ("segments", "accuracy", "distribution", "matrix", "allocation")
    written = {
        name: sorted(
            collect_rows(spark.read.parquet(f"{tmp_path}/report/{name}.parquet"))
        )
        for name in sections
    }
    assert_rows_equal(
        report_df, [(name, *row) for name in sections for row in written[name]]
    )
    assert written["segments"] == [
        ("-1", "customers", 1),
        ("0", "customers", 2),
        ("2", "customers", 1),
    ]
    assert written["accuracy"][-1] == (
        str(NEWEST),
        "spearman",
        pytest.approx(math.sqrt(3) / 2),
    )
    assert [
        bin_number for bin_number, _, count in written["distribution"] if count
    ] == ["1", "100", "34"]
    assert written["matrix"] == [("0", BOTTOM, 10), ("2", TOP, 40)]
    assert written["allocation"] == [(TOP, "C", 2), (TOP, "T", 2)]


def test_writes_tier_shares_and_previews(spark, shop, tmp_path):
    labeled_df = tiers.customer_tier_labeling(
        spark, shop, tmp_path, settings=Settings(strategies={-1: "phone_call"})
    )
    assert_rows_equal(
        labeled_df.dropna(subset="segment_strategy").select("customer_unique_id"),
        [("U5",)],
    )
    shares_df = spark.read.json(f"{tmp_path}/tier_shares.json").select(
        "clv_tier", "cutoff", "customers", "share"
    )
    assert_rows_equal(
        shares_df, [(TOP, 38.0, 1, 0.2), (MIDDLE, 20.0, 1, 0.2), (BOTTOM, None, 1, 0.2)]
    )

    features.stage_table_shapes(spark, shop, tmp_path)
    line_items_df = spark.read.parquet(
        f"{tmp_path}/previews/line_items.parquet"
    ).select("order_id", "gross_item_value")
    assert_rows_equal(
        line_items_df,
        [("o1", 110.0), ("o1", 55.0), ("o2", 33.0), ("o3", 220.0), ("o4", None)],
    )


def test_dashboard_page_is_unfiltered_by_default_and_samples_each_selection(
    spark, shop, tmp_path
):
    features.customer_feature_store(spark, shop, tmp_path)
    selections = {
        "loyal": Selection(segments=(2, 7)),
        "nobody": Selection(scores=(0, 1)),
    }
    settings = Settings(
        features_path=f"{tmp_path}/customer_features.parquet",
        saved_selections=selections,
        sample_size=1,
    )
    page_df = dashboard.dashboard_page_build(spark, shop, tmp_path, settings)
    assert_rows_equal(
        page_df.drop("sampled"),
        [
            ("default", "U1", 0, 2, 198.0, 10.0, 10.0, 2, 25.0, 0.8),
            ("default", "U2", 2, 2, 320.0, 40.0, 40.0, 2, 25.0, 0.8),
            ("loyal", "U2", 2, 2, 320.0, 40.0, 40.0, 1, 40.0, 1.0),
        ],
    )
    sampled_rows = sorted(
        collect_rows(page_df.where("sampled").select("selection", "customer_unique_id"))
    )
    sample, metrics, bins = (
        collect_rows(spark.read.parquet(f"{tmp_path}/dashboard/default/{name}.parquet"))
        for name in ("sample", "figures", "histogram")
    )
    assert sampled_rows == [("default", sample[0][0]), ("loyal", "U2")]
    assert metrics == [(2, 25.0, 0.8, 3)] and len(bins) == 50


def test_crm_change_feed_is_idempotent_and_resumes_with_only_latest_snapshot(
    spark, shop, tmp_path, monkeypatch
):
    settings = Settings(offers={TOP: Offer("GIFT", 9)}, strategies={2: "club"})
    original_write_json = files.write_json

    def fail_after_first_date(spark, path, content):
        if len(content["dates"]) > 1:
            raise Stop
        original_write_json(spark, path, content)

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(files, "write_json", fail_after_first_date)
        crm.crm_change_feed(spark, shop, tmp_path / "out", settings)
    tables = make_marketing_example()
    tables["score_snapshots"] = [
        row for row in tables["score_snapshots"] if row[1] == NEWEST
    ]
    crm.crm_change_feed(
        spark, shops.write_shop(tmp_path / "later", tables), tmp_path / "out", settings
    )
    files_before_rerun = list_files_with_mtime(tmp_path / "out")
    feed_df = crm.crm_change_feed(spark, shop, tmp_path / "out", settings)

    assert list_files_with_mtime(tmp_path / "out") == files_before_rerun
    assert_rows_equal(
        feed_df.where(F.col("score_date") == FIRST).groupBy("change_type").count(),
        [("insert", 3)],
    )
    assert_rows_equal(
        feed_df.where(F.col("score_date") == NEWEST).drop("score_date"),
        [
            ("U1", "update", TOP, BOTTOM, "LIGHT_EDM", None),
            ("U2", "update", MIDDLE, TOP, "GIFT", "club"),
            ("U3", "delete", BOTTOM, None, None, None),
            ("U4", "insert", None, MIDDLE, "LIGHT_EDM", None),
        ],
    )
