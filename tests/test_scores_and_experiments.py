"""Hand-computed examples and invariant tests for tiers, score reports, experiments and the dashboard."""

import math
from datetime import date

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from patronage import Selection, Settings
from patronage.columns import FEATURES
from patronage.models.treatment_effect import predict_uplift
from patronage.operators import accuracy, dashboard, experiments, scores, tiers, uplift
from patronage.plans import dashboard as dashboard_jobs
from patronage.plans import dashboard_sql, tiers_sql, training_data_sql
from patronage.plans import experiments as experiment_jobs
from patronage.plans import tiers as tier_jobs
from patronage.runtime import create_local_dataframe
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    to_pandas_by_customer,
    collect_rows,
    run_sql,
)


def scored(spark, values):
    rows = [(f"p{index:02}", value) for index, value in enumerate(values)]
    return create_local_dataframe(
        spark, rows, "customer_unique_id string, clv_ml_pred double"
    )


def create_population_df(spark, size):
    return spark.range(size).selectExpr(
        "string(id) AS customer_unique_id",
        "int(id % 7 % 3) AS segment",
        "element_at(array('Top 5%', 'Top 20%', 'Mid 50%', 'Bottom 50%'), int(id % 4 + 1)) AS clv_tier",
        "double(id) AS clv_ml_pred",
        "id AS frequency",
        "0D AS monetary",
    )


def test_tier_cutoffs_and_shares_for_scores_one_to_ten(spark):
    actual_df = tiers.tier_shares(
        tiers.with_tiers(scored(spark, [*range(1, 11), None]))
    )
    expected_tiers = [
        ("Top 5%", 9.55, 1),
        ("Top 20%", 8.2, 1),
        ("Mid 50%", 5.5, 3),
        ("Bottom 50%", None, 5),
    ]
    assert_rows_equal(
        actual_df,
        [(tier, cutoff, size, size / 11) for tier, cutoff, size in expected_tiers],
    )


def test_equal_scores_are_all_top_tier_and_split_budget_evenly(spark):
    customers = scored(spark, [0.1] * 4)
    assert_rows_equal(tiers.with_tiers(customers).select("clv_tier"), [("Top 5%",)] * 4)
    assert_rows_equal(
        tiers.allocate_budget(customers, 0.75, 0.7).select(
            "high_value", "budget_share"
        ),
        [(True, 0.25)] * 4,
    )


def test_concentration_on_small_inputs(spark):
    assert_rows_equal(
        scores.concentration(scored(spark, range(1, 11))),
        [(10, 5.5, None, 10 / 55, 19 / 55)],
    )
    assert_rows_equal(
        scores.concentration(scored(spark, [-1, 1])), [(2, 0.0, None, None, None)]
    )


def test_histogram_bin_edges(spark):
    actual_df = scores.histogram(
        scored(spark, [0, 1, 1, 4, None]), F.col("clv_ml_pred"), 4
    )
    assert_rows_equal(
        actual_df,
        [(1, 0.0, 1.0, 1), (2, 1.0, 2.0, 2), (3, 2.0, 3.0, 0), (4, 3.0, 4.0, 1)],
    )
    assert_rows_equal(
        scores.histogram(scored(spark, [-1, -2]), scores.clipped_score(), 4),
        [(1, 0.0, 0.0, 2)],
    )


def test_rank_correlation_handles_ties_and_constant_labels(spark):
    days = [date(2018, month, 1) for month in (1, 2, 3)]
    rows = [(days[0], 5, prediction) for prediction in (1, 2, 8, 9)]
    rows += [
        (day, *pair) for day in days[1:] for pair in [(0, 1), (0, 2), (10, 8), (30, 8)]
    ]
    predictions = create_local_dataframe(
        spark, rows, "day date, future_spend double, predicted_spend double"
    )
    assert_rows_equal(
        accuracy.flag_best_date(accuracy.accuracy(predictions, ["day"]), "day", "best"),
        [
            (days[0], 4, 5.0, 0.0, 3.5, None, False),
            (days[1], 4, 10.0, 10.0, 6.75, 8 / 9, True),
            (days[2], 4, 10.0, 10.0, 6.75, 8 / 9, False),
        ],
    )


def test_qini_area_and_profit_match_worked_example(spark):
    rows = zip(
        "abcdef",
        [6, 5, 4, 3, 2, 1],
        "TCTCTC",
        [10, 4, 8, 2, 1, 3],
        [5, 2, 0.2, 0.2, 0.2, 0.2],
        strict=True,
    )
    schema = "customer_unique_id string, clv_ml_pred double, assign string, revenue double, expected_cost double"
    members = create_local_dataframe(spark, rows, schema)
    assert to_pandas_by_customer(uplift.compute_qini_curve(members)).qini.tolist() == [
        10,
        6,
        10,
        12,
        10,
        10,
    ]
    assert tuple(uplift.evaluate_campaign(members, 0.8).first()) == pytest.approx(
        (6, 8, 5, 2, 6, 7, -1)
    )
    assert uplift.evaluate_campaign(
        members, 0.8, charge_control=False
    ).first().profit == pytest.approx(1)


def test_arm_assignment_is_balanced_deterministic_and_independent_of_score(spark):
    customers = create_population_df(spark, 20_000)
    arms = to_pandas_by_customer(experiments.assign_arms(customers, 0.5, seed=42))
    treated = arms["assign"] == "T"
    for _, stratum in [
        (None, treated),
        *treated.groupby([arms.segment, arms.clv_tier]),
    ]:
        assert abs(stratum.sum() - len(stratum) / 2) < 2.5 * math.sqrt(len(stratum))
    assert abs(np.corrcoef(treated, arms.index.astype(int))[0, 1]) < 0.03
    assert arms.equals(
        to_pandas_by_customer(
            experiments.assign_arms(customers.repartition(3), 0.5, seed=42)
        )
    )
    assert not arms.equals(
        to_pandas_by_customer(experiments.assign_arms(customers, 0.5, seed=43))
    )
    assert set(
        zip(arms.clv_tier, arms.policy_code, arms.expected_cost, strict=True)
    ) == {
        ("Top 5%", "VIP_FREE_SHIP", 5.0),
        ("Top 20%", "STEP_DISCOUNT", 2.0),
        ("Mid 50%", "LIGHT_EDM", 0.2),
        ("Bottom 50%", "LIGHT_EDM", 0.2),
    }


def test_allocation_includes_all_customers_with_segment_and_tier(spark, odd_dir):
    actual_df = experiment_jobs.experiment_allocation(spark, odd_dir).select(
        "customer_unique_id", "segment", "clv_tier"
    )
    eligible_sql = f"FROM ({tiers_sql.LABELED_CUSTOMERS}) WHERE segment IS NOT NULL AND clv_tier IS NOT NULL"
    assert_matches_sql(
        actual_df,
        odd_dir,
        f"SELECT customer_unique_id, segment, clv_tier {eligible_sql}",
    )


def test_sample_is_deterministic_and_independent_of_keys_and_arms(spark):
    customers = create_population_df(spark, 20_000)
    sample = to_pandas_by_customer(dashboard.scatter_sample(customers, 2_500, seed=42))
    arms = to_pandas_by_customer(experiments.assign_arms(customers, 0.5, seed=42))
    assert len(sample) == 2_500
    assert sample.equals(
        to_pandas_by_customer(
            dashboard.scatter_sample(customers.repartition(3), 2_500, seed=42)
        )
    )
    assert (arms["assign"][sample.index] == "T").mean() == pytest.approx(0.5, abs=0.05)
    assert (sample.segment == 0).mean() == pytest.approx(3 / 7, abs=0.05)
    assert sample.frequency.mean() == pytest.approx(10_000, rel=0.05)


def test_sample_returns_all_rows_for_small_population(spark, odd_dir):
    expected_sql = f"""
    SELECT customer_unique_id, segment, frequency, monetary, clv_ml_pred, greatest(clv_ml_pred, 0) AS plot_size
    FROM ({dashboard_sql.CUSTOMER_VIEW}) WHERE segment IS NOT NULL AND clv_ml_pred IS NOT NULL
    """
    assert_matches_sql(
        dashboard_jobs.dashboard_sample(spark, odd_dir), odd_dir, expected_sql
    )


def test_dashboard_selection_applies_configured_filters(spark, odd_dir):
    settings = Settings(selection=Selection(segments=(1,), scores=(7.5, 7.5)))
    assert {
        row[1:]
        for row in collect_rows(
            dashboard_jobs.dashboard_selection(spark, odd_dir, settings)
        )
    } == {(1, 7.5)}


def test_customer_lookup_ignores_unknown_keys(spark, odd_dir):
    keys = to_pandas_by_customer(
        run_sql(odd_dir, "FROM crm_segments WHERE segment = 0")
    ).index
    actual_df = dashboard_jobs.customer_lookup(spark, odd_dir, [*keys, "nobody"])
    assert_matches_sql(
        actual_df, odd_dir, f"FROM ({dashboard_sql.CUSTOMER_DETAILS}) WHERE segment = 0"
    )


def assert_within_rank_error(estimate, values, q, rank_error):
    values, n = np.sort(values), len(values)
    assert (
        values[max(0, math.floor((q - rank_error) * n) - 1)]
        <= estimate
        <= values[min(n - 1, math.ceil((q + rank_error) * n))]
    )


@pytest.mark.parametrize("folder", ["large_dir", "odd_dir"])
def test_approx_quantiles_are_within_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    joined = run_sql(
        data_dir, "FROM score_snapshots JOIN crm_segments USING (customer_unique_id)"
    )
    scores_pdf = joined.to_pandas().dropna(subset="clv_ml_pred")

    tiered_pdf = to_pandas_by_customer(tier_jobs.approx_customer_tiers(spark, data_dir))
    latest_scores = scores_pdf[
        scores_pdf.score_date == scores_pdf.score_date.max()
    ].clv_ml_pred
    assert sorted(tiered_pdf.clv_ml_pred) == sorted(latest_scores)
    for name, q in tiers.CUTOFF_QUANTILES.items():
        assert_within_rank_error(*tiered_pdf[name].unique(), latest_scores, q, 0.001)
    meets_cutoff = [
        tiered_pdf.clv_ml_pred >= tiered_pdf[name] for name in tiers.CUTOFF_QUANTILES
    ]
    assert (
        tiered_pdf.clv_tier
        == np.select(meets_cutoff, list(tiers.TIER_CUTOFFS), "Bottom 50%")
    ).all()

    groups = dict(iter(scores_pdf.groupby(["score_date", "segment"]).clv_ml_pred))
    approx_rows = tier_jobs.approx_score_percentiles(spark, data_dir).collect()
    assert sorted((row.score_date, row.segment) for row in approx_rows) == sorted(
        groups
    )
    for row in approx_rows:
        assert row.scored == len(groups[row.score_date, row.segment])
        for name, q in tier_jobs.TRACKED_QUANTILES.items():
            assert_within_rank_error(
                row[name], groups[row.score_date, row.segment], q, 0.005
            )


def create_synthetic_experiment(spark, size):
    """Create an experiment with a treatment effect of 40 for credit card customers and 0 for all others."""
    rng = np.random.default_rng(11)
    features = {name: rng.exponential(size=size) for name in FEATURES}
    features["credit_share"] = rng.choice([0.0, 1.0], size)
    treated = np.arange(size) % 2 == 0
    revenue = (
        10 * features["monetary"]
        + 40 * treated * features["credit_share"]
        + rng.normal(0, 5, size)
    )
    assignments = {
        "customer_unique_id": np.arange(size).astype(str),
        "assign": np.where(treated, "T", "C"),
    }
    return spark.createDataFrame(
        pa.table(assignments | features | {"revenue": revenue})
    )


def test_uplift_model_recovers_known_effect_without_target_leakage(spark):
    members = create_synthetic_experiment(spark, 3_000)
    effects = to_pandas_by_customer(predict_uplift(members, seed=42))
    uplift_by_credit_share = effects.uplift_score.groupby(
        to_pandas_by_customer(members).credit_share
    ).mean()
    assert uplift_by_credit_share.tolist() == pytest.approx([0, 40], abs=4)
    assert effects.equals(
        to_pandas_by_customer(predict_uplift(members.repartition(5), seed=42))
    )

    members_with_outlier = members.withColumn(
        "revenue", F.expr("if(customer_unique_id = '0', 1e6, revenue)")
    )
    effects_with_outlier = to_pandas_by_customer(
        predict_uplift(members_with_outlier, seed=42)
    )
    assert effects_with_outlier.loc["0"].equals(
        effects.loc["0"]
    ) and not effects_with_outlier.equals(effects)


def test_uplift_model_requires_two_customers_per_arm(spark):
    assert predict_uplift(create_synthetic_experiment(spark, 3), seed=42).isEmpty()
    null_col = F.lit(None).cast("double")
    members_with_nulls = create_synthetic_experiment(spark, 4).withColumns(
        {"revenue": null_col, "avg_review_score": null_col}
    )
    assert (
        to_pandas_by_customer(
            predict_uplift(members_with_nulls, seed=42)
        ).uplift_score.tolist()
        == [0.0] * 4
    )


def test_uplift_is_finite_for_all_members_with_features(spark, odd_dir):
    effects = to_pandas_by_customer(experiment_jobs.uplift_model_scores(spark, odd_dir))
    point_in_time_sql = training_data_sql.build_point_in_time_query("2018-08-31")
    members = to_pandas_by_customer(
        run_sql(
            odd_dir,
            f"FROM campaign_members SEMI JOIN ({point_in_time_sql}) USING (customer_unique_id)",
        )
    )
    assert (effects.treat == (members["assign"] == "T")).all() and np.isfinite(
        effects.values
    ).all()


def test_uplift_model_ranking_agrees_with_observed_campaign_uplift(spark, large_dir):
    effects = to_pandas_by_customer(
        experiment_jobs.uplift_model_scores(spark, large_dir)
    )
    revenue = to_pandas_by_customer(
        spark.read.parquet(f"{large_dir}/campaign_members.parquet")
    ).revenue.fillna(0)[effects.index]
    means = (
        revenue.groupby(
            [effects.uplift_score > effects.uplift_score.median(), effects.treat]
        )
        .mean()
        .unstack()
    )
    lower_half_uplift, upper_half_uplift = means[1] - means[0]
    assert upper_half_uplift > lower_half_uplift
    for arm, predicted in enumerate(
        [effects.revenue_if_control, effects.revenue_if_treated]
    ):
        assert predicted[effects.treat == arm].mean() == pytest.approx(
            revenue[effects.treat == arm].mean(), rel=0.05
        )
