"""Every job whose result SQL can state must agree with that SQL on ordinary, odd and empty data."""

import pytest

from patronage.plans import (
    crm,
    crm_sql,
    dashboard,
    dashboard_sql,
    experiments,
    experiments_sql,
    features,
    features_sql,
    ingest,
    ingest_sql,
    report,
    report_sql,
    scores,
    scores_sql,
    segments,
    segments_sql,
    tiers,
    tiers_sql,
    training_data,
    training_data_sql,
)
from patronage.runtime import map_concurrently
from tests.support import assert_matches_sql, assert_scalable_plan, get_query_plan

REFERENCE_SQL_BY_JOB = {
    ingest.orders_csv_load: ingest_sql.LOADED_ORDERS,
    ingest.required_columns_check: ingest_sql.MISSING_COLUMNS,
    ingest.orders_upsert: ingest_sql.MERGED_ORDERS,
    ingest.source_quality_audit: ingest_sql.QUALITY_CHECKS,
    features.order_payment_totals: features_sql.PAYMENT_TOTALS,
    features.customer_id_map: features_sql.ACCOUNT_MAP,
    features.line_items_build: features_sql.LINE_ITEMS,
    features.customer_wide_build: features_sql.CUSTOMER_WIDE,
    features.rfm_features: features_sql.RFM,
    features.time_features: features_sql.TIMING_FEATURES,
    features.payment_features: features_sql.PAYMENT_FEATURES,
    features.review_features: features_sql.REVIEW_FEATURES,
    features.customer_feature_store: features_sql.CUSTOMER_FEATURES,
    features.stage_table_shapes: features_sql.STAGE_STATS,
    features.csv_to_customer_features: features_sql.FEATURES_FROM_CSV,
    training_data.future_spend_labels: training_data_sql.SPEND_LABELS,
    training_data.rolling_label_rates: training_data_sql.LABEL_RATES,
    training_data.clv_training_set: training_data_sql.TRAINING_SET,
    training_data.point_in_time_training_set: training_data_sql.POINT_IN_TIME_TRAINING_SET,
    training_data.observation_window_rfm: training_data_sql.TRAILING_RFM,
    training_data.discounted_future_margin: training_data_sql.DISCOUNTED_MARGIN,
    training_data.repeat_purchase_summary: training_data_sql.REPEAT_PURCHASES,
    training_data.feature_drift_psi: training_data_sql.FEATURE_DRIFT,
    segments.standardized_features: segments_sql.Z_SCORES,
    segments.segment_profiles: segments_sql.PROFILES,
    segments.segment_sizes: segments_sql.SEGMENT_SIZES,
    segments.segment_noise_summary: segments_sql.NOISE_SUMMARY,
    tiers.customer_tier_labeling: tiers_sql.LABELED_CUSTOMERS,
    tiers.tier_cutoffs_and_shares: tiers_sql.TIER_SHARES,
    tiers.segment_tier_matrix: tiers_sql.TIER_MATRIX,
    tiers.segment_tier_pivot: tiers_sql.TIER_PIVOT,
    tiers.segment_score_quantiles: tiers_sql.SEGMENT_QUANTILES,
    tiers.tier_migration: tiers_sql.TIER_TRANSITIONS,
    tiers.budget_split: tiers_sql.BUDGET_SHARES,
    scores.score_summary: scores_sql.SUMMARY,
    scores.score_histogram: scores_sql.HISTOGRAMS,
    scores.above_median_histogram: scores_sql.UPPER_HALF_HISTOGRAM,
    scores.top_scores: scores_sql.TOP_TEN,
    scores.value_concentration: scores_sql.CONCENTRATION,
    scores.cumulative_clv_share: scores_sql.CONCENTRATION_CURVE,
    scores.score_drift_psi: scores_sql.SCORE_DRIFT,
    scores.score_accuracy_backtest: scores_sql.ACCURACY,
    scores.score_decile_lift: scores_sql.DECILE_LIFT,
    experiments.allocation_counts: experiments_sql.ARM_COUNTS,
    experiments.allocation_crosstab: experiments_sql.ARMS_BY_STRATUM,
    experiments.allocation_by_tier: experiments_sql.ARMS_BY_TIER,
    experiments.experiment_feature_balance: experiments_sql.FEATURE_BALANCE,
    experiments.qini_curve: experiments_sql.QINI_POINTS,
    experiments.campaign_targets: experiments_sql.TARGETS,
    experiments.uplift_evaluation: experiments_sql.EVALUATION,
    experiments.targeting_profit_curve: experiments_sql.PROFIT_CURVE,
    experiments.stratum_uplift: experiments_sql.STRATUM_EFFECTS,
    dashboard.dashboard_customer_view: dashboard_sql.CUSTOMER_VIEW,
    dashboard.dashboard_filter_domain: dashboard_sql.FILTER_OPTIONS,
    dashboard.dashboard_selection: dashboard_sql.SELECTION,
    dashboard.dashboard_kpis: dashboard_sql.KPIS,
    dashboard.dashboard_histogram: dashboard_sql.SELECTION_HISTOGRAM,
    crm.crm_change_feed: crm_sql.AUDIENCE_CHANGES,
    report.report_deck_tables: report_sql.REPORT_CELLS,
}


@pytest.fixture
def stored_frames(spark, monkeypatch):
    """Every frame that is written or checkpointed, whose plan the job's result no longer shows."""
    kind, frames = type(spark.range(0)), []
    write = kind.write.fget
    checkpoint = kind.checkpoint
    monkeypatch.setattr(
        kind, "write", property(lambda frame: frames.append(frame) or write(frame))
    )
    monkeypatch.setattr(
        kind, "checkpoint", lambda frame: frames.append(frame) or checkpoint(frame)
    )
    return frames


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_its_sql(spark, small_dir, odd_dir, empty_dir, stored_frames, job):
    def check(data_dir: str) -> None:
        result = job(spark, data_dir)
        assert_scalable_plan(result)
        assert_matches_sql(result, data_dir, REFERENCE_SQL_BY_JOB[job])

    map_concurrently(spark, check, [small_dir, odd_dir, empty_dir])
    map_concurrently(spark, assert_scalable_plan, stored_frames)


def test_the_plan_checks_see_the_work_behind_a_stored_result(
    spark, worked_dir, stored_frames
):
    assert "Join" not in get_query_plan(features.rfm_features(spark, worked_dir))
    assert "Join" in get_query_plan(*stored_frames)
