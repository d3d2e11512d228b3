"""Tests for the BG/NBD and Gamma-Gamma models against their textbook formulas."""

import json
from math import lgamma, log

import numpy as np
import pyarrow as pa
import pytest

from patronage.models import repeat_buying
from patronage.models.repeat_buying import PurchaseModel
from patronage.plans import baseline, training_data_sql
from patronage.runtime import create_local_dataframe
from tests.support import to_pandas_by_customer, run_sql

log_gamma = np.vectorize(lgamma)


def purchase_fit(summary, r, alpha, a, b):
    x = summary.repeat_days.values
    t = summary.span_days.values
    age = summary.age_days.values
    gamma_term = log_gamma(r + x) - lgamma(r) + r * log(alpha)
    beta_term = lgamma(a + b) + log_gamma(b + x) - lgamma(b) - log_gamma(a + b + x)
    churn_term = np.where(
        x > 0,
        log(a) - np.log(b + np.maximum(x - 1, 0)) - (r + x) * np.log(alpha + t),
        -np.inf,
    )
    return np.mean(
        gamma_term
        + beta_term
        + np.logaddexp(-(r + x) * np.log(alpha + age), churn_term)
    )


def spend_fit(summary, p, q_above_one, v):
    repeat_buyers = summary[(summary.repeat_days > 0) & (summary.avg_repeat_value > 0)]
    x = repeat_buyers.repeat_days.values
    m = repeat_buyers.avg_repeat_value.values
    q = 1 + q_above_one
    log_norm = log_gamma(p * x + q) - log_gamma(p * x) - lgamma(q) + q * log(v)
    return np.mean(
        log_norm
        + (p * x - 1) * np.log(m)
        + p * x * np.log(x)
        - (p * x + q) * np.log(x * m + v)
    )


def random_search_improvement(log_likelihood, summary, parameters):
    """Return the log-likelihood gain from a long random search around the given parameters."""
    rng = np.random.default_rng(0)
    best_log_params = np.log(parameters)
    initial_score = best_score = log_likelihood(summary, *parameters)
    for _ in range(600):
        candidate = np.clip(
            best_log_params
            + rng.normal(size=len(best_log_params)) * 10 ** rng.uniform(-2.5, 0.3),
            -16,
            16,
        )
        if (
            candidate_score := log_likelihood(summary, *np.exp(candidate))
        ) > best_score:
            best_log_params = candidate
            best_score = candidate_score
    return best_score - initial_score


def closed_form_purchases(x, t, age, r, alpha, a, b, days=180):
    z = days / (alpha + age + days)
    k = np.arange(20_000)
    hyp2f1 = (
        1
        + np.cumprod(
            (r + x + k) * (b + x + k) / (a + b + x - 1 + k) * z / (k + 1)
        ).sum()
    )
    churn_odds = a / (b + x - 1) * ((alpha + age) / (alpha + t)) ** (r + x) if x else 0
    return 1 / (1 + churn_odds), (a + b + x - 1) / (a - 1) * (
        1 - (1 - z) ** (r + x) * hyp2f1
    ) / (1 + churn_odds)


def predictions(spark, model, histories):
    summary = create_local_dataframe(
        spark, histories, "repeat_days long, span_days long, age_days long"
    )
    return np.array(
        summary.select(model.p_alive(), model.expected_purchases(180)).collect()
    )


@pytest.mark.parametrize(
    "model", [PurchaseModel(0.24, 31.0, 0.79, 2.43), PurchaseModel(3.0, 2.0, 1.7, 0.4)]
)
def test_predictions_match_closed_form(spark, model):
    histories = [
        (0, 0, 0),
        (0, 0, 700),
        (1, 1, 1),
        (2, 213, 272),
        (25, 300, 310),
        (25, 30, 310),
    ]
    expected = [closed_form_purchases(*history, *model) for history in histories]
    assert predictions(spark, model, histories) == pytest.approx(
        np.array(expected), rel=1e-9
    )


@pytest.mark.parametrize("a", [1.0, 1e-7, 0.3])
def test_predictions_are_finite_for_daily_buyers(spark, a):
    active, churned = predictions(
        spark,
        PurchaseModel(0.2, 5.0, a, 0.7),
        [(3_000, 3_000, 3_000), (2_000, 2_000, 9_000)],
    )
    assert active == pytest.approx([1, 180], rel=0.05)
    assert churned == pytest.approx([0, 0])


def test_spend_model_recovers_known_parameters(spark):
    rng = np.random.default_rng(1)
    repeat_counts = rng.integers(1, 9, 40_000)
    avg_spend = (
        rng.gamma(6.0 * repeat_counts, 1 / rng.gamma(4.0, 1 / 15.0, len(repeat_counts)))
        / repeat_counts
    )
    summary = spark.createDataFrame(
        pa.table({"repeat_days": repeat_counts, "avg_repeat_value": avg_spend})
    )
    assert tuple(repeat_buying.fit_spend_model(summary)) == pytest.approx(
        (6.0, 4.0, 15.0), rel=0.1
    )


@pytest.mark.parametrize("folder", ["tiny_dir", "small_dir", "odd_dir"])
def test_baseline_fits_and_applies_both_maximum_likelihood_models(
    spark, request, folder, tmp_path
):
    data_dir = request.getfixturevalue(folder)
    actual = to_pandas_by_customer(
        baseline.probabilistic_clv_baseline(spark, data_dir, tmp_path)
    )
    summary = to_pandas_by_customer(
        run_sql(data_dir, training_data_sql.REPEAT_PURCHASES)
    )
    purchase_params = json.loads(
        (tmp_path / "purchase_model.json").read_text()
    ).values()
    p, q, v = json.loads((tmp_path / "spend_model.json").read_text()).values()
    assert (
        random_search_improvement(purchase_fit, summary, list(purchase_params)) < 1e-5
    )
    assert random_search_improvement(spend_fit, summary, [p, q - 1, v]) < 1e-5

    x = summary.repeat_days
    m = summary.avg_repeat_value
    expected_value = np.where(m > 0, p * (v + x * m) / (p * x + q - 1), p * v / (q - 1))
    assert actual.expected_value.values == pytest.approx(expected_value)
    assert actual.clv_baseline.values == pytest.approx(
        0.35 * actual.expected_purchases * actual.expected_value
    )
    assert np.isfinite(actual.clv_baseline).all() and (actual.clv_baseline >= 0).all()


def test_purchase_job_predictions_match_returned_parameters(spark, tiny_dir):
    actual = to_pandas_by_customer(baseline.bgnbd_purchase_model(spark, tiny_dir))
    summary = to_pandas_by_customer(
        run_sql(tiny_dir, training_data_sql.REPEAT_PURCHASES)
    )
    for customer, (x, t, age, _) in summary.iterrows():
        _, p_alive, purchases, *parameters = actual.loc[customer]
        assert (p_alive, purchases) == pytest.approx(
            closed_form_purchases(x, t, age, *parameters)
        )


def test_baseline_is_empty_without_repeat_buyers(spark, empty_dir):
    assert baseline.bgnbd_purchase_model(spark, empty_dir).isEmpty()
    assert baseline.probabilistic_clv_baseline(spark, empty_dir).isEmpty()
