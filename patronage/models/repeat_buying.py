"""Interpretable customer value baseline: BG/NBD for purchase frequency and Gamma-Gamma for monetary value.

See Fader, Hardie and Lee, "'Counting Your Customers' the Easy Way" (2005), and Fader and Hardie,
"The Gamma-Gamma Model of Monetary Value" (2013). Both models read the output of
`patronage.operators.labels.repeat_purchases`. Time is measured in days.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.models.likelihood import maximize

_SERIES_BLOCK_SIZE = 64
_SERIES_TOLERANCE = 1e-16


class PurchaseModel(NamedTuple):
    """BG/NBD model: purchase rates are Gamma(r, alpha), and the dropout probability after a purchase is Beta(a, b)."""

    r: float
    alpha: float
    a: float
    b: float

    def p_alive(self) -> Column:
        """Return the probability that a customer is still active."""
        r, alpha, a, b = self
        repeats = F.col("repeat_days")
        log_time_ratio = F.log1p(
            (F.col("age_days") - F.col("span_days")) / (alpha + F.col("span_days"))
        )
        dropout_odds = a / (b + (repeats - 1)) * F.exp((r + repeats) * log_time_ratio)
        return F.when(repeats > 0, 1 / (1 + dropout_odds)).otherwise(1.0)

    def expected_purchases(self, horizon_days: int) -> Column:
        """Return the expected number of purchase days in the next ``horizon_days``."""
        r, alpha, a, b = self

        @F.arrow_udf("double")
        def predict_if_alive(repeats: pa.Array, ages: pa.Array) -> pa.Array:
            unique_pairs, pair_idx = np.unique(
                np.column_stack([repeats, ages]), axis=0, return_inverse=True
            )
            return pa.array(
                expected_purchases_if_alive(
                    r + unique_pairs[:, 0],
                    alpha + unique_pairs[:, 1],
                    a,
                    b + unique_pairs[:, 0],
                    horizon_days,
                )[pair_idx]
            )

        return self.p_alive() * predict_if_alive("repeat_days", "age_days")


class SpendModel(NamedTuple):
    """Gamma-Gamma model: spend per purchase day is Gamma(p, rate), and rates across customers are Gamma(q, v)."""

    p: float
    q: float
    v: float

    def expected_value(self) -> Column:
        """Return the expected spend per purchase day: the customer's mean, shrunk towards the population mean."""
        p, q, v = self
        repeats = F.col("repeat_days")
        posterior_mean = (
            p * (v + repeats * F.col("avg_repeat_value")) / (p * repeats + (q - 1))
        )
        return F.when(_has_repeat_spend(), posterior_mean).otherwise(p * v / (q - 1))


def _has_repeat_spend() -> Column:
    return (F.col("repeat_days") > 0) & (F.col("avg_repeat_value") > 0)


def fit_purchase_model(summary_df: DataFrame) -> PurchaseModel | None:
    """Fit BG/NBD to all customers by maximum likelihood, or return None if there are no repeat purchases."""
    total_repeats, total_days = summary_df.agg(
        F.sum("repeat_days"), F.sum("age_days")
    ).first()
    if not total_repeats:
        return None
    mean_interval = total_days / total_repeats
    grid = [
        (0.1, 0.5, 2.0),
        (mean_interval / 50, mean_interval / 8, mean_interval),
        (0.1, 0.7, 4.0),
        (0.3, 2.0, 15.0),
    ]
    return PurchaseModel(
        *maximize(
            summary_df.select("repeat_days", "span_days", "age_days"),
            purchase_likelihood,
            grid,
        )
    )


def fit_spend_model(summary_df: DataFrame) -> SpendModel | None:
    """Fit Gamma-Gamma to customers with repeat spend by maximum likelihood, or return None if there are none."""
    histories_df = summary_df.where(_has_repeat_spend()).select(
        "repeat_days", "avg_repeat_value"
    )
    geometric_mean = histories_df.agg(F.exp(F.avg(F.log("avg_repeat_value")))).first()[
        0
    ]
    if geometric_mean is None:
        return None
    grid = [
        (0.5, 2.0, 8.0),
        (0.5, 2.0, 8.0),
        (geometric_mean / 5, geometric_mean, geometric_mean * 5),
    ]
    p, q_minus_one, v = maximize(histories_df, spend_likelihood, grid)
    return SpendModel(p, 1 + q_minus_one, v)


def purchase_likelihood(
    repeats: np.ndarray, span: np.ndarray, age: np.ndarray
) -> Callable[..., np.ndarray]:
    """Return the BG/NBD log-likelihood of each purchase history as a function of the parameters."""
    counts = repeats.astype(int)
    offsets = np.arange(counts.max())

    def log_likelihood(r: float, alpha: float, a: float, b: float) -> np.ndarray:
        # For integer counts, the gamma and beta function ratios reduce to short products.
        log_ratios = np.concatenate(
            [
                [0.0],
                np.cumsum(np.log((r + offsets) * (b + offsets) / (a + b + offsets))),
            ]
        )
        log_dropout_odds = np.concatenate([[-np.inf], np.log(a / (b + offsets))])
        alive_term = -(r + repeats) * np.log1p(age / alpha)
        dropout_term = log_dropout_odds[counts] - (r + repeats) * np.log1p(span / alpha)
        return (
            log_ratios[counts]
            - repeats * math.log(alpha)
            + np.logaddexp(alive_term, dropout_term)
        )

    return log_likelihood


def spend_likelihood(
    repeats: np.ndarray, mean_value: np.ndarray
) -> Callable[..., np.ndarray]:
    """Return the Gamma-Gamma log-likelihood of each mean repeat value as a function of the parameters."""
    unique_counts, count_idx = np.unique(repeats, return_inverse=True)
    total_spend = repeats * mean_value
    log_mean = np.log(mean_value)

    def log_likelihood(p: float, q_minus_one: float, v: float) -> np.ndarray:
        q = 1 + q_minus_one
        log_normalizer = np.array(
            [
                math.lgamma(p * count + q) - math.lgamma(p * count)
                for count in unique_counts
            ]
        ) - math.lgamma(q)
        return (
            log_normalizer[count_idx]
            - p * repeats * np.log1p(v / total_spend)
            - q * np.log1p(total_spend / v)
            - log_mean
        )

    return log_likelihood


def expected_purchases_if_alive(
    shape: np.ndarray, rate: np.ndarray, a: float, b: np.ndarray, horizon_days: int
) -> np.ndarray:
    """Compute expected purchases in ``horizon_days`` for a Gamma(shape, rate) purchase rate and Beta(a, b) dropout.

    Sums the expected purchases before dropout over the negative binomial distribution of purchase
    opportunities. Unlike the hypergeometric closed form, this series has only positive terms, has
    no pole at ``a = 1`` and does not overflow for customers who buy daily.
    """
    last_log_pmf = -shape * np.log1p(horizon_days / rate)
    last_survival = np.ones(len(shape))
    last_purchases = np.zeros(len(shape))
    expected = np.zeros(len(shape))
    rows = np.arange(len(shape))
    term_idx = np.arange(_SERIES_BLOCK_SIZE)
    while len(rows):
        log_pmf_ratios = np.log(
            (shape[rows, None] + term_idx)
            / (term_idx + 1)
            * (horizon_days / (rate[rows, None] + horizon_days))
        )
        log_pmf = last_log_pmf[rows, None] + np.cumsum(log_pmf_ratios, axis=1)
        retention = (b[rows, None] + term_idx) / (a + b[rows, None] + term_idx)
        survival = last_survival[rows, None] * np.cumprod(retention, axis=1)
        purchases = last_purchases[rows, None] + np.cumsum(survival / retention, axis=1)
        terms = np.exp(log_pmf) * purchases
        expected[rows] += terms.sum(axis=1)
        last_log_pmf[rows], last_survival[rows], last_purchases[rows] = (
            log_pmf[:, -1],
            survival[:, -1],
            purchases[:, -1],
        )
        rows = rows[
            (log_pmf_ratios[:, -1] >= 0)
            | (terms[:, -1] > _SERIES_TOLERANCE * expected[rows])
        ]
        term_idx = term_idx + _SERIES_BLOCK_SIZE
    return expected
