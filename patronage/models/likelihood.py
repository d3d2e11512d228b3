"""Distributed maximum likelihood estimation for models with a few positive parameters.

Each Spark job evaluates the mean log-likelihood at a batch of parameter vectors: several
candidate steps, each with a finite-difference stencil for its gradient and Hessian. A damped
Newton method on the log-parameters then needs only about a dozen passes over the data.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.models.arrays import matrix
from patronage.runtime import materialize, choose_partition_count

MAX_PASSES = 100
# Stop when a pass improves the mean log-likelihood by less than this.
TOLERANCE = 1e-7
# Clip parameters to [e**-16, e**16] in case the optimum lies at 0 or infinity.
_LOG_LIMIT = 16.0
_FINITE_DIFFERENCE_STEP = 5e-3
_STEP_LIMITS = (0.01, 0.1, 0.4, 1.0, 3.0)
_MIN_TASK_ROWS = 2_000

# Takes the columns of a batch of histories and returns a function from parameters to per-row log-likelihoods.
type Likelihood = Callable[..., Callable[..., np.ndarray]]


def maximize(
    histories_df: DataFrame, likelihood: Likelihood, grid: Sequence[Sequence[float]]
) -> list[float]:
    """Return the maximum-likelihood parameters for ``histories_df``, initialized by a grid search."""
    objective = _mean_log_likelihood(histories_df, likelihood)
    initial_points = np.log(list(product(*grid)))
    candidates = initial_points[
        np.argsort(-objective(initial_points))[: len(_STEP_LIMITS)]
    ]
    stencil = _stencil(len(grid))
    best_log_params = candidates[0]
    best_value = -np.inf
    for _ in range(MAX_PASSES):
        values = objective(
            (candidates[:, None] + stencil).reshape(-1, len(grid))
        ).reshape(len(candidates), -1)
        best_idx = values[:, 0].argmax()
        improvement = values[best_idx, 0] - best_value
        if improvement > 0:
            best_log_params = candidates[best_idx]
            best_value = values[best_idx, 0]
        if improvement < TOLERANCE:
            return np.exp(best_log_params).tolist()
        steps = _newton_steps(*_gradient_and_hessian(values[best_idx], len(grid)))
        candidates = np.clip(best_log_params + steps, -_LOG_LIMIT, _LOG_LIMIT)
    raise ArithmeticError(
        f"The likelihood was still improving after {MAX_PASSES} passes"
    )


def _mean_log_likelihood(
    histories_df: DataFrame, likelihood: Likelihood
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function from rows of log-parameters to mean log-likelihoods. Duplicate histories are evaluated once."""
    columns = histories_df.columns
    customer_count = histories_df.count()
    distinct_df = histories_df.groupBy(*columns).agg(
        (F.count("*") / customer_count).alias("share")
    )
    num_partitions = choose_partition_count(
        histories_df.sparkSession, customer_count, _MIN_TASK_ROWS
    )
    distinct_df = materialize(
        distinct_df.repartition(num_partitions, *columns).sortWithinPartitions(*columns)
    )

    def evaluate(log_params: np.ndarray) -> np.ndarray:
        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(len(log_params))
            for batch in batches:
                weights, log_likelihood = np.asarray(batch["share"]), likelihood(
                    *matrix(batch, columns).T.copy()
                )
                totals += [
                    weights @ log_likelihood(*params) for params in np.exp(log_params)
                ]
            yield pa.record_batch({"totals": [totals]})

        # Each partition returns one small row. Summing in partition order keeps the fit deterministic.
        partial_sums = distinct_df.mapInArrow(
            compute_partial_sums, "totals array<double>"
        ).toArrow()
        return np.nan_to_num(
            np.sum(partial_sums["totals"].to_pylist(), axis=0), nan=-np.inf
        )

    return evaluate


def _stencil(num_params: int) -> np.ndarray:
    """Return central-difference offsets: zero, then forward and backward along each axis and pair of axes."""
    axes = np.eye(num_params)
    forward = np.vstack(
        [axes, *(axes[i] + axes[j] for i, j in combinations(range(num_params), 2))]
    )
    return _FINITE_DIFFERENCE_STEP * np.vstack(
        [np.zeros(num_params), forward, -forward]
    )


def _gradient_and_hessian(
    values: np.ndarray, num_params: int
) -> tuple[np.ndarray, np.ndarray]:
    forward, backward = np.split(values[1:], 2)
    second_derivatives = (
        forward + backward - 2 * values[0]
    ) / _FINITE_DIFFERENCE_STEP**2
    hessian = np.diag(second_derivatives[:num_params])
    for (i, j), pair_derivative in zip(
        combinations(range(num_params), 2), second_derivatives[num_params:], strict=True
    ):
        hessian[i, j] = hessian[j, i] = (
            pair_derivative - second_derivatives[i] - second_derivatives[j]
        ) / 2
    return (forward - backward)[:num_params] / (2 * _FINITE_DIFFERENCE_STEP), hessian


def _newton_steps(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    """Return the least damped Newton ascent step within each step limit, plus a doubled step for flat ridges."""
    eigenvalues, eigenvectors = np.linalg.eigh(hessian)
    damping_factors = np.logspace(-10, 8, 109)
    steps = (
        eigenvectors.T @ gradient / (np.abs(eigenvalues) + damping_factors[:, None])
    ) @ eigenvectors.T
    step_norms = np.linalg.norm(steps, axis=1)
    selected_steps = steps[
        sorted({int(np.argmax(step_norms <= limit)) for limit in _STEP_LIMITS})
    ]
    return np.vstack([selected_steps, 2 * selected_steps[0]])
