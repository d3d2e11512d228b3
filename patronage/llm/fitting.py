"""Numerical optimization helpers for fitting the small corpus classifiers."""

from collections import deque
from collections.abc import Callable

import numpy as np

_LBFGS_HISTORY_SIZE = 20


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0.0, -log_odds))


def minimize(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_params: np.ndarray,
    tolerance: float = 1e-7,
) -> np.ndarray:
    """Minimize a smooth, strictly convex loss with L-BFGS and return the fitted parameters.

    ``loss_fn`` returns the loss and its gradient. Stops when the relative decrease in loss falls below ``tolerance``.
    """
    params, (loss, gradient) = initial_params, loss_fn(initial_params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    while True:
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := loss_fn(params + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 2
        if not loss - trial[0] > tolerance * max(abs(loss), 1.0):
            return params + step
        history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas), strict=True):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction
