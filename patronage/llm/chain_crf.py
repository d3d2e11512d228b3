"""A linear-chain conditional random field (CRF) with binary states (Lafferty, McCallum and Pereira, 2001).

Sequences are concatenated in flat arrays, and forward-backward is vectorised across all of them.
"""

from dataclasses import dataclass

import numpy as np

from patronage.llm.fitting import minimize
from patronage.llm.ragged import offsets_to_row_indices


@dataclass(frozen=True)
class ChainCrf:
    """Binary CRF with emission scores ``features @ weights`` for state 1 and zero for state 0.

    ``moves[a, b]`` is the transition score from state ``a`` to state ``b``.
    """

    weights: np.ndarray
    moves: np.ndarray

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the probability of state 1 at each position, given its whole sequence. Sequences must be non-empty."""
        return _forward_backward(features @ self.weights, self.moves, offsets)[1]


def fit_crf(
    features: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    l2_penalty: float = 1.0,
) -> ChainCrf:
    """Fit a CRF by maximum likelihood, with an L2 penalty on all parameters."""
    transition_idx = np.delete(np.arange(len(labels)), offsets[:-1])
    observed_transitions = np.bincount(
        2 * labels[transition_idx - 1] + labels[transition_idx], minlength=4
    )
    observed_stats = np.concatenate([labels @ features, observed_transitions])

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        log_z, marginals, expected_transitions = _forward_backward(
            features @ params[:-4], params[-4:].reshape(2, 2), offsets
        )
        loss = log_z - params @ observed_stats + l2_penalty * params @ params / 2
        return (
            loss,
            np.concatenate([marginals @ features, expected_transitions.ravel()])
            - observed_stats
            + l2_penalty * params,
        )

    fitted_params = minimize(
        loss_and_gradient, np.zeros(len(observed_stats)), tolerance=1e-5
    )
    return ChainCrf(fitted_params[:-4], fitted_params[-4:].reshape(2, 2))


def _forward_backward(
    scores: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the summed log partition functions, the marginals of state 1 and the expected transition counts."""
    emissions = np.column_stack([np.zeros(len(scores)), scores])
    lengths = np.diff(offsets)
    forward_messages = _compute_messages(
        emissions, transitions, offsets[:-1], lengths, 1
    )
    backward_messages = _compute_messages(
        emissions, transitions.T, offsets[1:] - 1, lengths, -1
    )
    log_z = np.logaddexp(*(emissions + backward_messages)[offsets[:-1]].T)
    forward = (
        forward_messages + emissions - log_z[offsets_to_row_indices(offsets), None]
    )
    backward = emissions + backward_messages
    transition_idx = np.delete(np.arange(len(scores)), offsets[:-1])
    pair_log_probs = (
        forward[transition_idx - 1, :, None]
        + transitions
        + backward[transition_idx, None, :]
    )
    return (
        log_z.sum(),
        np.minimum(np.exp(forward[:, 1] + backward_messages[:, 1]), 1.0),
        np.exp(pair_log_probs).sum(axis=0),
    )


def _compute_messages(
    emissions: np.ndarray,
    transitions: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    step: int,
) -> np.ndarray:
    """Compute log-space messages for each position and state, moving from ``starts`` in direction ``step``."""
    messages = np.zeros_like(emissions)
    order = np.argsort(-lengths)
    positions = starts[order]
    for num_active in np.searchsorted(
        -lengths[order], -np.arange(1, lengths.max(initial=0))
    ):
        positions = positions[:num_active]
        path_scores = (messages[positions] + emissions[positions])[
            :, :, None
        ] + transitions
        positions = positions + step
        messages[positions] = np.logaddexp(path_scores[:, 0], path_scores[:, 1])
    return messages
