"""A binary linear-chain conditional random field (CRF), vectorised over a batch of sequences.

All sequences are concatenated, and ``positions`` holds each item's index within its sequence.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_MAX_LOG_ODDS = 30.0


@dataclass(frozen=True)
class LinearChainCrf:
    """A CRF with emission score ``features @ weights + bias`` for label 1; ``transitions[a, b]`` scores a -> b."""

    weights: np.ndarray
    bias: float
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each item's marginal probability of label 1, given its full sequence."""
        # Avoid a matrix product: its rounding varies by row, so identical texts could get different scores.
        emissions = (
            np.multiply(features, self.weights, order="C").sum(axis=1) + self.bias
        )
        return forward_backward(emissions, self.transitions, positions)[0]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        positions: np.ndarray,
        l2: float,
        steps: int,
    ) -> "LinearChainCrf":
        """Maximise the conditional likelihood of the labels, with an ``l2`` penalty on standardised weights."""
        mean = features.mean(axis=0)
        scale = features.std(axis=0)
        scale[scale < 1e-6] = 1
        inputs = np.column_stack([(features - mean) / scale, np.ones(len(features))])
        non_start_indices = np.flatnonzero(positions > 0)
        observed_transitions = np.bincount(
            2 * labels[non_start_indices - 1] + labels[non_start_indices], minlength=4
        )
        observed = np.concatenate([labels @ inputs, observed_transitions])

        def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
            marginals, expected_transitions, log_partition = forward_backward(
                inputs @ params[:-4], params[-4:].reshape(2, 2), positions
            )
            expected = np.concatenate(
                [marginals @ inputs, expected_transitions.ravel()]
            )
            loss = log_partition - observed @ params + l2 / 2 * params @ params
            return loss / len(labels), (expected - observed + l2 * params) / len(labels)

        fitted_params = _minimise_lbfgs(
            compute_loss_and_gradient, np.zeros(len(observed)), steps
        )
        weights = fitted_params[:-5] / scale
        return cls(
            weights,
            float(fitted_params[-5] - mean @ weights),
            fitted_params[-4:].reshape(2, 2),
        )


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the per-item marginals of label 1, the expected transition counts and the log partition function."""
    log_scale = np.logaddexp(0, emissions)
    emission_potentials = np.exp(
        np.maximum(
            np.column_stack([-log_scale, emissions - log_scale]), -_MAX_LOG_ODDS * 4
        )
    )
    transition_potentials = np.exp(np.clip(transitions, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    starts = np.flatnonzero(positions == 0)
    lengths = np.diff(starts, append=len(positions))
    reverse_positions = np.repeat(lengths, lengths) - 1 - positions

    forward = _compute_forward_messages(
        emission_potentials, transition_potentials, positions
    )
    backward = _compute_forward_messages(
        emission_potentials[::-1], transition_potentials.T, reverse_positions[::-1]
    )[::-1]
    prev_forward = np.roll(forward, 1, axis=0)
    prior = (
        prev_forward[:, :1] * transition_potentials[0]
        + prev_forward[:, 1:] * transition_potentials[1]
    )
    prior[starts], prev_forward[starts] = 1, 0
    normaliser = (prior * backward).sum(axis=1)
    expected_transitions = transition_potentials * (
        prev_forward.T @ (backward / normaliser[:, None])
    )
    log_partition = (
        np.log((prior * emission_potentials).sum(axis=1)) + log_scale
    ).sum()
    return (
        prior[:, 1] * backward[:, 1] / normaliser,
        expected_transitions,
        float(log_partition),
    )


def _compute_forward_messages(
    emission_potentials: np.ndarray,
    transition_potentials: np.ndarray,
    positions: np.ndarray,
) -> np.ndarray:
    """Return each item's label distribution, given its sequence up to and including that item.

    Prefix products of the per-item matrices are computed with a stride-doubling scan, so a sequence
    of n items takes O(log n) array operations instead of O(n).
    """
    products = (
        np.where(positions > 0, transition_potentials[:, :, None], 1.0)
        * emission_potentials.T
    )
    stride = 1
    while len(active_indices := np.flatnonzero(positions >= stride)):
        left = products.take(active_indices - stride, axis=2)
        right = products.take(active_indices, axis=2)
        combined = left[:, :1] * right[0] + left[:, 1:] * right[1]
        products[:, :, active_indices] = combined / combined.sum(axis=(0, 1))
        stride *= 2
    return (products[0] / products[0].sum(axis=0)).T


def _minimise_lbfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Minimise a strictly convex loss using L-BFGS with a backtracking line search."""
    loss, gradient = loss_fn(params)
    history = deque(maxlen=20)
    for _ in range(steps):
        if np.abs(gradient).max() < 1e-5:
            break
        direction, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ direction / (param_delta @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        if history:
            param_delta, grad_delta = history[-1]
            direction = (
                direction * (param_delta @ grad_delta) / (grad_delta @ grad_delta)
            )
        for param_delta, grad_delta in history:
            direction = (
                direction
                + (alphas.pop() - grad_delta @ direction / (param_delta @ grad_delta))
                * param_delta
            )
        for step_size in 0.5 ** np.arange(30):
            new_loss, new_gradient = loss_fn(params + step_size * direction)
            if new_loss < loss + 1e-4 * step_size * (gradient @ direction):
                break
        else:
            break
        history.append((step_size * direction, new_gradient - gradient))
        params = params + step_size * direction
        loss = new_loss
        gradient = new_gradient
    return params
