"""Binary linear-chain conditional random field (CRF) over concatenated sequences.

With two labels, each forward or backward message is a scalar: the log odds of label 1.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_TOLERANCE = 1e-6
_MAX_STEPS = 2_000


def add_neighbour_features(features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Append the previous and next items' features and a bias term to each item's features.

    At sequence boundaries, an item's own features replace those of the missing neighbour.
    """
    positions = np.arange(len(features))
    ends = np.cumsum(lengths)
    prev_idx = np.maximum(positions - 1, np.repeat(ends - lengths, lengths))
    next_idx = np.minimum(positions + 1, np.repeat(ends - 1, lengths))
    return np.column_stack(
        [features, features[prev_idx], features[next_idx], np.ones(len(features))]
    )


@dataclass(frozen=True)
class LinearChainCRF:
    """Binary CRF with emission `weights` for label 1 and self-transition score `stickiness`."""

    weights: np.ndarray
    stickiness: float

    @classmethod
    def fit(
        cls, inputs: np.ndarray, labels: np.ndarray, lengths: np.ndarray, penalty: float
    ) -> LinearChainCRF:
        """Maximise the conditional log-likelihood of the label sequences with an L2 `penalty`."""
        has_next = np.ones(len(labels), bool)
        has_next[np.cumsum(lengths) - 1] = False
        n_self_transitions = np.sum((labels == np.roll(labels, -1)) & has_next)
        observed = np.append(labels @ inputs, n_self_transitions)

        def loss(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            model = cls(parameters[:-1], parameters[-1])
            log_partition, expected = model._expectations(inputs, lengths, has_next)
            value = (
                log_partition
                - parameters @ observed
                + penalty * parameters @ parameters / 2
            )
            return value / len(labels), (
                expected - observed + penalty * parameters
            ) / len(labels)

        solution = _minimise_bfgs(loss, len(observed))
        return cls(solution[:-1], float(solution[-1]))

    def marginals(self, inputs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each item's marginal probability of label 1, given its full sequence."""
        forward, backward, emissions = self._messages(inputs, lengths)
        return _sigmoid(forward + backward - emissions)

    def _messages(
        self, inputs: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return forward, backward and emission log odds. Both messages include the emission."""
        emissions = inputs @ self.weights
        forward = emissions.copy()
        backward = emissions.copy()
        order = np.argsort(-lengths, kind="stable")
        last_idx = np.cumsum(lengths)[order] - 1
        first_idx = last_idx - lengths[order] + 1
        n_active = len(lengths) - np.cumsum(np.bincount(lengths))
        for step in range(1, lengths.max()):
            forward_idx = first_idx[: n_active[step]] + step
            backward_idx = last_idx[: n_active[step]] - step
            forward[forward_idx] += self._passed_on(forward[forward_idx - 1])
            backward[backward_idx] += self._passed_on(backward[backward_idx + 1])
        return forward, backward, emissions

    def _passed_on(self, log_odds: np.ndarray) -> np.ndarray:
        return np.logaddexp(log_odds + self.stickiness, 0) - np.logaddexp(
            log_odds, self.stickiness
        )

    def _expectations(
        self, inputs: np.ndarray, lengths: np.ndarray, has_next: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the sum of the log partition functions and its gradient."""
        forward, backward, emissions = self._messages(inputs, lengths)
        log_partition = np.logaddexp(forward, self.stickiness * has_next).sum()
        left = forward[has_next]
        right = np.roll(backward, -1)[has_next]
        same_label_log_odds = (
            self.stickiness + np.logaddexp(left + right, 0) - np.logaddexp(left, right)
        )
        marginals = _sigmoid(forward + backward - emissions)
        return log_partition, np.append(
            marginals @ inputs, _sigmoid(same_label_log_odds).sum()
        )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _minimise_bfgs(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray]], size: int
) -> np.ndarray:
    """Run BFGS with backtracking on a strictly convex `loss` that returns (value, gradient)."""
    point, inv_hessian = np.zeros(size), np.eye(size)
    value, gradient = loss(point)
    for _ in range(_MAX_STEPS):
        if np.abs(gradient).max() < _TOLERANCE:
            return point
        step = -inv_hessian @ gradient
        while (trial := loss(point + step))[0] > value + 1e-4 * gradient @ step:
            step /= 2
        gradient_delta = trial[1] - gradient
        projection = np.eye(size) - np.outer(step, gradient_delta) / (
            step @ gradient_delta
        )
        inv_hessian = projection @ inv_hessian @ projection.T + np.outer(step, step) / (
            step @ gradient_delta
        )
        point, (value, gradient) = point + step, trial
    raise ArithmeticError(f"the chain model did not converge in {_MAX_STEPS} steps")
