"""Recursive feature elimination for logistic regression.

Elimination requires over a hundred sequential fits, but consecutive fits are nearly identical.
Each pass therefore takes a Newton step for several upcoming fits at once, on the feature sets
predicted by the current weights. A fit is final once its set of weakest features is stable.
"""

from collections.abc import Iterator, Sequence
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np

from matchframe.operators.blocks import (
    MatrixBlocks,
    Moments,
    Period,
    unpack_upper_triangle,
    pack_upper_triangle,
)
from matchframe.plans.models.folds import Folds
from matchframe.plans.models.learners import NotConvergedError
from matchframe.plans.models.stepwise import (
    LOGISTIC,
    is_right,
    logistic,
    mean_products,
    ridge,
)

_LOOKAHEAD_FITS = 16
# The error remaining after a Newton step is far smaller than the step itself, so the step tolerance
# is the gap between the dropped and retained weights, clipped to these bounds.
_FINEST_STEP, _COARSEST_STEP = 1e-9, 1e-3
_FOLD_TOLERANCE, _MAX_PASSES = 2e-5, 2_000


class _Fit(NamedTuple):
    weights: np.ndarray
    weakest: np.ndarray
    """Indices of the weights that would be dropped."""
    certain: bool
    """Whether `weakest` is stable under further Newton steps."""


def eliminate_features(
    blocks: MatrixBlocks, num_features: int, drop_count: int, penalty: float
) -> list[list[int]]:
    """Return feature indices in elimination order, `drop_count` per round; break ties by index."""
    columns, estimates = np.arange(num_features + 1), np.zeros((num_features + 1, 1))
    dropped, stalled_passes = [], 0
    while len(columns) > 1:
        if stalled_passes > _MAX_PASSES:
            raise NotConvergedError(f"a fit did not settle in {_MAX_PASSES} passes")
        gradients, hessian = _compute_derivatives(blocks, columns, estimates)
        active_mask = np.ones(len(columns), bool)
        pending_fits = []
        for fit in _iter_lookahead_fits(
            estimates, gradients, hessian, drop_count, penalty
        ):
            if not pending_fits and fit.certain:
                dropped.append(
                    sorted(int(column) - 1 for column in columns[fit.weakest])
                )
                active_mask[fit.weakest], stalled_passes = False, 0
            elif len(pending_fits) < _LOOKAHEAD_FITS:
                pending_fits.append(fit.weights[active_mask])
            else:
                break
        columns, estimates, stalled_passes = (
            columns[active_mask],
            np.array(pending_fits).T,
            stalled_passes + 1,
        )
    return dropped


def compute_fold_accuracies(
    blocks: MatrixBlocks, folds: Folds, dropped: Sequence[Sequence[int]], penalty: float
) -> np.ndarray | None:
    """Return the mean validation accuracy before each drop, or None if no fold is usable.

    The feature sets are nested. With features in reverse elimination order, one Cholesky factor
    per fold gives a bounded Newton step for all of them.
    """
    columns = [0, *[feature + 1 for group in reversed(dropped) for feature in group]]
    subset_sizes = len(columns) - np.cumsum([0, *map(len, dropped[:-1])])
    subset_mask = np.arange(len(columns))[:, None] < subset_sizes
    period_moments = blocks.by_period(lambda block: Moments.of(block[:, columns]))
    train_moments = folds.training_moments(period_moments)
    if not train_moments:
        return None
    ridge_matrix = ridge(len(columns), penalty)
    hessian_bounds = {
        fold: LOGISTIC.curvature * mean_products(moments, len(columns)) + ridge_matrix
        for fold, moments in train_moments.items()
    }
    inv_factors = {
        fold: np.linalg.inv(np.linalg.cholesky(bound))
        for fold, bound in hessian_bounds.items()
    }
    weights = {fold: np.zeros(subset_mask.shape) for fold in train_moments}

    def compute_block_sums(period: Period, block: np.ndarray) -> dict:
        inputs = block[:, columns]
        labels = block[:, -1:]
        sums = {}
        for fold, fold_weights in weights.items():
            if period < fold:
                sums["slope", fold] = inputs.T @ LOGISTIC.slope(
                    inputs @ fold_weights, labels
                )
                sums["ones", fold] = labels.sum()
            elif period == fold:
                sums["right", fold] = is_right(inputs @ fold_weights, labels).sum(
                    axis=0
                )
        return sums

    for iteration in range(_MAX_PASSES):
        sums, max_step = blocks.sum(compute_block_sums), 0.0
        for fold, inv_factor in inv_factors.items():
            gradients = (
                sums["slope", fold] / train_moments[fold].count
                + ridge_matrix @ weights[fold]
            )
            step = inv_factor.T @ (subset_mask * (inv_factor @ gradients))
            weights[fold] -= step
            # In a single-class fold the intercept diverges, but the predictions no longer change.
            if 0 < sums["ones", fold] < train_moments[fold].count or iteration == 0:
                max_step = max(max_step, np.abs(step).max())
        if max_step < _FOLD_TOLERANCE:
            return np.mean(
                [
                    sums["right", period] / period_moments[period].count
                    for period in train_moments
                ],
                axis=0,
            )
    raise NotConvergedError(f"the folds' fits did not converge in {_MAX_PASSES} passes")


def _iter_lookahead_fits(
    estimates: np.ndarray,
    gradients: np.ndarray,
    hessian: np.ndarray,
    drop_count: int,
    penalty: float,
) -> Iterator[_Fit]:
    """Take a Newton step from each weight estimate, on the columns retained by preceding fits.

    Once the estimates are exhausted, the remaining fits start from the last one.
    """
    warm_starts = list(
        zip(estimates.T, (hessian @ estimates - gradients).T, strict=True)
    )
    inv_hessian = np.linalg.inv(hessian + ridge(len(hessian), penalty))
    active_mask = np.ones(len(hessian), bool)
    for estimate, rhs in chain(warm_starts, repeat(warm_starts[-1])):
        weights = inv_hessian @ rhs * active_mask
        weakest, gap = _find_weakest_features(weights, active_mask, drop_count)
        step = np.abs(weights - estimate)[1:].max()
        yield _Fit(weights, weakest, step < np.clip(gap, _FINEST_STEP, _COARSEST_STEP))
        active_mask[weakest] = False
        if not active_mask[1:].any():
            return
        removed_rows = inv_hessian[weakest]
        inv_hessian -= removed_rows.T @ np.linalg.solve(
            removed_rows[:, weakest], removed_rows
        )


def _compute_derivatives(
    blocks: MatrixBlocks, columns: np.ndarray, estimates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the mean log loss gradient at each weight estimate, and the Hessian at the first."""

    def compute_block_sums(_: Period, block: np.ndarray) -> dict:
        inputs = block[:, columns]
        probs = logistic(inputs @ estimates)
        weighted = inputs * np.sqrt(np.maximum(probs[:, :1] * (1 - probs[:, :1]), 1e-6))
        gradients = inputs.T @ (probs - block[:, -1:])
        return {
            "rows": len(block),
            "slopes": gradients,
            "curvature": pack_upper_triangle(weighted.T @ weighted),
        }

    sums = blocks.sum(compute_block_sums)
    return sums["slopes"] / sums["rows"], unpack_upper_triangle(
        sums["curvature"] / sums["rows"]
    )


def _find_weakest_features(
    weights: np.ndarray, active_mask: np.ndarray, count: int
) -> tuple[np.ndarray, float]:
    """Return the indices of the smallest-magnitude active weights and the gap to the next one."""
    indices = np.flatnonzero(active_mask)[1:]
    # Cast to float32 so that rounding error does not break ties between duplicate features.
    magnitudes = np.abs(weights[indices]).astype(np.float32)
    order = np.argsort(magnitudes, kind="stable")
    gap = (
        magnitudes[order[count]] - magnitudes[order[count - 1]]
        if len(order) > count
        else np.inf
    )
    return indices[order[:count]], float(gap)
