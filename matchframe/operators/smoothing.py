"""Exponentially weighted and moving means of a series, computed incrementally in chunks."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Within a chunk, newer values are scaled up instead of decaying older ones, which turns the
# recurrence into cumulative sums. Chunk size is capped to keep weights below this limit.
_MAX_WEIGHT = 1e60
# Without a lower bound, the weight would underflow after thousands of nulls and lose the mean.
_MIN_WEIGHT = 1e-150
_MAX_CHUNK_ROWS = 1024
_CHUNK_CELLS = 200_000
_WIDE_ROW_THRESHOLD = 512


def span_decay(span: float | np.ndarray) -> float | np.ndarray:
    """Return the per-game decay factor for a span greater than 1."""
    return 1 - 2 / (span + 1)


class RunningMeans(NamedTuple):
    """Running statistics at multiple points in a series, indexed by point along the first axis."""

    games: np.ndarray
    """Cumulative row count."""
    seen: np.ndarray
    """Cumulative non-null count per column."""
    weighted: np.ndarray
    """Weighted means by decay and column; NaN if there is no earlier value."""
    moving: np.ndarray
    """Moving means by window and column; NaN if the window is incomplete or contains nulls."""


@dataclass(frozen=True)
class SmoothingSpec:
    """Specifies which means to compute for rows of `width` values.

    Each row of `decays` defines one weighted mean for every column, using either a shared decay
    or one per column; a decay of 1 gives the cumulative mean. Moving means are computed over each
    of `windows` for the last `moving_width` columns.

    Rows can be shuffled in a cheaper representation, which `prepare` converts to these values.
    """

    width: int
    decays: np.ndarray
    windows: tuple[int, ...] = ()
    moving_width: int = 0
    prepare: Callable[[np.ndarray], np.ndarray] = np.asarray

    def __post_init__(self) -> None:
        if not ((self.decays > 0) & (self.decays <= 1)).all():
            raise ValueError(
                "decays must be above 0 and at most 1, so spans must be above 1"
            )

    @cached_property
    def chunk_rows(self) -> int:
        """The maximum number of rows per call to `SmoothingState.advance`."""
        cells_per_row = (
            len(self.decays) * self.width + len(self.windows) * self.moving_width
        )
        max_decay_rate = max(-np.log(self.decays.min()), 1e-9)
        limits = (
            _MAX_CHUNK_ROWS,
            _CHUNK_CELLS / cells_per_row,
            np.log(_MAX_WEIGHT) / max_decay_rate,
        )
        return max(1, int(min(limits)))

    @cached_property
    def growth(self) -> np.ndarray:
        """The weight of each row in a chunk, where the row preceding the chunk has weight 1."""
        return self.decays ** -np.arange(self.chunk_rows + 1.0)[:, None, None]

    def means_of(self, states: np.ndarray) -> RunningMeans:
        """Compute means from a matrix with one state per row, in `SmoothingState.to_bytes` layout."""
        num_means = len(self.decays) * self.width
        max_window = max(self.windows, default=0)
        offsets = np.cumsum([1, self.width, num_means, num_means])
        games, counts, mean, _, recent = np.split(states, offsets, axis=1)
        weighted = np.where(
            counts[:, None] > 0, mean.reshape(len(states), -1, self.width), np.nan
        )
        recent = recent.reshape(len(states), max_window, self.moving_width)
        window_sizes = np.array(self.windows, int)
        moving = (
            recent[:, ::-1].cumsum(axis=1)[:, window_sizes - 1] / window_sizes[:, None]
        )
        return RunningMeans(games[:, 0].astype(np.int64), counts, weighted, moving)


class SmoothingState:
    """Fixed-size state that summarises the rows of a series processed so far."""

    def __init__(self, smoothing: SmoothingSpec):
        self.smoothing = smoothing
        self.games = 0
        self.seen = np.zeros(smoothing.width)
        self.mean = np.zeros((len(smoothing.decays), smoothing.width))
        self.weight = np.zeros_like(self.mean)
        self.recent = np.full(
            (max(smoothing.windows, default=0), smoothing.moving_width), np.nan
        )

    def advance(self, values: np.ndarray) -> RunningMeans:
        """Update the state with new rows and return the means before each and after the last."""
        not_null = ~np.isnan(values)
        games = self.games + np.arange(len(values) + 1)
        counts = np.concatenate([self.seen[None], not_null]).cumsum(axis=0)
        self.games, self.seen = games[-1], counts[-1]
        return RunningMeans(
            games, counts, self._weighted(values, not_null), self._moving(values)
        )

    def trace(self, values: np.ndarray) -> np.ndarray:
        """Update the state with new rows and return a snapshot after each, in `to_bytes` layout."""
        growth, (max_window, width) = (
            self.smoothing.growth[: len(values) + 1],
            self.recent.shape,
        )
        weights = (
            _weighted_cumsum(self.weight, (~np.isnan(values)).astype(float), growth)
            / growth
        )
        buffer = np.concatenate([self.recent, values[:, values.shape[1] - width :]])
        recent = sliding_window_view(buffer, max_window, axis=0).swapaxes(1, 2)
        means = self.advance(values)
        has_values = means.seen[:, None] > 0
        mean = np.where(has_values, means.weighted, 0)
        weights = np.maximum(weights, _MIN_WEIGHT * has_values)
        fields = means.games, means.seen, mean, weights, recent
        return np.hstack([field.reshape(len(growth), -1) for field in fields])[1:]

    def absorb(self, other: SmoothingState) -> None:
        """Merge in `other`, which must cover the subsequent rows and have started empty."""
        decayed_weight = self._floored(self.weight * self.smoothing.decays**other.games)
        self.weight = decayed_weight + other.weight
        total = self.mean * decayed_weight + other.mean * other.weight
        self.mean = total / np.where(self.weight > 0, self.weight, 1)
        max_window = len(self.recent)
        num_new_rows = min(other.games, max_window)
        self.recent = np.concatenate(
            [self.recent[num_new_rows:], other.recent[max_window - num_new_rows :]]
        )
        self.games, self.seen = self.games + other.games, self.seen + other.seen

    def to_bytes(self) -> bytes:
        fields = [self.games, self.seen, self.mean, self.weight, self.recent]
        return np.concatenate([np.ravel(field) for field in fields]).tobytes()

    @classmethod
    def from_bytes(cls, smoothing: SmoothingSpec, data: bytes) -> SmoothingState:
        state = cls(smoothing)
        flat_values = np.frombuffer(data)
        state.games, offset = int(flat_values[0]), 1
        for field in state.seen, state.mean, state.weight, state.recent:
            field.flat = flat_values[offset : offset + field.size]
            offset += field.size
        return state

    def _weighted(self, values: np.ndarray, not_null: np.ndarray) -> np.ndarray:
        growth = self.smoothing.growth[: len(values) + 1]
        totals = _weighted_cumsum(
            self.mean * self.weight, np.where(not_null, values, 0), growth
        )
        weights = _weighted_cumsum(self.weight, not_null.astype(float), growth)
        with np.errstate(invalid="ignore"):
            means = np.divide(totals, weights, out=totals)
        self.mean = np.where(self.seen > 0, means[-1], 0)
        self.weight = self._floored(weights[-1] / growth[-1])
        return means

    def _moving(self, values: np.ndarray) -> np.ndarray:
        windows, (max_window, width) = self.smoothing.windows, self.recent.shape
        if not windows:
            return np.empty((len(values) + 1, 0, 0))
        rows = np.concatenate(
            [np.full((1, width), np.nan), self.recent, values[:, -width:]]
        )
        self.recent = rows[-max_window:]
        is_null = np.isnan(rows)
        indices = np.arange(len(rows))[:, None]
        sums = np.where(is_null, 0, rows).cumsum(axis=0)
        rows_since_null = indices - np.maximum.accumulate(is_null * indices)
        window_sizes = np.array(windows)
        means = (
            sums[max_window:, None] - sums[indices[max_window:] - window_sizes]
        ) / window_sizes[:, None]
        means[rows_since_null[max_window:, None] < window_sizes[:, None]] = np.nan
        return means

    def _floored(self, weight: np.ndarray) -> np.ndarray:
        return np.maximum(weight, _MIN_WEIGHT * (self.seen > 0))


def _weighted_cumsum(
    initial: np.ndarray, values: np.ndarray, growth: np.ndarray
) -> np.ndarray:
    """Return the cumulative sum of `initial` followed by `values` weighted by `growth`."""
    totals = np.empty((len(growth), *initial.shape))
    totals[0] = initial
    np.multiply(values[:, None], growth[1:], out=totals[1:])
    if initial.size < _WIDE_ROW_THRESHOLD:
        return totals.cumsum(axis=0, out=totals)
    # `cumsum` processes one column at a time; adding whole rows has better CPU cache locality.
    for previous_row, row in pairwise(totals):
        row += previous_row
    return totals
