import numpy as np
import pandas as pd
import pytest

from matchframe.operators.smoothing import (
    SmoothingState,
    RunningMeans,
    SmoothingSpec,
    span_decay,
)

SMOOTHING = SmoothingSpec(
    3, np.array([[span_decay(2)], [span_decay(20)], [1.0]]), (2, 9), 2
)


def compute_prior_means(
    smoothing: SmoothingSpec, values: np.ndarray, state: SmoothingState | None = None
) -> RunningMeans:
    state, chunk_size = state or SmoothingState(smoothing), smoothing.chunk_rows
    chunk_means = [
        state.advance(values[start : start + chunk_size])
        for start in range(0, len(values), chunk_size)
    ]
    return RunningMeans(
        *[
            np.concatenate([chunk[:-1] for chunk in field_chunks])
            for field_chunks in zip(*chunk_means, strict=True)
        ]
    )


def make_values_with_gaps(num_rows: int) -> np.ndarray:
    rng = np.random.default_rng(num_rows)
    values = 100 + 10 * rng.normal(size=(num_rows, 3))
    values[rng.random(values.shape) < 0.1] = np.nan
    values[:5, 0] = np.nan
    return values


def test_null_adds_no_weight_but_decays_earlier_values():
    values = np.array([[10.0], [20], [np.nan], [40], [50], [30]])
    means = compute_prior_means(
        SmoothingSpec(1, np.array([[span_decay(5)]]), (2,), 1), values
    )
    np.testing.assert_allclose(
        means.weighted.ravel(), [np.nan, 10, 16, 16, 29.787234, 39.142857]
    )
    np.testing.assert_allclose(
        means.moving.ravel(), [np.nan, np.nan, 15, np.nan, np.nan, 45]
    )
    assert means.seen.ravel().tolist() == [0, 1, 2, 2, 3, 4]


def test_long_series_matches_pandas():
    values = make_values_with_gaps(20_000)
    pdf = pd.DataFrame(values)
    means = compute_prior_means(SMOOTHING, values)
    weighted_windows = [pdf.ewm(span=2), pdf.ewm(span=20), pdf.expanding()]
    for i, window in enumerate(weighted_windows):
        np.testing.assert_allclose(
            means.weighted[:, i], window.mean().shift(), rtol=1e-12
        )
    for i, window_size in enumerate(SMOOTHING.windows):
        expected = pdf[[1, 2]].rolling(window_size).mean().shift()
        np.testing.assert_allclose(means.moving[:, i], expected, rtol=1e-12)


def test_weighted_mean_is_preserved_across_long_null_runs():
    values = np.full((6000, 3), np.nan)
    values[0], values[-2] = 7, 9
    weighted = compute_prior_means(SMOOTHING, values).weighted[:, :, 0]
    np.testing.assert_allclose(weighted[-2:], [[7, 7, 7], [9, 9, 8]])


@pytest.mark.parametrize("cuts", [(1, 2), (40, 43), (100, 300)])
def test_merged_slice_states_match_full_series(cuts):
    values = make_values_with_gaps(400)
    first, second, rest = np.split(values, cuts)
    merged_state = SmoothingState(SMOOTHING)
    second_state = SmoothingState(SMOOTHING)
    compute_prior_means(SMOOTHING, first, merged_state)
    compute_prior_means(SMOOTHING, second, second_state)
    merged_state.absorb(SmoothingState.from_bytes(SMOOTHING, second_state.to_bytes()))
    full_means = compute_prior_means(SMOOTHING, values)
    for actual, expected in zip(
        compute_prior_means(SMOOTHING, rest, merged_state), full_means, strict=True
    ):
        np.testing.assert_allclose(actual, expected[cuts[1] :], rtol=1e-12)


def test_rejects_span_of_one():
    with pytest.raises(ValueError, match="spans must be above 1"):
        SmoothingSpec(1, np.array([[span_decay(1)]]))
