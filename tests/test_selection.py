"""Compare model inputs, feature screening and feature selection with brute-force NumPy versions."""

import numpy as np
import pytest

from matchframe.plans.models import (
    folds,
    training,
)
from matchframe.plans.models.scaling import Scaling
from tests.builders import SyntheticLeague

LEAGUE = SyntheticLeague()
INPUTS = LEAGUE.standardised[LEAGUE.trains]
YEARS = LEAGUE.years[LEAGUE.trains]
WINS = (LEAGUE.margins > 0)[LEAGUE.trains]
SEASON_SPLITS = [(year > YEARS, year == YEARS) for year in range(2016, 2021)]


@pytest.fixture(scope="module")
def matrix(spark):
    return LEAGUE.matrix(spark)


def make_season_folds() -> folds.Folds:
    return folds.build_season_folds("2021-22")


def make_design_matrix(feature_indices) -> np.ndarray:
    return np.c_[np.ones(len(INPUTS)), INPUTS[:, sorted(feature_indices)]]


def make_block_splits() -> list:
    in_west = np.arange(len(LEAGUE.ids)) % 3 == 0
    reversed_sort_keys = LEAGUE.ids, in_west, LEAGUE.days, LEAGUE.years
    order = np.lexsort([key[LEAGUE.trains] for key in reversed_sort_keys])
    block_size = len(order) // 6
    return [
        (order[: -k * block_size], order[-k * block_size :][:block_size])
        for k in range(5, 0, -1)
    ]


def test_scaling_uses_train_rows_only_and_can_be_saved(matrix, folder):
    matrix.scaling.save(folder)
    scaled_pdf = (
        Scaling.load(folder)
        .apply(matrix.rows)
        .toPandas()
        .set_index("game_id")
        .loc[LEAGUE.ids]
    )
    np.testing.assert_allclose(
        np.stack(scaled_pdf["features"]), LEAGUE.standardised, atol=1e-10
    )


def test_folds_never_train_on_future_data(matrix):
    block_folds = folds.build_block_folds(matrix.train, matrix.keys)
    for scheme, splits in (make_season_folds(), SEASON_SPLITS), (
        block_folds,
        make_block_splits(),
    ):
        fold_summaries = sorted(scheme.describe(matrix.train, "any").collect())
        expected_sizes = [
            (len(YEARS[train]), len(YEARS[valid])) for train, valid in splits
        ]
        assert [
            (fold.train_rows, fold.valid_rows) for fold in fold_summaries
        ] == expected_sizes
        assert all(
            fold.train_end <= fold.valid_start <= fold.valid_end
            for fold in fold_summaries
        )


def test_validation_blocks_are_empty_with_too_few_rows(matrix):
    small_df = matrix.train.orderBy("game_id").limit(5)
    summary_df = folds.build_block_folds(small_df, matrix.keys).describe(
        small_df, "block"
    )
    assert (
        summary_df.select("train_rows", "valid_rows", "valid_end").collect()
        == [(5, 0, None)] * 5
    )


def test_holdout_is_latest_ten_percent_split_on_date_boundary(matrix):
    games = folds.mark_chronological_holdout(matrix.rows.select("game_date")).toPandas()
    (cutoff,) = set(games["cutoff_date"])
    assert (games["game_date"] < cutoff).mean() <= 0.901
    assert (
        (games["split_name"] == "train").mean()
        == (games["game_date"] <= cutoff).mean()
        >= 0.899
    )
