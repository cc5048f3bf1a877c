"""Game and cover feature matrices, split chronologically into training and test sets."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.functions.numbers import gapless_sql, pack_sql, repack_sql
from matchframe.operators.blocks import MatrixBlocks, Moments, Period, task_count
from matchframe.plans.features import differences, wide
from matchframe.plans.features.differences import DIFFERENCE_FEATURES, PRE_GAME_FEATURES
from matchframe.plans.models.scaling import Scaling, compute_scale_factors
from matchframe.sources.schemas import GAME_KEY
from matchframe.sources.scratch import Staged, dropping_shuffles
from matchframe.sources.tables import Tables

GAME_TEST_SEASON = "2021-22"
COVER_TEST_SEASON = "2016-17"
SCORE_LABELS = ["home_team_score", "away_team_score"]
GAME_LABELS = [*SCORE_LABELS, "home_point_diff", "home_wl"]
GAME_COLUMNS = [
    *GAME_KEY,
    "season",
    "game_date",
    *GAME_LABELS,
    "home_spread",
    "features",
]
COVER_KEY = [*GAME_KEY, "team"]
COVER_FEATURES = sorted([*DIFFERENCE_FEATURES, *PRE_GAME_FEATURES])


@dataclass(frozen=True)
class Matrix:
    """Labelled rows with `split_name` and raw `features`, plus scaling fitted on the training set.

    When used as a context manager, discards its staged table, if any, on exit.
    """

    rows: DataFrame
    keys: Sequence[str]
    scaling: Scaling
    staged: Staged | None = None

    @classmethod
    def split(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        feature_names: Sequence[str],
        is_train: Column,
        is_validation: Column | bool = False,
    ) -> Matrix:
        """Assign splits, stage the rows and fit the scaling on the training set only.

        Rows matching `is_train` form the training set. Remaining rows go to the validation set
        if they match `is_validation`, and to the test set otherwise.
        """
        with dropping_shuffles(rows.sparkSession):
            staged = Staged(_assign_split(rows, is_train, is_validation))
        scaling = Scaling.fit(staged.rows.where("split_name = 'train'"), feature_names)
        return cls(staged.rows, keys, scaling, staged)

    @classmethod
    def over(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        feature_names: Sequence[str],
        is_train: Column,
    ) -> Matrix:
        """Like `split`, but without staging, for rows that are cheap to reread."""
        return cls(
            _assign_split(rows, is_train),
            keys,
            Scaling.fit(rows.where(is_train), feature_names),
        )

    def resplit(self, rows: DataFrame, is_train: Column) -> Matrix:
        """Reassign splits and refit the scaling for a subset of this matrix's rows."""
        scaling = Scaling.fit(rows.where(is_train), self.names)
        return replace(self, rows=_assign_split(rows, is_train), scaling=scaling)

    def fold(self, period: Column, test_period: Period) -> Matrix:
        """Build a fold from the training set: test on `test_period`, train on earlier periods."""
        return self.resplit(
            self.train.where(period <= test_period), period < test_period
        )

    def __enter__(self) -> Matrix:
        return self

    def __exit__(self, *_) -> None:
        if self.staged:
            self.staged.discard()

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    @property
    def names(self) -> Sequence[str]:
        return self.scaling.names

    @property
    def train(self) -> DataFrame:
        return self.rows.where("split_name = 'train'")

    @property
    def test(self) -> DataFrame:
        return self.rows.where("split_name = 'test'")

    def keeping(self, feature_names: Sequence[str]) -> Matrix:
        """Return a matrix with the same rows and only the given features."""
        rows = self.rows.withColumn(
            "features", F.expr(repack_sql("features", self.names, feature_names))
        )
        return replace(self, rows=rows, scaling=self.scaling.keeping(feature_names))

    def train_blocks(
        self, labels: Sequence[str], period: Column | None = None
    ) -> MatrixBlocks:
        """Return the training set as blocks of a constant 1, standardised features and labels."""
        num_partitions = task_count(
            self.spark, self.scaling.rows * len(self.names), effort=2
        )
        return build_design_blocks(
            self.train.coalesce(num_partitions), labels, period, self.scaling
        )

    def train_moments(self) -> Moments | None:
        """Return the moments of the raw training features, or None if the training set is empty."""
        return MatrixBlocks(self.train, F.col("features")).by_period(Moments.of).get(0)


def _assign_split(
    rows: DataFrame, is_train: Column, is_validation: Column | bool = False
) -> DataFrame:
    split_name = (
        F.when(is_train, "train")
        .when(F.lit(is_validation), "validation")
        .otherwise("test")
    )
    return rows.withColumn("split_name", split_name)


def build_design_blocks(
    rows: DataFrame,
    labels: Sequence[str],
    period: Column | None = None,
    scaling: Scaling | None = None,
) -> MatrixBlocks:
    """Build design matrix blocks: a constant 1 for the intercept, then `features`, then labels.

    Features are standardised if `scaling` is provided.
    """
    design_row = F.expr(f"concat(array(1D), features, {pack_sql(labels)})")
    pad_width = (1, len(labels))
    if scaling is None:
        return MatrixBlocks(rows, design_row, period)
    mean = np.pad(scaling.mean, pad_width)
    scale = np.pad(
        compute_scale_factors(scaling.deviation), pad_width, constant_values=1
    )
    return MatrixBlocks(rows, design_row, period, lambda block: (block - mean) * scale)


def game_rows(tables: Tables) -> DataFrame:
    """Return games from the main feature table with their labels, spread and model features."""
    return wide.build_wide_features(tables, wide.MODEL_FEATURES).select(*GAME_COLUMNS)


def build_game_matrix(tables: Tables, test_season: str = GAME_TEST_SEASON) -> Matrix:
    """Build the feature matrix for score and win models, holding out `test_season` onwards."""
    rows = wide.build_reusable_features(tables, wide.MODEL_FEATURES).select(
        *GAME_COLUMNS
    )
    return Matrix.over(
        rows, GAME_KEY, wide.MODEL_FEATURES, F.col("season") < test_season
    )


def pack_cover_features(rows: DataFrame) -> DataFrame:
    """Pack `COVER_FEATURES` into `features`, dropping difference rows with missing features."""
    diff_exprs = {
        name: f"diffs[{index}]" for index, name in enumerate(DIFFERENCE_FEATURES)
    }
    features_sql = pack_sql(diff_exprs.get(name, name) for name in COVER_FEATURES)
    complete_df = rows.where(
        f"{gapless_sql('diffs')} AND spread IS NOT NULL AND ml IS NOT NULL"
    )
    return complete_df.selectExpr("* EXCEPT (diffs)", f"{features_sql} AS features")


def cover_rows(tables: Tables, reread: bool = False) -> DataFrame:
    """Return both teams' rows for games with betting lines and prior history, excluding pushes."""
    rows = pack_cover_features(
        differences.build_difference_features(tables, reread=reread)
    )
    return rows.where("team_covered IS NOT NULL").selectExpr(
        *COVER_KEY, "season", "game_date", "home_game", "team_covered", "features"
    )


def cover_matrix(tables: Tables, test_season: str = COVER_TEST_SEASON) -> Matrix:
    """Build the feature matrix for cover models, holding out `test_season` onwards."""
    is_train = F.col("season") < test_season
    return Matrix.split(cover_rows(tables), COVER_KEY, COVER_FEATURES, is_train)


def build_unstaged_cover_matrix(tables: Tables, is_train: Column) -> Matrix:
    """Build an unstaged cover matrix for callers that read it only a few times.

    Only the underlying counts are persisted to disk.
    """
    with dropping_shuffles(tables.spark):
        return Matrix.over(
            cover_rows(tables, reread=True), COVER_KEY, COVER_FEATURES, is_train
        )
