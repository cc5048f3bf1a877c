"""Time series cross-validation. Spark's `CrossValidator` would leak future data into training."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.functions.numbers import to_indicator
from matchframe.operators.blocks import Moments, Period
from matchframe.operators.series import SeriesSpec
from matchframe.sources.schemas import GAME_KEY

FOLD_COUNT = 5

_RANK_ACCURACY = 10_000


@dataclass(frozen=True)
class Folds:
    """Expanding-window folds, each validating on one period and training on all earlier ones."""

    period: Column
    validated: Sequence[Period]

    def usable(self, df: DataFrame) -> list[Period]:
        """Return the sorted validation periods of folds with both training and validation rows."""
        periods = sorted(
            period for (period,) in df.select(self.period).distinct().collect()
        )
        return [period for period in periods[1:] if period in self.validated]

    def training_moments(
        self, period_moments: Mapping[Period, Moments]
    ) -> dict[Period, Moments]:
        """Aggregate per-period moments into the training moments of each usable fold."""
        return {
            period: moments
            for period, moments in accumulate_prior_moments(period_moments).items()
            if period in self.validated
        }

    def describe(self, df: DataFrame, scheme: str) -> DataFrame:
        """Summarize training and validation row counts and dates for every fold, even if empty."""
        period_stats = df.groupBy(self.period.alias("period")).agg(
            F.expr("count(1) size"),
            F.expr("min(game_date) first"),
            F.expr("max(game_date) last"),
        )
        placeholder_df = df.sparkSession.range(1).selectExpr(
            "NULL", "0L", "NULL", "NULL"
        )
        train_filter = "FILTER (WHERE period < held_out)"
        valid_filter = "FILTER (WHERE period = held_out)"
        return (
            period_stats.union(placeholder_df)
            .select(
                "*",
                F.posexplode(F.lit(list(self.validated))).alias("place", "held_out"),
            )
            .groupBy(F.lit(scheme).alias("scheme"), F.expr("place + 1 AS fold_no"))
            .agg(
                F.expr(f"coalesce(sum(size) {train_filter}, 0) AS train_rows"),
                F.expr(f"coalesce(sum(size) {valid_filter}, 0) AS valid_rows"),
                F.expr(f"max(last) {train_filter} AS train_end"),
                F.expr(f"min(first) {valid_filter} AS valid_start"),
                F.expr(f"max(last) {valid_filter} AS valid_end"),
            )
        )


def accumulate_prior_moments(
    period_moments: Mapping[Period, Moments],
) -> dict[Period, Moments]:
    """Map each period except the first to the cumulative moments of all earlier periods."""
    periods = sorted(period_moments)
    return dict(
        zip(
            periods[1:],
            accumulate(period_moments[period] for period in periods[:-1]),
            strict=True,
        )
    )


def build_season_folds(test_season: str, num_folds: int = FOLD_COUNT) -> Folds:
    """Build folds that validate on each of the `num_folds` seasons before `test_season`."""
    test_year = int(test_season[:4])
    seasons = [
        f"{year}-{(year + 1) % 100:02d}"
        for year in range(test_year - num_folds, test_year)
    ]
    return Folds(F.col("season"), seasons)


def build_block_folds(
    df: DataFrame, keys: Sequence[str], num_folds: int = FOLD_COUNT
) -> Folds:
    """Split date-ordered rows into `num_folds + 1` equal blocks, validating on all but the first.

    Only the first row of each block is collected; rows are assigned to blocks by comparison with
    those boundaries.
    """
    sort_columns = ("game_date", *keys)
    row_count = df.count()
    start_positions = [
        row_count - i * (row_count // (num_folds + 1)) + 1
        for i in range(1, num_folds + 1)
    ]
    numbered_df = SeriesSpec(("pool",), sort_columns).numbered(
        df.selectExpr("0 AS pool", *sort_columns), "place"
    )
    boundary_rows = (
        numbered_df.where(F.col("place").isin(start_positions))
        .select(*sort_columns)
        .collect()
    )
    boundary_indicators = [
        to_indicator(
            F.struct(*sort_columns)
            >= F.struct(*[F.lit(row[name]).alias(name) for name in sort_columns])
        )
        for row in boundary_rows
    ]
    return Folds(sum(boundary_indicators, F.lit(0)), range(1, num_folds + 1))


def build_game_folds(df: DataFrame) -> Folds:
    """Apply `build_block_folds` to distinct games so that both rows of a game share a block."""
    return build_block_folds(df.select("game_date", *GAME_KEY).distinct(), GAME_KEY)


def compute_holdout_cutoff(games: DataFrame, test_fraction: float) -> Column:
    """Return the game date after which approximately `test_fraction` of the games were played."""
    cutoff = F.percentile_approx("game_date", 1 - test_fraction, _RANK_ACCURACY)
    return F.lit(games.agg(cutoff).first()[0]).cast("date")


def mark_chronological_holdout(
    games: DataFrame, test_fraction: float = 0.1
) -> DataFrame:
    """Mark roughly the latest `test_fraction` of games as test rows, without splitting a date."""
    return games.withColumn(
        "cutoff_date", compute_holdout_cutoff(games, test_fraction)
    ).selectExpr("*", "IF(game_date <= cutoff_date, 'train', 'test') AS split_name")
