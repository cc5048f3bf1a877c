"""Form, rolling means and running totals that reset each season."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.functions.numbers import pack_sql, unpack_sql
from matchframe.operators import scan
from matchframe.operators.series import SeriesSpec
from matchframe.operators.smoothing import RunningMeans, SmoothingSpec
from matchframe.plans.cleaning import boxscores
from matchframe.plans.cleaning.boxscores import STATISTICS
from matchframe.plans.cleaning.games import (
    validate_games,
    filter_valid_games,
    build_team_series,
)
from matchframe.plans.cleaning.odds import join_team_lines
from matchframe.plans.features.ratios import RATIOS, compute_efficiency_ratios
from matchframe.plans.features.schedule import partition_by_season
from matchframe.sources.schemas import GAME_KEY
from matchframe.sources.tables import Tables

_BOXSCORE_STATS = [
    *boxscores.TWO_POINT_EXPRESSIONS,
    *boxscores.BASIC_STATS,
    *boxscores.ESTIMATED_RATINGS,
    "poss",
    "pie",
    *boxscores.DERIVED_COUNT_BASES,
]
_MEASURES = ["record", *_BOXSCORE_STATS, "ats_diff"]
_TEAM_GAME_KEY = ["league", "game_id", "team"]

TEAM_FORM_FEATURES = [f"{name}_team" for name in _MEASURES]
OPPONENT_FORM_FEATURES = [f"{name}_opp" for name in _MEASURES]
RECORD_FEATURES = ["wl_pct", "ats_pct", "avg_spread", "avg_ml", "avg_ats_diff"]
SEASON_RATIOS = [f"{name}_{side}" for name in RATIOS for side in ("team", "opp")]
SMOOTHED_FEATURES = [*TEAM_FORM_FEATURES, *OPPONENT_FORM_FEATURES, "team_covered_opp"]


@dataclass(frozen=True)
class Fading:
    """Weights are multiplied by `decay` per game; a mean is null until it has `warm_up` values."""

    decay: float = 0.9
    warm_up: int = 1


def get_rated_games(tables: Tables) -> DataFrame:
    """Return games with an estimated rating for both teams. Tracking data is not required."""
    team_stats = boxscores.join_team_stats(tables, details=("advanced", "scoring"))
    team_exprs = [
        "e_off_rating IS NOT NULL AS rated",
        f"{pack_sql(_BOXSCORE_STATS)} AS stats",
    ]
    return filter_valid_games(validate_games(team_stats, team_exprs)).where(
        "home.rated AND away.rated"
    )


def build_season_inputs(
    games: DataFrame, tables: Tables, *extra_columns: str
) -> DataFrame:
    """Return team rows of rated games with inputs for `SMOOTHED_FEATURES` and `RECORD_FEATURES`."""
    value_exprs = [
        pack_sql(["win"]),
        "own.stats",
        pack_sql(["ats_diff", "opp.win"]),
        "opp.stats",
        pack_sql(["-ats_diff", "team_covered <=> 0"]),
        pack_sql(["win", "team_covered <=> 1", "spread", "ml", "ats_diff"]),
    ]
    return join_team_lines(games, tables).selectExpr(
        *_TEAM_GAME_KEY,
        "season",
        "game_date",
        "true AS played",
        *extra_columns,
        f"concat({', '.join(value_exprs)}) AS `values`",
    )


def build_season_features(
    rows: DataFrame,
    team_series: SeriesSpec,
    feature_names: Sequence[str],
    decay_config: Fading,
    view_transform: scan.ViewTransform = scan.before_each_row,
) -> DataFrame:
    """Compute the named season features and pack them into `features`.

    Names can come from `SMOOTHED_FEATURES`, `RECORD_FEATURES`, `SEASON_RATIOS` or `rows.columns`.
    """
    return scan.with_features(
        rows,
        partition_by_season(team_series),
        *_build_feature_formulas(feature_names, decay_config),
        view_transform,
    )


def build_game_features(
    rows: DataFrame,
    feature_names: Sequence[str],
    decay_config: Fading,
    reread: bool = False,
) -> DataFrame:
    """Pair played team rows into games, with season features in the `away` and `home` structs.

    Each league season is smoothed as one block and must fit in one task, so both teams are paired
    without shuffling features. `reread` is passed to `scan.with_pair_features`.
    """
    team_series = SeriesSpec(("league", "season", "team"), split=False)
    blocks = rows.selectExpr("*", f"0 AS {scan.BLOCK_COLUMN}")
    games = scan.with_pair_features(
        blocks,
        team_series,
        "home_game",
        *_build_feature_formulas(feature_names, decay_config),
        reread,
    )

    def build_team_struct(column_name: str, start: int) -> Column:
        team_features = F.slice("features", start, len(feature_names))
        return (
            F.col(column_name)
            .withField("features", team_features)
            .dropFields(*GAME_KEY)
        )

    team_structs = build_team_struct("first", 1).alias("away"), build_team_struct(
        "second", len(feature_names) + 1
    ).alias("home")
    return games.select("first.league", "first.game_id", *team_structs)


def compute_rolling_form(
    tables: Tables, window_size: int = 10, min_periods: int = 5
) -> DataFrame:
    """Average each team's last `window_size` games of the season, including the current one."""
    valid_games = filter_valid_games(
        validate_games(boxscores.join_team_stats(tables), STATISTICS)
    )
    rows = _build_team_outcomes(
        valid_games, tables, *[f"own.{name}" for name in STATISTICS]
    )
    mean_exprs = {
        f"{name}_r{window_size}": f"IF(count({name}) {{window}} >= {min_periods}, "
        f"avg({name}) {{window}}, NULL)"
        for name in STATISTICS
    }
    mean_exprs[f"record_l{window_size}"] = "avg(win) {window}"
    mean_exprs[f"record_ats_l{window_size}"] = "avg(covered) {window}"
    rolling_means = partition_by_season(build_team_series(tables)).trailing(
        rows, window_size, mean_exprs
    )
    return rolling_means.selectExpr(*_TEAM_GAME_KEY, *mean_exprs)


def compute_running_totals(tables: Tables) -> DataFrame:
    """Compute each team's pre-game season totals. Wins and covers include the current game."""
    games = boxscores.paced_games(tables)
    rows = _build_team_outcomes(games, tables, *unpack_sql("own.stats", STATISTICS))
    total_columns = {f"{name}_total": name for name in STATISTICS}
    running_totals = partition_by_season(build_team_series(tables)).totals_before(
        rows, {"wins": "win", "covers": "covered", **total_columns}
    )
    return running_totals.selectExpr(
        *_TEAM_GAME_KEY,
        "int(wins + win) AS num_wins",
        "int(covers + covered) AS num_covers",
        *total_columns,
    )


def _build_feature_formulas(
    feature_names: Sequence[str], decay_config: Fading
) -> tuple[SmoothingSpec, Callable[[pa.RecordBatch, RunningMeans], np.ndarray]]:
    """Return a smoothing spec and a function that derives the named features from its means."""
    decays = np.array(
        [[decay_config.decay] * len(SMOOTHED_FEATURES) + [1.0] * len(RECORD_FEATURES)]
    )
    min_periods = np.array(
        [decay_config.warm_up] * len(SMOOTHED_FEATURES) + [1] * len(RECORD_FEATURES)
    )

    def compute_features(batch: pa.RecordBatch, means: RunningMeans) -> np.ndarray:
        masked_means = np.where(means.seen >= min_periods, means.weighted[:, 0], np.nan)
        features_by_name = dict(
            zip([*SMOOTHED_FEATURES, *RECORD_FEATURES], masked_means.T, strict=True)
        )
        team_stats = {name: features_by_name[f"{name}_team"] for name in _MEASURES}
        opp_stats = {name: features_by_name[f"{name}_opp"] for name in _MEASURES}
        for side, stats_pair in ("team", (team_stats, opp_stats)), (
            "opp",
            (opp_stats, team_stats),
        ):
            for name, ratio in compute_efficiency_ratios(
                *stats_pair, tempo="poss"
            ).items():
                features_by_name[f"{name}_{side}"] = ratio
        return np.array(
            [
                features_by_name[name] if name in features_by_name else batch[name]
                for name in feature_names
            ]
        ).T

    return SmoothingSpec(decays.size, decays), compute_features


def _build_team_outcomes(
    games: DataFrame, tables: Tables, *stat_exprs: str
) -> DataFrame:
    return join_team_lines(games, tables).selectExpr(
        *_TEAM_GAME_KEY,
        "season",
        "game_date",
        "win",
        "int(team_covered <=> 1) covered",
        *stat_exprs,
    )
