"""Team form across seasons: smoothed statistics, efficiency ratios and recent record.

Training rows, fixtures and each team's current state share the same smoothing and formulas, which
prevents training-serving skew.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.operators import scan
from matchframe.operators.arrays import from_matrix
from matchframe.operators.dedupe import first_per_key
from matchframe.operators.series import SeriesSpec
from matchframe.operators.smoothing import (
    SmoothingState,
    RunningMeans,
    SmoothingSpec,
    span_decay,
)
from matchframe.plans.cleaning.boxscores import (
    OPPONENT_STATISTICS,
    STATISTICS,
    paced_games,
    scale_per_100_possessions,
    unpaced_games,
)
from matchframe.plans.cleaning.games import to_team_rows
from matchframe.plans.cleaning.odds import join_team_lines
from matchframe.plans.features.ratios import (
    RATIOS,
    compute_efficiency_ratios,
    compute_pie,
)
from matchframe.session import MAX_GROUP_ROWS, setting
from matchframe.sources.tables import Tables

SPANS = (5, 10, 20)

_SMOOTHED_STATS = [*STATISTICS, *OPPONENT_STATISTICS, "avg_ats_diff"]
_RATE_STATS = ["win_pct", "cover_pct"]
_RATIO_STATS = [*[name for ratio in RATIOS for name in (ratio, f"{ratio}_opp")], "pie"]
_TEAM_GAME_COLUMNS = [
    "league",
    "game_id",
    "team",
    "season",
    "game_date",
    "true AS played",
]
_STATE_BATCH_SIZE = 1_000
_MAX_LEAGUE_ROWS = 200_000

FORM_FEATURES = [
    f"{name}_l{span}" for span in SPANS for name in (*_SMOOTHED_STATS, *_RATE_STATS)
]
RATIO_FEATURES = [f"{name}_l{span}" for span in SPANS for name in _RATIO_STATS]
SMOOTHING = SmoothingSpec(
    len(_SMOOTHED_STATS) + len(_RATE_STATS),
    span_decay(np.array(SPANS))[:, None],
    SPANS,
    len(_RATE_STATS),
)


def build_form_inputs(tables: Tables, *extra_columns: str) -> DataFrame:
    """Return team rows for complete games, with the values to smooth and any `extra_columns`.

    The values are the team's statistics, the opponent's and the outcome, before pace adjustment.
    """
    return _build_input_values(unpaced_games(tables), tables, extra_columns)


def build_pace_adjusted_inputs(tables: Tables, *extra_columns: str) -> DataFrame:
    """Like `build_form_inputs`, but pace-adjusted, as `SMOOTHING` expects."""
    return _build_input_values(paced_games(tables), tables, extra_columns)


def build_ratio_inputs(tables: Tables) -> DataFrame:
    """Like `build_form_inputs`, but skip reading the odds, which `RATIO_FEATURES` do not need."""
    return to_team_rows(unpaced_games(tables)).selectExpr(
        *_TEAM_GAME_COLUMNS,
        "concat(own.stats, opp.stats, array(NULL, double(win), NULL)) AS `values`",
    )


def build_form_features(
    rows: DataFrame,
    team_series: SeriesSpec,
    feature_names: Sequence[str],
    view_transform: scan.ViewTransform = scan.before_each_row,
    all_or_nothing: bool = False,
    standard_ts_pct: bool = False,
) -> DataFrame:
    """Pack the named form features, ratio features or columns of `rows` into `features`.

    `rows` comes from `build_form_inputs`. With `all_or_nothing`, all features are null if any is,
    even one not requested. `standard_ts_pct` is passed to `compute_efficiency_ratios`.
    """

    def compute_features(batch: pa.RecordBatch, means: RunningMeans) -> np.ndarray:
        return _pack_features(
            _map_features_by_name(means, standard_ts_pct),
            batch,
            feature_names,
            all_or_nothing,
        )

    return scan.with_features(
        rows,
        team_series,
        replace(SMOOTHING, prepare=_pace_adjust_values),
        compute_features,
        view_transform,
    )


def find_oversized_seasons(boxscores: DataFrame) -> DataFrame:
    """Find league seasons too large for one task, with the required block count in `_parts`."""
    max_rows = setting(boxscores.sparkSession, MAX_GROUP_ROWS)
    max_teams = scan.MAX_SERIES_PER_BLOCK
    exceeds_team_limit = f"approx_count_distinct(team_abbreviation) > {max_teams}"
    num_blocks = F.expr(
        f"ceil(count(1) / IF({exceeds_team_limit}, {max_teams}, {max_rows})) AS _parts"
    )
    return boxscores.groupBy("league", "season").agg(num_blocks).where("_parts > 1")


def build_season_blocks(
    rows: DataFrame, team_series: SeriesSpec, boxscores: DataFrame
) -> DataFrame:
    """Prepare team rows for `build_game_features`, with each team's start-of-season history.

    Each league season forms one block, or several if `boxscores` shows it to be oversized.
    """
    # Each oversized season has more than one block of rows, which bounds the broadcast size.
    oversized_seasons = F.broadcast(find_oversized_seasons(boxscores))
    join_keys = ["league", "season"]
    block_expr = f"xxhash64(league, season, pmod(xxhash64(game_id), _parts)) AS {scan.BLOCK_COLUMN}"
    with_blocks = rows.join(oversized_seasons, join_keys, "left").selectExpr(
        "* EXCEPT (_parts)", block_expr
    )
    return _drop_opponent_values(
        scan.with_initial_histories(
            with_blocks, team_series, replace(SMOOTHING, prepare=_pace_adjust_values)
        )
    )


def build_large_league_predicate(boxscores: DataFrame) -> Column | None:
    """Return a predicate matching leagues too large for one block, or None if there are none.

    Only those leagues are collected to the driver, and each accounts for many thousands of rows.
    """
    max_rows = min(_MAX_LEAGUE_ROWS, setting(boxscores.sparkSession, MAX_GROUP_ROWS))
    exceeds_team_limit = (
        f"approx_count_distinct(team_abbreviation) > {scan.MAX_SERIES_PER_BLOCK}"
    )
    league_flags = boxscores.groupBy("league").agg(
        F.expr(f"count(1) > {max_rows} OR {exceeds_team_limit} AS large")
    )
    large_leagues = [league for league, _ in league_flags.where("large").collect()]
    if not large_leagues:
        return None
    is_large = F.col("league").isin(
        [league for league in large_leagues if league is not None]
    )
    return F.when(F.col("league").isNull(), None in large_leagues).otherwise(is_large)


def build_league_blocks(rows: DataFrame) -> DataFrame:
    """Prepare one block per league for `build_game_features`, so no initial history is needed."""
    return (
        _drop_opponent_values(rows)
        .repartition("league")
        .selectExpr("*", f"0 AS {scan.BLOCK_COLUMN}")
    )


def build_game_features(
    blocks: DataFrame,
    team_series: SeriesSpec,
    feature_names: Sequence[str],
    reread: bool = False,
) -> DataFrame:
    """Build one row per game, with `away` and `home` structs and their `features`.

    `blocks` holds any of the seasons from `build_season_blocks`. Each team's features match
    `build_form_features` with `all_or_nothing`. `reread` is passed to `scan.with_pair_features`.
    """

    def compute_features(batch: pa.RecordBatch, means: RunningMeans) -> np.ndarray:
        return _pack_features(
            _map_features_by_name(means, False),
            batch,
            feature_names,
            all_or_nothing=True,
        )

    smoothing = replace(SMOOTHING, prepare=_pace_adjust_pairs)
    games = scan.with_pair_features(
        blocks, team_series, "home_game", smoothing, compute_features, reread
    )
    return games.selectExpr(
        "first.league", "first.game_id", "first AS away", "second AS home", "features"
    )


def build_features_from_states(
    rows: DataFrame, feature_names: Sequence[str], all_or_nothing: bool = False
) -> DataFrame:
    """Like `build_form_features`, but use the `state` column from `scan.with_states`.

    The state is null for teams with no games.
    """
    schema = rows.selectExpr(
        "* EXCEPT (state)", "CAST(NULL AS array<double>) AS features"
    ).schema
    empty_state = SmoothingState(SMOOTHING).to_bytes()

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pa.table(batch).to_batches(_STATE_BATCH_SIZE):
                state_bytes = b"".join(
                    state or empty_state for state in chunk["state"].to_pylist()
                )
                means = SMOOTHING.means_of(
                    np.frombuffer(state_bytes).reshape(chunk.num_rows, -1)
                )
                features = _pack_features(
                    _map_features_by_name(means, False),
                    chunk,
                    feature_names,
                    all_or_nothing,
                )
                yield chunk.drop_columns("state").append_column(
                    "features", from_matrix(features)
                )

    return rows.mapInArrow(process_batches, schema)


def compute_latest_form(
    rows: DataFrame, team_series: SeriesSpec, feature_names: Sequence[str]
) -> DataFrame:
    """Compute each team's features after its latest game, which apply to its next game."""
    post_game_features = build_form_features(
        rows, team_series, feature_names, scan.after_last_row
    )
    return first_per_key(post_game_features, team_series.keys, "games DESC").selectExpr(
        *team_series.keys,
        "games",
        "game_id AS last_game_id",
        "game_date AS last_game_date",
        "features",
    )


def _build_input_values(
    games: DataFrame, tables: Tables, extra_columns: Sequence[str]
) -> DataFrame:
    outcome_expr = "array(ats_diff, double(win), double(coalesce(team_covered, 0)))"
    return join_team_lines(games, tables).selectExpr(
        *_TEAM_GAME_COLUMNS,
        *extra_columns,
        f"concat(own.stats, opp.stats, {outcome_expr}) AS `values`",
    )


def _drop_opponent_values(rows: DataFrame) -> DataFrame:
    # Within a block, each row is adjacent to its opponent's, so it only needs its own statistics.
    outcome_expr = f"slice(`values`, {2 * len(STATISTICS) + 1}, {SMOOTHING.width})"
    team_values_expr = f"concat(slice(`values`, 1, {len(STATISTICS)}), {outcome_expr})"
    return rows.withColumn("values", F.expr(team_values_expr))


def _pace_adjust_values(values: np.ndarray) -> np.ndarray:
    team_stats, opp_stats, outcome = np.hsplit(
        values, [len(STATISTICS), 2 * len(STATISTICS)]
    )
    return np.hstack(
        [
            scale_per_100_possessions(team_stats),
            scale_per_100_possessions(opp_stats),
            outcome,
        ]
    )


def _pace_adjust_pairs(values: np.ndarray) -> np.ndarray:
    team_stats = scale_per_100_possessions(values[:, : len(STATISTICS)])
    outcome = values[:, len(STATISTICS) :]
    return np.hstack([team_stats, team_stats[np.arange(len(team_stats)) ^ 1], outcome])


def _pack_features(
    features_by_name: dict[str, np.ndarray],
    batch: pa.RecordBatch,
    feature_names: Sequence[str],
    all_or_nothing: bool,
) -> np.ndarray:
    packed = np.array(
        [
            features_by_name[name] if name in features_by_name else batch[name]
            for name in feature_names
        ],
        float,
    )
    if all_or_nothing:
        packed[:, np.isnan(sum(features_by_name.values()))] = np.nan
    return packed.T


def _map_features_by_name(
    means: RunningMeans, standard_ts_pct: bool
) -> dict[str, np.ndarray]:
    stats_by_name = dict(zip(_SMOOTHED_STATS, means.weighted.T, strict=False))
    stats_by_name.update(zip(_RATE_STATS, means.moving.T, strict=True))
    team_stats = {name: stats_by_name[name] for name in STATISTICS}
    opp_stats = {name: stats_by_name[f"{name}_opp"] for name in STATISTICS}
    stats_by_name.update(
        compute_efficiency_ratios(team_stats, opp_stats, "pace", standard_ts_pct),
        pie=compute_pie(team_stats, opp_stats),
    )
    for name, ratio in compute_efficiency_ratios(
        opp_stats, team_stats, "pace", standard_ts_pct
    ).items():
        stats_by_name[f"{name}_opp"] = ratio
    return {
        f"{name}_l{span}": column
        for name, columns in stats_by_name.items()
        for span, column in zip(SPANS, columns, strict=True)
    }
