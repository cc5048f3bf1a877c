"""Difference features: two mirrored rows per game with team-minus-opponent form and Elo ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.functions.numbers import pack_sql, unpack_sql
from matchframe.functions.seasons import ALL_SEASONS, SeasonRange
from matchframe.operators import scan
from matchframe.operators.series import SeriesSpec
from matchframe.plans.cleaning.games import (
    explode_team_views,
    game_rows,
    results,
    build_team_series,
)
from matchframe.plans.features import schedule, season
from matchframe.plans.features.fixtures import among_games, fixtures_first
from matchframe.plans.features.form import find_oversized_seasons
from matchframe.plans.features.season import Fading
from matchframe.plans.ratings import elo
from matchframe.sources.folders import Folder
from matchframe.sources.schemas import FIXTURE_KEY, GAME_KEY
from matchframe.sources.scratch import checkpoint
from matchframe.sources.store import StoredTable
from matchframe.sources.tables import Tables

_MAX_REST_DAYS = 8
_FACT_COLUMNS = ["home_game", "point_diff", "win", "team_covered"]
_LEADING_COLUMNS = [*GAME_KEY, "team", "season", "game_date", *_FACT_COLUMNS]
_POST_GAME_RATING_COLUMNS = ["team_rating_n", "opp_rating_n"]
_RATED_GAME_COLUMNS = ["home_team", "away_team", *elo.RATING_COLUMNS, "margin_pred"]

DEFAULT_DECAY_CONFIG = Fading()
DIFFERENCE_FEATURES = sorted(
    f"{name}_diff"
    for name in (
        *season.SMOOTHED_FEATURES,
        *season.RECORD_FEATURES,
        *season.SEASON_RATIOS,
        "rest",
    )
)
PRE_GAME_FEATURES = [
    "team_rating_i",
    "opp_rating_i",
    "team_elo_pred",
    "elo_mov_pred",
    "spread",
    "ml",
]

_BASE_FEATURES = [name.removesuffix("_diff") for name in DIFFERENCE_FEATURES]


def build_difference_features(
    tables: Tables, decay_config: Fading = DEFAULT_DECAY_CONFIG, reread: bool = False
) -> DataFrame:
    """Return one row per team and rated game, with `DIFFERENCE_FEATURES` packed into `diffs`.

    Ratings ending in `_i` are pre-game and those ending in `_n` are post-game. With `reread`,
    the result can be read several times without another shuffle.
    """
    games = checkpoint(season.get_rated_games(tables))
    inputs = season.build_season_inputs(games, tables, *_FACT_COLUMNS, "spread", "ml")
    ratings = elo.replay(results(games), large_leagues=elo.find_large_leagues(tables))
    if find_oversized_seasons(tables.boxscores("basic")).isEmpty():
        paired = _pair_features_by_season(inputs, ratings, decay_config, reread)
    else:
        paired = _pair_features_by_game(
            inputs,
            build_team_series(tables),
            ratings,
            decay_config,
            scan.before_each_row,
        )
        paired = checkpoint(paired) if reread else paired
    return _compute_team_differences(paired).selectExpr(
        *_LEADING_COLUMNS, "diffs", *PRE_GAME_FEATURES, *_POST_GAME_RATING_COLUMNS
    )


def build_slate_features(
    tables: Tables, fixtures: DataFrame, decay_config: Fading = DEFAULT_DECAY_CONFIG
) -> DataFrame:
    """Build both team rows for each of `fixture_games`, treating it as its league's next game."""
    games = checkpoint(season.get_rated_games(tables))
    inputs = among_games(
        season.build_season_inputs(_filter_to_fixture_seasons(fixtures, games), tables),
        fixtures,
    )
    ratings = elo.replay(
        results(games), fixtures=fixtures, large_leagues=elo.find_large_leagues(tables)
    ).where("NOT played")
    team_series = fixtures_first(build_team_series(tables))
    team_diffs = _compute_team_differences(
        _pair_features_by_game(
            inputs, team_series, ratings, decay_config, scan.before_unplayed_rows
        )
    )
    return team_diffs.selectExpr(
        *FIXTURE_KEY, "home_game", "season", "diffs", *PRE_GAME_FEATURES
    )


def get_feature_table(
    warehouse: Folder, name: str = "matchup_features_diff"
) -> StoredTable:
    """Return the season-partitioned difference table. Tasks write sorted rows without a shuffle."""
    keys = [*GAME_KEY, "team"]
    return StoredTable(warehouse / name, keys, "season", keys, dictionaries=False)


def rebuild_feature_table(
    tables: Tables,
    table: StoredTable,
    seasons: SeasonRange = ALL_SEASONS,
    decay_config: Fading = DEFAULT_DECAY_CONFIG,
) -> None:
    """Overwrite `table` with the rows for `seasons`. Ratings still use all earlier seasons."""
    features = seasons.select(build_difference_features(tables, decay_config))
    table.replace(
        features.selectExpr(
            "* EXCEPT (diffs)", *unpack_sql("diffs", DIFFERENCE_FEATURES)
        )
    )


def read_packed(table: StoredTable) -> DataFrame:
    """Read a stored difference table with the output schema of `build_difference_features`."""
    diffs_expr = f"{pack_sql(DIFFERENCE_FEATURES)} AS diffs"
    return table.read().selectExpr(
        *_LEADING_COLUMNS, diffs_expr, *PRE_GAME_FEATURES, *_POST_GAME_RATING_COLUMNS
    )


def _filter_to_fixture_seasons(fixtures: DataFrame, games: DataFrame) -> DataFrame:
    """Keep only games in the fixtures' seasons, since form resets each season."""
    # Safe to broadcast: the number of seasons is bounded by the date range.
    seasons = F.broadcast(fixtures.selectExpr("season AS due").distinct())
    return games.join(seasons, F.expr("season <=> due"), "left_semi")


def _pair_features_by_game(
    rows: DataFrame,
    team_series: SeriesSpec,
    ratings: DataFrame,
    decay_config: Fading,
    view_transform: scan.ViewTransform,
) -> DataFrame:
    """Return rated games with both teams' features. Supports seasons of any size."""
    with_rest = schedule.add_rest_days(
        rows, schedule.partition_by_season(team_series), _MAX_REST_DAYS
    )
    team_features = season.build_season_features(
        with_rest, team_series, _BASE_FEATURES, decay_config, view_transform
    )
    return game_rows(team_features).join(ratings, GAME_KEY)


def _pair_features_by_season(
    rows: DataFrame, ratings: DataFrame, decay_config: Fading, reread: bool
) -> DataFrame:
    """Like `_pair_features_by_game`, but shuffle raw values once. Each season must fit one task."""
    game_ratings = ratings.select(
        *GAME_KEY, "season", F.struct(*_RATED_GAME_COLUMNS).alias("rated")
    )
    combined = rows.unionByName(game_ratings, allowMissingColumns=True).repartition(
        "league", "season"
    )
    # A window reuses the existing partitioning; a join would reshuffle on its join keys.
    ratings_col = F.expr(
        "first(rated, true) OVER (PARTITION BY league, season, game_id)"
    )
    team_rows = combined.withColumn("rated", ratings_col).where("played")
    team_series = SeriesSpec(("league", "season", "team"), split=False)
    with_rest = schedule.add_rest_days(team_rows, team_series, _MAX_REST_DAYS)
    games = season.build_game_features(with_rest, _BASE_FEATURES, decay_config, reread)
    return games.dropna(subset=GAME_KEY).selectExpr("*", "home.rated.*")


def _compute_team_differences(games: DataFrame) -> DataFrame:
    rating_exprs = [
        f"IF(home_game = {home_flag}, home_rating_{timing}, away_rating_{timing}) {side}_rating_{suffix}"
        for side, home_flag in (("team", 1), ("opp", 0))
        for timing, suffix in (("before", "i"), ("after", "n"))
    ]
    return explode_team_views(games).selectExpr(
        *GAME_KEY,
        "home_team",
        "away_team",
        "own.*",
        "zip_with(own.features, opp.features, (ours, theirs) -> ours - theirs) AS diffs",
        *rating_exprs,
        "IF(home_game = 1, home_win_prob, 1 - home_win_prob) AS team_elo_pred",
        "IF(home_game = 1, margin_pred, 0D - margin_pred) AS elo_mov_pred",
    )
