"""Feature queries over the games and fixtures in a data directory.

Wide results pack their features into arrays, ordered by feature name.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.functions.numbers import to_indicator, repack_sql, unpack_sql
from matchframe.plans.cleaning.boxscores import (
    OPPONENT_STATISTICS,
    STATISTICS,
    paced_games,
    unpaced_games,
)
from matchframe.plans.cleaning.games import (
    get_finished_games,
    to_team_rows,
    build_team_series,
)
from matchframe.plans.cleaning.odds import clean_slate
from matchframe.plans.features import (
    differences,
    forecasts,
    form,
    league,
    schedule,
    season,
    wide,
)
from matchframe.sources.schemas import FIXTURE_KEY, GAME_KEY
from matchframe.sources.scratch import checkpoint, create_scratch_folder
from matchframe.sources.store import StoredTable
from matchframe.sources.tables import Tables

_TEAM_GAME_KEY = ["league", "game_id", "team"]


def team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's exponentially weighted pre-game form for spans of 5, 10 and 20 games."""
    tables = Tables.at(spark, data_dir)
    feature_names = sorted(form.FORM_FEATURES)
    rows = form.build_form_features(
        form.build_form_inputs(tables), build_team_series(tables), feature_names
    )
    return rows.select(*_TEAM_GAME_KEY, "features")


def efficiency_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rebounding, shooting, passing and impact ratios from each team's smoothed counts."""
    tables = Tables.at(spark, data_dir)
    rows = form.build_form_features(
        form.build_ratio_inputs(tables), build_team_series(tables), form.RATIO_FEATURES
    )
    return rows.selectExpr(
        *_TEAM_GAME_KEY, *unpack_sql("features", form.RATIO_FEATURES)
    )


def latest_team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's form and ratios after its most recent game."""
    tables = Tables.at(spark, data_dir)
    feature_names = sorted([*form.FORM_FEATURES, *form.RATIO_FEATURES])
    return form.compute_latest_form(
        form.build_form_inputs(tables), build_team_series(tables), feature_names
    )


def season_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's season-to-date record and smoothed form, with a five-game warm-up."""
    tables = Tables.at(spark, data_dir)
    scalar_features = [
        *season.TEAM_FORM_FEATURES,
        "team_covered_opp",
        *season.RECORD_FEATURES,
    ]
    rows = season.build_season_features(
        season.build_season_inputs(season.get_rated_games(tables), tables),
        build_team_series(tables),
        [*scalar_features, *sorted(season.OPPONENT_FORM_FEATURES)],
        season.Fading(warm_up=5),
    )
    columns = unpack_sql("features", scalar_features)
    opp_features_expr = f"slice(features, {len(scalar_features) + 1}, {len(season.OPPONENT_FORM_FEATURES)}) AS opp_features"
    columns.insert(len(season.TEAM_FORM_FEATURES), opp_features_expr)
    return rows.selectExpr(*_TEAM_GAME_KEY, *columns)


def rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unweighted means over each team's last ten games of the season, current included."""
    return season.compute_rolling_form(Tables.at(spark, data_dir))


def season_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's season totals before every game, with its cumulative wins and covers."""
    return season.compute_running_totals(Tables.at(spark, data_dir))


def league_daily_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each league's season-to-date means as of the start of every game day."""
    averages = league.compute_league_averages(paced_games(Tables.at(spark, data_dir)))
    column_names = [f"{name}_la" for name in STATISTICS]
    return averages.selectExpr(
        *league.LEAGUE_DAY_KEY, *unpack_sql("averages", column_names)
    )


def league_relative_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return smoothed team and opponent statistics relative to that day's league average."""
    tables = Tables.at(spark, data_dir)
    rows = league.compute_relative_form(
        checkpoint(unpaced_games(tables)), build_team_series(tables)
    )
    return _select_team_and_opponent_features(rows, "rel")


def one_step_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's pace-adjusted points with three forecasts based on its earlier games."""
    tables = Tables.at(spark, data_dir)
    return forecasts.compute_one_step_forecasts(
        paced_games(tables), build_team_series(tables), "pts", window=10
    )


def smoothing_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each statistic's forecast error for every method and window from 10 to 82 games."""
    tables = Tables.at(spark, data_dir)
    sweep = forecasts.smoothing_sweep(paced_games(tables), build_team_series(tables))
    return forecasts.export_sweep(sweep, create_scratch_folder(spark, "sweep"))


def best_smoothing_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the smoothing method and window with the lowest forecast error for each statistic."""
    tables = Tables.at(spark, data_dir)
    sweep = forecasts.smoothing_sweep(paced_games(tables), build_team_series(tables))
    return forecasts.select_best_windows(sweep)


def tuned_span_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each statistic smoothed with the span that minimizes its forecast error."""
    tables = Tables.at(spark, data_dir)
    games = checkpoint(paced_games(tables))
    team_series = build_team_series(tables)
    sweep = forecasts.export_sweep(
        forecasts.smoothing_sweep(games, team_series),
        create_scratch_folder(spark, "sweep"),
    )
    spans = forecasts.select_best_spans(sweep)
    return _select_team_and_opponent_features(
        forecasts.smooth_matchups(games, team_series, spans), "ewma"
    )


def matchup_features_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main feature table: one row per game with both teams' pre-game form."""
    table = wide.feature_table(create_scratch_folder(spark, "warehouse"))
    wide.rebuild(Tables.at(spark, data_dir), table)
    return wide.read_packed(table)


def matchup_features_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two mirrored rows per game with team-minus-opponent season form and Elo ratings."""
    table = differences.get_feature_table(create_scratch_folder(spark, "warehouse"))
    differences.rebuild_feature_table(Tables.at(spark, data_dir), table)
    return differences.read_packed(table)


def _select_team_and_opponent_features(rows: DataFrame, suffix: str) -> DataFrame:
    team_features = [f"{name}_{suffix}" for name in STATISTICS]
    opp_features = [f"{name}_{suffix}" for name in OPPONENT_STATISTICS]
    opp_features_expr = repack_sql(
        "features", [*team_features, *opp_features], sorted(opp_features)
    )
    return rows.selectExpr(
        *_TEAM_GAME_KEY,
        *unpack_sql("features", team_features),
        f"{opp_features_expr} AS opp_features",
    )
