"""Queries for cleaned games, statistics and betting lines over a data directory's tables."""

from pyspark.sql import DataFrame, SparkSession

from matchframe.functions.numbers import repack_sql, unpack_sql
from matchframe.plans.cleaning import boxscores, games, odds
from matchframe.plans.cleaning.boxscores import OPPONENT_STATISTICS, STATISTICS
from matchframe.sources.csv_files import export_csv
from matchframe.sources.scratch import checkpoint, create_scratch_folder
from matchframe.sources.tables import Tables

_TEAM_GAME_COLUMNS = ["league", "game_id", "team", "season", "game_date"]


def team_game_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two rows per finished game, with current team codes, home flag and result."""
    validated_games = checkpoint(
        games.validate_games(
            games.get_latest_team_boxscores(Tables.at(spark, data_dir))
        )
    )
    export_csv(
        games.filter_rejected_games(validated_games),
        create_scratch_folder(spark, "games-set-aside"),
    )
    return games.to_team_rows(games.filter_valid_games(validated_games)).selectExpr(
        "league",
        "game_id",
        "team",
        "team_id",
        "opponent",
        "season",
        "game_date",
        "matchup",
        "home_game",
        "win",
        "team_score",
        "point_diff",
    )


def game_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per finished game with both final scores."""
    return games.results(games.get_finished_games(Tables.at(spark, data_dir)))


def team_game_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 43 statistics and a completeness flag per team and finished game."""
    extra_fields = ["complete", *STATISTICS]
    team_stats = boxscores.join_team_stats(Tables.at(spark, data_dir))
    team_rows = games.to_team_rows(
        games.filter_valid_games(games.validate_games(team_stats, extra_fields))
    )
    return team_rows.selectExpr(
        *_TEAM_GAME_COLUMNS, *[f"own.{name}" for name in extra_fields]
    )


def pace_adjusted_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return team stats per 100 possessions, with the opponent's in an array ordered by name."""
    team_rows = games.to_team_rows(boxscores.paced_games(Tables.at(spark, data_dir)))
    opp_stats_sql = repack_sql(
        "opp.stats", OPPONENT_STATISTICS, sorted(OPPONENT_STATISTICS)
    )
    return team_rows.selectExpr(
        *_TEAM_GAME_COLUMNS,
        *unpack_sql("own.stats", STATISTICS),
        f"{opp_stats_sql} AS opp_stats",
    )


def spreads_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the books' raw spread strings into one numeric line per side and game."""
    return odds.clean_spreads(Tables.at(spark, data_dir))


def moneylines_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the books' American odds to decimal odds per side and game."""
    return odds.clean_moneylines(Tables.at(spark, data_dir))


def team_game_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's spread and moneyline per game, and whether it covered."""
    tables = Tables.at(spark, data_dir)
    return odds.join_team_lines(games.get_finished_games(tables), tables).selectExpr(
        *_TEAM_GAME_COLUMNS,
        "home_game",
        "win",
        "point_diff",
        "ml",
        "spread",
        "ats_diff",
        "team_covered",
    )


def slate_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one book's numeric lines per fixture, with team codes and decimal odds."""
    tables = Tables.at(spark, data_dir)
    export_csv(
        odds.unpriced_fixtures(tables),
        create_scratch_folder(spark, "unpriced-fixtures"),
    )
    return odds.clean_slate(tables)
