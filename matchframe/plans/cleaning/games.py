"""Build the game log: validate raw rows into finished games and derive each team's result.

Transformations operate on *games*: one row per game with `home` and `away` structs. Lines are
joined to that row once, then `to_team_rows` explodes it into one row per team. This gives each
team its opponent's statistics without a self-join, and every table is read only once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.operators.dedupe import group_by_hashed_key, latest_per_key
from matchframe.operators.series import SeriesSpec, has_oversized_group
from matchframe.plans.cleaning.teams import resolve_teams
from matchframe.sources.schemas import BOXSCORE_KEY, GAME_KEY
from matchframe.sources.tables import Tables

_SIDE_FIELDS = (
    "team_abbreviation AS team",
    "team_id",
    "int(wl = 'W') AS win",
    "pts AS score",
)
_REJECTION_REASON_SQL = """CASE
    WHEN sides = 1 THEN 'one side only'
    WHEN sides > 2 THEN 'more than two sides'
    WHEN unfinished THEN 'not finished'
    WHEN incomplete THEN 'team, matchup, date or points missing'
    WHEN home_sides != 1 THEN 'not one home and one away side'
    WHEN home.team = away.team THEN 'same team on both sides'
END AS reason"""


def get_latest_team_boxscores(tables: Tables) -> DataFrame:
    """Return the latest basic box score per team and game, with current team codes."""
    latest = latest_per_key(tables.boxscores("basic"), BOXSCORE_KEY)
    return resolve_teams(latest, tables.aliases, "team_abbreviation")


def validate_games(
    team_boxscores: DataFrame, extra_fields: Sequence[str] = ()
) -> DataFrame:
    """Aggregate team rows into games, with a rejection `reason` that is null for valid games.

    The SQL expressions in `extra_fields` are added to the `home` and `away` structs.
    """
    team_rows = team_boxscores.selectExpr(
        *GAME_KEY,
        "season",
        "game_date",
        "contains(matchup, 'vs') AS at_home",
        "wl IS NULL AS unfinished",
        "team_abbreviation IS NULL OR matchup IS NULL OR game_date IS NULL OR pts IS NULL AS gap",
        f"struct({', '.join([*_SIDE_FIELDS, *extra_fields])}) AS side",
    )
    games = group_by_hashed_key(team_rows, GAME_KEY).agg(
        F.expr("max(season) FILTER (WHERE at_home) AS season"),
        F.expr("max(game_date) FILTER (WHERE at_home) AS game_date"),
        F.expr("first(side) FILTER (WHERE at_home) AS home"),
        F.expr("first(side) FILTER (WHERE NOT at_home) AS away"),
        F.expr("count(1) AS sides"),
        F.expr("count_if(at_home) AS home_sides"),
        F.expr("bool_or(unfinished) AS unfinished"),
        F.expr("bool_or(gap) AS incomplete"),
    )
    return games.selectExpr(
        *GAME_KEY, "season", "game_date", "home", "away", _REJECTION_REASON_SQL
    )


def filter_valid_games(validated_games: DataFrame) -> DataFrame:
    """Return the games that passed `validate_games`."""
    return validated_games.where("reason IS NULL").drop("reason")


def filter_rejected_games(validated_games: DataFrame) -> DataFrame:
    """Return the key and rejection reason of each game that failed `validate_games`."""
    return validated_games.where("reason IS NOT NULL").select(*GAME_KEY, "reason")


def get_finished_games(tables: Tables) -> DataFrame:
    """Return games with exactly one finished home row and one finished away row."""
    return filter_valid_games(validate_games(get_latest_team_boxscores(tables)))


def explode_team_views(games: DataFrame) -> DataFrame:
    """Explode each game into one row per team, with `own` and `opp` structs."""
    team_views_sql = """inline(array(
        struct(1 AS home_game, home AS own, away AS opp),
        struct(0 AS home_game, away AS own, home AS opp)))"""
    return games.selectExpr("* EXCEPT (home, away)", team_views_sql)


def to_team_rows(games: DataFrame) -> DataFrame:
    """Convert finished games to one row per team, with matchup and result columns."""
    return explode_team_views(games).selectExpr(
        "*",
        "own.team",
        "own.team_id",
        "opp.team AS opponent",
        "concat(own.team, IF(home_game = 1, ' vs. ', ' @ '), opp.team) AS matchup",
        "own.win",
        "own.score AS team_score",
        "try_subtract(own.score, opp.score) AS point_diff",
    )


def game_rows(team_rows: DataFrame) -> DataFrame:
    """Aggregate each game's two team rows into one row with `home` and `away` structs."""
    sides = team_rows.selectExpr(
        *GAME_KEY, f"struct(* EXCEPT ({', '.join(GAME_KEY)})) AS side"
    )
    # Skip map-side aggregation: each game has exactly two rows, usually in different partitions.
    return (
        sides.repartition(*GAME_KEY)
        .groupBy(*GAME_KEY)
        .agg(
            F.expr("first(side) FILTER (WHERE side.home_game = 1) AS home"),
            F.expr("first(side) FILTER (WHERE side.home_game = 0) AS away"),
        )
    )


def results(games: DataFrame) -> DataFrame:
    """Return one flat row per game with both final scores. A tie is not a home win."""
    return games.selectExpr(
        *GAME_KEY,
        "season",
        "game_date",
        "home.team AS home_team",
        "away.team AS away_team",
        "home.score AS home_score",
        "away.score AS away_score",
        "try_subtract(home.score, away.score) AS margin",
        "try_add(home.score, away.score) AS total_points",
        "int(home.score > away.score) AS home_win",
    )


def build_team_series(tables: Tables) -> SeriesSpec:
    """Build the per-team time series spec, split only if a team's game history is oversized."""
    needs_split = has_oversized_group(
        tables.boxscores("basic"), ["league", "team_abbreviation"]
    )
    return SeriesSpec(("league", "team"), split=needs_split)
