"""Build the 43 statistics per team and game from the four box score tables.

Percentages are converted back to counts, because only counts can be averaged across games.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.functions.numbers import all_present_sql, finite_sql, pack_sql
from matchframe.operators.dedupe import latest_per_key_and_log, stack
from matchframe.plans.cleaning.games import validate_games, filter_valid_games
from matchframe.plans.cleaning.teams import resolve_teams
from matchframe.sources.schemas import (
    BOXSCORE_KEY,
    BOXSCORE_TABLES,
    DETAIL_KINDS,
    DOUBLE,
    SCHEMAS,
)
from matchframe.sources.tables import Tables

# Statistics grouped by source table. Each derived count is its base column multiplied by the
# scoring share `pct_<count>`.
TWO_POINT_EXPRESSIONS = {
    "fg2m": "try_subtract(fgm, fg3m)",
    "fg2a": "try_subtract(fga, fg3a)",
}
BASIC_STATS = (
    "fg3m fg3a ftm fta oreb dreb reb ast stl blk tov pf pts plus_minus".split()
)
ADVANCED_STATS = "off_rating def_rating net_rating pace poss".split()
TRACKING_STATS = (
    "dist orbc drbc rbc tchs sast ftast passes cfgm cfga ufgm ufga dfgm dfga".split()
)
DERIVED_COUNT_BASES = {
    "pts_2pt_mr": "pts",
    "pts_fb": "pts",
    "pts_off_tov": "pts",
    "pts_paint": "pts",
    "ast_2pm": "fg2m",
    "ast_3pm": "fg3m",
    "uast_2pm": "fg2m",
    "uast_3pm": "fg3m",
}
STATISTICS = [
    *TWO_POINT_EXPRESSIONS,
    *BASIC_STATS,
    *ADVANCED_STATS,
    *TRACKING_STATS,
    *DERIVED_COUNT_BASES,
]
OPPONENT_STATISTICS = [f"{name}_opp" for name in STATISTICS]
ESTIMATED_RATINGS = ["e_off_rating", "e_def_rating", "e_net_rating"]
NOT_PACE_ADJUSTED = {"plus_minus", *ADVANCED_STATS, "dist"}

_PACE_ADJUSTED_MASK = tuple(name not in NOT_PACE_ADJUSTED for name in STATISTICS)
_MEASURES_BY_TABLE = {
    "basic": BASIC_STATS,
    "advanced": [*ADVANCED_STATS, *ESTIMATED_RATINGS, "pie"],
    "scoring": [f"pct_{name}" for name in DERIVED_COUNT_BASES],
    "tracking": TRACKING_STATS,
}


def join_team_stats(tables: Tables, details: Sequence[str] = DETAIL_KINDS) -> DataFrame:
    """Return the latest statistics per team and game from the basic and `details` tables.

    `complete` is true when the row exists in each of these tables with no null in any column.
    """
    metadata_columns = ["season", "game_date", "team_abbreviation", "matchup", "wl"]
    two_point_exprs = [
        f"{expr} AS {name}" for name, expr in TWO_POINT_EXPRESSIONS.items()
    ]
    sources = {kind: _select_measures(tables, kind) for kind in details}
    sources["basic"] = _select_measures(
        tables, "basic", *metadata_columns, *two_point_exprs
    )
    latest = latest_per_key_and_log(stack(sources, BOXSCORE_KEY), BOXSCORE_KEY, sources)
    flattened = latest.where("basic IS NOT NULL").selectExpr(
        *BOXSCORE_KEY, *map("{}.*".format, sources)
    )
    team_stats = resolve_teams(
        flattened.drop("ingest_seq"), tables.aliases, "team_abbreviation"
    )
    is_complete_sql = " AND ".join(f"{kind}_filled" for kind in sources)
    return team_stats.selectExpr(
        "*",
        f"coalesce({is_complete_sql}, false) AS complete",
        *[
            f"try_cast({base} * pct_{name} AS int) AS {name}"
            for name, base in DERIVED_COUNT_BASES.items()
        ],
    )


def paced_games(tables: Tables) -> DataFrame:
    """Return games with complete data for both teams, with `stats` per 100 possessions."""
    return _build_complete_games(
        tables, _per_100_possessions_sql(pack_sql(STATISTICS), "pace")
    )


def unpaced_games(tables: Tables) -> DataFrame:
    """Return `paced_games` with raw `stats`, for tasks to pass to `scale_per_100_possessions`.

    Whole numbers compress better than the scaled values, which reduces shuffle size.
    """
    return _build_complete_games(tables, pack_sql(STATISTICS))


def adjust_for_pace(games: DataFrame) -> DataFrame:
    """Scale the output of `unpaced_games` to per 100 possessions, matching `paced_games`."""

    def adjust_side(side: str) -> Column:
        stats_sql = _per_100_possessions_sql(
            f"{side}.stats", f"{side}.stats[{STATISTICS.index('pace')}]"
        )
        return F.col(side).withField("stats", F.expr(stats_sql))

    return games.withColumns({side: adjust_side(side) for side in ("home", "away")})


def scale_per_100_possessions(stats: np.ndarray) -> np.ndarray:
    """Scale `stats` rows from `unpaced_games` to match `paced_games`, using NaN for null."""
    pace = stats[:, [STATISTICS.index("pace")]]
    return np.where(
        _PACE_ADJUSTED_MASK, 100 * stats / np.where(pace == 0, np.nan, pace), stats
    )


def _per_100_possessions_sql(stats_sql: str, pace_sql: str) -> str:
    # Use zip_with: 43 separate divisions generate a method too large for the JVM to compile.
    return f"""zip_with({stats_sql}, array{_PACE_ADJUSTED_MASK},
        (amount, adjusted) -> IF(adjusted, try_divide(100 * amount, {pace_sql}), amount))"""


def _build_complete_games(tables: Tables, stats_sql: str) -> DataFrame:
    games = filter_valid_games(
        validate_games(join_team_stats(tables), ["complete", f"{stats_sql} AS stats"])
    )
    return games.where("home.complete AND away.complete")


def _select_measures(tables: Tables, kind: str, *extra_exprs: str) -> DataFrame:
    """Project a table to its measures and a row completeness flag before any shuffle."""
    schema = SCHEMAS[BOXSCORE_TABLES[kind]]
    measure_exprs = [
        f"{finite_sql(name)} AS {name}" if schema[name].dataType == DOUBLE else name
        for name in _MEASURES_BY_TABLE[kind]
    ]
    return tables.boxscores(kind).selectExpr(
        *BOXSCORE_KEY,
        "ingest_seq",
        *measure_exprs,
        *extra_exprs,
        f"{all_present_sql(schema)} AS {kind}_filled",
    )
