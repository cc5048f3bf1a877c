"""Identify missing data to fetch. Fetching itself happens outside this library."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.operators.dedupe import latest_per_key
from matchframe.plans.cleaning.games import get_finished_games, results
from matchframe.plans.cleaning.odds import MARKETS, get_latest_odds
from matchframe.sources.schemas import BOXSCORE_KEY, DETAIL_KINDS, FIXTURE_KEY, GAME_KEY
from matchframe.sources.tables import Tables

# Distinguish real detail rows from the placeholders the source returns before data is available.
_VALIDITY_PREDICATES = {
    "advanced": "nanvl(e_tm_tov_pct, NULL) IS NOT NULL",
    "scoring": "nanvl(pct_uast_fgm, NULL) IS NOT NULL",
    "tracking": "coalesce(nanvl(dist, 0) != 0, false)",
}


def find_detail_gaps(tables: Tables, dates: Sequence[date] = ()) -> DataFrame:
    """List games with no valid team row in each detail table, marked "absent" or "invalid".

    If `dates` is given, list all games on those dates instead, marked "requested".
    """
    basic_df = tables.boxscores("basic")
    if dates:
        requested_df = latest_per_key(basic_df, BOXSCORE_KEY).where(
            F.col("game_date").isin(*dates)
        )
        games = requested_df.select(*GAME_KEY).distinct()
        reason_exprs = [f"'requested' AS {kind}" for kind in DETAIL_KINDS]
    else:
        team_rows = basic_df.select(*BOXSCORE_KEY).distinct()
        for kind, predicate in _VALIDITY_PREDICATES.items():
            grouped = tables.boxscores(kind).groupBy(*BOXSCORE_KEY)
            latest_validity = grouped.agg(
                F.expr(f"max_by({predicate}, ingest_seq) AS {kind}")
            )
            team_rows = team_rows.join(latest_validity, BOXSCORE_KEY, "left")
        games = team_rows.groupBy(*GAME_KEY).agg(
            *[F.max(kind).alias(kind) for kind in DETAIL_KINDS]
        )
        reason_exprs = [
            f"CASE WHEN {kind} IS NULL THEN 'absent' WHEN NOT {kind} THEN 'invalid' END AS {kind}"
            for kind in DETAIL_KINDS
        ]
    return (
        games.selectExpr(*GAME_KEY, *reason_exprs)
        .unpivot(GAME_KEY, list(DETAIL_KINDS), "table_name", "reason")
        .where("reason IS NOT NULL")
        .select("table_name", *GAME_KEY, "reason")
    )


def find_odds_gaps(tables: Tables) -> DataFrame:
    """Count finished games with no raw odds text, by market, league and date."""
    games = results(get_finished_games(tables)).join(
        get_latest_odds(tables), FIXTURE_KEY, "left"
    )
    odds_columns = [
        F.col(f"{market.name}.away").alias(market.name) for market in MARKETS
    ]
    return (
        games.unpivot(["league", "game_date"], odds_columns, "market", "text")
        .where("text IS NULL")
        .groupBy("market", "league", "game_date")
        .agg(F.count("*").alias("missing_games"))
    )


def build_game_calendar(team_rows: DataFrame) -> DataFrame:
    """Summarize the latest basic box scores by league, season, phase and game date."""
    return team_rows.groupBy("league", "season", "season_type", "game_date").agg(
        F.count("*").alias("team_rows"),
        F.count_distinct("game_id").alias("games"),
        F.count_distinct("team_id").alias("teams"),
    )


def build_season_fetch_lists(team_rows: DataFrame) -> dict[str, DataFrame]:
    """List game IDs (for box scores) and dates (for odds pages) by league and season."""
    return {
        "game_ids": team_rows.select("league", "season", "game_id").distinct(),
        "game_dates": team_rows.select("league", "season", "game_date")
        .dropna()
        .distinct(),
    }
