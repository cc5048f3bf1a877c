"""Backfill and refresh the stored odds from the cells of landed odds pages."""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.functions import odds
from matchframe.functions.seasons import ALL_SEASONS, SeasonRange, as_season_label
from matchframe.operators.dedupe import latest_per_key, earliest_per_key
from matchframe.plans.cleaning.odds import MARKETS, Market
from matchframe.plans.cleaning.teams import resolve_teams
from matchframe.plans.ingest.boxscores import LoadMode, write_earliest_records
from matchframe.plans.ingest.gaps import find_odds_gaps
from matchframe.plans.ingest.warehouse import reports, stored, stored_tables
from matchframe.session import run_concurrently
from matchframe.sources.csv_files import export_csv
from matchframe.sources.folders import Folder
from matchframe.sources.schemas import ODDS_KEY
from matchframe.sources.scratch import checkpoint
from matchframe.sources.tables import Tables

_PAGE_COLUMNS = [
    "ingest_seq",
    "landed_at",
    "league",
    "season",
    "gm_date",
    "away_team",
    "home_team",
]
_SIDES = ("away", "home")
_MARKET_NAMES = [market.name for market in MARKETS]
_MARKET_DAY_KEY = ["market", "league", "gm_date"]
_CODED_GAME_KEY = ["league", "gm_date", "away_code", "home_code"]
# A page's `ingest_seq` is not comparable with those in the odds tables. Page rows inherit the value
# of the rows they replace, or use this sentinel, so that only newer odds log rows supersede them.
_UNFETCHED_SENTINEL = "-1L"


def filter_played_pages(
    cells: DataFrame, markets: Sequence[str], period: str
) -> DataFrame:
    """Filter cells to the given markets and betting period, excluding postponed games."""
    is_postponed = F.lower(F.trim("event_status")).eqNullSafe("postponed")
    is_requested = F.col("market").isin(*markets) & (F.col("bet_period") == period)
    return cells.where(is_requested & ~is_postponed)


def extract_full_game_quotes(cells: DataFrame) -> DataFrame:
    """Extract full-game spread and moneyline quotes, joining each side's cells into one string."""
    return filter_played_pages(cells, _MARKET_NAMES, "full").select(
        "market",
        *_PAGE_COLUMNS,
        "away_opener",
        "home_opener",
        *_extract_cells_by_side(F.col("cell_text"), "quotes"),
    )


def adopt(odds_log: DataFrame, market: Market, warehouse: Folder) -> None:
    """Seed a market's table from an existing odds log, keeping the earliest row per game."""
    seed_df = earliest_per_key(odds_log, ODDS_KEY).withColumn("origin", F.lit("stored"))
    stored(warehouse, market.table).insert_absent(seed_df)


def backfill(
    cells: DataFrame, warehouse: Folder, seasons: SeasonRange = ALL_SEASONS
) -> None:
    """Insert missing games into the spread and moneyline tables from each game's earliest page."""
    quotes = extract_full_game_quotes(seasons.select(cells))

    def load(market: Market) -> None:
        earliest_df = earliest_per_key(_to_market_schema(quotes, market), ODDS_KEY)
        metadata_columns = {
            "ingest_seq": F.expr(_UNFETCHED_SENTINEL),
            "origin": F.lit("landed"),
        }
        stored(warehouse, market.table).insert_absent(
            earliest_df.withColumns(metadata_columns)
        )

    run_concurrently(warehouse.spark, load, MARKETS)


def backfill_totals(
    cells: DataFrame, warehouse: Folder, mode: LoadMode = "append"
) -> None:
    """Store the opening and closing total points lines from each game's earliest page."""
    lines = filter_played_pages(cells, ["total"], "full").select(
        *_PAGE_COLUMNS,
        odds.extract_opening_total_line(F.col("away_opener")).alias("opening_line"),
        odds.extract_closing_total_line(F.col("cell_text")).alias("closing_line"),
    )
    parsed_columns = {
        "season": as_season_label(F.col("season")),
        "opening_total": odds.parse_total_points(F.col("opening_line")),
        "closing_total": odds.parse_total_points(F.col("closing_line")),
    }
    write_earliest_records(
        stored(warehouse, "totals"), lines.withColumns(parsed_columns), mode
    )


def load_first_halves(cells: DataFrame, warehouse: Folder) -> None:
    """Upsert first-half odds and quarter scores from the latest pages, then export each market."""
    table = stored(warehouse, "first_half_odds")
    table.upsert(
        filter_played_pages(cells, _MARKET_NAMES, "1H").select(
            "market",
            *_PAGE_COLUMNS,
            *_extract_cells_by_side(F.translate("cell_text", "[]", ""), "quotes"),
            *_extract_cells_by_side(F.col("scoreboard_text"), "scoreboard"),
        )
    )
    df = table.read()
    for name in _MARKET_NAMES:
        export_csv(
            df.where(F.col("market") == name), reports(warehouse) / f"first_half_{name}"
        )


def refresh_odds(
    tables: Tables, warehouse: Folder, dates: Sequence[date] = ()
) -> DataFrame:
    """Reload all games from `odds_cells` for `dates` or, by default, dates with a missing line.

    A reloaded game replaces all its existing rows, whichever team aliases they use. A market with
    no stored table is initialized from its input table. Dates with no page are written to a report.
    Returns the reloaded games, with team codes and `row_action`.
    """
    missing_tables = [
        market.table
        for market in MARKETS
        if not stored(warehouse, market.table).exists()
    ]
    run_concurrently(
        warehouse.spark,
        lambda name: stored(warehouse, name).replace(tables[name]),
        missing_tables,
    )

    reload_days = checkpoint(
        _find_days_to_reload(stored_tables(warehouse, tables), dates)
    )
    pages = extract_full_game_quotes(tables["odds_cells"]).join(
        reload_days, _MARKET_DAY_KEY, "left_semi"
    )
    latest_pages = checkpoint(
        latest_per_key(
            _add_home_away_codes(pages, tables.aliases), ["market", *_CODED_GAME_KEY]
        )
    )
    unmatched_days = reload_days.join(latest_pages, _MARKET_DAY_KEY, "left_anti")
    export_csv(unmatched_days, reports(warehouse) / "odds_days_without_page")
    load = partial(_upsert_market_odds, latest_pages, tables.aliases, warehouse)
    return reduce(DataFrame.union, run_concurrently(warehouse.spark, load, MARKETS))


def _upsert_market_odds(
    pages: DataFrame, aliases: DataFrame, warehouse: Folder, market: Market
) -> DataFrame:
    table = stored(warehouse, market.table)
    games = pages.where(F.col("market") == market.name)
    existing_df = _add_home_away_codes(
        table.read().select("ingest_seq", *ODDS_KEY), aliases
    )
    stale_df = checkpoint(existing_df.join(games, _CODED_GAME_KEY, "left_semi"))
    replaced_seqs = stale_df.groupBy(*_CODED_GAME_KEY).agg(
        F.max("ingest_seq").alias("replaced_seq")
    )
    games = games.join(replaced_seqs, _CODED_GAME_KEY, "left")
    updates_df = games.withColumn(
        "ingest_seq", F.expr(f"coalesce(replaced_seq, {_UNFETCHED_SENTINEL})")
    )
    table.swap(stale_df.select(*ODDS_KEY), _to_market_schema(updates_df, market))
    return games.selectExpr(
        *_MARKET_DAY_KEY,
        "away_code AS away_team",
        "home_code AS home_team",
        "season",
        "away_quotes",
        "home_quotes",
        "IF(replaced_seq IS NULL, 'inserted', 'replaced') AS row_action",
    )


def _find_days_to_reload(tables: Tables, dates: Sequence[date]) -> DataFrame:
    if not dates:
        return find_odds_gaps(tables).selectExpr(
            "market", "league", "game_date AS gm_date"
        )
    boxscore_days = tables.boxscores("basic").selectExpr(
        "league", "game_date AS gm_date"
    )
    all_days = boxscore_days.union(tables["odds_cells"].select("league", "gm_date"))
    market_column = F.explode(F.lit(_MARKET_NAMES)).alias("market")
    return (
        all_days.where(F.col("gm_date").isin(*dates))
        .distinct()
        .select(market_column, "*")
    )


def _add_home_away_codes(games: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add home and away team codes, preserving the raw team names from the page."""
    with_codes = games.selectExpr(
        "*", "away_team AS away_code", "home_team AS home_code"
    )
    return resolve_teams(with_codes, aliases, "away_code", "home_code")


def _to_market_schema(quotes: DataFrame, market: Market) -> DataFrame:
    return quotes.where(F.col("market") == market.name).selectExpr(
        *_PAGE_COLUMNS,
        *[f"{side}_opener AS {side}_opening_{market.suffix}" for side in _SIDES],
        *[f"{side}_quotes AS {side}_{market.suffix}" for side in _SIDES],
    )


def _extract_cells_by_side(text: Column, suffix: str) -> list[Column]:
    return [
        odds.extract_side_cells(text, side).alias(f"{side}_{suffix}") for side in _SIDES
    ]
