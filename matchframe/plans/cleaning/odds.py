"""Parse betting lines for played games and fixtures, and derive labels from them."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.functions import odds
from matchframe.operators.dedupe import latest_per_key, latest_per_key_and_log, stack
from matchframe.plans.cleaning.games import to_team_rows
from matchframe.plans.cleaning.teams import resolve_teams
from matchframe.sources.schemas import FIXTURE_KEY
from matchframe.sources.tables import Tables

DEFAULT_BOOK = "larkspur"
SIDES = ("home", "away")
SLATE_LINE_COLUMNS = [
    "home_spread",
    "away_spread",
    "ou",
    "home_moneyline",
    "away_moneyline",
]

_ODDS_GAME_KEY = ["league", "gm_date", "home_team", "away_team"]


@dataclass(frozen=True)
class Market:
    """A betting market and its source table, whose raw quote columns end in `_<suffix>`."""

    name: str
    table: str
    suffix: str
    parse: Callable[[Column], Column]

    def text(self, side: str) -> Column:
        return F.col(f"{side}_{self.suffix}")


SPREAD = Market("spread", "spreads", "spread", odds.spread_quotes)
MONEYLINE = Market("moneyline", "moneylines", "ml", odds.moneyline_quotes)
MARKETS = (SPREAD, MONEYLINE)


def get_latest_odds(tables: Tables, markets: Sequence[Market] = MARKETS) -> DataFrame:
    """Resolve team codes and return each game's latest row per market as a nullable struct."""
    sources = {
        market.name: tables[market.table].selectExpr(
            "league",
            "gm_date AS game_date",
            "home_team",
            "away_team",
            "ingest_seq",
            "season",
            *[f"{side}_{market.suffix} AS {side}" for side in SIDES],
        )
        for market in markets
    }
    resolved = resolve_teams(
        stack(sources, FIXTURE_KEY), tables.aliases, "home_team", "away_team"
    )
    return latest_per_key_and_log(resolved, FIXTURE_KEY, sources)


def clean_spreads(tables: Tables) -> DataFrame:
    """Return the extreme spread, best spread and book count for both sides of each game."""
    return _parse_quotes(tables, SPREAD).select(
        *_ODDS_GAME_KEY,
        "season",
        *_summarize_quotes_by_side("spread", odds.extreme_quote),
        *_summarize_quotes_by_side("best", odds.best_quote),
        *_summarize_quotes_by_side("books", odds.quote_count),
    )


def clean_moneylines(tables: Tables) -> DataFrame:
    """Return the extreme and best prices as decimal odds for both sides of each game."""
    moneylines = _parse_quotes(tables, MONEYLINE).select(
        "*", *_summarize_quotes_by_side("ml", _extreme_odds)
    )
    return moneylines.select(
        *_ODDS_GAME_KEY,
        "season",
        "home_ml",
        "away_ml",
        *_summarize_quotes_by_side(
            "best",
            lambda prices: odds.best_quote(F.transform(prices, odds.decimal_odds)),
        ),
        F.expr("1 / home_ml AS implied_home_prob"),
        *_summarize_quotes_by_side("books", odds.quote_count),
    )


def join_team_lines(games: DataFrame, tables: Tables) -> DataFrame:
    """Return one row per team and game with `ml`, `spread`, `ats_diff` and label `team_covered`.

    A game has lines only if both markets list it in its season. Both teams' spreads come from
    the home quotes, so the away spread is the negated home spread. `team_covered` is null on a push.
    """
    latest_odds = get_latest_odds(tables).where("spread.season = moneyline.season")
    quote_columns = {
        "spreads": SPREAD.parse(F.col("spread.home")),
        "home_prices": MONEYLINE.parse(F.col("moneyline.home")),
        "away_prices": MONEYLINE.parse(F.col("moneyline.away")),
    }
    market_struct = F.struct(
        odds.extreme_quote(F.col("spreads")).alias("home_spread"),
        _extreme_odds(F.col("home_prices")).alias("home_ml"),
        _extreme_odds(F.col("away_prices")).alias("away_ml"),
    ).alias("market")
    lines = latest_odds.withColumns(quote_columns).select(
        *FIXTURE_KEY, "spread.season", market_struct
    )
    games_with_lines = (
        games.selectExpr("*", "home.team AS home_team", "away.team AS away_team")
        .join(lines, [*FIXTURE_KEY, "season"], "left")
        .drop("home_team", "away_team")
    )
    return (
        to_team_rows(games_with_lines)
        .selectExpr(
            "* EXCEPT (market)",
            "IF(home_game = 1, market.home_ml, market.away_ml) AS ml",
            "IF(home_game = 1, market.home_spread, 0D - market.home_spread) AS spread",
        )
        .selectExpr(
            "*",
            "point_diff + spread AS ats_diff",
            "int(nullif(point_diff + spread, 0) > 0) AS team_covered",
        )
    )


def validate_slate(tables: Tables, book: str = DEFAULT_BOOK) -> DataFrame:
    """Parse one book's lines from each fixture's latest poll, with a `reason` if invalid."""
    resolved = resolve_teams(
        tables["slate_feed"], tables.aliases, "home_team", "away_team"
    )
    book_entry = F.get(F.filter("book_lines", lambda entry: entry["book"] == book), 0)
    latest_polls = latest_per_key(
        resolved.withColumn("entry", book_entry).drop("book_lines"), FIXTURE_KEY
    )
    lines = latest_polls.withColumns(
        {
            **{
                f"{side}_spread": odds.parse_feed_spread(F.col(f"entry.{side}_spread"))
                for side in SIDES
            },
            "ou": odds.parse_feed_number(F.col("entry.ou")),
            **{
                f"{side}_moneyline": odds.decimal_odds(
                    odds.parse_feed_number(F.col(f"entry.{side}_ml"))
                )
                for side in SIDES
            },
        }
    )
    any_missing_sql = " OR ".join(f"{name} IS NULL" for name in SLATE_LINE_COLUMNS)
    reason_sql = f"CASE WHEN entry IS NULL THEN 'not offered' WHEN {any_missing_sql} THEN 'line missing' END"
    return lines.selectExpr(
        *FIXTURE_KEY, *SLATE_LINE_COLUMNS, f"{reason_sql} AS reason"
    )


def clean_slate(tables: Tables, book: str = DEFAULT_BOOK) -> DataFrame:
    """Return the fixtures for which `book` offers a spread, a total and both moneylines."""
    return validate_slate(tables, book).where("reason IS NULL").drop("reason")


def unpriced_fixtures(tables: Tables, book: str = DEFAULT_BOOK) -> DataFrame:
    """Return the fixtures excluded by `clean_slate`, with the rejection reason."""
    return (
        validate_slate(tables, book)
        .where("reason IS NOT NULL")
        .select(*FIXTURE_KEY, "reason")
    )


def _parse_quotes(tables: Tables, market: Market) -> DataFrame:
    quote_columns = {f"{side}_quotes": market.parse(F.col(side)) for side in SIDES}
    latest_odds = get_latest_odds(tables, [market]).selectExpr(
        "*", "game_date gm_date", f"{market.name}.*"
    )
    return latest_odds.withColumns(quote_columns)


def _summarize_quotes_by_side(
    suffix: str, summarize: Callable[[Column], Column]
) -> list[Column]:
    return [
        summarize(F.col(f"{side}_quotes")).alias(f"{side}_{suffix}") for side in SIDES
    ]


def _extreme_odds(prices: Column) -> Column:
    return odds.decimal_odds(odds.extreme_quote(prices))
