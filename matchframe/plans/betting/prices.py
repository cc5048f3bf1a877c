"""Measure the gain from line shopping by settling every pick at two quotes.

The *extreme* quote is used for features and labels, and is the worst quote for a favorite. The
*best* quote is the most favorable one any book offered for the backed side. When books disagree
on the favorite, the extreme quote is a value no book offered and may beat the best quote.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.operators.series import SeriesSpec, has_oversized_group
from matchframe.plans.betting.grading import get_settled_bets
from matchframe.plans.betting.ledgers import FLAT, WINNERS
from matchframe.plans.cleaning import odds
from matchframe.plans.cleaning.odds import MONEYLINE, SPREAD, Market
from matchframe.session import run_concurrently
from matchframe.sources.csv_files import export_csv
from matchframe.sources.folders import Folder
from matchframe.sources.schemas import FIXTURE_KEY
from matchframe.sources.scratch import Staged
from matchframe.sources.tables import Tables

QUOTE_TYPES = ("extreme", "best")

_LEDGER_KEY = ("market", "league", "model_name", "season")
_BET_COLUMNS = [
    "market",
    "league",
    "model_name",
    "game_id",
    "season",
    "game_date",
    "bet_home",
]
_STAKE_SQL = f"IF(market = '{SPREAD.name}', {FLAT.size}, {WINNERS.size})"


def run_line_shopping(tables: Tables, report_folder: Folder) -> DataFrame:
    """Settle the prediction log's picks and export reports of returns and unquoted picks."""
    with Staged(join_picks_to_quotes(tables)) as picks:
        bets = Staged(settle_picks(picks.where("best_line IS NOT NULL"))).rows
        reports = {
            "returns_by_quote": summarize_returns(bets),
            "unquoted_picks": picks.where("best_line IS NULL").select(*_BET_COLUMNS),
        }
        run_concurrently(
            tables.spark,
            lambda name: export_csv(reports[name], report_folder / name),
            reports,
        )
    return bets


def join_picks_to_quotes(tables: Tables) -> DataFrame:
    """Left join spread and moneyline picks on finished games to the backed side's quotes."""
    unpivot_sql = f"""stack(2, '{SPREAD.name}', bet_home, '{MONEYLINE.name}', pick_home)
        AS (market, bet_home)"""
    outcome_exprs = ["double(home_score) - away_score AS margin", "ml_won"]
    picks = get_settled_bets(tables).selectExpr(
        *FIXTURE_KEY, "season", "model_name", "game_id", *outcome_exprs, unpivot_sql
    )
    quotes = _unpivot_sides(odds.clean_spreads(tables), SPREAD)
    quotes = quotes.union(_unpivot_sides(odds.clean_moneylines(tables), MONEYLINE))
    join_keys = ["market", *FIXTURE_KEY, "season", "bet_home"]
    return picks.where("bet_home IS NOT NULL").join(quotes, join_keys, "left")


def settle_picks(picks: DataFrame) -> DataFrame:
    """Compute each pick's profit at both quotes and the model's season-to-date difference."""

    def profit_sql(quote_type: str) -> str:
        cover_margin_sql = f"IF(bet_home = 1, margin, -margin) + {quote_type}_line"
        spread_sql = f"CASE sign({cover_margin_sql}) WHEN 1 THEN {FLAT.payout} WHEN -1 THEN -1D ELSE 0D END"
        moneyline_sql = f"IF(ml_won = 1, {quote_type}_line - 1, -1D)"
        return f"{_STAKE_SQL} * IF(market = '{SPREAD.name}', {spread_sql}, {moneyline_sql}) AS {quote_type}_profit"

    bets = picks.selectExpr(
        *_BET_COLUMNS, "extreme_line", "best_line", *map(profit_sql, QUOTE_TYPES)
    )
    ledger_series = SeriesSpec(
        _LEDGER_KEY, split=has_oversized_group(picks, _LEDGER_KEY)
    )
    gain_sql = "(best_profit - extreme_profit)"
    with_prior_gain = ledger_series.totals_before(bets, {"earlier": gain_sql})
    return with_prior_gain.selectExpr(
        *bets.columns, f"earlier + {gain_sql} AS running_gain"
    )


def summarize_returns(bets: DataFrame) -> DataFrame:
    """Aggregate bets, hit rate (excluding pushes), profit and ROI by market, model, season and quote."""
    profit_columns = [
        F.col(f"{quote_type}_profit").alias(quote_type) for quote_type in QUOTE_TYPES
    ]
    group_keys = ["market", "model_name", "season"]
    return (
        bets.unpivot(group_keys, profit_columns, "quote", "gain")
        .groupBy(*group_keys, "quote")
        .agg(
            F.expr("count(1) AS bets"),
            F.expr("avg(int(nullif(gain, 0) > 0)) AS hit_rate"),
            F.expr("sum(gain) AS profit"),
            F.expr(f"sum(gain) / sum({_STAKE_SQL}) AS roi"),
        )
    )


def _unpivot_sides(lines: DataFrame, market: Market) -> DataFrame:
    unpivot_sql = f"""stack(2, 1, home_{market.suffix}, home_best, 0, away_{market.suffix}, away_best)
        AS (bet_home, extreme_line, best_line)"""
    game_columns = [
        "league",
        "gm_date AS game_date",
        "home_team",
        "away_team",
        "season",
    ]
    return lines.selectExpr(f"'{market.name}' AS market", *game_columns, unpivot_sql)
