"""Per-season comparison of prediction accuracy for Elo ratings, recent form and the market."""

from functools import partial

from pyspark.sql import DataFrame

from matchframe.plans.cleaning.games import get_finished_games, results
from matchframe.plans.cleaning.odds import clean_moneylines, clean_spreads
from matchframe.plans.features import wide
from matchframe.plans.ratings.jobs import rate_all, get_ratings_table
from matchframe.session import run_concurrently
from matchframe.sources.folders import Folder
from matchframe.sources.schemas import GAME_KEY, ODDS_KEY
from matchframe.sources.store import StoredTable
from matchframe.sources.tables import Tables
from matchframe.sources.views import run_sql

SEASON_REPORT_SQL = """
WITH quoted AS (
    SELECT *
    FROM game_results
    LEFT JOIN (SELECT league, season, gm_date AS game_date, home_team, away_team,
                      home_spread AS quoted_spread FROM spreads_clean)
        USING (league, season, game_date, home_team, away_team)
    LEFT JOIN (SELECT league, season, gm_date AS game_date, home_team, away_team,
                      home_ml AS quoted_ml FROM moneylines_clean)
        USING (league, season, game_date, home_team, away_team)
), picks AS (
    SELECT league, game_id, true AS featured, margin_pred, home_spread,
           IF(home_win_prob > 0.5D, 1, 0) AS elo_pick,
           IF(home_win_pct_l20 >= away_win_pct_l20, 1, 0) AS form_pick,
           IF(home_ml <= away_ml, 1, 0) AS market_pick
    FROM matchup_features_wide LEFT JOIN game_ratings USING (league, game_id)
)
SELECT league, season, count(1) AS games,
       count(quoted_spread) AS with_spread,
       count(quoted_ml) AS with_moneyline,
       count(featured) AS with_features,
       avg(int(elo_pick = home_win)) AS elo_accuracy,
       avg(int(form_pick = home_win)) AS form_accuracy,
       avg(int(market_pick = home_win)) AS market_accuracy,
       avg(abs(margin - margin_pred)) AS elo_mae,
       avg(abs(margin + home_spread)) AS market_mae
FROM quoted LEFT JOIN picks USING (league, game_id)
GROUP BY league, season
"""


def publish_tables(tables: Tables, warehouse: Folder) -> None:
    """Write results, cleaned odds, features and ratings as tables analysts can query by name."""
    cleaned_tables = [
        ("game_results", GAME_KEY, results(get_finished_games(tables))),
        ("spreads_clean", ODDS_KEY, clean_spreads(tables)),
        ("moneylines_clean", ODDS_KEY, clean_moneylines(tables)),
    ]
    jobs = [
        partial(wide.rebuild, tables, wide.feature_table(warehouse)),
        partial(rate_all, tables, get_ratings_table(warehouse)),
    ]
    for name, keys, df in cleaned_tables:
        jobs.append(partial(StoredTable(warehouse / name, keys, "season").replace, df))
    run_concurrently(warehouse.spark, lambda job: job(), jobs)


def build_season_report(warehouse: Folder) -> DataFrame:
    """Report coverage and prediction accuracy by league and season from the published tables.

    Accuracy and error metrics include only games with features, so that all predictors are
    evaluated on the same games.
    """
    return run_sql(warehouse, SEASON_REPORT_SQL)
