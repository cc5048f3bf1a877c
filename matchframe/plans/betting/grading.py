"""Derive and grade picks. Pushes, unplayed games and missing inputs are graded as null."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.functions.numbers import finite_sql, to_indicator
from matchframe.functions.seasons import season_of
from matchframe.operators.dedupe import latest_per_key
from matchframe.plans.cleaning.games import get_finished_games, results
from matchframe.sources.csv_files import export_csv, read_csv
from matchframe.sources.folders import Folder
from matchframe.sources.schemas import DOUBLE, FIXTURE_KEY, SCHEMAS
from matchframe.sources.tables import Tables

LOG_SCHEMA = SCHEMAS["prediction_log"]
LOG_NUMERIC_COLUMNS = [field.name for field in LOG_SCHEMA if field.dataType == DOUBLE]
PREDICTION_KEY = ["league", "model_name", "game_date", "home_team", "away_team"]
RESULT_COLUMNS = ["game_id", "season", "home_score", "away_score"]
GRADE_COLUMNS = [
    "edge",
    "bet_home",
    "pick_home",
    "bet_over",
    "ats_won",
    "ml_won",
    "total_won",
]
# Averaged cover probabilities in this inclusive range are too close to 0.5 to bet on.
LOW_CONFIDENCE_RANGE = (0.47, 0.53)


def grade_pick(pick: Column, margin: Column) -> Column:
    """Return 1 if a 0/1 pick matches `margin > 0`, 0 if it does not, and null on a push."""
    return F.when(margin != 0, to_indicator((pick == 1) == (margin > 0)))


def build_spread_pick_columns(
    home_score: Column, away_score: Column
) -> dict[str, Column]:
    """Build columns for the predicted `edge` over `home_spread`, the pick and its outcome."""
    edge = F.expr("(home_score_pred - away_score_pred) + home_spread")
    bet_home = to_indicator(edge > 0)
    cover_margin = home_score.cast("double") - away_score + F.col("home_spread")
    return {
        "edge": edge,
        "bet_home": bet_home,
        "ats_won": grade_pick(bet_home, cover_margin),
    }


def get_latest_predictions(log_df: DataFrame) -> DataFrame:
    """Return each model's latest prediction per fixture, replacing NaN and infinities with null."""
    finite_exprs = [f"{finite_sql(name)} AS {name}" for name in LOG_NUMERIC_COLUMNS]
    return latest_per_key(
        log_df.selectExpr("ingest_seq", *PREDICTION_KEY, *finite_exprs), PREDICTION_KEY
    )


def grade_predictions(
    predictions_df: DataFrame, games_df: DataFrame, how: str = "full"
) -> DataFrame:
    """Join predictions to game results and add `GRADE_COLUMNS` for spread, moneyline and total."""
    pick_home = F.expr("int(home_win_prob > 0.5D)")
    bet_over = F.expr("int(home_score_pred + away_score_pred > ou)")
    grades = {
        **build_spread_pick_columns(F.col("home_score"), F.col("away_score")),
        "pick_home": pick_home,
        "bet_over": bet_over,
        "ml_won": to_indicator(pick_home == F.expr("int(home_score > away_score)")),
        "total_won": grade_pick(
            bet_over, F.expr("double(home_score) + away_score - ou")
        ),
    }
    joined_df = predictions_df.join(
        games_df.selectExpr(*FIXTURE_KEY, *RESULT_COLUMNS), FIXTURE_KEY, how
    )
    return joined_df.withColumns(grades).selectExpr(
        "ingest_seq",
        *PREDICTION_KEY,
        *RESULT_COLUMNS,
        *LOG_NUMERIC_COLUMNS,
        *GRADE_COLUMNS,
    )


def get_settled_bets(tables: Tables) -> DataFrame:
    """Return graded predictions for finished games, with `home_covered` (null on a push)."""
    predictions_df = get_latest_predictions(tables["prediction_log"])
    cover_margin = "double(home_score) - away_score + home_spread"
    graded_df = grade_predictions(
        predictions_df, results(get_finished_games(tables)), "inner"
    )
    return graded_df.selectExpr(
        "*", f"int(nullif({cover_margin}, 0) > 0) AS home_covered"
    )


def grade_log(
    log_folder: Folder, tables: Tables, report_folder: Folder, season: str | None = None
) -> DataFrame:
    """Grade a CSV prediction log, optionally for one season, then export and return the report."""
    graded_df = grade_predictions(
        get_latest_predictions(read_csv(log_folder, LOG_SCHEMA)),
        results(get_finished_games(tables)),
    )
    if season is not None:
        graded_df = graded_df.where(
            F.coalesce("season", season_of(F.col("game_date"))) == season
        )
    graded_df = graded_df.drop("ingest_seq")
    return read_csv(export_csv(graded_df, report_folder), graded_df.schema)


def averaged_cover_probability() -> Column:
    """Return the home cover probability, averaged over a model's home and away predictions."""
    return F.expr("(home_cover_prob + (1 - away_cover_prob)) / 2")


def add_cover_pick(games_df: DataFrame) -> DataFrame:
    """Add `prob_avg`, the resulting cover pick, its outcome and a `confident` flag."""
    low, high = LOW_CONFIDENCE_RANGE
    return games_df.withColumn("prob_avg", averaged_cover_probability()).selectExpr(
        "*",
        "int(prob_avg > 0.5D) AS cover_pick_home",
        "int(int(prob_avg > 0.5D) = home_covered) AS cover_won",
        f"prob_avg < {low}D OR prob_avg > {high}D AS confident",
    )


def build_cover_bets(tables: Tables) -> DataFrame:
    """Return one cover pick per model and game, excluding pushes and ungraded picks."""
    picks_df = add_cover_pick(get_settled_bets(tables)).where("cover_won IS NOT NULL")
    return picks_df.selectExpr(
        "league",
        "model_name",
        "game_id",
        "season",
        "game_date",
        "prob_avg",
        "cover_pick_home AS bet_home",
        "cover_won AS bet_won",
        "confident",
    )
