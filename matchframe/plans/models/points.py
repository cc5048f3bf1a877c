"""Predict a team's points from its own and its opponent's form relative to the league average."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.functions.numbers import gapless_sql, repack_sql
from matchframe.plans.cleaning.boxscores import (
    OPPONENT_STATISTICS,
    STATISTICS,
    unpaced_games,
)
from matchframe.plans.cleaning.games import (
    explode_team_views,
    game_rows,
    build_team_series,
)
from matchframe.plans.features.league import compute_relative_form
from matchframe.plans.models import learners
from matchframe.plans.models.folds import compute_holdout_cutoff
from matchframe.plans.models.matrices import Matrix
from matchframe.plans.models.predictors import unpivot_by_model
from matchframe.plans.models.training import train_and_score
from matchframe.sources.csv_files import export_csv
from matchframe.sources.folders import Folder
from matchframe.sources.schemas import GAME_KEY
from matchframe.sources.scratch import checkpoint
from matchframe.sources.tables import Tables

_LEAGUE_AVERAGE_STATS = ["pts", "pace"]
_RELATIVE_FEATURES = [f"{name}_rel" for name in (*STATISTICS, *OPPONENT_STATISTICS)]

FEATURES = [
    *[f"{side}_{name}" for side in ("team", "opponent") for name in _RELATIVE_FEATURES],
    *[f"{name}_la" for name in _LEAGUE_AVERAGE_STATS],
    "home_game",
]


def build_points_matrix(tables: Tables, test_fraction: float = 0.2) -> Matrix:
    """Build a feature matrix with one row per team and game that has prior history.

    Approximately the most recent `test_fraction` of games is held out.
    """
    games = checkpoint(unpaced_games(tables))
    league_averages_sql = repack_sql("own.averages", STATISTICS, _LEAGUE_AVERAGE_STATS)
    rows = explode_team_views(
        game_rows(compute_relative_form(games, build_team_series(tables)))
    ).selectExpr(
        *GAME_KEY,
        "own.team",
        "own.game_date",
        "own.team_score",
        f"concat(own.features, opp.features, {league_averages_sql}, array(double(home_game))) AS features",
    )
    is_train = F.col("game_date") <= compute_holdout_cutoff(games, test_fraction)
    return Matrix.split(
        rows.where(gapless_sql("features")), [*GAME_KEY, "team"], FEATURES, is_train
    )


def predict_points(matrix: Matrix, folder: Folder) -> DataFrame:
    """Compute `points_pred` with linear and boosted models, save both and report their errors."""
    models = {
        "linear": learners.elastic_net("team_score"),
        "boosted": learners.boosted_regression("team_score"),
    }
    predictions = unpivot_by_model(
        train_and_score(matrix, models, folder / "models"), models, points_pred=""
    )
    mse_sql = "avg(pow(points_pred - team_score, 2))"
    metrics_df = predictions.groupBy("model_name", "split_name").agg(
        F.expr("avg(abs(points_pred - team_score)) AS mae"),
        F.expr(f"sqrt({mse_sql}) AS rmse"),
        F.expr(f"1 - try_divide({mse_sql}, var_pop(team_score)) AS r2"),
    )
    export_csv(metrics_df, folder / "errors")
    return predictions
