"""Predict team wins using only rest days and form smoothed with tuned spans."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.functions.numbers import gapless_sql
from matchframe.operators.arrays import map_matrix
from matchframe.plans.cleaning.boxscores import (
    OPPONENT_STATISTICS,
    STATISTICS,
    paced_games,
)
from matchframe.plans.cleaning.games import build_team_series
from matchframe.plans.features import forecasts, ratios, schedule
from matchframe.plans.models import newton, predictors, training
from matchframe.plans.models.folds import build_game_folds
from matchframe.plans.models.matrices import Matrix
from matchframe.plans.models.training import ModelSet
from matchframe.session import create_local_dataframe
from matchframe.sources.csv_files import export_csv
from matchframe.sources.folders import Folder
from matchframe.sources.schemas import GAME_KEY
from matchframe.sources.scratch import checkpoint
from matchframe.sources.tables import Tables

VALIDATION_SEASON = "2019-20"
FEATURES = [
    *STATISTICS,
    *OPPONENT_STATISTICS,
    *ratios.RATIOS,
    *[f"{name}_opp" for name in ratios.RATIOS],
    "pie",
    "rest",
]

_MAX_REST_DAYS = 8


def build_form_matrix(
    tables: Tables, validation_season: str, test_season: str
) -> Matrix:
    """Split team rows with complete features into train, validation and test sets.

    `validation_season` and `test_season` are the first seasons of their respective splits.
    """
    games = checkpoint(paced_games(tables))
    teams = build_team_series(tables)
    spans = forecasts.select_best_spans(forecasts.smoothing_sweep(games, teams))
    smoothed_df = forecasts.smooth_matchups(games, teams, spans, "win")
    with_rest_df = schedule.add_rest_days(
        smoothed_df, schedule.partition_by_season(teams), _MAX_REST_DAYS, fill=False
    )
    feature_array = F.expr("concat(features, array(double(rest)))")
    features_df = with_rest_df.withColumn(
        "features", map_matrix(feature_array, _insert_ratios)
    )
    complete_df = features_df.where(gapless_sql("features")).select(
        *GAME_KEY, "team", "season", "game_date", "rest", "win", "features"
    )
    season = F.col("season")
    keys = [*GAME_KEY, "team"]
    return Matrix.split(
        complete_df, keys, FEATURES, season < validation_season, season < test_season
    )


def predict_wins(matrix: Matrix, folder: Folder) -> DataFrame:
    """Fit a logistic model and return all rows with `prob` and `pick` columns.

    Saves the model and reports its weights and its accuracy by split and by chronological fold.
    Returns an empty DataFrame unless the training set contains both classes.
    """
    if matrix.train.select("win").distinct().count() < 2:
        return matrix.rows.limit(0).selectExpr(
            "*", "double(NULL) AS prob", "int(NULL) AS pick"
        )
    models = {"logistic": newton.exact_logistic("win", penalty=1 / matrix.scaling.rows)}
    predictions = predictors.classify(matrix, models, folder)

    with training.vectors(matrix, keyed=False) as train:
        accuracies = training.score_folds(
            models, build_game_folds(matrix.train), train
        )["logistic"]
    accuracy_df = create_local_dataframe(
        matrix.spark, enumerate(accuracies, 1), "fold_no int, accuracy double"
    )
    export_csv(accuracy_df.coalesce(1), folder / "fold_accuracy")
    weights = ModelSet.load(folder / "models").models["logistic"].coefficients.toArray()
    ranked_weights = sorted(
        zip(FEATURES, weights, strict=True), key=lambda pair: -pair[1]
    )
    weights_df = create_local_dataframe(
        matrix.spark, ranked_weights, "feature string, weight double"
    )
    export_csv(weights_df.coalesce(1), folder / "weights")
    return predictions


def _insert_ratios(values: np.ndarray) -> np.ndarray:
    """Insert the ratio features between the smoothed statistics and the last column."""
    team_stats, opp_stats = (
        dict(zip(STATISTICS, side)) for side in np.split(values[:, :-1].T, 2)
    )
    side_ratios = ratios.compute_efficiency_ratios(
        team_stats, opp_stats, "pace"
    ), ratios.compute_efficiency_ratios(opp_stats, team_stats, "pace")
    ratio_columns = [side[name] for side in side_ratios for name in ratios.RATIOS]
    return np.column_stack(
        [
            values[:, :-1],
            *ratio_columns,
            ratios.compute_pie(team_stats, opp_stats),
            values[:, -1],
        ]
    )
