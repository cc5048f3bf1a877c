"""Queries for model inputs, feature selection, models and backtests over a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.plans.features.wide import get_usable_games
from matchframe.plans.models import (
    folds,
    form_wins,
    learners,
    matrices,
    points,
    predictors,
)
from matchframe.plans.models.matrices import (
    COVER_KEY,
    COVER_TEST_SEASON,
    GAME_TEST_SEASON,
    SCORE_LABELS,
    Matrix,
)
from matchframe.sources.schemas import GAME_KEY
from matchframe.sources.scratch import (
    Staged,
    checkpoint,
    dropping_shuffles,
    create_scratch_folder,
)
from matchframe.sources.tables import Tables

_DATED_GAME_COLUMNS = [*GAME_KEY, "season", "game_date"]
_PREDICTED_SCORE_COLUMNS = [
    *GAME_KEY,
    *SCORE_LABELS,
    "home_score_pred",
    "away_score_pred",
    "margin_pred",
]
_COVER_PICK_COLUMNS = [
    "prob_avg",
    "cover_pick_home AS bet_home",
    "cover_won AS bet_won",
]
_COVER_PREDICTION_COLUMNS = ["home_covered", "home_cover_prob", "away_cover_prob"]
_COVER_BET_COLUMNS = [
    *_DATED_GAME_COLUMNS,
    *_COVER_PREDICTION_COLUMNS,
    *_COVER_PICK_COLUMNS,
    "stake",
    "balance_after",
]
_BASE_SCORE_COLUMNS = [
    "boosted AS boosted_prob",
    "hinge_decision",
    "logistic AS logistic_prob",
]
_TEST_SPLIT_FILTER = "split_name = 'test'"


def model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the main feature table by season and standardise it with training statistics only."""
    return _select_scaled_rows(
        _load_game_matrix(spark, data_dir), *matrices.GAME_LABELS
    )


def cover_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return standardised difference features split by season, without pushes or missing values."""
    is_train = F.col("season") < COVER_TEST_SEASON
    matrix = matrices.build_unstaged_cover_matrix(Tables.at(spark, data_dir), is_train)
    return _select_scaled_rows(matrix, "home_game", "team_covered")


def time_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe five expanding-window validation folds by season and five by equal time blocks."""
    games = get_usable_games(Tables.at(spark, data_dir))
    train_df = checkpoint(games.where(F.col("season") < GAME_TEST_SEASON))
    season_folds_df = folds.build_season_folds(GAME_TEST_SEASON).describe(
        train_df, "season"
    )
    return season_folds_df.union(
        folds.build_block_folds(train_df, GAME_KEY).describe(train_df, "block")
    )


def chronological_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all usable games, with approximately the most recent 10% held out for testing."""
    games = get_usable_games(Tables.at(spark, data_dir))
    return folds.mark_chronological_holdout(checkpoint(games.drop("season")))


def linear_score_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict both scores of each test game with least-squares, elastic-net and Huber models."""
    families = learners.LINEAR_REGRESSORS
    with _load_game_matrix(spark, data_dir) as matrix:
        predictions = predictors.predict_scores(
            matrix, families, create_scratch_folder(spark, "model")
        )
    return predictions.where(_TEST_SPLIT_FILTER).select(
        "model_name", *_PREDICTED_SCORE_COLUMNS
    )


def boosted_score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict both scores of each test game with gradient-boosted trees."""
    families = {"boosted": learners.boosted_regression}
    with _load_game_matrix(spark, data_dir) as matrix:
        predictions = predictors.predict_scores(
            matrix, families, create_scratch_folder(spark, "model")
        )
    return predictions.where(_TEST_SPLIT_FILTER).select(*_PREDICTED_SCORE_COLUMNS)


def linear_win_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the home win probability for each test game with logistic and hinge-loss models."""
    models = {
        "logistic": learners.logistic("home_wl"),
        "hinge": learners.hinge("home_wl"),
    }
    with _load_game_matrix(spark, data_dir) as matrix:
        predictions = predictors.classify(
            matrix, models, create_scratch_folder(spark, "model")
        )
    output_exprs = [
        "decision",
        "prob AS home_win_prob",
        "int(decision > 0) AS pick_home",
    ]
    return predictions.where(_TEST_SPLIT_FILTER).selectExpr(
        "model_name", *GAME_KEY, "home_wl", *output_exprs
    )


def boosted_win_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict both teams' win probabilities for each test game with gradient-boosted trees."""
    models = {"boosted": learners.boosted("home_wl")}
    with _load_game_matrix(spark, data_dir) as matrix:
        predictions = predictors.classify(
            matrix, models, create_scratch_folder(spark, "model")
        )
    output_exprs = [
        "prob AS home_win_prob",
        "1 - prob AS away_win_prob",
        "pick AS pick_home",
    ]
    return predictions.where(_TEST_SPLIT_FILTER).selectExpr(
        *GAME_KEY, "home_wl", *output_exprs
    )


def neural_win_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the home win probability for each test game with a dense neural network."""
    with _load_game_matrix(spark, data_dir) as matrix:
        models = {"neural": learners.neural("home_wl", len(matrix.names))}
        predictions = predictors.classify(
            matrix, models, create_scratch_folder(spark, "model"), report_by=["season"]
        )
    output_exprs = ["prob AS home_win_prob", "pick AS pick_home"]
    return predictions.where(_TEST_SPLIT_FILTER).selectExpr(
        *GAME_KEY, "season", "home_wl", *output_exprs
    )


def cover_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict team cover probabilities with logistic, hinge, boosted and random-forest models."""
    models = {
        name: family("team_covered") for name, family in learners.CLASSIFIERS.items()
    }
    with _load_cover_matrix(spark, data_dir) as matrix:
        predictions = predictors.classify(
            matrix, models, create_scratch_folder(spark, "model")
        )
    output_exprs = ["prob AS cover_prob", "pick AS cover_pred"]
    return predictions.selectExpr(
        "model_name", *COVER_KEY, "split_name", "team_covered", *output_exprs
    )


def team_points_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict team points for the latest 20% of games from both teams' league-relative form."""
    with points.build_points_matrix(Tables.at(spark, data_dir)) as matrix:
        predictions = points.predict_points(
            matrix, create_scratch_folder(spark, "model")
        ).where(_TEST_SPLIT_FILTER)
    return predictions.select(
        "model_name", *matrix.keys, "game_date", "team_score", "points_pred"
    )


def tuned_form_win_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict win probabilities from tuned-span team form in train, validation and test seasons."""
    tables = Tables.at(spark, data_dir)
    seasons = (form_wins.VALIDATION_SEASON, GAME_TEST_SEASON)
    with form_wins.build_form_matrix(tables, *seasons) as matrix:
        predictions = form_wins.predict_wins(
            matrix, create_scratch_folder(spark, "model")
        )
    output_exprs = ["win", "prob AS win_prob", "pick AS win_pred"]
    return predictions.selectExpr(
        *matrix.keys, "season", "split_name", "rest", *output_exprs
    )


def model_weights_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feature's linear weight and tree importance, flagging the strongest."""
    with _load_game_matrix(spark, data_dir) as matrix:
        return predictors.build_weights_report(
            matrix, create_scratch_folder(spark, "model")
        )


def _load_game_matrix(spark: SparkSession, data_dir: str) -> Matrix:
    return matrices.build_game_matrix(Tables.at(spark, data_dir))


def _load_cover_matrix(spark: SparkSession, data_dir: str) -> Matrix:
    return matrices.cover_matrix(Tables.at(spark, data_dir))


def _select_scaled_rows(matrix: Matrix, *labels: str) -> DataFrame:
    matrix.scaling.save(create_scratch_folder(matrix.spark, "scaling"))
    scaled_df = matrix.scaling.apply(matrix.rows)
    return scaled_df.select(
        *matrix.keys, "split_name", "season", "game_date", *labels, "features"
    )
