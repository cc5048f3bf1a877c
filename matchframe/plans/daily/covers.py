"""Lightweight daily job that scores a day's fixtures with a previously saved cover model."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.functions.seasons import season_of
from matchframe.plans.betting.grading import averaged_cover_probability
from matchframe.plans.cleaning.odds import DEFAULT_BOOK, clean_slate
from matchframe.plans.features import differences
from matchframe.plans.features.fixtures import fixture_games
from matchframe.plans.models import learners, matrices
from matchframe.plans.models.matrices import Matrix
from matchframe.plans.models.training import ModelSet
from matchframe.sources.csv_files import append_csv
from matchframe.sources.folders import Folder
from matchframe.sources.schemas import FIXTURE_KEY
from matchframe.sources.scratch import checkpoint
from matchframe.sources.tables import Tables

LOG_SCHEMA = """league string, game_date date, home_team string, away_team string,
    home_spread double, home_cover_prob double, away_cover_prob double, home_cover_avg double"""


def build_finished_seasons_matrix(tables: Tables, as_of: date) -> Matrix:
    """Build the cover feature matrix, using seasons that ended before `as_of` for training."""
    is_train = (F.col("season") < season_of(F.lit(as_of))) & (
        F.col("game_date") < as_of
    )
    return matrices.build_unstaged_cover_matrix(tables, is_train)


def train(matrix: Matrix, model_folder: Folder, classifier: str = "logistic") -> None:
    """Fit one of the `CLASSIFIERS` to predict `team_covered` and save it with its scaler."""
    learner = learners.CLASSIFIERS[classifier]("team_covered")
    ModelSet.fit(matrix, {classifier: learner}).save(model_folder)


def run_day(
    tables: Tables,
    model_folder: Folder,
    log_folder: Folder,
    as_of: date,
    book: str = DEFAULT_BOOK,
) -> DataFrame:
    """Score both sides of each fixture on `as_of` and log the averaged cover probability."""
    slate = checkpoint(fixture_games(clean_slate(tables, book), as_of))
    features = matrices.pack_cover_features(
        differences.build_slate_features(tables, slate)
    )
    model_set = ModelSet.load(model_folder)
    (model_name,) = model_set.models
    scored_fixtures = (
        model_set.score(features)
        .groupBy(*FIXTURE_KEY)
        .agg(
            F.expr("max(spread) FILTER (WHERE home_game = 1) AS home_spread"),
            F.expr(
                f"max({model_name}) FILTER (WHERE home_game = 1) AS home_cover_prob"
            ),
            F.expr(
                f"max({model_name}) FILTER (WHERE home_game = 0) AS away_cover_prob"
            ),
        )
        .withColumn("home_cover_avg", averaged_cover_probability())
    )
    predictions = checkpoint(scored_fixtures.where("home_cover_avg IS NOT NULL"))
    append_csv(predictions, log_folder)
    return predictions
