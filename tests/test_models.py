"""Models recover a synthetic signal in held-out games without training on them."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from matchframe.plans.models import (
    learners,
    predictors,
    queries,
    training,
)
from matchframe.plans.models.folds import build_season_folds
from matchframe.plans.models.training import ModelSet
from tests import builders
from tests.builders import SyntheticLeague
from tests.comparison import assert_same_rows

LEAGUE = SyntheticLeague()


@pytest.fixture(scope="module")
def matrix(spark):
    return LEAGUE.matrix(spark)


@pytest.fixture(scope="module")
def covers(spark):
    return LEAGUE.cover_matrix(spark)


def make_league_with_altered_future(first_year: int) -> SyntheticLeague:
    league = SyntheticLeague()
    is_future = league.years >= first_year
    league.scores[is_future] = league.scores[is_future, ::-1] + 30
    league.features[is_future & (league.years > first_year)] *= 3
    return league


def test_score_models_beat_training_mean_baseline(matrix, folder):
    families = {
        "least_squares": learners.least_squares,
        "elastic_net": learners.elastic_net,
        "huber": learners.huber,
        "boosted": learners.boosted_regression,
    }
    predictions_df = predictors.predict_scores(matrix, families, folder)
    test_errors = [
        row
        for row in builders.read_report(folder / "errors")
        if row["split_name"] == "test"
    ]
    baseline_mae = np.abs(
        LEAGUE.scores[~LEAGUE.trains, 0] - LEAGUE.scores[LEAGUE.trains, 0].mean()
    ).mean()
    assert [float(row["home_mae"]) < 0.75 * baseline_mae for row in test_errors] == [
        True
    ] * 4

    ols_predictions = (
        predictions_df.where("model_name = 'least_squares'")
        .toPandas()
        .set_index("game_id")
    )
    design_matrix = np.c_[np.ones(len(LEAGUE.ids)), LEAGUE.standardised]
    expected = (
        design_matrix
        @ np.linalg.lstsq(
            design_matrix[LEAGUE.trains], LEAGUE.scores[LEAGUE.trains, 1]
        )[0]
    )
    np.testing.assert_allclose(
        ols_predictions.loc[LEAGUE.ids, "away_score_pred"], expected, atol=1e-4
    )


def test_classifiers_exceed_minimum_test_accuracy(matrix, folder):
    models = {name: family("home_wl") for name, family in learners.CLASSIFIERS.items()}
    models["neural"] = learners.neural("home_wl", len(matrix.names))
    predictions_df = predictors.classify(matrix, models, folder)
    assert predictions_df.where("prob BETWEEN 0 AND 1").count() == len(models) * len(
        LEAGUE.ids
    )
    test_metrics = [
        row
        for row in builders.read_report(folder / "accuracy")
        if row["split_name"] == "test"
    ]
    assert {
        row["model_name"] for row in test_metrics if float(row["accuracy"]) > 0.75
    } == set(models)


def test_models_ignore_test_rows_and_reload_unchanged(spark, matrix, folder):
    models = {
        "boosted": learners.boosted("home_wl"),
        "hinge": learners.hinge("home_wl"),
    }
    ModelSet.fit(make_league_with_altered_future(2021).matrix(spark), models).save(
        folder
    )
    reloaded = ModelSet.load(folder)
    fitted = ModelSet.fit(matrix, models)
    assert_same_rows(
        reloaded.score(matrix.test), fitted.score(matrix.test), tolerance=1e-6
    )


def test_linear_fits_do_not_require_partitioning_by_key(matrix):
    linear_models = {"logistic": learners.logistic("home_wl")}
    assert not linear_models["logistic"].draws and learners.forest("home_wl").draws
    with training.vectors(matrix) as partitioned_df:
        expected = training.fit(
            linear_models["logistic"], partitioned_df
        ).coefficients.toArray()
    actual = (
        ModelSet.fit(matrix, linear_models).models["logistic"].coefficients.toArray()
    )
    np.testing.assert_allclose(actual, expected, atol=1e-9)


def test_newly_fitted_model_scores_in_session_with_observed_metrics(spark, matrix):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    fitted = ModelSet.fit(matrix, {"logistic": learners.logistic("home_wl")})
    assert fitted.score(matrix.rows).where("logistic > 0").count() == len(LEAGUE.ids)


def test_single_class_labels_produce_finite_scores(spark, folder):
    league = SyntheticLeague(games=44)
    league.scores[:, 1] = 200
    models = {name: family("home_wl") for name, family in learners.CLASSIFIERS.items()}
    predictions = predictors.classify(league.matrix(spark), models, folder).toPandas()
    assert predictions.groupby("model_name")["pick"].max().to_dict() == dict.fromkeys(
        models, 0
    )
    assert not np.isinf(predictions["decision"]).any()


def test_fits_meet_stopping_criterion_or_raise(spark, matrix):
    noise_league = SyntheticLeague()
    noise_league.scores = np.random.default_rng(2).permutation(noise_league.scores)
    models = {"trees": learners.boosted_regression("home_team_score")}
    fitted = [
        ModelSet.fit(dataset, models).models["trees"]
        for dataset in (noise_league.matrix(spark), matrix)
    ]
    assert (
        fitted[0].getNumTrees
        < 2 * training.EARLY_STOPPING_PATIENCE
        < fitted[1].getNumTrees
    )
    low_iter_learner = replace(learners.hinge("home_wl"), settings={"maxIter": 2})
    with pytest.raises(learners.NotConvergedError):
        ModelSet.fit(matrix, {"hinge": low_iter_learner})


def test_early_stopping_tolerates_a_step_without_improvement():
    assert (
        training.find_early_stopping_step([9, 8, 8.5, 7, 7, 7.2, 7.1, 7.3, 1], rows=500)
        == 4
    )
    assert training.find_early_stopping_step([9, 8.9, 8.8, 8.7, 8.6], rows=10) == 1
    assert training.find_early_stopping_step([9, 8, 8.5, 7, 7, 7.2], rows=500) is None


@pytest.mark.parametrize("family", [learners.boosted, learners.boosted_regression])
def test_every_boosted_tree_uses_all_training_rows(spark, matrix, folder, family):
    model = ModelSet.fit(matrix, {"trees": family("home_wl")}).models["trees"]
    model.save((folder / "trees").path)
    root_nodes_df = spark.read.parquet((folder / "trees" / "data").path).where(
        "nodeData.id = 0"
    )
    counts = [count for (count,) in root_nodes_df.select("nodeData.rawCount").collect()]
    assert len(counts) > 2 and set(counts) == {LEAGUE.trains.sum()}


def test_final_neural_network_uses_all_training_rows(matrix, monkeypatch):
    original_train = training._spells
    row_counts = []
    learner = learners.neural("home_wl", 8)

    def train_spy(estimator, train_df):
        row_counts.append(train_df.count())
        return original_train(estimator, train_df)

    monkeypatch.setattr(training, "_spells", train_spy)
    ModelSet.fit(
        matrix,
        {"net": replace(learner, settings=learner.settings | {"layers": [8, 3, 2]})},
    )
    assert len(row_counts) == 2 and row_counts[0] < row_counts[1] == LEAGUE.trains.sum()


def test_weights_report_ranks_signal_features_first_and_last(matrix, folder):
    report = (
        predictors.build_weights_report(matrix, folder)
        .toPandas()
        .set_index(["model_name", "feature"])
    )
    linear = report.loc["elastic_net"]
    boosted = report.loc["boosted"]
    assert (linear["rank_no"].idxmin(), linear["rank_no"].idxmax()) == ("x0", "x2")
    assert boosted["weight"].sum() == pytest.approx(1)
    assert (
        report["highlighted"].equals(report["weight"] != 0)
        and not linear.loc["x7", "highlighted"]
    )


def test_league_relative_form_predicts_team_points(spark, small_dir):
    predictions = queries.team_points_model(spark, small_dir).toPandas()
    correlations = predictions.groupby("model_name")["points_pred"].corr(
        predictions["team_score"]
    )
    assert (correlations > 0.3).to_dict() == {"boosted": True, "linear": True}
