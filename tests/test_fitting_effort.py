"""Model fitting and feature searches give the same results without unnecessary compute or memory."""

import pickle
import time
from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from matchframe.operators.blocks import MatrixBlocks, Moments
from matchframe.plans.models import (
    elimination,
    form_wins,
    learners,
    newton,
    training,
)
from matchframe.plans.models.folds import Folds
from matchframe.plans.models.matrices import Matrix
from tests import builders


def test_max_iter_tuning_stops_early_on_large_noise_dataset(spark, monkeypatch):
    max_iters, original_fit = [], GBTRegressor.fit
    monkeypatch.setattr(
        GBTRegressor,
        "fit",
        lambda self, df: max_iters.append(self.getMaxIter()) or original_fit(self, df),
    )
    columns = (
        "'east' AS league",
        "string(id) AS game_id",
        "array(rand(1)) features",
        "rand(2) y",
    )
    train_df = training.to_feature_vectors(
        spark.range(0, 20_000, 1, 2).selectExpr(*columns)
    )
    assert (
        training.tune_max_iter(learners.boosted_regression("y"), train_df).settings[
            "maxIter"
        ]
        == 1
    )
    assert max_iters == [2 * training.EARLY_STOPPING_PATIENCE]


@pytest.mark.parametrize(("tasks_per_core", "at_once"), [(1, 4), (2, 2)])
def test_at_most_two_large_fits_run_concurrently(
    spark, monkeypatch, tasks_per_core, at_once
):
    active_fits, active_counts = [], []

    def fake_fit(estimator: GBTRegressor, _) -> None:
        active_fits.append(estimator)
        time.sleep(2)
        active_counts.append(len(active_fits))
        active_fits.remove(estimator)

    monkeypatch.setattr(GBTRegressor, "fit", fake_fit)
    ids_df = spark.range(
        0, 100, 1, tasks_per_core * spark.sparkContext.defaultParallelism
    )
    train_df = ids_df.selectExpr(
        "'east' AS league", "string(id) AS game_id", "id features", "id y"
    )
    learner = learners.Learner(GBTRegressor, "y", {"maxIter": 1})
    training.fit_all(dict.fromkeys("abcd", learner), train_df)
    assert max(active_counts) == at_once


def test_correlated_features_converge_to_exact_fit_in_few_passes(
    spark, folder, monkeypatch
):
    league = builders.SyntheticLeague()
    passes = []
    original_sum = MatrixBlocks.sum
    games_df = league.rows(spark).withColumnRenamed("home_wl", "win")
    matrix = Matrix.split(
        games_df, ["league", "game_id"], league.names, F.col("season") < "2021-22"
    )
    monkeypatch.setattr(form_wins, "FEATURES", league.names)
    monkeypatch.setattr(
        MatrixBlocks, "sum", lambda *args: passes.append(1) or original_sum(*args)
    )
    train_pdf = (
        form_wins.predict_wins(matrix, folder).where("split_name = 'train'").toPandas()
    )
    assert 6 <= len(passes) <= 6 * 10

    weights = {
        row["feature"]: float(row["weight"])
        for row in builders.read_report(folder / "weights")
    }
    scaled_features = dict(zip(league.ids, league.standardised, strict=True))
    residuals = (train_pdf["win"] - train_pdf["prob"]).to_numpy()
    gradient = residuals @ np.stack(
        [scaled_features[game_id] for game_id in train_pdf["game_id"]]
    )
    np.testing.assert_allclose(
        gradient, [weights[name] for name in league.names], atol=1e-3
    )


def test_wide_rows_are_packed_into_small_standardised_blocks(spark):
    ids_df = spark.range(0, 3_000, 1, 1)
    wide_df = ids_df.selectExpr("id", "array_repeat(double(id), 570) AS features")
    matrix = Matrix.over(wide_df, ["id"], [f"x{i}" for i in range(570)], F.lit(True))
    blocks = matrix.train_blocks(["id"]).by_period(
        lambda block: [block[:, [0, 1, -1]]]
    )[0]
    assert max(map(len, blocks)) * 572 <= 500_000
    ids = np.arange(3_000)
    expected = np.c_[np.ones(3_000), (ids - ids.mean()) / ids.std(), ids]
    np.testing.assert_allclose(np.concatenate(blocks), expected, atol=1e-12)


def test_each_task_scans_cached_vectors_for_only_one_fold(spark, monkeypatch):
    scan_counts = []
    original_checkpoint = training.checkpoint

    def checkpoint_spy(df):
        scan_counts.append(
            df._jdf.queryExecution().optimizedPlan().toString().count("InMemoryRel")
        )
        return original_checkpoint(df)

    monkeypatch.setattr(training, "checkpoint", checkpoint_spy)
    folds = Folds(F.col("season"), ["2019-20", "2020-21"])
    models = {"won": learners.logistic("home_wl")}
    with builders.SyntheticLeague().matrix(spark) as matrix, training.vectors(
        matrix
    ) as train_df:
        assert training.predict_out_of_fold(models, folds, train_df).count() == 300
    assert max(scan_counts) == 1


@pytest.mark.parametrize("summary", [Moments.of, Moments.of_columns])
def test_moments_pickle_only_one_triangle_of_scatter_matrix(summary):
    first, second = np.random.default_rng(1).normal(size=(2, 50, 200))
    moments = summary(first) + summary(second)
    payload = pickle.dumps(moments)
    assert len(payload) < 0.52 * 200 * 200 * 8
    restored = pickle.loads(payload)
    assert restored.count == 100
    np.testing.assert_array_equal(restored.mean, moments.mean)
    np.testing.assert_array_equal(restored.scatter, moments.scatter)


def test_elimination_pass_serialises_only_half_of_hessian():
    block = np.random.default_rng(1).normal(size=(50, 201))
    payloads = []

    def fake_sum(compute_terms) -> dict:
        payloads.append(pickle.dumps(compute_terms(0, block)))
        return pickle.loads(payloads[-1])

    blocks = SimpleNamespace(sum=fake_sum)
    inputs = block[:, :200]
    _, hessian = elimination._compute_derivatives(
        blocks, np.arange(200), np.zeros((200, 1))
    )
    assert len(payloads[0]) < 0.52 * hessian.nbytes
    np.testing.assert_allclose(hessian, inputs.T @ inputs / 4 / 50, atol=1e-14)


def test_shuffled_vectors_are_cached_in_memory_only(spark):
    with builders.SyntheticLeague().matrix(spark) as matrix, training.vectors(
        matrix
    ) as train_df:
        assert train_df.storageLevel.useMemory and not train_df.storageLevel.useDisk
        assert train_df.count() == matrix.scaling.rows


@pytest.mark.parametrize(("tasks_per_core", "at_once"), [(1, 3), (2, 1)])
def test_large_linear_fits_run_sequentially(
    spark, monkeypatch, tasks_per_core, at_once
):
    active_fits, active_counts = [], []

    def fake_fit(estimator: newton.ExactLogistic, _) -> None:
        active_fits.append(estimator)
        time.sleep(2)
        active_counts.append(len(active_fits))
        active_fits.remove(estimator)

    monkeypatch.setattr(newton.ExactLogistic, "fit", fake_fit)
    ids_df = spark.range(
        0, 100, 1, tasks_per_core * spark.sparkContext.defaultParallelism
    )
    train_df = ids_df.selectExpr(
        "'east' AS league", "string(id) AS game_id", "id features", "id y"
    )
    training.fit_all(dict.fromkeys("abc", newton.exact_logistic("y", 1.0)), train_df)
    assert max(active_counts) == at_once
