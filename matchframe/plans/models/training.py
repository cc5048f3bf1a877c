"""Fitting, saving, loading and scoring named sets of MLlib models."""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, replace
from functools import reduce
from itertools import islice
from threading import BoundedSemaphore

from pyspark import StorageLevel
from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LinearSVCModel,
    LogisticRegression,
    LogisticRegressionModel,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.functions.numbers import sigmoid
from matchframe.operators.blocks import task_count
from matchframe.plans.models.folds import Folds
from matchframe.plans.models.formulas import GAME_HASH_SQL, BlockClassifier
from matchframe.plans.models.learners import MAX_ITERATIONS, Learner, NotConvergedError
from matchframe.plans.models.matrices import Matrix
from matchframe.plans.models.newton import LogOddsModel
from matchframe.plans.models.scaling import Scaling
from matchframe.session import run_concurrently
from matchframe.sources.folders import Folder
from matchframe.sources.schemas import GAME_KEY
from matchframe.sources.scratch import checkpoint, create_scratch_folder

logger = logging.getLogger(__name__)

# Stop after this many consecutive trees, or MLP training rounds, without improvement.
EARLY_STOPPING_PATIENCE = 4

_MODEL_MANIFEST_FILE = "_models.json"
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}
# Scores are clipped because single-class labels give a logistic model an infinite intercept.
_MAX_SCORE = 1e6
# One in this many training games is held out for validation while tuning `maxIter`.
_VALIDATION_SPLIT_MODULUS = 5
# Minimum relative decrease in the best validation loss that counts as an improvement.
_MIN_LOSS_DECREASE = 1e-3
_ITERATIONS_PER_ROUND = 5
_MAX_INITIAL_ITERATIONS = 40
_EARLY_STOPPING_ESTIMATORS = (
    GBTClassifier,
    GBTRegressor,
    MultilayerPerceptronClassifier,
)
# Limit concurrency because each running fit caches its own copy of the training data.
_RUNNING_FITS = BoundedSemaphore(12)
_RUNNING_LARGE_FITS = BoundedSemaphore(2)
# A linear fit caches the feature values, which take twice the space of a tree's binned features.
_LARGE_LINEAR_FIT_SEMAPHORE = BoundedSemaphore(1)


@dataclass(frozen=True)
class ModelSet:
    """Fitted models keyed by name, with their shared feature scaling."""

    scaling: Scaling
    models: Mapping[str, Model]

    @classmethod
    def fit(cls, matrix: Matrix, learners: Mapping[str, Learner]) -> ModelSet:
        """Fit all learners on the training rows."""
        if not matrix.scaling.rows:
            raise ValueError("there are no rows to train on")
        effort = max(learner.effort for learner in learners.values())
        uses_sampling = any(learner.draws for learner in learners.values())
        with vectors(matrix, effort=effort, keyed=uses_sampling) as train_df:
            return cls(matrix.scaling, fit_all(learners, train_df))

    def score(self, rows: DataFrame) -> DataFrame:
        """Scale the raw `features` and replace them with the output columns of `predict`."""
        return predict(to_feature_vectors(self.scaling.apply(rows)), self.models)

    def save(self, folder: Folder) -> None:
        """Save a new version in `folder`. It is visible to readers only once fully written."""
        version = folder.next_version()

        def save_model(name: str) -> None:
            PipelineModel([self.models[name]]).save((version / "models" / name).path)

        self.scaling.save(version / "scaling")
        run_concurrently(folder.spark, save_model, self.models)
        version.write_text(_MODEL_MANIFEST_FILE, json.dumps(list(self.models)))

    @classmethod
    def load(cls, folder: Folder) -> ModelSet:
        version = folder.latest_version(_MODEL_MANIFEST_FILE)
        if version is None:
            raise FileNotFoundError(f"no models are saved in {folder.path}")

        def load_model(name: str) -> tuple[str, Model]:
            return name, PipelineModel.load((version / "models" / name).path).stages[0]

        models = run_concurrently(
            folder.spark,
            load_model,
            json.loads(version.read_text(_MODEL_MANIFEST_FILE)),
        )
        return cls(Scaling.load(version / "scaling"), dict(models))


@contextmanager
def vectors(
    matrix: Matrix, rows: DataFrame | None = None, effort: int = 1, keyed: bool = True
) -> Iterator[DataFrame]:
    """Yield `rows` (default: the matrix's training rows) as cached, standardised vectors.

    With `keyed`, partitioning depends only on the keys, so MLlib's seeded sampling is reproducible
    and unaffected by other rows. This costs a shuffle, which fits that do not sample can skip.
    The shuffle files already hold the rows, so partitions that do not fit in memory are reread.
    """
    rows, row_count = (
        (matrix.train, matrix.scaling.rows) if rows is None else (rows, rows.count())
    )
    num_tasks = task_count(matrix.spark, row_count * len(matrix.names), effort)
    scaled = matrix.scaling.apply(rows)
    partitioned = (
        scaled.repartition(num_tasks, *matrix.keys)
        if keyed
        else scaled.coalesce(num_tasks)
    )
    storage_level = (
        StorageLevel.MEMORY_ONLY if keyed else StorageLevel.MEMORY_AND_DISK_DESER
    )
    cached = to_feature_vectors(partitioned.sortWithinPartitions(*matrix.keys)).persist(
        storage_level
    )
    try:
        cached.count()
        yield cached
    finally:
        cached.unpersist()


def to_feature_vectors(rows: DataFrame) -> DataFrame:
    """Convert the `features` array column to an MLlib vector."""
    return rows.withColumn("features", array_to_vector("features"))


def sliced(rows: DataFrame, features: list[int]) -> DataFrame:
    """Keep only the given indices of the `features` vector."""
    slicer = VectorSlicer(inputCol="offered", outputCol="features", indices=features)
    return slicer.transform(rows.withColumnRenamed("features", "offered")).drop(
        "offered"
    )


@contextmanager
def narrowed(rows: DataFrame, features: list[int]) -> Iterator[DataFrame]:
    """Yield `sliced` rows, cached as memory allows, so repeated fits skip the full vectors."""
    cached = sliced(rows, features).persist(StorageLevel.MEMORY_ONLY)
    try:
        yield cached
    finally:
        cached.unpersist()


def fit(learner: Learner, rows: DataFrame) -> Model:
    """Fit one learner on all `rows`, which are games with a `features` vector column."""
    estimator = learner.family(**tune_max_iter(learner, rows).settings)
    examples = _prepare_training_examples(learner, rows)
    with _acquire_fit_slot(learner, rows):
        if learner.family is MultilayerPerceptronClassifier:
            num_rounds = -(-estimator.getMaxIter() // _ITERATIONS_PER_ROUND)
            return next(islice(_spells(estimator, examples), num_rounds - 1, None))
        model = estimator.fit(examples)
    if issubclass(learner.family, (*_EARLY_STOPPING_ESTIMATORS, BlockClassifier)):
        return model
    summary = model.summary() if isinstance(model, LinearSVCModel) else model.summary
    if (
        estimator.hasParam("maxIter")
        and summary.totalIterations >= estimator.getMaxIter()
    ):
        raise NotConvergedError(f"{learner.family.__name__} ran out of iterations")
    return _strip_training_summary(model, rows.sparkSession)


def tune_max_iter(learner: Learner, rows: DataFrame) -> Learner:
    """Return a GBT or MLP learner with `maxIter` tuned on `rows`, unless it is already set.

    A trial model is trained on 80% of the games, and its validation loss on the rest is tracked
    until `find_early_stopping_step` selects a step. Other learners are returned unchanged.
    """
    if (
        learner.family not in _EARLY_STOPPING_ESTIMATORS
        or "maxIter" in learner.settings
    ):
        return learner
    estimator = learner.family(**learner.settings)
    examples = _prepare_training_examples(learner, rows)
    if not examples.agg(F.expr("min(watched) < max(watched)")).first()[0]:
        logger.warning(
            "too few games to watch any; %s takes %d steps",
            estimator,
            EARLY_STOPPING_PATIENCE,
        )
        max_iter = EARLY_STOPPING_PATIENCE
    else:
        is_mlp = learner.family is MultilayerPerceptronClassifier
        with _acquire_fit_slot(learner, rows):
            tune = _network_iterations if is_mlp else _tree_count
            max_iter = tune(
                estimator, examples.where("NOT watched"), examples.where("watched")
            )
    return replace(learner, settings={**learner.settings, "maxIter": max_iter})


def find_early_stopping_step(losses: Iterable[float], rows: int) -> int | None:
    """Return the first step (1-based) that `EARLY_STOPPING_PATIENCE` more fail to improve on.

    Returns None if `losses` is exhausted first. Each loss is a mean over `rows` examples; an
    improvement smaller than one example's contribution is treated as noise.
    """
    best_step = 0
    best_loss = None
    min_decrease = max(_MIN_LOSS_DECREASE, 1 / rows)
    for step, loss in enumerate(losses, 1):
        if best_loss is None or loss < best_loss - min_decrease * max(best_loss, 0.1):
            best_step, best_loss = step, loss
        elif step - best_step >= EARLY_STOPPING_PATIENCE:
            return best_step
    return None


@contextmanager
def _acquire_fit_slot(learner: Learner, rows: DataFrame) -> Iterator[None]:
    """Limit the number of concurrent fits.

    A fit with more tasks than cores saturates the cluster, so further cached copies of the data
    would only spill to disk.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    is_large = rows.select().rdd.getNumPartitions() > num_cores
    linear_fit_lock = (
        _LARGE_LINEAR_FIT_SEMAPHORE if is_large and not learner.draws else nullcontext()
    )
    with linear_fit_lock, _RUNNING_LARGE_FITS if is_large else _RUNNING_FITS:
        yield


def _prepare_training_examples(learner: Learner, rows: DataFrame) -> DataFrame:
    # Most classifiers reject all-zero labels unless the metadata declares two classes. Logistic
    # regression accepts them without the metadata, and incorrectly predicts 1 with it.
    needs_metadata = learner.classifies and learner.family is not LogisticRegression
    metadata = _BINARY_LABEL_METADATA if needs_metadata else {}
    label = F.col(learner.label).cast("double").alias("label", metadata=metadata)
    is_validation = F.pmod(F.xxhash64(*GAME_KEY), F.lit(_VALIDATION_SPLIT_MODULUS)) == 0
    return rows.select(
        "features",
        label,
        is_validation.alias("watched"),
        F.expr(f"{GAME_HASH_SQL} AS draw"),
    )


def _tree_count(estimator: Estimator, taught: DataFrame, watched: DataFrame) -> int:
    """Select the number of trees by training on `taught` and validating on `watched`.

    MLlib cannot add trees to a fitted model, so it is refitted with more trees whenever the loss
    curve is too short to trigger early stopping.
    """
    loss_args = ["squared"] if isinstance(estimator, GBTRegressor) else []
    # Larger datasets support more trees, until the fixed minimum loss decrease applies. At that
    # size trees are expensive, so a short run first checks for signal. These heuristics affect
    # only the runtime.
    estimated_trees = min(
        max(3 * EARLY_STOPPING_PATIENCE, math.isqrt(taught.count()) // 3),
        _MAX_INITIAL_ITERATIONS,
    )
    num_trees = (
        2 * EARLY_STOPPING_PATIENCE
        if estimated_trees == _MAX_INITIAL_ITERATIONS
        else estimated_trees
    )
    while num_trees < MAX_ITERATIONS:
        losses = (
            estimator.setMaxIter(num_trees)
            .fit(taught)
            .evaluateEachIteration(watched, *loss_args)
        )
        if best_num_trees := find_early_stopping_step(losses, watched.count()):
            return best_num_trees
        last_num_trees = num_trees
        num_trees = max(estimated_trees, 3 * num_trees)
    raise NotConvergedError(f"boosting still improved after {last_num_trees} trees")


def _network_iterations(
    estimator: Estimator, taught: DataFrame, watched: DataFrame
) -> int:
    evaluator = MulticlassClassificationEvaluator(metricName="logLoss")
    models = islice(_spells(estimator, taught), MAX_ITERATIONS // _ITERATIONS_PER_ROUND)
    losses = (evaluator.evaluate(model.transform(watched)) for model in models)
    if num_rounds := find_early_stopping_step(losses, watched.count()):
        return num_rounds * _ITERATIONS_PER_ROUND
    raise NotConvergedError(
        f"the network still improved after {MAX_ITERATIONS} iterations"
    )


def _spells(estimator: Estimator, examples: DataFrame) -> Iterator[Model]:
    """Yield the MLP after each training round, warm-starting from the previous weights."""
    estimator.setMaxIter(_ITERATIONS_PER_ROUND)
    while True:
        yield (
            model := _strip_training_summary(
                estimator.fit(examples), examples.sparkSession
            )
        )
        estimator.setInitialWeights(model.weights)


def _strip_training_summary(model: Model, spark: SparkSession) -> Model:
    """Save and reload the model to drop its training summary.

    The summary references the session, which would be serialised into every scoring task.
    Spark 4.1 cannot serialise a session in which any job has used an `Observation`.
    """
    folder = create_scratch_folder(spark, "model")
    try:
        model.save((folder / "fitted").path)
        return type(model).load((folder / "fitted").path)
    finally:
        folder.discard()


def fit_all(learners: Mapping[str, Learner], rows: DataFrame) -> dict[str, Model]:
    """Fit several learners concurrently on the same feature vectors."""
    models = run_concurrently(
        rows.sparkSession, lambda learner: fit(learner, rows), learners.values()
    )
    return dict(zip(learners, models, strict=True))


def predict(rows: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Replace the `features` vector with two prediction columns per model.

    `<name>` is the predicted value or positive-class probability. `<name>_decision` is the linear
    score (before the sigmoid) for logistic and hinge models, and null for all others.
    """
    for name, model in models.items():
        decision = F.lit(None).cast("double")
        if isinstance(model, LogisticRegressionModel | LinearSVCModel | LogOddsModel):
            raw_score = vector_to_array("rawPrediction")[1]
            decision = F.least(
                F.greatest(raw_score, F.lit(-_MAX_SCORE)), F.lit(_MAX_SCORE)
            )
            prediction = sigmoid(decision)
        elif model.hasParam("probabilityCol"):
            prediction = vector_to_array("probability")[1]
        else:
            prediction = F.col("prediction")
        scored = model.transform(rows).withColumns(
            {name: prediction, f"{name}_decision": decision}
        )
        rows = scored.drop("rawPrediction", "probability", "prediction")
    return rows.drop("features")


def build_empty_predictions(rows: DataFrame, model_names: Sequence[str]) -> DataFrame:
    """Return an empty DataFrame with the output schema of `predict`, for when no model exists."""
    columns = [
        f"double(NULL) AS {name}{suffix}"
        for name in model_names
        for suffix in ("", "_decision")
    ]
    return rows.limit(0).selectExpr("* EXCEPT (features)", *columns)


def train_and_score(
    matrix: Matrix, learners: Mapping[str, Learner], folder: Folder
) -> DataFrame:
    """Fit and save the models, then reload them and score all rows."""
    if not matrix.scaling.rows:
        return build_empty_predictions(matrix.rows, list(learners))
    ModelSet.fit(matrix, learners).save(folder)
    return checkpoint(ModelSet.load(folder).score(matrix.rows))


def predict_out_of_fold(
    learners: Mapping[str, Learner], folds: Folds, rows: DataFrame
) -> DataFrame:
    """Score each fold's validation `vectors` with models trained only on earlier periods."""
    usable_periods = folds.usable(rows)
    fit_jobs = [
        (period, name) for period in reversed(usable_periods) for name in learners
    ]

    def fit_fold(job: tuple) -> Model:
        period, name = job
        return fit(learners[name], rows.where(folds.period < period))

    models = dict(
        zip(
            fit_jobs,
            run_concurrently(rows.sparkSession, fit_fold, fit_jobs),
            strict=True,
        )
    )
    models_by_period = {
        period: {name: models[period, name] for name in learners}
        for period in usable_periods
    }
    predictions = [
        predict(rows.where(folds.period == period), models_by_period[period])
        for period in usable_periods
    ]
    # Checkpoint each fold first: Spark zips co-partitioned inputs in a union, so a single task
    # would otherwise read its vectors once per fold.
    scored = run_concurrently(rows.sparkSession, checkpoint, predictions)
    return checkpoint(
        reduce(DataFrame.union, scored, build_empty_predictions(rows, list(learners)))
    )


def build_metric_columns(learners: Mapping[str, Learner]) -> list[Column]:
    """Build metric aggregates: accuracy for classifiers, mean absolute error for regressors."""
    accuracy_sql = "avg(int(int({} > 0.5D) = {}))"
    mae_sql = "avg(abs({} - {}))"
    return [
        F.expr(
            (accuracy_sql if learner.classifies else mae_sql).format(
                name, learner.label
            )
        ).alias(name)
        for name, learner in learners.items()
    ]


def score_folds(
    learners: Mapping[str, Learner], folds: Folds, rows: DataFrame
) -> dict[str, list[float]]:
    """Return each learner's `build_metric_columns` metric per fold, in chronological order.

    Only folds with both training and validation rows are included.
    """
    scored = predict_out_of_fold(learners, folds, rows)
    fold_metrics = sorted(
        scored.groupBy(folds.period).agg(*build_metric_columns(learners)).collect()
    )
    return {name: [fold[name] for fold in fold_metrics] for name in learners}
