"""Model families and their hyperparameters.

Game outcomes are mostly noise and the features are highly correlated, so regularisation is strong
and trees are shallow. Hyperparameters are fixed here and never tuned on the test set.

Training is never silently cut short by an iteration limit. Linear models run until they converge.
Boosted trees and the neural network tune their iteration count on a validation subset of the
training games, then refit on all of them (see `training.tune_max_iter`). Reaching `MAX_ITERATIONS`
is an error.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.classification import (
    Classifier,
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.param.shared import HasSeed
from pyspark.ml.regression import GBTRegressor, LinearRegression

from matchframe.plans.models.formulas import BlockClassifier

SEED = 7
HIDDEN_LAYERS = (512, 256, 64)
PENALTY = 0.3
MAX_ITERATIONS = 5_000

_BOOSTING_PARAMS = {
    "stepSize": 0.2,
    "featureSubsetStrategy": "onethird",
    "minWeightFractionPerNode": 0.04,
    "seed": SEED,
}
_CONVERGENCE_PARAMS = {"maxIter": MAX_ITERATIONS, "tol": 1e-6}
# Classifiers stop once the relative loss improvement over 20 iterations falls below this tolerance.
_CLASSIFIER_CONVERGENCE_PARAMS = {**_CONVERGENCE_PARAMS, "tol": 1e-4}


class NotConvergedError(ArithmeticError):
    """Raised when training reaches the iteration limit before meeting its stopping criterion."""


@dataclass(frozen=True)
class Learner:
    """An estimator class with its hyperparameters and label column."""

    family: type[Estimator | BlockClassifier]
    label: str
    settings: Mapping[str, object]
    effort: int = 1
    """Compute cost per row relative to a linear model, used to set the number of tasks."""

    @property
    def classifies(self) -> bool:
        return issubclass(self.family, Classifier | BlockClassifier)

    @property
    def draws(self) -> bool:
        """Whether the estimator takes a random seed."""
        return issubclass(self.family, HasSeed)


def least_squares(label: str) -> Learner:
    """Return a least-squares learner.

    Some features are linearly dependent; the tiny ridge penalty only makes the solution unique.
    """
    return Learner(LinearRegression, label, {"solver": "normal", "regParam": 1e-10})


def elastic_net(label: str, alpha: float = 0.2, l1_ratio: float = 0.5) -> Learner:
    settings = {"regParam": alpha, "elasticNetParam": l1_ratio, **_CONVERGENCE_PARAMS}
    return Learner(LinearRegression, label, settings)


def huber(label: str) -> Learner:
    return Learner(
        LinearRegression,
        label,
        {"loss": "huber", "regParam": 0.1, **_CONVERGENCE_PARAMS},
    )


def boosted_regression(label: str) -> Learner:
    return Learner(GBTRegressor, label, {"maxDepth": 3, **_BOOSTING_PARAMS})


def logistic(label: str, penalty: float = PENALTY) -> Learner:
    return Learner(
        LogisticRegression,
        label,
        {"regParam": penalty, **_CLASSIFIER_CONVERGENCE_PARAMS},
    )


def hinge(label: str, penalty: float = PENALTY) -> Learner:
    return Learner(
        LinearSVC, label, {"regParam": penalty, **_CLASSIFIER_CONVERGENCE_PARAMS}
    )


def boosted(label: str) -> Learner:
    return Learner(GBTClassifier, label, {"maxDepth": 2, **_BOOSTING_PARAMS})


def forest(label: str) -> Learner:
    settings = {
        "numTrees": 60,
        "maxDepth": 6,
        "minWeightFractionPerNode": 0.005,
        "seed": SEED,
    }
    return Learner(RandomForestClassifier, label, settings)


def neural(label: str, num_features: int) -> Learner:
    """Return a multilayer perceptron learner. Uses early stopping because MLlib lacks dropout."""
    layers = [num_features, *HIDDEN_LAYERS, 2]
    settings = {"layers": layers, "blockSize": 256, "seed": SEED}
    return Learner(
        MultilayerPerceptronClassifier, label, settings, effort=HIDDEN_LAYERS[0]
    )


CLASSIFIERS = {
    "logistic": logistic,
    "hinge": hinge,
    "boosted": boosted,
    "forest": forest,
}
LINEAR_REGRESSORS = {
    "least_squares": least_squares,
    "elastic_net": elastic_net,
    "huber": huber,
}
REGRESSORS = {**LINEAR_REGRESSORS, "boosted": boosted_regression}
