"""Linear classifiers fitted with Newton's method, using one pass over the blocks per step.

Correlated features and weak regularisation make the loss so ill-conditioned that MLlib's optimiser
needs hundreds of passes. With the full Hessian (features by features), a few are enough.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.operators.blocks import MatrixBlocks
from matchframe.plans.models.formulas import BlockClassifier, feature_sql
from matchframe.plans.models.learners import MAX_ITERATIONS, Learner, NotConvergedError
from matchframe.plans.models.stepwise import logistic, ridge

# The loss, and its gradient and Hessian with respect to the weights.
Derivatives = tuple[float, np.ndarray, np.ndarray]
# Maps rows multiplied by their label sign (+1 or -1) and their margins to summed `Derivatives`.
LossFunction = Callable[[np.ndarray, np.ndarray], Derivatives]

_MIN_LOSS_DECREASE = 1e-12


def minimize_loss(
    blocks: MatrixBlocks, loss_fn: LossFunction, penalty: float
) -> np.ndarray:
    """Return the intercept and weights that minimise `mean loss + penalty / 2 * ||weights||^2`.

    `blocks` uses the layout of `BlockClassifier.model`. The intercept is not regularised.
    """
    loss, gradient, hessian = _evaluate_objective(blocks, loss_fn, penalty, np.zeros(1))
    weights, step_size = np.zeros(len(gradient)), 1.0
    for _ in range(MAX_ITERATIONS):
        step = step_size * np.linalg.lstsq(hessian, gradient)[0]
        if gradient @ step < _MIN_LOSS_DECREASE:
            return weights
        candidate = _evaluate_objective(blocks, loss_fn, penalty, weights - step)
        if candidate[0] < loss:
            (loss, gradient, hessian), weights, step_size = (
                candidate,
                weights - step,
                1.0,
            )
        else:
            step_size /= 2
    raise NotConvergedError(f"Newton's method ran out of {MAX_ITERATIONS} passes")


class LogOddsModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Outputs `rawPrediction` like an MLlib logistic model. Supports MLlib persistence."""

    weights = Param(
        Params._dummy(), "weights", "the intercept, then the weight of each feature"
    )

    @property
    def coefficients(self) -> DenseVector:
        return DenseVector(self.getOrDefault(self.weights)[1:])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        intercept, *weights = self.getOrDefault(self.weights)
        terms = [
            f"{weight}D * {feature_sql(index)}" for index, weight in enumerate(weights)
        ]
        unpacked_df = dataset.withColumn("_x", vector_to_array("features"))
        scored_df = unpacked_df.withColumn(
            "_score", F.expr(" + ".join([f"{intercept}D", *terms]))
        )
        raw_prediction = array_to_vector(F.expr("array(-_score, _score)"))
        return scored_df.withColumn("rawPrediction", raw_prediction).drop(
            "_x", "_score"
        )


@dataclass(frozen=True)
class ExactLogistic(BlockClassifier):
    """Logistic regression that minimises `mean log loss + penalty / 2 * ||weights||^2`."""

    penalty: float

    def model(self, blocks: MatrixBlocks) -> LogOddsModel:
        model = LogOddsModel()
        model.set(
            model.weights, minimize_loss(blocks, _log_loss, self.penalty).tolist()
        )
        return model


def exact_logistic(label: str, penalty: float) -> Learner:
    return Learner(ExactLogistic, label, {"penalty": penalty})


def _log_loss(signed: np.ndarray, margins: np.ndarray) -> Derivatives:
    error_probs = logistic(-margins)
    weighted_rows = signed * np.sqrt(error_probs * (1 - error_probs))[:, None]
    return (
        np.logaddexp(0, -margins).sum(),
        -error_probs @ signed,
        weighted_rows.T @ weighted_rows,
    )


def _evaluate_objective(
    blocks: MatrixBlocks, loss_fn: LossFunction, penalty: float, weights: np.ndarray
) -> Derivatives:
    def evaluate_block(_, block: np.ndarray) -> dict:
        signed = block[:, :-2] * (2 * block[:, -2:-1] - 1)
        loss, gradient, hessian = loss_fn(signed, (signed * weights).sum(axis=1))
        return {
            "rows": len(block),
            "loss": loss,
            "slope": gradient,
            "curvature": hessian,
        }

    sums = blocks.sum(evaluate_block)
    loss, gradient, hessian = (
        sums[name] / sums["rows"] for name in ("loss", "slope", "curvature")
    )
    l2_hessian = ridge(len(gradient), penalty)
    l2_gradient = l2_hessian.diagonal() * weights
    return (
        loss + (l2_gradient * weights).sum() / 2,
        gradient + l2_gradient,
        hessian + l2_hessian,
    )
