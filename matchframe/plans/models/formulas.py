"""Classifiers that train on matrix blocks and score with a SQL expression."""

from abc import ABC, abstractmethod

from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.operators.blocks import MatrixBlocks
from matchframe.plans.models.matrices import build_design_blocks
from matchframe.sources.schemas import GAME_KEY

# Pseudorandom integer shared by both rows of a game, bounded so a double represents it exactly.
GAME_HASH_SQL = f"pmod(xxhash64({', '.join(GAME_KEY)}), {2**52})"


def feature_sql(index: int) -> str:
    """Return the SQL expression a formula uses to reference the feature at `index`."""
    return f"_x[{index}]"


class FormulaModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Outputs the positive-class probability as `prediction`. Supports MLlib persistence."""

    formula = Param(
        Params._dummy(), "formula", "the chance in SQL, before it is cut to [0, 1]"
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        probability = F.expr(
            f"least(greatest({self.getOrDefault(self.formula)}, 0D), 1D)"
        )
        unpacked_df = dataset.withColumn("_x", vector_to_array("features"))
        return unpacked_df.withColumn("prediction", probability).drop("_x")


class BlockClassifier(ABC):
    """Base class for block-trained classifiers that replace an MLlib estimator in a `Learner`."""

    @abstractmethod
    def model(self, blocks: MatrixBlocks) -> Model:
        """Fit a model on blocks laid out as a constant 1, features, label and `GAME_HASH_SQL`."""

    def fit(self, dataset: DataFrame) -> Model:
        unpacked_df = dataset.withColumn("features", vector_to_array("features"))
        with build_design_blocks(unpacked_df, ["label", "draw"]) as blocks:
            return self.model(blocks)


class FormulaClassifier(BlockClassifier):
    """Base class for block classifiers that produce a `FormulaModel`."""

    @abstractmethod
    def formula(self, blocks: MatrixBlocks) -> str:
        """Fit on the blocks passed to `model` and return SQL for the positive-class probability."""

    def model(self, blocks: MatrixBlocks) -> FormulaModel:
        model = FormulaModel()
        model.set(model.formula, self.formula(blocks))
        return model
