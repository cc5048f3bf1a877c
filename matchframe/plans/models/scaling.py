"""Feature standardisation using training set statistics."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.operators.arrays import map_matrix
from matchframe.operators.blocks import MatrixBlocks, Moments
from matchframe.session import create_local_dataframe
from matchframe.sources.csv_files import export_csv, read_csv
from matchframe.sources.folders import Folder

# Features with a standard deviation below this threshold are treated as constant and scaled to 0.
MIN_STDDEV = 1e-12

_SCHEMA = (
    "position int, feature string, mean double, deviation double, train_rows bigint"
)


def compute_scale_factors(stddev: np.ndarray) -> np.ndarray:
    """Return the factors that scale each column to unit variance, or 0 for constant columns."""
    return 1 / np.where(stddev < MIN_STDDEV, np.inf, stddev)


@dataclass(frozen=True)
class Scaling:
    """Per-feature mean and population standard deviation, computed over `rows` training rows."""

    names: Sequence[str]
    mean: np.ndarray
    deviation: np.ndarray
    rows: int

    @classmethod
    def fit(cls, train_df: DataFrame, feature_names: Sequence[str]) -> Scaling:
        empty_moments = Moments(
            0, np.zeros(len(feature_names)), np.zeros(len(feature_names))
        )
        moments = (
            MatrixBlocks(train_df, F.col("features"))
            .by_period(Moments.of_columns)
            .get(0, empty_moments)
        )
        stddev = moments.deviation if moments.count else moments.scatter
        return cls(feature_names, moments.mean, stddev, moments.count)

    def keeping(self, feature_names: Sequence[str]) -> Scaling:
        """Return the scaling for only the given features."""
        indices = [self.names.index(name) for name in feature_names]
        return Scaling(
            feature_names, self.mean[indices], self.deviation[indices], self.rows
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Standardise the `features` array column."""
        mean = self.mean
        scale = compute_scale_factors(self.deviation)
        return df.withColumn(
            "features", map_matrix("features", lambda x: (x - mean) * scale)
        )

    def save(self, folder: Folder) -> None:
        feature_stats = zip(self.names, self.mean, self.deviation, strict=True)
        rows = [
            (position, *stats, self.rows)
            for position, stats in enumerate(feature_stats)
        ]
        export_csv(
            create_local_dataframe(folder.spark, rows, _SCHEMA).coalesce(1), folder
        )

    @classmethod
    def load(cls, folder: Folder) -> Scaling:
        feature_stats = sorted(read_csv(folder, _SCHEMA).collect())
        _, feature_names, mean, stddev, row_counts = zip(*feature_stats, strict=True)
        return cls(list(feature_names), np.array(mean), np.array(stddev), row_counts[0])
