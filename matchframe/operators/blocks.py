"""Fast repeated aggregations over a distributed numeric matrix.

Feature searches compare thousands of small linear models. Fitting each with its own Spark jobs
would scan the data thousands of times. Instead, all models in a step share one pass with one
matrix product per row block, and only fixed-size aggregates are returned to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.operators.arrays import to_matrix

Period = str | int
Total = TypeVar("Total")

_FAN_IN = 8
_BLOCK_CELLS = 500_000
_LEAST_TASK_CELLS = 2_000_000
_MOST_TASK_CELLS = 16_000_000


def task_count(spark: SparkSession, num_cells: int, effort: int = 1) -> int:
    """Return the partition count for an iterative fit.

    Uses all cores if there is enough work, and adds partitions as needed to cap their size.
    """
    parallelism = min(
        spark.sparkContext.defaultParallelism,
        math.ceil(num_cells * effort / _LEAST_TASK_CELLS),
    )
    return max(1, parallelism, math.ceil(num_cells / _MOST_TASK_CELLS))


class MatrixBlocks:
    """An array column packed into dense blocks, each with rows from one `period`, such as a season.

    Use as a context manager to cache the blocks. They are stored as an RDD so that each pass skips
    query planning and ends in a tree reduction. A block is at most about 4 MB, regardless of row
    width. `prepare` transforms rows during packing, which avoids an extra Python worker per task.
    """

    def __init__(
        self,
        df: DataFrame,
        numbers: Column,
        period: Column | None = None,
        prepare: Callable[[np.ndarray], np.ndarray] = np.asarray,
    ):
        period = F.lit(0) if period is None else period
        selected_df = df.select(period.alias("period"), numbers.alias("numbers"))
        schema = f"period {selected_df.dtypes[0][1]}, rows bigint, data binary"
        self._blocks = selected_df.mapInArrow(
            partial(_pack_blocks, prepare), schema
        ).rdd.map(
            lambda block: (
                block.period,
                np.frombuffer(block.data).reshape(block.rows, -1),
            )
        )

    def __enter__(self) -> MatrixBlocks:
        self._blocks.persist(StorageLevel.MEMORY_AND_DISK)
        return self

    def __exit__(self, *_) -> None:
        self._blocks.unpersist()

    def sum(
        self, func: Callable[[Period, np.ndarray], dict], chunk_cells: int | None = None
    ) -> dict:
        """Apply `func` to each (period, block) pair and sum the results by key.

        If `chunk_cells` is set, blocks are first split into chunks of about that many elements.
        """

        def sum_partition(
            blocks: Iterable[tuple[Period, np.ndarray]],
        ) -> Iterator[dict]:
            totals = {}
            for period, block in blocks:
                for chunk in (
                    _split_block(block, chunk_cells) if chunk_cells else [block]
                ):
                    totals = _merge(totals, func(period, chunk))
            yield totals

        num_partitions = self._blocks.getNumPartitions()
        if num_partitions == 0:
            return {}
        depth = max(1, math.ceil(math.log(num_partitions, _FAN_IN)))
        return self._blocks.mapPartitions(sum_partition).treeReduce(_merge, depth)

    def by_period(self, func: Callable[[np.ndarray], Total]) -> dict[Period, Total]:
        """Apply `func` to each block and sum the results by period."""
        return self.sum(lambda period, block: {period: func(block)})


@dataclass(frozen=True)
class Moments:
    """Row count, column means and centred sums of products. Instances can be merged with `+`."""

    count: int
    mean: np.ndarray
    scatter: np.ndarray
    """The full scatter matrix, or only its diagonal."""

    @classmethod
    def of(cls, block: np.ndarray) -> Moments:
        mean, centred = _centre_columns(block)
        return cls(len(block), mean, centred.T @ centred)

    @classmethod
    def of_columns(cls, block: np.ndarray) -> Moments:
        mean, centred = _centre_columns(block)
        return cls(len(block), mean, np.einsum("ij,ij->j", centred, centred))

    @classmethod
    def total(cls, partials: Iterable[Moments]) -> Moments:
        return reduce(cls.__add__, partials)

    def __add__(self, other: Moments) -> Moments:
        count = self.count + other.count
        delta = other.mean - self.mean
        delta_products = np.outer(delta, delta) if self.scatter.ndim == 2 else delta**2
        scatter = (
            self.scatter
            + other.scatter
            + delta_products * (self.count * other.count / count)
        )
        return Moments(count, self.mean + delta * (other.count / count), scatter)

    def __reduce__(self) -> tuple:
        """Pickle a full scatter matrix as its upper triangle, since it is symmetric."""
        if self.scatter.ndim == 1:
            return Moments, (self.count, self.mean, self.scatter)
        return Moments._unfolded, (
            self.count,
            self.mean,
            pack_upper_triangle(self.scatter),
        )

    @classmethod
    def _unfolded(cls, count: int, mean: np.ndarray, upper: np.ndarray) -> Moments:
        return cls(count, mean, unpack_upper_triangle(upper))

    @property
    def deviation(self) -> np.ndarray:
        """The population standard deviation of each column."""
        sum_of_squares = (
            self.scatter.diagonal() if self.scatter.ndim == 2 else self.scatter
        )
        return np.sqrt(sum_of_squares / self.count)


def pack_upper_triangle(matrix: np.ndarray) -> np.ndarray:
    """Flatten the upper triangle of a symmetric matrix, including the diagonal."""
    return matrix[~np.tri(len(matrix), k=-1, dtype=bool)]


def unpack_upper_triangle(upper: np.ndarray) -> np.ndarray:
    """Rebuild a symmetric matrix from the output of `pack_upper_triangle`."""
    size = math.isqrt(2 * len(upper))
    matrix = np.empty((size, size))
    mask = ~np.tri(size, k=-1, dtype=bool)
    matrix[mask] = matrix.T[mask] = upper
    return matrix


def _centre_columns(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    # Subtract the first row before the mean so that constant columns have exactly zero variance.
    centred = block - block[0]
    offset = centred.mean(axis=0)
    centred -= offset
    return block[0] + offset, centred


def _split_block(block: np.ndarray, chunk_cells: int) -> list[np.ndarray]:
    return np.array_split(
        block, min(max(1, math.ceil(block.size / chunk_cells)), len(block))
    )


def _merge(left: dict, right: dict) -> dict:
    return left | {
        key: left[key] + value if key in left else value for key, value in right.items()
    }


def _pack_blocks(
    prepare: Callable[[np.ndarray], np.ndarray], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for period in batch["period"].unique():
            indices = pc.indices_nonzero(pc.equal(batch["period"], period))
            max_rows = max(1, _BLOCK_CELLS // len(batch["numbers"][0]))
            for start in range(0, len(indices), max_rows):
                block = prepare(
                    to_matrix(batch["numbers"].take(indices[start : start + max_rows]))
                )
                columns = [
                    pa.array([period]),
                    pa.array([len(block)]),
                    pa.array([block.tobytes()]),
                ]
                yield pa.record_batch(columns, ["period", "rows", "data"])
