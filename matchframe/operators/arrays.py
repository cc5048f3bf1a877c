"""Convert fixed-length array columns to and from NumPy matrices. Null elements map to NaN."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

DOUBLES = ArrayType(DoubleType())


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix with one row per array."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an array column with one array per row."""
    num_rows, width = matrix.shape
    elements = np.ascontiguousarray(matrix).ravel()
    offsets = np.arange(num_rows + 1, dtype=np.int32) * width
    return pa.ListArray.from_arrays(
        offsets, pa.array(elements, mask=np.isnan(elements))
    )


def map_matrix(
    column: Column | str, func: Callable[[np.ndarray], np.ndarray]
) -> Column:
    """Apply a row-wise matrix function to an array column, one batch at a time.

    Spark evaluates `transform` and `zip_with` element by element without codegen, which is
    several times slower for arrays with hundreds of elements.
    """

    @F.arrow_udf(DOUBLES)
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from_matrix(func(to_matrix(batch)))

    return map_batches(column)
