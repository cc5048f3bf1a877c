"""Utilities for running NumPy kernels over Arrow batches of text with bounded memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 3 << 20

Kernel = Callable[[pa.RecordBatch], Iterable[Sequence]]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes, unless the session already sets a limit.

    The kernels need tens of bytes of working memory for each byte of text.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, str(_BATCH_BYTES))


def map_batches(
    df: DataFrame, kernel: Kernel, schema: str, group: str | None = None
) -> DataFrame:
    """Apply `kernel` to each non-empty batch; it must yield lists of columns in `schema` order.

    If `group` is set, rows are repartitioned by that integer column and each batch contains only
    complete groups. The caller is responsible for bounding the group size.
    """
    limit_arrow_batch_size(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        non_empty = (batch for batch in batches if batch.num_rows)
        for batch in _align_batches_to_groups(non_empty, group) if group else non_empty:
            for columns in kernel(batch):
                yield pa.record_batch(list(columns), schema=arrow_schema)

    if group:
        df = df.repartition(group).sortWithinPartitions(group)
    return df.mapInArrow(process_partition, spark_schema)


def _align_batches_to_groups(
    batches: Iterator[pa.RecordBatch], group: str
) -> Iterator[pa.RecordBatch]:
    pending_group = None
    for batch in batches:
        if pending_group is not None:
            batch = pa.concat_batches([pending_group, batch])
        keys = batch[group].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start:
            yield batch.slice(0, last_group_start)
        pending_group = batch.slice(last_group_start)
    if pending_group is not None:
        yield pending_group


def unpack_binary_array(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and n + 1 value offsets of a binary array that has no nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from data and offsets; the inverse of `unpack_binary_array`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


class CharacterClassifier:
    """Maps code points to small integer class ids, caching the result of `classify` for each."""

    def __init__(self, classify: Callable[[str], int]):
        self._classify = classify
        self._table = np.empty(0, np.int8)

    def __call__(self, code_points: np.ndarray) -> np.ndarray:
        pad_size = int(code_points.max(initial=0)) + 1 - len(self._table)
        self._table = np.pad(self._table, (0, max(pad_size, 0)), constant_values=-1)
        class_ids = self._table[code_points]
        cache_misses = np.unique(code_points[class_ids < 0])
        if not len(cache_misses):
            return class_ids
        self._table[cache_misses] = [
            self._classify(chr(code_point)) for code_point in cache_misses
        ]
        return self._table[code_points]
