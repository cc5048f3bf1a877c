"""Stage intermediate tables in the shared scratch folder with low disk usage."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from matchframe.sources.scratch import Staged

_LOW_DISK_USAGE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


@contextmanager
def frugal_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable zstd compression and shuffle file cleanup after each write.

    Settings already configured on the session are not overridden.
    """
    unset_keys = [
        key for key in _LOW_DISK_USAGE_CONF if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _LOW_DISK_USAGE_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def stage(df: DataFrame) -> Staged:
    """Materialise `df` as a staged table that survives executor loss.

    Spark has size statistics for a staged table. In a join it broadcasts the table if it is under
    the broadcast threshold, and can otherwise split skewed partitions, which it cannot do directly
    after an aggregation.
    """
    with frugal_writes(df.sparkSession):
        return Staged(df)


def split_hot_keys(
    df: DataFrame, key: str, load: Column, threshold: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return (cold rows, hot rows or None); a key is hot if its aggregate `load` exceeds `threshold`."""
    key_loads = df.groupBy(key).agg(load.alias("load"))
    hot_keys = stage(key_loads.where(key_loads["load"] > threshold).select(key)).rows
    if hot_keys.isEmpty():
        return df, None
    return df.join(hot_keys, key, "left_anti"), df.join(hot_keys, key, "left_semi")
