"""Checkpoints and staging tables, kept on shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from matchframe.sources.folders import Folder, TemporaryFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_ENABLED = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_folder(spark: SparkSession) -> Folder:
    """The folder named in `spark.checkpoint.dir`; only a local session may leave it unset."""
    path = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    if path:
        return Folder(spark, path)
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
        )
    return Folder(spark, _get_local_temp_dir())


@cache
def _get_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="matchframe-")


def create_scratch_folder(spark: SparkSession, prefix: str) -> TemporaryFolder:
    """Create a temporary folder on shared storage that is deleted on application exit."""
    return TemporaryFolder(get_checkpoint_folder(spark), prefix)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize `frame` and truncate its lineage with a reliable checkpoint."""
    spark_context = frame.sparkSession.sparkContext
    if spark_context.getCheckpointDir() is None:
        spark_context.setCheckpointDir(
            create_scratch_folder(frame.sparkSession, "checkpoints").path
        )
    return frame.checkpoint()


@contextmanager
def dropping_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each write, instead of waiting for garbage collection.

    A value that is already set on the session is left unchanged.
    """
    if spark.conf.get(SHUFFLE_CLEANUP_ENABLED, None) is not None:
        yield
        return
    spark.conf.set(SHUFFLE_CLEANUP_ENABLED, "true")
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP_ENABLED)


class Staged:
    """A large DataFrame materialized to shared storage. Unlike a checkpoint, it can be deleted.

    As a context manager, it returns `rows` on entry and deletes the staged files on exit.
    """

    def __init__(self, frame: DataFrame, partition_by: str | None = None):
        self._folder = create_scratch_folder(frame.sparkSession, "staged")
        path = (self._folder / "rows").path
        writer = frame.write.option("parquet.enable.dictionary", False)
        writer.parquet(path, partitionBy=partition_by)
        self.rows = frame.sparkSession.read.schema(frame.schema).parquet(path)

    def discard(self) -> None:
        self._folder.discard()

    def __enter__(self) -> DataFrame:
        return self.rows

    def __exit__(self, *_) -> None:
        self.discard()
