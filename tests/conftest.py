"""Shared fixtures for the Spark session and test data."""

import os
from pathlib import Path

import pytest

from matchframe.session import MAX_GROUP_ROWS, get_session
from matchframe.sources.folders import Folder
from tests.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": 8,
            "spark.sql.execution.arrow.pyspark.enabled": True,
            "spark.python.unix.domain.socket.enabled": True,
            "spark.sql.warehouse.dir": base_dir / "warehouse",
            "spark.checkpoint.dir": base_dir / "shared",
            "spark.local.dir": base_dir / "local",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(small_dir, tmp_path_factory) -> str:
    target = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(Path(small_dir), target)
    return str(target)


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of a test."""
    overridden_keys = []

    def apply_settings(settings: dict) -> None:
        for key, value in settings.items():
            overridden_keys.append(key)
            spark.conf.set(key, str(value))

    yield apply_settings
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def long_groups(configure):
    """Lower the group size limit so that groups beyond a few rows are too large for one task."""
    configure(
        {MAX_GROUP_ROWS: 7, "spark.sql.adaptive.coalescePartitions.enabled": False}
    )
