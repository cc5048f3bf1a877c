"""Spark session setup, library configuration and concurrent job submission."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

# Row count above which an ordered group (a team's games, a ledger) is split across tasks.
MAX_GROUP_ROWS = "spark.matchframe.maxGroupRows"
# Box-score row count above which a league's Elo computation is distributed by team.
MAX_REPLAY_ROWS = "spark.matchframe.maxReplayRows"
# Minimum teams in a league for distributed Elo: parallelism is capped at one game per two teams.
MIN_SPREAD_TEAMS = "spark.matchframe.minSpreadTeams"
# Games per team in each distributed Elo window; games before the window are no longer shuffled.
SWEEP_WINDOW_GAMES = "spark.matchframe.sweepWindowGames"
# Box-score row count above which a wide table is written in batches, to limit shuffle disk usage.
INSTALMENT_ROWS = "spark.matchframe.instalmentRows"
# Number of buckets for newly created tables; defaults to one per 16 cores.
TABLE_BUCKETS = "spark.matchframe.tableBuckets"

_DEFAULTS = {
    MAX_GROUP_ROWS: 1_000_000,
    MAX_REPLAY_ROWS: 10_000_000,
    MIN_SPREAD_TEAMS: 2_000,
    SWEEP_WINDOW_GAMES: 100,
    INSTALMENT_ROWS: 200_000,
}
_CORES_PER_BUCKET = 16
_MAX_CONCURRENT_JOBS = 8
_SESSION_SETTINGS = {
    "spark.ui.enabled": False,
    "spark.ui.showConsoleProgress": False,
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": True,
    # One feature build generates more classes than the default cache of 100 holds.
    "spark.sql.codegen.cache.maxEntries": 5000,
}


def setting(spark: SparkSession, key: str) -> int:
    """Return the session's value for one of the config keys above, or its default."""
    default_buckets = max(1, spark.sparkContext.defaultParallelism // _CORES_PER_BUCKET)
    return int(
        spark.conf.get(key, str({**_DEFAULTS, TABLE_BUCKETS: default_buckets}[key]))
    )


def get_session(settings: Mapping[str, object] | None = None) -> SparkSession:
    """Get or create the Spark session; master, memory and parallelism come from spark-submit."""
    builder = SparkSession.builder.appName("matchframe")
    return builder.config(map={**_SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Submit one Spark job per item from a thread pool, so that their stages share the cluster."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small local DataFrame (e.g. one row per feature) that needs no tasks to read."""
    parsed_schema = StructType.fromDDL(schema)
    records = [dict(zip(parsed_schema.names, row, strict=True)) for row in rows]
    if not records:
        return spark.createDataFrame([], parsed_schema).limit(0)
    return spark.createDataFrame(pa.Table.from_pylist(records), parsed_schema)
