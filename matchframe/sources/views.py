"""Register warehouse tables as temporary views in the Spark catalog for listing and SQL queries.

The warehouse folder is the single source of truth, so there is no metastore to keep in sync. Any
session can discover the tables written by any job and read their latest committed version. Table
names are derived from folder paths: `live_ratings/teams` becomes `live_ratings_teams`.
"""

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame

from matchframe.session import run_concurrently, create_local_dataframe
from matchframe.sources.folders import Folder
from matchframe.sources.store import StoredTable

# Jobs write their tables either to the warehouse root or to a job-specific subfolder.
_MAX_SEARCH_DEPTH = 2
_REGISTERED_TABLES_KEY = "spark.matchframe.registeredTables"


def find_tables(warehouse: Folder) -> dict[str, StoredTable]:
    """Return the stored tables by name, excluding reports, models and uncommitted tables."""
    tables = {}
    for path, table in _walk_tables(warehouse, _MAX_SEARCH_DEPTH):
        name = re.sub(r"[^a-z0-9]+", "_", path.lower())
        if tables.setdefault(name, table) is not table:
            raise ValueError(
                f"{tables[name].folder.path} and {table.folder.path} are both {name}"
            )
    return tables


def register_tables(warehouse: Folder) -> dict[str, StoredTable]:
    """Register the stored tables as temporary views, replacing those from any previous call."""
    spark = warehouse.spark
    tables = find_tables(warehouse)
    for name in set(spark.conf.get(_REGISTERED_TABLES_KEY, "").split()) - set(tables):
        spark.catalog.dropTempView(name)
    run_concurrently(
        spark, lambda name: tables[name].read().createOrReplaceTempView(name), tables
    )
    spark.conf.set(_REGISTERED_TABLES_KEY, " ".join(tables))
    return tables


def list_tables(warehouse: Folder, stored_only: bool = False) -> DataFrame:
    """List catalog tables with their columns and row counts; only stored ones have a `version`."""
    spark = warehouse.spark
    tables = register_tables(warehouse)

    def describe_table(name: str) -> tuple:
        df = spark.table(name)
        version = tables[name].version() if name in tables else None
        return name, version, df.count(), [" ".join(column) for column in df.dtypes]

    names = sorted(table.name for table in spark.catalog.listTables())
    summaries = run_concurrently(
        spark, describe_table, [n for n in names if n in tables or not stored_only]
    )
    schema = "table_name string, version int, row_count bigint, columns array<string>"
    return create_local_dataframe(spark, summaries, schema)


def run_sql(warehouse: Folder, sql_text: str, **parameters: object) -> DataFrame:
    """Run a SQL query against the stored tables, binding `parameters` to `:name` markers."""
    register_tables(warehouse)
    return warehouse.spark.sql(sql_text, args=parameters)


def _walk_tables(folder: Folder, depth: int) -> Iterator[tuple[str, StoredTable]]:
    for name in folder.subfolders():
        if (table := StoredTable(folder / name, ())).exists():
            yield name, table
        elif depth > 1 and not table.folder.has_versions():
            yield from (
                (f"{name}/{path}", child)
                for path, child in _walk_tables(folder / name, depth - 1)
            )
