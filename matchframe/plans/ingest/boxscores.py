"""Backfill and refresh the stored box scores.

Every step is an atomic, idempotent change to a single table, so an interrupted run can be
completed by rerunning it.
"""

from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.functions.seasons import ALL_SEASONS, SeasonRange
from matchframe.operators.dedupe import latest_per_key, earliest_per_key
from matchframe.plans.ingest.gaps import find_detail_gaps
from matchframe.plans.ingest.warehouse import rejects, reports, stored, stored_boxscores
from matchframe.session import run_concurrently
from matchframe.sources.csv_files import export_csv
from matchframe.sources.folders import Folder
from matchframe.sources.landing import Landing
from matchframe.sources.schemas import (
    BOXSCORE_KEY,
    BOXSCORE_TABLES,
    DETAIL_KINDS,
    GAME_KEY,
)
from matchframe.sources.scratch import checkpoint
from matchframe.sources.store import StoredTable
from matchframe.sources.tables import Tables

LoadMode = Literal["append", "replace"]

BACKFILLED_KINDS = ("basic", "advanced", "scoring")
TRACKING_TABLES = ("team_tracking_boxscores", "player_tracking_boxscores")


def backfill(
    landing: Landing, warehouse: Folder, seasons: SeasonRange = ALL_SEASONS
) -> None:
    """Upsert landed basic, advanced and scoring files for all season phases into stored tables."""

    def load(kind: str) -> None:
        table_name = BOXSCORE_TABLES[kind]
        with landing.readable(
            table_name, BOXSCORE_KEY, rejects(warehouse, table_name)
        ) as df:
            if kind == "basic":
                df = seasons.select(df)
            elif seasons != ALL_SEASONS:
                games = stored_boxscores(warehouse, "basic").between(
                    seasons.first, seasons.last
                )
                df = df.join(games, GAME_KEY, "left_semi")
            stored_boxscores(warehouse, kind).upsert(df)

    if seasons == ALL_SEASONS:
        run_concurrently(warehouse.spark, load, BACKFILLED_KINDS)
    else:
        # Detail rows have no season column, so the game log must be loaded first to filter them.
        load("basic")
        run_concurrently(warehouse.spark, load, BACKFILLED_KINDS[1:])


def backfill_tracking(
    landing: Landing, warehouse: Folder, mode: LoadMode = "append"
) -> None:
    """Load landed team and player tracking files, keeping the earliest row for each key."""

    def load(table_name: str) -> None:
        table = stored(warehouse, table_name)
        with landing.readable(
            table_name, table.keys, rejects(warehouse, table_name)
        ) as df:
            write_earliest_records(table, df, mode)

    run_concurrently(warehouse.spark, load, TRACKING_TABLES)


def write_earliest_records(table: StoredTable, df: DataFrame, mode: LoadMode) -> None:
    """Write the earliest row per key: "append" inserts new keys, "replace" overwrites the table."""
    writers = {"append": table.insert_absent, "replace": table.replace}
    if mode not in writers:
        raise ValueError(f"mode must be 'append' or 'replace', not {mode!r}")
    writers[mode](earliest_per_key(df, table.keys))


def refresh_boxscores(source: Tables, warehouse: Folder) -> DataFrame:
    """Upsert the source game log, then detail rows for the games that lack valid ones.

    Remaining gaps are written to a report. Returns the `row_action` for every row now stored.
    """
    latest = {
        kind: latest_per_key(source.boxscores(kind), BOXSCORE_KEY)
        for kind in BOXSCORE_TABLES
    }

    def read_snapshot() -> Tables:
        return source.replacing(
            {
                table_name: stored_boxscores(warehouse, kind).read_or_empty(
                    latest[kind]
                )
                for kind, table_name in BOXSCORE_TABLES.items()
            }
        )

    def upsert(kind: str, df: DataFrame) -> None:
        stored_boxscores(warehouse, kind).swap(df.select(*BOXSCORE_KEY), df)

    before = read_snapshot()
    upsert("basic", latest["basic"])
    gaps = checkpoint(find_detail_gaps(read_snapshot()))

    def fill_gaps(kind: str) -> None:
        missing_games = gaps.where(F.col("table_name") == kind)
        upsert(kind, latest[kind].join(missing_games, GAME_KEY, "left_semi"))

    run_concurrently(warehouse.spark, fill_gaps, DETAIL_KINDS)
    after = read_snapshot()
    export_csv(find_detail_gaps(after), reports(warehouse) / "open_detail_gaps")
    return reduce(
        DataFrame.union,
        (_classify_row_changes(kind, before, after) for kind in BOXSCORE_TABLES),
    )


def _classify_row_changes(kind: str, before: Tables, after: Tables) -> DataFrame:
    previous_df = before.boxscores(kind).selectExpr(
        *BOXSCORE_KEY, "ingest_seq AS earlier_seq"
    )
    action_expr = """CASE WHEN earlier_seq IS NULL THEN 'inserted'
        WHEN earlier_seq = ingest_seq THEN 'kept' ELSE 'replaced' END AS row_action"""
    return (
        after.boxscores(kind)
        .join(previous_df, BOXSCORE_KEY, "left")
        .selectExpr(f"'{kind}' AS table_name", *BOXSCORE_KEY, "ingest_seq", action_expr)
    )
