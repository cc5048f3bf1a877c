"""Ingest daily team measures, which arrive in six overlapping groups."""

import hashlib
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.operators.dedupe import latest_per_key
from matchframe.plans.ingest.warehouse import reports, stored
from matchframe.sources.csv_files import export_csv
from matchframe.sources.folders import Folder
from matchframe.sources.scratch import checkpoint

# Listed in order of precedence for measures that appear in multiple groups.
MEASURE_GROUPS = ("Advanced", "Misc", "Four Factors", "Scoring", "Opponent", "Defense")
TEAM_DAY_KEY = ["league", "team_id", "game_date"]

_RECORD_COLUMNS = [*TEAM_DAY_KEY, "season", "ingest_seq"]


def group_by_team_day(feed: DataFrame) -> DataFrame:
    """Return one row per team-day, with each group's latest stat list (at most six) in `lists`."""
    stat_lists = feed.selectExpr(
        "*", f"array_position(array{MEASURE_GROUPS}, measure_type) AS group_no"
    )
    latest = latest_per_key(
        stat_lists.where("group_no > 0"), [*TEAM_DAY_KEY, "group_no"]
    )
    return latest.groupBy(*TEAM_DAY_KEY).agg(
        F.expr("max_by(season, ingest_seq) AS season"),
        F.expr("max(ingest_seq) AS ingest_seq"),
        F.expr("collect_list(struct(group_no, measure_type, stat_list)) AS lists"),
    )


def find_incomplete_days(team_days: DataFrame) -> DataFrame:
    """Return incomplete team-days from `group_by_team_day` along with their missing groups."""
    missing_groups_expr = f"array_join(array_except(array{MEASURE_GROUPS}, lists.measure_type), ', ') AS lacking"
    return team_days.where(f"size(lists) < {len(MEASURE_GROUPS)}").selectExpr(
        *TEAM_DAY_KEY, missing_groups_expr
    )


def explode_measures(team_days: DataFrame) -> DataFrame:
    """Return one row per complete team-day and measure, excluding ranks.

    Repeated measure names are deduplicated by group precedence, then by list position.
    """
    entries = (
        _filter_complete_days(team_days)
        .selectExpr(*TEAM_DAY_KEY, "inline(lists)")
        .selectExpr("*", "posexplode(stat_list) AS (place, entry)")
        .where("NOT contains(entry.stat_name, 'RANK')")
    )
    return entries.groupBy(*TEAM_DAY_KEY, "entry.stat_name").agg(
        F.expr(
            "min_by(nanvl(entry.stat_value, NULL), shiftleft(group_no, 32) + place) stat_value"
        ),
        F.expr(
            f"element_at(array{MEASURE_GROUPS}, int(min(group_no))) AS measure_type"
        ),
    )


def merge(feed: DataFrame, warehouse: Folder) -> DataFrame:
    """Upsert the feed with one column per measure and return the `explode_measures` output."""
    team_days = checkpoint(group_by_team_day(feed))
    export_csv(
        find_incomplete_days(team_days), reports(warehouse) / "incomplete_team_days"
    )
    measures_df = checkpoint(explode_measures(team_days))
    measure_maps = measures_df.groupBy(*TEAM_DAY_KEY).agg(
        F.expr(
            "map_from_entries(collect_list(struct(stat_name, stat_value))) AS by_name"
        )
    )
    columns = [
        F.col("by_name")[name].alias(to_column_name(name))
        for name in _collect_measure_names(measures_df)
    ]
    wide_df = (
        _filter_complete_days(team_days)
        .join(measure_maps, TEAM_DAY_KEY, "left")
        .select(*_RECORD_COLUMNS, *columns)
    )
    stored(warehouse, "team_day_measures").upsert(wide_df)
    return measures_df


def to_column_name(measure: str) -> str:
    """Convert a measure name to a lowercase column name, appending a hash if it could collide."""
    if re.fullmatch("[A-Z][A-Z0-9_]*", measure) and measure.lower() not in (
        *_RECORD_COLUMNS,
        "part",
    ):
        return measure.lower()
    digest = hashlib.sha256(measure.encode()).hexdigest()[:12]
    return f"{re.sub('[^a-z0-9]', '_', measure.lower())}_{digest}"


def find_duplicate_measures(measures_df: DataFrame) -> DataFrame:
    """Return each measure's non-null count and the first measure, by name, that it duplicates.

    Measures are compared by an order-independent 192-bit digest of all their values, which
    requires a single aggregation instead of a pairwise self-join.
    """
    row_hash_expr = (
        f"sha2(to_json(struct({', '.join(TEAM_DAY_KEY)}, stat_value + 0D)), 256)"
    )
    digests = measures_df.selectExpr(
        "stat_name", f"IF(stat_value IS NULL, NULL, {row_hash_expr}) AS digest"
    )
    xor_exprs = [
        f"bit_xor(bigint(conv(substr(digest, {1 + 12 * i}, 12), 16, 10)))"
        for i in range(4)
    ]
    fingerprints = digests.groupBy("stat_name").agg(
        F.expr("count(digest) AS filled"),
        F.expr(f"array({', '.join(xor_exprs)}) AS digest"),
    )
    canonical_name_expr = "min(stat_name) OVER (PARTITION BY filled, digest)"
    return fingerprints.selectExpr(
        "stat_name",
        "filled",
        f"nullif({canonical_name_expr}, stat_name) AS duplicate_of",
    )


def _filter_complete_days(team_days: DataFrame) -> DataFrame:
    return team_days.where(f"size(lists) = {len(MEASURE_GROUPS)}")


def _collect_measure_names(measures_df: DataFrame) -> list[str]:
    limit = int(measures_df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    names = measures_df.select("stat_name").distinct().take(limit + 1)
    if len(names) > limit:
        raise ValueError(
            f"more than {limit} measures; raise spark.sql.pivotMaxValues to keep all"
        )
    return sorted(name for (name,) in names)
