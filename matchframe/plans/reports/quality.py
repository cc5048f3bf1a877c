"""Data quality audits of box scores and odds, and temp views for querying box scores in SQL."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.functions.numbers import is_missing_sql
from matchframe.functions.odds import quote_count
from matchframe.operators.dedupe import latest_per_key
from matchframe.plans.cleaning.odds import MARKETS, SIDES, Market
from matchframe.plans.cleaning.teams import add_team_codes
from matchframe.sources.schemas import (
    BOXSCORE_KEY,
    BOXSCORE_TABLES,
    DETAIL_KINDS,
    SCHEMAS,
)
from matchframe.sources.tables import Tables

VIEWS = {kind: f"{kind}_boxscores" for kind in BOXSCORE_TABLES}

_NON_NULL_COLUMNS = {"ingest_seq", "landed_at", *BOXSCORE_KEY}
_PROFILED_FIELDS = {
    kind: [field for field in SCHEMAS[name] if field.name not in _NON_NULL_COLUMNS]
    for kind, name in BOXSCORE_TABLES.items()
}


def _build_null_count_sql(kind: str, extra_columns_sql: str = "") -> str:
    null_count_sql = " + ".join(
        f"int({is_missing_sql(field)})" for field in _PROFILED_FIELDS[kind]
    )
    return f"SELECT {', '.join(BOXSCORE_KEY)}, {extra_columns_sql} {null_count_sql} AS {kind}_nulls FROM {VIEWS[kind]}"


INCOMPLETE_ROWS_SQL = f"""
SELECT *
FROM ({_build_null_count_sql("basic", "game_date, matchup,")} WHERE season = :season)
LEFT JOIN ({_build_null_count_sql("advanced")}) USING (league, game_id, team_id)
LEFT JOIN ({_build_null_count_sql("scoring")}) USING (league, game_id, team_id)
LEFT JOIN ({_build_null_count_sql("tracking")}) USING (league, game_id, team_id)
WHERE coalesce(basic_nulls + advanced_nulls + scoring_nulls + tracking_nulls, 1) > 0
"""


def register_boxscores(tables: Tables) -> None:
    """Register each box-score table as a temp view with the latest row per team and game."""
    for kind, view in VIEWS.items():
        latest_per_key(tables.boxscores(kind), BOXSCORE_KEY).createOrReplaceTempView(
            view
        )


def run_sql(tables: Tables, query: str, season: str | None = None) -> DataFrame:
    """Run a SQL query against the `register_boxscores` views, binding the `:season` parameter."""
    register_boxscores(tables)
    return tables.spark.sql(query, args={"season": season})


def profile_nulls(tables: Tables) -> DataFrame:
    """Count nulls and NaNs per column and season in the four box-score tables.

    Each row is reduced to a null bitmask before the shuffle, and only the distinct bitmasks
    are exploded back into per-column counts.
    """

    def compute_null_masks(kind: str, *extra_columns: str) -> DataFrame:
        bit_exprs = [
            f"IF({is_missing_sql(field)}, {1 << i}L, 0L)"
            for i, field in enumerate(_PROFILED_FIELDS[kind])
        ]
        masks = tables.boxscores(kind).selectExpr(
            *BOXSCORE_KEY,
            "ingest_seq",
            f"{' + '.join(bit_exprs)} AS pattern",
            *extra_columns,
        )
        return latest_per_key(masks, BOXSCORE_KEY).withColumn("table_name", F.lit(kind))

    basic_masks = compute_null_masks("basic", "season")
    detail_masks = reduce(DataFrame.union, map(compute_null_masks, DETAIL_KINDS))
    season_lookup = basic_masks.select(*BOXSCORE_KEY, "season")
    all_masks = basic_masks.unionByName(
        detail_masks.join(season_lookup, BOXSCORE_KEY, "left")
    )
    when_clauses = " ".join(
        f"WHEN '{kind}' THEN array{tuple(field.name for field in fields)}"
        for kind, fields in _PROFILED_FIELDS.items()
    )
    return (
        all_masks.groupBy("table_name", "season", "pattern")
        .count()
        .selectExpr(
            "*", f"posexplode(CASE table_name {when_clauses} END) AS (bit, column_name)"
        )
        .groupBy("table_name", "season", "column_name")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("sum(count * bit_get(pattern, bit)) AS null_count"),
        )
    )


def audit_odds(tables: Tables) -> DataFrame:
    """Audit duplicates, placeholders, missing quotes and unknown teams by market, league, season."""

    def flag_quote_issues(market: Market) -> DataFrame:
        home_text, away_text = quote_texts = [market.text(side) for side in SIDES]
        quote_counts = [quote_count(market.parse(text)) for text in quote_texts]
        return tables[market.table].select(
            F.lit(market.name).alias("market"),
            "league",
            "season",
            "gm_date",
            "away_team",
            "home_team",
            (home_text.isNull() | away_text.isNull()).alias("null_rows"),
            F.lit("[]").isin(home_text, away_text).alias("placeholder_rows"),
            (F.least(*quote_counts) == 0).alias("unquoted_rows"),
        )

    def sum_column(name: str) -> Column:
        return F.sum(name).alias(name)

    flag_columns = ["null_rows", "placeholder_rows", "unquoted_rows"]
    game_counts = (
        reduce(DataFrame.union, map(flag_quote_issues, MARKETS))
        .groupBy("market", "league", "season", "gm_date", "away_team", "home_team")
        .agg(
            F.count("*").alias("row_count"),
            *[F.count_if(flag).alias(flag) for flag in flag_columns],
        )
    )
    unmatched_count_sql = (
        "IF(home_team_code IS NULL OR away_team_code IS NULL, row_count, 0)"
    )
    return (
        add_team_codes(game_counts, tables.aliases, "home_team", "away_team")
        .groupBy("market", "league", "season")
        .agg(
            sum_column("row_count"),
            F.count("*").alias("games"),
            *map(sum_column, flag_columns),
            F.expr(f"sum({unmatched_count_sql}) AS unknown_name_rows"),
        )
    )
