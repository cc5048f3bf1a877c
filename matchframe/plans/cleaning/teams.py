"""Normalize team names (cities, full names, nicknames and old codes) to current team codes."""

from pyspark.sql import DataFrame


def add_team_codes(df: DataFrame, aliases: DataFrame, *columns: str) -> DataFrame:
    """Add `<column>_code` by exact alias match within the league, or null if unmatched.

    The alias table grows with the number of teams, so Spark decides by size whether to broadcast.
    """
    for column in columns:
        lookup = aliases.selectExpr(
            "league", f"alias_text {column}", f"team_code {column}_code"
        )
        df = df.join(lookup, ["league", column], "left")
    return df


def resolve_teams(df: DataFrame, aliases: DataFrame, *columns: str) -> DataFrame:
    """Replace the names in `columns` with current team codes, leaving unknown names unchanged."""
    resolved_exprs = {
        column: f"coalesce({column}_code, {column}) AS {column}" for column in columns
    }
    with_codes = add_team_codes(df, aliases, *columns)
    return with_codes.selectExpr(
        *[resolved_exprs.get(name, name) for name in df.columns]
    )
