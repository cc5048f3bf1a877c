"""Explicit input table schemas. Nothing is inferred, because IDs are strings with leading zeros."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
DOUBLE = DoubleType()
DATE = DateType()


def build_schema(*field_groups: tuple[str, DataType]) -> StructType:
    """Build a schema from pairs of space-separated column names and their shared data type."""
    return StructType(
        [
            StructField(name, data_type)
            for names, data_type in field_groups
            for name in names.split()
        ]
    )


def _build_log_schema(*field_groups: tuple[str, DataType]) -> StructType:
    """Build the schema of a log table that appends a row per fetch; higher `ingest_seq` is newer."""
    return build_schema(
        ("ingest_seq", LongType()),
        ("landed_at", TimestampNTZType()),
        ("league", TEXT),
        *field_groups,
    )


_DETAIL_ID_FIELDS = ("game_id team_id team_name team_abbreviation team_city", TEXT)
_ODDS_GAME_FIELDS = (("season", TEXT), ("gm_date", DATE), ("away_team home_team", TEXT))
_TRACKING_FIELDS = (
    ("dist", DOUBLE),
    ("orbc drbc rbc tchs sast ftast passes ast cfgm cfga", INT),
    ("cfg_pct", DOUBLE),
    ("ufgm ufga", INT),
    ("ufg_pct fg_pct", DOUBLE),
    ("dfgm dfga", INT),
    ("dfg_pct", DOUBLE),
)

SCHEMAS: dict[str, StructType] = {
    "team_basic_boxscores": _build_log_schema(
        ("season season_type team_id team_abbreviation team_name game_id", TEXT),
        ("game_date", DATE),
        ("matchup wl", TEXT),
        ("mins fgm fga", INT),
        ("fg_pct", DOUBLE),
        ("fg3m fg3a", INT),
        ("fg3_pct", DOUBLE),
        ("ftm fta", INT),
        ("ft_pct", DOUBLE),
        ("oreb dreb reb ast stl blk tov pf pts plus_minus", INT),
    ),
    "team_advanced_boxscores": _build_log_schema(
        _DETAIL_ID_FIELDS,
        ("mins", TEXT),
        (
            "e_off_rating off_rating e_def_rating def_rating e_net_rating net_rating",
            DOUBLE,
        ),
        (
            "ast_pct ast_tov ast_ratio oreb_pct dreb_pct reb_pct e_tm_tov_pct tm_tov_pct",
            DOUBLE,
        ),
        ("efg_pct ts_pct usg_pct e_usg_pct e_pace pace pace_per40 poss pie", DOUBLE),
    ),
    "team_scoring_boxscores": _build_log_schema(
        _DETAIL_ID_FIELDS,
        ("mins", TEXT),
        (
            "pct_fga_2pt pct_fga_3pt pct_pts_2pt pct_pts_2pt_mr pct_pts_3pt pct_pts_fb",
            DOUBLE,
        ),
        ("pct_pts_ft pct_pts_off_tov pct_pts_paint pct_ast_2pm pct_uast_2pm", DOUBLE),
        ("pct_ast_3pm pct_uast_3pm pct_ast_fgm pct_uast_fgm", DOUBLE),
    ),
    "team_tracking_boxscores": _build_log_schema(
        _DETAIL_ID_FIELDS, ("mins", INT), *_TRACKING_FIELDS
    ),
    "player_tracking_boxscores": _build_log_schema(
        ("game_id team_id team_abbreviation team_city", TEXT),
        ("player_id player_name start_position player_comment", TEXT),
        ("mins", INT),
        ("spd", DOUBLE),
        *_TRACKING_FIELDS,
    ),
    "daily_team_measures": _build_log_schema(
        ("season", TEXT),
        ("game_date", DATE),
        ("team_id measure_type", TEXT),
        (
            "stat_list",
            ArrayType(build_schema(("stat_name", TEXT), ("stat_value", DOUBLE))),
        ),
    ),
    "spreads": _build_log_schema(
        *_ODDS_GAME_FIELDS,
        ("away_opening_spread home_opening_spread away_spread home_spread", TEXT),
    ),
    "moneylines": _build_log_schema(
        *_ODDS_GAME_FIELDS, ("away_opening_ml home_opening_ml away_ml home_ml", TEXT)
    ),
    "odds_cells": _build_log_schema(
        *_ODDS_GAME_FIELDS,
        (
            "market bet_period event_status away_opener home_opener cell_text scoreboard_text",
            TEXT,
        ),
    ),
    "slate_feed": _build_log_schema(
        ("game_date", DATE),
        ("away_team home_team", TEXT),
        (
            "book_lines",
            ArrayType(
                build_schema(("book away_spread home_spread ou away_ml home_ml", TEXT))
            ),
        ),
    ),
    "prediction_log": _build_log_schema(
        ("model_name", TEXT),
        ("game_date", DATE),
        ("home_team away_team", TEXT),
        (
            "home_spread home_moneyline away_moneyline ou home_score_pred away_score_pred",
            DOUBLE,
        ),
        ("home_win_prob home_cover_prob away_cover_prob", DOUBLE),
    ),
    "team_aliases": build_schema(("league alias_text alias_kind team_code", TEXT)),
}

# The four team box-score tables by their short names, and the key that they share.
BOXSCORE_TABLES = {
    "basic": "team_basic_boxscores",
    "advanced": "team_advanced_boxscores",
    "scoring": "team_scoring_boxscores",
    "tracking": "team_tracking_boxscores",
}
DETAIL_KINDS = ("advanced", "scoring", "tracking")
BOXSCORE_KEY = ["league", "game_id", "team_id"]
GAME_KEY = ["league", "game_id"]
ODDS_KEY = ["league", "gm_date", "away_team", "home_team"]
FIXTURE_KEY = ["league", "game_date", "home_team", "away_team"]
