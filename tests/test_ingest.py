from datetime import timedelta

import pytest
from matchframe.plans.ingest import boxscores, gaps
from tests import builders
from tests.builders import OPENING_DAY, make_game


def collect_columns(table, *columns: str) -> list:
    rows = sorted(table.read().select(*columns).collect())
    return rows if len(columns) > 1 else [value for (value,) in rows]


def make_odds_page(
    home_team: str, cell_text: str, day_offset: int = 0, **overrides
) -> dict:
    return {
        "season": "2023-24",
        "gm_date": OPENING_DAY + timedelta(day_offset),
        "home_team": home_team,
        "away_team": "B",
        "market": "spread",
        "bet_period": "full",
        "cell_text": cell_text,
        **overrides,
    }


def test_explicit_dates_override_detail_gap_detection(spark):
    games = [*make_game("1", 0, "A", "B"), *make_game("2", 1, "A", "B")]
    gaps_df = gaps.find_detail_gaps(
        builders.tables(spark, team_basic_boxscores=games), [OPENING_DAY]
    )
    assert gaps_df.select("game_id", "reason").collect() == [("1", "requested")] * 3
