from matchframe.plans.cleaning import boxscores, games, odds
from tests import builders
from tests.builders import OPENING_DAY, make_game


def test_invalid_games_are_rejected_with_reason(spark):
    rows = [
        *make_game("good", 0, "A", "B"),
        *make_game("rerun", 0, "A", "B", wl=None),
        *make_game("rerun", 0, "A", "B"),
        make_game("lone", 0, "A", "B")[0],
        *make_game("crowd", 0, "A", "B"),
        make_game("crowd", 0, "C", "D")[0],
        *make_game("running", 0, "A", "B", wl=None),
        *make_game("undated", 0, "A", "B", game_date=None),
        *make_game("neutral", 0, "A", "B", matchup="A @ B"),
        *make_game("mirror", 0, "A", "OLD"),
    ]
    alias = {"alias_text": "OLD", "team_code": "A"}
    tables = builders.tables(spark, team_basic_boxscores=rows, team_aliases=[alias])
    validated_df = games.validate_games(games.get_latest_team_boxscores(tables))
    assert dict(
        games.filter_rejected_games(validated_df).select("game_id", "reason").collect()
    ) == {
        "lone": "one side only",
        "crowd": "more than two sides",
        "running": "not finished",
        "undated": "team, matchup, date or points missing",
        "neutral": "not one home and one away side",
        "mirror": "same team on both sides",
    }


def test_derived_counts_are_truncated_and_null_on_overflow(spark):
    basic_row = {**make_game("1", 0, "A", "B")[0], "fgm": 2**31 - 1, "fg3m": -1}
    scoring_row = {
        "game_id": "1",
        "team_id": "a",
        "pct_pts_paint": 0.29,
        "pct_pts_fb": 1e9,
    }
    tables = builders.tables(
        spark, team_basic_boxscores=[basic_row], team_scoring_boxscores=[scoring_row]
    )
    row = boxscores.join_team_stats(tables).first()
    assert (row.pts_paint, row.pts_fb, row.fg2m, row.complete) == (
        28,
        None,
        None,
        False,
    )


def test_fixtures_without_usable_lines_are_reported(spark):
    lines = {"home_spread": "pk", "away_spread": " PK", "ou": "210", "home_ml": "−110"}

    def make_feed_row(home: str, **overrides) -> dict:
        book_line = {"book": "larkspur", "away_ml": "+100", **lines, **overrides}
        fixture = {"game_date": OPENING_DAY, "home_team": home, "away_team": "Z"}
        return {**fixture, "book_lines": [book_line]}

    feed_rows = [
        make_feed_row("A"),
        make_feed_row("B"),
        make_feed_row("B", book="other"),
        make_feed_row("C", away_ml="OFF"),
    ]
    tables = builders.tables(spark, slate_feed=feed_rows)
    assert odds.clean_slate(tables).select("home_team", "home_spread").collect() == [
        ("A", 0.0)
    ]
    unpriced = odds.unpriced_fixtures(tables).select("home_team", "reason").collect()
    assert dict(unpriced) == {"B": "not offered", "C": "line missing"}
