from dataclasses import replace

import pytest

from matchframe.plans.betting import grading, prices, thresholds
from matchframe.sources.csv_files import append_csv
from tests import builders
from tests.builders import OPENING_DAY, make_game


def make_picks_df(spark, count: int, won_expr: str):
    columns = [
        "'east' league",
        "id game_id",
        "0 game_date",
        "1 bet_home",
        f"{won_expr} AS ats_won",
    ]
    return spark.range(count).selectExpr(*columns)


def test_grade_log_grades_push_as_null_with_season_filter(spark, folder):
    rows = make_game("0", -400, "A", "B", season="2022-23")
    for margin in (6, 5, 4):
        rows += make_game(f"{margin}", 0, f"H{margin}", "B", (margin, 0))
    tables = builders.tables(spark, team_basic_boxscores=rows)
    prediction = {
        "home_spread": -5.0,
        "home_score_pred": 107.0,
        "away_score_pred": 100.0,
    }
    base_entry = {
        "model_name": "linear",
        "game_date": OPENING_DAY,
        "away_team": "B",
        **prediction,
    }
    log = [
        {**base_entry, "home_team": team} for team in ("H6", "H5", "H4", "postponed")
    ]
    append_csv(builders.table(spark, "prediction_log", log), folder / "log")
    graded_df = grading.grade_log(
        folder / "log", tables, folder / "report", season="2023-24"
    )
    outcomes = dict(graded_df.select("home_team", "ats_won").collect())
    assert outcomes == {"H6": 1, "H5": None, "H4": 0, "postponed": None}


def test_filtered_bets_match_best_threshold_counts(spark):
    confident_rows = [
        ("east", "sure", prob, int(prob > 0.6)) for prob in (0.5, 0.55, 0.6, 0.61, 0.9)
    ]
    losing_rows = [("east", "losing", prob, 0) for prob in (0.5, 0.7)]
    schema = "league string, model_name string, prob_avg double, bet_won int"
    bets_df = spark.createDataFrame(confident_rows + losing_rows, schema)
    best_df = thresholds.select_best_thresholds(bets_df)
    assert sorted(best_df.select("model_name", "step_no", "bets").collect()) == [
        ("losing", 0, 2),
        ("sure", 100, 2),
    ]
    selected_probs = sorted(
        row.prob_avg
        for row in thresholds.filter_bets_by_threshold(bets_df, best_df).collect()
    )
    assert selected_probs == [0.5, 0.61, 0.7, 0.9]


def test_line_shopping_turns_push_into_win_and_reports_unquoted_picks(spark, folder):
    prediction = {"model_name": "linear", "game_date": OPENING_DAY, "home_spread": -5.0}
    prediction |= {
        "home_score_pred": 107.0,
        "away_score_pred": 100.0,
        "home_win_prob": 0.7,
    }
    quote_key = {
        "season": "2023-24",
        "gm_date": OPENING_DAY,
        "home_team": "A",
        "away_team": "B",
    }
    tables = builders.tables(
        spark,
        team_basic_boxscores=make_game("1", 0, "A", "B", (105, 100))
        + make_game("2", 0, "C", "D"),
        prediction_log=[
            {**prediction, "home_team": home, "away_team": away}
            for home, away in ("AB", "CD")
        ],
        spreads=[{**quote_key, "home_spread": "-5-110,-4½-110,OFF"}],
        moneylines=[{**quote_key, "home_ml": "-200,-125"}],
    )
    bets = {
        bet.market: bet[-5:]
        for bet in prices.run_line_shopping(tables, folder).collect()
    }
    assert bets["spread"] == pytest.approx((-5, -4.5, 0, 3 / 1.1, 3 / 1.1))
    assert bets["moneyline"] == pytest.approx((1.5, 1.8, 5, 8, 3))
    report = builders.read_report(folder / "returns_by_quote")
    returns = {(row["market"], row["quote"]): float(row["roi"]) for row in report}
    assert [returns[key] for key in sorted(returns)] == pytest.approx(
        [0.8, 0.5, 1 / 1.1, 0]
    )
    assert [
        row["game_id"] for row in builders.read_report(folder / "unquoted_picks")
    ] == ["2", "2"]
