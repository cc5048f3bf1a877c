"""Check query results against hand-calculated values for seven synthetic games of A hosting B.

A is favoured by 4 in every game. Its margins against the spread are -2, 6, -14, 0, 16 and -8 in
the first season, and 6 in the second.
"""

from datetime import timedelta

import pytest
from pytest import approx

from matchframe.plans.betting import queries as betting
from matchframe.plans.cleaning.odds import DEFAULT_BOOK
from matchframe.plans.features import queries as features
from matchframe.plans.reports import queries as reports
from tests import builders
from tests.builders import OPENING_DAY, make_game

POINTS = [102, 110, 90, 104, 120, 96, 110]
DAYS = [0, 1, 2, 3, 4, 5, 300]
# A's (predicted score, win probability, cover probability) for the first four games.
# B's predicted score is always 100.
PREDICTIONS = [
    (107.0, 0.7, 0.6),
    (101.0, 0.55, 0.545),
    (99.0, 0.3, 0.475),
    (105.0, 0.7, 0.505),
]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    boxscores, odds, prediction_log = [], [], []
    for game_index, (points, day) in enumerate(zip(POINTS, DAYS)):
        season = "2022-23" if day < 300 else "2023-24"
        boxscores += make_game(
            str(game_index), day, "A", "B", (points, 100), season=season
        )
        game = {
            "home_team": "A",
            "away_team": "B",
            "game_date": boxscores[-1]["game_date"],
        }
        odds.append({**game, "season": season, "gm_date": game["game_date"]})
        if game_index < len(PREDICTIONS):
            columns = "home_score_pred", "home_win_prob", "home_cover_prob"
            pred = dict(
                zip(columns, PREDICTIONS[game_index]),
                away_score_pred=100.0,
                model_name="m",
            )
            lines = {"home_spread": -4.0, "home_moneyline": 1.5, "away_moneyline": 3.0}
            prediction_log.append(
                {
                    **game,
                    **pred,
                    **lines,
                    "away_cover_prob": 1 - pred["home_cover_prob"],
                }
            )
    line = {"book": DEFAULT_BOOK, "home_spread": "-4", "away_spread": "4", "ou": "200"}
    upcoming_game = {**game, "game_date": OPENING_DAY + timedelta(6)}
    boxscores += make_game("one side", 9, "A", "B", season="2022-23", team_name=None)[
        :1
    ]
    tables = builders.tables(
        spark,
        **builders.make_boxscore_tables(boxscores, pace=50.0),
        spreads=[
            {**row, "home_spread": "-4-110", "away_spread": "+4-110"} for row in odds
        ],
        moneylines=[{**row, "home_ml": "-200", "away_ml": "+200"} for row in odds],
        prediction_log=prediction_log,
        slate_feed=[
            {
                **upcoming_game,
                "book_lines": [{**line, "home_ml": "-200", "away_ml": "200"}],
            }
        ],
    )
    builders.write(tables, data_dir := tmp_path_factory.mktemp("worked"))
    return lambda query, *columns, where="true": sorted(
        query(spark, str(data_dir)).where(where).selectExpr(*columns).collect(),
        key=repr,
    )


def test_bet_attributes_and_segment_counts(run):
    columns = (
        "game_id",
        "edge",
        "ats_won",
        "bet_favorite",
        "agrees_with_market",
        "edge_band",
    )
    assert run(betting.bet_attributes, *columns) == [
        ("0", 3, 0, 1, 1, 3),
        ("1", -3, 0, 0, 1, 3),
        ("2", -5, 1, 0, 0, 4),
        ("3", 1, None, 1, 1, 1),
    ]
    segment_columns = "bet_home", "bets", "decided", "wins"
    counts_by_side = run(
        betting.segment_hit_rates, *segment_columns, where="segment = 'bet_home'"
    )
    assert counts_by_side == [(0, 2, 2, 1), (1, 2, 1, 0)]


def test_hit_rates_by_team_and_probability_bin(run):
    team_rates = run(
        betting.team_hit_rates, "team", "home_bets", "away_wins", "hit_rate", "rank_no"
    )
    assert team_rates == [("A", 3, 0, 1 / 3, 1), ("B", 0, 1, 1 / 3, 1)]
    rate_columns = "home_win_rate", "ats_hit_rate"
    bin_rates = run(betting.probability_bin_hit_rates, "bin_no", "games", *rate_columns)
    assert bin_rates == [(3, 1, 0, 1), (6, 1, 1, 0), (7, 2, 1, 0)]


def test_score_prediction_error_metrics(run):
    (row,) = run(
        betting.model_error_metrics, "home_mae", "home_rmse", "home_r2", "away_r2"
    )
    assert (
        row[:3] == approx((24 / 4, (188 / 4) ** 0.5, 1 - 188 / 211))
        and row.away_r2 is None
    )


def test_market_reports(run):
    errors = run(reports.market_error_by_season, "season", "games", "mean_abs_error")
    assert errors == [("2022-23", 6, approx(46 / 6)), ("2023-24", 1, 6)]
    pooled_rates = run(
        reports.home_and_favourite_rates,
        "win_rate",
        "cover_rate",
        where="season IS NULL",
    )
    assert pooled_rates == [(5 / 7, 3 / 6)] * 2
    assert (
        run(reports.cover_rate_by_spread, "spread", "games", "covers")
        == [(-4, 6, 3)] * 2
    )
    (t_test_result,) = run(reports.home_cover_t_test, "mean_rate", "t_stat", "p_value")
    assert t_test_result == approx((0.7, 2 / 3, 0.625666), abs=1e-6)


def test_form_features_use_prior_games_in_same_season(run):
    def get_team_a_values(query, column: str) -> list:
        return [value for _, value in run(query, "game_id", column, where="team = 'A'")]

    weights = [0.9**lag for lag in (4, 3, 2, 1, 0)]
    ewma = sum(weight * points for weight, points in zip(weights, POINTS)) / sum(
        weights
    )
    assert get_team_a_values(features.season_form, "pts_team") == [
        *[None] * 5,
        approx(ewma),
        None,
    ]
    assert get_team_a_values(features.rolling_form, "pts_r10") == [
        *[None] * 4,
        526 / 5,
        622 / 6,
        None,
    ]
    assert get_team_a_values(features.season_running_totals, "pts_total") == [
        0,
        204,
        424,
        604,
        812,
        1052,
        0,
    ]


def test_league_average_and_relative_form(run):
    averages = run(features.league_daily_average, "string(game_date)", "pts_la")
    assert [averages[0][1], averages[1][1], averages[2][1], averages[-1][1]] == [
        None,
        202,
        206,
        approx(1222 / 6),
    ]
    second_game_form = run(
        features.league_relative_form, "team", "pts_rel", where="game_id = '1'"
    )
    assert second_game_form == [("A", approx(2)), ("B", approx(-2))]
