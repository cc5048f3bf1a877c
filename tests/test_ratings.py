from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchframe.plans.cleaning.games import get_finished_games, results
from matchframe.plans.ratings import elo, jobs, sweeps
from matchframe.plans.ratings.rules import DEFAULT_RULES, EloRules
from matchframe.session import (
    MAX_REPLAY_ROWS,
    MIN_SPREAD_TEAMS,
    SWEEP_WINDOW_GAMES,
    create_local_dataframe,
)
from matchframe.sources.csv_files import read_csv
from tests import builders
from tests.builders import OPENING_DAY, make_game
from tests.comparison import assert_same_rows

RESULT_SCHEMA = """league string, game_id string, season string, game_date date,
    home_team string, away_team string, margin int, home_win int"""
# Edge cases: teams play twice a day, a game is tied, and the season changes and reverts within a day.
GAMES = [
    *make_game("1", 0, "A", "B", season="2022-23"),
    *make_game("2", 0, "C", "D", (80, 95), season="2022-23"),
    *make_game("3", 0, "B", "C", (99, 99), season="2022-23"),
    *make_game("4", 1, "A", "E"),
    *make_game("5", 1, "F", "B", season="2022-23"),
    *make_game("6", 2, "D", "A", (70, 120)),
    *make_game("1", 0, "A", "B", league="west"),
]


@pytest.mark.parametrize(("rule", "gain"), [("winner", 7.906783), ("away", 8.830691)])
def test_rating_gain_for_ten_point_home_win_between_new_teams(rule, gain):
    rules = EloRules(gap_rule=rule)
    win_prob = rules.home_win_prob(1300, 1300)
    assert win_prob == pytest.approx(0.598014, abs=1e-6)
    assert rules.home_gain(1300, 1300, 10, 1, win_prob) == pytest.approx(gain, abs=1e-6)


def test_ratings_regress_once_per_season_change():
    assert DEFAULT_RULES.regressed(1705, 1) == 1655
    assert DEFAULT_RULES.regressed(1705, 2) == DEFAULT_RULES.regressed(1655, 1)


def test_large_league_sweeps_match_sequential_replay(spark, configure):
    tables = builders.tables(spark, team_basic_boxscores=GAMES)
    games_df = results(get_finished_games(tables)).checkpoint()
    fixtures_df = games_df.withColumn("game_id", F.concat(F.lit("fixture "), "game_id"))
    ratings = [("east", "A", 1600.0), ("west", "B", 1400.0)]
    snapshot_df = spark.createDataFrame(
        ratings, "league string, team string, elo double"
    )
    replay_kwargs = {
        "start": elo.snapshot_to_initial_ratings(snapshot_df),
        "fixtures": fixtures_df,
    }
    assert elo.find_large_leagues(tables) is None
    expected_df = elo.replay(games_df, large_leagues=None, **replay_kwargs)

    configure({MAX_REPLAY_ROWS: 2, MIN_SPREAD_TEAMS: 2, SWEEP_WINDOW_GAMES: 1})
    large_leagues_df = elo.find_large_leagues(tables)
    assert large_leagues_df.collect() == [("east",)]
    assert_same_rows(
        elo.replay(games_df, large_leagues=large_leagues_df, **replay_kwargs),
        expected_df,
    )


def test_skewed_league_is_large_only_if_it_has_many_teams(spark, configure):
    configure({"spark.sql.shuffle.partitions": 200})
    league_expr = "IF(id % 10 = 0, 'open', string(id % 300)) AS league"
    appearances_df = spark.range(600_000).selectExpr(
        league_expr, "string(id % 2999) AS team"
    )
    assert elo.find_large_leagues_from_appearances(appearances_df).collect() == [
        ("open",)
    ]
    assert (
        elo.find_large_leagues_from_appearances(
            appearances_df.where("league != 'open'")
        )
        is None
    )
    assert (
        elo.find_large_leagues_from_appearances(
            appearances_df.selectExpr("league", "int(team) % 30 AS team")
        )
        is None
    )


def reference_replay(games: list[tuple], rules: EloRules) -> list[tuple[float, float]]:
    ratings, seasons, postgame_ratings = {}, {}, []
    for league, _, season, _, home_team, away_team, margin, home_win in games:
        league_ratings = ratings.setdefault(league, {})
        if seasons.setdefault(league, season) != season:
            seasons[league] = season
            league_ratings.update(
                {
                    team: 0.75 * rating + 0.25 * 1505
                    for team, rating in league_ratings.items()
                }
            )
        home_elo = league_ratings.get(home_team, 1300)
        away_elo = league_ratings.get(away_team, 1300)
        gain = rules.home_gain(
            home_elo,
            away_elo,
            margin,
            home_win,
            rules.home_win_prob(home_elo, away_elo),
        )
        league_ratings[home_team], league_ratings[away_team] = (
            home_elo + gain,
            away_elo - gain,
        )
        postgame_ratings.append((home_elo + gain, away_elo - gain))
    return postgame_ratings


@pytest.mark.parametrize(("large", "most_jobs"), [([], 4), ([("open",)], 90)])
def test_skewed_league_matches_reference_replay_within_job_limit(
    spark, configure, large, most_jobs
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 700})
    rng, games = np.random.default_rng(1), []
    for i in range(9_000):
        league, num_teams = ("open", 200) if i % 3 else (f"small {i % 5}", 6)
        home, away = rng.choice(num_teams, 2, replace=False).astype(str)
        day, margin = i // 10, int(rng.normal(2, 12))
        season_and_date = f"season {day // 100}", OPENING_DAY + timedelta(day)
        games.append(
            (league, f"{i:05d}", *season_and_date, home, away, margin, int(margin > 0))
        )
    variants = [DEFAULT_RULES, EloRules(100, "away")]
    job_group = f"replay {most_jobs}"
    large_leagues_df = (
        create_local_dataframe(spark, large, "league string") if large else None
    )

    spark.sparkContext.setJobGroup(job_group, "900 days of games")
    ratings_df = elo.replay_variants(
        create_local_dataframe(spark, games, RESULT_SCHEMA),
        variants,
        large_leagues=large_leagues_df,
    )
    ratings_pdf = ratings_df.toPandas().sort_values(["variant", "game_id"])
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    expected = [pair for rules in variants for pair in reference_replay(games, rules)]
    np.testing.assert_allclose(
        ratings_pdf[["home_rating_after", "away_rating_after"]], expected, 1e-12
    )
    assert (
        0
        < len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))
        <= most_jobs
    )


def test_shuffles_per_game_do_not_grow_with_history_length(
    spark, configure, monkeypatch
):
    configure({SWEEP_WINDOW_GAMES: 7, "spark.sql.shuffle.partitions": 2})
    rng, games = np.random.default_rng(2), []
    for day in range(21):
        for home, away in rng.permutation(8).astype(str).reshape(-1, 2):
            season_and_date = (f"season {day // 5}", OPENING_DAY + timedelta(day))
            margin = day % 9 - 4
            games.append(
                (
                    "open",
                    f"{len(games):04d}",
                    *season_and_date,
                    home,
                    away,
                    margin,
                    int(margin > 0),
                )
            )
    original_settle = sweeps._settle
    original_sweep = sweeps._sweep
    window_stats = []

    def sweep_spy(*args):
        window_stats[-1]["sweeps"] += 1
        return original_sweep(*args)

    def settle_spy(window_df, *args):
        window_stats.append({"games": window_df.count(), "sweeps": 0})
        return original_settle(window_df, *args)

    monkeypatch.setattr(sweeps, "_sweep", sweep_spy)
    monkeypatch.setattr(sweeps, "_settle", settle_spy)
    large_leagues_df = create_local_dataframe(spark, [("open",)], "league string")
    ratings_pdf = elo.replay(
        create_local_dataframe(spark, games, RESULT_SCHEMA),
        large_leagues=large_leagues_df,
    ).toPandas()
    postgame_ratings = ratings_pdf.sort_values("game_id")[
        ["home_rating_after", "away_rating_after"]
    ]
    np.testing.assert_allclose(
        postgame_ratings, reference_replay(games, DEFAULT_RULES), 1e-12
    )
    assert [window["games"] for window in window_stats] == [28] * 3
    assert max(window["sweeps"] for window in window_stats) <= 12


def test_resume_keeps_inactive_teams_in_snapshot(spark, folder):
    tables = builders.tables(spark, team_basic_boxscores=GAMES)
    snapshot = jobs.save_snapshot(tables, "2022-23", folder)
    new_boxscores_df = tables.boxscores("basic").where("season > '2022-23'")
    jobs.resume(
        tables.replacing({"team_basic_boxscores": new_boxscores_df}),
        "2022-23",
        snapshot,
        folder,
    )
    latest_snapshot_df = read_csv(folder, elo.SNAPSHOT_SCHEMA).where("league = 'east'")
    last_games = dict(latest_snapshot_df.select("team", "last_game_id").collect())
    assert last_games == {"A": "6", "B": "5", "C": "3", "D": "6", "E": "4", "F": "5"}
