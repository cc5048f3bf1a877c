from datetime import date

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from matchframe.functions.seasons import SeasonRange
from matchframe.operators.series import SeriesSpec
from matchframe.plans.cleaning.boxscores import STATISTICS
from matchframe.plans.cleaning.games import (
    get_finished_games,
    results,
    to_team_rows,
    build_team_series,
)
from matchframe.plans.features import forecasts, ratios, schedule, wide
from matchframe.sources.tables import Tables
from tests import builders
from tests.comparison import run_statement

GAME_KEY_COLUMNS = ["league", "game_id"]


@pytest.fixture(scope="module")
def tables(spark, tiny_dir) -> Tables:
    return Tables.at(spark, tiny_dir)


@pytest.fixture(scope="module")
def paced(tiny_dir) -> pd.DataFrame:
    """Return the 86 pace-adjusted statistics for each team's games in chronological order."""
    stats_pdf = run_statement("paced_statistics", tiny_dir).to_pandas()
    index_columns = ["league", "team", "game_no", "game_id"]
    return stats_pdf.pivot(index=index_columns, columns="name", values="amount")


def reference_forecast(stats_pdf: pd.DataFrame, method: str, size: int) -> pd.DataFrame:
    def compute_lagged_mean(games: pd.DataFrame) -> pd.DataFrame:
        if method == "running":
            return games.expanding().mean().shift()
        return (
            (games.rolling(size) if method == "moving" else games.ewm(span=size))
            .mean()
            .shift()
        )

    return stats_pdf.groupby(["league", "team"], group_keys=False).apply(
        compute_lagged_mean
    )


def test_feature_lists_are_complete_and_sorted():
    assert (len(wide.FEATURES), len(wide.MODEL_FEATURES)) == (630, 570)
    assert sorted(set(wide.FEATURES)) == wide.FEATURES


def test_rest_days_and_schedule_congestion(spark):
    rows = [
        row
        for day in (1, 3, 4, 6, 20)
        for row in builders.make_game(f"{day:02}", day, "A", "B")
    ]
    tables = builders.tables(spark, team_basic_boxscores=rows)
    games_df = to_team_rows(get_finished_games(tables)).where("team = 'A'")
    schedule_df = schedule.compute_schedule_load(
        games_df, build_team_series(tables), date(2023, 12, 1)
    )
    columns = schedule_df.orderBy("game_no").toArrow().to_pydict()
    assert columns["rest"] == [7, 2, 1, 2, 7]
    assert columns["threein4b2b"] == [0, 0, 1, 0, 0]
    assert columns["threein4"] == [0, 0, 0, 1, 0]
    assert columns["recent_games"] == [0, 1, 2, 2, 0]
    assert columns["days_to_next"] == [2, 1, 2, 14, 10]


@pytest.mark.parametrize("split", [False, True])
def test_season_opener_rest_is_null_when_fill_is_disabled(spark, split):
    rows = builders.make_game("1", 0, "A", "B", season="2022-23")
    rows += builders.make_game("2", 2, "A", "B") + builders.make_game("3", 30, "A", "B")
    games_df = to_team_rows(
        get_finished_games(builders.tables(spark, team_basic_boxscores=rows))
    )
    team_series = SeriesSpec(("league", "team"), split=split)
    schedule_df = schedule.compute_schedule_load(
        games_df, team_series, date(2024, 1, 1), fill_rest=False
    )
    assert dict(schedule_df.select("game_id", "rest").collect()) == {
        "1": None,
        "2": None,
        "3": 7,
    }


def test_textbook_true_shooting_also_doubles_free_throw_term():
    counts = dict.fromkeys(STATISTICS, np.ones(1)) | {
        "pts": 110,
        "fg2a": 50,
        "fg3a": 30,
        "fta": 25,
    }
    ts_pcts = [
        ratios.compute_efficiency_ratios(counts, counts, "pace", textbook)["ts_pct"]
        for textbook in (False, True)
    ]
    assert ts_pcts == pytest.approx([110 / 171, 110 / 182])


def test_features_have_no_leakage_from_current_or_future_games(tables):
    original_pdf = (
        wide.build_wide_features(tables)
        .select(*GAME_KEY_COLUMNS, "game_date", "features")
        .toPandas()
    )
    cutoff_date = sorted(original_pdf["game_date"])[len(original_pdf) // 2]
    perturbed_columns = {
        name: F.when(F.col("game_date") >= cutoff_date, F.col(name) + 9).otherwise(
            F.col(name)
        )
        for name in ("pts", "fgm", "oreb")
    }
    basic_df = tables.boxscores("basic").withColumns(perturbed_columns)
    perturbed_tables = tables.replacing({"team_basic_boxscores": basic_df})
    merged_pdf = original_pdf.merge(
        wide.build_wide_features(perturbed_tables).toPandas(),
        on=[*GAME_KEY_COLUMNS, "game_date"],
    )
    unchanged = np.isclose(
        np.stack(merged_pdf["features_x"]), np.stack(merged_pdf["features_y"])
    ).all(axis=1)
    assert unchanged[merged_pdf["game_date"] <= cutoff_date].all()
    assert not unchanged[merged_pdf["game_date"] > cutoff_date].all()


def test_rebuild_overwrites_table_with_sorted_season_partitions(tables, folder):
    table = wide.feature_table(folder, "features")
    wide.rebuild(tables, table, SeasonRange(last="2016-17"))
    wide.rebuild(tables, table, SeasonRange("2020-21", "2021-22"))
    partitions = [
        pq.read_table(path, partitioning=None) for path in table.live_folders()
    ]
    assert [set(partition["season"].to_pylist()) for partition in partitions] == [
        {"2020-21"},
        {"2021-22"},
    ]
    for partition in partitions:
        assert set(wide.FEATURES) < set(partition.column_names)
        assert partition["game_date"].to_pylist() == sorted(
            partition["game_date"].to_pylist()
        )


def test_date_range_partitions_are_ordered_and_balanced(tables, monkeypatch):
    monkeypatch.setattr(wide, "task_count", lambda *_: 6)
    basic_df = tables.boxscores("basic")
    games_df = basic_df.select("game_date", "game_id").dropna().distinct()
    partitioned_df = wide._partition_by_date_range(games_df, basic_df)
    rows = sorted(
        partitioned_df.selectExpr("*", "spark_partition_id() AS part").collect()
    )
    partition_ids = [row.part for row in rows]
    assert partition_ids == sorted(partition_ids)
    assert np.bincount(partition_ids).max() < 1.3 * len(partition_ids) / 6


def test_select_best_windows_prefers_shorter_window_on_near_ties(spark):
    trials = [
        ("moving", 12, 1 + 1e-12),
        ("ewma", 30, 1.0),
        ("ewma", 10, 2.0),
        ("running", 0, None),
    ]
    rows = [("pts", method, size, 1, mae, mae) for method, size, mae in trials]
    best_df = forecasts.select_best_windows(
        spark.createDataFrame(rows, forecasts.SWEEP_SCHEMA)
    )
    assert best_df.collect() == [("pts", "moving", 12, 1 + 1e-12, 30, 1.0)]
