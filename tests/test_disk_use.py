"""Test that limiting peak disk usage while building wide tables does not change their rows."""

import time
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from matchframe.operators import scan
from matchframe.plans.cleaning import boxscores
from matchframe.plans.cleaning.games import build_team_series
from matchframe.plans.features import differences, forecasts, form, season
from matchframe.plans.features.league import (
    LEAGUE_DAY_KEY,
    compute_league_averages,
    compute_relative_form,
)
from matchframe.plans.models import matrices
from matchframe.session import INSTALMENT_ROWS, MAX_GROUP_ROWS
from matchframe.sources.landing import Landing
from matchframe.sources.scratch import checkpoint
from matchframe.sources.store import StoredTable
from matchframe.sources.tables import Tables
from tests import builders
from tests.comparison import assert_same_rows

PAIRINGS = ["AB", "BC", "CA"]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    """Write two synthetic leagues with interleaved seasons and one late-arriving game each."""
    boxscore_rows, odds = [], []
    for league, game_no in [
        (league, game_no) for league in ("east", "west") for game_no in range(48)
    ]:
        home, away = PAIRINGS[game_no % 3]
        common_fields = {
            "league": league,
            "season": "2022-23" if game_no < 38 or game_no == 43 else "2023-24",
            "landed_at": datetime(2024, 3 if game_no == 40 else 1, 1),
        }
        score = (95 + game_no % 11, 99 + 2 * (league == "west"))
        boxscore_rows += builders.make_game(
            f"{game_no:02}",
            game_no,
            home,
            away,
            score,
            ast=game_no % 7,
            **common_fields,
        )
        game_date = builders.OPENING_DAY + timedelta(game_no)
        prices = {"home_spread": "-2-110", "home_ml": "-120", "away_ml": "+105"}
        odds.append(
            {
                "gm_date": game_date,
                "home_team": home,
                "away_team": away,
                **prices,
                **common_fields,
            }
        )
    inputs = builders.tables(
        spark,
        **builders.make_boxscore_tables(boxscore_rows),
        spreads=odds,
        moneylines=odds,
    )
    output_dir = tmp_path_factory.mktemp("leagues")
    builders.write(inputs, output_dir)
    return str(output_dir)


@pytest.fixture
def writes(monkeypatch, configure) -> list[str]:
    """Set the write batch size to 100 box scores and record every StoredTable write target."""
    configure({INSTALMENT_ROWS: 100})
    targets, original_write = [], StoredTable._write

    def spy_write(
        table: StoredTable, df: DataFrame, target: str, *args: object
    ) -> None:
        targets.append(target)
        original_write(table, df, target, *args)

    monkeypatch.setattr(StoredTable, "_write", spy_write)
    return targets


@pytest.fixture
def shuffles_fall_below(spark):
    """Return a check that briefly polls for this test's shuffle files to drop below a byte limit."""
    local_dir = Path(spark.conf.get("spark.local.dir"))
    existing_files = set(local_dir.rglob("shuffle_*.data"))

    def get_file_size(file: Path) -> int:
        try:
            return file.stat().st_size
        except FileNotFoundError:
            return 0

    def wait_until_below(limit: int) -> bool:
        for _ in range(30):
            if (
                sum(
                    map(
                        get_file_size,
                        set(local_dir.rglob("shuffle_*.data")) - existing_files,
                    )
                )
                < limit
            ):
                return True
            time.sleep(0.1)
        return False

    return wait_until_below


def test_season_blocks_hold_only_each_teams_own_raw_counts(spark):
    boxscore_tables = builders.make_boxscore_tables(
        builders.make_game("1", 0, "A", "B"), pace=97.0
    )
    tables = builders.tables(spark, **boxscore_tables)
    basic_df = tables.boxscores("basic")
    points_index = boxscores.STATISTICS.index("pts")
    rows = form.build_season_blocks(
        form.build_form_inputs(tables), build_team_series(tables), basic_df
    ).collect()
    assert {row.team: row["values"][points_index] for row in rows} == {
        "A": 100,
        "B": 90,
    }
    assert {len(row["values"]) for row in rows} == {len(boxscores.STATISTICS) + 3}


@pytest.mark.parametrize("pace", [97.0, 0.0])
def test_numpy_pace_adjustment_matches_spark(spark, pace):
    boxscore_tables = builders.make_boxscore_tables(
        builders.make_game("1", 0, "A", "B"), pace=pace
    )
    raw_counts, pace_adjusted = (
        np.array(
            [build_games(builders.tables(spark, **boxscore_tables)).first().home.stats],
            float,
        )
        for build_games in (boxscores.unpaced_games, boxscores.paced_games)
    )
    np.testing.assert_array_equal(
        boxscores.scale_per_100_possessions(raw_counts), pace_adjusted
    )


def test_append_is_atomic_when_a_later_batch_fails(spark, folder):
    table = StoredTable(folder, ["id"])
    table.replace(spark.range(2), spark.range(2, 4))
    with pytest.raises(Exception, match="stopped"):
        table.append(
            spark.range(4, 6), spark.sql("SELECT bigint(raise_error('stopped')) AS id")
        )
    assert sorted(row.id for row in table.read().collect()) == [0, 1, 2, 3]


def test_upsert_shuffles_new_rows_once_and_never_existing_rows(
    spark, folder, monkeypatch
):
    table = StoredTable(folder, ["id"], "season")
    plans = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer: DataFrameWriter, *args: object) -> None:
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    df = spark.range(0, 12, 1, 3).selectExpr(
        "id % 10 id", "id ingest_seq", "id % 2 season"
    )
    table.upsert(df.where("ingest_seq < 10"))
    table.upsert(df.where("ingest_seq >= 10"))
    initial_plan, merge_plan = plans
    assert initial_plan.count("Exchange") == 1
    assert "Union" in merge_plan.split("Exchange")[0]
    assert_same_rows(table.read(), df.where("ingest_seq >= 2"))


def test_game_matrix_releases_shuffle_files_before_training(
    spark, data_dir, shuffles_fall_below
):
    with matrices.build_game_matrix(Tables.at(spark, data_dir), "2023-24") as matrix:
        assert shuffles_fall_below(5_000)
        assert matrix.scaling.rows == 18


@pytest.mark.parametrize("file_format", ["json", "csv"])
def test_landing_files_are_compressed_and_round_trip(
    spark, data_dir, folder, file_format
):
    table_name = "team_basic_boxscores"
    landing = Landing(folder / "landing", file_format)
    source_df = Tables.at(spark, data_dir)[table_name]
    landing.drop(table_name, source_df)
    assert (
        sum(file.stat().st_size for file in Path(folder.path).rglob("part-*"))
        < 30 * 192
    )
    with landing.readable(table_name, ["game_id"], folder / "rejects") as loaded_df:
        assert_same_rows(loaded_df, source_df)


def get_plan_after_last_shuffle(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString().split("Exchange")[0]


def test_differences_are_computed_without_shuffling_features(
    spark, data_dir, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 5})
    tables = Tables.at(spark, data_dir)
    features_df = differences.build_difference_features(tables)
    assert "MapInArrow" in get_plan_after_last_shuffle(features_df)
    unsplit_result = features_df.toArrow()
    assert unsplit_result.num_rows == 192
    configure({MAX_GROUP_ROWS: 70})
    assert not form.find_oversized_seasons(tables.boxscores("basic")).isEmpty()
    assert_same_rows(
        unsplit_result, differences.build_difference_features(tables, reread=True)
    )


def test_differences_are_partitioned_by_season_without_a_shuffle(
    spark, folder, monkeypatch
):
    table = differences.get_feature_table(folder)
    plans = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer: DataFrameWriter, *args: object) -> None:
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    columns = (
        "'east' AS league",
        "id AS game_id",
        "'A' AS team",
        "string(id % 2) AS season",
    )
    table.replace(df := spark.range(0, 12, 1, 2).selectExpr(*columns))
    assert "Exchange" not in plans[0]
    assert_same_rows(table.between("1", "1"), df.where("season = '1'"))


@pytest.mark.parametrize("most_rows", [1_000, 40])
def test_relative_form_subtracts_league_averages_without_shuffling_features(
    spark, data_dir, configure, most_rows
):
    configure({MAX_GROUP_ROWS: most_rows, "spark.sql.autoBroadcastJoinThreshold": -1})
    tables = Tables.at(spark, data_dir)
    team_series = build_team_series(tables)
    pace_adjusted_df = checkpoint(boxscores.paced_games(tables))
    result_df = compute_relative_form(
        checkpoint(boxscores.unpaced_games(tables)), team_series
    )
    assert "MapInArrow" in get_plan_after_last_shuffle(result_df)
    smoothed_df = forecasts.smooth_matchups(pace_adjusted_df, team_series, spans={})
    joined_df = smoothed_df.join(
        compute_league_averages(pace_adjusted_df), LEAGUE_DAY_KEY, "left"
    )
    relative_expr = (
        "zip_with(features, concat(averages, averages), (x, y) -> x - y) AS features"
    )
    assert_same_rows(
        result_df, joined_df.selectExpr("* EXCEPT (features)", relative_expr)
    )
