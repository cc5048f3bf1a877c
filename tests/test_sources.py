import re
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from matchframe.session import TABLE_BUCKETS
from matchframe.sources import views
from matchframe.sources.csv_files import export_csv, read_csv
from matchframe.sources.folders import Folder
from matchframe.sources.landing import Landing
from matchframe.sources.scratch import (
    Staged,
    create_scratch_folder,
    get_checkpoint_folder,
)
from matchframe.sources.store import StoredTable
from tests import builders
from tests.awkward import EDGE_CASE_NUMBERS, EDGE_CASE_STRINGS
from tests.comparison import assert_same_rows

PLAYERS_TABLE = "player_tracking_boxscores"


def rows(spark, *values):
    return spark.createDataFrame(
        values, "id string, season string, ingest_seq long"
    ).coalesce(1)


def collect_stored_rows(table: StoredTable) -> list[tuple]:
    return sorted(table.read().select("id", "season", "ingest_seq").collect())


def get_partition_filters(df, capsys) -> str:
    df.explain("formatted")
    return " ".join(re.findall(r"PartitionFilters: .*", capsys.readouterr().out))


def get_scanned_folders(df) -> set[str]:
    return {
        str(Path(file).parent)
        for (file,) in df.selectExpr("input_file_name()").collect()
    }


@pytest.fixture
def table(spark, folder) -> StoredTable:
    stored_table = StoredTable(folder / "a table", ["id"], "season")
    stored_table.replace(rows(spark, ("a", "2021-22", 5), ("b", "2022-23", 5)))
    return stored_table


def test_upsert_keeps_latest_row_across_season_partitions(spark, table):
    table.upsert(
        rows(spark, ("a", "", 7), ("a", "x/y", 6), ("b", "2021-22", 4), ("c", None, 1))
    )
    assert collect_stored_rows(table) == [
        ("a", "", 7),
        ("b", "2022-23", 5),
        ("c", None, 1),
    ]


def test_upsert_rewrites_only_partitions_with_updated_rows(spark, table):
    unchanged_folder, replaced_folder = table.live_folders()
    table.upsert(
        rows(spark, ("a", "2021-22", 5), ("b", "2022-23", 6), ("c", "2021-22", 6))
    )
    assert (
        unchanged_folder in table.live_folders()
        and replaced_folder not in table.live_folders()
    )
    assert Path(replaced_folder).exists()


def test_single_key_upsert_reads_and_rewrites_only_its_bucket(spark, folder, configure):
    configure({TABLE_BUCKETS: 8})
    table = StoredTable(folder, ["id"], "season", bucket_by=["id"])
    table.replace(rows(spark, *[(str(i), f"season-{i % 2}", 1) for i in range(200)]))
    update_df = rows(spark, ("7", "season-1", 2))
    folders_before = set(table.live_folders())
    bucket_folders = [
        Path(path).name for path in get_scanned_folders(table.near(update_df))
    ]
    assert (len(folders_before), len(bucket_folders)) == (16, 2)
    # Corrupt the other buckets so that reading any of them fails the test.
    for file in Path(folder.path).rglob("*.parquet"):
        if file.parent.name not in bucket_folders:
            file.write_text("not Parquet")

    configure({TABLE_BUCKETS: 3})
    table.upsert(update_df)
    assert table.absent(update_df).isEmpty()
    assert (
        len(folders_before - set(table.live_folders()))
        == len(set(table.live_folders()) - folders_before)
        == 1
    )
    assert table.near(update_df).where("id = '7'").collect() == update_df.collect()


def test_insert_absent_keeps_existing_rows_and_allows_new_columns(spark, table):
    incoming_df = rows(spark, ("a", "2021-22", 9), ("c", "2021-22", 9)).selectExpr(
        "*", "1 AS run_no"
    )
    table.insert_absent(incoming_df)
    table.insert_absent(incoming_df)
    assert dict(table.read().select("id", "run_no").collect()) == {
        "a": None,
        "b": None,
        "c": 1,
    }
    assert len(collect_stored_rows(table)) == 3


def test_swap_can_delete_all_rows(spark, table):
    table.swap(table.read().select("id"), rows(spark))
    assert collect_stored_rows(table) == []


def test_interrupted_upsert_leaves_table_unchanged(spark, table, monkeypatch):
    rows_before = collect_stored_rows(table)
    update_df = rows(spark, ("a", "2021-22", 6))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "write_text", lambda *_: 1 / 0)
        table.upsert(update_df)
    assert collect_stored_rows(table) == rows_before
    table.upsert(update_df)
    assert collect_stored_rows(table) == [("a", "2021-22", 6), rows_before[1]]


def test_missing_table_error_includes_folder_name(folder):
    with pytest.raises(FileNotFoundError, match="nothing"):
        StoredTable(folder / "nothing", ["id"]).read()


def test_csv_export_round_trips_and_replaces_previous_export(spark, folder):
    values = [
        (text, number)
        for text in EDGE_CASE_STRINGS
        for number in [*EDGE_CASE_NUMBERS[:4], 0.1 + 0.2]
    ]
    df = spark.createDataFrame(values, "text string, number double")
    export_csv(df.limit(1), folder)
    export_csv(df, folder)
    assert_same_rows(read_csv(folder, df.schema), df, tolerance=0)


def test_read_csv_raises_on_incomplete_export(folder):
    folder.next_version().created()
    with pytest.raises(FileNotFoundError, match="written to the end"):
        read_csv(folder, "team string")


def test_read_csv_raises_on_header_mismatch(spark, folder):
    export_csv(spark.range(1).selectExpr("'east' AS league", "'A' AS team"), folder)
    with pytest.raises(Exception, match="header"):
        read_csv(folder, "team string, league string").collect()


@pytest.mark.parametrize("file_format", ["json", "csv"])
def test_landing_files_round_trip_and_bad_records_are_quarantined(
    spark, folder, file_format
):
    landed_at = datetime(2024, 1, 1, 1, 2, 3, 456789)
    common_fields = {"game_id": "001", "landed_at": landed_at, "spd": float("inf")}
    records = [
        {"player_id": f"0{i}", "player_comment": text, **common_fields}
        for i, text in enumerate(EDGE_CASE_STRINGS)
    ]
    valid_df = builders.table(spark, PLAYERS_TABLE, records)
    landing = Landing(folder, file_format)
    landing.drop(PLAYERS_TABLE, valid_df, split_by=["league"])
    landing.drop(
        PLAYERS_TABLE,
        builders.table(spark, PLAYERS_TABLE, [{"game_id": "001"}]).coalesce(1),
    )
    # Simulate a truncated record.
    header = ",".join(valid_df.columns) + "\n" if file_format == "csv" else ""
    Path(folder.path, PLAYERS_TABLE, "broken").write_text(
        header + '{"ingest_seq": 1, "leag\n'
    )

    with landing.readable(
        PLAYERS_TABLE, ["player_id"], folder / "rejects"
    ) as actual_df:
        assert_same_rows(actual_df, valid_df)
    reasons = sorted(row["reason"] for row in builders.read_report(folder / "rejects"))
    assert reasons == ["malformed", "missing key"]


def test_scratch_folders_are_created_under_checkpoint_dir(spark):
    assert create_scratch_folder(spark, "work").path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_staged_table_is_deleted_on_context_exit(spark):
    names_before = get_checkpoint_folder(spark).names()
    with Staged(spark.range(3)) as staged_df:
        assert staged_df.count() == 3
    assert get_checkpoint_folder(spark).names() == names_before


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_season_range_read_prunes_partitions(spark, folder, configure, capsys):
    configure({TABLE_BUCKETS: 2})
    seasons = ["2019-20", "2020-21", "2021-22", "2022-23", "2020/21", "2023/24", None]
    table = StoredTable(folder / "games", ["id"], "season", bucket_by=["id"])
    table.replace(
        spark.createDataFrame(list(enumerate(seasons)), "id int, season string")
    )
    assert sorted(row.id for row in table.between(None, "2020-21").collect()) == [0, 1]
    assert table.read().count() == len(seasons)
    # Corrupt two out-of-range partitions so that reading either of them fails the test.
    for season in ("2019-20", "2022-23"):
        (file,) = Path(folder.path).glob(f"**/*={season}/**/*.parquet")
        file.write_text("not Parquet")
    filtered_df = table.between("2020-21", "2021-22")
    assert sorted(row.id for row in filtered_df.collect()) == [1, 2, 4]
    assert "in_part" in get_partition_filters(filtered_df, capsys)


def test_new_session_discovers_committed_tables_from_all_jobs(
    spark, folder, table, monkeypatch
):
    StoredTable(folder / "job" / "state", ["id"]).replace(rows(spark, ("a", None, 1)))
    table.upsert(rows(spark, ("c", "2021-22", 6)))
    export_csv(rows(spark), folder / "reports" / "nothing")
    with monkeypatch.context() as patch:
        patch.setattr(Folder, "write_text", lambda *_: None)
        table.replace(rows(spark))
        StoredTable(folder / "unfinished", ["id"]).replace(rows(spark))

    new_session_folder = Folder(spark.newSession(), folder.path)
    columns = ["id string", "season string", "ingest_seq bigint"]
    expected_tables = [("a_table", 2, 3, columns), ("job_state", 1, 1, columns)]
    assert views.list_tables(new_session_folder).collect() == expected_tables
    query = "SELECT id FROM a_table JOIN job_state USING (id) WHERE a_table.season = :season"
    assert views.run_sql(new_session_folder, query, season="2021-22").collect() == [
        ("a",)
    ]
    assert [
        row.table_name
        for row in views.list_tables(new_session_folder / "job").collect()
    ] == ["state"]


def test_find_tables_rejects_duplicate_names(spark, folder, table):
    StoredTable(folder / "a" / "table", ["id"]).replace(table.read())
    with pytest.raises(ValueError, match="both a_table"):
        views.find_tables(folder)
