from pathlib import Path

import pytest

from gaugeline.functions.clock import DAY
from gaugeline.session import sql_settings
from gaugeline.sources import files, stored_table
from gaugeline.sources.stored_table import ALL_TIME, StoredTable
from tests.support import assert_rows_equal, at, collect_rows, stopped_at_commit

JANUARY_ROW = ("a", at("2024-01-31T23:59:59"), 1)
FEBRUARY_ROW = ("b", at("2024-02-01"), 2)
MARCH_ROW = (None, at("2024-03-15"), 3)


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(
        rows, "key string, time timestamp, value int"
    )


@pytest.fixture(params=["month", ALL_TIME])
def table(spark, tmp_path, frame, request):
    table = StoredTable(spark, tmp_path, "time", request.param)
    table.append(frame(JANUARY_ROW, FEBRUARY_ROW, MARCH_ROW))
    return table


def test_upsert_matches_null_keys(spark, tmp_path, table, frame):
    table.upsert(frame((None, MARCH_ROW[1], 30)), ["key"])
    assert_rows_equal(
        StoredTable(spark, tmp_path).read(),
        [JANUARY_ROW, FEBRUARY_ROW, (None, MARCH_ROW[1], 30)],
    )


def test_upserts_and_reads_prune_partitions(spark, tmp_path, frame):
    table = StoredTable(spark, tmp_path, "time", "month")
    table.append(frame(JANUARY_ROW, FEBRUARY_ROW, MARCH_ROW))
    original_files = set(table.read().inputFiles())
    table.upsert(
        frame(("c", JANUARY_ROW[1] + DAY, 4), (None, MARCH_ROW[1], 5)), ["key"]
    )
    rewritten_files = original_files - set(table.read().inputFiles())
    assert {Path(path).parent.name for path in rewritten_files} == {"period=20240301"}
    january_df = table.read(at("2024-01-01"), at("2024-02-01"))
    assert {Path(path).parent.name for path in january_df.inputFiles()} == {
        "period=20240101"
    }
    assert_rows_equal(january_df, [JANUARY_ROW])
    assert_rows_equal(table.read(at("2030-01-01")), [])


def test_upsert_rewrites_only_files_containing_key(spark, tmp_path, monkeypatch):
    df = spark.range(800).selectExpr(
        "string(id % 8) AS key", "timestamp_seconds(id * 3600) AS time", "0 AS value"
    )
    table = StoredTable(spark, tmp_path, "time", "month", cluster_by=["key"])
    with sql_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        table.append(df)
    original_files = set(table.read().inputFiles())
    monkeypatch.setattr(files, "_made_in_this_run", set())
    updated_df = df.selectExpr("key", "time", "int(key = '3') AS value")
    table.upsert(updated_df.filter("key = '3'"), ["key", "time"])
    rewritten_files = original_files - set(
        StoredTable(spark, tmp_path).read().inputFiles()
    )
    assert 2 <= len(rewritten_files) <= 3 < len(original_files) / 2
    assert {
        f"file://{path}" for path in table.unused_paths() if ".parquet" in path
    } <= rewritten_files
    assert len(table.unused_paths()) == len(rewritten_files)
    assert_rows_equal(StoredTable(spark, tmp_path).read(), collect_rows(updated_df))


def test_failed_commit_leaves_rows_and_progress_unchanged(
    spark, tmp_path, table, frame
):
    with stopped_at_commit():
        table.upsert(frame(("a", JANUARY_ROW[1], 10)), ["key"], {"step": 1})
    reopened_table = StoredTable(spark, tmp_path)
    assert_rows_equal(reopened_table.read(), [JANUARY_ROW, FEBRUARY_ROW, MARCH_ROW])
    assert reopened_table.progress == {}
    assert len(reopened_table.unused_paths()) == 1


def test_concurrent_write_is_rejected(spark, tmp_path, table, frame):
    StoredTable(spark, tmp_path).replace(frame(JANUARY_ROW))
    with pytest.raises(FileExistsError, match="another job"):
        table.replace(frame(MARCH_ROW))
    assert_rows_equal(StoredTable(spark, tmp_path).read(), [JANUARY_ROW])


def test_expire_retains_rows_at_cutoff_and_frees_storage(spark, tmp_path, table):
    table.expire(FEBRUARY_ROW[1])
    on_disk_df = spark.read.parquet(str(tmp_path), recursiveFileLookup=True)
    assert_rows_equal(table.read(), [FEBRUARY_ROW, MARCH_ROW])
    assert_rows_equal(on_disk_df, [FEBRUARY_ROW, MARCH_ROW])
    assert table.unused_paths() == []


def test_unused_folders_from_previous_run_are_listed_but_not_deleted(
    table, monkeypatch
):
    monkeypatch.setattr(files, "_made_in_this_run", set())
    table.expire(at("2030-01-01"))
    assert_rows_equal(table.read(), [])
    assert table.unused_paths()
    assert all(list(Path(folder).rglob("*.parquet")) for folder in table.unused_paths())


def test_add_missing_skips_existing_rows(table, frame):
    new_row = ("a", JANUARY_ROW[1], 5)
    table.add_missing(frame(MARCH_ROW, new_row))
    assert_rows_equal(table.read(), [JANUARY_ROW, FEBRUARY_ROW, MARCH_ROW, new_row])


@pytest.mark.usefixtures("no_broadcasts")
def test_unseen_and_upsert_work_without_broadcast_joins(table, frame):
    new_row = ("z", JANUARY_ROW[1], 5)
    assert_rows_equal(
        table.unseen(frame(JANUARY_ROW, MARCH_ROW, new_row), ["key"]), [new_row]
    )
    updated_row = ("a", MARCH_ROW[1], 9)
    table.upsert(frame(updated_row), ["key"])
    assert_rows_equal(table.read(), [updated_row, FEBRUARY_ROW, MARCH_ROW])


def test_repeated_appends_trigger_compaction(table, frame, monkeypatch):
    monkeypatch.setattr(stored_table, "_MAX_FOLDERS_PER_PERIOD", 2)
    for _ in range(2):
        table.append(frame(MARCH_ROW))
    assert (
        len({Path(path).parent for path in table.read(MARCH_ROW[1]).inputFiles()}) == 1
    )
    assert_rows_equal(
        table.read(), [JANUARY_ROW, FEBRUARY_ROW, MARCH_ROW, MARCH_ROW, MARCH_ROW]
    )


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No stored table"):
        StoredTable(spark, tmp_path).read()


def test_table_opens_at_latest_version(spark, tmp_path, frame):
    for version in range(10):
        table = StoredTable(spark, tmp_path)
        assert table.version == version
        table.replace(frame())
