"""Tests for publishing and merging the traffic export. All test data is synthetic."""

import json
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, current_timestamp, monotonically_increasing_id

from gaugeline import workspace
from gaugeline.jobs import traffic_export, traffic_reports
from gaugeline.jobs.quarantine import BadInputError, LoadReport, quarantine_path
from gaugeline.operators.telemetry import PAYLOAD_FIELDS
from gaugeline.plans.traffic import traffic_publish_messages
from gaugeline.plans.traffic_sql import NUMBERED_PAYLOADS
from gaugeline.session import sql_settings
from gaugeline.sources.message_log import Delivery, open_log
from gaugeline.sources.stored_table import read_rows
from tests.support import (
    assert_rows_equal,
    at,
    parametrize_queries,
    collect_rows,
    fetch_sql_rows,
    stopped_at_commit,
    write_lines,
)


def write_export(path, *readings):
    lines = [
        f'{record_id},{sensor_id},{time},"A, B",EAST,THRU,TRUE,{volume},,900'
        for record_id, sensor_id, time, volume in readings
    ]
    return write_lines(path, [",".join(PAYLOAD_FIELDS), *lines])


@pytest.fixture
def export(tmp_path):
    return write_export(
        tmp_path / "export.csv",
        ("d", "7", "2024-07-08T13:00:10", 8),
        ("c", "07", "2024-07-08T12:45:00", 4),
        ("x", "7", "2024-07-08T12:30:00", "many"),
        ("a", "7", "2024-07-08T12:30:00", 1),
        ("b", "7", "2024-07-08T12:30:00", 2),
    )


@pytest.fixture
def log(tmp_path):
    return str(tmp_path / "log")


def read_ordered_payloads(spark, log_path):
    messages = collect_rows(
        open_log(spark, log_path).read().select("msg_id", "msg_value")
    )
    return [json.loads(value) for _, value in messages]


def test_export_is_published_exactly_once_in_event_time_order(
    spark, tmp_path, export, log
):
    with stopped_at_commit(4):
        traffic_export.publish_export(spark, export, log)
    assert traffic_export.publish_export(spark, export, log) == LoadReport(
        sent=4, rejected=1
    )
    assert traffic_export.publish_export(spark, export, log) == LoadReport(
        sent=0, rejected=0
    )
    payloads = read_ordered_payloads(spark, log)
    assert [payload["record_id"] for payload in payloads] == ["a", "b", "c", "d"]
    expected_values = [
        "a",
        "7",
        "2024-07-08T12:30:00",
        "A, B",
        "EAST",
        "THRU",
        True,
        1,
        None,
        900,
    ]
    assert payloads[0] == dict(zip(PAYLOAD_FIELDS, expected_values))
    assert len(list(tmp_path.glob("log/delivery-*/partition=*"))) == 3
    rejected_df = read_rows(spark, quarantine_path(log))
    assert_rows_equal(
        rejected_df.select("volume", "reject_reason"), [("many", "bad volume")]
    )


def test_publish_stages_export_only_once(spark, export, log, monkeypatch):
    purposes = []
    original_scratch_folder = workspace.scratch_folder

    def scratch_folder_spy(session, purpose: str) -> str:
        purposes.append(purpose)
        return original_scratch_folder(session, purpose)

    monkeypatch.setattr(workspace, "scratch_folder", scratch_folder_spy)
    assert traffic_export.publish_export(spark, export, log) == LoadReport(
        sent=4, rejected=1
    )
    assert purposes == ["stage"]


def test_publish_with_limit_sends_only_earliest_rows(spark, export, log):
    assert traffic_export.publish_export(spark, export, log, limit=3).sent == 3
    assert [payload["record_id"] for payload in read_ordered_payloads(spark, log)] == [
        "a",
        "b",
        "c",
    ]
    partitions = traffic_reports.report_partition_lag(spark, log).collect()
    assert (
        len(partitions) == 3 == sum(partition.message_count for partition in partitions)
    )


def test_strict_mode_publishes_nothing_on_invalid_input(spark, tmp_path, export, log):
    with pytest.raises(BadInputError):
        traffic_export.publish_export(spark, export, log, strict=True)
    assert not list(tmp_path.glob("log/delivery-*"))


@parametrize_queries(traffic_publish_messages)
def test_published_messages_round_trip_to_typed_rows(tables, result):
    expected = fetch_sql_rows(tables, NUMBERED_PAYLOADS)
    assert_rows_equal([row[:2] + row[3:] for row in result.rows], expected)
    partitions_by_key = defaultdict(set)
    for key, _, partition, *_ in result.rows:
        partitions_by_key[key].add(partition)
    assert all(
        partitions in ({0}, {1}, {2}) for partitions in partitions_by_key.values()
    )


def test_later_export_closes_open_windows(spark, tmp_path, export, log):
    stream_paths = (log, str(tmp_path / "sink"), str(tmp_path / "checkpoint"))
    closed_windows = [
        (at("2024-07-08T12:30"), "7", 3),
        (at("2024-07-08T12:45"), "07", 4),
    ]
    for _ in range(2):
        totals_df = traffic_export.total_export_windows(spark, export, *stream_paths)
        assert_rows_equal(totals_df.drop("window_end"), closed_windows)
    later_export = write_export(
        tmp_path / "later.csv", ("e", "9", "2024-07-08T14:00:00", 1)
    )
    totals_df = traffic_export.total_export_windows(spark, later_export, *stream_paths)
    assert_rows_equal(
        totals_df.drop("window_end"),
        [*closed_windows, (at("2024-07-08T13:00"), "7", 8)],
    )
    assert [
        payload["record_id"] for payload in read_ordered_payloads(spark, log)
    ] == list("abcde")


def test_incremental_load_counts_each_file_once_after_partial_run(spark, tmp_path, log):
    input_dir = tmp_path / "pages"
    stream_paths = (log, str(tmp_path / "sink"), str(tmp_path / "checkpoint"))
    initial_rows = [
        ("a", "7", "2024-07-08T12:30:00", 5),
        ("x", "7", "2024-07-08T12:30:00", "many"),
    ]
    write_export(input_dir / "page 2.csv", *initial_rows)
    assert_rows_equal(
        traffic_export.total_export_windows(spark, input_dir, *stream_paths), []
    )
    write_export(input_dir / "page 1.csv", ("b", "7", "2024-07-08T12:31:00", 2))
    assert traffic_export.publish_export(spark, input_dir, log) == LoadReport(
        sent=1, rejected=0
    )
    write_export(input_dir / "page 2.csv", *initial_rows)
    write_export(input_dir / "page 3.csv", ("c", "7", "2024-07-08T13:00:00", 1))
    totals_df = traffic_export.total_export_windows(spark, input_dir, *stream_paths)
    assert_rows_equal(totals_df.drop("window_end"), [(at("2024-07-08T12:30"), "7", 7)])
    assert read_rows(spark, quarantine_path(log)).count() == 1


@pytest.mark.parametrize("multi_line", [False, True])
def test_only_appended_rows_are_published(spark, tmp_path, log, multi_line):
    first_id = '"a\n\na"' if multi_line else "a"

    def publish(file_name: str, *record_ids: str) -> int:
        readings = [
            (record_id, "7", "2024-07-08T12:30:00", 1) for record_id in record_ids
        ]
        write_export(tmp_path / "pages" / file_name, *readings)
        input_dir = tmp_path / "pages"
        return traffic_export.publish_export(
            spark, input_dir, log, multi_line=multi_line
        ).sent

    assert publish("1.csv", first_id, "b") == 2
    assert publish("1.csv", first_id, "b", "b") == 1
    assert publish("copy.csv", first_id, "b", "b") == 0
    assert publish("copy.csv", first_id, "b", "b", "c") == 1
    assert publish("1.csv", "d") == 1
    assert publish("1.csv", "d", "e") == 1
    assert [
        payload["record_id"][0] for payload in read_ordered_payloads(spark, log)
    ] == list("abbcde")


@pytest.mark.usefixtures("no_broadcasts")
def test_appending_to_old_file_preserves_updates_after_failed_merge(spark, tmp_path):
    input_dir = tmp_path / "pages"
    target = str(tmp_path / "records")
    time = "2024-07-08T12:30:00"
    write_export(input_dir / "1.csv", ("a", "7", time, 5))
    write_export(input_dir / "2.csv", ("a", "7", time, 8))
    traffic_export.merge_export_records(spark, input_dir, target)
    write_export(
        input_dir / "1.csv",
        ("a", "7", time, 5),
        ("b", "7", time, 1),
        ("x", "7", time, "?"),
    )
    with pytest.raises(BadInputError):
        traffic_export.merge_export_records(spark, input_dir, target, strict=True)
    assert traffic_export.merge_export_records(spark, input_dir, target) == LoadReport(
        1, 1
    )
    records_df = traffic_export.read_records(spark, target)
    assert_rows_equal(
        records_df.select("record_id", "volume", "version_count"),
        [("a", 8, 2), ("b", 1, 1)],
    )


def test_rewriting_unchanged_file_does_not_revert_update(spark, tmp_path):
    for page, volume in [(1, 5), (2, 8), (1, 5)]:
        path = write_export(
            tmp_path / f"{page}.csv", ("a", "7", "2024-07-08T12:30:00", volume)
        )
        traffic_export.merge_export_records(spark, path, str(tmp_path / "records"))
    records_df = traffic_export.read_records(spark, str(tmp_path / "records"))
    assert_rows_equal(records_df.select("volume", "version_count"), [(8, 2)])


def test_merge_is_idempotent_per_delivery_name(spark, tmp_path, export):
    export_df = traffic_export.read_export(spark, export)
    target = str(tmp_path / "records")
    sent_counts = [
        traffic_export.merge_records(export_df, target, name).sent for name in "abab"
    ]
    assert sent_counts == [4, 4, 0, 0]


def test_updated_record_can_move_to_different_day(spark, tmp_path):
    first_export = write_export(
        tmp_path / "1.csv",
        ("a", "7", "2024-07-08T12:30:00", 1),
        ("b", "7", "2024-07-08T12:45:00", 2),
    )
    second_export = write_export(
        tmp_path / "2.csv",
        ("a", "8", "2024-07-09T00:00:00", 5),
        ("b", "7", "not a time", 9),
    )
    for export_path in (first_export, second_export, second_export, first_export):
        traffic_export.merge_export_records(
            spark, export_path, str(tmp_path / "records")
        )
    assert_rows_equal(
        traffic_export.read_records(spark, str(tmp_path / "records")).drop(
            "last_row_id"
        ),
        [
            ("a", "8", at("2024-07-09"), 5, 2, True),
            ("b", "7", at("2024-07-08T12:45"), 2, 1, False),
        ],
    )


def test_reports_run_directly_on_export(spark, export):
    peaks_df = traffic_reports.analyse_export(spark, export, "peak-hours")
    assert_rows_equal(
        peaks_df.select("atd_device_id", "peak_start", "peak_volume"),
        [("07", at("2024-07-08T12:00"), 4), ("7", at("2024-07-08T12:15"), 11)],
    )
    numbered_df = traffic_reports.extract_rows(spark, export).select(
        "replay_no", "record_id"
    )
    assert_rows_equal(numbered_df, enumerate("xabcd", 1))
    with pytest.raises(ValueError, match="one of window-totals"):
        traffic_reports.analyse_export(spark, export, "peaks")


def test_kafka_records_are_partitioned_by_key_and_ordered(spark):
    topic = open_log(spark, "kafka://broker.invalid:9092/counts")
    df = spark.range(60).selectExpr("string(id % 7) AS sensor", "-id AS time")
    delivery = Delivery("d", df, ["time"], col("sensor"), col("time").cast("string"))
    with sql_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        slices = topic.slices(delivery)
    assert len(slices) > 3
    ordered_df = spark.createDataFrame(
        [record for slice_df in slices for record in slice_df.collect()]
    )
    records_df = ordered_df.withColumns(
        {"offset": monotonically_increasing_id(), "timestamp": current_timestamp()}
    )
    messages_by_key = defaultdict(list)
    for _, partition, key, value, _ in collect_rows(topic.from_records(records_df)):
        messages_by_key[key].append((partition, int(value)))
    assert sum(map(len, messages_by_key.values())) == 60
    assert all(
        messages == sorted(messages) and messages[0][0] == messages[-1][0]
        for messages in messages_by_key.values()
    )
