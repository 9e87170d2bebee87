"""Tests for streaming jobs with incremental input, simulated failures and micro-batch replays."""

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import count
from pathlib import Path
from time import monotonic, sleep

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from gaugeline.functions.clock import SECOND
from gaugeline.jobs.climate_ingest import load_climate_files
from gaugeline.plans import streams_sql
from gaugeline.plans.standard import LAST_WEEK_START, NOW, write_log_path
from gaugeline.plans.standard_sql import MESSAGES
from gaugeline.session import sql_settings
from gaugeline.sources import stored_table
from gaugeline.sources.catalog import table_path
from gaugeline.sources.stored_table import read_rows
from gaugeline.streaming import climate, traffic, web
from tests.support import (
    assert_rows_equal,
    at,
    collect_rows,
    run_sql,
    fetch_sql_rows,
    stopped_at_commit,
    write_lines,
    write_table,
)

MESSAGE_LOG = "traffic_messages"
WRITE_LOG = "climate_points"
LINES = "web_link_lines"
# SQL statement name -> (job, source table, job options, commits per micro-batch).
JOBS = {
    "TRAFFIC_STREAM_LATE_DATA": (traffic.stream_lateness, MESSAGE_LOG, {}, 1),
    "TRAFFIC_STREAM_DEDUP_TOTALS": (
        traffic.stream_deduplicated_totals,
        MESSAGE_LOG,
        {},
        2,
    ),
    "TRAFFIC_STREAM_SLIDING_TOTALS": (
        traffic.stream_sliding_totals,
        MESSAGE_LOG,
        {},
        1,
    ),
    "TRAFFIC_STREAM_SENSOR_SESSIONS": (
        traffic.stream_sensor_spells,
        MESSAGE_LOG,
        {},
        1,
    ),
    "CLIMATE_STREAM_UPSERT": (climate.stream_upsert, WRITE_LOG, {"period": "year"}, 1),
    "CLIMATE_STREAM_DOWNSAMPLE": (
        climate.stream_downsample,
        WRITE_LOG,
        {"period": "year"},
        2,
    ),
    "CLIMATE_STREAM_LATEST": (climate.stream_latest, WRITE_LOG, {"now": NOW}, 1),
    "WEB_STREAM_IN_DEGREE": (
        web.stream_in_degrees,
        LINES,
        {"source_format": "parquet"},
        2,
    ),
}
READERS = {
    climate.stream_upsert: climate.read_streamed_points,
    web.stream_in_degrees: web.read_in_degrees,
}


@dataclass
class StreamHarness:
    """Manage the source, target and checkpoint directories of a streaming job under test."""

    spark: SparkSession
    home: Path
    numbers = count()

    @property
    def target(self) -> str:
        return str(self.home / "target")

    def deliver(self, table: str, rows: list) -> None:
        """Add a source file atomically so that a running job never reads a partial file."""
        (self.home / "source").mkdir(exist_ok=True)
        staged_file = Path(write_table(self.home, table, rows))
        staged_file.rename(self.home / "source" / f"{next(self.numbers)}.parquet")

    def closed_volumes(self) -> list[int]:
        return [
            row[-1]
            for row in collect_rows(traffic.read_window_totals(self.spark, self.target))
        ]

    def run(self, job, **options) -> None:
        job(
            self.spark,
            f"{self.home}/source",
            self.target,
            f"{self.home}/checkpoint",
            **options,
        )

    def forget_last_batch(self) -> None:
        """Delete the last checkpoint commit to simulate a crash between a batch's write and commit."""
        for commits_dir in self.home.glob("checkpoint/*/commits"):
            last_batch_id = max(int(entry.name) for entry in commits_dir.glob("[0-9]*"))
            (commits_dir / str(last_batch_id)).unlink()
            (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture
def feed(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def split_into_three_batches(
    data_dir: str, table: str, sort_column: str | None = None
) -> list[list[dict]]:
    rows = pq.read_table(table_path(data_dir, table))
    rows = (rows.sort_by(sort_column) if sort_column else rows).to_pylist()
    return [rows[i * len(rows) // 3 : (i + 1) * len(rows) // 3] for i in range(3)]


@pytest.mark.parametrize("statement", JOBS)
def test_output_is_unaffected_by_failures_and_batch_boundaries(
    spark, odd_tables, feed, statement
):
    job, table, options, commits_per_batch = JOBS[statement]
    sort_column = "msg_id" if job is traffic.stream_lateness else None
    first_batch, second_batch, third_batch = split_into_three_batches(
        odd_tables, table, sort_column
    )
    feed.deliver(table, first_batch)
    feed.run(job, **options)
    feed.forget_last_batch()
    feed.deliver(table, second_batch)
    with stopped_at_commit(commits_per_batch):
        feed.run(job, **options)
    feed.deliver(table, third_batch)
    feed.run(job, **options)

    columns, expected = run_sql(odd_tables, getattr(streams_sql, statement))
    assert_rows_equal(
        READERS.get(job, read_rows)(spark, feed.target).select(columns), expected
    )


@pytest.mark.parametrize("stream_first", [True, False])
def test_streaming_and_batch_loads_upsert_into_same_table(spark, feed, stream_first):
    def run_stream(
        write_id: int, temperature: float | None, precipitation: float | None
    ) -> None:
        feed.deliver(
            WRITE_LOG,
            [(write_id, "climate", "s", NOW, temperature, precipitation, NOW)],
        )
        feed.run(climate.stream_upsert)

    def run_batch_load(temperature: int, precipitation: int) -> None:
        lines = ["time,t,p", f"{NOW:%Y-%m-%dT%H:%M},{temperature},{precipitation}"]
        load_climate_files(
            spark, write_lines(feed.home / "s" / "1.csv", lines), feed.target
        )

    if stream_first:
        run_stream(7, 2.0, 0.0)
    run_batch_load(5, 1)
    if stream_first:
        run_stream(7, 2.0, 0.0)
    run_stream(8, None, 9.0)
    assert_rows_equal(read_rows(spark, feed.target), [("climate", "s", NOW, 5.0, 9.0)])
    run_batch_load(6, 3)
    assert_rows_equal(read_rows(spark, feed.target), [("climate", "s", NOW, 6.0, 3.0)])


def test_messages_are_decoded_or_quarantined_exactly_once(spark, odd_tables, feed):
    for messages in split_into_three_batches(odd_tables, MESSAGE_LOG):
        feed.deliver(MESSAGE_LOG, messages)
        feed.run(traffic.stream_decode)
        feed.forget_last_batch()
    decoded_df, quarantined_df = traffic.read_decoded(spark, feed.target)
    valid_sql = "SELECT msg_id, atd_device_id, read_date, volume FROM good"
    invalid_sql = "SELECT msg_id, msg_key, msg_value FROM traffic_messages ANTI JOIN good USING (msg_id)"
    assert_rows_equal(
        decoded_df, fetch_sql_rows(odd_tables, f"WITH {MESSAGES} {valid_sql}")
    )
    assert_rows_equal(
        quarantined_df.drop("reject_reason"),
        fetch_sql_rows(odd_tables, f"WITH {MESSAGES} {invalid_sql}"),
    )


def test_alerts_are_appended_exactly_once(spark, odd_tables, feed):
    options = {
        "baselines": str(feed.home / "baselines"),
        "written_from": LAST_WEEK_START,
    }
    climate.store_alert_baselines(spark, write_log_path(odd_tables), *options.values())
    for writes in split_into_three_batches(odd_tables, "climate_points"):
        feed.deliver("climate_points", writes)
        feed.run(climate.stream_alerts, **options)
        feed.forget_last_batch()
    alerts_df = climate.read_alerts(spark, feed.target).drop(
        "measurement", "field_name"
    )
    assert_rows_equal(
        alerts_df, fetch_sql_rows(odd_tables, streams_sql.CLIMATE_STREAM_ALERTS)
    )


def make_message(msg_id: int, time: str, volume: int) -> tuple:
    payload = {
        "atd_device_id": "7",
        "read_date": f"2024-07-08T{time}",
        "volume": volume,
    }
    return msg_id, 0, "7", json.dumps(payload), NOW


def test_window_is_emitted_once_and_late_data_is_dropped(spark, feed):
    msg_ids = count()

    def process_readings(*readings: tuple[str, int]) -> list[tuple]:
        feed.deliver(
            MESSAGE_LOG,
            [make_message(next(msg_ids), time, volume) for time, volume in readings],
        )
        feed.run(traffic.stream_window_totals)
        totals_df = traffic.read_window_totals(spark, feed.target)
        return collect_rows(totals_df.select("window_start", "window_total_volume"))

    first_window = at("2024-07-08T12:30")
    second_window = at("2024-07-08T12:45")
    assert process_readings(("12:30:00", 1), ("12:45:09.999", 4), ("noon", 0)) == []
    assert process_readings(("12:31:00", 2), ("12:45:10", 8)) == [(first_window, 3)]
    feed.forget_last_batch()
    assert process_readings(("12:32:00", 16), ("13:00:10", 32)) == [
        (first_window, 3),
        (second_window, 12),
    ]
    rejected_df = traffic.read_rejected_messages(spark, f"{feed.home}/checkpoint")
    assert_rows_equal(
        rejected_df.select("msg_id", "reject_reason"), [(2, "bad read_date")]
    )


def test_job_with_trigger_interval_keeps_processing_new_files(spark, feed):
    def wait_until(condition) -> None:
        deadline = monotonic() + 120
        while not condition():
            assert monotonic() < deadline and not job_future.done()
            sleep(0.5)

    (feed.home / "source").mkdir()
    with ThreadPoolExecutor(1) as pool:
        job_future = pool.submit(
            feed.run, traffic.stream_window_totals, interval=SECOND
        )
        try:
            wait_until(
                lambda: any(query.lastProgress for query in spark.streams.active)
            )
            feed.deliver(
                MESSAGE_LOG,
                [make_message(1, "12:30:00", 5), make_message(2, "12:50:00", 1)],
            )
            wait_until(feed.closed_volumes)
        finally:
            for query in spark.streams.active:
                query.stop()
    job_future.result()
    assert feed.closed_volumes() == [5]


def test_restart_emits_pending_closed_windows_without_new_messages(spark, feed):
    feed.deliver(
        MESSAGE_LOG, [make_message(1, "12:30:00", 5), make_message(2, "12:50:00", 1)]
    )
    with sql_settings(
        spark, {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    ):
        feed.run(traffic.stream_window_totals)
    assert feed.closed_volumes() == []
    feed.run(traffic.stream_window_totals)
    assert feed.closed_volumes() == [5]


@pytest.mark.parametrize("stop_at", [2, 5], ids=["while decoding", "between slices"])
def test_backlog_emits_windows_incrementally_across_restart(feed, stop_at):
    times = [f"{12 + i // 12}:{i % 12 * 5:02}:00" for i in range(24)]
    backlog = [make_message(i, time, 2 ** (i % 3)) for i, time in enumerate(times)]
    feed.deliver(MESSAGE_LOG, backlog[1::2])
    feed.deliver(MESSAGE_LOG, backlog[::2])
    options = {"slice_messages": 6, "state_partitions": 2}
    with stopped_at_commit(stop_at):
        feed.run(traffic.stream_window_totals, **options)
    feed.run(traffic.stream_window_totals, **options)
    assert feed.closed_volumes() == [7] * 7

    rows_per_batch, seen_files = [], set()
    for log_file in sorted(
        feed.home.glob("target/_spark*/[0-9]*"), key=lambda path: int(path.stem)
    ):
        files = {
            json.loads(entry)["path"] for entry in log_file.read_text().splitlines()[1:]
        }
        rows_per_batch.append(
            sum(pq.read_table(file).num_rows for file in files - seen_files)
        )
        seen_files |= files
    assert list(filter(None, rows_per_batch)) == [1, 2, 2, 2]
    assert "RocksDB" in (feed.home / "checkpoint/totals/offsets/0").read_text()


def test_target_rejects_writes_from_different_checkpoint(spark, feed):
    feed.deliver(MESSAGE_LOG, [make_message(1, "12:30:00", 5)])
    feed.run(traffic.stream_sensor_spells)
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        traffic.stream_sensor_spells(
            spark, f"{feed.home}/source", feed.target, f"{feed.home}/new"
        )


def test_in_degrees_from_text_files_are_updated_by_appending_deltas(
    spark, feed, monkeypatch
):
    write_lines(
        feed.home / "source" / "crawl-2.txt", ["# links", "1\t9", "1\t9", "9\t9"]
    )
    feed.run(web.stream_in_degrees)
    original_files = set(read_rows(spark, feed.target).inputFiles())
    write_lines(feed.home / "source" / "crawl-3.txt", ["01 9", "2\t9", "9\t1"])
    feed.run(web.stream_in_degrees)
    assert original_files < set(read_rows(spark, feed.target).inputFiles())
    assert_rows_equal(web.read_in_degrees(spark, feed.target), [(9, 3, 2), (1, 1, 3)])

    monkeypatch.setattr(stored_table, "_MAX_FOLDERS_PER_PERIOD", 2)
    write_lines(feed.home / "source" / "crawl-1.txt", ["9 1"])
    feed.run(web.stream_in_degrees)
    assert_rows_equal(read_rows(spark, feed.target), [(9, 3, 2), (1, 1, 1)])
