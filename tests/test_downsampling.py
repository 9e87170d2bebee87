import pytest

from gaugeline.functions.clock import DAY, HOUR, MINUTE
from gaugeline.jobs import downsample
from gaugeline.sources.stored_table import read_rows
from tests.support import (
    assert_rows_equal,
    at,
    collect_rows,
    stopped_at_commit,
    write_table,
)

START = at("2024-01-30")


@pytest.fixture
def source(tmp_path):
    """Write four days with means 1, 2, 3 and 4, plus a late update that raises day 2's to 6."""
    timestamps = [START + quarter * 6 * HOUR for quarter in range(16)]
    writes = [
        (index, "climate", "s", timestamp, index // 4 + 1.0, None, timestamp + MINUTE)
        for index, timestamp in enumerate(timestamps)
    ]
    writes.append((99, "climate", "s", START + DAY, 18.0, None, START + 2 * DAY))
    return write_table(tmp_path, "climate_points", writes)


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "daily")


def assert_means(spark, target, means_by_day_offset):
    stored_df = read_rows(spark, target).select("window_time", "mean_value")
    assert_rows_equal(
        stored_df,
        [(START + days * DAY, mean) for days, mean in means_by_day_offset.items()],
    )


def test_backfill_replaces_partial_day_mean_and_expires_old_days(spark, source, target):
    for _ in range(2):
        downsample.backfill_means(
            spark, source, target, START, START + 2.5 * DAY, 2 * DAY
        )
        assert_means(spark, target, {1: 1.0, 2: 6.0, 2.5: 3.0})
    downsample.backfill_means(spark, source, target, START, START + 4 * DAY, 2 * DAY)
    assert_means(spark, target, {2: 6.0, 3: 3.0, 4: 4.0})


def test_task_catches_up_after_failure_and_skips_completed_runs(spark, source, target):
    assert downsample.run_downsample_task(spark, source, target, START + DAY) == 1
    with stopped_at_commit():
        downsample.run_downsample_task(spark, source, target, START + 2 * DAY)
    assert (
        downsample.run_downsample_task(spark, source, target, START + 3 * DAY + HOUR)
        == 2
    )
    assert downsample.run_downsample_task(spark, source, target, START + 3 * DAY) == 0
    assert_means(spark, target, {1: 1.0, 2: 2.0, 3: 3.0})
    downsample.run_downsample_task(spark, source, target, START + 33 * DAY)
    assert_means(spark, target, {3: 3.0, 4: 4.0})


def test_repair_updates_only_stale_means(spark, source, target):
    now = START + 4 * DAY
    downsample.run_downsample_task(spark, source, target, now, first_run=START)
    for stored_mean in (2.0, 6.0):
        report_df = downsample.repair_late_means(spark, source, target, now)
        assert_rows_equal(
            report_df.select("stored_mean", "repaired_mean"), [(stored_mean, 6.0)]
        )
        assert_means(spark, target, {1: 1.0, 2: 6.0, 3: 3.0, 4: 4.0})


def test_incremental_rollups_match_full_build(spark, source, tmp_path):
    split_time = START + 2.5 * DAY
    stop = START + 4 * DAY
    downsample.build_rollup_tiers(spark, source, f"{tmp_path}/once", START, stop)
    downsample.build_rollup_tiers(spark, source, f"{tmp_path}/steps", START, split_time)
    downsample.build_rollup_tiers(spark, source, f"{tmp_path}/steps", split_time, stop)
    expected = collect_rows(downsample.read_rollup_tiers(spark, f"{tmp_path}/once"))
    assert len(expected) == 4 + 2 + 1
    assert_rows_equal(
        downsample.read_rollup_tiers(spark, f"{tmp_path}/steps"), expected
    )


def test_delayed_first_task_resumes_from_backfill_end(spark, source, target):
    backfill_end = START + 1.5 * DAY
    downsample.backfill_means(
        spark, source, target, START, backfill_end, written_before=backfill_end
    )
    assert_means(spark, target, {1: 1.0, 1.5: 2.0})
    with stopped_at_commit():
        downsample.run_downsample_task(spark, source, target, START + 2 * DAY)
    assert downsample.run_downsample_task(spark, source, target, START + 4 * DAY) == 3
    assert_means(spark, target, {1: 1.0, 2: 2.0, 3: 3.0, 4: 4.0})
