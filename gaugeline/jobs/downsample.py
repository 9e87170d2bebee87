"""Jobs that maintain downsampled tables: means with a retention period, and long-term rollup tiers.

``source`` is the path to a stored table or to Parquet files. Every job takes the time as an
argument instead of reading the system clock, so runs are reproducible.
"""

from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gaugeline.functions import clock
from gaugeline.functions.clock import CALENDAR_PERIODS, DAY
from gaugeline.jobs.point_store import RETENTION
from gaugeline.jobs.series_queries import read_range
from gaugeline.operators import downsampling, windows
from gaugeline.operators.climate_csv import MEASUREMENT
from gaugeline.operators.joins import null_safe_join
from gaugeline.operators.series import current_values, series_key_columns
from gaugeline.sources.stored_table import ALL_TIME, Progress, StoredTable, upsert_rows
from gaugeline.workspace import checkpoint


def _last_run_key(measurement: str) -> str:
    return f"last run for {measurement}"


def _store_means(
    table: StoredTable,
    means: DataFrame,
    cutoff: datetime,
    progress: Progress | None = None,
) -> None:
    """Upsert and expire rows in one commit. Retention keeps the table small enough to rewrite."""
    if table.exists:
        means = upsert_rows(table.read(), means, downsampling.window_key_columns(means))
    table.replace(means.filter(clock.in_range("window_time", cutoff, None)), progress)


def backfill_means(
    spark: SparkSession,
    source: str,
    target: str,
    start: datetime,
    now: datetime,
    retention: timedelta = RETENTION,
    measurement: str = MEASUREMENT,
    every: timedelta = DAY,
    written_before: datetime | None = None,
) -> None:
    """Backfill window means from ``start`` to ``now``, keeping only those within ``retention``.

    Windows that would expire immediately are never read. The scheduled task resumes from the last
    window that the backfill completed. ``written_before`` replays an earlier run by excluding
    write log entries added since then.
    """
    table = StoredTable(spark, target)
    cutoff = now - retention
    progress_key = _last_run_key(measurement)
    last_run = table.progress.get(progress_key)
    # If the backfill starts after the task's last run, keep that progress so the task fills the gap.
    advances_progress = last_run is None or (
        clock.as_utc(start) <= datetime.fromisoformat(last_run) < clock.as_utc(now)
    )
    progress = (
        {progress_key: clock.floor_time(now, every).isoformat()}
        if advances_progress
        else None
    )

    start = max(clock.as_utc(start), clock.ceil_time(cutoff, every) - every)
    points = read_range(spark, source, measurement, start, now)
    values = current_values(
        points.filter(clock.in_range("written_at", None, written_before))
    )
    _store_means(table, downsampling.downsample(values, every, now), cutoff, progress)


def run_downsample_task(
    spark: SparkSession,
    source: str,
    target: str,
    run_time: datetime,
    first_run: datetime | None = None,
    retention: timedelta = RETENTION,
    measurement: str = MEASUREMENT,
    every: timedelta = DAY,
) -> int:
    """Downsample the last complete window as of ``run_time``; return the number of runs executed.

    The table tracks the last run or backfill. The task catches up on runs missed since then, or
    since ``first_run`` for a new table, using only the data available at each scheduled time.
    Repeating a run is a no-op.
    """
    table = StoredTable(spark, target)
    progress_key = _last_run_key(measurement)
    last_due = clock.floor_time(run_time, every)
    if progress_key in table.progress:
        first_due = datetime.fromisoformat(table.progress[progress_key]) + every
    else:
        first_due = clock.ceil_time(first_run or last_due, every)
    first_due = max(first_due, clock.ceil_time(last_due - retention, every))
    if first_due > last_due:
        return 0
    points = read_range(spark, source, measurement, first_due - every, last_due)
    means = downsampling.compute_scheduled_means(points, every)
    _store_means(
        table, means, last_due - retention, {progress_key: last_due.isoformat()}
    )
    return (last_due - first_due) // every + 1


def repair_late_means(
    spark: SparkSession,
    source: str,
    target: str,
    now: datetime,
    retention: timedelta = RETENTION,
    measurement: str = MEASUREMENT,
    every: timedelta = DAY,
) -> DataFrame:
    """Update the means of closed windows with late-arriving data, and return old and new values.

    The source must be a write log with a ``written_at`` column.
    """
    table = StoredTable(spark, target)
    cutoff = now - retention
    start = clock.ceil_time(cutoff, every) - every
    stop = clock.floor_time(now, every)
    recomputed_means = downsampling.recompute_late_means(
        read_range(spark, source, measurement, start, stop), every
    )
    keys = downsampling.window_key_columns(recomputed_means)
    stored_means = table.read().select(*keys, col("mean_value").alias("stored_mean"))
    report = checkpoint(null_safe_join(recomputed_means, stored_means, keys, "left"))
    table.upsert(report.drop("stored_mean", "late_readings"), keys)
    return report.withColumnRenamed("mean_value", "repaired_mean")


def build_rollup_tiers(
    spark: SparkSession,
    source: str,
    target: str,
    start: datetime,
    stop: datetime,
    measurement: str = MEASUREMENT,
    period: str = "year",
) -> None:
    """Refresh the day, month and year rollup tables under ``target`` for a date range.

    Raw points are read once, from the start of the first day. Each coarser tier is aggregated from
    the stored tier below it, so refreshing a few days still yields complete monthly and yearly
    aggregates. The day table is partitioned by ``period``; the other two are small and unpartitioned.
    """
    start = clock.floor_time(start, DAY)
    values = current_values(read_range(spark, source, measurement, start, stop))
    keys = [*series_key_columns(values), "period_start"]
    partition_periods = {"day": period, "month": ALL_TIME, "year": ALL_TIME}
    tables = {
        tier: StoredTable(
            spark, f"{target}/{tier}", "period_start", partition_periods[tier]
        )
        for tier in CALENDAR_PERIODS
    }
    tables["day"].upsert(windows.calendar_rollup(values, "day"), keys)
    year_start = start.replace(month=1, day=1)
    for finer_tier, tier in pairwise(CALENDAR_PERIODS):
        tables[tier].upsert(
            windows.coarsen_rollup(tables[finer_tier].read(year_start), tier), keys
        )


def read_rollup_tiers(spark: SparkSession, target: str) -> DataFrame:
    """Return the union of the three rollup tables, with a ``tier`` column identifying each."""
    daily, monthly, yearly = (
        StoredTable(spark, f"{target}/{tier}").read().withColumn("tier", lit(tier))
        for tier in CALENDAR_PERIODS
    )
    return daily.unionByName(monthly).unionByName(yearly)
