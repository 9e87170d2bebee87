"""Climate store lifecycle jobs: ingestion, compaction, downsampling, retention and export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gaugeline.functions.clock import DAY, WEEK
from gaugeline.jobs import climate_ingest, downsample, point_store, series_queries
from gaugeline.jobs.dashboard_refresh import refresh_dashboard
from gaugeline.jobs.point_store import RETENTION
from gaugeline.operators import climate_csv, dashboard
from gaugeline.plans.standard import (
    LAST_WEEK_START,
    NOW,
    SPAN_START,
    STATION_FIELD,
    TEMPERATURE,
    write_log_path,
)
from gaugeline.sources.catalog import load_table, table_path
from gaugeline.sources.stored_table import StoredTable, read_rows
from gaugeline.workspace import scratch_folder


def climate_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each downloaded climate file and report its status and first invalid line."""
    lines = load_table(spark, data_dir, "climate_lines")
    return climate_csv.audit_files(climate_csv.parse_lines(lines))


def climate_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all valid climate files into a table and return the stored points.

    Preambles are skipped and points keep their source timestamps. Where files overlap, the later
    download takes precedence.
    """
    lines = load_table(spark, data_dir, "climate_lines")
    store_path = scratch_folder(spark, "points")
    climate_ingest.load_climate_lines(lines, store_path)
    return read_rows(spark, store_path)


def _build_point_store(spark: SparkSession, data_dir: str) -> str:
    source_path = write_log_path(data_dir)
    store_path = scratch_folder(spark, "points")
    point_store.store_points(spark, source_path, store_path)
    return store_path


def climate_refresh_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new downloads into the store and return each point with its merge outcome.

    Downloads overlap the store and contain revisions, so incoming values overwrite stored ones.
    """
    lines = load_table(spark, data_dir, "climate_lines")
    store_path = _build_point_store(spark, data_dir)
    climate_ingest.load_climate_lines(lines, store_path, load_id=1)
    return point_store.read_load_outcomes(spark, store_path, load_id=1)


def climate_series_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the write log to one stored record per series and timestamp.

    Downstream readers do not need to resolve duplicates and corrections again.
    """
    source_path = write_log_path(data_dir)
    store_path = scratch_folder(spark, "records")
    point_store.store_records(spark, source_path, store_path)
    return series_queries.read_records(spark, store_path).select(
        "measurement", *STATION_FIELD, "point_time", "field_value", "write_count"
    )


def line_protocol_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the points in line protocol format and return the exported lines.

    The text files are for loading into another time-series system.
    """
    output_dir = f"{scratch_folder(spark, 'export')}/lines"
    return point_store.export_line_protocol(spark, write_log_path(data_dir), output_dir)


def retention_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enforce a 30-day retention policy and count retained and expired points per station.

    The points are stored first, and retained counts are read from the table after expiry.
    """
    return point_store.enforce_retention(
        spark, _build_point_store(spark, data_dir), NOW
    ).series


def _read_stored_means(spark: SparkSession, table: str) -> DataFrame:
    return (
        StoredTable(spark, table)
        .read()
        .select(*STATION_FIELD, "window_time", "mean_value")
    )


def daily_downsample_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill daily means over the full time range into a table with 30-day retention.

    A backfill populates a new table's history in one run. The current, partial day is labelled
    with the current time.
    """
    table = scratch_folder(spark, "daily")
    downsample.backfill_means(spark, write_log_path(data_dir), table, SPAN_START, NOW)
    return _read_stored_means(spark, table)


def daily_downsample_task(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a week of daily downsampling: one initial run, then a catch-up of six missed runs.

    Each run averages the previous day from the data written as of its scheduled time, and never
    updates the output of an earlier run.
    """
    table = scratch_folder(spark, "daily")
    for run_time in (LAST_WEEK_START, NOW):
        downsample.run_downsample_task(spark, write_log_path(data_dir), table, run_time)
    return _read_stored_means(spark, table)


def downsample_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the 30-day table at midday, then start the daily task several days later.

    The task catches up on every day since the backfill and overwrites the backfill's partial day.
    """
    source_path = write_log_path(data_dir)
    table = scratch_folder(spark, "daily")
    week_ago = NOW - WEEK
    downsample.backfill_means(
        spark, source_path, table, SPAN_START, week_ago, written_before=week_ago
    )
    for days_ago in (3, 2, 1, 0):
        downsample.run_downsample_task(spark, source_path, table, NOW - days_ago * DAY)
    return _read_stored_means(spark, table)


def dashboard_from_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all five dashboard panels for each view from stored raw points and daily means."""
    store_path = _build_point_store(spark, data_dir)
    daily_path = scratch_folder(spark, "daily")
    downsample.backfill_means(spark, store_path, daily_path, SPAN_START, NOW)
    views_path = table_path(data_dir, "dashboard_views")
    panels_path = scratch_folder(spark, "panels")
    return refresh_dashboard(
        spark, store_path, daily_path, views_path, NOW, panels_path
    )


def dashboard_recent_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dashboard view's 31-day temperature series from the stored daily means."""
    means = daily_downsample_backfill(spark, data_dir).filter(
        col("field_name") == TEMPERATURE
    )
    return dashboard.view_recent_means(
        means.selectExpr("station", "window_time", "mean_value AS mean_temperature_c"),
        load_table(spark, data_dir, "dashboard_views"),
    )


def downsample_late_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute stale daily means from the last 30 days and return the old and new values.

    The daily task processes each day only once, so late-arriving writes need this job.
    """
    table = scratch_folder(spark, "daily")
    source_path = write_log_path(data_dir)
    downsample.run_downsample_task(
        spark, source_path, table, NOW, first_run=NOW - RETENTION
    )
    return downsample.repair_late_means(spark, source_path, table, NOW).select(
        *STATION_FIELD, "window_time", "stored_mean", "repaired_mean", "late_readings"
    )


def climate_rollup_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store daily, monthly and yearly rollups for each climate series.

    Queries over long time ranges can use these rollups instead of scanning raw points.
    """
    source_path = write_log_path(data_dir)
    tiers_path = scratch_folder(spark, "tiers")
    downsample.build_rollup_tiers(spark, source_path, tiers_path, SPAN_START, NOW)
    metric_columns = ["reading_count", "mean_value", "min_value", "max_value"]
    rollups = downsample.read_rollup_tiers(spark, tiers_path)
    return rollups.select(*STATION_FIELD, "tier", "period_start", *metric_columns)
