"""Batch queries over the traffic export and the telemetry log."""

from pyspark.sql import DataFrame, SparkSession

from gaugeline.functions.clock import HOUR, MINUTE, QUARTER_HOUR, SECOND
from gaugeline.jobs import traffic_export
from gaugeline.models.forecasts import backtest_volume_forecast
from gaugeline.models.sensor_clusters import cluster_sensors
from gaugeline.operators import feed_health, telemetry, traffic
from gaugeline.plans.standard import LAST_EXPORT_DAY
from gaugeline.sources.catalog import load_table
from gaugeline.sources.message_log import PARTITIONS
from gaugeline.workspace import scratch_folder, stage


def _load_raw_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "traffic_counts")


def _load_valid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.select_valid_counts(_load_raw_counts(spark, data_dir))


def traffic_publish_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the export as keyed JSON messages to a three-partition log and read them back.

    Messages are keyed by sensor and sent in event-time order, so that consumer watermarks advance
    monotonically.
    """
    log_path = scratch_folder(spark, "log")
    traffic_export.publish_rows(
        _load_raw_counts(spark, data_dir), log_path, delivery="export"
    )
    return traffic_export.read_published(spark, log_path)


def traffic_csv_to_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the export through the message log and return totals for closed 15-minute windows.

    The latest windows stay open because no later message advances the watermark past them.
    """
    work_dir = scratch_folder(spark, "totals")
    return traffic_export.aggregate_row_windows(
        _load_raw_counts(spark, data_dir),
        "export",
        f"{work_dir}/log",
        f"{work_dir}/sink",
        f"{work_dir}/checkpoint",
    )


def traffic_records_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the export's pages into a table and return the latest version of each record.

    Pages overlap and contain revisions, so the last valid row takes precedence.
    """
    store_path = scratch_folder(spark, "records")
    traffic_export.merge_records(
        _load_raw_counts(spark, data_dir), store_path, delivery="export"
    )
    return traffic_export.read_records(spark, store_path)


def traffic_batch_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum volume per sensor and 15-minute window over the full export.

    Used to backfill and validate the streaming totals. Includes duplicates and negative volumes.
    """
    totals = traffic.tumbling_totals(_load_valid_counts(spark, data_dir), QUARTER_HOUR)
    return traffic.with_window_end(totals, QUARTER_HOUR)


def traffic_turning_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily volume, heavy vehicles and mean speed per sensor, direction and movement."""
    return traffic.turning_movements(_load_valid_counts(spark, data_dir))


def traffic_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak hour for each sensor and day.

    Signal timing is planned for this hour. It may start on any 15-minute boundary, and ties are
    broken by the earliest start.
    """
    return traffic.peak_hours(_load_valid_counts(spark, data_dir))


def traffic_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect 15-minute totals that are anomalous for their sensor and hour of day.

    Per-hour baselines surface incidents and sensor faults without flagging normal rush hours.
    """
    return traffic.volume_anomalies(_load_valid_counts(spark, data_dir)).selectExpr(
        "atd_device_id",
        "window_start",
        "window_total_volume",
        "mean AS baseline_mean",
        "z_score",
    )


def traffic_speed_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate volume-weighted median and 85th-percentile speed per sensor and direction."""
    return traffic.speed_percentiles(
        _load_raw_counts(spark, data_dir), percents=(50, 85)
    )


def traffic_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a next-day forecast of 15-minute totals on the export's last day."""
    return backtest_volume_forecast(
        _load_valid_counts(spark, data_dir), LAST_EXPORT_DAY
    )


def traffic_sensor_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sensors into four clusters by their daily traffic profile.

    Features are hourly shares rather than absolute volumes, so low- and high-volume commuter roads
    fall in the same cluster.
    """
    return cluster_sensors(_load_valid_counts(spark, data_dir), clusters=4)


def traffic_window_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how 10-minute and 15-minute windows align with each sensor's reporting interval.

    With 15-minute bins, a third of all 10-minute windows are empty although no data is missing.
    """
    return feed_health.window_alignment(
        _load_raw_counts(spark, data_dir), minutes=(10, 15)
    )


def traffic_sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of one or more consecutive 15-minute windows in each sensor's totals."""
    return feed_health.sensor_outages(_load_valid_counts(spark, data_dir), QUARTER_HOUR)


def traffic_coverage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the export's row, record and sensor counts and time range, by day and overall."""
    return feed_health.coverage_profile(_load_raw_counts(spark, data_dir))


def traffic_earliest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 450 rows of the export in replay order."""
    return feed_health.earliest_rows(
        _load_raw_counts(spark, data_dir), limit=450
    ).select("replay_no", "row_id", "record_id", "atd_device_id", "read_date", "volume")


def traffic_most_recent_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5,000 most recent rows of the export."""
    recent_rows = feed_health.most_recent_rows(
        _load_raw_counts(spark, data_dir), limit=5000
    )
    passthrough_columns = [
        "row_id",
        "record_id",
        "atd_device_id",
        "read_time",
        "volume",
    ]
    return recent_rows.selectExpr("int(recency_no) AS recency_no", *passthrough_columns)


def traffic_partition_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which telemetry log partitions are idle and how they hold back the watermark.

    Check this first when a consumer receives messages but closes no windows.
    """
    return feed_health.partition_lag(
        load_table(spark, data_dir, "traffic_messages"), PARTITIONS
    )


def traffic_watermark_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the late data dropped from window totals under each of four watermark delays."""
    valid_messages = telemetry.decode_valid_messages(
        load_table(spark, data_dir, "traffic_messages")
    )
    counts = stage(valid_messages.select("msg_id", *telemetry.COUNT_FIELDS))
    return feed_health.watermark_losses(
        counts, "msg_id", (10 * SECOND, MINUTE, HOUR, 6 * HOUR)
    )
