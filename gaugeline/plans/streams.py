"""Streaming jobs, each reading its entire source table as a stream from a new checkpoint."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from gaugeline.operators.telemetry import COUNT_FIELDS
from gaugeline.plans.standard import LAST_WEEK_START, NOW, STATION_FIELD, write_log_path
from gaugeline.sources.catalog import table_path
from gaugeline.sources.stored_table import StoredTable
from gaugeline.streaming import climate, traffic, web
from gaugeline.workspace import scratch_folder

Job = Callable[..., None]


def _topic_path(data_dir: str) -> str:
    return table_path(data_dir, "traffic_messages")


def _run_job(spark: SparkSession, job: Job, source: str, **options: Any) -> str:
    """Run ``job`` until it has processed all of ``source`` and return its target path."""
    work_dir = scratch_folder(spark, "stream")
    job(spark, source, f"{work_dir}/target", f"{work_dir}/checkpoint", **options)
    return f"{work_dir}/target"


def _run_and_read_table(
    spark: SparkSession, job: Job, source: str, **options: Any
) -> DataFrame:
    return StoredTable(spark, _run_job(spark, job, source, **options)).read()


def traffic_stream_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum volume per sensor in closed 15-minute windows, with a 10-second watermark delay.

    Each window is appended once, when it closes. Invalid messages are quarantined.
    """
    sink_path = _run_job(spark, traffic.stream_window_totals, _topic_path(data_dir))
    return traffic.read_window_totals(spark, sink_path)


def traffic_stream_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the message log and return the union of valid and quarantined messages."""
    valid, quarantined = traffic.read_decoded(
        spark, _run_job(spark, traffic.stream_decode, _topic_path(data_dir))
    )
    return valid.selectExpr("msg_id", "true AS is_good", *COUNT_FIELDS).unionByName(
        quarantined.selectExpr("msg_id", "false AS is_good"), allowMissingColumns=True
    )


def traffic_stream_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return on-time and late totals for each window, evaluating lateness per message.

    A message is late if an earlier message's event time is at least 10 seconds past the end of
    its window.
    """
    return _run_and_read_table(spark, traffic.stream_lateness, _topic_path(data_dir))


def traffic_stream_dedup_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 15-minute totals, deduplicating redeliveries and including late messages."""
    totals = _run_and_read_table(
        spark, traffic.stream_deduplicated_totals, _topic_path(data_dir)
    )
    return totals.select(
        "window_start", "atd_device_id", "record_count", "window_total_volume"
    )


def traffic_stream_sliding_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum volume per sensor over one-hour windows that slide every 15 minutes."""
    return _run_and_read_table(
        spark, traffic.stream_sliding_totals, _topic_path(data_dir)
    )


def traffic_stream_sensor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each sensor's messages into sessions; gaps between sessions indicate outages."""
    return _run_and_read_table(
        spark, traffic.stream_sensor_spells, _topic_path(data_dir)
    )


def climate_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream of writes into the store and return the stored points.

    The last write wins for each field, regardless of delivery order.
    """
    store_path = _run_job(spark, climate.stream_upsert, write_log_path(data_dir))
    return climate.read_streamed_points(spark, store_path)


def climate_stream_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily means from the stream of writes, including late points and corrections."""
    means = _run_and_read_table(
        spark, climate.stream_downsample, write_log_path(data_dir)
    )
    return means.select(*STATION_FIELD, "window_time", "reading_count", "mean_value")


def climate_stream_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value of each series, as shown on live dashboard tiles.

    A late write with an older event time never overwrites a newer value.
    """
    latest = _run_and_read_table(
        spark, climate.stream_latest, write_log_path(data_dir), now=NOW
    )
    return latest.drop("write_id")


def climate_stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return temperature alerts for the last week's writes, using all earlier ones as baseline."""
    source = write_log_path(data_dir)
    baselines_path = scratch_folder(spark, "baselines")
    climate.store_alert_baselines(
        spark, source, baselines_path, written_before=LAST_WEEK_START
    )
    sink_path = _run_job(
        spark,
        climate.stream_alerts,
        source,
        baselines=baselines_path,
        written_from=LAST_WEEK_START,
    )
    return climate.read_alerts(spark, sink_path).selectExpr(
        "write_id", "station", "point_time", "field_value AS temperature_c", "z_score"
    )


def web_stream_in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update page in-degrees incrementally as the crawl's edge-list files arrive."""
    source = table_path(data_dir, "web_link_lines")
    table = _run_job(spark, web.stream_in_degrees, source, source_format="parquet")
    return web.read_in_degrees(spark, table)
