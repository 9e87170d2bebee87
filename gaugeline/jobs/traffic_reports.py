"""Batch reports on the traffic CSV export and on the telemetry log."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from gaugeline.jobs.choices import resolve_choice
from gaugeline.jobs.traffic_export import read_export
from gaugeline.models.sensor_clusters import cluster_sensors
from gaugeline.operators import feed_health, telemetry, traffic
from gaugeline.sources.message_log import PARTITIONS, open_log
from gaugeline.workspace import stage

Analysis = Callable[[DataFrame], DataFrame]


def _on_valid_counts(analysis: Analysis) -> Analysis:
    return lambda df: analysis(traffic.select_valid_counts(df))


ANALYSES: dict[str, Analysis] = {
    "window-totals": _on_valid_counts(traffic.tumbling_totals),
    "turning-movements": _on_valid_counts(traffic.turning_movements),
    "peak-hours": _on_valid_counts(traffic.peak_hours),
    "anomalies": _on_valid_counts(traffic.volume_anomalies),
    "outages": _on_valid_counts(feed_health.sensor_outages),
    "clusters": _on_valid_counts(cluster_sensors),
    "speed-percentiles": traffic.speed_percentiles,
    "coverage": feed_health.coverage_profile,
    "window-alignment": feed_health.window_alignment,
}


def analyse_export(spark: SparkSession, csv_path: str, analysis: str) -> DataFrame:
    """Run a named analysis, such as peak-hours or coverage, on the full export."""
    return resolve_choice(ANALYSES, analysis)(read_export(spark, csv_path))


def extract_rows(
    spark: SparkSession, csv_path: str, limit: int = 0, newest: bool = False
) -> DataFrame:
    """Return the export's earliest or latest rows, numbered. A limit of 0 returns all rows."""
    extract_fn = feed_health.most_recent_rows if newest else feed_health.earliest_rows
    return extract_fn(read_export(spark, csv_path), limit)


def report_partition_lag(
    spark: SparkSession,
    log: str,
    partitions: int = PARTITIONS,
    delay: timedelta = feed_health.WATERMARK_DELAY,
    idle_after: timedelta = feed_health.IDLE_AFTER,
) -> DataFrame:
    """Report which partitions of a log are idle and hold back the watermark."""
    return feed_health.partition_lag(
        open_log(spark, log).read(), partitions, delay, idle_after
    )


def report_watermark_losses(
    spark: SparkSession, log: str, delay: timedelta = feed_health.WATERMARK_DELAY
) -> DataFrame:
    """Report the late data that a given watermark delay would drop from a log's window totals."""
    source = open_log(spark, log)
    valid_df = telemetry.decode_valid_messages(source.read())
    counts = stage(
        valid_df.selectExpr(f"{source.arrival} AS arrival", *telemetry.COUNT_FIELDS)
    )
    return feed_health.watermark_losses(counts, "arrival", [delay])
