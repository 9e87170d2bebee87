"""Streaming jobs for the climate write log. ``source`` is a landing directory for Parquet files."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp

from gaugeline.functions import clock
from gaugeline.functions.clock import DAY
from gaugeline.jobs.point_store import RAW_PERIOD, apply_writes, raw_store
from gaugeline.operators import anomalies, downsampling, series
from gaugeline.operators.climate_csv import MEASUREMENT
from gaugeline.operators.joins import null_safe_join, salted_lookup_join
from gaugeline.sources.catalog import SCHEMAS
from gaugeline.sources.file_stream import read_file_stream
from gaugeline.sources.stored_table import Progress, StoredTable, read_rows
from gaugeline.streaming.runner import (
    foreach_batch_idempotent,
    merge_batch,
    holds,
    run,
    to_parquet,
)

ALERTS_SCHEMA = """
    write_id bigint, measurement string, station string, point_time timestamp, field_name string,
    field_value double, z_score double"""


def _read_write_log_stream(spark: SparkSession, source: str) -> DataFrame:
    return read_file_stream(spark, source, SCHEMAS["climate_points"])


def stream_upsert(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    period: str = RAW_PERIOD,
    interval: timedelta | None = None,
) -> None:
    """Upsert incoming writes into a raw store, with last-write-wins semantics per field.

    The store may be shared with batch loads. Each point tracks which write set each field, so
    delivery order does not matter.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        # Reopen the store, since a batch load may have changed it. Replaying a batch is idempotent.
        apply_writes(raw_store(batch_df, target, period), batch_df)

    writer = _read_write_log_stream(spark, source).writeStream.foreachBatch(
        process_batch
    )
    run("upsert", writer, checkpoint, interval)


def read_streamed_points(spark: SparkSession, store: str) -> DataFrame:
    """Read a raw store's points with ``last_write_id``, which is null if only batch-loaded."""
    points_df = (
        StoredTable(spark, store)
        .read()
        .withColumnRenamed("_last_write_id", "last_write_id")
    )
    return points_df.drop(*(name for name in points_df.columns if name.startswith("_")))


def _points_in_affected_windows(
    points_table: StoredTable, batch_df: DataFrame, every: timedelta
) -> DataFrame:
    """Return the stored points whose tags and time window match a row in ``batch_df``."""
    window_cols = {"_window": clock.window_index("point_time", every)}
    join_keys = [*series.tag_columns(batch_df), "_window"]
    affected_windows_df = (
        batch_df.withColumns(window_cols).select(*join_keys).distinct()
    )
    return null_safe_join(
        points_table.read_periods_of(batch_df).withColumns(window_cols),
        affected_windows_df,
        join_keys,
        "left_semi",
    )


def stream_downsample(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    measurement: str = MEASUREMENT,
    every: timedelta = DAY,
    period: str = RAW_PERIOD,
    interval: timedelta | None = None,
) -> None:
    """Maintain a long-term table of windowed means, recomputing windows affected by late data.

    A correction must replace the original value, so the job stores the raw points alongside the
    means and re-aggregates the affected windows from them.
    """
    if DAY % every:
        raise ValueError(
            f"Windows must not cross midnight, so {every} must divide a day"
        )
    stream_df = series.filter_rows(_read_write_log_stream(spark, source), measurement)
    points_table = raw_store(stream_df, f"{target}/_points", period)
    means_table = StoredTable(
        spark, target, "window_start", "year", points_table.cluster_by
    )

    def process_batch(batch_df: DataFrame, progress: Progress) -> None:
        if not holds(points_table, progress):
            apply_writes(points_table, batch_df, progress)
        affected_df = (
            _points_in_affected_windows(points_table, batch_df, every)
            if means_table.exists
            else points_table.read()
        )
        means_df = downsampling.downsample(affected_df, every)
        means_table.upsert(
            means_df, downsampling.window_key_columns(means_df), progress
        )

    run(
        "downsample",
        foreach_batch_idempotent(stream_df, means_table, process_batch),
        checkpoint,
        interval,
    )


def stream_latest(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    now: datetime | None = None,
    interval: timedelta | None = None,
) -> None:
    """Maintain a table with the latest value of each series.

    Points timestamped at or after ``now`` (default: the batch's processing time) are ignored.
    Otherwise, a future-dated point caused by clock skew would mask subsequent values.
    """
    table = StoredTable(spark, target)

    def process_batch(batch_df: DataFrame, progress: Progress) -> None:
        cutoff = current_timestamp() if now is None else clock.timestamp_literal(now)
        latest_df = series.newest_written(batch_df.filter(col("point_time") < cutoff))
        merge_batch(
            table,
            latest_df,
            series.series_key_columns(latest_df),
            series.newest_written,
            progress,
        )

    stream_df = _read_write_log_stream(spark, source)
    run(
        "latest",
        foreach_batch_idempotent(stream_df, table, process_batch),
        checkpoint,
        interval,
    )


def store_alert_baselines(
    spark: SparkSession,
    history: str,
    target: str,
    written_before: datetime | None = None,
    measurement: str = MEASUREMENT,
    field: str = "temperature_c",
) -> None:
    """Store each series' historical mean and standard deviation as a baseline for the alert stream.

    Series with fewer than two distinct values get no baseline, and so raise no alerts.
    """
    history_df = read_rows(spark, history).filter(
        clock.in_range("written_at", None, written_before)
    )
    records_df = series.current_records(
        series.filter_rows(history_df, measurement), field
    )
    baselines_df = anomalies.baselines(
        records_df, series.series_key_columns(records_df)
    )
    StoredTable(spark, target).replace(baselines_df.filter(col("stddev") > 0))


def stream_alerts(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    baselines: str,
    sigmas: float = anomalies.SIGMAS,
    written_from: datetime | None = None,
    interval: timedelta | None = None,
) -> None:
    """Append incoming writes that are outliers for their series to a Parquet sink.

    Use ``written_from`` to skip the writes that the baselines were computed from.
    """
    stream_df = _read_write_log_stream(spark, source).filter(
        clock.in_range("written_at", written_from, None)
    )
    records_df = series.unpivot_writes(stream_df)
    join_keys = series.series_key_columns(records_df)
    enriched_df = salted_lookup_join(
        records_df, StoredTable(spark, baselines).read(), join_keys, spread="write_id"
    )
    alerts_df = anomalies.filter_outliers(enriched_df, sigmas=sigmas).select(
        *records_df.columns, "z_score"
    )
    run("alerts", to_parquet(alerts_df, sink), checkpoint, interval)


def read_alerts(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.schema(ALERTS_SCHEMA).parquet(str(sink))
