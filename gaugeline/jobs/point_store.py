"""Jobs that load, compact, expire and export tables of points.

A ``source`` is the path of a stored table or of Parquet files containing writes or points.

Batch loads and streams share one *raw store*: a stored table partitioned by month and clustered by
tags, in which every field is versioned by the id of the write that set it. A load is ordered just
after the highest write id in the store, so it overrides all earlier writes and loads, and later
ones override it.
"""

from datetime import datetime, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, lit, when

from gaugeline.functions.clock import DAY
from gaugeline.jobs.quarantine import LoadReport, quarantine_path, quarantine_bad_rows
from gaugeline.operators import protocol_dump, series
from gaugeline.sources import text_files
from gaugeline.sources.stored_table import Progress, StoredTable, read_rows
from gaugeline.workspace import checkpoint, stage, staged, temporary_stages

RETENTION = 30 * DAY
RAW_PERIOD = "month"

_LAST_WRITE_KEY = "last write"
_MIN_WRITE_ORDER = -(2**63)


class RetentionReport(NamedTuple):
    """Retained and expired point counts per series, and the paths the table's owner must delete."""

    series: DataFrame
    left_on_storage: list[str]


def raw_store(points: DataFrame, path: str, period: str = RAW_PERIOD) -> StoredTable:
    """Return the raw store at ``path``. A new store is clustered by the tags of ``points``."""
    return StoredTable(
        points.sparkSession, path, "point_time", period, series.tag_columns(points)
    )


def upsert_points(
    points: DataFrame, target: str, period: str = RAW_PERIOD, load_id: int | None = None
) -> None:
    """Upsert points with unique keys into a raw store. Non-null fields overwrite stored values.

    With a ``load_id``, each point records the first and the last load that wrote it.
    """
    store = raw_store(points, target, period)
    last_write_id = lit(store.progress.get(_LAST_WRITE_KEY, _MIN_WRITE_ORDER)).cast(
        "long"
    )
    points = series.with_field_versions(points, last_write_id)
    if load_id is not None:
        points = series.with_load_id(points, load_id)
    merge_fn = partial(series.merge_points, new_wins_ties=True)
    store.merge(points, series.point_key_columns(points), merge_fn)


def apply_writes(
    store: StoredTable, writes: DataFrame, progress: Progress | None = None
) -> None:
    """Merge writes into a raw store. The merge is idempotent and order-independent."""
    previous_max_id = lit(store.progress.get(_LAST_WRITE_KEY, _MIN_WRITE_ORDER))
    watermark = {
        _LAST_WRITE_KEY: writes.agg(
            greatest(F.max("write_id"), previous_max_id)
        ).first()[0]
    }
    points = series.compact_with_versions(writes)
    merge_fn = partial(series.merge_points, new_wins_ties=False)
    store.merge(
        points,
        series.point_key_columns(points),
        merge_fn,
        {**watermark, **(progress or {})},
    )


def read_load_outcomes(spark: SparkSession, store: str, load_id: int) -> DataFrame:
    """Return every point with its outcome in the latest load: inserted, overwritten or kept."""
    outcome = (
        when(col("_first_load") == load_id, "inserted")
        .when(col("_last_load") == load_id, "overwritten")
        .otherwise("kept")
    )
    points = StoredTable(spark, store).read()
    public_columns = [name for name in points.columns if not name.startswith("_")]
    return points.select(*public_columns, outcome.alias("outcome"))


def store_points(
    spark: SparkSession, source: str, target: str, period: str = RAW_PERIOD
) -> None:
    """Compact a write log, or copy points, into a raw store."""
    source_df = read_rows(spark, source)
    if "write_id" in source_df.columns:
        apply_writes(raw_store(source_df, target, period), source_df)
    else:
        upsert_points(source_df, target, period)


def store_records(
    spark: SparkSession, source: str, target: str, period: str = RAW_PERIOD
) -> None:
    """Compact a full write log into the query format: one record per series and timestamp."""
    records = series.records_with_write_stats(read_rows(spark, source)).drop(
        "written_at"
    )
    StoredTable(spark, target, "point_time", period).replace(records)


def enforce_retention(
    spark: SparkSession, store: str, now: datetime, retention: timedelta = RETENTION
) -> RetentionReport:
    """Expire points older than ``retention``, and report retained and expired counts per series.

    Age is based on event time, not write time. Files written by this run are deleted. Files from
    earlier runs are only removed from the table, and are listed in ``left_on_storage``.
    """
    table = StoredTable(spark, store)
    cutoff = now - retention
    expired_df = table.read(stop=cutoff)
    keys = ["measurement", *series.tag_columns(expired_df)]
    expired_counts = checkpoint(
        expired_df.groupBy(*keys).agg(count("*").alias("expired_points"))
    )
    table.expire(cutoff)
    counts = (
        table.read()
        .unionByName(expired_counts, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            expr("count(point_time) AS kept_points"),
            expr("coalesce(sum(expired_points), 0) AS expired_points"),
            expr("min(point_time) AS oldest_kept"),
        )
    )
    return RetentionReport(counts, table.unused_paths())


def export_line_protocol(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Export every point in line protocol format to a new folder of UTF-8 text files."""
    lines = series.to_line_protocol(
        stage(series.compact_points(read_rows(spark, source)))
    )
    lines.select("line_text").write.text(str(folder))
    return lines


@temporary_stages()
def import_line_protocol(
    spark: SparkSession,
    folder: str,
    target: str,
    ticks_per_second: int = 1,
    strict: bool = False,
) -> LoadReport:
    """Upsert a dump of line protocol files into a raw store, and quarantine invalid lines.

    Files are ordered by name, and the last value of each field wins. Comments and blank lines are
    skipped. Timestamps are truncated to seconds; for nanosecond input, set ``ticks_per_second`` to
    one billion.
    """
    lines = text_files.read_numbered_lines(spark, folder)
    with staged(protocol_dump.parse_lines(lines, ticks_per_second)) as validated_df:
        report = quarantine_bad_rows(
            validated_df, quarantine_path(target, "lines"), strict
        )
        if report.sent:
            upsert_points(
                series.compact_points(protocol_dump.to_write_log(validated_df)), target
            )
    return report
