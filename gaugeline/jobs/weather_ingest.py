"""Ingest weather CSV files in the offset or local layout into one table of points."""

import logging
from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from gaugeline.jobs.choices import resolve_choice
from gaugeline.jobs.point_store import RAW_PERIOD, RETENTION, upsert_points
from gaugeline.jobs.quarantine import LoadReport, quarantine_path, quarantine_bad_rows
from gaugeline.operators import weather
from gaugeline.operators.series import compact_points
from gaugeline.operators.weather import LOCAL_LAYOUT, OFFSET_LAYOUT, Layout
from gaugeline.sources import text_files
from gaugeline.sources.stored_table import StoredTable
from gaugeline.workspace import materialize_with_metrics, temporary_stages

LAYOUTS = {"offset": OFFSET_LAYOUT, "local": LOCAL_LAYOUT}

logger = logging.getLogger(__name__)


class ReconciliationError(ValueError):
    """Source and stored counts differ after accounting for rejected rows and duplicates."""


def read_weather_files(
    spark: SparkSession, folder: str, layout: Layout, multi_line: bool = False
) -> DataFrame:
    """Read files of one layout by header name, using each file's stem as its ``site``."""
    df = text_files.read_csv_by_header(spark, folder, layout.headers, multi_line)
    return df.withColumn("site", text_files.file_stem())


def check_retention_fit(
    spark: SparkSession,
    folder: str,
    layout: str,
    now: datetime,
    retention: timedelta = RETENTION,
    multi_line: bool = False,
) -> DataFrame:
    """Preview the data ``retention`` would keep, before loading. ``layout`` is offset or local."""
    resolved_layout = resolve_choice(LAYOUTS, layout)
    df = read_weather_files(spark, folder, resolved_layout, multi_line)
    return weather.summarise_retention(df, resolved_layout, now, retention)


@temporary_stages()
def load_weather_files(
    spark: SparkSession,
    target: str,
    offset_folder: str | None = None,
    local_folder: str | None = None,
    strict: bool = False,
    period: str = RAW_PERIOD,
    multi_line: bool = False,
) -> dict[str, LoadReport]:
    """Load the weather files with UTC offsets, those with month-first dates, or both."""
    folders = [(offset_folder, OFFSET_LAYOUT), (local_folder, LOCAL_LAYOUT)]
    datasets = [
        (read_weather_files(spark, folder, layout, multi_line), layout)
        for folder, layout in folders
        if folder is not None
    ]
    if not datasets:
        raise ValueError("Name at least one folder to load")
    return load_weather_rows(datasets, target, strict, period)


def load_weather_rows(
    datasets: Sequence[tuple[DataFrame, Layout]],
    target: str,
    strict: bool = False,
    period: str = RAW_PERIOD,
) -> dict[str, LoadReport]:
    """Quarantine invalid rows, upsert the rest in one commit, and report counts per measurement."""
    reports, point_dfs = {}, []
    for source_df, layout in datasets:
        rejects_path = quarantine_path(target, layout.measurement)
        validated_df = weather.validate_rows(source_df, layout)
        reports[layout.measurement] = quarantine_bad_rows(
            validated_df, rejects_path, strict
        )
        point_dfs.append(compact_points(weather.to_write_log(source_df, layout)))
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), point_dfs
    )
    upsert_points(combined_df, target, period)
    for measurement, report in reports.items():
        logger.info("Sent %d points of %s to %s", report.sent, measurement, target)
    return reports


def reconcile_weather_files(
    spark: SparkSession, folder: str, layout: str, store: str, multi_line: bool = False
) -> DataFrame:
    """Reconcile a completed load against its source files. ``layout`` is offset or local."""
    resolved_layout = resolve_choice(LAYOUTS, layout)
    return reconcile_load(
        read_weather_files(spark, folder, resolved_layout, multi_line),
        resolved_layout,
        store,
    )


def reconcile_load(source_df: DataFrame, layout: Layout, store: str) -> DataFrame:
    """Reconcile a completed load's row counts per site, and fail on any unexplained difference."""
    stored_df = StoredTable(source_df.sparkSession, store).read()
    report, metrics = materialize_with_metrics(
        weather.reconcile(source_df, layout, stored_df),
        rows_off="sum(abs(unexplained_rows))",
        site="min(if(unexplained_rows != 0, site, NULL))",
    )
    if metrics["rows_off"]:
        raise ReconciliationError(
            f"{metrics['rows_off']} rows are not accounted for in {store}, first at {metrics['site']!r}"
        )
    return report.drop("unexplained_rows")
