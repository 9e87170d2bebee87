"""Queries over a time series store.

A ``store`` is the path of a stored table or of Parquet files containing writes, points or records.
Ranges include ``start`` and exclude ``stop``. Every combination of tags is a separate series.
"""

import math
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gaugeline.functions.clock import DAY, HOUR, SECOND
from gaugeline.jobs.choices import resolve_choice
from gaugeline.models.seasonal import fit_cycles
from gaugeline.operators import anomalies, series, series_health, sketches, windows
from gaugeline.sources.stored_table import read_rows

ANALYSES: dict[str, Callable[[DataFrame, Sequence[str]], DataFrame]] = {
    "sliding-means": partial(windows.sliding_means, length=DAY),
    "filled-gaps": windows.fill_gaps,
    "anomaly-summary": anomalies.anomaly_summary,
    "most-extreme": anomalies.most_extreme,
    "episodes": anomalies.anomaly_episodes,
    "seasonal-anomalies": anomalies.seasonal_anomalies,
    "trailing-anomalies": anomalies.trailing_anomalies,
    "quantiles": partial(
        sketches.quantiles, shares={"low": 0.025, "median": 0.5, "high": 0.975}
    ),
    "cycles": fit_cycles,
}


def read_range(
    spark: SparkSession,
    store: str,
    measurement: str | None = None,
    start: datetime | None = None,
    stop: datetime | None = None,
) -> DataFrame:
    """Read the rows for a measurement and time range, keeping their stored schema."""
    return series.filter_rows(
        read_rows(spark, store, start, stop), measurement, start, stop
    )


def read_records(
    spark: SparkSession,
    store: str,
    measurement: str | None = None,
    field: str | None = None,
    start: datetime | None = None,
    stop: datetime | None = None,
) -> DataFrame:
    """Read the current records for a measurement, field and time range."""
    return series.current_records(
        read_range(spark, store, measurement, start, stop), field
    )


def window_means(
    spark: SparkSession,
    store: str,
    measurement: str,
    field: str | None = None,
    start: datetime | None = None,
    stop: datetime | None = None,
    every: timedelta = HOUR,
    label: str = "end",
) -> DataFrame:
    """Average each series in tumbling windows, labelled with their start or end."""
    values = series.current_values(
        read_range(spark, store, measurement, start, stop), field
    )
    return windows.window_means(values, every, stop, label)


def chart_means(
    spark: SparkSession,
    store: str,
    measurement: str,
    start: datetime,
    stop: datetime,
    field: str | None = None,
    points: int = 1000,
) -> DataFrame:
    """Downsample each series to about ``points`` window means over the time range."""
    window_size = SECOND * max(1, math.ceil((stop - start) / SECOND / points))
    return window_means(spark, store, measurement, field, start, stop, window_size)


def find_anomalies(
    spark: SparkSession,
    store: str,
    measurement: str,
    field: str | None = None,
    start: datetime | None = None,
    stop: datetime | None = None,
    sigmas: float = anomalies.SIGMAS,
) -> DataFrame:
    """Find records beyond ``sigmas`` standard deviations from their series' mean in the range."""
    records = series.reusable_current_records(
        read_range(spark, store, measurement, start, stop), field
    )
    return anomalies.detect_sigma_anomalies(
        records, series.series_key_columns(records), sigmas
    )


def find_gaps(
    spark: SparkSession,
    store: str,
    measurement: str,
    start: datetime | None = None,
    stop: datetime | None = None,
    cadence: timedelta = HOUR,
) -> DataFrame:
    """Find the gaps in each series that are longer than ``cadence``."""
    return windows.find_series_gaps(
        read_range(spark, store, measurement, start, stop), cadence
    )


def report_completeness(
    spark: SparkSession,
    store: str,
    measurement: str,
    stop: datetime,
    start: datetime | None = None,
) -> DataFrame:
    """Report the fraction of hours with a reading, per series and month."""
    df = read_range(spark, store, measurement, start, stop)
    return series_health.monthly_completeness(df, stop)


def report_write_delays(
    spark: SparkSession,
    log: str,
    measurement: str,
    start: datetime | None = None,
    stop: datetime | None = None,
    every: timedelta = DAY,
) -> DataFrame:
    """Report arrival delays in a write log, and how many writes a scheduled task would miss."""
    return series_health.write_delays(
        read_range(spark, log, measurement, start, stop), every
    )


def latest_values(
    spark: SparkSession,
    store: str,
    measurement: str,
    now: datetime,
    field: str | None = None,
    lookback: timedelta = 6 * HOUR,
) -> DataFrame:
    """Return the latest record per series within ``lookback``, omitting series that have none."""
    records = read_records(spark, store, measurement, field, now - lookback, now)
    return series.latest_records(records)


def analyse_series(
    spark: SparkSession,
    store: str,
    measurement: str,
    field: str,
    analysis: str,
    start: datetime | None = None,
    stop: datetime | None = None,
) -> DataFrame:
    """Run a named analysis, such as episodes or filled-gaps, on every series of one field."""
    records = series.reusable_current_records(
        read_range(spark, store, measurement, start, stop), field
    )
    return resolve_choice(ANALYSES, analysis)(records, series.tag_columns(records))
