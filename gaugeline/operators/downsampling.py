"""Downsampled means for backfills, scheduled runs and late-data reprocessing.

Downsampled rows contain the series key, ``window_start``, ``window_time``, ``reading_count``
and ``mean_value``. ``window_time`` is the window end, or the run timestamp if the window is
still open.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count_if

from gaugeline.functions import clock
from gaugeline.operators import series
from gaugeline.operators.windows import window_label


def window_key_columns(df: DataFrame) -> list[str]:
    """Return the upsert key, under which a complete window replaces its partial result."""
    return [*series.series_key_columns(df), "window_start"]


def _window_columns(interval: timedelta, stop: datetime | None = None) -> list[Column]:
    start = clock.window_start("point_time", interval).alias("window_start")
    return [start, window_label(interval, stop)]


def _is_late(interval: timedelta) -> Column:
    return col("written_at") >= clock.window_end("point_time", interval)


def downsample(
    values: DataFrame, interval: timedelta, stop: datetime | None = None
) -> DataFrame:
    """Compute the count and mean per series and window for all fields, including precipitation."""
    return series.aggregate_series(
        values, _window_columns(interval, stop), mean_value=avg
    )


def compute_scheduled_means(df: DataFrame, interval: timedelta) -> DataFrame:
    """Compute the means that a run scheduled at the end of each window would produce.

    A run only includes rows written before it. This is a row-level predicate, so one scan covers
    any number of runs. If the source has no ``written_at`` column, all rows are included.
    """
    if "written_at" in df.columns:
        df = df.filter(~_is_late(interval))
    return downsample(series.current_values(df), interval)


def recompute_late_means(writes: DataFrame, interval: timedelta) -> DataFrame:
    """Recompute means for windows with ``late_readings``, written at or after the window end."""
    means = series.aggregate_series(
        series.records_with_write_stats(writes),
        _window_columns(interval),
        mean_value=avg,
        late_readings=lambda _: count_if(_is_late(interval)),
    )
    return means.filter("late_readings > 0")
