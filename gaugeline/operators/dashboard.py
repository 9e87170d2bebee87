"""Batch queries for multiple dashboard views.

A view has a ``view_id``, a half-open range from ``range_start`` to ``range_stop``, and a plot
window duration, ``window_seconds``. Rows are joined to views immediately before aggregation,
which avoids shuffling a copy of each row for every matching view.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, explode, least, max_by, sequence

from gaugeline.functions import clock
from gaugeline.functions.clock import DAY, HOUR
from gaugeline.operators.anomalies import SIGMAS, baselines, filter_outliers
from gaugeline.operators.joins import ROW_BYTES, salted_lookup_join, materialize_lookup
from gaugeline.operators.series import aggregate_series

_JOIN_BUCKET = 16 * DAY


def _in_view(time_col: str) -> str:
    return f"{time_col} >= range_start AND {time_col} < range_stop"


@dataclass(frozen=True)
class _Ranges:
    """Views exploded into coarse time buckets so that a range join can run as an equi-join."""

    by_bucket: DataFrame
    view_count: int
    bucket_count: int
    span_micros: tuple[int, int]

    @classmethod
    def of(cls, views: DataFrame) -> "_Ranges":
        bounds = [
            clock.window_index(name, _JOIN_BUCKET)
            for name in ("range_start", "range_stop")
        ]
        views = views.filter("range_start < range_stop").withColumn(
            "_bucket", sequence(*bounds)
        )
        stats = views.selectExpr(
            "count(*)",
            "sum(size(_bucket))",
            "min(unix_micros(range_start))",
            "max(unix_micros(range_stop))",
        ).first()
        view_count, bucket_count, start, stop = (value or 0 for value in stats)
        by_bucket = views.withColumn("_bucket", explode("_bucket"))
        return cls(by_bucket, view_count, bucket_count, (start, stop))

    def spanned(self, df: DataFrame, time_col: str = "point_time") -> DataFrame:
        """Filter rows to the views' overall time span. The predicate is pushed down to the scan."""
        start, stop = (f"timestamp_micros({bound}L)" for bound in self.span_micros)
        return df.filter(f"{time_col} >= {start} AND {time_col} < {stop}")

    def paired(self, df: DataFrame, time_col: str = "point_time") -> DataFrame:
        """Join each row to every view whose range contains its timestamp."""
        df = self.spanned(df, time_col)
        bucketed = df.withColumn("_bucket", clock.window_index(time_col, _JOIN_BUCKET))
        lookup_bytes = self.bucket_count * ROW_BYTES
        candidates = salted_lookup_join(
            bucketed, self.by_bucket, ["_bucket"], time_col, lookup_bytes=lookup_bytes
        )
        return candidates.filter(_in_view(time_col)).drop("_bucket")


def view_window_means(values: DataFrame, views: DataFrame) -> DataFrame:
    """Compute means at each view's resolution, labelled by window end capped at ``range_stop``."""
    joined = _Ranges.of(views.filter("window_seconds >= 1")).paired(values)
    end = least(clock.window_end("point_time", "window_seconds"), "range_stop")
    return aggregate_series(
        joined, ["view_id", end.alias("window_time")], mean_value=avg
    )


def view_anomaly_counts(
    records: DataFrame, keys: Sequence[str], views: DataFrame, sigmas: float = SIGMAS
) -> DataFrame:
    """Count anomalies per view and series against the range's baseline, omitting zero counts."""
    ranges = _Ranges.of(views)
    records = ranges.spanned(records)
    view_baselines = baselines(
        ranges.paired(records), ["view_id", "range_start", "range_stop", *keys]
    )
    view_baselines, lookup_bytes = materialize_lookup(view_baselines, keys)
    joined = salted_lookup_join(
        records, view_baselines, keys, "point_time", lookup_bytes=lookup_bytes
    )
    outliers = filter_outliers(joined.filter(_in_view("point_time")), sigmas=sigmas)
    return outliers.groupBy("view_id", "range_stop", *keys).agg(
        count("*").alias("anomaly_count")
    )


def _lookback_ranges(views: DataFrame, lookback: timedelta) -> _Ranges:
    return _Ranges.of(
        views.withColumn("range_start", clock.shift_time("range_stop", -lookback))
    )


def view_latest_records(
    records: DataFrame,
    keys: Sequence[str],
    views: DataFrame,
    lookback: timedelta = 6 * HOUR,
) -> DataFrame:
    """Return the latest record per series within ``lookback`` of each view's ``range_stop``."""
    latest_value = max_by("field_value", "point_time").alias("field_value")
    by_view = (
        _lookback_ranges(views, lookback).paired(records).groupBy("view_id", *keys)
    )
    return by_view.agg(F.max("point_time").alias("point_time"), latest_value)


def view_recent_means(
    means: DataFrame, views: DataFrame, lookback: timedelta = 31 * DAY
) -> DataFrame:
    """Return stored window means within ``lookback`` of each view's end, without reaggregating."""
    recent = _lookback_ranges(views, lookback).paired(means, "window_time")
    return recent.select("view_id", *means.columns)
