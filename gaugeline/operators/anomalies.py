"""Anomaly detection by z-score.

A value is anomalous if it lies strictly more than ``sigmas`` sample standard deviations from the
mean of its baseline. Outliers are included in the baseline. ``keys`` lists the columns that
baselines are grouped by.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    explode,
    expr,
    lag,
    month,
    sequence,
    struct,
    when,
)

from gaugeline.functions import clock
from gaugeline.functions.clock import DAY, HOUR, WEEK
from gaugeline.operators.joins import salted_lookup_join, materialize_lookup

SIGMAS = 2.0
# Floating-point error in the standard deviation depends on summation order. This tolerance keeps a
# value exactly on a threshold from being flagged, regardless of partitioning.
_MARGIN = 1 + 1e-12


def _baseline_aggregates() -> list[Column]:
    is_constant = "min(field_value) = max(field_value)"
    return [
        expr("count(*) AS reading_count"),
        expr(f"if({is_constant}, min(field_value), avg(field_value)) AS mean"),
        expr(f"if({is_constant}, 0, 1) * stddev_samp(field_value) AS stddev"),
    ]


def baselines(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``reading_count``, ``mean`` and ``stddev`` per key.

    A constant series gets its exact value as ``mean`` and 0 as ``stddev``, with no rounding error.
    """
    return records.groupBy(*keys).agg(*_baseline_aggregates())


def side(value_col: str = "field_value", sigmas: float = SIGMAS) -> Column:
    """Return -1 below, 1 above and 0 within the thresholds given by ``mean`` and ``stddev``."""
    is_outlier = f"abs({value_col} - mean) > stddev * {sigmas * _MARGIN}D"
    return expr(f"if({is_outlier}, if({value_col} < mean, -1, 1), 0)")


def with_baseline(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join each record to the baseline statistics for its key.

    ``records`` is scanned twice, but is not shuffled if the baselines are small enough to broadcast.
    """
    lookup, size_bytes = materialize_lookup(baselines(records, keys), keys)
    return salted_lookup_join(
        records, lookup, keys, "point_time", lookup_bytes=size_bytes
    )


def filter_outliers(
    df: DataFrame, value_col: str = "field_value", sigmas: float = SIGMAS
) -> DataFrame:
    """Keep the anomalous rows and add their ``z_score``. Requires ``mean`` and ``stddev``."""
    z_score = expr(f"try_divide({value_col} - mean, stddev)")
    return df.filter(side(value_col, sigmas) != 0).withColumn("z_score", z_score)


def detect_sigma_anomalies(
    records: DataFrame, keys: Sequence[str], sigmas: float = SIGMAS
) -> DataFrame:
    """Return the anomalous records for each key. Constant and single-row series have none."""
    return filter_outliers(with_baseline(records, keys), sigmas=sigmas)


def seasonal_anomalies(
    records: DataFrame, keys: Sequence[str], sigmas: float = SIGMAS
) -> DataFrame:
    """Return the records that are anomalous for their calendar month, pooled across years."""
    by_month = records.withColumn("month", month(clock.utc_date("point_time")))
    return detect_sigma_anomalies(by_month, [*keys, "month"], sigmas)


def anomaly_summary(
    records: DataFrame, keys: Sequence[str], sigmas: float = SIGMAS
) -> DataFrame:
    """Summarize each series' baseline, thresholds, anomaly count and anomaly rate."""
    return (
        with_baseline(records, keys)
        .groupBy(*keys)
        .agg(
            *[F.max(name).alias(name) for name in ("reading_count", "mean", "stddev")],
            count_if(side(sigmas=sigmas) != 0).alias("anomaly_count"),
        )
        .selectExpr(
            "*",
            f"mean - {sigmas}D * stddev AS lower",
            f"mean + {sigmas}D * stddev AS upper",
            "anomaly_count / reading_count AS anomaly_share",
        )
    )


def most_extreme(
    records: DataFrame, keys: Sequence[str], sigmas: float = SIGMAS
) -> DataFrame:
    """Return each series' anomaly farthest from the mean, breaking ties by earliest time."""
    anomalies = detect_sigma_anomalies(records, keys, sigmas)
    extremes = anomalies.groupBy(*keys).agg(
        expr("min(struct(z_score AS rank, point_time, field_value, z_score)) AS low"),
        expr("min(struct(-z_score AS rank, point_time, field_value, z_score)) AS high"),
    )
    most_extreme_expr = f"""
        CASE WHEN -low.z_score > high.z_score * {_MARGIN}D THEN low
            WHEN high.z_score > -low.z_score * {_MARGIN}D THEN high
            WHEN low.point_time < high.point_time THEN low ELSE high END"""
    return (
        extremes.withColumn("farther", expr(most_extreme_expr))
        .select(*keys, "farther.*")
        .drop("rank")
    )


def count_outliers_against_first_series(
    records: DataFrame, keys: Sequence[str], sigmas: float = SIGMAS
) -> DataFrame:
    """Count each series' records below and above the thresholds of the first series in key order.

    ``baseline`` is a struct of that reference series' keys.
    """
    first_baseline = baselines(records, keys).orderBy(*keys).limit(1)
    reference = first_baseline.select(
        struct(struct(*keys).alias("series"), "mean", "stddev")
    ).scalar()
    with_stats = records.withColumns(
        {"mean": reference["mean"], "stddev": reference["stddev"]}
    )
    counts = with_stats.groupBy(*keys).agg(
        F.count("*").alias("reading_count"),
        count_if(side(sigmas=sigmas) < 0).alias("below_count"),
        count_if(side(sigmas=sigmas) > 0).alias("above_count"),
    )
    return counts.withColumn("baseline", reference["series"])


def _with_head_and_tail(
    records: DataFrame, keys: Sequence[str], span: timedelta
) -> DataFrame:
    """Add partial aggregates for the two parts of each record's trailing window.

    Time is partitioned into blocks of length ``span``. The *head* is the record's own block up to
    the record, and the *tail* is the previous block from the same offset on. Each record is also
    replicated to the next block (``carried``), so both parts are running aggregates in one block.
    """
    offset = f"pmod(unix_micros(point_time), {clock.to_micros(span)}L)"
    replicated = records.selectExpr("*", "explode(array(0, 1)) AS carried").withColumns(
        {
            "block": clock.window_index("point_time", span) + col("carried"),
            "place": expr(f"{offset} * 2 + carried"),
        }
    )
    block_window = Window.partitionBy(*keys, "block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    parts = [
        ("head", 0, block_window.orderBy("place")),
        ("tail", 1, block_window.orderBy(desc("place"))),
    ]
    moments = {
        f"{part}_{agg_func}": expr(
            f"{agg_func}(if(carried = {flag}, field_value, NULL))"
        ).over(frame)
        for part, flag, frame in parts
        for agg_func in ("count", "sum", "var_pop", "min", "max")
    }
    return replicated.withColumns(moments).filter("carried = 0")


def with_trailing_baseline(
    records: DataFrame, keys: Sequence[str], span: timedelta
) -> DataFrame:
    """Add the series' rolling baseline over the preceding ``span``, excluding the current record.

    A sliding frame would be re-aggregated for every record, so the moments of two running
    aggregates are merged instead (Chan et al., 1979). Expired values are never subtracted from a
    sum, so a spike leaves no rounding error once it is outside the window.
    """
    count = "(head_count + tail_count)"
    total = "(coalesce(head_sum, 0) + coalesce(tail_sum, 0))"
    mean_delta = "try_divide(head_sum, head_count) - try_divide(tail_sum, tail_count)"
    sum_of_squares = f"""
        coalesce(head_var_pop * head_count, 0) + coalesce(tail_var_pop * tail_count, 0)
        + coalesce(try_divide(pow({mean_delta}, 2) * head_count * tail_count, {count}), 0)"""
    min_value = "least(head_min, tail_min)"
    is_constant = f"{min_value} = greatest(head_max, tail_max)"
    return _with_head_and_tail(records, keys, span).select(
        *records.columns,
        expr(f"{count} AS reading_count"),
        expr(f"if({is_constant}, {min_value}, try_divide({total}, {count})) AS mean"),
        expr(
            f"sqrt(try_divide(if({is_constant}, 0, {sum_of_squares}), {count} - 1)) AS stddev"
        ),
    )


def trailing_anomalies(
    records: DataFrame,
    keys: Sequence[str],
    span: timedelta = 30 * DAY,
    min_readings: int = 24,
    sigmas: float = SIGMAS,
) -> DataFrame:
    """Return the records that are anomalous relative to their series' trailing window."""
    with_stats = with_trailing_baseline(records, keys, span)
    return filter_outliers(
        with_stats.filter(col("reading_count") >= min_readings), sigmas=sigmas
    )


def _find_episode_segments(
    flagged: DataFrame,
    keys: Sequence[str],
    max_step: timedelta,
    block_length: timedelta,
) -> DataFrame:
    """Find anomaly runs per time block. ``began`` is null if a run started in an earlier block.

    To detect this, each block also receives the records from the ``max_step`` preceding it.
    """
    block_window = Window.partitionBy(*keys, "block").orderBy("point_time")
    is_same_side = lag("side").over(block_window) == col("side")
    continues_run = is_same_side & (
        col("point_time") <= lag("reach").over(block_window)
    )
    return (
        flagged.withColumn("reach", clock.shift_time("point_time", max_step))
        .withColumn("own_block", clock.window_index("point_time", block_length))
        .withColumn("last_block", clock.window_index("reach", block_length))
        .withColumn("block", explode(sequence("own_block", "last_block")))
        .withColumn("began", when(continues_run, None).otherwise(col("point_time")))
        .filter("side != 0 AND block = own_block")
        .withColumn("began", F.max("began").over(block_window))
        .groupBy(*keys, "block", "began", "side")
        .agg(
            expr("max(point_time) AS last_time"),
            expr("count(*) AS reading_count"),
            expr("max(field_value * side) AS height"),
            expr("max(last_block) > block AS may_go_on"),
        )
    )


def anomaly_episodes(
    records: DataFrame,
    keys: Sequence[str],
    max_step: timedelta = HOUR,
    sigmas: float = SIGMAS,
) -> DataFrame:
    """Group consecutive anomalies on the same ``side``, at most ``max_step`` apart, into episodes.

    Runs are found per time block. Only segments at block boundaries are then sorted per series,
    and a continuing segment inherits the start time of the most recent run.
    """
    flagged = with_baseline(records, keys).withColumn("side", side(sigmas=sigmas))
    segments = _find_episode_segments(flagged, keys, max_step, max(WEEK, 4 * max_step))
    block_if_interior = expr("if(began IS NULL OR may_go_on, NULL, block)")
    merge_window = Window.partitionBy(*keys, block_if_interior).orderBy("last_time")
    return (
        segments.withColumn("first_time", F.max("began").over(merge_window))
        .groupBy(*keys, "side", "first_time")
        .agg(
            expr("max(last_time) AS last_time"),
            expr("sum(reading_count) AS reading_count"),
            expr("max(height) * side AS peak"),
        )
    )
