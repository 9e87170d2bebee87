"""Traffic feed diagnostics: coverage, window alignment, late data and stalled partitions."""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    lag,
    lit,
    posexplode,
)

from gaugeline.functions import cells, clock
from gaugeline.functions.clock import QUARTER_HOUR, SECOND
from gaugeline.operators import telemetry
from gaugeline.operators.columns import with_columns_evaluated_once
from gaugeline.operators.joins import ROW_BYTES, salted_lookup_join
from gaugeline.operators.ordering import top_n_rows, with_preceding_aggregate
from gaugeline.operators.traffic import SENSOR, tumbling_totals

WATERMARK_DELAY = 10 * SECOND
IDLE_AFTER = 20 * SECOND
REPLAY_ORDER = ("read_date", "row_id")

_WINDOWS_PER_BLOCK = 4096


def _with_read_time(rows: DataFrame) -> DataFrame:
    return with_columns_evaluated_once(rows, read_time=cells.iso_time("read_date"))


def _filter_valid_read_times(rows: DataFrame) -> DataFrame:
    return _with_read_time(rows).filter("read_time IS NOT NULL")


def earliest_rows(rows: DataFrame, limit: int | None = None) -> DataFrame:
    """Return the first dated rows in publish order, with ``replay_no``. None or 0 is unlimited."""
    return top_n_rows(_filter_valid_read_times(rows), REPLAY_ORDER, limit, "replay_no")


def most_recent_rows(rows: DataFrame, limit: int) -> DataFrame:
    """Return the latest dated rows, ranked in ``recency_no``. Ties keep the export order."""
    return top_n_rows(
        _filter_valid_read_times(rows),
        [desc("read_time"), "row_id"],
        limit,
        "recency_no",
    )


def coverage_profile(rows: DataFrame) -> DataFrame:
    """Profile rows, distinct records and sensors, and time span by day, ``undated`` and ``all``."""
    day = coalesce(clock.utc_date("read_time").cast("string"), lit("undated"))
    total_placeholder = rows.sparkSession.sql("SELECT 'all' AS period_label")
    return (
        _with_read_time(rows)
        .withColumn("period_label", explode(array(day, lit("all"))))
        .unionByName(total_placeholder, allowMissingColumns=True)
        .groupBy("period_label")
        .agg(
            count("row_id").alias("row_count"),
            count_distinct(cells.null_if_empty("record_id")).alias("record_count"),
            count_distinct(cells.null_if_empty(SENSOR)).alias("sensor_count"),
            F.min("read_time").alias("first_read"),
            F.max("read_time").alias("last_read"),
        )
    )


def window_alignment(rows: DataFrame, minutes: Sequence[int] = (10, 15)) -> DataFrame:
    """Count windows with zero or multiple distinct read times, per sensor and window size.

    A size that does not match the reporting cadence produces empty windows even when no data is
    missing. Empty windows are counted by subtraction to avoid generating a full window grid.
    """
    window_index = clock.window_index("read_time", "window_minutes * 60").alias(
        "number"
    )
    window_count_sql = "max(number) - min(number) + 1"
    return (
        _filter_valid_read_times(rows.filter(col(SENSOR) != ""))
        .withColumn("window_minutes", explode(lit(list(minutes))))
        .groupBy(SENSOR, "window_minutes", window_index)
        .agg(expr("min(read_time) < max(read_time) AS is_crowded"))
        .groupBy(SENSOR, "window_minutes")
        .agg(
            expr(f"{window_count_sql} AS window_count"),
            expr(f"{window_count_sql} - count(*) AS empty_windows"),
            expr("count_if(is_crowded) AS crowded_windows"),
        )
        .withColumn("empty_share", expr("empty_windows / window_count"))
    )


def sensor_outages(counts: DataFrame, size: timedelta = QUARTER_HOUR) -> DataFrame:
    """Find each sensor's gaps: consecutive empty windows between two windows with counts.

    Counts are aggregated first, so only one row per sensor and window is sorted.
    """
    previous_index = lag("number").over(Window.partitionBy(SENSOR).orderBy("number"))
    return (
        tumbling_totals(counts, size)
        .withColumn("number", clock.window_index("window_start", size))
        .withColumn("previous", previous_index)
        .filter("number > previous + 1")
        .select(
            SENSOR,
            clock.window_start_from_index("previous + 1", size).alias("outage_start"),
            expr("window_start AS outage_end"),
            expr("number - previous - 1 AS missing_windows"),
        )
    )


def _find_window_closing_arrivals(
    counts: DataFrame, arrival_col: str, size: timedelta, delay: timedelta
) -> DataFrame:
    """Find the arrival that closes each window ``number``, as ``closed_by`` (null if still open).

    A message closes all windows before the one that contains its watermark.
    """
    watermarked = counts.withColumn("watermark", clock.shift_time("read_date", -delay))
    event_window, watermark_window = (
        clock.window_index(time_col, size) for time_col in ("read_date", "watermark")
    )
    first_arrivals = (
        watermarked.select(
            "*",
            posexplode(array(event_window, watermark_window)).alias(
                "is_watermark", "number"
            ),
        )
        .groupBy("number")
        .agg(expr(f"min({arrival_col}) FILTER (WHERE is_watermark = 1) AS reached_by"))
    )
    block = expr(f"-number div {_WINDOWS_PER_BLOCK}")
    return with_preceding_aggregate(
        first_arrivals,
        "closed_by",
        F.min,
        col("reached_by"),
        [],
        block,
        [desc("number")],
    )


def aggregate_by_lateness(
    counts: DataFrame,
    arrival_col: str,
    prior_max_event_time: Column,
    size: timedelta = QUARTER_HOUR,
    delay: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Aggregate on-time and late message counts and volume per window and sensor.

    A message is late if an earlier one, ordered by ``arrival_col``, had an event time at least
    ``delay`` past the window end. Only the first such arrival per window is needed, so messages
    are never sorted. ``prior_max_event_time`` is the latest event time seen before ``counts``,
    or null.
    """
    windowed = counts.withColumn("number", clock.window_index("read_date", size))
    # The watermarks of one window's messages fall in at most two other windows.
    lookup_bytes = 3 * ROW_BYTES * windowed.select("number").distinct().count()
    closing_arrivals = _find_window_closing_arrivals(counts, arrival_col, size, delay)
    already_closed = prior_max_event_time >= clock.shift_time(
        "window_start", size + delay
    )
    is_late = coalesce(already_closed | expr(f"{arrival_col} > closed_by"), lit(False))
    return (
        salted_lookup_join(
            windowed,
            closing_arrivals,
            ["number"],
            arrival_col,
            lookup_bytes=lookup_bytes,
        )
        .withColumn("window_start", clock.window_start_from_index("number", size))
        .withColumn("is_late", is_late)
        .groupBy("window_start", SENSOR)
        .agg(
            expr("count_if(NOT is_late) AS on_time_messages"),
            expr("sum(if(is_late, 0, volume)) AS on_time_volume"),
            expr("count_if(is_late) AS late_messages"),
            expr("sum(if(is_late, volume, 0)) AS late_volume"),
        )
    )


def watermark_losses(
    counts: DataFrame,
    arrival_col: str,
    delays: Sequence[timedelta],
    size: timedelta = QUARTER_HOUR,
) -> DataFrame:
    """Measure the data a per-message watermark drops at each delay. Scans ``counts`` repeatedly."""
    totals = [
        aggregate_by_lateness(counts, arrival_col, lit(None), size, delay).withColumn(
            "delay_seconds", lit(delay // SECOND)
        )
        for delay in delays
    ]
    return (
        reduce(DataFrame.union, totals)
        .groupBy("delay_seconds")
        .agg(
            expr("sum(late_messages) AS late_messages"),
            expr(
                "sum(late_messages) / sum(late_messages + on_time_messages) AS late_share"
            ),
            expr("sum(late_volume) AS late_volume"),
            expr("count_if(late_messages > 0) AS affected_totals"),
        )
    )


def partition_lag(
    messages: DataFrame,
    num_partitions: int,
    delay: timedelta = WATERMARK_DELAY,
    idle_timeout: timedelta = IDLE_AFTER,
) -> DataFrame:
    """Report event-time progress per partition and the watermark with and without idle partitions.

    Partitions 0 to ``num_partitions - 1`` are included even if empty: an empty partition is the
    usual reason why a consumer that waits for all partitions never closes a window.
    """
    expected_partitions = messages.sparkSession.range(
        0, num_partitions, numPartitions=1
    )
    partition_stats = (
        telemetry.decode(messages)
        .unionByName(
            expected_partitions.selectExpr("int(id) AS partition_no"),
            allowMissingColumns=True,
        )
        .groupBy("partition_no")
        .agg(
            expr("count(arrived_at) AS message_count"),
            expr("max(read_date) FILTER (WHERE reject_reason IS NULL) AS newest_read"),
            expr("unix_micros(max(arrived_at)) AS last_arrival"),
        )
    )
    # Unpartitioned windows are safe here: there is only one row per topic partition.
    idle_micros_sql = "max(last_arrival) OVER () - last_arrival"
    progress = partition_stats.select(
        "partition_no",
        "message_count",
        "newest_read",
        clock.shift_time("newest_read", -delay).alias("watermark_time"),
        expr(
            f"coalesce({idle_micros_sql} > {clock.to_micros(idle_timeout)}, true) AS is_idle"
        ),
    )
    all_have_watermarks = "every(watermark_time IS NOT NULL) OVER ()"
    return progress.selectExpr(
        "*",
        f"if({all_have_watermarks}, min(watermark_time) OVER (), NULL) AS strict_watermark",
        "min(if(is_idle, NULL, watermark_time)) OVER () AS active_watermark",
    )
