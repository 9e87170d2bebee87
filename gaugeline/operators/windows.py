"""Time series windowing: tumbling and sliding means, rollups, gap detection and gap filling.

``values`` holds points or records, and ``keys`` lists the columns that identify a record's series.
No operator sorts a whole series in one task: order-dependent work is partitioned into time blocks.
Timestamps have second precision, so a block's duration bounds its size even for skewed series.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    explode,
    expr,
    lag,
    lead,
    least,
    sequence,
    sort_array,
    unix_seconds,
    when,
)

from gaugeline.functions import clock
from gaugeline.functions.clock import HOUR, SECOND, WEEK
from gaugeline.operators.series import is_set, series_key_columns, aggregate_series
from gaugeline.operators.sizing import repartition_by_input_size

STEPS_PER_BLOCK = 256


def window_label(
    every: timedelta, stop: datetime | None = None, label: str = "end"
) -> Column:
    """Build the ``window_time`` column: the window start, or the window end capped at ``stop``."""
    if label not in ("start", "end"):
        raise ValueError(f"The label must be 'start' or 'end', not {label!r}")
    if label == "start":
        return clock.window_start("point_time", every).alias("window_time")
    end = clock.window_end("point_time", every)
    return (end if stop is None else least(end, clock.timestamp_literal(stop))).alias(
        "window_time"
    )


def window_means(
    values: DataFrame,
    every: timedelta,
    stop: datetime | None = None,
    label: str = "end",
) -> DataFrame:
    """Compute ``mean_value`` per series and tumbling window. Empty windows are omitted."""
    return aggregate_series(values, [window_label(every, stop, label)], mean_value=avg)


def calendar_rollup(values: DataFrame, period: str) -> DataFrame:
    """Compute the count, mean, minimum and maximum of each series per UTC day, month or year."""
    start = clock.period_start("point_time", period).alias("period_start")
    return aggregate_series(
        values, [start], mean_value=avg, min_value=F.min, max_value=F.max
    )


def coarsen_rollup(rollup: DataFrame, period: str) -> DataFrame:
    """Re-aggregate a rollup to a coarser ``period``, weighting means by reading count."""
    start = clock.period_start("period_start", period).alias("period_start")
    return rollup.groupBy(*series_key_columns(rollup), start).agg(
        F.sum("reading_count").alias("reading_count"),
        expr("sum(mean_value * reading_count) / sum(reading_count) AS mean_value"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    )


def aggregate_steps_by_block(
    records: DataFrame, keys: Sequence[str], every: timedelta, lookback: int
) -> DataFrame:
    """Compute ``count`` and ``total`` per ``step`` index, partitioned by series and ``block``.

    A block covers ``first_step`` to ``last_step``, plus the preceding ``lookback`` steps. The
    aggregation and the downstream window functions share a single shuffle.
    """
    block_size = max(STEPS_PER_BLOCK, 4 * lookback)
    block_ids = f"sequence(floor(step / {block_size}), floor((step + {lookback}) / {block_size}))"
    steps = records.withColumn("step", clock.window_index("point_time", every))
    return (
        repartition_by_input_size(
            steps.withColumn("block", expr(f"explode({block_ids})")), *keys, "block"
        )
        .groupBy(*keys, "block", "step")
        .agg(count("*").alias("count"), F.sum("field_value").alias("total"))
        .withColumn("first_step", expr(f"block * {block_size}"))
        .withColumn("last_step", expr(f"first_step + {block_size - 1}"))
    )


def sliding_means(
    records: DataFrame,
    keys: Sequence[str],
    length: timedelta,
    every: timedelta = HOUR,
    stop: datetime | None = None,
) -> DataFrame:
    """Compute the count and mean of each series over sliding windows of ``length``.

    Windows end at each multiple of ``every``, up to ``stop``. Records are shuffled by block, which
    avoids shuffling a copy for every window that contains them.
    """
    steps_per_window, remainder = divmod(length, every)
    if steps_per_window < 1 or remainder:
        raise ValueError(f"The length {length} must be a multiple of the step {every}")
    block_window = Window.partitionBy(*keys, "block").orderBy("step")
    frame = block_window.rangeBetween(1 - steps_per_window, 0)
    # Each observed step also generates rows for the following empty steps whose windows include it.
    last_covered = (
        least(lead("step").over(block_window), col("step") + steps_per_window) - 1
    )
    rolling_sums = {
        name: expr(f"sum(if(step = observed, {name}, NULL))").over(frame)
        for name in ("count", "total")
    }
    means = (
        aggregate_steps_by_block(records, keys, every, lookback=steps_per_window - 1)
        .withColumns({"observed": col("step"), "last_covered": last_covered})
        .withColumn("step", explode(sequence("observed", "last_covered")))
        .withColumns(rolling_sums)
        .filter("step BETWEEN first_step AND last_step")
        .select(
            *keys,
            clock.window_start_from_index("step + 1", every).alias("window_end"),
            expr("count AS reading_count"),
            expr("total / count AS mean_value"),
        )
    )
    return (
        means
        if stop is None
        else means.filter(col("window_end") <= clock.timestamp_literal(stop))
    )


def fill_gaps(
    records: DataFrame,
    keys: Sequence[str],
    every: timedelta = HOUR,
    longest_gap: int = 6,
) -> DataFrame:
    """Resample each series to window means, filling short gaps by linear interpolation.

    Gaps of up to ``longest_gap`` empty windows are filled and flagged with ``is_filled``. Longer
    gaps are left unfilled, since interpolating across them would be unreliable.
    """
    max_distance = longest_gap + 1
    block_window = Window.partitionBy(*keys, "block").orderBy("step")
    lag_cols = {
        "distance": col("step") - lag("step").over(block_window),
        "previous": lag("mean").over(block_window),
    }
    steps_to_fill = f"if(distance <= {max_distance}, distance - 1, 0)"
    return (
        aggregate_steps_by_block(records, keys, every, lookback=max_distance)
        .withColumn("mean", expr("total / count"))
        .withColumns(lag_cols)
        .filter("step >= first_step")
        .withColumn("back", expr(f"explode(sequence(0, {steps_to_fill}))"))
        .select(
            *keys,
            clock.window_start_from_index("step - back", every).alias("window_start"),
            expr(
                "if(back > 0, mean + (previous - mean) * back / distance, mean) AS mean_value"
            ),
            expr("back > 0 AS is_filled"),
        )
    )


def find_series_gaps(rows: DataFrame, cadence: timedelta = HOUR) -> DataFrame:
    """Find consecutive timestamps in each series that are more than ``cadence`` apart.

    Only timestamps matter, so writes do not need to be compacted first. Each week's distinct
    timestamps are collected into an array and scanned for gaps. Gaps between weeks are then found
    from each week's first and last timestamps.
    """

    def collect_epoch_seconds(field: str) -> Column:
        return sort_array(collect_set(when(is_set(field), unix_seconds("point_time"))))

    keys = series_key_columns(rows)
    cadence_seconds = cadence // SECOND
    pairs = "transform(seconds, (after, place) -> struct(get(seconds, place - 1) AS before, after))"
    weeks = (
        aggregate_series(
            rows,
            [clock.window_index("point_time", WEEK).alias("week")],
            seconds=collect_epoch_seconds,
        )
        .filter("size(seconds) > 0")
        .select(
            *keys,
            expr("seconds[0] AS after"),
            expr("element_at(seconds, -1) AS last"),
            expr(
                f"filter({pairs}, step -> step.after - step.before > {cadence_seconds}) AS inner_gaps"
            ),
        )
    )
    return (
        weeks.withColumn(
            "before", lag("last").over(Window.partitionBy(*keys).orderBy("last"))
        )
        .select(*keys, expr("inline(concat(inner_gaps, array(struct(before, after))))"))
        .filter(f"after - before > {cadence_seconds}")
        .select(
            *keys,
            expr("timestamp_seconds(before) AS gap_start"),
            expr("timestamp_seconds(after) AS gap_end"),
            expr("after - before AS gap_seconds"),
        )
    )
