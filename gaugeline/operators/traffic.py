"""Aggregations of vehicle counts per sensor.

``rows`` holds the raw string columns of the CSV export. ``counts`` holds a sensor ID
``atd_device_id``, a timestamp ``read_date`` and an integer ``volume``, parsed from raw rows or
decoded messages.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    make_interval,
    map_from_entries,
    max_by,
    sequence,
    std,
    struct,
    unix_micros,
)

from gaugeline.functions import cells, clock
from gaugeline.functions.clock import DAY, HOUR, QUARTER_HOUR
from gaugeline.operators.anomalies import SIGMAS, filter_outliers
from gaugeline.operators.columns import with_columns_evaluated_once

SENSOR = "atd_device_id"


def validate_counts(rows: DataFrame, required: Sequence[str] = (SENSOR,)) -> DataFrame:
    """Add the parsed timestamp and volume, and a ``reject_reason`` for invalid rows.

    The ``required`` string columns must not be null or empty.
    """
    parsed = with_columns_evaluated_once(
        rows, _read_date=cells.iso_time("read_date"), _volume=cells.integer("volume")
    )
    reject_conditions = {
        f"missing {name}": f"coalesce({name}, '') = ''" for name in required
    }
    reject_conditions |= {
        f"bad {name}": f"_{name} IS NULL" for name in ("read_date", "volume")
    }
    return parsed.withColumn(
        "reject_reason", cells.first_failed_check(reject_conditions)
    )


def select_valid_counts(
    rows: DataFrame, required: Sequence[str] = (SENSOR,)
) -> DataFrame:
    """Return the rows that pass validation, with ``read_date`` and ``volume`` parsed."""
    valid_rows = validate_counts(rows, required).filter("reject_reason IS NULL")
    renames = {"_read_date": "read_date", "_volume": "volume"}
    return valid_rows.drop("reject_reason", *renames.values()).withColumnsRenamed(
        renames
    )


def _text(name: str) -> Column:
    return coalesce(name, lit("")).alias(name)


def tumbling_totals(counts: DataFrame, size: timedelta = QUARTER_HOUR) -> DataFrame:
    """Compute the total volume and row count per sensor and tumbling window."""
    start = clock.window_start("read_date", size).alias("window_start")
    return counts.groupBy(start, SENSOR).agg(
        F.sum("volume").alias("window_total_volume"), count("*").alias("row_count")
    )


def with_window_end(totals: DataFrame, size: timedelta) -> DataFrame:
    end = clock.shift_time("window_start", size).alias("window_end")
    return totals.select("window_start", end, *totals.drop("window_start").columns)


def sliding_totals(
    counts: DataFrame, size: timedelta = HOUR, slide: timedelta = QUARTER_HOUR
) -> DataFrame:
    """Compute the total volume per sensor in sliding windows, pre-aggregating by slide interval."""
    slides_per_window, remainder = divmod(size, slide)
    if slides_per_window < 1 or remainder:
        raise ValueError(f"The size {size} must be a multiple of the slide {slide}")
    last_index = clock.window_index("window_start", slide)
    start = clock.window_start_from_index("number", slide).alias("window_start")
    totals = (
        tumbling_totals(counts, slide)
        .withColumn(
            "number",
            explode(sequence(last_index - (slides_per_window - 1), last_index)),
        )
        .groupBy(start, SENSOR)
        .agg(F.sum("window_total_volume").alias("window_total_volume"))
    )
    return with_window_end(totals, size)


def turning_movements(counts: DataFrame) -> DataFrame:
    """Compute daily volume, heavy-vehicle volume and volume-weighted mean speed.

    Results are grouped by sensor, direction and movement.
    """
    weight = "if(volume > 0 AND speed IS NOT NULL, volume, NULL)"
    day = clock.utc_date("read_date").alias("read_day")
    parsed_cols = {
        "speed": cells.decimal("speed_average"),
        "is_heavy": cells.is_true("heavy_vehicle"),
    }
    return (
        with_columns_evaluated_once(counts, **parsed_cols)
        .groupBy(SENSOR, day, _text("direction"), _text("movement"))
        .agg(
            expr("sum(volume) AS total_volume"),
            expr("sum(if(is_heavy, volume, 0)) AS heavy_volume"),
            expr(f"sum({weight} * speed) / sum({weight}) AS mean_speed"),
        )
    )


def peak_hours(counts: DataFrame) -> DataFrame:
    """Find the peak 60-minute window per sensor and UTC day, aligned to a quarter hour.

    A day has at most 96 quarter-hour totals, so they can safely be collected into one row.
    Missing quarter hours count as 0.
    """
    slots_per_day = DAY // QUARTER_HOUR
    slots_per_hour = HOUR // QUARTER_HOUR
    entry = struct(
        clock.slot_of_day("window_start", QUARTER_HOUR), "window_total_volume"
    )
    daily_totals = (
        tumbling_totals(counts)
        .groupBy(SENSOR, clock.utc_date("window_start").alias("read_day"))
        .agg(
            map_from_entries(collect_list(entry)).alias("totals"),
            F.sum("window_total_volume").alias("day_volume"),
        )
    )
    hour_total = " + ".join(
        f"coalesce(totals[slot + {offset}], 0)" for offset in range(slots_per_hour)
    )
    rolling_totals = expr(
        f"transform(sequence(0, {slots_per_day - slots_per_hour}), slot -> {hour_total})"
    )
    peak_index = f"unix_date(read_day) * {slots_per_day}L + array_position(hours, array_max(hours)) - 1"
    return with_columns_evaluated_once(daily_totals, hours=rolling_totals).select(
        SENSOR,
        "read_day",
        clock.window_start_from_index(peak_index, QUARTER_HOUR).alias("peak_start"),
        array_max("hours").alias("peak_volume"),
        "day_volume",
    )


def volume_anomalies(counts: DataFrame, sigmas: float = SIGMAS) -> DataFrame:
    """Return the quarter-hour totals that are outliers for their sensor and hour of day.

    Each baseline has at most four totals per day, even if the input is skewed toward one sensor.
    """
    volume_col = "window_total_volume"
    totals = tumbling_totals(counts).withColumn(
        "hour", clock.slot_of_day("window_start", HOUR)
    )
    hour_window = Window.partitionBy(SENSOR, "hour")
    baseline = {
        "mean": avg(volume_col).over(hour_window),
        "stddev": std(volume_col).over(hour_window),
    }
    return filter_outliers(
        totals.withColumns(baseline).filter("stddev > 0"), volume_col, sigmas
    )


def speed_percentiles(
    rows: DataFrame, percents: Sequence[int] = (50, 85), resolution: float = 0.25
) -> DataFrame:
    """Estimate volume-weighted speed percentiles per sensor and direction, within ``resolution``.

    Percentiles are computed from a histogram, so only bins are shuffled and sorted, not raw rows.
    """
    parsed = with_columns_evaluated_once(
        rows.filter(col(SENSOR) != ""),
        volume=cells.integer("volume"),
        speed=cells.decimal("speed_average"),
    )
    bins = (
        parsed.filter("volume > 0 AND speed IS NOT NULL")
        .groupBy(
            SENSOR,
            _text("direction"),
            expr(f"speed - pmod(speed, {resolution}D) AS bin"),
        )
        .agg(F.sum("volume").alias("vehicles"), F.min("speed").alias("speed"))
    )
    direction_window = Window.partitionBy(SENSOR, "direction")
    frames = {"up_to": direction_window.orderBy("bin"), "overall": direction_window}
    cumulative_bins = bins.withColumns(
        {
            name: F.sum("vehicles").over(frame).cast("decimal(19)")
            for name, frame in frames.items()
        }
    )
    percentiles = [
        expr(
            f"min(speed) FILTER (WHERE up_to * 100 >= overall * {percent}) AS speed_p{percent}"
        )
        for percent in percents
    ]
    vehicle_count = F.sum("vehicles").alias("vehicle_count")
    return cumulative_bins.groupBy(SENSOR, "direction").agg(vehicle_count, *percentiles)


def summarise_record_versions(counts: DataFrame) -> DataFrame:
    """Return the latest version of each ``record_id``, with its version count and volume range."""
    return merge_record_versions(
        counts.select(
            "record_id",
            SENSOR,
            col("read_date").alias("read_time"),
            "volume",
            col("row_id").alias("last_row_id"),
            lit(1).alias("version_count"),
            col("volume").alias("min_volume"),
            col("volume").alias("max_volume"),
        )
    )


def merge_record_versions(summaries: DataFrame) -> DataFrame:
    """Merge ``summarise_record_versions`` results computed over disjoint sets of rows."""
    merged = summaries.groupBy("record_id").agg(
        max_by(struct(SENSOR, "read_time", "volume"), "last_row_id").alias("last"),
        F.max("last_row_id").alias("last_row_id"),
        F.sum("version_count").alias("version_count"),
        F.min("min_volume").alias("min_volume"),
        F.max("max_volume").alias("max_volume"),
    )
    return merged.select("record_id", "last.*", *merged.columns[2:])


def summarise_spans(counts: DataFrame, max_step: timedelta) -> DataFrame:
    """Pre-aggregate counts into one span per sensor and ``max_step`` window.

    Readings in the same window are less than ``max_step`` apart, so they share a session.
    """
    return (
        counts.groupBy(
            SENSOR, clock.window_index("read_date", max_step).alias("number")
        )
        .agg(
            F.min("read_date").alias("first_read"),
            F.max("read_date").alias("last_read"),
            count("*").alias("message_count"),
            F.sum("volume").alias("total_volume"),
        )
        .drop("number")
    )


def merge_spells(spans: DataFrame, max_step: timedelta) -> DataFrame:
    """Merge each sensor's spans into sessions where they overlap or are at most ``max_step`` apart.

    A sensor has at most one span per ``max_step`` window, regardless of its message rate.
    """
    gap_micros = (
        unix_micros("last_read") - unix_micros("first_read") + clock.to_micros(max_step)
    )
    gap_seconds = gap_micros.cast("decimal(18)") / clock.to_micros(clock.SECOND)
    session_window = F.session_window("first_read", make_interval(secs=gap_seconds))
    return (
        spans.groupBy(SENSOR, session_window)
        .agg(
            F.min("first_read").alias("first_read"),
            F.max("last_read").alias("last_read"),
            F.sum("message_count").alias("message_count"),
            F.sum("total_volume").alias("total_volume"),
        )
        .drop("session_window")
    )
