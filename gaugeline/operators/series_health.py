"""Time-series health metrics: completeness and write latency."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count_if,
    expr,
    last_day,
    least,
    when,
)

from gaugeline.functions import clock
from gaugeline.functions.clock import DAY, HOUR
from gaugeline.operators.series import (
    is_set,
    series_key_columns,
    aggregate_series,
    tag_columns,
)


def monthly_completeness(rows: DataFrame, stop: datetime) -> DataFrame:
    """Compute the fraction of hours with a reading per series and UTC month, up to ``stop``.

    Each day's hours are tracked in a bitmask, which avoids compaction and a distinct count.
    Months without readings are omitted.
    """

    def count_observed_hours(field: str) -> Column:
        return bit_count(bit_or(when(is_set(field), expr("shiftleft(1, hour)"))))

    day = clock.window_start("point_time", DAY).alias("day")
    with_hour = rows.withColumn("hour", clock.slot_of_day("point_time", HOUR))
    hours_in_month = F.day(last_day(clock.utc_date("month_start"))) * 24
    stop_hour_index = (clock.ceil_time(stop, HOUR) - clock.EPOCH) // HOUR
    hours_until_stop = stop_hour_index - clock.window_index("month_start", HOUR)
    return (
        aggregate_series(with_hour, [day], reading_count=count_observed_hours)
        .groupBy(
            *series_key_columns(rows),
            clock.period_start("day", "month").alias("month_start"),
        )
        .agg(F.sum("reading_count").alias("observed_hours"))
        .withColumn("expected_hours", least(hours_in_month, hours_until_stop))
        .withColumn("completeness", expr("observed_hours / expected_hours"))
    )


def write_delays(writes: DataFrame, interval: timedelta = DAY) -> DataFrame:
    """Summarize the delay between event time and write time for each measurement and tag set.

    ``missed_writes`` arrived after their window closed, too late for a task that runs once per
    ``interval``. ``early_writes`` arrived before their event time, which suggests clock skew.
    """
    delay_sql = "unix_seconds(written_at) - unix_seconds(point_time)"
    is_late = col("written_at") >= clock.window_end("point_time", interval)
    return writes.groupBy("measurement", *tag_columns(writes)).agg(
        expr("count(*) AS write_count"),
        expr(f"count_if({delay_sql} < 0) AS early_writes"),
        count_if(is_late).alias("missed_writes"),
        expr(f"avg({delay_sql}) AS mean_delay_seconds"),
        expr(f"max({delay_sql}) AS max_delay_seconds"),
    )
