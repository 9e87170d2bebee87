"""Forecasts from daily profiles, with out-of-sample backtests.

The profiles use medians because both feeds contain sentinel values and overflowed counters that
would dominate a mean. They are fitted per series, as stations and sensors peak at different hours.
"""

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    percentile_approx,
    weekday,
    when,
)

from gaugeline.functions import clock
from gaugeline.functions.clock import DAY, HOUR, QUARTER_HOUR
from gaugeline.operators.joins import null_safe_join
from gaugeline.operators.sizing import run_with_scaled_shuffle_partitions
from gaugeline.operators.traffic import SENSOR, tumbling_totals
from gaugeline.operators.windows import aggregate_steps_by_block
from gaugeline.workspace import checkpoint


def _approx_median(value: Column | str) -> Column:
    """Approximate the median by averaging the two central values from a bounded-size sketch."""
    quantiles = percentile_approx(value, [0.4999, 0.5001], 1000)
    return quantiles[0] / 2 + quantiles[1] / 2


def _hourly_means_with_baseline(
    records: DataFrame, keys: Sequence[str], hours_ahead: int
) -> DataFrame:
    """Return each hour's ``actual`` mean and its ``baseline``, the mean ``hours_ahead`` earlier.

    A single shuffle by time block serves both the hourly aggregation and the lag window.
    """
    block_window = Window.partitionBy(*keys, "block").orderBy("step")
    lagged_mean = F.max("actual").over(
        block_window.rangeBetween(-hours_ahead, -hours_ahead)
    )
    return (
        aggregate_steps_by_block(records, keys, HOUR, lookback=hours_ahead)
        .withColumn("actual", expr("total / count"))
        .withColumn("baseline", lagged_mean)
        .filter("step >= first_step AND baseline IS NOT NULL")
        .withColumn("hour_start", clock.window_start_from_index("step", HOUR))
        .selectExpr(
            *keys, "hour_start", "pmod(step, 24) AS hour_of_day", "actual", "baseline"
        )
    )


def backtest_hourly_forecast(
    records: DataFrame, keys: Sequence[str], cutoff: datetime, hours_ahead: int = 6
) -> DataFrame:
    """Forecast hourly means from ``cutoff`` onwards, with a model trained on the hours before it.

    ``baseline`` is the mean ``hours_ahead`` earlier. ``forecast`` adds the series' median change
    for that hour of the day. A series without history falls back to the change over the same hours
    of the latest day known at forecast time, if available.
    """
    return run_with_scaled_shuffle_partitions(
        records, lambda df: _backtest(df, keys, cutoff, hours_ahead)
    )


def _backtest(
    records: DataFrame, keys: Sequence[str], cutoff: datetime, hours_ahead: int
) -> DataFrame:
    cutoff = clock.ceil_time(cutoff, HOUR)
    seasonal_lag = DAY * math.ceil(hours_ahead / 24)
    change = expr("actual - baseline")
    history = records.filter(clock.in_range("point_time", None, cutoff))
    profile = (
        _hourly_means_with_baseline(history, keys, hours_ahead)
        .groupBy(*keys, "hour_of_day")
        .agg(_approx_median(change).alias("typical_change"))
    )
    lookback_start = cutoff - seasonal_lag - hours_ahead * HOUR
    recent_records = records.filter(clock.in_range("point_time", lookback_start, None))
    hourly_means = checkpoint(
        _hourly_means_with_baseline(recent_records, keys, hours_ahead)
    )
    shifted_hour = clock.shift_time("hour_start", seasonal_lag).alias("hour_start")
    recent_changes = hourly_means.select(
        *keys, shifted_hour, change.alias("recent_change")
    )
    test_df = hourly_means.filter(clock.in_range("hour_start", cutoff, None))
    test_df = null_safe_join(test_df, recent_changes, [*keys, "hour_start"], "left")
    test_df = null_safe_join(test_df, profile, [*keys, "hour_of_day"], "left")
    forecast = "baseline + coalesce(typical_change, recent_change, 0) AS forecast"
    return test_df.selectExpr(*keys, "hour_start", "actual", "baseline", forecast)


def backtest_volume_forecast(counts: DataFrame, day: datetime) -> DataFrame:
    """Forecast the quarter-hour totals of the UTC ``day`` from the totals before it.

    ``baseline_volume`` is the sensor's mean total. ``forecast_volume`` is its median total for that
    quarter hour on the same day type (weekday or weekend). The forecast is shrunk towards the
    median over the whole hour when there are few such days, and falls back to the sensor's median.
    """
    day = clock.floor_time(day, DAY)
    volume_col = "window_total_volume"
    totals = checkpoint(
        tumbling_totals(counts).withColumns(
            {
                "slot": clock.slot_of_day("window_start", QUARTER_HOUR),
                "hour": clock.slot_of_day("window_start", HOUR),
            }
        )
    )
    train_df = totals.filter(clock.in_range("window_start", None, day))
    is_same_day_type = (weekday(clock.utc_date("window_start")) >= 5) == lit(
        day.weekday() >= 5
    )
    day_type_volume = when(is_same_day_type, col(volume_col))
    by_sensor = train_df.groupBy(SENSOR).agg(
        avg(volume_col).alias("baseline_volume"),
        _approx_median(volume_col).alias("usual"),
    )
    by_hour = train_df.groupBy(SENSOR, "hour").agg(
        coalesce(_approx_median(day_type_volume), _approx_median(volume_col)).alias(
            "in_hour"
        )
    )
    by_slot = (
        train_df.filter(is_same_day_type)
        .groupBy(SENSOR, "slot")
        .agg(_approx_median(volume_col).alias("in_slot"), count("*").alias("days"))
    )
    smoothed_volume = (col("in_slot") * col("days") + col("in_hour")) / (
        col("days") + 1
    )
    forecast = greatest(coalesce(smoothed_volume, "in_hour", "usual"), lit(0.0))
    return (
        totals.filter(clock.in_range("window_start", day, day + DAY))
        .join(by_sensor, SENSOR)
        .join(by_hour, [SENSOR, "hour"], "left")
        .join(by_slot, [SENSOR, "slot"], "left")
        .select(
            SENSOR,
            "window_start",
            col(volume_col).alias("actual_volume"),
            "baseline_volume",
            forecast.alias("forecast_volume"),
        )
    )
