"""Analysis of the climate series: means, gaps, anomalies, dashboard panels and models."""

from pyspark.sql import DataFrame, SparkSession

from gaugeline.functions.clock import DAY, HOUR
from gaugeline.jobs import series_queries
from gaugeline.models import forecasts, seasonal
from gaugeline.operators import (
    anomalies,
    dashboard,
    series,
    series_health,
    sketches,
    windows,
)
from gaugeline.operators.climate_csv import MEASUREMENT
from gaugeline.plans.standard import (
    LAST_WEEK_START,
    NOW,
    SPAN_START,
    STATION,
    STATION_FIELD,
    TEMPERATURE,
    load_climate_writes,
    temperatures,
    write_log_path,
)
from gaugeline.sources.catalog import load_table


def _reusable_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.reusable_current_records(
        load_climate_writes(spark, data_dir), TEMPERATURE
    )


def hourly_mean_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's hourly mean temperature, labelled with the window end.

    This aligns stations that report at different rates. Hours without readings are omitted.
    """
    means = series_queries.window_means(
        spark,
        write_log_path(data_dir),
        MEASUREMENT,
        TEMPERATURE,
        SPAN_START,
        NOW,
        every=HOUR,
    )
    return means.selectExpr(
        "station", "window_time", "mean_value AS mean_temperature_c"
    )


def sliding_mean_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's 24-hour moving average temperature at hourly intervals.

    This smooths out the daily cycle. During an outage, rows are emitted until the window is empty.
    """
    means = windows.sliding_means(
        temperatures(spark, data_dir), STATION, DAY, HOUR, stop=NOW
    )
    return means.withColumnRenamed("mean_value", "mean_temperature_c")


def hourly_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample temperatures to hourly means, interpolating gaps of up to six hours.

    Charts and models need regular intervals. Interpolated hours are flagged, and longer gaps are
    left unfilled.
    """
    resampled = windows.fill_gaps(
        temperatures(spark, data_dir), STATION, HOUR, longest_gap=6
    )
    return resampled.toDF("station", "hour_start", "temperature_c", "is_filled")


def climate_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than one hour in each climate series.

    Each field is checked separately, and late-arriving writes backfill gaps.
    """
    gaps = series_queries.find_gaps(
        spark, write_log_path(data_dir), MEASUREMENT, SPAN_START, NOW, HOUR
    )
    return gaps.drop("measurement")


def climate_monthly_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of hours with a reading, per climate series and month."""
    completeness = series_health.monthly_completeness(
        load_climate_writes(spark, data_dir), stop=NOW
    )
    return completeness.drop("measurement")


def climate_write_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each station's write delays and count the late writes the daily task misses."""
    return series_health.write_delays(load_climate_writes(spark, data_dir), DAY).drop(
        "measurement"
    )


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temperatures more than two standard deviations from their station's mean.

    The mean and standard deviation cover the full observation period, including outliers. A station
    with constant readings has no anomalies.
    """
    outliers = series_queries.find_anomalies(
        spark, write_log_path(data_dir), MEASUREMENT, TEMPERATURE, SPAN_START, NOW
    )
    return outliers.selectExpr("station", "point_time", "field_value AS temperature_c")


def temperature_anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's temperature mean, standard deviation, thresholds and anomaly rate.

    A rate far from the usual few percent indicates that the two-sigma rule is a poor fit.
    """
    return anomalies.anomaly_summary(
        _reusable_temperatures(spark, data_dir), STATION
    ).selectExpr(
        "station",
        "reading_count",
        "mean AS mean_c",
        "stddev AS stddev_c",
        "lower AS lower_c",
        "upper AS upper_c",
        "anomaly_count",
        "anomaly_share",
    )


def most_extreme_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomaly farthest from each station's mean, with its timestamp."""
    extreme = anomalies.most_extreme(_reusable_temperatures(spark, data_dir), STATION)
    return extreme.selectExpr(
        "station", "point_time", "field_value AS temperature_c", "z_score"
    )


def first_series_baseline_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each station's temperatures that fall outside the first station's thresholds.

    Using the first station by name as a shared baseline highlights differences between sites.
    """
    return anomalies.count_outliers_against_first_series(
        temperatures(spark, data_dir), STATION
    ).selectExpr(
        "station",
        "baseline.station AS baseline_station",
        "reading_count",
        "below_count",
        "above_count",
    )


def seasonal_temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temperatures that are outliers for their station and calendar month.

    Monthly baselines detect anomalies that a year-round baseline misses, such as a warm winter day.
    """
    return anomalies.seasonal_anomalies(
        _reusable_temperatures(spark, data_dir), STATION
    ).selectExpr(
        "station",
        "point_time",
        "field_value AS temperature_c",
        "mean AS baseline_mean_c",
        "z_score",
    )


def trailing_baseline_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temperatures that are outliers against their station's trailing 30-day baseline.

    There is no lookahead, so the result matches what a live monitor would have flagged. A baseline
    requires at least 24 readings.
    """
    return anomalies.trailing_anomalies(
        temperatures(spark, data_dir), STATION
    ).selectExpr(
        "station",
        "point_time",
        "field_value AS temperature_c",
        "reading_count AS baseline_count",
        "mean AS baseline_mean_c",
    )


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive temperature anomalies into cold and warm episodes.

    One row per episode, with its peak, is easier to review than one per flagged hour.
    """
    return anomalies.anomaly_episodes(
        _reusable_temperatures(spark, data_dir), STATION
    ).selectExpr(
        "station",
        "if(side < 0, 'cold', 'warm') AS side",
        "first_time",
        "last_time",
        "reading_count",
        "peak AS peak_c",
    )


def dashboard_window_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute window means for each dashboard view's temperature and precipitation charts.

    Each view uses its own window size and only the readings within its time range.
    """
    writes = series.filter_rows(
        load_table(spark, data_dir, "climate_points"), MEASUREMENT
    )
    views = load_table(spark, data_dir, "dashboard_views")
    means = dashboard.view_window_means(series.compact_points(writes), views)
    return means.select("view_id", *STATION_FIELD, "window_time", "mean_value")


def dashboard_anomaly_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count anomalies per dashboard view and station, using the view's time range as the baseline."""
    writes = series.filter_rows(
        load_table(spark, data_dir, "climate_points"), MEASUREMENT
    )
    records = series.reusable_current_records(writes, TEMPERATURE)
    views = load_table(spark, data_dir, "dashboard_views")
    return dashboard.view_anomaly_counts(records, STATION, views).drop("range_stop")


def dashboard_latest_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's latest temperature from the last six hours.

    Readings are ordered by event time. Stations without a recent reading are omitted to avoid
    showing stale values.
    """
    latest = series_queries.latest_values(
        spark, write_log_path(data_dir), MEASUREMENT, NOW, TEMPERATURE
    )
    return latest.selectExpr("station", "point_time", "field_value AS temperature_c")


def temperature_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's median and central 95% range as thresholds robust to outliers."""
    probabilities = {"low_c": 0.025, "median_c": 0.5, "high_c": 0.975}
    return sketches.quantiles(temperatures(spark, data_dir), STATION, probabilities)


def climate_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct point and station counts in the write log, per measurement and year.

    The estimates are accurate to about 1-2% and are intended for storage and retention planning.
    """
    estimates = sketches.estimate_cardinalities(
        load_table(spark, data_dir, "climate_points")
    )
    return estimates.withColumnRenamed("approx_tag_sets", "approx_stations")


def temperature_seasonal_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each station's temperature level and its yearly and daily seasonal amplitudes.

    The model gives an expected value for any timestamp, and its RMSE measures the goodness of fit.
    """
    return seasonal.fit_cycles(temperatures(spark, data_dir), STATION).toDF(
        "station",
        "reading_count",
        "level_c",
        "yearly_amplitude_c",
        "daily_amplitude_c",
        "rmse_c",
    )


def temperature_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a six-hour temperature forecast on the last week against a persistence baseline."""
    backtest = forecasts.backtest_hourly_forecast(
        temperatures(spark, data_dir), STATION, LAST_WEEK_START, hours_ahead=6
    )
    return backtest.toDF(
        "station", "hour_start", "actual_c", "baseline_c", "forecast_c"
    )
