"""Compare trained models with exact fits and check their accuracy on held-out data."""

import math
from datetime import timedelta
from statistics import mean, median

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from gaugeline.functions import clock
from gaugeline.models import forecasts
from gaugeline.models.sensor_clusters import cluster_sensors
from gaugeline.operators.traffic import select_valid_counts
from gaugeline.plans import climate, climate_sql, traffic, traffic_sql, weather
from gaugeline.plans.standard import (
    LAST_EXPORT_DAY,
    LAST_WEEK_START,
    STATION,
    temperatures,
)
from gaugeline.plans.weather_sql import WEATHER_INGEST_RECONCILE
from gaugeline.sources.catalog import load_table
from tests.support import (
    assert_rows_equal,
    parametrize_queries,
    collect_rows,
    fetch_sql_rows,
)


@parametrize_queries(climate.temperature_seasonal_model)
def test_seasonal_model_matches_least_squares(tables, result):
    series = fetch_sql_rows(tables, climate_sql.ALL_YEAR_TEMPERATURES)
    expected = []
    for station, readings in series:
        seconds, values = np.array(readings).T
        angles = [2 * math.pi * seconds / 86400 / days for days in (365.25, 1)]
        fourier_terms = [
            trig_fn(angle) for angle in angles for trig_fn in (np.sin, np.cos)
        ]
        design_matrix = np.column_stack([np.ones_like(values), *fourier_terms])
        coefficients = np.linalg.lstsq(design_matrix, values)[0]
        rmse = math.sqrt(np.mean((design_matrix @ coefficients - values) ** 2))
        amplitudes = math.hypot(*coefficients[1:3]), math.hypot(*coefficients[3:])
        expected.append(
            (station, len(values), float(coefficients[0]), *amplitudes, rmse)
        )
    assert expected
    assert_rows_equal(result.rows, expected)


@parametrize_queries(climate.temperature_forecast)
def test_temperature_backtest_covers_all_hours_with_baseline(tables, result):
    reference_sql = climate_sql.LAST_WEEK_MEANS_WITH_BASELINES
    assert_rows_equal(
        [row[:-1] for row in result.rows], fetch_sql_rows(tables, reference_sql)
    )
    assert all(math.isfinite(row[-1]) for row in result.rows)


@parametrize_queries(traffic.traffic_volume_forecast)
def test_volume_backtest_covers_all_totals_for_known_sensors(tables, result):
    reference_sql = traffic_sql.LAST_DAY_TOTALS_WITH_BASELINES
    assert_rows_equal(
        [row[:-1] for row in result.rows], fetch_sql_rows(tables, reference_sql)
    )
    assert all(0 <= row[-1] < math.inf for row in result.rows)


@pytest.mark.parametrize(
    ("backtest", "typical"),
    [(climate.temperature_forecast, median), (traffic.traffic_volume_forecast, mean)],
)
def test_forecasts_outperform_baselines(spark, standard_tables, backtest, typical):
    rows = collect_rows(backtest(spark, standard_tables))
    forecast_error = typical(abs(forecast - actual) for *_, actual, _, forecast in rows)
    assert forecast_error <= 0.7 * typical(
        abs(baseline - actual) for *_, actual, baseline, _ in rows
    )


def test_temperature_forecast_has_no_leakage_from_last_six_hours(spark, odd_tables):
    cutoff = LAST_WEEK_START + timedelta(days=2)
    records_df = temperatures(spark, odd_tables)
    is_before_cutoff = clock.in_range("point_time", None, cutoff)
    perturbed_value = when(is_before_cutoff, col("field_value")).otherwise(99)
    perturbed_df = records_df.withColumn("field_value", perturbed_value)
    expected_df, actual_df = (
        forecasts.backtest_hourly_forecast(source_df, STATION, LAST_WEEK_START)
        .filter(clock.in_range("hour_start", None, cutoff + timedelta(hours=6)))
        .select("station", "hour_start", "forecast")
        for source_df in (records_df, perturbed_df)
    )
    assert_rows_equal(actual_df, collect_rows(expected_df))


def test_volume_forecast_has_no_leakage_from_forecast_day(spark, odd_tables):
    counts_df = select_valid_counts(load_table(spark, odd_tables, "traffic_counts"))
    is_before_cutoff = clock.in_range("read_date", None, LAST_EXPORT_DAY)
    perturbed_df = counts_df.withColumn(
        "volume", when(is_before_cutoff, col("volume")).otherwise(999)
    )
    expected_df, actual_df = (
        forecasts.backtest_volume_forecast(source_df, LAST_EXPORT_DAY).drop(
            "actual_volume"
        )
        for source_df in (counts_df, perturbed_df)
    )
    assert_rows_equal(actual_df, collect_rows(expected_df))


@parametrize_queries(traffic.traffic_sensor_clusters)
def test_sensor_clusters_explain_most_variance(tables, result):
    volumes = dict(sorted(fetch_sql_rows(tables, traffic_sql.VOLUMES_BY_HOUR_OF_DAY)))
    sensors, shares, clusters = zip(*result.rows)
    shares, clusters = np.array(shares), np.array(clusters)
    assert list(sensors) == list(volumes)
    assert np.allclose(
        shares,
        [
            np.array(hourly_volumes) / sum(hourly_volumes)
            for hourly_volumes in volumes.values()
        ],
    )
    assert set(clusters) <= {0, 1, 2, 3}

    def compute_sse(profiles):
        return ((profiles - profiles.mean(axis=0)) ** 2).sum()

    assert (
        sum(compute_sse(shares[clusters == cluster_id]) for cluster_id in set(clusters))
        <= compute_sse(shares) / 2
    )


def test_identical_profiles_form_one_cluster(spark):
    counts_df = spark.range(48).selectExpr(
        "string(id div 24) AS atd_device_id",
        "timestamp_seconds(id * 3600) AS read_date",
        "1 + id div 24 AS volume",
    )
    assert_rows_equal(
        cluster_sensors(counts_df).drop("hour_shares"), [("0", 0), ("1", 0)]
    )


@parametrize_queries(weather.precip_type_classifier)
def test_precipitation_classifier_is_accurate_on_held_out_days(tables, result):
    rows = result.rows
    valid_count_sql = (
        f"SELECT sum(source_rows - bad_rows) FROM ({WEATHER_INGEST_RECONCILE})"
    )
    assert (
        [(len({row[0] for row in rows}),)]
        == [(len(rows),)]
        == fetch_sql_rows(tables, valid_count_sql)
    )
    source_sql = "SELECT row_id, [formatted_date, precip_type] FROM weather_offset_rows"
    source_by_id = dict(fetch_sql_rows(tables, source_sql))
    for row_id, split, label, predicted in rows:
        timestamp, precip_type = source_by_id[row_id]
        assert label == (precip_type if precip_type in ("rain", "snow") else None)
        assert split == (
            "unlabeled"
            if not label
            else "train" if int(timestamp[8:10]) % 3 else "test"
        )
        assert predicted in ("rain", "snow")
    assert (
        mean(
            label == predicted for _, split, label, predicted in rows if split == "test"
        )
        >= 0.85
    )
