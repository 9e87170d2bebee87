"""Test named queries on small datasets against hand-calculated results."""

import json
import math
from datetime import date

import pytest

from gaugeline.functions.clock import DAY, HOUR, MINUTE, SECOND
from gaugeline.plans import climate, storage, traffic, weather, web
from gaugeline.plans.standard import NOW
from tests.support import assert_rows_equal, at, write_table

MIDNIGHT = at("2026-08-12")
# The mean is 1 and the sample standard deviation is sqrt(6), so the last value's z-score is 2.04.
SPIKE = [0.0, 0.0, 0.0, 0.0, 0.0, 6.0]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, **tables):
        for table_name, rows in tables.items():
            write_table(tmp_path, table_name, rows)
        return query(spark, str(tmp_path))

    return run_query


def writes(*readings: tuple) -> list[tuple]:
    """Build a write log from ``(station, event_time, temperature)`` tuples with no write delay."""
    return [
        (write_id, "climate", station, event_time, temperature, None, event_time)
        for write_id, (station, event_time, temperature) in enumerate(readings)
    ]


def hourly(station: str, temperatures: list[float], start=MIDNIGHT) -> list[tuple]:
    return [
        (station, start + hour * HOUR, value) for hour, value in enumerate(temperatures)
    ]


def counts(*rows: dict) -> list[dict]:
    defaults = {"atd_device_id": "7", "read_date": "2026-07-30T00:00:00", "volume": "1"}
    return [{"row_id": row_id, **defaults, **row} for row_id, row in enumerate(rows)]


def make_counts_at_times(*times: str) -> list[dict]:
    return counts(*({"read_date": f"2026-07-30T{time}"} for time in times))


def test_dashboard_windows_are_epoch_aligned_and_clipped_to_view_range(run):
    start, stop = MIDNIGHT + HOUR, MIDNIGHT + 5 * HOUR
    means_df = run(
        climate.dashboard_window_means,
        climate_points=writes(*hourly("s", [100.0, 1.0, 2.0, 4.0, 8.0, 100.0])),
        dashboard_views=[
            (1, start, stop, 7200),
            (2, start, stop, 0),
            (3, stop, start, 60),
        ],
    )
    expected = {2: 1.0, 4: 3.0, 5: 8.0}
    assert_rows_equal(
        means_df,
        [
            (1, "s", "temperature_c", MIDNIGHT + h * HOUR, v)
            for h, v in expected.items()
        ],
    )


def test_anomaly_count_uses_only_readings_in_view_range(run):
    stop_hours = {1: 6, 2: 6, 3: 5, 4: 7}
    result_df = run(
        climate.dashboard_anomaly_count,
        climate_points=writes(*hourly("s", [*SPIKE, 6.0])),
        dashboard_views=[
            (view_id, MIDNIGHT, MIDNIGHT + h * HOUR, 1)
            for view_id, h in stop_hours.items()
        ],
    )
    assert_rows_equal(result_df, [(1, "s", 1), (2, "s", 1)])


def test_view_ending_now_excludes_incomplete_day(run):
    means_df = run(
        storage.dashboard_recent_daily_means,
        climate_points=writes(*hourly("s", [1.0, 3.0, 9.0], MIDNIGHT - 2 * HOUR)),
        dashboard_views=[
            (1, NOW, NOW, 1),
            (2, NOW, NOW + SECOND, 1),
            (3, NOW, NOW + 32 * DAY, 1),
        ],
    )
    assert_rows_equal(
        means_df, [(1, "s", MIDNIGHT, 2.0), (2, "s", MIDNIGHT, 2.0), (2, "s", NOW, 9.0)]
    )


def test_dashboard_from_store_returns_all_panels(run):
    start, stop = MIDNIGHT - 6 * HOUR, MIDNIGHT + HOUR
    precipitation_row = (9, "climate", "s", start, None, 4, NOW)
    panels_df = run(
        storage.dashboard_from_store,
        climate_points=[*writes(*hourly("s", SPIKE, start)), precipitation_row],
        dashboard_views=[(1, start, stop, 86400)],
    )
    assert_rows_equal(
        panels_df.drop("view_id", "station"),
        [
            ("temperature", MIDNIGHT, 1.0),
            ("precipitation", MIDNIGHT, 4.0),
            ("anomalies", stop, 1.0),
            ("latest", MIDNIGHT - HOUR, 6.0),
            ("daily", MIDNIGHT, 1.0),
        ],
    )


def test_shared_baseline_sorts_uppercase_first_and_treats_threshold_values_as_normal(
    run,
):
    readings = hourly("a", [-2.5, -2.0, 2.0, 3.0, 4.0]) + hourly("Z", [-1.0, 0.0, 1.0])
    result_df = run(
        climate.first_series_baseline_anomalies, climate_points=writes(*readings)
    )
    assert_rows_equal(result_df, [("Z", "Z", 3, 0, 0), ("a", "Z", 5, 1, 2)])


def test_seasonal_baseline_groups_by_calendar_month_across_years(run):
    readings = hourly("s", SPIKE[:5], at("2020-01-01"))
    readings += hourly("s", [6.0] * 6, at("2021-01-31T23"))
    result_df = run(
        climate.seasonal_temperature_anomalies, climate_points=writes(*readings)
    )
    assert_rows_equal(
        result_df, [("s", at("2021-01-31T23"), 6.0, 1.0, 5 / math.sqrt(6))]
    )


def test_completeness_counts_distinct_hours_up_to_now(run):
    times = [at("2024-02-01"), at("2024-02-01T00:30"), at("2024-02-29T23"), MIDNIGHT]
    completeness_df = run(
        climate.climate_monthly_completeness,
        climate_points=writes(*(("s", t, 1.0) for t in times)),
    )
    assert_rows_equal(
        completeness_df.drop("station", "field_name"),
        [(at("2024-02-01"), 2, 696, 2 / 696), (at("2026-08-01"), 1, 279, 1 / 279)],
    )


def test_write_at_midnight_counts_as_late_for_previous_day(run):
    event_time = MIDNIGHT - HOUR
    write_log = [
        (n, "climate", "s", event_time, 1.0, None, event_time + n * MINUTE)
        for n in (-2, 59, 60)
    ]
    delays_df = run(climate.climate_write_delays, climate_points=write_log)
    assert_rows_equal(delays_df, [("s", 3, 1, 1, 2340.0, 3600)])


def test_suitability_check_uses_latest_valid_rows_per_tag(run):
    defaults = {
        "site": "x",
        "humidity_pct": "1",
        "wind_speed_kmh": "1",
        "pressure_kpa": "1",
    }
    readings = [(f"1/2/2012 0:0{minute}", "0", "") for minute in range(5)]
    readings += [("1/2/2012 1:00", value, None) for value in ("9", "6", "warm")]
    readings += [("01/02/2012 01:00", "50", "Fog")]
    rows = [
        {
            "row_id": row_id,
            "date_time": time,
            "temp_c": value,
            "weather": tag,
            **defaults,
        }
        for row_id, (time, value, tag) in enumerate(readings)
    ]
    assert_rows_equal(
        run(weather.weather_suitability_check, weather_local_rows=rows),
        [
            ("x", "none", at("2012-01-02T01"), 0.0, 0),
            ("x", "none", at("2012-01-02T02"), 6.0, 1),
            ("x", "Fog", at("2012-01-02T02"), 50.0, 0),
        ],
    )


def test_ten_minute_windows_leave_gaps_in_fifteen_minute_data(run):
    rows = make_counts_at_times(
        "00:00:00", "00:00:00.000", "00:15:00", "00:30:00", "00:45:00", "00:45:01"
    )
    result_df = run(traffic.traffic_window_alignment, traffic_counts=rows)
    assert_rows_equal(result_df, [("7", 10, 5, 1, 1, 0.2), ("7", 15, 4, 0, 1, 0.0)])


def test_outage_spans_first_missing_window_to_next_populated_window(run):
    result_df = run(
        traffic.traffic_sensor_outages,
        traffic_counts=make_counts_at_times("00:14:59", "01:00:00"),
    )
    assert_rows_equal(
        result_df, [("7", at("2026-07-30T00:15"), at("2026-07-30T01"), 3)]
    )


def test_coverage_deduplicates_ids_across_days_and_ignores_empty_ids(run):
    rows = counts(
        {"record_id": "a"},
        {"record_id": "a", "read_date": "2026-07-30T09:00:00", "atd_device_id": "07"},
        {"record_id": "a", "read_date": "2026-02-30T00:00:00", "atd_device_id": ""},
        {"record_id": "", "read_date": None},
    )
    time_range = at("2026-07-30"), at("2026-07-30T09")
    assert_rows_equal(
        run(traffic.traffic_coverage_profile, traffic_counts=rows),
        [
            ("2026-07-30", 2, 1, 2, *time_range),
            ("undated", 2, 1, 1, None, None),
            ("all", 4, 1, 2, *time_range),
        ],
    )


def test_speeds_are_weighted_by_positive_volumes_only(run):
    rows = counts(
        {"volume": "3", "speed_average": "20", "heavy_vehicle": "TRUE"},
        {
            "volume": " +1 ",
            "speed_average": "0",
            "heavy_vehicle": "true ",
            "direction": "",
        },
        {"volume": "-1", "speed_average": "99"},
        {"volume": "5", "speed_average": "fast"},
        {"volume": "2.0"},
    )
    result_df = run(traffic.traffic_turning_movements, traffic_counts=rows)
    assert_rows_equal(result_df, [("7", date(2026, 7, 30), "", "", 8, 3, 15.0)])


def test_longer_watermark_delay_retains_message_dropped_at_ten_seconds(run):
    def make_message(msg_id: int, time: str) -> tuple:
        payload = {"atd_device_id": "7", "read_date": f"2026-07-30T{time}", "volume": 5}
        return msg_id, 0, "7", json.dumps(payload), NOW

    messages = [make_message(1, "00:15:10"), make_message(2, "00:14:00")]
    assert_rows_equal(
        run(traffic.traffic_watermark_losses, traffic_messages=messages),
        [
            (10, 1, 0.5, 5, 1),
            *((delay_seconds, 0, 0.0, 0, 0) for delay_seconds in (60, 3600, 21600)),
        ],
    )


def test_in_degree_power_law_fit_with_two_page_tail(run):
    in_degrees = {7: 1, 8: 3, 9: 3}
    lines = [
        (1, f"{src} {dst}")
        for dst, degree in in_degrees.items()
        for src in range(degree)
    ]
    alpha = 1 + 1 / math.log(2)
    result_df = run(web.web_in_degree_power_law, web_link_lines=lines * 2)
    assert_rows_equal(result_df, [(2, 2, alpha, 1 - (2.5 / 1.5) ** (1 - alpha))])


def test_reciprocal_links_and_self_loops_add_no_triangles(run):
    lines = [(1, line) for line in ("1 2", "2 1", "2 3", "1 3", "1 1", "4 1", "5 5")]
    assert_rows_equal(
        run(web.web_triangles, web_link_lines=lines),
        [
            (1, 3, 1, 1 / 3),
            (2, 2, 1, 1.0),
            (3, 2, 1, 1.0),
            (4, 1, 0, 0.0),
            (5, 0, 0, 0.0),
        ],
    )
