"""Tests for loading, querying and exporting climate and weather data. All inputs are synthetic."""

import re

import pytest

from gaugeline.jobs import climate_ingest, point_store, series_queries, weather_ingest
from gaugeline.jobs.quarantine import BadInputError, LoadReport, quarantine_path
from gaugeline.plans.standard import write_log_path
from gaugeline.plans.storage import line_protocol_export
from gaugeline.plans.storage_sql import POINTS_WITH_A_FIELD
from gaugeline.sources import files
from gaugeline.sources.stored_table import StoredTable, read_rows
from tests.support import (
    assert_rows_equal,
    at,
    parametrize_queries,
    collect_rows,
    fetch_sql_rows,
    stopped_at_commit,
    write_lines,
)

HEADER = "time,temperature (°C),precipitation (mm)"
OFFSET_CSV_LINES = [
    "Formatted Date,Summary,Precip Type,Temperature (C),Humidity,Wind Speed (km/h),"
    "Pressure (millibars)",
    '2006-04-01 00:00:00.000 +0200,"Cloudy, mild",rain,9.5,0.9,14,1015',
    "2006-03-31 23:00:00.500 +0100,,rain,9.6,0.9,14,1015",
    "2006-04-01 01:00:00.000 +0200,,,9,0.8,14,1015",
    "2006-04-01 02:00:00.000 +0200,,rain,warm,0.8,14,1015",
]
LOCAL_CSV_LINES = [
    "Weather,Date/Time,Temp_C,Rel Hum_%,Wind Speed_km/h,Press_kPa",
    '"Rain, Fog",1/2/2012 0:00,-1.8,86,4,101.2',
]


@pytest.fixture
def store(tmp_path):
    return str(tmp_path / "store")


@pytest.fixture
def downloads(tmp_path):
    download_dir = tmp_path / "downloads"
    preamble = ["2015-01-01T05:00,9,9"] * 60
    write_lines(
        download_dir / "north" / "1.csv",
        [*preamble, HEADER, "2015-01-01T00:00,-1.8,0.00", ""],
    )
    write_lines(download_dir / "south" / "1.csv", [HEADER, "2015-02-01T00:00,1,1"])
    write_lines(download_dir / "south" / "2.csv", [HEADER, "2015-02-01T00:00,2,2"])
    write_lines(
        download_dir / "south" / "3.csv",
        [HEADER, "2015-02-01T00:00,3,3", "2015-02-01T01:00,3"],
    )
    return str(download_dir)


EXPECTED_POINTS = [
    ("climate", "north", at("2015-01-01"), -1.8, 0.0),
    ("climate", "south", at("2015-02-01"), 2.0, 2.0),
]


@pytest.mark.usefixtures("tiny_splits")
def test_climate_load_is_idempotent_after_failure(spark, downloads, store):
    with stopped_at_commit(2):
        climate_ingest.load_climate_files(spark, downloads, store)
    for _ in range(2):
        assert climate_ingest.load_climate_files(spark, downloads, store) == LoadReport(
            3, 1
        )
        assert_rows_equal(read_rows(spark, store), EXPECTED_POINTS)
    rejected_df = read_rows(spark, quarantine_path(store, "files"))
    assert_rows_equal(
        rejected_df.selectExpr(
            "right(file_path, 11)", "reject_reason", "first_bad_line"
        ),
        [("south/3.csv", "bad_lines", 3)],
    )


def test_strict_climate_load_writes_nothing_on_invalid_input(spark, downloads, store):
    with pytest.raises(BadInputError, match="Rejected 1 of 4"):
        climate_ingest.load_climate_files(spark, downloads, store, strict=True)
    assert not StoredTable(spark, store).exists


def test_missing_input_raises_file_not_found(spark, tmp_path, store):
    with pytest.raises(FileNotFoundError, match="Input not found"):
        climate_ingest.load_climate_files(spark, str(tmp_path / "absent"), store)


def test_both_weather_layouts_share_one_store(spark, tmp_path, store):
    offset_path = write_lines(tmp_path / "offset" / "plain.csv", OFFSET_CSV_LINES)
    local_path = write_lines(tmp_path / "local" / "coast.csv", LOCAL_CSV_LINES)
    weather_ingest.load_weather_files(spark, store, offset_folder=offset_path)
    for _ in range(2):
        reports = weather_ingest.load_weather_files(
            spark, store, offset_path, local_path
        )
        assert reports == {
            "offset_weather": LoadReport(3, 1),
            "local_weather": LoadReport(1, 0),
        }
    records_df = series_queries.read_records(spark, store)
    assert records_df.count() == 12
    assert_rows_equal(
        records_df.filter("field_name LIKE 'temp%'").select(
            "site", "precip_type", "weather", "point_time", "field_value"
        ),
        [
            ("plain", "rain", None, at("2006-03-31T22:00"), 9.6),
            ("plain", "none", None, at("2006-03-31T23:00"), 9.0),
            ("coast", None, "Rain, Fog", at("2012-01-02"), -1.8),
        ],
    )
    rejected_df = read_rows(spark, quarantine_path(store, "offset_weather"))
    assert_rows_equal(
        rejected_df.select("temperature_c", "reject_reason"),
        [("warm", "bad temperature_c")],
    )


def test_flags_dataset_older_than_retention_period(spark, tmp_path):
    path = write_lines(tmp_path / "coast.csv", LOCAL_CSV_LINES)
    report_df = weather_ingest.check_retention_fit(
        spark, path, "local", now=at("2012-02-02")
    )
    assert_rows_equal(
        report_df.select("site", "age_days", "fits_retention"), [("coast", 31, False)]
    )


def test_series_analysis_accepts_any_store_and_field(spark, odd_tables):
    query_args = (
        write_log_path(odd_tables),
        "climate",
        "precipitation_mm",
        "quantiles",
    )
    quantiles_df = series_queries.analyse_series(spark, *query_args)
    assert_rows_equal(
        quantiles_df.filter("station = 'Alpha'").select("low", "high"), [(0.0, 1.0)]
    )


def test_strict_weather_load_writes_nothing_on_invalid_input(spark, tmp_path, store):
    offset_path = write_lines(tmp_path / "plain.csv", OFFSET_CSV_LINES)
    with pytest.raises(BadInputError):
        weather_ingest.load_weather_files(spark, store, offset_path, strict=True)
    assert not StoredTable(spark, store).exists


def test_reconciliation_fails_on_row_missing_from_store(spark, tmp_path, store):
    path = write_lines(tmp_path / "plain.csv", OFFSET_CSV_LINES)
    weather_ingest.load_weather_files(spark, store, path)
    report = weather_ingest.reconcile_weather_files(spark, path, "offset", store)
    assert_rows_equal(report, [("plain", 4, 1, 1, 2, 1)])
    write_lines(
        tmp_path / "plain.csv",
        [*OFFSET_CSV_LINES, "2007-01-01 00:00:00.000 +0100,,,1,1,1,1"],
    )
    with pytest.raises(weather_ingest.ReconciliationError, match="1 rows .* 'plain'"):
        weather_ingest.reconcile_weather_files(spark, path, "offset", store)


def test_retention_is_idempotent_after_failure(spark, odd_tables, store):
    now = at("2026-08-12T14:20")
    point_store.store_points(spark, write_log_path(odd_tables), store, period="year")
    expected = collect_rows(read_rows(spark, store, start=now - point_store.RETENTION))
    with stopped_at_commit():
        point_store.enforce_retention(spark, store, now)
    point_store.enforce_retention(spark, store, now)
    report = point_store.enforce_retention(spark, store, now)
    assert report.series.filter("expired_points > 0").isEmpty()
    assert_rows_equal(read_rows(spark, store), expected)


def test_retention_reports_expired_files_from_previous_run(
    spark, downloads, store, monkeypatch
):
    climate_ingest.load_climate_files(spark, downloads, store)
    monkeypatch.setattr(files, "_made_in_this_run", set())
    report = point_store.enforce_retention(spark, store, now=at("2015-02-15"))
    expired_df = spark.read.parquet(*report.left_on_storage)
    assert_rows_equal(
        expired_df.select(read_rows(spark, store).columns), EXPECTED_POINTS[:1]
    )
    assert_rows_equal(read_rows(spark, store), EXPECTED_POINTS[1:])


def test_line_protocol_import_upserts_fields_and_quarantines_invalid_lines(
    spark, tmp_path, store
):
    reject_reason_by_line = {
        "m,s=a 5": "no fields",
        "m,s= t=1 5": "bad series key",
        'm,s=a t="text" 5': "bad fields",
        "m,s=a t=1e999 5": "bad fields",
        "m,s=a t=1": "bad time",
    }
    series_key = r"air\ \,=x,site=é\ \=\,b"
    write_lines(
        tmp_path / "dump" / "2.txt",
        [f"{series_key} t=3i -1500", "plain rain=.5 2000", *reject_reason_by_line],
    )
    write_lines(
        tmp_path / "dump" / "1.txt",
        ["# t=9 0", " ", f"{series_key} t=1,rain=-2e1 -2000"],
    )
    with stopped_at_commit(2):
        point_store.import_line_protocol(
            spark, tmp_path / "dump", store, ticks_per_second=1000
        )
    for _ in range(2):
        report = point_store.import_line_protocol(spark, tmp_path / "dump", store, 1000)
        assert report == LoadReport(sent=3, rejected=5)
    assert_rows_equal(
        read_rows(spark, store),
        [
            ("air ,=x", "é =,b", at("1969-12-31T23:59:58"), -20.0, 3.0),
            ("plain", None, at("1970-01-01T00:00:02"), 0.5, None),
        ],
    )
    rejected_df = read_rows(spark, quarantine_path(store, "lines"))
    assert_rows_equal(
        rejected_df.select("line_text", "reject_reason"), reject_reason_by_line.items()
    )


@pytest.mark.parametrize(
    "compact", [point_store.store_points, point_store.store_records]
)
def test_compacted_store_query_results_match_write_log(
    spark, odd_tables, store, compact
):
    compact(spark, write_log_path(odd_tables), store, period="year")
    query_kwargs = {
        "measurement": "climate",
        "start": at("2026-08-10"),
        "stop": at("2026-08-11T05:00"),
    }
    for query_fn in (series_queries.read_records, series_queries.chart_means):
        for field in (None, "precipitation_mm"):
            expected_df = query_fn(
                spark, write_log_path(odd_tables), field=field, **query_kwargs
            )
            actual_df = query_fn(spark, store, field=field, **query_kwargs)
            assert_rows_equal(
                actual_df.select(expected_df.columns), collect_rows(expected_df)
            )


def parse_protocol_line(line: str) -> tuple:
    series_key, fields, seconds = line.rsplit(" ", 2)
    measurement, station = re.split(r"(?<!\\),station=", series_key)
    assert not re.search(r"(?<!\\)[, ]", measurement) and not re.search(
        r"(?<!\\)[,= ]", station
    )
    field_values = {
        name: float(text)
        for name, text in (field.split("=") for field in fields.split(","))
    }
    return (
        re.sub(r"\\([, ])", r"\1", measurement),
        re.sub(r"\\([,= ])", r"\1", station),
        int(seconds),
        field_values.get("temperature_c"),
        field_values.get("precipitation_mm"),
    )


@parametrize_queries(line_protocol_export)
def test_line_protocol_export_round_trips(spark, tables, result, tmp_path):
    point_store.export_line_protocol(spark, write_log_path(tables), tmp_path / "lines")
    part_files = (tmp_path / "lines").glob("part-*")
    exported_lines = [
        line for file in part_files for line in file.read_text("utf-8").splitlines()
    ]
    points = fetch_sql_rows(tables, POINTS_WITH_A_FIELD)
    assert len(exported_lines) == len(points)
    assert set(map(parse_protocol_line, exported_lines)) == set(points)
    assert_rows_equal(
        [row[-3:] for row in result.rows],
        [
            (line.rsplit(" ", 2)[0], int(line.split()[-1]), line)
            for line in exported_lines
        ],
    )
