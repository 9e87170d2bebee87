"""Tests for window and anomaly operators against hand-computed results."""

from random import Random

import pytest
from pyspark.sql.functions import desc

from gaugeline.functions.clock import DAY, EPOCH, HOUR, MINUTE, SECOND, WEEK
from gaugeline.operators import anomalies, ordering, series, windows
from tests.support import assert_rows_equal, at

START = at("2024-01-01")
STATION_KEYS = ["station"]


@pytest.fixture
def records(spark):
    schema = """
        measurement string, station string, field_name string, point_time timestamp,
        field_value double"""

    def create_records(values: dict, station: str | None = None):
        rows = [
            ("m", station, "f", time, float(value)) for time, value in values.items()
        ]
        return spark.createDataFrame(rows, schema)

    return create_records


def hourly(values, start=START):
    return {start + i * HOUR: value for i, value in enumerate(values)}


def test_compaction_keeps_latest_valid_value_per_field(spark):
    schema = (
        "write_id int, measurement string, point_time timestamp, a double, b double"
    )
    writes = [(2, "m", START, 3.0, None), (1, "m", START, 1.0, 2.0)]
    writes.append((3, "m", START, float("nan"), float("-inf")))
    points_df = series.compact_points(spark.createDataFrame(writes, schema))
    assert_rows_equal(points_df, [("m", START, 3.0, 2.0)])
    with pytest.raises(ValueError, match="Unknown field 'c'"):
        series.current_records(points_df, "c")


def test_windows_are_labelled_by_clipped_end_or_start(records):
    readings_df = records({START: 1, START + 30 * MINUTE: 3, START + 2 * HOUR: 5})
    stop = START + 140 * MINUTE
    for label, times in {
        "end": (START + HOUR, stop),
        "start": (START, START + 2 * HOUR),
    }.items():
        means_df = windows.window_means(readings_df, HOUR, stop, label)
        assert_rows_equal(
            means_df.select("window_time", "mean_value"), zip(times, (2.0, 5.0))
        )


@pytest.mark.parametrize(
    ("values", "flagged"),
    [([0] * 9 + [10], [10.0]), ([-2, 2] + [0] * 7, []), ([0.1] * 30, []), ([5], [])],
    ids=["outlier", "on the threshold", "constant", "single"],
)
def test_anomalies_strictly_exceed_two_sample_stddevs(records, values, flagged):
    anomalies_df = anomalies.detect_sigma_anomalies(
        records(hourly(values)), STATION_KEYS
    )
    assert_rows_equal(
        anomalies_df.select("field_value"), [(value,) for value in flagged]
    )


def test_constant_series_has_zero_stddev_across_partitions(spark):
    df = spark.range(0, 997, numPartitions=7).selectExpr(
        "id % 50 AS station", "(id % 50) / 10 AS field_value"
    )
    baselines = anomalies.baselines(df, STATION_KEYS).collect()
    assert {(row.mean, row.stddev) for row in baselines} == {
        (station / 10, 0) for station in range(50)
    }


def test_most_extreme_breaks_ties_by_earliest_time(records):
    extreme_df = anomalies.most_extreme(
        records(hourly([0] * 30 + [9, -9, 9, -9])), STATION_KEYS
    )
    assert_rows_equal(
        extreme_df.select("point_time", "field_value"), [(START + 30 * HOUR, 9.0)]
    )


def test_anomaly_episode_spans_multiple_blocks(records):
    values = [0] * 100 + [-50] * 400 + [60] * 2 + [0] * 4000
    assert_rows_equal(
        anomalies.anomaly_episodes(records(hourly(values), "s"), STATION_KEYS),
        [
            ("s", -1, START + 100 * HOUR, START + 499 * HOUR, 400, -50.0),
            ("s", 1, START + 500 * HOUR, START + 501 * HOUR, 2, 60.0),
        ],
    )


def test_spike_outside_trailing_window_does_not_affect_baseline(records):
    values = hourly([1e15] + [0.1] * 60 + [0.1000001])
    anomalies_df = anomalies.trailing_anomalies(records(values), STATION_KEYS, span=DAY)
    assert_rows_equal(
        anomalies_df.select("point_time", "reading_count", "mean"),
        [(START + 61 * HOUR, 24, 0.1)],
    )


def test_short_gaps_are_interpolated_across_block_boundary(records):
    boundary = EPOCH + 2000 * windows.STEPS_PER_BLOCK * HOUR
    values = {boundary - 4 * HOUR: 0, boundary + 3 * HOUR: 7, boundary + 11 * HOUR: 1}
    interpolated_rows = [
        (boundary + (step - 4) * HOUR, float(step), 0 < step < 7) for step in range(8)
    ]
    filled_df = windows.fill_gaps(records(values), STATION_KEYS).drop("station")
    assert_rows_equal(
        filled_df, [*interpolated_rows, (boundary + 11 * HOUR, 1.0, False)]
    )


def test_gap_must_strictly_exceed_expected_interval(records):
    times = [START, START + HOUR, START + 2 * HOUR + SECOND, START + 3 * WEEK]
    gaps_df = windows.find_series_gaps(records(dict.fromkeys(times, 1)), HOUR)
    assert_rows_equal(
        gaps_df.select("gap_start", "gap_end"),
        [(times[1], times[2]), (times[2], times[3])],
    )


def test_sliding_window_duration_must_be_multiple_of_step(records):
    with pytest.raises(ValueError, match="multiple of the step"):
        windows.sliding_means(records(hourly([1])), STATION_KEYS, 90 * MINUTE, HOUR)


@pytest.mark.parametrize("limit", [None, 0, 5, 50])
def test_top_n_rows_assigns_row_numbers_in_sort_order(spark, monkeypatch, limit):
    monkeypatch.setattr(ordering, "SHORT_LIST", 10)
    rows = [(Random(serial).choice("aab"), serial) for serial in range(200)]
    df = spark.createDataFrame(rows, "key string, serial int")
    ranked_df = ordering.top_n_rows(df, ["key", desc("serial")], limit, "place")
    expected = sorted(rows, key=lambda row: (row[0], -row[1]))[: limit or None]
    assert_rows_equal(ranked_df, [(*row, rank) for rank, row in enumerate(expected, 1)])


def test_top_n_rows_rejects_negative_limit(spark):
    with pytest.raises(ValueError, match="must not be negative"):
        ordering.top_n_rows(spark.range(1), ["id"], -1, "place")
