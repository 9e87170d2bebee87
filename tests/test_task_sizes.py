"""Tests that time series operators scale by adding tasks rather than increasing task size."""

import pytest
from pyspark.sql.functions import spark_partition_id

from gaugeline.functions.clock import DAY
from gaugeline.models import forecasts
from gaugeline.operators import sizing, windows
from gaugeline.plans.standard import SPAN_START, STATION, temperatures
from tests.support import write_table


@pytest.fixture
def task_growth(spark, tmp_path, monkeypatch):
    """Return a function giving the growth factor of an operator's largest partition at 8x the stations."""
    monkeypatch.setattr(sizing, "STORED_BYTES_PER_TASK", 4096)

    def get_max_partition_size(operator, num_stations: int) -> int:
        times = [SPAN_START + hour * DAY / 24 for hour in range(40)]
        points = [
            (str(station), time) for station in range(num_stations) for time in times
        ]
        writes = [
            (i, "climate", *point, i / 7, None, SPAN_START)
            for i, point in enumerate(points)
        ]
        data_dir = tmp_path / f"{num_stations} stations"
        write_table(data_dir, "climate_points", writes)
        partition_sizes_df = (
            operator(temperatures(spark, data_dir))
            .groupBy(spark_partition_id())
            .count()
        )
        return max(size for _, size in partition_sizes_df.collect())

    return lambda operator: get_max_partition_size(
        operator, 320
    ) / get_max_partition_size(operator, 40)


def test_write_compaction_has_bounded_task_size(task_growth):
    assert task_growth(lambda df: df) < 2.5


def test_sliding_means_has_bounded_task_size(task_growth):
    assert task_growth(lambda df: windows.sliding_means(df, STATION, DAY)) < 2.5


def test_fill_gaps_has_bounded_task_size(task_growth):
    assert task_growth(lambda df: windows.fill_gaps(df, STATION)) < 2.5


def test_forecast_hourly_baseline_has_bounded_task_size(task_growth):
    assert (
        task_growth(lambda df: forecasts._hourly_means_with_baseline(df, STATION, 6))
        < 2.5
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_forecast_profile_join_has_bounded_task_size(spark, task_growth):
    def run_backtest(df):
        backtest_df = forecasts.backtest_hourly_forecast(df, STATION, SPAN_START + DAY)
        assert backtest_df.sparkSession is spark
        return backtest_df

    assert task_growth(run_backtest) < 2.5
