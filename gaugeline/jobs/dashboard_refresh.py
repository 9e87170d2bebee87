"""Job that refreshes the climate dashboard from the raw point store and a table of daily means."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gaugeline.functions import clock
from gaugeline.jobs.point_store import RETENTION
from gaugeline.jobs.series_queries import read_range
from gaugeline.operators import dashboard, series
from gaugeline.operators.climate_csv import FIELDS, MEASUREMENT
from gaugeline.sources.stored_table import StoredTable, read_rows

TEMPERATURE = "temperature_c"


def _to_panel_rows(
    df: DataFrame, panel_sql: str, time_col: str, value_col: str
) -> DataFrame:
    exprs = [
        f"{panel_sql} AS panel",
        f"{time_col} AS panel_time",
        f"double({value_col}) AS panel_value",
    ]
    return df.selectExpr("view_id", "station", *exprs)


def refresh_dashboard(
    spark: SparkSession, store: str, daily: str, views: str, now: datetime, target: str
) -> DataFrame:
    """Compute all five panels for every view, write them to ``target`` and return them.

    ``views`` is a table of ``view_id``, ``range_start``, ``range_stop`` and ``window_seconds``. The
    panels are the ``temperature`` and ``precipitation`` charts, the count of ``anomalies``, the
    ``latest`` temperature, and the ``daily`` chart. Only the daily chart reads the ``daily`` table,
    ignoring means older than the retention period as of ``now``. Neither source is modified.
    """
    views_df = read_rows(spark, views)
    raw_points = read_range(spark, store, MEASUREMENT)
    temperatures = series.current_records(raw_points, TEMPERATURE)
    means = series.current_values(read_range(spark, daily, MEASUREMENT), TEMPERATURE)
    means = means.filter(clock.in_range("window_time", now - RETENTION, None))

    charts = dashboard.view_window_means(series.current_values(raw_points), views_df)
    chart_name_sql = f"if(field_name = '{TEMPERATURE}', 'temperature', 'precipitation')"
    anomalies = dashboard.view_anomaly_counts(temperatures, ["station"], views_df)
    latest = dashboard.view_latest_records(temperatures, ["station"], views_df)
    panels = [
        _to_panel_rows(
            charts.filter(col("field_name").isin(*FIELDS)),
            chart_name_sql,
            "window_time",
            "mean_value",
        ),
        _to_panel_rows(anomalies, "'anomalies'", "range_stop", "anomaly_count"),
        _to_panel_rows(latest, "'latest'", "point_time", "field_value"),
        _to_panel_rows(
            dashboard.view_recent_means(means, views_df),
            "'daily'",
            "window_time",
            "mean_value",
        ),
    ]
    table = StoredTable(spark, target)
    table.replace(reduce(DataFrame.union, panels))
    return table.read()
