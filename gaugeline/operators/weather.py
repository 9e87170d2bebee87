"""Layouts and data quality checks for hourly weather CSV files.

The input has a ``row_id`` in load order, a ``site``, and the layout's columns as strings.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, datediff, expr, lit

from gaugeline.functions import cells, clock
from gaugeline.functions.clock import HOUR
from gaugeline.operators.anomalies import SIGMAS, side, with_baseline
from gaugeline.operators.columns import with_columns_evaluated_once
from gaugeline.operators.series import series_key_columns, aggregate_series
from gaugeline.operators.windows import window_label

MISSING_TAG = "none"


@dataclass(frozen=True)
class Layout:
    """Mapping from a weather CSV format to time series points."""

    measurement: str
    time: str
    parse_time: Callable[[str], Column]
    tag: str
    headers: Mapping[str, str]

    @property
    def fields(self) -> list[str]:
        return [
            name for name in self.headers.values() if name not in (self.time, self.tag)
        ]

    @property
    def identity(self) -> list[str]:
        return ["site", self.tag, "point_time"]


# The two supported layouts. Each maps its CSV headers to column names.
OFFSET_LAYOUT = Layout(
    measurement="offset_weather",
    time="formatted_date",
    parse_time=cells.offset_time,
    tag="precip_type",
    headers={
        "Formatted Date": "formatted_date",
        "Precip Type": "precip_type",
        "Temperature (C)": "temperature_c",
        "Humidity": "humidity",
        "Wind Speed (km/h)": "wind_speed_kmh",
        "Pressure (millibars)": "pressure_mb",
    },
)
LOCAL_LAYOUT = Layout(
    measurement="local_weather",
    time="date_time",
    parse_time=cells.month_first_time,
    tag="weather",
    headers={
        "Date/Time": "date_time",
        "Weather": "weather",
        "Temp_C": "temp_c",
        "Rel Hum_%": "humidity_pct",
        "Wind Speed_km/h": "wind_speed_kmh",
        "Press_kPa": "pressure_kpa",
    },
)


def validate_rows(rows: DataFrame, layout: Layout) -> DataFrame:
    """Add the parsed columns, and a ``reject_reason`` for rows that fail to parse."""
    numeric_cols = {f"_{name}": cells.decimal(name) for name in layout.fields}
    parsed = with_columns_evaluated_once(
        rows, **{f"_{layout.time}": layout.parse_time(layout.time)}, **numeric_cols
    )
    reject_conditions = {
        f"bad {name}": f"_{name} IS NULL" for name in (layout.time, *layout.fields)
    }
    return parsed.withColumn(
        "reject_reason", cells.first_failed_check(reject_conditions)
    )


def _write_columns(layout: Layout) -> list[Column]:
    """Return the column expressions that map a valid parsed row to the write log schema."""
    return [
        expr("row_id AS write_id"),
        lit(layout.measurement).alias("measurement"),
        col("site"),
        cells.text_or_default(layout.tag, MISSING_TAG).alias(layout.tag),
        clock.window_start(f"_{layout.time}", clock.SECOND).alias("point_time"),
        *[expr(f"_{name} AS {name}") for name in layout.fields],
    ]


def to_write_log(rows: DataFrame, layout: Layout) -> DataFrame:
    """Convert rows to a write log, dropping those with an invalid timestamp or field."""
    return (
        validate_rows(rows, layout)
        .filter("reject_reason IS NULL")
        .select(_write_columns(layout))
    )


def reconcile(rows: DataFrame, layout: Layout, stored: DataFrame) -> DataFrame:
    """Reconcile each site's source row count with its invalid, duplicate and stored counts.

    ``unexplained_rows`` is the difference, which is 0 after a correct load. ``conflicting_points``
    counts the points whose duplicate rows have different values. Points from other loads are
    ignored.
    """
    origin = expr("if(reject_reason IS NULL, 'good', 'bad') AS origin")
    source = validate_rows(rows, layout).select(*_write_columns(layout), origin)
    target = stored.filter(col("measurement") == layout.measurement)
    target = target.selectExpr(*layout.identity, "'stored' AS origin")
    valid_filter = "FILTER (WHERE origin = 'good')"
    has_conflict = " OR ".join(
        f"min({f}) {valid_filter} != max({f}) {valid_filter}" for f in layout.fields
    )
    return (
        source.unionByName(target, allowMissingColumns=True)
        .groupBy(*layout.identity)
        .agg(
            *[
                expr(f"count_if(origin = '{label}') AS {label}")
                for label in ("good", "bad", "stored")
            ],
            expr(f"{has_conflict} AS differs"),
        )
        .filter("good + bad > 0")
        .groupBy("site")
        .agg(
            expr("sum(good + bad) AS source_rows"),
            expr("sum(bad) AS bad_rows"),
            expr("sum(greatest(good - 1, 0)) AS duplicate_rows"),
            expr("sum(if(good > 0, stored, 0)) AS stored_points"),
            expr("count_if(differs) AS conflicting_points"),
        )
        .selectExpr(
            "*",
            "source_rows - bad_rows - duplicate_rows - stored_points AS unexplained_rows",
        )
    )


def summarise_retention(
    rows: DataFrame, layout: Layout, now: datetime, retention: timedelta
) -> DataFrame:
    """Return each site's time range, data age and number of rows within the retention period."""
    today = lit(clock.as_utc(now).date().isoformat()).cast("date")
    return (
        with_columns_evaluated_once(rows, time=layout.parse_time(layout.time))
        .filter("time IS NOT NULL")
        .withColumn("time", clock.window_start("time", clock.SECOND))
        .groupBy(lit(layout.measurement).alias("measurement"), "site")
        .agg(
            count("*").alias("row_count"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            datediff(today, clock.utc_date("max(time)")).alias("age_days"),
            count_if(clock.in_range("time", now - retention, None)).alias(
                "retained_rows"
            ),
        )
        .selectExpr("*", "retained_rows > 0 AS fits_retention")
    )


def window_means_with_anomaly_counts(
    records: DataFrame, every: timedelta = HOUR, sigmas: float = SIGMAS
) -> DataFrame:
    """Compute the mean and anomaly count per window, covering both standard queries in one pass."""
    return aggregate_series(
        with_baseline(records, series_key_columns(records)),
        [window_label(every)],
        mean_value=avg,
        anomaly_count=lambda value: count_if(side(value, sigmas) != 0),
    )
