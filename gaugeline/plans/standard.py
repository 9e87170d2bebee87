"""Reference timestamps and shared inputs for the named queries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from gaugeline.operators.climate_csv import MEASUREMENT
from gaugeline.operators.series import current_records, filter_rows
from gaugeline.operators.sizing import repartition_by_input_size
from gaugeline.sources.catalog import load_table, table_path

# Snapshot time of the standard tables, and the start of their observation period.
NOW = datetime(2026, 8, 12, 14, 20, tzinfo=UTC)
SPAN_START = datetime(2015, 1, 1, tzinfo=UTC)
# Start of the period's last week, used for daily task runs, live alerts and the forecast backtest.
LAST_WEEK_START = datetime(2026, 8, 6, tzinfo=UTC)
# The last day of the traffic export.
LAST_EXPORT_DAY = datetime(2026, 7, 30, tzinfo=UTC)

TEMPERATURE = "temperature_c"
STATION = ["station"]
STATION_FIELD = ["station", "field_name"]


def write_log_path(data_dir: str) -> str:
    return table_path(data_dir, "climate_points")


def load_climate_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the climate writes for the full observation period."""
    return filter_rows(
        load_table(spark, data_dir, "climate_points"), MEASUREMENT, SPAN_START, NOW
    )


def temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each temperature reading.

    Few points have multiple writes, so compaction runs after the shuffle.
    """
    writes = repartition_by_input_size(
        load_climate_writes(spark, data_dir), *STATION, "point_time"
    )
    return current_records(writes, TEMPERATURE)
