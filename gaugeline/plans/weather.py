"""Ingestion and validation of weather datasets in two CSV layouts."""

from pyspark.sql import DataFrame, SparkSession

from gaugeline.jobs import series_queries, weather_ingest
from gaugeline.jobs.point_store import RETENTION
from gaugeline.models.precip_type import classify_precipitation
from gaugeline.operators import weather
from gaugeline.operators.series import current_records
from gaugeline.operators.weather import LOCAL_LAYOUT, OFFSET_LAYOUT
from gaugeline.plans.standard import NOW
from gaugeline.sources.catalog import load_table
from gaugeline.sources.stored_table import read_rows
from gaugeline.workspace import scratch_folder, stage

_LAYOUTS = {"weather_offset_rows": OFFSET_LAYOUT, "weather_local_rows": LOCAL_LAYOUT}


def _build_weather_store(spark: SparkSession, data_dir: str, *tables: str) -> str:
    store_path = scratch_folder(spark, "weather")
    datasets = [
        (load_table(spark, data_dir, table), _LAYOUTS[table]) for table in tables
    ]
    weather_ingest.load_weather_rows(datasets, store_path)
    return store_path


def weather_offset_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the layout whose timestamps include a UTC offset and return the stored points.

    Rows that express the same instant with different offsets are deduplicated, keeping the last.
    """
    store_path = _build_weather_store(spark, data_dir, "weather_offset_rows")
    return read_rows(spark, store_path).drop("measurement")


def weather_local_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the layout with month-first dates and return the stored points.

    Timestamps have no time zone and are interpreted as UTC. Units are not converted.
    """
    store_path = _build_weather_store(spark, data_dir, "weather_local_rows")
    return read_rows(spark, store_path).drop("measurement")


def weather_bucket_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both layouts into one table and return one record per point and field.

    The layouts have different tags and fields, so each one's tag is null in the other's records.
    """
    return series_queries.read_records(
        spark, _build_weather_store(spark, data_dir, *_LAYOUTS)
    ).select(
        "measurement",
        "site",
        "precip_type",
        "weather",
        "point_time",
        "field_name",
        "field_value",
    )


def weather_ingest_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile source row counts with stored point counts for each site.

    Every row must be invalid, a duplicate or stored; otherwise the load has lost data and the
    reconciliation fails.
    """
    store_path = _build_weather_store(spark, data_dir, "weather_offset_rows")
    source_rows = load_table(spark, data_dir, "weather_offset_rows")
    return weather_ingest.reconcile_load(source_rows, OFFSET_LAYOUT, store_path)


def weather_retention_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each candidate site's time range, age and overlap with the 30-day retention period.

    Retention is based on observation time, so an old dataset would expire as soon as it was
    loaded.
    """
    offset_summary, local_summary = (
        weather.summarise_retention(
            load_table(spark, data_dir, table), layout, NOW, RETENTION
        )
        for table, layout in _LAYOUTS.items()
    )
    return offset_summary.unionByName(local_summary)


def weather_suitability_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly mean temperature and anomaly counts per tagged series in a candidate dataset.

    This shows whether the two standard queries give useful results before the dataset is adopted.
    """
    writes = weather.to_write_log(
        load_table(spark, data_dir, "weather_local_rows"), LOCAL_LAYOUT
    )
    return weather.window_means_with_anomaly_counts(
        stage(current_records(writes, "temp_c"))
    ).selectExpr(
        "site", "weather", "window_time", "mean_value AS mean_temp_c", "anomaly_count"
    )


def precip_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a rain or snow label for each valid row from its four numeric features."""
    return classify_precipitation(load_table(spark, data_dir, "weather_offset_rows"))
