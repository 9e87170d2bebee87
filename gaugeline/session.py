"""Spark session setup.

The library returns the same results in any session, regardless of time zone or ANSI mode. These
settings only affect performance and housekeeping.
"""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Parquet stores min/max statistics for this type, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Let AQE coalesce the partitions of cached DataFrames, which avoids writing small files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Micro-batches and graph iterations repeat the same plans, so reuse their compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "gaugeline", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )


def create_isolated_session(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Copy the config of ``spark`` to a new session and apply ``settings`` to that session only."""
    session = spark.newSession()
    inherited_settings = dict(spark.conf.getAll.items() - session.conf.getAll.items())
    for key, value in {**inherited_settings, **settings}.items():
        session.conf.set(key, value)
    return session


def rebind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind ``df`` to run with the settings of ``spark``, a session in the same application."""
    view_name = f"moved_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


@contextmanager
def sql_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply runtime SQL settings inside a ``with`` block and restore the originals on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
