"""Jobs that ingest downloaded climate CSV files into a table of points."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from gaugeline.jobs.point_store import RAW_PERIOD, upsert_points
from gaugeline.jobs.quarantine import LoadReport, quarantine_path, quarantine_bad_rows
from gaugeline.operators import climate_csv
from gaugeline.sources import text_files
from gaugeline.workspace import materialize_with_metrics, staged, temporary_stages

logger = logging.getLogger(__name__)


def audit_climate_files(spark: SparkSession, folder: str) -> DataFrame:
    """Validate climate CSV files without loading them."""
    lines = text_files.read_numbered_lines(spark, folder)
    return climate_csv.audit_files(climate_csv.parse_lines(lines))


@temporary_stages()
def load_climate_files(
    spark: SparkSession,
    folder: str,
    target: str,
    station: str | None = None,
    strict: bool = False,
    period: str = RAW_PERIOD,
    load_id: int | None = None,
) -> LoadReport:
    """Load a folder of climate CSV files, timestamping each point with its observation time.

    Points are tagged with ``station``, which defaults to the name of each file's parent folder.
    """
    station_col = text_files.parent_folder() if station is None else lit(station)
    lines = text_files.read_numbered_lines(spark, folder).withColumn(
        "station", station_col
    )
    return load_climate_lines(lines, target, strict, period, load_id)


def load_climate_lines(
    lines: DataFrame,
    target: str,
    strict: bool = False,
    period: str = RAW_PERIOD,
    load_id: int | None = None,
) -> LoadReport:
    """Validate every line, upsert the valid files, and report points written and files rejected.

    Loading is all-or-nothing per file, since one invalid line suggests a corrupt download. Rejected
    files are listed in the target's ``files`` quarantine.
    """
    with staged(climate_csv.parse_lines(lines)) as parsed:
        point_count_sql = "coalesce(sum(if(status = 'ok', data_lines, 0)), 0)"
        audit, metrics = materialize_with_metrics(
            climate_csv.audit_files(parsed), points=point_count_sql
        )
        validated_files = audit.withColumn(
            "reject_reason", expr("nullif(status, 'ok')")
        ).drop("status")
        file_report = quarantine_bad_rows(
            validated_files, quarantine_path(target, "files"), strict
        )
        upsert_points(
            climate_csv.extract_valid_file_points(parsed, audit, file_report.sent),
            target,
            period,
            load_id,
        )
    logger.info(
        "Sent %d points from %d files to %s",
        metrics["points"],
        file_report.sent,
        target,
    )
    return LoadReport(sent=metrics["points"], rejected=file_report.rejected)
