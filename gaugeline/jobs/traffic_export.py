"""Jobs that publish the traffic CSV export and maintain a table of its latest records.

Each job is incremental and can be rerun as files are added to a folder or rows are appended to its
files. It processes only the rows it has not already delivered to the same target.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright

from gaugeline.jobs.quarantine import LoadReport, quarantine_path, quarantine_bad_rows
from gaugeline.operators import telemetry, traffic
from gaugeline.operators.feed_health import REPLAY_ORDER
from gaugeline.operators.ordering import top_n_rows, with_row_number
from gaugeline.operators.traffic import SENSOR
from gaugeline.sources import text_files
from gaugeline.sources.file_ledger import claim_new_rows
from gaugeline.sources.files import Folder
from gaugeline.sources.message_log import KAFKA_SCHEME, PARTITIONS, Delivery, open_log
from gaugeline.sources.stored_table import StoredTable
from gaugeline.streaming.traffic import read_window_totals, stream_window_totals
from gaugeline.workspace import staged, temporary_stages

logger = logging.getLogger(__name__)

# Message ids are unique, so an id block holds at most 2**_ID_BLOCK_BITS messages.
_ID_BLOCK_BITS = 20
_EMPTY_LOAD_REPORT = LoadReport(sent=0, rejected=0)


def read_export(
    spark: SparkSession,
    csv_path: str,
    multi_line: bool = False,
    only: list[str] | None = None,
) -> DataFrame:
    """Read the export's ten columns by header name, as strings, with ``row_id`` in file order."""
    headers = {name: name for name in telemetry.PAYLOAD_FIELDS}
    return text_files.read_csv_by_header(spark, csv_path, headers, multi_line, only)


def _resolve_state_dir(log: str, state: str | None) -> str:
    if state is None and str(log).startswith(KAFKA_SCHEME):
        raise ValueError("Publishing to a topic needs a folder for its state")
    return str(state or log)


@temporary_stages()
def publish_export(
    spark: SparkSession,
    csv_path: str,
    log: str,
    limit: int | None = None,
    strict: bool = False,
    state: str | None = None,
    partitions: int = PARTITIONS,
    multi_line: bool = False,
) -> LoadReport:
    """Publish the new CSV files as JSON messages, keyed by sensor and in time order.

    The quarantine table and the ledger of published files are stored in ``state``, which defaults
    to the log's folder. ``limit`` publishes only the earliest rows as a trial run, without marking
    their files as published.
    """
    state = _resolve_state_dir(log, state)
    scope = limit or "all"
    target = open_log(spark, log, partitions, state)
    batch = claim_new_rows(
        spark,
        csv_path,
        ledger=f"{state}/_files/{scope}",
        read=lambda paths: read_export(spark, csv_path, multi_line, paths),
        has_arrived=lambda name: target.holds(f"{name}-{scope}"),
    )
    if batch is None:
        target.create()
        return _EMPTY_LOAD_REPORT
    # The reader has already staged these rows. Revalidating is cheaper than staging them again.
    validated_df = telemetry.validate_payloads(batch.rows)
    return _publish_validated_rows(
        validated_df, log, f"{batch.name}-{scope}", limit, strict, state, partitions
    )


def publish_rows(
    df: DataFrame,
    log: str,
    delivery: str,
    limit: int | None = None,
    strict: bool = False,
    state: str | None = None,
    partitions: int = PARTITIONS,
) -> LoadReport:
    """Quarantine rows that fail type conversion, and publish the rest as one named delivery."""
    state = _resolve_state_dir(log, state)
    with staged(telemetry.validate_payloads(df)) as validated_df:
        return _publish_validated_rows(
            validated_df, log, delivery, limit, strict, state, partitions
        )


def _publish_validated_rows(
    validated_df: DataFrame,
    log: str,
    delivery: str,
    limit: int | None,
    strict: bool,
    state: str,
    partitions: int,
) -> LoadReport:
    validation_report = quarantine_bad_rows(
        validated_df, quarantine_path(state), strict
    )
    payloads = telemetry.select_valid_payloads(validated_df)
    if limit:
        payloads = top_n_rows(payloads, REPLAY_ORDER, limit, "replay_no")
    sent_count = open_log(validated_df.sparkSession, log, partitions, state).publish(
        Delivery(
            delivery, payloads, REPLAY_ORDER, col(SENSOR), telemetry.encode_payload()
        )
    )
    logger.info("Sent %d messages to %s", sent_count, log)
    return LoadReport(sent=sent_count, rejected=validation_report.rejected)


def read_published(spark: SparkSession, log: str) -> DataFrame:
    """Read a log with decoded payloads and a sequence number per message key."""
    messages = telemetry.with_payload(open_log(spark, log).read())
    id_block = shiftright("msg_id", _ID_BLOCK_BITS)
    numbered_df = with_row_number(
        messages, "key_seq", ["msg_key"], id_block, ["msg_id"]
    )
    return numbered_df.select(
        "msg_key", "key_seq", "partition_no", *telemetry.PAYLOAD_FIELDS
    )


def total_export_windows(
    spark: SparkSession,
    csv_path: str,
    log: str,
    sink: str,
    checkpoint: str,
    strict: bool = False,
    state: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Publish new CSV files to the log, then stream closed 15-minute window totals to the sink.

    Open windows carry over to the next run. If interrupted, each step resumes independently.
    """
    publish_export(
        spark, csv_path, log, strict=strict, state=state, multi_line=multi_line
    )
    stream_window_totals(spark, log, sink, checkpoint)
    return read_window_totals(spark, sink)


def aggregate_row_windows(
    df: DataFrame,
    delivery: str,
    log: str,
    sink: str,
    checkpoint: str,
    strict: bool = False,
) -> DataFrame:
    """Like ``total_export_windows``, but publish an existing DataFrame as one named delivery."""
    publish_rows(df, log, delivery, strict=strict)
    stream_window_totals(df.sparkSession, log, sink, checkpoint)
    return read_window_totals(df.sparkSession, sink)


def _is_delivery_merged(spark: SparkSession, target: str, delivery: str) -> bool:
    """Check the table's progress for its latest delivery, and marker files for earlier ones."""
    last_delivery = StoredTable(spark, target).progress.get("delivery")
    return delivery == last_delivery or Folder(spark, target).exists(
        f"_merged/{delivery}"
    )


@temporary_stages()
def merge_export_records(
    spark: SparkSession,
    csv_path: str,
    target: str,
    strict: bool = False,
    period: str = "day",
) -> LoadReport:
    """Merge new export pages into the records table, ordered after all previously merged rows."""
    batch = claim_new_rows(
        spark,
        csv_path,
        ledger=f"{target}/_files",
        read=lambda paths: read_export(spark, csv_path, only=paths),
        has_arrived=partial(_is_delivery_merged, spark, target),
    )
    if batch is None:
        return _EMPTY_LOAD_REPORT
    global_row_id = col("row_id") + StoredTable(spark, target).progress.get(
        "last row", 0
    )
    return merge_records(
        batch.rows.withColumn("row_id", global_row_id),
        target,
        batch.name,
        strict,
        period,
    )


def merge_records(
    df: DataFrame, target: str, delivery: str, strict: bool = False, period: str = "day"
) -> LoadReport:
    """Upsert one named delivery by ``record_id``, keeping the version with the highest ``row_id``.

    The delivery name is committed atomically with its rows, so a repeated delivery is skipped.
    """
    spark = df.sparkSession
    required_columns = ("record_id", SENSOR)
    if _is_delivery_merged(spark, target, delivery):
        return _EMPTY_LOAD_REPORT
    table = StoredTable(spark, target, "read_time", period)
    folder = Folder(spark, target)
    if (last_delivery := table.progress.get("delivery")) and not folder.exists(
        f"_merged/{last_delivery}"
    ):
        folder.create("_merged")
        folder.publish_text(f"_merged/{last_delivery}", "")
    report = quarantine_bad_rows(
        traffic.validate_counts(df, required_columns), quarantine_path(target), strict
    )
    last_row_id = max(
        df.agg(F.max("row_id")).first()[0] or 0, table.progress.get("last row", 0)
    )
    table.merge(
        traffic.summarise_record_versions(
            traffic.select_valid_counts(df, required_columns)
        ),
        ["record_id"],
        lambda stored_df, new_df: traffic.merge_record_versions(
            stored_df.unionByName(new_df)
        ),
        {"delivery": delivery, "last row": last_row_id},
    )
    return report


def read_records(spark: SparkSession, table_path: str) -> DataFrame:
    """Return the latest version of every record, flagging whether its volume was ever revised."""
    records = StoredTable(spark, table_path).read()
    flagged_df = records.withColumn(
        "was_revised", col("min_volume") != col("max_volume")
    )
    return flagged_df.drop("min_volume", "max_volume")
