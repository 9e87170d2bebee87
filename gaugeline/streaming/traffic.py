"""Streaming jobs on the traffic telemetry log.

``source`` is a directory-based log or ``kafka://<servers>/<topic>``, read from the beginning.

Only ``stream_window_totals`` finalises windows, so it is the only job that uses Spark's state
store. The other jobs accept arbitrarily late messages. They persist their totals in stored tables,
where a micro-batch updates only the period partitions that it has messages for.
"""

import math
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    greatest,
    isnull,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from gaugeline.functions import clock
from gaugeline.functions.clock import DAY, HOUR, MINUTE, QUARTER_HOUR
from gaugeline.operators import telemetry, traffic
from gaugeline.operators.feed_health import WATERMARK_DELAY, aggregate_by_lateness
from gaugeline.operators.telemetry import COUNT_FIELDS
from gaugeline.operators.traffic import SENSOR
from gaugeline.session import create_isolated_session
from gaugeline.sources.file_stream import read_file_stream
from gaugeline.sources.files import Folder
from gaugeline.sources.message_log import open_log
from gaugeline.sources.stored_table import Progress, StoredTable
from gaugeline.streaming.runner import (
    increment_totals,
    format_duration,
    foreach_batch_idempotent,
    merge_batch,
    holds,
    run,
    started,
    to_parquet,
)
from gaugeline.workspace import cached, staged

SLICE_MESSAGES = 10**8
STATE_PARTITIONS = 8
WINDOW_TOTALS_SCHEMA = "window_start timestamp, window_end timestamp, atd_device_id string, window_total_volume bigint"
COUNTS_SCHEMA = "msg_id bigint, atd_device_id string, read_date timestamp, volume int"
QUARANTINE_SCHEMA = "msg_key string, msg_value string, reject_reason string"

_SLICE_SCHEMA = "atd_device_id string, read_date timestamp, volume bigint"
_RAW_MESSAGE = ("msg_id", "msg_key", "msg_value")
_REJECTED = "rejected"
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.pollingDelay": "50ms",
}


def _build_decode_writer(messages: DataFrame, target: str) -> DataStreamWriter:
    """Build a writer that routes messages to ``output=counts`` or ``output=quarantine``.

    Both are partitions of one sink, so each message is decoded once and they commit atomically.
    """
    is_valid = "reject_reason IS NULL"
    routed = telemetry.decode(messages).selectExpr(
        "msg_id",
        *[f"if({is_valid}, {name}, NULL) AS {name}" for name in COUNT_FIELDS],
        *[
            f"if({is_valid}, NULL, {name}) AS {name}"
            for name in ("msg_key", "msg_value")
        ],
        "reject_reason",
        f"if({is_valid}, 'counts', 'quarantine') AS output",
    )
    return to_parquet(routed, target).partitionBy("output")


def stream_decode(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    interval: timedelta | None = None,
) -> None:
    """Append valid messages to a typed table and quarantine invalid ones with their raw text."""
    run(
        "decode",
        _build_decode_writer(open_log(spark, source).stream(), target),
        checkpoint,
        interval,
    )


def read_decoded(spark: SparkSession, target: str) -> tuple[DataFrame, DataFrame]:
    """Read the typed counts and the quarantined messages written by ``stream_decode``."""
    schema = f"{COUNTS_SCHEMA}, {QUARANTINE_SCHEMA}, output string"
    outputs = spark.read.schema(schema).parquet(str(target))
    counts = outputs.filter("output = 'counts'").select("msg_id", *COUNT_FIELDS)
    return counts, outputs.filter("output = 'quarantine'").drop("output", *COUNT_FIELDS)


def watermarked_window_totals(
    counts: DataFrame, size: timedelta, delay: timedelta
) -> DataFrame:
    """Sum volume per sensor and window, finalising each once event time is ``delay`` past its end.

    Spark's watermark starts at the Unix epoch and would silently drop earlier events, so event
    times are shifted forward by a whole number of windows for the aggregation.
    """
    time_offset = size * (2000 * 365 * DAY // size)
    return (
        counts.withColumn("event_time", clock.shift_time("read_date", time_offset))
        .withWatermark("event_time", format_duration(delay))
        .groupBy(window("event_time", format_duration(size)), SENSOR)
        .agg(F.sum("volume").alias("window_total_volume"))
        .select(
            clock.shift_time("window.start", -time_offset).alias("window_start"),
            clock.shift_time("window.end", -time_offset).alias("window_end"),
            SENSOR,
            "window_total_volume",
        )
    )


def _force_initial_batch(stream: DataFrame, marker_path: str) -> DataFrame:
    """Trigger a micro-batch at startup by writing an empty marker file to a second source.

    After a restart Spark waits for new input, even if windows closed just before the shutdown.
    """
    marker_dir = Folder(stream.sparkSession, marker_path)
    marker_dir.publish_text(marker_dir.new_name("start"), "")
    empty_stream = read_file_stream(
        stream.sparkSession, marker_path, "start string", "text", in_order=True
    )
    return stream.unionByName(empty_stream, allowMissingColumns=True).drop("start")


def _slice_number(messages: DataFrame, position: str, slice_messages: int) -> Column:
    """Return a slice index that splits messages into roughly equal-sized ``position`` ranges."""
    num_slices = math.ceil(messages.count() / slice_messages)
    if num_slices <= 1:
        return lit(0)
    quantiles = [i / num_slices for i in range(1, num_slices)]
    bounds = messages.agg(
        percentile_approx(expr(position), quantiles, 100 * num_slices)
    ).first()[0]

    def build_binary_search(low: int, high: int) -> Column:
        if low == high:
            return lit(low)
        mid = (low + high) // 2
        in_lower_half = expr(position) <= bounds[mid]
        return when(in_lower_half, build_binary_search(low, mid)).otherwise(
            build_binary_search(mid + 1, high)
        )

    return build_binary_search(0, len(bounds))


def _partial_totals(
    messages: DataFrame, slice_number: Column, size: timedelta
) -> DataFrame:
    """Pre-aggregate total volume and max event time per ``slice``, sensor and window.

    Invalid messages keep their raw fields. An aggregated row has the same effect on totals and
    watermark as its source messages, and a hot sensor produces no more rows than any other.
    """
    is_valid = isnull("reject_reason")
    return (
        telemetry.decode(messages)
        .groupBy(
            when(is_valid, slice_number.cast("string"))
            .otherwise(_REJECTED)
            .alias("slice"),
            when(is_valid, col(SENSOR)).alias(SENSOR),
            when(is_valid, clock.window_index("read_date", size)).alias("window"),
            *[when(~is_valid, col(name)).alias(name) for name in _RAW_MESSAGE],
            "reject_reason",
        )
        .agg(F.max("read_date").alias("read_date"), F.sum("volume").alias("volume"))
        .drop("window")
    )


def stream_window_totals(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    size: timedelta = QUARTER_HOUR,
    delay: timedelta = WATERMARK_DELAY,
    slice_messages: int = SLICE_MESSAGES,
    state_partitions: int = STATE_PARTITIONS,
    interval: timedelta | None = None,
    preview: int = 0,
) -> None:
    """Append each sensor's window total to a Parquet sink when the window closes.

    A stateless query decodes new messages, quarantines invalid ones and pre-aggregates the rest in
    slices of about ``slice_messages``. It passes the slices in log order to a stateful query, which
    finalises windows after each one. The RocksDB state therefore holds only open windows, whatever
    the backlog. ``size`` and ``state_partitions`` cannot be changed after the first run.

    Messages for windows already emitted are dropped. The watermark tracks the max event time of
    the whole log, so an idle partition does not stall it. ``preview`` prints that many of the
    latest totals whenever the job has caught up.
    """
    log = open_log(spark, source)
    checkpoint_dir = Folder(spark, checkpoint)
    settings = {
        **_STATE_SETTINGS,
        "spark.sql.shuffle.partitions": str(state_partitions),
    }
    slices_dir = Folder(spark, f"{checkpoint_dir.path}/slices")
    slices_dir.create()
    checkpoint_dir.create("decoded")
    session = create_isolated_session(spark, settings)
    slices = read_file_stream(session, slices_dir.path, _SLICE_SCHEMA, in_order=True)
    totals = watermarked_window_totals(
        _force_initial_batch(slices, f"{checkpoint_dir.path}/starts"), size, delay
    )

    def publish_slices(messages: DataFrame, batch_id: int) -> None:
        batch_path = f"decoded/batch={batch_id}"
        if is_new_batch := not checkpoint_dir.exists(batch_path):
            slice_number = _slice_number(messages, log.position, slice_messages)
            partial_totals = _partial_totals(messages, slice_number, size)
            temp_name = checkpoint_dir.new_name("_draft")
            partial_totals.write.parquet(
                f"{checkpoint_dir.path}/{temp_name}", partitionBy="slice"
            )
            checkpoint_dir.publish(temp_name, batch_path)
        totals_query.processAllAvailable()
        pending_slices = [
            name.removeprefix("slice=") for name in checkpoint_dir.names(batch_path)
        ]
        for slice_id in sorted(map(int, filter(str.isdigit, pending_slices))):
            # A slice is deleted once it is processed, unless an earlier run wrote it.
            name = (
                slices_dir.new_name("slice")
                if is_new_batch
                else f"resumed-{batch_id}-{slice_id}"
            )
            checkpoint_dir.publish(f"{batch_path}/slice={slice_id}", f"slices/{name}")
            totals_query.processAllAvailable()
            if totals_query.isActive:
                slices_dir.discard(name)
        if preview:
            latest_totals = read_window_totals(spark, sink).orderBy(
                desc("window_start"), SENSOR
            )
            latest_totals.show(preview, truncate=False)

    with started("totals", to_parquet(totals, sink), checkpoint) as totals_query:
        decode_writer = log.stream(in_order=True).writeStream.foreachBatch(
            publish_slices
        )
        run("decode", decode_writer, checkpoint, interval)
        totals_query.processAllAvailable()


def read_window_totals(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.schema(WINDOW_TOTALS_SCHEMA).parquet(str(sink))


def read_rejected_messages(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read the messages quarantined by ``stream_window_totals``, with their reject reasons."""
    schema = f"msg_id bigint, {QUARANTINE_SCHEMA}, slice string"
    decoded = spark.read.schema(schema).parquet(f"{checkpoint}/decoded")
    return decoded.filter(col("slice") == _REJECTED).select(
        *_RAW_MESSAGE, "reject_reason"
    )


def stream_lateness(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    size: timedelta = QUARTER_HOUR,
    delay: timedelta = WATERMARK_DELAY,
    period: str = "day",
    interval: timedelta | None = None,
) -> None:
    """Maintain per-window totals of the data accepted and dropped by a per-message watermark.

    The max event time is committed with the totals, so results do not depend on batch boundaries.
    """
    log = open_log(spark, source)
    table = StoredTable(spark, target, "window_start", period)

    def process_batch(batch: DataFrame, progress: Progress) -> None:
        previous_max = lit(table.progress.get("newest read")).cast("long")
        valid_messages = telemetry.decode_valid_messages(batch)
        with staged(
            valid_messages.selectExpr(f"{log.arrival} AS arrival", *COUNT_FIELDS)
        ) as counts:
            max_event_time = counts.agg(
                greatest(unix_micros(F.max("read_date")), previous_max)
            ).first()[0]
            totals = aggregate_by_lateness(
                counts, "arrival", timestamp_micros(previous_max), size, delay
            )
            increment_totals(
                table,
                totals,
                ["window_start", SENSOR],
                {**progress, "newest read": max_event_time},
            )

    messages = log.stream(in_order=True)
    run(
        "lateness",
        foreach_batch_idempotent(messages, table, process_batch),
        checkpoint,
        interval,
    )


def stream_deduplicated_totals(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    size: timedelta = QUARTER_HOUR,
    period: str = "day",
    interval: timedelta | None = None,
) -> None:
    """Maintain window totals, deduplicating redelivered records and including late ones.

    A redelivery has the same event time as its original, so only that period of the seen records
    is scanned. A message without a ``record_id`` cannot be deduplicated and is always counted.
    """
    totals_table = StoredTable(spark, target, "window_start", period)
    seen_table = StoredTable(spark, f"{target}/_seen", "read_date", period)
    dedup_keys = [*COUNT_FIELDS, "record_id", "msg_id"]

    def process_batch(batch: DataFrame, progress: Progress) -> None:
        valid_messages = telemetry.decode_valid_messages(batch, with_record_id=True)
        fallback_id = expr("if(record_id IS NULL, msg_id, NULL)")
        records = (
            valid_messages.withColumn("msg_id", fallback_id)
            .select(*dedup_keys)
            .distinct()
        )
        with cached(records), cached(
            seen_table.unseen(records, dedup_keys)
        ) as new_records:
            if not holds(totals_table, progress):
                deltas = traffic.tumbling_totals(new_records, size)
                deltas = deltas.withColumnRenamed("row_count", "record_count")
                increment_totals(
                    totals_table, deltas, ["window_start", SENSOR], progress
                )
            seen_table.append(new_records, progress)

    messages = open_log(spark, source).stream()
    run(
        "deduplicated",
        foreach_batch_idempotent(messages, seen_table, process_batch),
        checkpoint,
        interval,
    )


def stream_sliding_totals(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    size: timedelta = HOUR,
    slide: timedelta = QUARTER_HOUR,
    period: str = "day",
    interval: timedelta | None = None,
) -> None:
    """Maintain sliding-window totals per sensor, accepting arbitrarily late messages."""
    table = StoredTable(spark, target, "window_start", period)

    def process_batch(batch: DataFrame, progress: Progress) -> None:
        deltas = traffic.sliding_totals(
            telemetry.decode_valid_messages(batch), size, slide
        )
        increment_totals(
            table, deltas, ["window_start", "window_end", SENSOR], progress
        )

    messages = open_log(spark, source).stream()
    run(
        "sliding",
        foreach_batch_idempotent(messages, table, process_batch),
        checkpoint,
        interval,
    )


def stream_sensor_spells(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    max_step: timedelta = 20 * MINUTE,
    interval: timedelta | None = None,
) -> None:
    """Maintain each sensor's continuous reporting sessions (spells). A late message may merge two.

    The table grows by one row per outage, not per message, so it is rewritten in full.
    """
    table = StoredTable(spark, target)
    merge_spells = partial(traffic.merge_spells, max_step=max_step)

    def process_batch(batch: DataFrame, progress: Progress) -> None:
        spans = traffic.summarise_spans(
            telemetry.decode_valid_messages(batch), max_step
        )
        merge_batch(table, merge_spells(spans), [SENSOR], merge_spells, progress)

    messages = open_log(spark, source).stream()
    run(
        "spells",
        foreach_batch_idempotent(messages, table, process_batch),
        checkpoint,
        interval,
    )
