"""Helpers to run streaming queries and apply their micro-batches to stored tables exactly once.

Every streaming job takes a trigger ``interval``. If it is ``None``, the job processes all available
data and returns, which suits scheduled runs. Otherwise it keeps running and triggers a micro-batch
at that interval.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gaugeline.functions.clock import to_micros
from gaugeline.sources.stored_table import Progress, StoredTable

_QUERY_ID_PROPERTY = "sql.streaming.queryId"


def format_duration(duration: timedelta) -> str:
    """Format a duration as a Structured Streaming interval string."""
    return f"{to_micros(duration)} microseconds"


def run(
    name: str, writer: DataStreamWriter, checkpoint: str, interval: timedelta | None
) -> None:
    """Run a query, checkpointed under ``name``, until it finishes, fails or is stopped."""
    trigger_options = (
        {"availableNow": True}
        if interval is None
        else {"processingTime": format_duration(interval)}
    )
    with started(name, writer.trigger(**trigger_options), checkpoint) as query:
        query.awaitTermination()


@contextmanager
def started(
    name: str, writer: DataStreamWriter, checkpoint: str
) -> Iterator[StreamingQuery]:
    """Start a streaming query and stop it when the ``with`` block exits."""
    query = writer.option("checkpointLocation", f"{checkpoint}/{name}").start()
    try:
        yield query
    finally:
        query.stop()


def to_parquet(stream_df: DataFrame, sink: str) -> DataStreamWriter:
    """Return a writer that appends to a Parquet sink, whose metadata log makes it exactly-once."""
    return stream_df.writeStream.format("parquet").option("path", str(sink))


def foreach_batch_idempotent(
    stream_df: DataFrame,
    table: StoredTable,
    process_batch: Callable[[DataFrame, Progress], None],
) -> DataStreamWriter:
    """Call ``process_batch(batch_df, progress)`` for micro-batches not yet committed to ``table``.

    Spark replays the in-flight batch after a restart. ``process_batch`` must commit ``progress`` to
    the table as its last step, so that an already committed batch is detected and skipped.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            _QUERY_ID_PROPERTY
        )
        if table.progress.get("stream", query_id) != query_id:
            raise ValueError(
                "The target was filled from another checkpoint and would count twice"
            )
        progress = {"stream": query_id, "batch": batch_id}
        if not holds(table, progress):
            process_batch(batch_df, progress)

    return stream_df.writeStream.foreachBatch(handle_batch)


def holds(table: StoredTable, progress: Progress) -> bool:
    """Return whether the micro-batch identified by ``progress`` has been committed to ``table``."""
    return table.progress.get("batch", -1) >= progress["batch"]


def merge_batch(
    table: StoredTable,
    batch_df: DataFrame,
    keys: Sequence[str],
    reduce: Callable[[DataFrame], DataFrame],
    progress: Progress,
) -> None:
    """Merge a micro-batch into ``table``, using ``reduce`` to combine rows with the same keys."""
    table.merge(
        batch_df,
        keys,
        lambda existing_df, updates_df: reduce(existing_df.unionByName(updates_df)),
        progress,
    )


def increment_totals(
    table: StoredTable, batch_df: DataFrame, keys: Sequence[str], progress: Progress
) -> None:
    """Add ``batch_df`` to the running totals in ``table``, summing all non-key columns."""
    sum_exprs = [
        F.sum(name).alias(name) for name in batch_df.columns if name not in keys
    ]
    merge_batch(
        table,
        batch_df,
        keys,
        lambda combined_df: combined_df.groupBy(*keys).agg(*sum_exprs),
        progress,
    )
