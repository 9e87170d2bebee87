"""A streaming job on incoming edge-list files."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, regexp_extract

from gaugeline.operators.graph.edge_list import edges_from_lines
from gaugeline.sources.catalog import SCHEMAS
from gaugeline.sources.file_stream import read_file_stream
from gaugeline.sources.stored_table import Progress, StoredTable
from gaugeline.streaming.runner import foreach_batch_idempotent, holds, run
from gaugeline.workspace import cached

_BUCKETS = 2**14


def _read_line_stream(
    spark: SparkSession, source: str, source_format: str
) -> DataFrame:
    if source_format == "parquet":
        return read_file_stream(spark, source, SCHEMAS["web_link_lines"])
    if source_format != "text":
        raise ValueError(
            f"The source format must be 'text' or 'parquet', not {source_format!r}"
        )
    file_id = regexp_extract("_metadata.file_name", "[0-9]+", 0).try_cast("long")
    lines = read_file_stream(spark, source, "line_text string", "text")
    return lines.select(file_id.alias("file_id"), "line_text")


def _aggregate_in_degrees(links: DataFrame) -> DataFrame:
    return links.groupBy("page_id").agg(
        F.sum("in_degree").alias("in_degree"),
        F.min("first_file_id").alias("first_file_id"),
    )


def _to_in_degree_deltas(links: DataFrame, delta: int) -> DataFrame:
    return links.selectExpr("dst AS page_id", f"{delta}L AS in_degree", "first_file_id")


def stream_in_degrees(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    source_format: str = "text",
    interval: timedelta | None = None,
) -> None:
    """Incrementally update each page's in-degree as files arrive, deduplicating links.

    The source contains text files, whose id is the first number in their name, or Parquet rows of
    ``file_id`` and ``line_text``. A duplicate link can still lower ``first_file_id``, so files
    may arrive in any order.

    Each micro-batch appends in-degree deltas, which are compacted periodically and aggregated by
    ``read_in_degrees``. Seen links are stored alongside them, clustered by a hash bucket of their
    destination, and a micro-batch scans only the buckets that it has links for.
    """
    degrees_table = StoredTable(spark, target)
    seen_table = StoredTable(
        spark, f"{target}/_seen", cluster_by=["bucket", "dst", "src"]
    )

    def process_batch(lines: DataFrame, progress: Progress) -> None:
        first_file_id = F.min("file_id").alias("first_file_id")
        links = (
            edges_from_lines(lines, "file_id").groupBy("src", "dst").agg(first_file_id)
        )
        with cached(
            links.withColumn("bucket", pmod(F.hash("dst"), lit(_BUCKETS)))
        ) as links:
            buckets = [
                str(bucket) for (bucket,) in links.select("bucket").distinct().collect()
            ]
            bucket_filter = f"bucket IN ({', '.join(buckets) or 'NULL'})"
            with cached(
                seen_table.unseen(links, ["src", "dst"], bucket_filter)
            ) as new_links:
                if not holds(degrees_table, progress):
                    deltas = _aggregate_in_degrees(
                        _to_in_degree_deltas(links, 0).union(
                            _to_in_degree_deltas(new_links, 1)
                        )
                    )
                    degrees_table.append(deltas, progress, reduce=_aggregate_in_degrees)
                seen_table.append(new_links.select("bucket", "dst", "src"), progress)

    lines = _read_line_stream(spark, source, source_format)
    run(
        "degrees",
        foreach_batch_idempotent(lines, seen_table, process_batch),
        checkpoint,
        interval,
    )


def read_in_degrees(spark: SparkSession, path: str) -> DataFrame:
    """Read each page's current in-degree from the table written by ``stream_in_degrees``."""
    return _aggregate_in_degrees(StoredTable(spark, path).read())
