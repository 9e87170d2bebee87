"""File source for Structured Streaming."""

from pyspark.sql import DataFrame, SparkSession

from gaugeline.sources.files import Folder, require_input

# Approximate micro-batch size when processing a backlog. Limits the work lost on interruption.
BATCH_BYTES = 2**38


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    in_order: bool = False,
) -> DataFrame:
    """Stream a single file, or all existing and newly arriving files in a folder.

    A backlog is split into micro-batches by file modification time, which may not match row order.
    Order-sensitive jobs should set ``in_order`` to read all available files in one micro-batch.
    """
    source = Folder(spark, require_input(spark, path))
    # By default, Spark skips newly arrived files whose modification time is over a week old.
    options = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}
    if not in_order:
        options["maxBytesPerTrigger"] = str(BATCH_BYTES)
    # The file source only accepts folders and glob patterns, so match a single file with a glob.
    parent, sep, name = source.path.rpartition("/")
    location = f"{parent}{sep}{{{name}}}" if source.is_file() else source.path
    return (
        spark.readStream.format(file_format)
        .schema(schema)
        .options(**options)
        .load(location)
    )
