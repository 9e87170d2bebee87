"""Readers for CSV and other text files. A path may be a single file or a directory tree.

Where order matters, files are sorted by path, so date-stamped names load oldest first and the
result never depends on modification times. Readers raise an error if Spark would silently skip a
CSV file.
"""

import os
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    col,
    concat_ws,
    count,
    dense_rank,
    element_at,
    from_csv,
    lit,
    md5,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    shiftright,
    split,
    url_decode,
    when,
    xxhash64,
)

from gaugeline.functions import cells
from gaugeline.operators.joins import ROW_BYTES, salted_lookup_join
from gaugeline.sources.files import Folder, require_input
from gaugeline.workspace import materialize_with_metrics, stage

_CSV_NAME = r"(?i)\.csv(\.\w+)?$"
# Checksums, resource forks and uncommitted Spark output, which are intentionally hidden.
_NON_DATA_PATH_PATTERN = r"\.crc$|/\._[^/]*$|/_temporary/"
# 64-bit hashes are summed in three chunks, since summing longs is much faster than decimals.
_PIECE_BITS = 21


def _require_all_visible(spark: SparkSession, path: str) -> None:
    for file in Folder(spark, path).hidden_files():
        if re.search(_CSV_NAME, file) and not re.search(_NON_DATA_PATH_PATTERN, file):
            raise ValueError(
                f"Spark would skip {file}: no name in it may start with _ or a dot"
            )
    if spark._jvm.System.getProperty("sun.jnu.encoding") != "UTF-8":
        for folder, _, filenames in os.walk(path):
            if filenames and not "".join([folder, *filenames]).isascii():
                raise ValueError(
                    f"Java sees the files in {folder} only under a UTF-8 locale"
                )


def _reader(spark: SparkSession, path: str) -> DataFrameReader:
    _require_all_visible(spark, require_input(spark, path))
    return spark.read.options(recursiveFileLookup="true", path=str(path))


def _with_scan_metadata(
    scan_df: DataFrame, file_paths: Sequence[str] | None = None
) -> DataFrame:
    """Add ``file_path`` and the ordering columns used by ``_with_line_numbers`` to a file scan.

    ``file_paths`` restricts the scan to those ``file_path`` values. Other files are not opened.
    """
    file_path = col("_metadata.file_path")
    return (
        scan_df if file_paths is None else scan_df.filter(file_path.isin(*file_paths))
    ).select(
        "*",
        file_path,
        col("_metadata.file_block_start").alias("_split"),
        monotonically_increasing_id().alias("_serial"),
    )


def _with_line_numbers(scan_df: DataFrame) -> DataFrame:
    """Number the rows from ``_with_scan_metadata`` within each file and across all files.

    Adds 1-based ``file_id``, ``line_no`` and ``row_id``. Files are still read in parallel splits:
    only the row counts are sorted, one row per split.
    """
    scan_df = stage(scan_df)
    split_keys = ["file_path", "_split"]
    split_stats_df = scan_df.groupBy(*split_keys).agg(
        count("*").alias("size"), F.max("_serial").alias("last")
    )
    global_window = Window.orderBy(*split_keys)
    file_window = Window.partitionBy("file_path").orderBy("_split")
    offsets_df = split_stats_df.select(
        *split_keys,
        dense_rank().over(Window.orderBy("file_path")).cast("long").alias("file_id"),
        (F.sum("size").over(file_window) - col("last")).alias("line_no"),
        (F.sum("size").over(global_window) - col("last")).alias("row_id"),
    )
    offsets_df, metrics = materialize_with_metrics(
        offsets_df, bytes=f"sum(octet_length(file_path) + {ROW_BYTES})"
    )
    position_cols = {name: col(name) + col("_serial") for name in ("line_no", "row_id")}
    joined_df = salted_lookup_join(
        scan_df, offsets_df, split_keys, "_serial", lookup_bytes=metrics["bytes"]
    )
    return joined_df.withColumns(position_cols).drop("_split", "_serial")


def _path_part(index: int) -> Column:
    segment = element_at(split("file_path", "/"), index)
    return url_decode(replace(segment, lit("+"), lit("%2B")))


def file_stem() -> Column:
    """Return the file name from ``file_path``, without ``.csv`` or any compression suffix."""
    return regexp_replace(_path_part(-1), _CSV_NAME, "")


def parent_folder() -> Column:
    """Return the name of the parent directory of ``file_path``."""
    return _path_part(-2)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line as ``line_text``, with its ``file_path``."""
    lines_df = _reader(spark, path).load(format="text")
    return lines_df.select("_metadata.file_path", col("value").alias("line_text"))


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines as ``line_text``, with ``file_path``, ``file_id``, ``line_no`` and ``row_id``."""
    return _with_line_numbers(
        _with_scan_metadata(
            _reader(spark, path).load(format="text", schema="line_text string")
        )
    )


def _header_cells(
    spark: SparkSession, path: str, file_paths: Sequence[str] | None, expected: str = ""
) -> DataFrame:
    """Parse the first non-blank line of each ``file_path`` into a ``cells`` array.

    Selecting the first line requires a sort, so lines without the ``expected`` text are first
    collapsed to one row per file. If any file starts with such a line, fall back to searching all
    lines.
    """
    first_splits_df = (
        _reader(spark, path)
        .load(format="text")
        .filter("_metadata.file_block_start = 0")
    )
    lines_df = _with_scan_metadata(first_splits_df, file_paths).filter(
        "trim(value) != ''"
    )
    if expected:
        header_candidate = when(col("value").contains(expected), col("value")).alias(
            "value"
        )
        lines_df = lines_df.groupBy("file_path", header_candidate).agg(
            F.min("_serial").alias("_serial")
        )
    headers_df, metrics = materialize_with_metrics(
        lines_df.groupBy("file_path").agg(min_by("value", "_serial").alias("value")),
        cells="coalesce(max(size(split(value, ','))), 1)",
        unexpected="count_if(value IS NULL)",
    )
    if metrics["unexpected"]:
        return _header_cells(spark, path, file_paths)
    parsed_header = from_csv("value", _text_columns(metrics["cells"]), {"escape": '"'})
    return headers_df.withColumn("row", parsed_header).selectExpr(
        "file_path", "array(row.*) AS cells"
    )


def _text_columns(num_columns: int) -> str:
    return ", ".join(f"_c{position} string" for position in range(1, num_columns + 1))


def read_csv_by_header(
    spark: SparkSession,
    path: str,
    column_mapping: Mapping[str, str],
    multi_line: bool = False,
    file_paths: Sequence[str] | None = None,
) -> DataFrame:
    """Read the CSV columns mapped by ``{header: column name}`` as strings, with line numbers.

    Columns are resolved from each file's own header, so files may have any number of columns in
    any order. The parser prunes unused columns. ``multi_line`` allows line breaks in quoted fields
    of data rows, but makes files non-splittable. ``file_paths`` restricts the read to those
    ``file_path`` values.
    """
    positions = {
        name: array_position("cells", header) for header, name in column_mapping.items()
    }
    missing_headers = array_except(lit(list(column_mapping)), "cells")
    headers_df = _header_cells(
        spark, path, file_paths, expected=max(column_mapping, key=len)
    )
    layouts_df, metrics = materialize_with_metrics(
        headers_df.withColumns({**positions, "_missing": missing_headers}),
        size=f"sum(octet_length(file_path) + {ROW_BYTES + 8 * len(column_mapping)})",
        layouts=f"collect_set(array({', '.join(positions)}))",
        lacking="min(if(size(_missing) > 0, file_path || ' lacks ' || to_json(_missing), NULL))",
    )
    if metrics["lacking"]:
        raise ValueError(metrics["lacking"])
    used_positions = sorted(
        {position for layout in metrics["layouts"] for position in layout}
    ) or [1]
    raw_df = _reader(spark, path).load(
        format="csv",
        schema=_text_columns(used_positions[-1]),
        escape='"',
        multiLine=multi_line,
    )
    layouts_df = layouts_df.select("file_path", *positions)
    joined_df = salted_lookup_join(
        _with_scan_metadata(raw_df, file_paths),
        layouts_df,
        ["file_path"],
        "_serial",
        "inner",
        metrics["size"],
    )
    when_clauses = " ".join(
        f"WHEN {position} THEN _c{position}" for position in used_positions
    )
    select_exprs = [f"CASE {name} {when_clauses} END AS {name}" for name in positions]
    numbered_df = _with_line_numbers(
        joined_df.selectExpr("file_path", "_split", "_serial", *select_exprs)
    )
    return numbered_df.filter("line_no > 1").select(
        "row_id", "file_path", "line_no", *positions
    )


def read_citation_files(
    spark: SparkSession, path: str, separator: str = ","
) -> DataFrame:
    """Read two-column citation files. Malformed IDs become null; ``#`` starts a comment line.

    A file's first line is treated as a header only if neither field parses as an ID.
    """
    raw_df = _reader(spark, path).load(
        format="csv",
        schema="citing_text string, cited_text string",
        sep=separator,
        comment="#",
    )
    id_cols = {
        f"{prefix}_id": cells.integer(f"{prefix}_text", "bigint")
        for prefix in ("citing", "cited")
    }
    citations_df = (
        _with_line_numbers(_with_scan_metadata(raw_df))
        .drop("file_id")
        .withColumns(id_cols)
    )
    return citations_df.filter(
        "line_no > 1 OR coalesce(citing_id, cited_id) IS NOT NULL"
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List ``file_path``, ``file_size`` and ``file_modification_time`` without opening any file."""
    files_df = _reader(spark, path).load(format="binaryFile").select("_metadata.*")
    return files_df.select("file_path", "file_size", "file_modification_time")


def _exact_sum(column: Column) -> Column:
    """Sum 64-bit integers as a decimal. The per-chunk sums handle 2^42 rows without overflow."""
    low, middle, high = (shiftright(column, index * _PIECE_BITS) for index in range(3))
    base = 2**_PIECE_BITS
    total = F.sum(high).cast("decimal(20)")
    for chunk in (middle, low):
        total = total * base + F.sum(chunk.bitwiseAND(base - 1))
    return total


def aggregate_digest(*columns: Column | str) -> Column:
    """Compute an aggregate digest of ``columns`` that is independent of row order."""
    hash_sums = (_exact_sum(xxhash64(lit(seed), *columns)) for seed in (1, 2))
    return md5(concat_ws(" ", *hash_sums))


def content_digests(
    spark: SparkSession, path: str, file_paths: Sequence[str]
) -> DataFrame:
    """Compute a content ``digest`` per ``file_path``, independent of line order and input splits."""
    lines_df = _with_scan_metadata(_reader(spark, path).load(format="text"), file_paths)
    return lines_df.groupBy("file_path").agg(aggregate_digest("value").alias("digest"))
