"""Parsing and validation of climate CSV downloads.

A file has an optional preamble, a header whose first cell is ``time``, then data lines. The input
has one row per line: ``file_id``, ``line_no``, ``station`` and ``line_text``. A data line contains
a UTC timestamp, temperature and precipitation, mapped by position.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, size

from gaugeline.functions import cells, clock
from gaugeline.operators.columns import with_columns_evaluated_once
from gaugeline.operators.joins import ROW_BYTES, salted_lookup_join
from gaugeline.workspace import materialize_and_count

MEASUREMENT = "climate"
FIELDS = ("temperature_c", "precipitation_mm")

_VALUE_COLUMNS = ("point_time", *FIELDS)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Replace ``line_text`` with its three values, ``is_header``, ``is_empty`` and ``is_valid``.

    Lines are validated independently, so a file can be parsed across any number of tasks. Valid
    cells never contain commas, so a simple split is sufficient.
    """
    split_lines = lines.selectExpr(
        "*",
        """substring_index(line_text, ',', 1) IN ('time', '"time"') AS is_header""",
        "line_text = '' AS is_empty",
        "split(line_text, ',', 4) AS _cells",
    )
    raw_values = {
        name: cells.strip_quotes(f"get(_cells, {index})")
        for index, name in enumerate(_VALUE_COLUMNS)
    }
    parsed = with_columns_evaluated_once(
        split_lines.withColumns(raw_values),
        _cells=size("_cells"),
        point_time=cells.iso_minute_time("point_time"),
        **{field: cells.decimal(field) for field in FIELDS},
    )
    is_valid = " AND ".join(
        ["_cells = 3", *(f"{name} IS NOT NULL" for name in _VALUE_COLUMNS)]
    )
    return parsed.withColumn("is_valid", expr(is_valid)).drop("line_text", "_cells")


def audit_files(parsed: DataFrame) -> DataFrame:
    """Report each file's header line number, invalid data line count and ``status``.

    The status is ``no_header``, ``bad_lines`` or ``ok``. ``file_path`` is preserved if present.
    """
    headers, file_count = materialize_and_count(
        parsed.filter("is_header")
        .groupBy("file_id")
        .agg(expr("min(line_no) AS header_line"))
    )
    is_data = "line_no > header_line AND NOT is_empty"
    is_bad = f"{is_data} AND NOT is_valid"
    file_columns = [name for name in ("file_id", "file_path") if name in parsed.columns]
    counts = (
        salted_lookup_join(
            parsed, headers, ["file_id"], "line_no", "left", file_count * ROW_BYTES
        )
        .groupBy(*file_columns, "header_line")
        .agg(
            expr(f"count_if({is_data}) AS data_lines"),
            expr(f"count_if({is_bad}) AS bad_lines"),
            expr(f"min(line_no) FILTER (WHERE {is_bad}) AS first_bad_line"),
        )
    )
    status_expr = """
        CASE WHEN header_line IS NULL THEN 'no_header' WHEN bad_lines > 0 THEN 'bad_lines'
            ELSE 'ok' END AS status"""
    return counts.selectExpr(
        *file_columns,
        status_expr,
        "header_line",
        "data_lines",
        "bad_lines",
        "first_bad_line",
    )


def extract_valid_file_points(
    parsed: DataFrame, audit: DataFrame, file_count: int
) -> DataFrame:
    """Extract the points from the ``file_count`` files that passed the audit.

    Deduplicates by station and second, keeping the highest ``file_id``, then ``line_no``.
    """
    valid_files = audit.filter("status = 'ok'").select("file_id", "header_line")
    joined = salted_lookup_join(
        parsed, valid_files, ["file_id"], "line_no", "inner", file_count * ROW_BYTES
    )
    truncated_time = clock.window_start("point_time", clock.SECOND).alias("point_time")
    return (
        joined.filter("line_no > header_line AND is_valid")
        .groupBy(truncated_time, "station")
        .agg(
            expr(
                f"max_by(struct({', '.join(FIELDS)}), struct(file_id, line_no)) AS last"
            )
        )
        .select(
            lit(MEASUREMENT).alias("measurement"), "station", "point_time", "last.*"
        )
    )
