"""Parse a line-protocol dump into a write log.

The input has ``line_text`` and a ``row_id`` in load order. Tags and fields become columns, so
their names must be plain identifiers. Field values are numeric, with an optional integer suffix.
"""

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    get,
    isnotnull,
    lit,
    regexp_extract,
    regexp_extract_all,
    split,
    timestamp_seconds,
    when,
)

from gaugeline.functions import cells
from gaugeline.functions.line_protocol import (
    MEASUREMENT_SPECIALS,
    NAME_SPECIALS,
    unescape,
)
from gaugeline.operators.columns import with_columns_evaluated_once

# Each tag or field name becomes a column, so dumps with more than this many of either are rejected.
MAX_COLUMNS = 10_000

# Column names reserved by the store.
_RESERVED = "measurement|point_time|write_id|written_at|field_name|field_value|period"
_NAME = rf"(?!(?i:{_RESERVED})=)[A-Za-z][A-Za-z0-9_]*+"
_MEASUREMENT = r"(?:[^\\, ]++|\\.)++"
_TAG = rf",({_NAME})=((?:[^\\,= ]++|\\.)++)"
_FIELD = rf"({_NAME})=({cells.NUMBER})[iu]?"
# Epoch seconds for the start of year 1 and the end of year 9999.
_FIRST_SECOND = -62_135_596_800
_LAST_SECOND = 253_402_300_799


def _extract_all(column: str, pattern: str, group: int) -> Column:
    return regexp_extract_all(column, lit(pattern), group)


def parse_lines(lines: DataFrame, ticks_per_second: int = 1) -> DataFrame:
    """Parse lines, skipping comments and blanks, and set ``reject_reason`` on invalid ones.

    Only invalid lines retain their raw text.
    """
    data_lines = lines.filter(f"NOT {cells.matches('line_text', r'(?s)#.*+|[ \t]*+')}")
    series_key = regexp_extract("line_text", r"(?s)^(?:[^\\ ]++|\\.)*+", 0)
    keyed = with_columns_evaluated_once(data_lines.drop("file_id"), _key=series_key)
    sections = split(expr("trim(substr(line_text, length(_key) + 1))"), " +", 2)
    split_lines = with_columns_evaluated_once(
        keyed, _fields=get(sections, 0), _ticks=get(sections, 1)
    )
    measurement = regexp_extract("_key", f"(?s)^{_MEASUREMENT}", 0)
    tag_pattern = f"(?s)(?:^{_MEASUREMENT}|\\G){_TAG}"
    ticks = cells.integer("_ticks", "bigint")
    parsed = with_columns_evaluated_once(
        split_lines,
        _measurement=unescape(measurement, MEASUREMENT_SPECIALS),
        _tag_names=_extract_all("_key", tag_pattern, 1),
        _tag_values=_extract_all("_key", tag_pattern, 2),
        _field_names=_extract_all("_fields", _FIELD, 1),
        _field_values=_extract_all("_fields", _FIELD, 2).cast("array<double>"),
        _second=floor(ticks.cast("decimal(19)") / ticks_per_second).cast("long"),
    )
    reject_conditions = {
        "no fields": "NOT contains(_fields, '=')",
        "bad series key": f"NOT {cells.matches('_key', f'(?s){_MEASUREMENT}(?:{_TAG})*+')}",
        "bad fields": f"""NOT {cells.matches("_fields", f"{_FIELD}(?:,{_FIELD})*+")}
            OR NOT forall(_field_values, number -> {cells.is_finite("number")})""",
        "bad time": f"(_second BETWEEN {_FIRST_SECOND} AND {_LAST_SECOND}) IS NOT TRUE",
    }
    validated = with_columns_evaluated_once(
        parsed, reject_reason=cells.first_failed_check(reject_conditions)
    )
    rejected_text = when(isnotnull("reject_reason"), col("line_text"))
    return validated.withColumn("line_text", rejected_text).drop(
        "_key", "_fields", "_ticks"
    )


def _collect_distinct_names(valid_lines: DataFrame, column: str) -> list[str]:
    name_rows = (
        valid_lines.select(explode(column)).distinct().limit(MAX_COLUMNS + 1).collect()
    )
    if len(name_rows) > MAX_COLUMNS:
        raise ValueError(f"The dump names more than {MAX_COLUMNS} tags or fields")
    return sorted(name for (name,) in name_rows)


def to_write_log(parsed_lines: DataFrame) -> DataFrame:
    """Convert valid lines to a write log with one column per distinct tag and field."""
    valid_lines = parsed_lines.filter("reject_reason IS NULL")
    tags = _collect_distinct_names(valid_lines, "_tag_names")
    fields = _collect_distinct_names(valid_lines, "_field_names")
    name_counts = Counter(name.lower() for name in tags + fields)
    if ambiguous := [name for name, count in name_counts.items() if count > 1]:
        raise ValueError(
            f"These names stand for more than one tag or field: {ambiguous}"
        )

    def get_value(kind: str, name: str) -> Column:
        return expr(
            f"get(_{kind}_values, int(array_position(_{kind}_names, '{name}')) - 1)"
        )

    return valid_lines.select(
        col("row_id").alias("write_id"),
        col("_measurement").alias("measurement"),
        *[unescape(get_value("tag", name), NAME_SPECIALS).alias(name) for name in tags],
        timestamp_seconds("_second").alias("point_time"),
        *[get_value("field", name).alias(name) for name in fields],
    )
