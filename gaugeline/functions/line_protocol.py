"""Helpers for the time-series line protocol: ``measurement,tag=value field=1.5 1420070400``."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, concat_ws, lit, replace

# Characters to backslash-escape in measurements, and in tags and field keys, respectively.
MEASUREMENT_SPECIALS = ", "
NAME_SPECIALS = ",= "


def _escape(text: Column, special_chars: str) -> Column:
    for char in special_chars:
        text = replace(text, lit(char), lit(f"\\{char}"))
    return text


def unescape(text: Column, special_chars: str) -> Column:
    """Remove the backslashes that escape ``special_chars``."""
    for char in special_chars:
        text = replace(text, lit(f"\\{char}"), lit(char))
    return text


def _format_key_value(key: str, value: Column) -> Column:
    escaped_key = re.sub(f"[{NAME_SPECIALS}]", r"\\\g<0>", key)
    return concat(lit(f"{escaped_key}="), value)


def series_key(measurement: str, tags: Sequence[str]) -> Column:
    """Build the series key from the measurement and its non-null tags, sorted by tag key."""
    tag_pairs = [
        _format_key_value(tag, _escape(col(tag), NAME_SPECIALS)) for tag in sorted(tags)
    ]
    return concat_ws(",", _escape(col(measurement), MEASUREMENT_SPECIALS), *tag_pairs)


def format_field_set(fields: Sequence[str]) -> Column:
    """Format the non-null fields so that their numeric values round-trip exactly."""
    return concat_ws(
        ",", *[_format_key_value(name, col(name).cast("string")) for name in fields]
    )
