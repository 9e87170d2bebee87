"""Strict parsers for string cells. Each returns null for invalid input.

Spark's casts are too lenient for validation: they accept ``NaN``, ``1.5d`` or a bare year. The
whole cell must therefore match a regex first, and the cast then validates ranges and dates.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit

_YEAR = r"(?!0000)[0-9]{4}"
_DATE = rf"{_YEAR}-[0-9]{{2}}-[0-9]{{2}}"
_HOUR = r"(?:[01][0-9]|2[0-3])"
_MINUTE_OR_SECOND = r"[0-5][0-9]"
_MILLIS = r"\.[0-9]{3}"

INTEGER = r" *+[+-]?[0-9]++ *+"
NUMBER = r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
DECIMAL = rf" *+{NUMBER} *+"
# Fast path for typical decimals, which are too short to overflow.
SHORT_DECIMAL = r"-?[0-9]{1,18}+(?:\.[0-9]++)?"
ISO_MINUTE = rf"{_DATE}T{_HOUR}:{_MINUTE_OR_SECOND}"
ISO_TIME = rf"{ISO_MINUTE}:{_MINUTE_OR_SECOND}(?:{_MILLIS})?"
OFFSET_TIME = rf"{_DATE} {_HOUR}:{_MINUTE_OR_SECOND}:{_MINUTE_OR_SECOND}{_MILLIS} [+-]{_HOUR}{_MINUTE_OR_SECOND}"
MONTH_FIRST_TIME = (
    rf"([0-9]{{1,2}})/([0-9]{{1,2}})/({_YEAR}) ((?:{_HOUR}|[0-9]):{_MINUTE_OR_SECOND})"
)


def matches(cell: str, pattern: str) -> str:
    """Build a SQL predicate for a full match of ``pattern``. A trailing newline does not match."""
    return rf"regexp_like({cell}, r'^(?:{pattern})\z')"


def is_finite(number: str) -> str:
    """Build a SQL predicate that excludes NaN and infinity. Spark orders NaN above infinity."""
    return f"abs({number}) < double('infinity')"


def _convert_first_match(cell: str, conversions: Mapping[str, str]) -> Column:
    cases = [
        f"WHEN {matches(cell, pattern)} THEN {sql}"
        for pattern, sql in conversions.items()
    ]
    return expr(f"CASE {' '.join(cases)} END")


def _utc_timestamp_sql(text: str) -> str:
    return f"try_cast({text} || 'Z' AS timestamp)"


def null_if_empty(cell: str) -> Column:
    return expr(f"if({cell} != '', {cell}, NULL)")


def text_or_default(cell: str, default: str) -> Column:
    """Return the cell unchanged, or ``default`` if it is null or empty."""
    return coalesce(null_if_empty(cell), lit(default))


def is_true(cell: str) -> Column:
    """Check whether the cell equals ``true``, ignoring case. The result is never null."""
    return expr(f"{matches(cell, '(?i)true')} <=> true")


def integer(cell: str, kind: str = "int") -> Column:
    """Parse an integer of SQL type ``kind``, allowing a sign and surrounding spaces."""
    return _convert_first_match(cell, {INTEGER: f"try_cast({cell} AS {kind})"})


def decimal(cell: str) -> Column:
    """Parse a finite double, allowing a sign, decimal point, exponent and surrounding spaces."""
    cast_sql = f"try_cast({cell} AS double)"
    finite_cast_sql = f"if({is_finite(cast_sql)}, {cast_sql}, NULL)"
    return _convert_first_match(
        cell, {SHORT_DECIMAL: cast_sql, DECIMAL: finite_cast_sql}
    )


def iso_time(cell: str) -> Column:
    """Parse a UTC timestamp in ``yyyy-MM-ddTHH:mm:ss[.SSS]`` format."""
    return _convert_first_match(cell, {ISO_TIME: _utc_timestamp_sql(cell)})


def iso_minute_time(cell: str) -> Column:
    """Parse a UTC timestamp in ``yyyy-MM-ddTHH:mm[:ss[.SSS]]`` format."""
    return _convert_first_match(
        cell,
        {
            ISO_MINUTE: _utc_timestamp_sql(f"{cell} || ':00'"),
            ISO_TIME: _utc_timestamp_sql(cell),
        },
    )


def offset_time(cell: str) -> Column:
    """Parse a timestamp in ``yyyy-MM-dd HH:mm:ss.SSS +hhmm`` format."""
    local_time = _utc_timestamp_sql(f"left({cell}, 23)")
    sign = f"if(substr({cell}, 25, 1) = '-', -1, 1)"
    offset_minutes = (
        f"(bigint(substr({cell}, 26, 2)) * 60 + bigint(substr({cell}, 28, 2)))"
    )
    utc_time = f"timestamp_micros(unix_micros({local_time}) - {sign} * {offset_minutes} * 60000000)"
    return _convert_first_match(cell, {OFFSET_TIME: utc_time})


def month_first_time(cell: str) -> Column:
    """Parse a UTC timestamp in ``M/d/yyyy H:mm`` format, with or without leading zeros."""
    year_first = f"regexp_replace({cell}, r'{MONTH_FIRST_TIME}', '$3-$1-$2 $4:00')"
    return _convert_first_match(
        cell, {MONTH_FIRST_TIME: _utc_timestamp_sql(year_first)}
    )


def strip_quotes(cell: str) -> Column:
    """Remove the enclosing double quotes from a CSV cell, if present."""
    return expr(
        f"""if({cell} LIKE '"%"', substr({cell}, 2, length({cell}) - 2), {cell})"""
    )


def first_failed_check(checks: Mapping[str, str]) -> Column:
    """Return the name of the first check whose SQL failure condition is true, otherwise null."""
    cases = [
        f"WHEN {condition} THEN '{reason}'" for reason, condition in checks.items()
    ]
    return expr(f"CASE {' '.join(cases)} END")
