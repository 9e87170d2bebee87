"""UTC time arithmetic that does not depend on the session's time zone.

Windows are half-open and aligned to 1970-01-01 00:00 UTC. A window width is a ``timedelta``, or a
SQL expression in seconds if it varies by row.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
QUARTER_HOUR = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)
CALENDAR_PERIODS = ("day", "month", "year")

Width = timedelta | str


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.replace(tzinfo=UTC) if dt.tzinfo is None else dt.astimezone(UTC)


def floor_time(dt: datetime, width: timedelta) -> datetime:
    """Return the last window boundary at or before ``dt``."""
    return as_utc(dt) - (as_utc(dt) - EPOCH) % width


def ceil_time(dt: datetime, width: timedelta) -> datetime:
    """Return the first window boundary at or after ``dt``."""
    return as_utc(dt) + (EPOCH - as_utc(dt)) % width


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def _timestamp_sql(dt: datetime) -> str:
    return f"timestamp_micros({to_micros(as_utc(dt) - EPOCH)}L)"


def _width_micros_sql(width: Width) -> str:
    if isinstance(width, str):
        return f"(bigint({width}) * {to_micros(SECOND)})"
    if width <= timedelta(0):
        raise ValueError(f"A window must be wider than zero, not {width}")
    return f"{to_micros(width)}L"


def _window_start_micros_sql(time_col: str, width: Width) -> str:
    return f"(unix_micros({time_col}) - pmod(unix_micros({time_col}), {_width_micros_sql(width)}))"


def _number(time_col: str, width: Width) -> str:
    return (
        f"({_window_start_micros_sql(time_col, width)} div {_width_micros_sql(width)})"
    )


def _utc_date_sql(time_col: str, period: str) -> str:
    if period not in CALENDAR_PERIODS:
        raise ValueError(
            f"The period must be one of {CALENDAR_PERIODS}, not {period!r}"
        )
    date_sql = f"date_from_unix_date(int({_number(time_col, DAY)}))"
    return date_sql if period == "day" else f"trunc({date_sql}, '{period}')"


def timestamp_literal(dt: datetime) -> Column:
    """Return ``dt`` as a timestamp literal."""
    return expr(_timestamp_sql(dt))


def shift_time(time_col: str, offset: timedelta) -> Column:
    return expr(f"timestamp_micros(unix_micros({time_col}) + {to_micros(offset)}L)")


def window_index(time_col: str, width: Width) -> Column:
    """Return the index of the window containing ``time_col``, counted from the epoch."""
    return expr(_number(time_col, width))


def window_start_from_index(index_col: str, width: Width) -> Column:
    """Return the start of the window with the given index (the inverse of ``window_index``)."""
    return expr(f"timestamp_micros(({index_col}) * {_width_micros_sql(width)})")


def window_start(time_col: str, width: Width) -> Column:
    return expr(f"timestamp_micros({_window_start_micros_sql(time_col, width)})")


def window_end(time_col: str, width: Width) -> Column:
    return expr(
        f"timestamp_micros({_window_start_micros_sql(time_col, width)} + {_width_micros_sql(width)})"
    )


def slot_of_day(time_col: str, width: timedelta) -> Column:
    """Return the zero-based window index within the UTC day, e.g. the hour for hourly windows."""
    return expr(f"int(pmod({_number(time_col, width)}, {DAY // width}))")


def utc_date(time_col: str, period: str = "day") -> Column:
    """Truncate ``time_col`` to its UTC day, month or year, as a date."""
    return expr(_utc_date_sql(time_col, period))


def period_start(time_col: str, period: str) -> Column:
    """Truncate ``time_col`` to its UTC day, month or year, as a timestamp."""
    return window_start_from_index(f"unix_date({_utc_date_sql(time_col, period)})", DAY)


def in_range(time_col: str, start: datetime | None, stop: datetime | None) -> Column:
    """Check whether ``start <= time_col < stop``. ``None`` leaves that side unbounded."""
    bounds = {">=": start, "<": stop}
    predicates = [
        f"{time_col} {op} {_timestamp_sql(dt)}"
        for op, dt in bounds.items()
        if dt is not None
    ]
    return expr(" AND ".join(predicates) or "true")
