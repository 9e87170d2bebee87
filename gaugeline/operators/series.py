"""The time-series data model.

* A *point* is a wide row: ``measurement``, string columns (its tags), ``point_time`` in whole
  seconds, and double columns (its fields). Measurement, tags and time identify it.
* A *write* is a point with a ``write_id``. Per field, the last write with a finite value holds.
* A *record* is one field of a point: ``field_name`` and ``field_value``.
* A *series* is the records that share measurement, tags and field.

Columns whose names start with an underscore are bookkeeping, neither tags nor fields.
"""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    lit,
    max_by,
    min_by,
    struct,
    unix_seconds,
    when,
)

from gaugeline.functions.cells import is_finite
from gaugeline.functions.clock import in_range
from gaugeline.functions.line_protocol import format_field_set, series_key
from gaugeline.workspace import stage


def _columns_of_type(rows: DataFrame, type_name: str) -> list[str]:
    return [
        name
        for name, kind in rows.dtypes
        if kind == type_name and not name.startswith("_")
    ]


def tag_columns(rows: DataFrame) -> list[str]:
    return [
        c
        for c in _columns_of_type(rows, "string")
        if c not in ("measurement", "field_name")
    ]


def field_columns(points: DataFrame) -> list[str]:
    return _columns_of_type(points, "double")


def point_key_columns(points: DataFrame) -> list[str]:
    return ["measurement", *tag_columns(points), "point_time"]


def series_key_columns(rows: DataFrame) -> list[str]:
    return ["measurement", *tag_columns(rows), "field_name"]


def is_set(field: str) -> Column:
    """Whether a row carries a usable value of ``field``."""
    return expr(is_finite(f"`{field}`"))


def write_id_if_set(field: str) -> Column:
    """The write's id if it sets ``field``, else null, which aggregates skip."""
    return when(is_set(field), col("write_id"))


def _last_value(field: str) -> Column:
    return max_by(field, write_id_if_set(field))


def compact_points(rows: DataFrame) -> DataFrame:
    """Compact a write log to one row per point. Rows without a ``write_id`` are points already."""
    if "write_id" not in rows.columns:
        return rows
    latest = [_last_value(name).alias(name) for name in field_columns(rows)]
    return rows.groupBy(*point_key_columns(rows)).agg(*latest)


def _version_column(field: str) -> str:
    return f"_{field}_write_id"


def with_field_versions(points: DataFrame, write_id: Column) -> DataFrame:
    """Note ``write_id`` as the version of every field that is set."""
    fields = field_columns(points)
    return points.withColumns(
        {_version_column(name): when(is_set(name), write_id) for name in fields}
    )


def compact_with_versions(writes: DataFrame) -> DataFrame:
    """Compact writes, remembering which write set each field, so more can merge in any order."""
    fields = field_columns(writes)
    return writes.groupBy(*point_key_columns(writes)).agg(
        *[_last_value(name).alias(name) for name in fields],
        *[F.max(write_id_if_set(name)).alias(_version_column(name)) for name in fields],
        F.max("write_id").alias("_last_write_id"),
    )


def with_load_id(points: DataFrame, load_id: int) -> DataFrame:
    """Mark points as first and last written by this load. Later loads have greater ids."""
    load = lit(load_id).cast("long")
    return points.withColumns({"_first_load": load, "_last_load": load})


def merge_points(stored: DataFrame, new: DataFrame, new_wins_ties: bool) -> DataFrame:
    """Merge versioned points. Per field the greater version wins; a missing value erases nothing.

    Either side may have tags, fields and bookkeeping columns that the other lacks.
    """
    unversioned = [
        name
        for name in field_columns(stored)
        if _version_column(name) not in stored.columns
    ]
    if unversioned:
        raise ValueError(
            f"The target is no raw store: it has no versions of {unversioned}"
        )
    both = stored.withColumn("_is_new", lit(False)).unionByName(
        new.withColumn("_is_new", lit(True)), allowMissingColumns=True
    )
    fields = field_columns(both)
    favoured = f"int(_is_new = {new_wins_ties})"
    bookkeeping = {
        "_first_load": min_by("_first_load", "_is_new"),
        "_last_load": F.max("_last_load"),
        "_last_write_id": F.max("_last_write_id"),
    }
    ranks = {
        name: expr(f"2BD * `{_version_column(name)}` + {favoured}") for name in fields
    }
    return both.groupBy(*point_key_columns(both)).agg(
        *[max_by(name, ranks[name]).alias(name) for name in fields],
        *[F.max(_version_column(name)).alias(_version_column(name)) for name in fields],
        *[
            bookkeeping[name].alias(name)
            for name in both.columns
            if name in bookkeeping
        ],
    )


def filter_rows(
    rows: DataFrame,
    measurement: str | None = None,
    start: datetime | None = None,
    stop: datetime | None = None,
) -> DataFrame:
    """The writes, points or records of a measurement and a half-open time range."""
    rows = rows.filter(in_range("point_time", start, stop))
    if measurement is None:
        return rows
    # As a constant, the measurement drops out of every later grouping key and shuffle.
    name = lit(measurement)
    return rows.filter(col("measurement") == name).withColumn("measurement", name)


def current_values(rows: DataFrame, field: str | None = None) -> DataFrame:
    """What holds now of writes, points or records.

    One ``field`` comes as records. Without one, points stay wide, which is cheaper to aggregate.
    """
    if "field_name" in rows.columns:
        return rows if field is None else rows.filter(col("field_name") == field)
    if field is None:
        return compact_points(rows)
    if field not in field_columns(rows):
        raise ValueError(
            f"Unknown field {field!r}; the source has {field_columns(rows)}"
        )
    return compact_points(rows.filter(is_set(field))).select(
        *point_key_columns(rows),
        lit(field).alias("field_name"),
        col(field).alias("field_value"),
    )


def current_records(rows: DataFrame, field: str | None = None) -> DataFrame:
    """The records that hold now in writes, points or records, of one ``field`` or of all."""
    values = current_values(rows, field)
    if "field_name" in values.columns:
        return values
    identity = point_key_columns(values)
    fields = field_columns(values)
    records = values.unpivot(identity, fields, "field_name", "field_value")
    return records.filter("field_value IS NOT NULL")


def reusable_current_records(rows: DataFrame, field: str | None = None) -> DataFrame:
    """``current_records`` for work that reads them twice: a write log is compacted only once."""
    records = current_records(rows, field)
    return stage(records) if "write_id" in rows.columns else records


def aggregate_series(
    rows: DataFrame, groups: Sequence[Column | str], **figures: Callable[[str], Column]
) -> DataFrame:
    """Aggregate each series per ``groups``: its ``reading_count``, and ``figures`` of its field.

    Points are aggregated wide and turned into one row per field afterwards, so each point is
    grouped and shuffled once however many fields it has. A group without readings gives no row.
    """
    figures = {"reading_count": count, **figures}

    def aggregates(field: str) -> list[Column]:
        return [figure(field).alias(name) for name, figure in figures.items()]

    if "field_name" in rows.columns:
        return rows.groupBy(*series_key_columns(rows), *groups).agg(
            *aggregates("field_value")
        )
    fields = field_columns(rows)
    wide = rows.groupBy("measurement", *tag_columns(rows), *groups).agg(
        *[struct(*aggregates(field)).alias(field) for field in fields]
    )
    keys = [name for name in wide.columns if name not in fields]
    by_field = wide.unpivot(keys, fields, "field_name", "_figures")
    return by_field.select(*keys, "field_name", "_figures.*").filter(
        "reading_count > 0"
    )


def records_with_write_stats(writes: DataFrame) -> DataFrame:
    """The current records of a write log, with ``write_count`` and the winner's ``written_at``."""
    records = aggregate_series(
        writes,
        ["point_time"],
        reading_count=lambda field: count(write_id_if_set(field)),
        field_value=_last_value,
        written_at=lambda field: max_by("written_at", write_id_if_set(field)),
    )
    return records.withColumnRenamed("reading_count", "write_count")


def unpivot_writes(writes: DataFrame) -> DataFrame:
    """One record, with its ``write_id``, for every usable value written. Repeats stay."""
    ids = ["write_id", *point_key_columns(writes)]
    records = writes.unpivot(ids, field_columns(writes), "field_name", "field_value")
    return records.filter(is_set("field_value"))


def newest_written(rows: DataFrame) -> DataFrame:
    """Of writes or written records, each series' one with the greatest time, then write id."""

    def newest(field: str) -> Column:
        record = struct("point_time", "write_id", col(field).alias("field_value"))
        return F.max(when(is_set(field), record))

    found = aggregate_series(rows, [], newest=newest).filter("newest IS NOT NULL")
    return found.select(*series_key_columns(rows), "newest.*")


def latest_records(records: DataFrame) -> DataFrame:
    """The record with the greatest time in each series."""
    return records.groupBy(*series_key_columns(records)).agg(
        F.max("point_time").alias("point_time"),
        max_by("field_value", "point_time").alias("field_value"),
    )


def to_line_protocol(points: DataFrame) -> DataFrame:
    """One line-protocol line, ``line_text``, for every point that has a field."""
    fields = field_columns(points)
    keyed = points.filter(coalesce(*fields).isNotNull()).withColumns(
        {
            "series_key": series_key("measurement", tag_columns(points)),
            "epoch_seconds": unix_seconds("point_time"),
        }
    )
    line = concat_ws(
        " ", "series_key", format_field_set(fields), col("epoch_seconds").cast("string")
    )
    return keyed.select(
        *point_key_columns(points),
        "series_key",
        "epoch_seconds",
        line.alias("line_text"),
    )
