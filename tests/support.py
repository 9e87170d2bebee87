"""Helpers for building small inputs and comparing results."""

import importlib
import itertools
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from gaugeline.sources.catalog import SCHEMAS
from gaugeline.sources.files import Folder

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


class Result(NamedTuple):
    columns: list[str]
    rows: list[tuple]


def parametrize_queries(*queries):
    """Parametrize a test over the queries that populate its ``result`` fixture."""
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


def at(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def write_table(data_dir: Path, name: str, rows: Iterable[tuple | dict]) -> str:
    """Write a standard table from tuples in column order, or from dicts that may omit columns."""
    columns = [column.split() for column in SCHEMAS[name].split(",")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    data_dir.mkdir(parents=True, exist_ok=True)
    path = data_dir / f"{name}.parquet"
    pq.write_table(pa.Table.from_pylist(records, schema), path)
    return str(path)


def write_lines(path: Path, lines: Iterable[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


@contextmanager
def stopped_at_commit(number: int = 1) -> Iterator[None]:
    """Inject and expect a failure just before commit ``number``, after its data is written."""
    original_publish = Folder.publish
    commit_counter = itertools.count(1)

    def publish_or_fail(folder: Folder, staging_name: str, name: str) -> None:
        if next(commit_counter) == number:
            raise RuntimeError("stopped on purpose")
        original_publish(folder, staging_name, name)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(Folder, "publish", publish_or_fail)
        yield


def _plain(value):
    if isinstance(value, datetime):
        return (
            value.replace(tzinfo=UTC) if value.tzinfo is None else value.astimezone(UTC)
        )
    return value


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as sorted tuples, with timestamps normalized to UTC."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return sort_rows(tuple(map(_plain, row)) for row in zip(*columns))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by non-float values first, so that rounding errors cannot change the order."""

    def sort_key(row: tuple):
        exact_values = [value for value in row if not isinstance(value, float | None)]
        float_values = [value for value in row if isinstance(value, float)]
        return [type(value).__name__ for value in row], exact_values, float_values

    return sorted(rows, key=sort_key)


def _same(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected


def assert_rows_equal(
    actual: DataFrame | list[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance of 1e-9."""
    actual = (
        collect_rows(actual) if isinstance(actual, DataFrame) else sort_rows(actual)
    )
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_same, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def run_sql(data_dir: Path | str, sql: str) -> Result:
    """Run a DuckDB query on the standard tables in ``data_dir`` and return its columns and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        result = connection.sql(sql)
        return Result(
            result.columns, [tuple(map(_plain, row)) for row in result.fetchall()]
        )


def fetch_sql_rows(data_dir: Path | str, sql: str) -> list[tuple]:
    return run_sql(data_dir, sql).rows


def sql_of(query) -> str | None:
    """Return the DuckDB reference SQL for a named query, or None if it has none."""
    return getattr(
        importlib.import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )
