import pytest

from gaugeline.plans.listing import discover_queries
from tests.support import (
    assert_rows_equal,
    parametrize_queries,
    run_sql,
    sql_of,
    fetch_sql_rows,
)


@parametrize_queries(*filter(sql_of, discover_queries().values()))
def test_query_matches_reference_sql(query, tables, result):
    expected = run_sql(tables, sql_of(query))
    assert expected.rows
    assert result.columns == expected.columns
    assert_rows_equal(result.rows, expected.rows)


@parametrize_queries(*discover_queries().values())
@pytest.mark.parametrize("tables", ["empty_tables"], indirect=True)
def test_query_handles_empty_tables(query, tables, result):
    assert_rows_equal(
        result.rows, fetch_sql_rows(tables, sql_of(query)) if sql_of(query) else []
    )
