"""Helpers to avoid repeated evaluation of expensive column expressions."""

from pyspark.sql import Column, DataFrame


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns, placing them last and evaluating each only once per row.

    Predicate pushdown inlines a projected expression into every filter that uses it, which repeats
    text parsing. A single-row generator acts as an optimization barrier, because the optimizer does
    not push those filters through it.
    """
    other_columns = [f"`{name}`" for name in rows.columns if name not in columns]
    column_list = ", ".join(columns)
    return rows.withColumns(columns).selectExpr(
        *other_columns, f"stack(1, {column_list}) AS ({column_list})"
    )
