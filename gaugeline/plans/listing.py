"""Discovery and lookup of named queries for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gaugeline.plans import citations, climate, storage, streams, traffic, weather, web

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (climate, storage, weather, traffic, streams, web, citations)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def describe_queries() -> dict[str, str]:
    """List the named queries and what each returns."""
    return {
        name: inspect.getdoc(query).splitlines()[0]
        for name, query in discover_queries().items()
    }


def run_query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a named query against the standard tables in a data directory."""
    queries = discover_queries()
    if name not in queries:
        raise ValueError(f"There is no query named {name!r}")
    return queries[name](spark, data_dir)
