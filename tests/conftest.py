import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from gaugeline.operators import joins
from gaugeline.session import build_session, sql_settings
from gaugeline.sources.catalog import SCHEMAS
from tests.odd_tables import write_edge_case_tables
from tests.support import Result, collect_rows, write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A session with an unusual UTC offset and DST, to expose any time zone dependence."""
    session = build_session(
        "gaugeline-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Test jobs are too short to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.default.parallelism": "2",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.log.level": "FATAL",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def standard_tables() -> str:
    """The standard tables at a small scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    """Small tables full of edge cases and hot keys."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        write_table(data_dir, name, [])
    return str(data_dir)


@pytest.fixture(params=["odd_tables", "standard_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def query_runs(request, spark) -> dict[tuple, Future]:
    """Run the named queries of all selected tests concurrently, as small jobs are mostly idle."""

    def run_query(query, data_dir: str) -> Result:
        df = query(spark.newSession(), data_dir)
        return Result(df.columns, collect_rows(df))

    tests = request.session.items
    cases = [test.callspec.params for test in tests if "result" in test.fixturenames]
    run_keys = dict.fromkeys(
        (case["query"], request.getfixturevalue(case["tables"])) for case in cases
    )
    with ThreadPoolExecutor(max_workers=8) as pool:
        return {key: pool.submit(run_query, *key) for key in run_keys}


@pytest.fixture
def result(query_runs, query, tables) -> Result:
    """The result of running the query from ``parametrize_queries`` on ``tables``."""
    return query_runs[query, tables].result()


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Force the code paths for lookups too large to broadcast, except for a few hot keys."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "HOT_BYTES", 16 * joins.ROW_BYTES)
    with sql_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def tiny_splits(spark):
    """Read even small files as many input splits."""
    settings = {
        "spark.sql.files.maxPartitionBytes": "512",
        "spark.sql.files.openCostInBytes": "0",
    }
    with sql_settings(spark, settings):
        yield
