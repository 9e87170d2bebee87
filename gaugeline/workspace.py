"""Materialization of intermediate results that survive executor failures.

All data is written to the shared directory configured in ``spark.checkpoint.dir``.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from gaugeline.sources.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

Materializer = Callable[[DataFrame], DataFrame]

_active_stage_scope: ContextVar[ExitStack | None] = ContextVar(
    "temporary_stages", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the cluster's shared directory. Only local mode falls back to a temporary one."""
    context = spark.sparkContext
    checkpoint_dir = context.getCheckpointDir()
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if not shared_dir:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="gaugeline-")
    if checkpoint_dir is None:
        context.setCheckpointDir(shared_dir)
    return shared_dir


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a new, empty directory on shared storage that lasts until the application ends."""
    return Folder(spark, shared_folder(spark)).new_scratch(f"gaugeline-{purpose}")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and truncate their lineage. This option has the lowest fixed cost."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a Parquet staging table, which suits large, frequently read data.

    The planner also gets the actual size, whereas a checkpoint inherits an estimate. The table
    lasts until the application ends, unless it is created inside ``temporary_stages``.
    """
    return _stage(rows, _active_stage_scope.get())


def _stage(rows: DataFrame, block: ExitStack | None) -> DataFrame:
    spark = rows.sparkSession
    path = scratch_folder(spark, "stage")
    if block:
        parent_dir, _, name = path.rpartition("/")
        block.callback(Folder(spark, parent_dir).discard, name)
    rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_stages() -> Iterator[None]:
    """Delete the tables staged in a ``with`` block or decorated function when it exits."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(
            _active_stage_scope.reset, _active_stage_scope.set(cleanup_stack)
        )
        yield


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage ``rows`` for the duration of a ``temporary_stages`` block."""
    with temporary_stages():
        yield stage(rows)


@contextmanager
def rolling_stage() -> Iterator[Materializer]:
    """Yield a ``stage`` variant whose table is deleted after the next write or on block exit."""
    with ExitStack() as cleanup_stack:

        def materialize(rows: DataFrame) -> DataFrame:
            with cleanup_stack.pop_all():
                return _stage(rows, cleanup_stack)

        yield materialize


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` inside a ``with`` block, keeping the lineage to recompute lost partitions."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def materialize_with_metrics(
    rows: DataFrame, keep: Materializer = checkpoint, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` with ``checkpoint`` or ``stage`` and compute SQL aggregates in one pass.

    The aggregates are observed in the final stage, where Spark counts a retried task only once.
    """
    observation = Observation()
    metric_columns = [expr(f"{metric} AS `{name}`") for name, metric in metrics.items()]
    return keep(rows.observe(observation, *metric_columns)), observation.get


def materialize_and_count(
    rows: DataFrame, keep: Materializer = checkpoint
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them in the same pass."""
    materialized, metrics = materialize_with_metrics(rows, keep, row_count="count(*)")
    return materialized, metrics["row_count"]
