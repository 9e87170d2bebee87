"""Shared message-passing utilities for iterative graph algorithms.

Each pass joins the vertex state to the edges and aggregates by destination. The edges are
partitioned, sorted and cached once, so a pass shuffles only pre-aggregated messages. A synthetic
self-loop on each vertex, flagged ``stay``, carries its previous state forward. Each pass therefore
reads the state only once, and several passes can be chained into one job between checkpoints.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from gaugeline.operators.graph.edge_list import vertices
from gaugeline.session import rebind_to_session, create_isolated_session
from gaugeline.workspace import cached, materialize_and_count, materialize_with_metrics

MIN_EDGES_PER_TASK = 50_000
MAX_EDGES_PER_TASK = 5_000_000
MAX_PARTITIONS = 2**16
PASSES_PER_CHECKPOINT = 8
# Spark settings for algorithms that stage their state on every pass. Their shuffle files would
# otherwise accumulate until the next garbage collection.
STAGED_PASSES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

_RUN = "shiftright(src, 10) AS run"

Step = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Graph:
    """Deduplicated, checkpointed edges and their count."""

    edges: DataFrame
    edge_count: int

    @classmethod
    def of(cls, pairs: DataFrame) -> "Graph":
        return cls(*materialize_and_count(pairs.select("src", "dst").distinct()))

    @property
    def vertices(self) -> DataFrame:
        return vertices(self.edges)


@dataclass(frozen=True)
class ShardedEdges:
    """Edges partitioned for repeated joins. Each hub's edges are sharded to reduce skew."""

    edges: DataFrame
    hubs: DataFrame | None
    caller: SparkSession
    in_runs: bool = False

    def result(self, state: DataFrame) -> DataFrame:
        """Rebind a checkpointed state to the caller's session."""
        return rebind_to_session(self.caller, state)

    def send(self, state: DataFrame) -> DataFrame:
        """Join each edge to the state of its ``src``. The edge's destination becomes ``id``."""
        state = state.withColumnRenamed("id", "src")
        join_keys = ["src"]
        if self.in_runs:
            state = state.selectExpr("*", _RUN)
            join_keys = ["src", "run"]
        if self.hubs is not None:
            shard_ids = expr("explode(sequence(0, shards - 1))")
            state = _with_shard_count(state, self.hubs).withColumn("shard", shard_ids)
            join_keys.append("shard")
        return self.edges.join(state, join_keys)

    def step(
        self,
        aggregates: Mapping[str, str],
        sending: str = "true",
        keys: Sequence[str] = ("id",),
    ) -> Step:
        """Build a pass that updates each state column with a SQL aggregate over the messages.

        Vertices that fail the ``sending`` predicate send their state only to themselves.
        """
        agg_exprs = [
            expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()
        ]
        should_send = expr(f"stay OR {sending}")
        return (
            lambda state: self.send(state)
            .filter(should_send)
            .groupBy(*keys)
            .agg(*agg_exprs)
        )


def previous_value_sql(name: str) -> str:
    """Return a SQL aggregate that reads a vertex's previous value from its self-loop message."""
    return f"max(if(stay, {name}, NULL))"


def _with_shard_count(rows: DataFrame, hubs: DataFrame) -> DataFrame:
    return rows.join(broadcast(hubs), "src", "left").fillna({"shards": 1})


def _partition_count(edge_count: int, num_cores: int, edges_per_task: int) -> int:
    """Choose enough partitions to use all cores and keep tasks small, up to the shuffle limit."""
    usable_cores = min(math.ceil(edge_count / MIN_EDGES_PER_TASK), num_cores)
    return min(
        max(2, usable_cores, math.ceil(edge_count / edges_per_task)), MAX_PARTITIONS
    )


def _find_hubs(edges: DataFrame, edge_count: int, partitions: int) -> DataFrame | None:
    """Find sources with too many edges for one task. There are fewer hubs than partitions."""
    edges_per_shard = max(MIN_EDGES_PER_TASK, math.ceil(edge_count / partitions))
    if edge_count <= edges_per_shard:
        return None
    shard_count = expr(f"int(ceil(count(*) / {edges_per_shard})) AS shards")
    hubs, hub_count = materialize_and_count(
        edges.groupBy("src").agg(shard_count).filter("shards > 1")
    )
    return hubs if hub_count else None


@contextmanager
def laid_out(
    edges: DataFrame,
    edge_count: int,
    stays: DataFrame | None = None,
    edges_per_task: int | None = None,
    in_runs: bool = False,
    settings: Mapping[str, str] | None = None,
) -> Iterator[ShardedEdges]:
    """Yield ``edges`` partitioned and cached, with a self-loop for each ``id`` in ``stays``.

    Passes run in an isolated session where every shuffle uses the edges' partition count. Adaptive
    query execution is disabled: coalescing would break co-partitioning, and hubs are already
    sharded. Results must be checkpointed before the ``with`` block exits. ``edges`` should be cheap
    to reread, since the cache is rebuilt from them if an executor is lost.

    Lower ``edges_per_task`` for large messages. ``in_runs`` co-locates sources with nearby ids,
    which improves map-side aggregation when they share destinations. ``settings`` are added to
    the session configuration.
    """
    spark = edges.sparkSession
    edges_per_task = edges_per_task or MAX_EDGES_PER_TASK
    partitions = _partition_count(
        edge_count, spark.sparkContext.defaultParallelism, edges_per_task
    )
    hubs = _find_hubs(edges, edge_count, partitions)
    join_keys = ["src"]
    edges = edges.withColumnRenamed("dst", "id")
    if stays is not None:
        edges = edges.selectExpr("*", "false AS stay").unionByName(
            stays.selectExpr("*", "id AS src", "true AS stay"), allowMissingColumns=True
        )
    if in_runs:
        edges = edges.selectExpr("*", _RUN)
        join_keys = ["src", "run"]
    if hubs is not None:
        shard = expr("pmod(hash(id), shards)")
        edges = _with_shard_count(edges, hubs).withColumn("shard", shard).drop("shards")
        join_keys.append("shard")
    settings = {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        # Reuse one generated class across passes, so it is compiled and warmed up only once.
        "spark.sql.codegen.useIdInClassName": "false",
        "spark.sql.constraintPropagation.enabled": "false",
        "spark.sql.requireAllClusterKeysForCoPartition": str(not in_runs).lower(),
        **(settings or {}),
    }
    edges = rebind_to_session(create_isolated_session(spark, settings), edges)
    partitioned_edges = edges.repartition(
        partitions, *(join_keys[1:] if in_runs else join_keys)
    )
    with cached(partitioned_edges.sortWithinPartitions(*join_keys)) as cached_edges:
        yield ShardedEdges(cached_edges, hubs, spark, in_runs)


def run_iterations(
    state: DataFrame, step: Step, num_passes: int = PASSES_PER_CHECKPOINT
) -> DataFrame:
    for _ in range(num_passes):
        state = step(state)
    return state


def iterate_until_converged(state: DataFrame, step: Step, changed: str) -> DataFrame:
    """Apply ``step`` until no row has the ``changed`` column set. There is no iteration limit."""
    while True:
        state, metrics = materialize_with_metrics(
            run_iterations(state, step), changes=f"count_if({changed})"
        )
        if not metrics["changes"]:
            return state.drop(changed)
