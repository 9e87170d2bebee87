"""Exact and approximate distances in directed graphs. The exact algorithms have no hop limit."""

from functools import reduce
from itertools import count, pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, hll_sketch_agg

from gaugeline.operators.graph.iteration import (
    PASSES_PER_CHECKPOINT,
    STAGED_PASSES,
    Graph,
    laid_out,
    previous_value_sql,
    run_iterations,
    iterate_until_converged,
)
from gaugeline.operators.ordering import top_n_rows
from gaugeline.workspace import (
    checkpoint,
    materialize_and_count,
    materialize_with_metrics,
    rolling_stage,
)

_MASK_BITS = 64
# Bitmasks of the searches that first reached a vertex in each recent iteration, newest first.
_ARRIVAL_COLUMNS = [f"arrived_{age}" for age in range(PASSES_PER_CHECKPOINT)]
# Per-task budgets for sketches sent and sketches merged without sorting, at one byte per register.
_SENT_BYTES = 192 * 2**20
_MERGED_BYTES = 64 * 2**20


def breadth_first_search(graph: Graph, sources: DataFrame) -> DataFrame:
    """Return every vertex reachable from an ``id`` in ``sources``, with its minimum ``hops``.

    ``previous_id`` is the smallest predecessor on a shortest path, or null for a source vertex.
    """
    update_exprs = {
        "hops": "min(if(stay, hops, hops + 1))",
        "previous_id": f"if(bool_or(stay), {previous_value_sql('previous_id')}, min(src))",
        "fresh": "NOT bool_or(stay)",
    }
    state = checkpoint(
        sources.selectExpr(
            "id", "0 AS hops", "bigint(NULL) AS previous_id", "true AS fresh"
        )
    )
    with laid_out(graph.edges, graph.edge_count, graph.vertices) as edges:
        return edges.result(
            iterate_until_converged(
                state, edges.step(update_exprs, sending="fresh"), "fresh"
            )
        )


def _multi_source_bfs(graph: Graph, origin_bits: DataFrame) -> DataFrame:
    """Return the ``mask`` of searches that first reach each vertex, per ``word`` and ``hops``."""
    frontier_col = _ARRIVAL_COLUMNS[0]
    seen_sql = f"coalesce({previous_value_sql('seen')}, 0)"
    update_exprs = {
        "seen": f"{seen_sql} | bit_or({frontier_col})",
        frontier_col: f"~{seen_sql} & bit_or({frontier_col})",
        **{
            older: previous_value_sql(newer)
            for newer, older in pairwise(_ARRIVAL_COLUMNS)
        },
    }
    state = origin_bits.selectExpr(
        "id", "word", *[f"shiftleft(1L, bit) AS {name}" for name in update_exprs]
    )
    explode_sql = f"posexplode(array({', '.join(_ARRIVAL_COLUMNS)})) AS (age, mask)"
    levels = []
    with laid_out(graph.edges, graph.edge_count, graph.vertices) as edges:
        step = edges.step(
            update_exprs, sending=f"{frontier_col} != 0", keys=["id", "word"]
        )
        for iterations in count(PASSES_PER_CHECKPOINT, PASSES_PER_CHECKPOINT):
            state, metrics = materialize_with_metrics(
                run_iterations(state, step), frontier=f"count_if({frontier_col} != 0)"
            )
            arrivals = state.selectExpr("word", explode_sql)
            levels.append(
                arrivals.selectExpr("word", f"{iterations} - age AS hops", "mask")
            )
            if not metrics["frontier"]:
                break
    return edges.result(reduce(DataFrame.union, levels)).filter("mask != 0")


def count_reachable_by_hops(graph: Graph, origins: DataFrame) -> DataFrame:
    """Count the other vertices at each shortest distance (``hops``) from each origin ``id``.

    Multi-source BFS (Then et al., 2014) packs 64 searches into one bitmask, so a vertex has one
    state row per 64 origins.
    """
    origins, origin_count = materialize_and_count(
        origins.select("id").dropna().distinct()
    )
    origin_bits = top_n_rows(origins, ["id"], max(origin_count, 1), "place").selectExpr(
        "id",
        f"(place - 1) div {_MASK_BITS} AS word",
        f"int((place - 1) % {_MASK_BITS}) AS bit",
    )
    bit_sums_sql = ", ".join(f"sum(getbit(mask, {bit}))" for bit in range(_MASK_BITS))
    return (
        _multi_source_bfs(graph, origin_bits)
        .groupBy("word", "hops")
        .agg(expr(f"array({bit_sums_sql}) AS counts"))
        .selectExpr("word", "hops", "posexplode(counts) AS (bit, vertex_count)")
        .filter("vertex_count > 0")
        .join(origin_bits, ["word", "bit"])
        .select("id", "hops", "vertex_count")
    )


def chain_depths(pairs: DataFrame) -> DataFrame:
    """Compute each vertex's ``depth``: the length of its longest path through decreasing ids."""
    graph = Graph.of(pairs)
    ascending_edges = graph.edges.filter("dst < src").toDF("dst", "src")
    vertices = checkpoint(graph.vertices)
    depth_sql = "max(if(stay, depth, depth + 1))"
    update_exprs = {
        "depth": depth_sql,
        "grew": f"{depth_sql} > {previous_value_sql('depth')}",
    }
    with laid_out(ascending_edges, graph.edge_count, vertices) as edges:
        state = vertices.selectExpr("id", "0 AS depth", "true AS grew")
        return edges.result(
            iterate_until_converged(
                state, edges.step(update_exprs, sending="grew"), "grew"
            )
        )


def hop_plot(
    pairs: DataFrame, max_hops: int = 10, log2_registers: int = 10
) -> DataFrame:
    """Estimate the number of ordered vertex pairs within each hop count, including self-pairs.

    Each vertex keeps a HyperLogLog sketch of the vertices that reach it and propagates it along
    its edges (Boldi, Rosa and Vigna, 2011). The default size has a standard error of about 3%.
    Only the total of each completed hop is retained, so the disk holds one hop's messages at a time.
    """
    graph = Graph.of(pairs)
    vertices = checkpoint(graph.vertices)
    union_sql = "hll_union_agg(sketch)"
    update_exprs = {
        "sketch": union_sql,
        "size": f"greatest(hll_sketch_estimate({union_sql}), {previous_value_sql('size')})",
        "changed": f"{union_sql} != {previous_value_sql('sketch')}",
    }
    state = vertices.groupBy("id").agg(
        hll_sketch_agg("id", log2_registers).alias("sketch")
    )
    state = state.selectExpr("*", "1L AS size", "true AS changed")
    totals = []
    sketches_per_task = _SENT_BYTES >> log2_registers
    fallback_threshold = _MERGED_BYTES >> log2_registers
    hash_agg_settings = {
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(
            fallback_threshold
        )
    }
    layout = laid_out(
        graph.edges,
        graph.edge_count,
        vertices,
        sketches_per_task,
        in_runs=True,
        settings=STAGED_PASSES | hash_agg_settings,
    )
    with layout as edges, rolling_stage() as materializer:
        step = edges.step(update_exprs, sending="changed")
        for hops in range(1, max_hops + 1):
            state, metrics = materialize_with_metrics(
                step(state), materializer, pairs="sum(size)"
            )
            totals.append((hops, metrics["pairs"]))
    return pairs.sparkSession.createDataFrame(
        totals, "hops int, approx_pairs bigint"
    ).dropna()
