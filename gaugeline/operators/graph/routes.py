"""Shortest paths between requested pairs of vertices, with no hop limit.

Uses bidirectional breadth-first search, which visits far fewer vertices than searching from one
end. A search stops when its two sides meet or either frontier is empty. All searches advance
together. The edges are read and partitioned once, so each iteration shuffles only the visits of
active searches.

A *visit* records a vertex ``id`` and its distance in ``hops`` from the search's origin, or from
its target if ``backward`` is true. It stores only its predecessor, ``previous``; an endpoint is
its own predecessor. ``fresh`` marks frontier vertices, whose edges have not been expanded yet.
Paths are reconstructed only for successful searches, by backtracking from the meeting vertex.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from gaugeline.operators.graph.edge_list import symmetrize_edges
from gaugeline.operators.graph.iteration import (
    PASSES_PER_CHECKPOINT,
    Graph,
    ShardedEdges,
    laid_out,
    previous_value_sql,
    run_iterations,
)
from gaugeline.operators.joins import ROW_BYTES, salted_lookup_join
from gaugeline.workspace import checkpoint, materialize_with_metrics, stage

_SEARCH = ["origin", "target"]
_SIDE = [*_SEARCH, "backward"]
_UPDATE = {
    "hops": "min(if(stay, hops, hops + 1))",
    "previous": f"coalesce({previous_value_sql('previous')}, min(src))",
    "fresh": f"coalesce({previous_value_sql('fresh AND NOT moves')}, true)",
    "moves": "max(moves)",
}
# Pause one side of a search while its frontier exceeds this multiple of the other side's.
_FRONTIER_RATIO = 2
_FAST_GROWTH = 8
_CHECKS_PER_STAGE = 8


def _get_search_status(visits: DataFrame) -> DataFrame:
    """Return the frontier sizes, best ``meeting`` vertex and ``is_open`` flag for each search."""
    return (
        visits.groupBy(*_SEARCH, "id")
        .agg(
            expr("count_if(fresh AND NOT backward) AS heads"),
            expr("count_if(fresh AND backward) AS tails"),
            expr("if(count(*) = 2, sum(hops), NULL) AS length"),
            expr("max(hops) AS steps"),
        )
        .groupBy(*_SEARCH)
        .agg(
            expr("sum(heads) AS heads"),
            expr("sum(tails) AS tails"),
            expr(
                "min(struct(length, steps, id)) FILTER (WHERE length IS NOT NULL) AS meeting"
            ),
        )
        .withColumn("is_open", expr("meeting IS NULL AND least(heads, tails) > 0"))
    )


def _bidirectional_search(
    edges: ShardedEdges, searches: DataFrame
) -> tuple[DataFrame, DataFrame, int]:
    """Return the meeting vertices, visit snapshots and maximum hops from a meeting to an endpoint.

    While the frontiers grow quickly, termination is checked after every iteration. Otherwise,
    progressively more iterations are batched into each job, since extra iterations cost little.
    """
    step = edges.step(
        _UPDATE, "fresh AND moves AND reversed = backward", ["id", *_SIDE]
    )
    visits = searches.selectExpr(
        "*", "stack(2, false, origin, true, target) AS (backward, id)"
    )
    visits = visits.selectExpr(
        "*", "0 AS hops", "id AS previous", "true AS fresh", "true AS moves"
    )
    should_expand = expr(
        f"if(backward, tails, heads) <= {_FRONTIER_RATIO} * least(heads, tails)"
    )
    meeting_dfs = []
    visit_dfs = []
    max_steps = 0
    num_iterations = 1
    frontier_size = 0
    for check_number in count(1):
        # Size estimates multiply at each join and survive checkpoints; Parquet resets them.
        materialize = checkpoint if check_number % _CHECKS_PER_STAGE else stage
        visits = materialize(run_iterations(visits, step, num_iterations))
        status, metrics = materialize_with_metrics(
            _get_search_status(visits),
            size=f"count(*) * {ROW_BYTES}",
            frontier="sum(if(is_open, least(heads, tails), 0))",
            steps="max(meeting.steps)",
        )
        if metrics["steps"] is not None or not meeting_dfs:
            meeting_dfs.append(
                status.filter("meeting IS NOT NULL").withColumn(
                    "check", lit(check_number)
                )
            )
            visit_dfs.append(visits.withColumn("check", lit(check_number)))
            max_steps = max(max_steps, metrics["steps"] or 0)
        if not metrics["frontier"]:
            return (
                reduce(DataFrame.union, meeting_dfs),
                reduce(DataFrame.union, visit_dfs),
                max_steps,
            )
        is_growing_fast = metrics["frontier"] > _FAST_GROWTH * frontier_size
        frontier_size = metrics["frontier"]
        num_iterations = (
            1 if is_growing_fast else min(2 * num_iterations, PASSES_PER_CHECKPOINT)
        )
        active_visits = salted_lookup_join(
            visits, status.filter("is_open"), _SEARCH, "id", "inner", metrics["size"]
        )
        visits = active_visits.withColumn("moves", should_expand).select(visits.columns)


def _reconstruct_paths(meetings: DataFrame, visits: DataFrame, steps: int) -> DataFrame:
    """Backtrack from each meeting vertex to both endpoints, using the snapshot it was found in."""
    side_keys = [*_SIDE, "check"]
    partial_paths = meetings.selectExpr("*", "explode(array(false, true)) AS backward")
    partial_paths = partial_paths.selectExpr(
        *side_keys, "meeting.id", "array(meeting.id) AS trail"
    )
    for step in range(1, steps + 1):
        joined = partial_paths.join(visits, [*side_keys, "id"])
        partial_paths = joined.selectExpr(
            *side_keys, "previous AS id", "array_append(trail, previous) trail"
        )
        partial_paths = (
            partial_paths if step % PASSES_PER_CHECKPOINT else stage(partial_paths)
        )
    path_halves_sql = "reverse(max(trail) FILTER (WHERE NOT backward)), max(trail) FILTER (WHERE backward)"
    paths = partial_paths.groupBy(*_SEARCH).agg(
        expr(f"array_distinct(concat({path_halves_sql})) AS path")
    )
    return paths.selectExpr(*_SEARCH, "size(path) - 1 AS hops", "path")


def shortest_paths(pairs: DataFrame, requests: DataFrame) -> DataFrame:
    """Return a shortest ``path`` and its ``hops`` for each distinct ``origin`` and ``target``.

    Unreachable pairs are omitted. The path from a vertex in the graph to itself has 0 hops.
    """
    graph = Graph.of(pairs)
    searches = requests.select(_SEARCH).dropna().distinct()
    with laid_out(
        symmetrize_edges(graph.edges), 2 * graph.edge_count, graph.vertices
    ) as edges:
        return edges.result(_reconstruct_paths(*_bidirectional_search(edges, searches)))
