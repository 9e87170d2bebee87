"""PageRank with a guaranteed relative error bound on every score."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from gaugeline.operators.graph.edge_list import explode_endpoints
from gaugeline.operators.graph.iteration import (
    PASSES_PER_CHECKPOINT,
    Graph,
    laid_out,
    previous_value_sql,
    run_iterations,
)
from gaugeline.workspace import checkpoint, materialize_with_metrics

_INFLOW = "sum(if(stay, 0, term * share))"
_UPDATE = {
    "share": previous_value_sql("share"),
    "term": _INFLOW,
    "total": f"{previous_value_sql('total')} + {_INFLOW}",
    "earlier_totals": previous_value_sql("earlier_totals + total"),
}


def pagerank(
    pairs: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute the PageRank ``score`` of every vertex, normalized to sum to 1.

    Scores are proportional to the sum over j of M^j applied to the all-ones vector, where M is the
    damped transition matrix. The scores of dangling vertices are redistributed uniformly. This
    only rescales the sum, so no pass needs a global aggregate.

    Convergence criterion: let the last of k terms be at most a fraction s of every vertex's total.
    Applying the sum of all powers of M to that inequality bounds a vertex's relative truncation
    error by s * w / (1 - s * k), where w = k - earlier_totals / total.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("The damping must be in [0, 1) and the tolerance above 0")
    graph = Graph.of(pairs)
    transition_weight = expr(f"try_divide({damping}D, sum(1 - is_dst)) AS share")
    vertices = checkpoint(
        explode_endpoints(graph.edges).groupBy("id").agg(transition_weight)
    )
    state = vertices.selectExpr(
        "*", "1D AS term", "1D AS total", "0D AS earlier_totals"
    )
    term_count = 1
    with laid_out(
        graph.edges, graph.edge_count, stays=vertices.select("id")
    ) as sharded_edges:
        step = sharded_edges.step(_UPDATE)
        while True:
            term_count += PASSES_PER_CHECKPOINT
            state, metrics = materialize_with_metrics(
                run_iterations(state, step),
                s="coalesce(max(term / total), 0)",
                w=f"coalesce({term_count} - min(earlier_totals / total), 0)",
                total="sum(total)",
            )
            if metrics["s"] * metrics["w"] <= (
                1 - metrics["s"] * term_count
            ) * tolerance / (1 + tolerance):
                score = col("total") / metrics["total"]
                return sharded_edges.result(state).select("id", score.alias("score"))
