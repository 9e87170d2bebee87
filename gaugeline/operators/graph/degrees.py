"""Vertex degrees, degree distributions and direct neighbours. Duplicate pairs count as one edge."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    try_divide,
)

from gaugeline.operators.graph.edge_list import symmetrize_edges, explode_endpoints
from gaugeline.operators.joins import ROW_BYTES, salted_lookup_join
from gaugeline.operators.ordering import top_n_rows


def count_incoming(edges: DataFrame, weight: str = "1") -> DataFrame:
    """Return the count or total ``weight`` of each vertex's incoming edges, or 0 if it has none."""
    return (
        explode_endpoints(edges)
        .groupBy("id")
        .agg(expr(f"sum(is_dst * {weight}) AS in_degree"))
    )


def in_degrees(pairs: DataFrame) -> DataFrame:
    """Compute the ``in_degree`` of every vertex."""
    return count_incoming(pairs.select("src", "dst").distinct())


def degrees(pairs: DataFrame) -> DataFrame:
    """Compute ``in_degree``, ``out_degree`` and the number of reciprocal neighbours per vertex.

    Grouping by the unordered pair deduplicates edges and finds reciprocal ones in one shuffle.
    """
    return (
        pairs.groupBy(
            least("src", "dst").alias("low"), greatest("src", "dst").alias("high")
        )
        .agg(expr("bool_or(src <= dst) AS up"), expr("bool_or(src > dst) AS down"))
        .selectExpr(
            "stack(2, low, down, up, high, up, down) AS (id, incoming, outgoing)"
        )
        .groupBy("id")
        .agg(
            expr("count_if(incoming) AS in_degree"),
            expr("count_if(outgoing) AS out_degree"),
            expr("count_if(incoming AND outgoing) AS mutual_count"),
        )
    )


def distribution(vertex_degrees: DataFrame) -> DataFrame:
    """Count vertices per in-degree. E edges yield at most about sqrt(2E) distinct degrees."""
    return vertex_degrees.groupBy("in_degree").agg(count("*").alias("vertex_count"))


def most_linked(vertex_degrees: DataFrame, limit: int) -> DataFrame:
    """Return the top vertices by in-degree with their ``top_rank``, breaking ties by lowest id."""
    candidates = vertex_degrees.filter("in_degree > 0")
    top_vertices = top_n_rows(candidates, [desc("in_degree"), "id"], limit, "top_rank")
    return top_vertices.select(col("top_rank").cast("int"), "id", "in_degree")


def centrality(vertex_degrees: DataFrame, limit: int) -> DataFrame:
    """Return the top vertices with their in-degree centrality: in-degree / (vertex count - 1)."""
    other_vertex_count = vertex_degrees.agg(count("in_degree") - 1).scalar()
    top_vertices = most_linked(vertex_degrees, limit)
    return top_vertices.withColumn(
        "centrality", try_divide("in_degree", other_vertex_count)
    )


def fit_power_law(
    degree_counts: DataFrame, min_degrees: Sequence[int] = (2, 5, 10, 20, 50)
) -> DataFrame:
    """Fit a power law to each tail of a ``distribution`` (Clauset, Shalizi and Newman, 2009).

    ``alpha`` is the discrete maximum-likelihood exponent, and ``fit_distance`` is the
    Kolmogorov-Smirnov distance between the tail and the fitted law.
    """
    tail_window = Window.partitionBy("min_degree")
    tail_size = F.sum("vertex_count").over(tail_window)
    log_sum = expr("sum(vertex_count * ln(in_degree / (min_degree - 0.5D)))").over(
        tail_window
    )
    cumulative_count = F.sum("vertex_count").over(
        tail_window.orderBy(desc("in_degree"))
    )
    fitted_ccdf = "pow((in_degree - 0.5D) / (min_degree - 0.5D), 1 - alpha)"
    return (
        degree_counts.withColumn("min_degree", explode(lit(list(min_degrees))))
        .filter("in_degree >= min_degree")
        .withColumns(
            {
                "tail_size": tail_size,
                "alpha": 1 + tail_size / log_sum,
                "at_least": cumulative_count,
            }
        )
        .groupBy("min_degree", "tail_size", "alpha")
        .agg(expr(f"max(abs(at_least / tail_size - {fitted_ccdf})) AS fit_distance"))
    )


def find_frequent_destinations(pairs: DataFrame, share: float = 0.002) -> DataFrame:
    """Find destinations with at least ``share`` of all pairs, in one scan without shuffling pairs.

    The frequent-items sketch never undercounts, so there are no false negatives. It is sized to
    overcount by less than a quarter of ``share``.
    """
    top_k = math.ceil(2 / share)
    max_items_tracked = math.ceil(16 / share)
    sketch = expr(f"approx_top_k(dst, {top_k}, {max_items_tracked}) AS top")
    return (
        pairs.agg(sketch, count("*").alias("total_pairs"))
        .selectExpr("inline(top) AS (id, pair_count)", "total_pairs")
        .filter(expr("pair_count / total_pairs") >= share)
    )


def neighbors(pairs: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the direct neighbours of each requested ``id``, with edge direction in ``incoming``.

    A request's ``direction`` is ``in``, ``out`` or ``both``; other values match nothing. Its other
    columns are passed through. Deduplication runs after the join, when few pairs remain.
    """
    directed_requests = (
        requests.withColumn("incoming", expr("explode(array(false, true))"))
        .filter("direction IN ('both', if(incoming, 'in', 'out'))")
        .drop("direction")
    )
    adjacency = symmetrize_edges(pairs.select("src", "dst")).toDF(
        "id", "neighbor_id", "incoming"
    )
    lookup_bytes = 2 * requests.count() * ROW_BYTES
    matched = salted_lookup_join(
        adjacency,
        directed_requests,
        ["id", "incoming"],
        "neighbor_id",
        lookup_bytes=lookup_bytes,
    )
    return matched.distinct()
