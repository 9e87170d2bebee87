"""Weakly and strongly connected components.

Vertices are ordered by the 64-bit hash of their id. The hash is collision-free on 64-bit integers
and prevents slow convergence on chains of consecutive ids.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr

from gaugeline.operators.graph.edge_list import (
    symmetrize_edges,
    undirected_edges,
    explode_endpoints,
    with_vertex_attributes,
)
from gaugeline.operators.graph.iteration import (
    Graph,
    laid_out,
    previous_value_sql,
    run_iterations,
    iterate_until_converged,
)
from gaugeline.operators.joins import salted_lookup_join
from gaugeline.workspace import checkpoint, materialize_and_count, stage

_PASSES_PER_MERGE = 4


def assign_group_ids(labels: DataFrame) -> DataFrame:
    """Replace each ``label`` with its minimum vertex id, ``group_id``, and add ``group_size``."""
    groups = labels.groupBy("label").agg(
        F.min("id").alias("group_id"), count("*").alias("group_size")
    )
    return salted_lookup_join(labels, groups, ["label"], spread="id").drop("label")


def resolve_final_labels(labels_by_level: Sequence[DataFrame]) -> DataFrame:
    """Resolve each vertex's root ``label``. A label is a vertex id in the next level, if any."""

    def apply_parent_labels(parent_labels: DataFrame, labels: DataFrame) -> DataFrame:
        parents = parent_labels.selectExpr("id AS label", "label AS parent")
        joined = salted_lookup_join(labels, parents, ["label"], spread="id", how="left")
        return joined.selectExpr("id", "coalesce(parent, label) AS label")

    return checkpoint(reduce(apply_parent_labels, reversed(labels_by_level)))


def _contract_neighbourhoods(graph: Graph) -> tuple[DataFrame, Graph]:
    """Label vertices by their lowest-hash nearby vertex; return labels and the contracted graph."""
    edges = symmetrize_edges(graph.edges).drop("reversed")
    with laid_out(edges, 2 * graph.edge_count, graph.vertices) as sharded_edges:
        initial_labels = sharded_edges.edges.filter("stay").selectExpr(
            "id", "id AS label"
        )
        step = sharded_edges.step({"label": "min_by(label, xxhash64(label))"})
        labels = checkpoint(run_iterations(initial_labels, step, _PASSES_PER_MERGE))
        received_labels = (
            sharded_edges.send(labels).selectExpr("id", "label AS src").distinct()
        )
        label_edges = salted_lookup_join(
            received_labels, labels.toDF("id", "dst"), ["id"], spread="src"
        )
        contracted_edges, edge_count = materialize_and_count(
            undirected_edges(label_edges.filter("src != dst"))
        )
        return sharded_edges.result(labels), Graph(
            sharded_edges.result(contracted_edges), edge_count
        )


def weak_components(pairs: DataFrame) -> DataFrame:
    """Return each vertex's weakly connected component as ``group_id`` and ``group_size``.

    Neighbourhoods are repeatedly contracted into single vertices, so even a long chain takes
    a logarithmic number of passes.
    """
    labels, graph = _contract_neighbourhoods(
        Graph(*materialize_and_count(undirected_edges(pairs)))
    )
    labels_by_level = [labels]
    while graph.edge_count:
        labels, graph = _contract_neighbourhoods(graph)
        labels_by_level.append(labels)
    return assign_group_ids(resolve_final_labels(labels_by_level))


def _propagate_labels_bidirectionally(graph: Graph, seeds: DataFrame) -> DataFrame:
    """Find each vertex's minimum upstream (``above``) and downstream (``below``) seed hash."""
    forward_label = "min(if(stay OR NOT reversed, above, NULL))"
    backward_label = "min(if(stay OR reversed, below, NULL))"
    changed = f"NOT ({forward_label} <=> {previous_value_sql('above')} AND {backward_label} <=> {previous_value_sql('below')})"
    state = seeds.selectExpr(
        "id", "xxhash64(id) AS above", "xxhash64(id) AS below", "true AS changed"
    )
    with laid_out(
        symmetrize_edges(graph.edges), 2 * graph.edge_count, graph.vertices
    ) as sharded_edges:
        step = sharded_edges.step(
            {"above": forward_label, "below": backward_label, "changed": changed},
            sending="changed",
        )
        return sharded_edges.result(iterate_until_converged(state, step, "changed"))


def _resolved_labels(reachability: DataFrame) -> DataFrame:
    return reachability.filter("above = below").selectExpr("id", "above AS label")


def _trim_graph(graph: Graph) -> Graph:
    """Keep edges whose source has an incoming edge and whose destination has an outgoing edge."""
    if not graph.edge_count:
        return graph
    vertex_flags = (
        explode_endpoints(graph.edges)
        .groupBy("id")
        .agg(expr("min(is_dst) < max(is_dst) AS passable"))
    )
    edges = with_vertex_attributes(graph.edges, vertex_flags, 2 * graph.edge_count)
    return Graph(
        *materialize_and_count(
            edges.filter("src_passable AND dst_passable").select("src", "dst")
        )
    )


def _unresolved_subgraph(graph: Graph, reachability: DataFrame) -> Graph:
    """Return the subgraph of unresolved edges that may still lie on a cycle.

    Vertices in the same component share both labels. A vertex is resolved when its ``above`` and
    ``below`` labels are equal.
    """
    edges = with_vertex_attributes(
        graph.edges.filter("src != dst"), reachability, reachability.count()
    )
    same_label_edges = edges.filter(
        "src_above <=> dst_above AND src_below <=> dst_below"
    )
    unresolved_edges = same_label_edges.filter(
        "(src_above = src_below) IS NOT TRUE"
    ).select("src", "dst")
    return _trim_graph(Graph(*materialize_and_count(unresolved_edges, stage)))


def strong_components(pairs: DataFrame) -> DataFrame:
    """Return each vertex's strongly connected component and ``region`` relative to the largest.

    A forward-backward search from the best-connected vertex usually finds the largest component,
    the core. The remainder is split by propagating the minimum hash from all vertices at once
    until no cycle remains. The regions are ``core``, ``in`` (reaches the core), ``out``
    (reachable from the core) and ``other``.
    """
    graph = Graph.of(pairs)
    degree_product = expr("double(sum(is_dst)) * sum(1 - is_dst) AS paths")
    vertices = checkpoint(
        explode_endpoints(graph.edges).groupBy("id").agg(degree_product)
    )
    pivot_reachability = _propagate_labels_bidirectionally(
        graph, vertices.orderBy(desc("paths"), "id").limit(1)
    )

    resolved = [_resolved_labels(pivot_reachability)]
    remaining = _unresolved_subgraph(graph, pivot_reachability)
    while remaining.edge_count:
        reachability = _propagate_labels_bidirectionally(remaining, remaining.vertices)
        resolved.append(_resolved_labels(reachability))
        remaining = _unresolved_subgraph(remaining, reachability)

    labels = vertices.join(reduce(DataFrame.union, resolved), "id", "left")
    groups = checkpoint(
        assign_group_ids(labels.selectExpr("id", "nvl(label, xxhash64(id)) AS label"))
    )
    core_seed = groups.orderBy(desc("group_size"), "id").limit(1)
    pivot_in_core = (
        not _resolved_labels(pivot_reachability)
        .join(core_seed, "id", "left_semi")
        .isEmpty()
    )
    core_reachability = (
        pivot_reachability
        if pivot_in_core
        else _propagate_labels_bidirectionally(graph, core_seed)
    )
    region = """
        CASE WHEN above = below THEN 'core' WHEN below IS NOT NULL THEN 'in'
            WHEN above IS NOT NULL THEN 'out' ELSE 'other' END AS region"""
    return groups.join(core_reachability, "id", "left").selectExpr(
        *groups.columns, region
    )
