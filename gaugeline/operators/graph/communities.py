"""Modularity-based community detection using a parallel Louvain method (Blondel et al., 2008)."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from gaugeline.operators.graph.components import resolve_final_labels, assign_group_ids
from gaugeline.operators.graph.edge_list import (
    symmetrize_edges,
    undirected_edges,
    vertices,
    with_vertex_attributes,
)
from gaugeline.operators.graph.iteration import (
    ShardedEdges,
    laid_out,
    previous_value_sql,
)
from gaugeline.operators.joins import (
    ROW_BYTES,
    hot_key_join,
    is_broadcastable,
    salted_lookup_join,
)
from gaugeline.workspace import materialize_with_metrics, stage

# A level has converged when less than this fraction of its vertices moves in a pass.
_SETTLED_SHARE = 0.05
# Gains within this relative tolerance are tie-broken by a fixed pseudorandom community rank.
_NEAR_TIE = 0.1
# Number of edges each task aggregates in memory.
_EDGES_PER_TASK = 1_000_000
# Degree per salt bucket when aggregating a vertex's edge weights.
_DEGREE_PER_PART = 10_000


@dataclass(frozen=True)
class _Level:
    """A Louvain level: symmetric weighted edges and the ``modularity`` of singleton communities.

    A self-loop holds the internal weight of a community from the previous level.
    """

    edges: DataFrame
    total_weight: int
    degrees: DataFrame
    vertex_count: int
    edge_count: int
    modularity: float

    @classmethod
    def of(cls, edges: DataFrame, total_weight: int) -> "_Level":
        degrees, metrics = materialize_with_metrics(
            edges.groupBy(expr("src AS id")).agg(
                expr("sum(weight) AS degree"),
                expr("sum(if(src = dst, weight, 0)) AS inside"),
                expr("count(*) AS edges"),
            ),
            vertex_count="count(*)",
            edge_count="sum(edges)",
            modularity=f"sum(inside / {total_weight} - pow(degree / {total_weight}, 2))",
        )
        return cls(edges, total_weight, degrees.select("id", "degree"), **metrics)

    def merged(self, labels: DataFrame) -> "_Level":
        """Build the next level by contracting each community in ``labels`` into one vertex."""
        labelled_edges = with_vertex_attributes(self.edges, labels, self.vertex_count)
        edges = labelled_edges.groupBy("src_label", "dst_label").sum("weight")
        return _Level.of(stage(edges.toDF("src", "dst", "weight")), self.total_weight)


def _run_local_move_pass(
    level: _Level, sharded_edges: ShardedEdges, state: DataFrame
) -> DataFrame:
    """Move each vertex to the adjacent community with the best modularity gain, if it is larger.

    Communities are ordered by ``volume`` (sum of degrees), then by rank. Moves only go up this
    order, so neighbours that move simultaneously cannot swap communities. Rank also breaks near
    ties consistently across vertices.

    Volumes are joined to the vertices and sent with their labels, so the much larger set of
    edge messages is shuffled only once.
    """
    volumes = state.groupBy("label").agg(
        expr("sum(degree) AS volume"), expr("count(*) AS row_count")
    )
    members = state.select("id", "label")
    if is_broadcastable(level.vertex_count):
        members = members.join(broadcast(volumes.drop("row_count")), "label")
    else:
        members = hot_key_join(members, volumes, "label")
    candidates = (
        sharded_edges.send(members)
        .withColumn(
            "part", expr(f"pmod(hash(label), 1 + degree div {_DEGREE_PER_PART})")
        )
        .repartition("id", "part")
        .groupBy("id", "part", "label")
        .agg(
            expr("max(volume) AS volume"),
            expr("coalesce(sum(weight), 0) AS weight"),
            expr("max(degree) AS degree"),
            expr("bool_or(stay) AS stay"),
        )
    )
    rank = "(xxhash64(label) / pow(2, 64) + 0.5D)"
    gain = f"weight - degree * ((volume - if(stay, degree, 0)) / {level.total_weight})"
    should_move = f"max_by(size, appeal) > {previous_value_sql('size')}"
    return (
        candidates.selectExpr("*", f"({gain}) * (1 + {_NEAR_TIE}D * {rank}) AS appeal")
        .selectExpr("*", f"volume + {rank} AS size")
        .groupBy("id")
        .agg(
            expr(
                f"if({should_move}, max_by(label, appeal), {previous_value_sql('label')}) AS label"
            ),
            expr("max(degree) AS degree"),
            expr(f"{should_move} AS moved"),
        )
    )


def _optimize_labels(level: _Level) -> DataFrame:
    """Run local move passes, starting from singleton communities, until few vertices move.

    The loop terminates because the largest community changed by a pass can only grow.
    """
    lookup_bytes = level.vertex_count * ROW_BYTES
    dst_degrees = level.degrees.toDF("dst", "degree")
    edges = level.edges.filter("src != dst")
    edges = salted_lookup_join(
        edges, dst_degrees, ["dst"], "src", lookup_bytes=lookup_bytes
    )
    state = level.degrees.selectExpr("*", "id AS label")
    with laid_out(
        stage(edges), level.edge_count, level.degrees, _EDGES_PER_TASK
    ) as sharded_edges:
        while True:
            state, metrics = materialize_with_metrics(
                _run_local_move_pass(level, sharded_edges, state),
                share="avg(int(moved))",
            )
            if metrics["share"] < _SETTLED_SHARE:
                return sharded_edges.result(state).select("id", "label")


def communities(pairs: DataFrame, min_gain: float = 0.01) -> DataFrame:
    """Return each vertex's community as ``group_id`` and ``group_size``, ignoring edge direction.

    Communities become the vertices of the next level until a level improves modularity by less
    than ``min_gain``. Labels only propagate along edges, so no community spans two components.
    """
    undirected, metrics = materialize_with_metrics(
        undirected_edges(pairs), weight="2 * count_if(src != dst)"
    )
    labels_by_level = [vertices(undirected).withColumn("label", col("id"))]
    if metrics["weight"]:
        edges = symmetrize_edges(undirected.filter("src != dst")).selectExpr(
            "src", "dst", "1L AS weight"
        )
        level = _Level.of(edges, metrics["weight"])
        gain = min_gain
        while gain >= min_gain:
            labels = _optimize_labels(level)
            next_level = level.merged(labels)
            level, gain = next_level, next_level.modularity - level.modularity
            if gain > 0:
                labels_by_level.append(labels)
    return assign_group_ids(resolve_final_labels(labels_by_level))
