"""Graph reports computed directly from edge-list files or from a stored ``edges`` table."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gaugeline.jobs.choices import resolve_choice
from gaugeline.models.link_prediction import suggest_links
from gaugeline.operators.graph import components, degrees, edge_list, paths, routes
from gaugeline.operators.graph.cocitation import cocited
from gaugeline.operators.graph.communities import communities
from gaugeline.operators.graph.pagerank import pagerank
from gaugeline.operators.graph.triangles import triangle_counts
from gaugeline.sources import text_files
from gaugeline.sources.stored_table import StoredTable, read_rows
from gaugeline.workspace import materialize_with_metrics

ANALYSES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "degrees": degrees.degrees,
    "pagerank": pagerank,
    "triangles": triangle_counts,
    "weak-components": components.weak_components,
    "strong-components": components.strong_components,
    "communities": communities,
    "hop-plot": paths.hop_plot,
    "chain-depths": paths.chain_depths,
    "cocited": cocited,
    "suggested-links": suggest_links,
}

logger = logging.getLogger(__name__)


def _compute_in_degrees_from_lines(lines: DataFrame) -> tuple[DataFrame, int]:
    """Compute every vertex's in-degree and the number of malformed lines in a single scan.

    Both aggregations treat the malformed lines as a single edge with null endpoints.
    """
    is_data_line = f"src IS NOT NULL OR NOT {edge_list.IS_COMMENT_OR_BLANK}"
    edges = (
        edge_list.parse_edge_lines(lines)
        .filter(is_data_line)
        .groupBy("src", "dst")
        .count()
    )
    in_degrees, metrics = materialize_with_metrics(
        degrees.count_incoming(edges, weight="if(dst IS NULL, count, 1)"),
        malformed="coalesce(sum(if(id IS NULL, in_degree, 0)), 0)",
    )
    logger.info("Skipped %d malformed lines", metrics["malformed"])
    return in_degrees.filter("id IS NOT NULL"), metrics["malformed"]


def write_in_degree_distribution(lines: DataFrame, target: str) -> int:
    """Write the page count for each in-degree; return the number of malformed lines."""
    in_degrees, malformed_count = _compute_in_degrees_from_lines(lines)
    distribution = degrees.distribution(in_degrees).toDF("in_degree", "page_count")
    StoredTable(lines.sparkSession, target).replace(distribution)
    return malformed_count


def write_top_destinations(lines: DataFrame, target: str, limit: int = 50) -> int:
    """Write the top pages ranked by in-degree; return the number of malformed lines."""
    in_degrees, malformed_count = _compute_in_degrees_from_lines(lines)
    top_pages = degrees.most_linked(in_degrees, limit).withColumnRenamed(
        "id", "page_id"
    )
    StoredTable(lines.sparkSession, target).replace(top_pages)
    return malformed_count


def report_in_degree_distribution(
    spark: SparkSession, folder: str, target: str
) -> dict[str, int]:
    """Write the in-degree distribution for a folder of edge-list files."""
    lines = text_files.read_lines(spark, folder)
    return {"malformed_lines": write_in_degree_distribution(lines, target)}


def report_top_destinations(
    spark: SparkSession, folder: str, target: str, limit: int = 50
) -> dict[str, int]:
    """Write the top pages by in-degree for a folder of edge-list files."""
    lines = text_files.read_lines(spark, folder)
    return {"malformed_lines": write_top_destinations(lines, target, limit)}


def _build_request_df(spark: SparkSession, **ids: int) -> DataFrame:
    return spark.range(1).select(
        [lit(id_).cast("long").alias(name) for name, id_ in ids.items()]
    )


def find_neighbors(
    spark: SparkSession, edges: str, vertex: int, direction: str = "both"
) -> DataFrame:
    """Find a vertex's neighbors in the given direction: ``in``, ``out`` or ``both``."""
    if direction not in ("in", "out", "both"):
        raise ValueError(
            f"The direction must be 'in', 'out' or 'both', not {direction!r}"
        )
    request = _build_request_df(spark, id=vertex).withColumn(
        "direction", lit(direction)
    )
    return degrees.neighbors(read_rows(spark, edges), request)


def rank_by_in_degree(spark: SparkSession, edges: str, limit: int = 50) -> DataFrame:
    """Rank the top vertices by in-degree centrality."""
    return degrees.centrality(degrees.in_degrees(read_rows(spark, edges)), limit)


def find_shortest_path(
    spark: SparkSession, edges: str, origin: int, target: int
) -> DataFrame:
    """Find a shortest path from ``origin`` to ``target``; return no rows if none exists."""
    request = _build_request_df(spark, origin=origin, target=target)
    return routes.shortest_paths(read_rows(spark, edges), request)


def analyse_graph(spark: SparkSession, edges: str, analysis: str) -> DataFrame:
    """Run an analysis of the whole graph, such as pagerank or communities."""
    return resolve_choice(ANALYSES, analysis)(
        read_rows(spark, edges).select("src", "dst")
    )
