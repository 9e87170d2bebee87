"""Jobs that load edge-list and citation files into stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from gaugeline.jobs.quarantine import LoadReport, quarantine_path, quarantine_bad_rows
from gaugeline.operators.graph import edge_list
from gaugeline.sources import text_files
from gaugeline.sources.stored_table import StoredTable
from gaugeline.workspace import checkpoint, temporary_stages


def load_edge_list(
    spark: SparkSession, folder: str, target: str, strict: bool = False
) -> LoadReport:
    """Load the distinct edges from a folder of edge-list files into a stored table."""
    return load_edge_lines(text_files.read_lines(spark, folder), target, strict)


def load_edge_lines(lines: DataFrame, target: str, strict: bool = False) -> LoadReport:
    """Quarantine malformed lines, and store each distinct edge with its ``line_count``."""
    report = quarantine_bad_rows(
        edge_list.validate_edge_lines(lines), quarantine_path(target, "lines"), strict
    )
    edges = (
        edge_list.edges_from_lines(lines)
        .groupBy("src", "dst")
        .agg(count("*").alias("line_count"))
    )
    StoredTable(lines.sparkSession, target).replace(edges)
    return report


def graph_tables(spark: SparkSession, location: str) -> tuple[StoredTable, StoredTable]:
    """Return the vertex and edge tables of a stored graph."""
    return StoredTable(spark, f"{location}/vertices"), StoredTable(
        spark, f"{location}/edges"
    )


def audit_citation_files(
    spark: SparkSession, csv_path: str, separator: str = ","
) -> DataFrame:
    """Count the valid, incomplete and cycle-forming rows in citation files before an import."""
    return edge_list.count_citations_by_kind(
        text_files.read_citation_files(spark, csv_path, separator)
    )


@temporary_stages()
def import_citation_files(
    spark: SparkSession,
    csv_path: str,
    location: str,
    separator: str = ",",
    strict: bool = False,
) -> LoadReport:
    """Import citation files into the stored graph at ``location``."""
    citations = text_files.read_citation_files(spark, csv_path, separator)
    return import_citations(citations, location, strict)


def import_citations(
    citations: DataFrame, location: str, strict: bool = False
) -> LoadReport:
    """Insert the patents and citations that are not already in the stored graph.

    Patents are committed first, so an interrupted import leaves no dangling edges.
    """
    report = quarantine_bad_rows(
        edge_list.validate_citations(citations), quarantine_path(location), strict
    )
    edges = edge_list.edges_from_citations(citations)
    vertex_table, edge_table = graph_tables(citations.sparkSession, location)
    vertex_table.add_missing(edge_list.vertices(edges))
    edge_table.add_missing(edges.distinct())
    return report


@temporary_stages()
def cut_trial_graph_from_files(
    spark: SparkSession,
    csv_path: str,
    location: str,
    limit: int = 5000,
    separator: str = ",",
) -> None:
    """Write a small sample graph from the first citations in the files, for testing queries."""
    citations = text_files.read_citation_files(spark, csv_path, separator)
    write_sample_graph(citations, location, limit)


def write_sample_graph(citations: DataFrame, location: str, limit: int) -> None:
    """Overwrite the graph at ``location`` with the first ``limit`` complete citations."""
    sample_edges = checkpoint(
        edge_list.take_first_edges(
            edge_list.edges_from_citations(citations, "row_id"), limit
        )
    )
    vertex_table, edge_table = graph_tables(citations.sparkSession, location)
    vertex_table.replace(edge_list.vertices(sample_edges))
    edge_table.replace(sample_edges)


def read_vertex_degrees(spark: SparkSession, location: str) -> DataFrame:
    """Return the out-degree and in-degree of every vertex in the stored graph."""
    vertices, edges = (table.read() for table in graph_tables(spark, location))
    return (
        vertices.unionByName(
            edge_list.explode_endpoints(edges), allowMissingColumns=True
        )
        .groupBy("id")
        .agg(
            expr("count_if(is_dst = 0) AS out_degree"),
            expr("count_if(is_dst = 1) AS in_degree"),
        )
    )
