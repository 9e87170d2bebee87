"""Analytics on a web crawl's link graph."""

from pyspark.sql import DataFrame, SparkSession

from gaugeline.jobs import graph_load, graph_reports
from gaugeline.operators.graph import components, degrees, paths
from gaugeline.operators.graph.communities import communities
from gaugeline.operators.graph.edge_list import edges_from_lines
from gaugeline.operators.graph.iteration import Graph
from gaugeline.operators.graph.pagerank import pagerank
from gaugeline.operators.graph.triangles import triangle_counts
from gaugeline.sources.catalog import load_table
from gaugeline.sources.stored_table import StoredTable
from gaugeline.workspace import scratch_folder


def _load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "web_link_lines")


def _load_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return edges_from_lines(_load_lines(spark, data_dir))


def web_edge_list_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the crawl's deduplicated links into a table and read them back."""
    table_path = scratch_folder(spark, "edges")
    graph_load.load_edge_lines(_load_lines(spark, data_dir), table_path)
    return StoredTable(spark, table_path).read().toDF("src_id", "dst_id", "line_count")


def web_in_degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pages by in-degree.

    Duplicate lines count as one link, and pages with only outgoing links have in-degree 0.
    """
    output_path = scratch_folder(spark, "distribution")
    graph_reports.write_in_degree_distribution(
        _load_lines(spark, data_dir), output_path
    )
    return StoredTable(spark, output_path).read()


def web_top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 pages by in-degree."""
    output_path = scratch_folder(spark, "top")
    graph_reports.write_top_destinations(
        _load_lines(spark, data_dir), output_path, limit=50
    )
    return StoredTable(spark, output_path).read()


def web_page_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the incoming, outgoing and mutual links of each page."""
    return degrees.degrees(_load_links(spark, data_dir)).withColumnRenamed(
        "id", "page_id"
    )


def web_in_degree_power_law(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a power law to each tail of the in-degree distribution and report goodness of fit."""
    distribution_df = degrees.distribution(
        degrees.in_degrees(_load_links(spark, data_dir))
    )
    return degrees.fit_power_law(distribution_df).withColumnRenamed(
        "tail_size", "tail_pages"
    )


def web_heavy_destinations_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: pages that are the destination of at least 0.2% of raw link lines.

    A single cheap scan identifies the dominant pages before the exact ranking is computed.
    """
    frequent_df = degrees.find_frequent_destinations(
        _load_links(spark, data_dir), share=0.002
    )
    return frequent_df.toDF("page_id", "approx_lines", "total_lines")


def web_hops_from_top_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hop distance from the most linked page to every reachable page."""
    graph = Graph.of(_load_links(spark, data_dir))
    top_page_df = degrees.most_linked(degrees.count_incoming(graph.edges), limit=1)
    return paths.breadth_first_search(graph, top_page_df).withColumnRenamed(
        "id", "page_id"
    )


def web_hop_plot_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of ordered page pairs within each distance from 1 to 10 hops.

    The curve flattens at the graph's effective diameter.
    """
    return paths.hop_plot(_load_links(spark, data_dir), max_hops=10)


def web_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's PageRank to within 1%.

    Unlike in-degree, PageRank weights each link by the rank of its source.
    """
    return pagerank(_load_links(spark, data_dir)).withColumnRenamed("id", "page_id")


def web_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's triangle count and local clustering coefficient."""
    return triangle_counts(_load_links(spark, data_dir)).withColumnRenamed(
        "id", "page_id"
    )


def web_weak_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weakly connected components of the link graph."""
    components_df = components.weak_components(_load_links(spark, data_dir))
    return components_df.toDF("page_id", "component_id", "component_size")


def web_strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strongly connected components and classify each page relative to the largest one."""
    components_df = components.strong_components(_load_links(spark, data_dir))
    return components_df.toDF("page_id", "component_id", "component_size", "web_region")


def web_link_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of densely linked pages, such as sites, using only the link structure."""
    return communities(_load_links(spark, data_dir)).toDF(
        "page_id", "community_id", "community_size"
    )
