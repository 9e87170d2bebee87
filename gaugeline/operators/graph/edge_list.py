"""Convert edge-list lines and citations to *pairs*: ``src``/``dst`` rows, including duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from gaugeline.functions.cells import first_failed_check, matches
from gaugeline.operators.columns import with_columns_evaluated_once
from gaugeline.operators.joins import ROW_BYTES, salted_lookup_join
from gaugeline.operators.ordering import top_n_rows

IS_EDGE = matches("line_text", r"[ \t]*+[0-9]{1,18}+[ \t]++[0-9]{1,18}+[ \t]*+")
IS_COMMENT_OR_BLANK = matches("line_text", r"[ \t]*+(?s:#.*+)?")

_IS_COMPLETE = "citing_id IS NOT NULL AND cited_id IS NOT NULL"


def parse_edge_lines(lines: DataFrame) -> DataFrame:
    """Add ``src`` and ``dst``, both null unless ``line_text`` is two numbers of up to 18 digits."""
    normalized = lines.withColumn(
        "_numbers", expr(rf"if({IS_EDGE}, trim(replace(line_text, '\t', ' ')), NULL)")
    )
    endpoints = {
        endpoint: expr(f"bigint(substring_index(_numbers, ' ', {position}))")
        for endpoint, position in (("src", 1), ("dst", -1))
    }
    return with_columns_evaluated_once(normalized, **endpoints).drop("_numbers")


def edges_from_lines(lines: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one pair for each valid edge line."""
    return (
        parse_edge_lines(lines)
        .filter("src IS NOT NULL")
        .select("src", "dst", *extra_cols)
    )


def validate_edge_lines(lines: DataFrame) -> DataFrame:
    """Drop comments and blank lines, and add a ``reject_reason`` to malformed edge lines."""
    data_lines = lines.filter(f"NOT {IS_COMMENT_OR_BLANK}")
    return data_lines.withColumn(
        "reject_reason", first_failed_check({"no edge": f"NOT {IS_EDGE}"})
    )


def validate_citations(citations: DataFrame) -> DataFrame:
    """Add a ``reject_reason`` to citation rows with a missing id."""
    checks = {
        f"missing {name}": f"{name} IS NULL" for name in ("citing_id", "cited_id")
    }
    return citations.withColumn("reject_reason", first_failed_check(checks))


def edges_from_citations(citations: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one pair, from citing to cited, for each row that has both ids."""
    return citations.filter(_IS_COMPLETE).selectExpr(
        "citing_id AS src", "cited_id AS dst", *extra_cols
    )


def count_citations_by_kind(citations: DataFrame) -> DataFrame:
    """Count rows and distinct pairs per citation ``kind``.

    A valid citation points ``backward``, to a smaller id. ``incomplete`` citations cannot be
    loaded, while ``self``, ``mutual`` and ``forward`` citations can create cycles.
    """
    kind = """
        CASE WHEN NOT is_complete THEN 'incomplete' WHEN low = high THEN 'self'
            WHEN backward AND forward THEN 'mutual' WHEN forward THEN 'forward'
            ELSE 'backward' END AS kind"""
    return (
        citations.groupBy(
            expr("least(citing_id, cited_id) AS low"),
            expr("greatest(citing_id, cited_id) AS high"),
            expr(f"{_IS_COMPLETE} AS is_complete"),
        )
        .agg(
            expr("count(*) AS row_count"),
            expr("bool_or(citing_id > cited_id) AS backward"),
            expr("bool_or(citing_id < cited_id) AS forward"),
        )
        .selectExpr(kind, "row_count")
        .groupBy("kind")
        .agg(
            expr("sum(row_count) AS row_count"),
            expr(
                "count_if(kind != 'incomplete') + count_if(kind = 'mutual') AS pair_count"
            ),
        )
    )


def take_first_edges(pairs: DataFrame, limit: int) -> DataFrame:
    """Return the distinct edges among the first ``limit`` pairs by ``row_id``."""
    return (
        top_n_rows(pairs, ["row_id"], limit, "place")
        .groupBy("src", "dst")
        .agg(F.min("row_id").alias("first_row_id"), count("*").alias("row_count"))
    )


def explode_endpoints(pairs: DataFrame) -> DataFrame:
    """Explode each pair into one row per endpoint ``id``, with ``is_dst`` set to 0 or 1."""
    return pairs.selectExpr("*", "posexplode(array(src, dst)) AS (is_dst, id)")


def vertices(pairs: DataFrame) -> DataFrame:
    """Return the distinct endpoints as ``id``."""
    return explode_endpoints(pairs).select("id").distinct()


def undirected_edges(pairs: DataFrame) -> DataFrame:
    """Normalize pairs to ``src <= dst`` and deduplicate them."""
    return pairs.selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst"
    ).distinct()


def symmetrize_edges(pairs: DataFrame) -> DataFrame:
    """Emit each pair in both directions with a ``reversed`` flag, in a single scan."""
    both_directions = (
        "stack(2, src, dst, false, dst, src, true) AS (src, dst, reversed)"
    )
    return pairs.selectExpr(both_directions, *pairs.drop("src", "dst").columns)


def with_vertex_attributes(
    edges: DataFrame, attributes: DataFrame, vertex_count: int
) -> DataFrame:
    """Left-join vertex attributes by ``id`` to both endpoints as ``src_<name>``, ``dst_<name>``."""
    attribute_cols = attributes.drop("id").columns
    lookup_bytes = vertex_count * ROW_BYTES
    for endpoint, other_endpoint in (("src", "dst"), ("dst", "src")):
        lookup = attributes.selectExpr(
            f"id AS {endpoint}",
            *[f"{name} AS {endpoint}_{name}" for name in attribute_cols],
        )
        edges = salted_lookup_join(
            edges, lookup, [endpoint], other_endpoint, "left", lookup_bytes
        )
    return edges
