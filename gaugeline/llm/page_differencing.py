"""Main-text extraction by diffing each page against its neighbours on the same host.

Pages with adjacent URL paths usually share a template. Each page is paired with the previous
and next page in path order, their lines are aligned by longest common subsequence (LCS),
and the shared lines are removed.

The page's markup is used to correct two failure modes of diffing. Adverts and comments
vary between pages, so they are never detected as shared. Conversely, two articles can share a
paragraph, or be duplicates, without that text being part of the template.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    isnotnull,
    lag,
    lead,
    md5,
    unhex,
    xxhash64,
)

from gaugeline.llm.batches import (
    map_texts,
    slices,
    make_struct_array,
    temp_column_name,
    sanitize_text,
    with_struct_fields,
)
from gaugeline.llm.html_lines import PROSE_TAGS, Element, Line, extract_lines
from gaugeline.llm.url_reputation import url_host, url_path
from gaugeline.operators.joins import hot_key_join
from gaugeline.operators.ordering import assign_range_blocks
from gaugeline.workspace import stage


def _lcs_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length between ``left`` and each prefix of ``right``."""
    lengths = np.zeros(len(right) + 1, np.int32)
    for line in left:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right == line))
        )
    return lengths


def find_lcs_positions(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the positions in ``left`` of an LCS, using Hirschberg's linear-space algorithm."""
    common = set(left) & set(right)
    positions = [i for i, line in enumerate(left) if line in common]
    left, right = [left[i] for i in positions], [
        line for line in right if line in common
    ]
    remaining = iter(right)
    if all(line in remaining for line in left):
        return positions
    mid, right_array = len(left) // 2, np.array(right)
    suffix_lengths = _lcs_prefix_lengths(np.array(left[mid:][::-1]), right_array[::-1])[
        ::-1
    ]
    split = int(
        np.argmax(
            _lcs_prefix_lengths(np.array(left[:mid]), right_array) + suffix_lengths
        )
    )
    first_half = find_lcs_positions(left[:mid], right[:split])
    second_half = find_lcs_positions(left[mid:], right[split:])
    return [positions[i] for i in first_half] + [
        positions[mid + i] for i in second_half
    ]


def _hash_lines(pages: pa.Array) -> pa.Array:
    lines = (extract_lines(html) for html in pages.to_pylist())
    hashes = [[crc32(line.text.encode()) - 2**31 for line in page] for page in lines]
    return pa.array(hashes, pa.list_(pa.int32()))


def _with_neighbours(hashed_pages: DataFrame) -> DataFrame:
    """Add ``before`` and ``after``, the ``lines`` of the host's adjacent pages in path order.

    Pages are range-partitioned into even blocks to spread large hosts across tasks. Only pages at
    block boundaries go through a second window, which finds their neighbours in adjacent blocks.
    """
    sort_columns = ["path", "url", "version"]

    def build_neighbour_columns(*partition_keys: str) -> dict[str, Column]:
        window = Window.partitionBy(*partition_keys).orderBy(*sort_columns)
        return {
            "before": lag("lines").over(window),
            "after": lead("lines").over(window),
        }

    blocks = assign_range_blocks(hashed_pages, ["host", *sort_columns], "block")
    num_partitions = int(
        hashed_pages.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    paired = blocks.repartitionById(num_partitions, "block").withColumns(
        build_neighbour_columns("host", "block")
    )
    is_interior = isnotnull("before") & isnotnull("after")
    boundary_columns = {
        side: coalesce(side, lines)
        for side, lines in build_neighbour_columns("host").items()
    }
    return paired.filter(is_interior).union(
        paired.filter(~is_interior).withColumns(boundary_columns)
    )


def find_shared_lines(pages: DataFrame) -> DataFrame:
    """Return the line numbers ``shared`` with each neighbour, per ``url`` and HTML ``version``.

    ``row_count`` is the number of occurrences of the page. Pages without a host have no neighbours.
    """

    @arrow_udf("array<array<int>>")
    def align(lines: pa.Array, neighbours: pa.Array) -> pa.Array:
        pairs = zip(lines.to_pylist(), neighbours.to_pylist())
        shared = [
            [find_lcs_positions(page, other) for other in others]
            for page, others in pairs
        ]
        return pa.array(shared, pa.list_(pa.list_(pa.int32())))

    url = col("url")
    hashed_pages = pages.select(
        "url",
        xxhash64("html").alias("version"),
        map_texts("html", _hash_lines, "array<int>").alias("lines"),
    )
    distinct_pages = stage(
        hashed_pages.groupBy(hashed_pages.columns).agg(count("*").alias("row_count"))
    )
    with_url_parts = distinct_pages.withColumns(
        {"host": url_host(url), "path": url_path(url)}
    )
    neighbours = expr(
        "filter(array(before, after), other -> other IS NOT NULL AND host != '')"
    )
    shared = align("lines", neighbours).alias("shared")
    return _with_neighbours(with_url_parts).select(
        "url", "version", shared, "row_count"
    )


def _page_key(version: Column) -> Column:
    return unhex(md5(concat_ws(":", version, "url")))


def _drop_boilerplate_lines(lines: Sequence[Line]) -> dict[int, Line]:
    """Drop boilerplate lines. Markers that wrap the headline and most text count as layout only."""
    chars_by_marker: Counter[str] = Counter()
    for line in lines:
        for marker in line.element.furniture:
            chars_by_marker[marker] += len(line.text)
    half_length = sum(len(line.text) for line in lines) / 2
    headlines = (line.element for line in lines if line.element.tag == "h1")
    layout = {
        marker
        for headline in headlines
        for marker in headline.furniture
        if chars_by_marker[marker] > half_length
    }
    return {i: line for i, line in enumerate(lines) if line.element.furniture <= layout}


def _is_duplicate_article(lines: dict[int, Line], shared: set[int]) -> bool:
    """Check if a neighbour shares the headline and longest line, or all prose if no headline."""
    prose_lengths = {
        i: len(line.text) for i, line in lines.items() if not line.mostly_links
    }
    headlines = {i for i in prose_lengths if lines[i].element.tag == "h1"}
    signature_lines = (
        {*headlines, max(prose_lengths, key=prose_lengths.get)}
        if headlines
        else prose_lengths.keys()
    )
    return signature_lines <= shared


def _find_article_root(unique_lines: dict[int, Line]) -> Element:
    """Find the element with the most page-specific text, expanded to include its headline."""
    article_lines = {
        i: line for i, line in unique_lines.items() if line.element.article
    }
    weights: Counter[Element] = Counter()
    for line in (article_lines or unique_lines).values():
        weights[line.element.article or line.element.parent or line.element] += len(
            line.text
        )
    root = max(weights, key=weights.get)
    if article_lines:
        return root

    def matches_root(other: Element) -> bool:
        identifiable = root.names or root.tag == "section"
        return bool(identifiable) and (other.tag, other.names) == (root.tag, root.names)

    headlines = [
        i
        for i, line in unique_lines.items()
        if line.element.tag == "h1" and i < root.stop
    ]
    required_lines = [
        *headlines[-1:],
        *(other.first for other in weights if matches_root(other)),
    ]
    if not headlines and 2 * weights[root] <= weights.total():
        required_lines += unique_lines
    first = min(required_lines, default=root.first)
    last = max(required_lines, default=root.first)
    while (
        root.first > first
        or root.stop <= last
        or root.tag in PROSE_TAGS - {"section", "td"}
    ):
        root = root.parent
    return root


def main_lines(html: str, neighbours: Sequence[Sequence[int]]) -> list[str]:
    """Return the article's lines, given the line numbers shared with each neighbour.

    Shared and boilerplate lines are removed, and the rest are used to locate the article. A shared
    line inside it is restored only if it appears among the article's own paragraphs, and either the
    page declares an ``<article>`` or the other neighbour lacks the line. Neighbours that are
    duplicates of the page are ignored.
    """
    lines = _drop_boilerplate_lines(extract_lines(html))
    shared = [
        line_numbers
        for line_numbers in map(set, neighbours)
        if not _is_duplicate_article(lines, line_numbers)
    ]
    template_lines = set().union(*shared)
    content_lines = {
        i: line
        for i, line in lines.items()
        if line.element.article or not line.mostly_links
    }
    unique_lines = {
        i: line for i, line in content_lines.items() if i not in template_lines
    } or content_lines
    if not unique_lines:
        return []

    root = _find_article_root(unique_lines)
    element_keys = {
        (line.element.parent, line.element.tag, line.element.names)
        for line in unique_lines.values()
    }

    def should_restore(line_number: int, element: Element) -> bool:
        is_plain_prose = (
            element.parent is root and element.tag in PROSE_TAGS and not element.names
        )
        in_article_body = (
            is_plain_prose
            or (element.parent, element.tag, element.names) in element_keys
        )
        return in_article_body and (
            bool(root.article)
            or not all(line_number in line_numbers for line_numbers in shared)
        )

    return [
        line.text
        for i, line in content_lines.items()
        if root.first <= i < root.stop
        and (i in unique_lines or should_restore(i, line.element))
    ]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add the main ``text`` extracted from ``html``, along with ``n_chars`` and ``n_shared_lines``.

    The text has one line per block, in page order. Null or empty HTML gives empty text. Pages with
    no neighbours, or whose ``url`` is null or has no host, are extracted using markup alone.
    Duplicate rows are preserved and are not treated as each other's neighbours. Existing columns
    with the output names are replaced.

    Pairing and alignment use only a four-byte hash per line. The HTML is parsed twice and
    shuffled at most once, when the shared-line lookup is too large to broadcast. Heavily
    duplicated pages (hot keys) are never shuffled.
    """

    @arrow_udf("text string, n_chars long, n_shared_lines long")
    def extract(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for html_batch, shared in batches:
            for batch_slice in slices(html_batch):
                neighbours = [
                    line_numbers or []
                    for line_numbers in shared[batch_slice].to_pylist()
                ]
                texts = list(
                    map(
                        "\n".join,
                        map(
                            main_lines, html_batch[batch_slice].to_pylist(), neighbours
                        ),
                    )
                )
                yield make_struct_array(
                    text=pa.array(texts, pa.string()),
                    n_chars=np.array([len(text) for text in texts]),
                    n_shared_lines=np.array(
                        [len(set().union(*page)) for page in neighbours]
                    ),
                )

    join_key = temp_column_name(pages)
    keyed_pages = pages.withColumn(join_key, _page_key(xxhash64("html")))
    shared_column = temp_column_name(keyed_pages)
    shared_lines = find_shared_lines(pages).filter(
        "size(flatten(shared)) > 0 OR row_count > 1"
    )
    lookup = shared_lines.select(
        _page_key(col("version")).alias(join_key),
        col("shared").alias(shared_column),
        "row_count",
    )
    joined = hot_key_join(
        keyed_pages,
        lookup,
        join_key,
        "left",
        stage,
        f"4 * size(flatten({shared_column}))",
    )
    return with_struct_fields(
        joined, extract(sanitize_text("html"), shared_column)
    ).drop(join_key, shared_column)
