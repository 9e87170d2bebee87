"""Tests for main-text extraction. All pages, including the malformed HTML, are synthetic."""

import re
from functools import cache
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugeline.llm.html_lines import extract_lines
from gaugeline.llm.page_differencing import (
    find_lcs_positions,
    extract_main_text,
    main_lines,
)
from gaugeline.llm.queries import page_main_texts
from gaugeline.session import sql_settings
from tests.llm.corpus import make_df, prose, table_rows, with_clashing_columns
from tests.support import assert_rows_equal

SEQUENCES = st.lists(st.integers(0, 4), max_size=14)
TAGS = "p /p div /div li td tr b /b h1 article nav br".split()
FRAGMENTS = [*(f"<{tag}>" for tag in TAGS), "<a", "<", "x", "&#1"]


def make_non_semantic_page(*paragraphs: str) -> str:
    """Build a page with no semantic markup to distinguish boilerplate from the article."""
    lines = ["Welcome to the site", *paragraphs, "Sign up for news", "Imprint"]
    return "".join(f"<p>{line}</p>" for line in lines)


def extract_texts(spark, pages: list[tuple[str, str]]) -> list[str]:
    pages_df = make_df(spark, "pages", [(i, *page) for i, page in enumerate(pages)])
    return [
        page.text for page in extract_main_text(pages_df).orderBy("page_id").collect()
    ]


@settings(deadline=None, database=None)
@given(SEQUENCES, SEQUENCES)
def test_alignment_is_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i: int, j: int) -> int:
        if i == len(left) or j == len(right):
            return 0
        matched = lcs_length(i + 1, j + 1) + (left[i] == right[j])
        return max(matched, lcs_length(i + 1, j), lcs_length(i, j + 1))

    positions = find_lcs_positions(left, right)
    remaining = iter(right)
    assert positions == sorted(set(positions)) and len(positions) == lcs_length(0, 0)
    assert all(left[pos] in remaining for pos in positions)


@pytest.mark.parametrize(
    ("html", "lines"),
    [
        (
            "<title>t</title><script>a='</p><p>x'</script><style>p{}</style><!-- <p>c -->",
            [],
        ),
        (
            "<P>a\n <b>b</b>c&nbsp;&amp;&#x41;&lt;i&gt;<br>d<p>e",
            ["a bc &A<i>", "d", "e"],
        ),
        (
            "<ul><li>a<li>b</ul>1 < 2 <a title='>'>c</a></span><img src=x",
            ["a", "b", "1 < 2 c"],
        ),
        ("<p>a<span hidden>b</span><button>c</button><svg/> d", ["a d"]),
        ("&#" + "0" * 5000 + "65;", ["A"]),
    ],
    ids=["invisible", "inline", "sloppy", "hidden", "long reference"],
)
def test_extracts_visible_blocks_as_lines(html, lines):
    assert [line.text for line in extract_lines(html)] == lines


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25), st.lists(SEQUENCES, max_size=2)
)
def test_main_lines_are_subsequence_of_page_lines(fragments, neighbors):
    remaining = (line.text for line in extract_lines("".join(fragments)))
    assert all(line in remaining for line in main_lines("".join(fragments), neighbors))


def test_removes_tagged_boilerplate_without_neighbor_pages():
    html = """
        <form><div class="page has-sidebar"><header>Site</header><div id="cookie-bar">Cookies</div>
        <article><header><h1>Title</h1></header><p>First</p><div class="ad">Buy</div><p>Second
        <article>A comment</article><footer>Tags</footer></article>
        <aside><article>A teaser that is longer than the article itself</article></aside>"""
    assert main_lines(html, []) == ["Title", "First", "Second"]


def test_keeps_article_inside_wrapper_with_boilerplate_class():
    html = f'<form><div class="sidebar-left"><nav>Menu</nav><div><h1>Title</h1><p>{prose(1)}'
    assert main_lines(html, []) == ["Title", prose(1)]


def test_separates_article_from_untagged_menus_and_comments():
    comments = "".join(f"<div><p>{prose(seed, 30)}</p></div>" for seed in range(3, 9))
    html = f"""
        <div><a>Home</a> <a>News</a></div>
        <div><h1>Title</h1><div><p>{prose(1)}</p><p>{prose(2)}</p></div></div>
        <div>{comments}</div>"""
    assert main_lines(html, []) == ["Title", prose(1), prose(2)]


@pytest.mark.usefixtures("no_broadcasts")
def test_removes_template_lines_across_host_block_boundaries(spark):
    pages = [
        (f"http://a.org/{i:02}", make_non_semantic_page(prose(i), f"#{i // 2}"))
        for i in range(30)
    ]
    pages += [("http://b.org/00", make_non_semantic_page("alone"))]
    with sql_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result_df = extract_main_text(
            make_df(spark, "pages", [(0, *page) for page in pages])
        )
        actual = result_df.orderBy("url").collect()
    assert [page.n_shared_lines for page in actual] == [4] * 30 + [0]
    assert [page.text.split("\n#")[0] for page in actual[:30]] == [
        prose(i) for i in range(30)
    ]
    assert actual[30].text == "Welcome to the site\nalone\nSign up for news\nImprint"


def test_duplicate_pages_and_shared_paragraphs_are_not_treated_as_template(spark):
    def make_article_page(title: str, *paragraphs: str) -> str:
        body = "".join(f"<p>{paragraph}" for paragraph in paragraphs)
        return f"<div>Menu</div><article><h1>{title}</h1>{body}<div>Follow us</div></article>"

    articles = [
        ("A", "quote", "a"),
        ("B", "quote", "b"),
        ("B", "quote", "b"),
        ("C", "quote"),
    ]
    pages = [
        (f"http://a.org/{i}", make_article_page(*article))
        for i, article in enumerate(articles)
    ]
    assert extract_texts(spark, pages) == ["\n".join(article) for article in articles]


def test_long_and_deeply_nested_pages_are_not_truncated(spark):
    bodies = [[f"{name} {i}" for i in range(20_000)] for name in "ab"]
    pages = [
        (f"http://a.org/{body[0]}", "<div>" * 5000 + make_non_semantic_page(*body))
        for body in bodies
    ]
    assert extract_texts(spark, pages) == ["\n".join(body) for body in bodies]


def test_extracted_text_matches_article_for_every_page(spark, corpus):
    expected = []
    for page_id, url, html in table_rows(corpus, "pages"):
        article = (html or "").rpartition("<article>")[2].partition("</article>")[0]
        blocks = (
            " ".join(unescape(block).split()) for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(page_main_texts(spark, corpus).drop("n_shared_lines"), expected)


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("url", ["http://a.org/", None])
def test_heavily_duplicated_page_does_not_cause_partition_skew(spark, url):
    rows = [
        (page_id, f"http://b.org/{page_id}", make_non_semantic_page(prose(page_id)))
        for page_id in range(1, 40)
    ]
    rows += [
        (40, "no host", make_non_semantic_page("other")),
        *[(0, url, make_non_semantic_page("same"))] * 40,
    ]
    pages = with_clashing_columns(make_df(spark, "pages", rows)).repartition(4)
    with sql_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = (
            extract_main_text(pages)
            .selectExpr("*", "spark_partition_id() AS task")
            .collect()
        )
    assert len({page.task for page in actual if page.page_id == 0}) == 4
    expected = [
        (page_id, 3 if 0 < page_id < 40 else 0, "mine") for page_id, _, _ in rows
    ]
    assert_rows_equal(
        [(page.page_id, page.n_shared_lines, page.row_count) for page in actual],
        expected,
    )


def test_other_columns_pass_through(spark):
    pages = with_clashing_columns(
        make_df(spark, "pages", [(1, "http://a.org/", "<p>a")])
    )
    result_df = extract_main_text(pages.selectExpr("*", "0 AS text"))
    assert_rows_equal(result_df, [(*pages.first(), "a", 1, 0)])
