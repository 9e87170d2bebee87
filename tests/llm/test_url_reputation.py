"""Tests for URL rules and host reputation scoring. All hosts are fictional."""

import pytest

from gaugeline.llm.queries import URL_RULES, label_pages, url_verdicts
from gaugeline.llm.queries_sql import URL_RULE_MATCHES
from gaugeline.llm.url_reputation import Rule, filter_urls
from tests.llm.corpus import make_df, sql_rows, with_clashing_columns
from tests.support import assert_rows_equal

# Maps each host to (bad page count, good page count).
HISTORY = {
    **{f"{name}.junk.co.uk": (38, 2) for name in "abcd"},
    **{
        f"{name}.site{n}.{suffix}": (1, 30)
        for name in "ab"
        for n in "12"
        for suffix in ("co.uk", "org")
    },
    "unlucky.site1.org": (1, 0),
    "hacked.site1.org": (200, 10),
    "decent.junk.co.uk": (2, 200),
}


@pytest.fixture
def outcomes(spark):
    rows = [
        (f"http://{host}/", is_bad)
        for host, (bad_count, good_count) in HISTORY.items()
        for is_bad in [True] * bad_count + [False] * good_count
    ]
    invalid_rows = [(None, True), ("http://unlucky.site1.org/", None)]
    return spark.createDataFrame(rows + invalid_rows, "url string, bad boolean")


def run_url_filter(spark, outcomes, urls, rules=()) -> list:
    pages = make_df(spark, "pages", enumerate(urls))
    return filter_urls(pages, outcomes, rules).orderBy("page_id").collect()


@pytest.mark.parametrize("broadcast", [True, False])
def test_small_sample_host_rates_shrink_toward_domain_prior(
    spark, outcomes, request, broadcast
):
    if not broadcast:
        request.getfixturevalue("no_broadcasts")
    expected = {
        "a.junk.co.uk": "block",
        "user@A.junk.co.uk.:8080": "block",
        "decent.junk.co.uk": "allow",
        "unlucky.site1.org": "allow",
        "hacked.site1.org": "block",
        "unseen.co.uk": "allow",
        "192.0.2.1": "allow",
    }
    pages = run_url_filter(spark, outcomes, [f"http://{host}/" for host in expected])
    assert [page.verdict for page in pages] == list(expected.values())
    assert all(0 <= page.bad_rate_bound < page.bad_rate < 1 for page in pages)
    assert pages[0].bad_rate == pytest.approx(0.95, abs=0.03)


def test_blocks_unseen_host_only_if_sibling_hosts_are_consistently_bad(spark, outcomes):
    consistent_outcomes = outcomes.filter("url NOT RLIKE 'hacked|decent'")
    (mixed_result,) = run_url_filter(spark, outcomes, ["http://unseen.junk.co.uk/"])
    (consistent_result,) = run_url_filter(
        spark, consistent_outcomes, ["http://unseen.junk.co.uk/"]
    )
    assert 0.6 < mixed_result.bad_rate < consistent_result.bad_rate
    assert (mixed_result.verdict, consistent_result.verdict) == ("allow", "block")


def test_longest_matching_rule_overrides_shorter_rules_and_reputation(spark, outcomes):
    rules = [
        Rule("allow", "junk.co.uk", "/ok"),
        Rule("block", "org"),
        Rule("allow", "a.org", "/x"),
    ]
    rules += [Rule("block", "org", "/x/y")]
    urls = [
        "http://a.junk.co.uk/ok/1",
        "http://a.org/x/1",
        "http://ba.org/x",
        "http://a.org/x/y",
    ]
    assert [
        (page.rule, page.verdict)
        for page in run_url_filter(spark, outcomes, urls, rules)
    ] == [
        ("junk.co.uk/ok", "allow"),
        ("a.org/x", "allow"),
        ("org", "block"),
        ("org/x/y", "block"),
    ]


def test_empty_outcomes_block_nothing_and_other_columns_pass_through(spark, outcomes):
    pages = with_clashing_columns(
        make_df(spark, "pages", [(1, "http://" + "a." * 50_000, None)])
    )
    (page,) = filter_urls(
        pages.selectExpr("*", "1 AS bad_rate"), outcomes.limit(0)
    ).collect()
    assert (page.verdict, page.bad_rate, page.weight, page["a.b"]) == (
        "allow",
        0.5,
        "mine",
        "mine",
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_hot_host_with_single_url_does_not_cause_partition_skew(spark, outcomes):
    url_expr = "if(id % 3 = 0, 'http://a.junk.co.uk/', concat('http://site', id, '.test/')) AS url"
    pages = with_clashing_columns(
        spark.range(300, numPartitions=4).selectExpr(url_expr)
    )
    actual = (
        filter_urls(pages, outcomes)
        .selectExpr("verdict", "spark_partition_id()")
        .collect()
    )
    partition_ids = [
        partition_id for verdict, partition_id in actual if verdict == "block"
    ]
    assert (len(actual), len(partition_ids), len(set(partition_ids))) == (300, 100, 4)


def test_pages_inherit_labels_from_matching_documents(spark):
    first_html = "<title>A &amp; B</title><p>A &amp; B<p>more"
    second_html = "<title>C</title><p>C"
    pages = [(1, "u1", first_html), (2, "u2", second_html), (3, "u3", None)]
    outcomes = label_pages(
        make_df(spark, "pages", [*pages, (4, "http://best-casino.test", second_html)]),
        make_df(spark, "documents", [(7, "A & B\nmore"), (8, "C")]),
        make_df(spark, "labels", [(7, 1, 1), (8, 1, 0)]),
    )
    assert [row.bad for row in outcomes.orderBy("url").collect()] == [
        True,
        True,
        False,
        None,
    ]


@pytest.mark.parametrize("broadcast", [True, False])
def test_pages_match_on_full_text_not_prefix(spark, request, broadcast):
    if not broadcast:
        request.getfixturevalue("no_broadcasts")
    # All text and markup, including the malformed parts, is synthetic.
    prefix = "Welcome to our site. " * 500
    cases = [
        (f"{prefix}\nkind", f"<p>{prefix}<p>kind", False),
        (f"{prefix}\nvery  nice\n", f"<p><b>{prefix}<br>very&nbsp;n<i>ic</i>e", False),
        (f"{prefix}\nrude", f'<P title="a>b">{prefix}</P><!-- x -->rude', True),
        (f"{prefix}\nunlabelled", f"<p>{prefix}<p>unlabelled", None),
        ("&" * 80, "&amp;" * 80, True),
        (
            '<p> &lt; "é" &odd; &',
            "&lt;p&gt; &amp;lt; &quot;&eacute;&quot; &odd; &",
            True,
        ),
        (
            "'' \N{GRINNING FACE}€ &#xD800;",
            "&#39;&#x27; &#x1F600;&#128; &#xD800;",
            True,
        ),
    ]
    page_template = "<script>'<article>'</script><nav>Home</nav><article><h1>Hi</h1>{}</article>Imprint"
    pages = [
        (i, f"u{i}", page_template.format(html)) for i, (_, html, _) in enumerate(cases)
    ]
    documents = [(i, text) for i, (text, _, _) in enumerate(cases)]
    labels = [
        (i, 1, int(is_bad))
        for i, (_, _, is_bad) in enumerate(cases)
        if is_bad is not None
    ]
    outcomes = label_pages(
        make_df(spark, "pages", [*pages, (99, "empty", page_template.format(""))]),
        make_df(spark, "documents", [*documents, (99, " \n")]),
        make_df(spark, "labels", [*labels, (99, 0, 0)]),
    )
    expected = [(f"u{i}", is_bad) for i, (_, _, is_bad) in enumerate(cases)]
    assert_rows_equal(outcomes, [*expected, ("empty", None)])


def test_hosts_paths_and_rules_match_reference_sql_without_python_udfs(spark, corpus):
    verdicts_df = url_verdicts(spark, corpus)
    rows = verdicts_df.collect()
    assert_rows_equal([row[:4] for row in rows], sql_rows(corpus, URL_RULE_MATCHES))
    verdict_by_rule = {rule.host + rule.path: rule.verdict for rule in URL_RULES}
    verdict_by_reputation = {True: "block", False: "allow"}
    for row in rows:
        assert row.verdict == verdict_by_rule.get(
            row.rule, verdict_by_reputation[row.bad_rate_bound > 0.5]
        )
    assert "Python" not in verdicts_df._jdf.queryExecution().executedPlan().toString()
