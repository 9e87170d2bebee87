"""Tests for the licence scan. The notices are modified or synthetic."""

import pytest

from gaugeline.llm.license_scan import build_license_index, scan_licenses
from gaugeline.llm.license_templates import TEMPLATES, Template
from gaugeline.llm.queries import license_findings
from gaugeline.llm.queries_sql import LICENSE_FAMILY_MENTIONS
from tests.llm.corpus import (
    make_df,
    prose,
    sql_rows,
    with_clashing_columns,
    write_tables,
)
from tests.support import assert_rows_equal

GRANT_TEMPLATE = Template(
    "grant", "you may [copy and share] this little work as long as [credit is given]"
)


def collect_matches(spark, texts, templates) -> list[list]:
    documents = with_clashing_columns(make_df(spark, "documents", enumerate(texts)))
    scanned = scan_licenses(documents, build_license_index(documents, templates))
    return [row.matches for row in scanned.orderBy("doc_id").collect()]


def test_license_family_mentions_match_reference_sql(spark, corpus):
    rows = license_findings(spark, corpus).collect()
    assert_rows_equal(
        [row[:6] for row in rows], sql_rows(corpus, LICENSE_FAMILY_MENTIONS)
    )
    for row in rows:
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert 0 <= row.score <= 1 and bool(row.score) == bool(row.labels)


def test_notices_add_labels_and_phrases_do_not_span_documents(spark, tmp_path):
    texts = [
        "Under CC BY-NC. All rights reserved. cc",
        "by",
        f"{prose(0, 30_000)} MIT License",
    ]
    findings = license_findings(
        spark, write_tables(tmp_path, documents=enumerate(texts))
    )
    assert_rows_equal(
        findings.select("doc_id", "n_base", "last_word", "labels"),
        [
            (0, 1, 1, "all-rights-reserved,cc-by,cc-by-nc"),
            (1, 0, None, ""),
            (2, 1, 30_000, "mit"),
        ],
    )


def test_every_template_fully_matches_its_own_text(spark):
    matches_per_doc = collect_matches(
        spark, [template.wording for template in TEMPLATES], TEMPLATES
    )
    for template_index, matches in enumerate(matches_per_doc):
        assert [
            match.score for match in matches if match.template == template_index
        ] == [1.0]


def test_allows_fuzzy_matches_but_requires_key_phrases(spark):
    exact, fuzzy, altered_phrase, phrase_only, distant_phrases = collect_matches(
        spark,
        [
            "Note: you may copy and share this little work as long as credit is given.",
            "You may COPY and share this small new work, as long as credit is given!",
            "you may copy and sell this little work as long as credit is given",
            "copy and share",
            f"you may copy and share this little work as long as {prose(1)} credit is given",
        ],
        [GRANT_TEMPLATE],
    )
    assert [(match.first_word, match.score) for match in exact] == [(3, 1.0)]
    assert [match.first_word for match in fuzzy] == [2] and 0.5 < fuzzy[0].score < 1
    assert altered_phrase == phrase_only == distant_phrases == []


def test_templates_are_indexed_by_rarest_corpus_words(spark):
    documents = make_df(
        spark, "documents", enumerate(["by by by", "by the", "the by cc"])
    )
    (entry,) = build_license_index(
        documents, [Template("t", "rare [the cc by]")]
    ).entries
    assert (entry.postings, entry.lead) == ([0, 2, 1, 3], 2)
    with pytest.raises(ValueError, match="needs key phrases"):
        build_license_index(documents, [Template("t", "no phrase")])
