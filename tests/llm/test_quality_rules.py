import math

import numpy as np
import pytest

from gaugeline.llm.quality_rules import BUCKET_BITS, apply_quality_rules, fit_log_ratios
from gaugeline.llm.queries import quality_verdicts
from gaugeline.llm.queries_sql import QUALITY_MEASURES
from tests.llm.corpus import make_df, prose, sql_rows, table_rows, with_clashing_columns
from tests.support import assert_rows_equal


def test_quality_metrics_match_reference_sql(spark, corpus):
    rows = quality_verdicts(spark, corpus).collect()
    assert_rows_equal([row[:7] for row in rows], sql_rows(corpus, QUALITY_MEASURES))
    assert all(
        row.kept == (not row.base_failed and row.log_ratio >= -0.3) for row in rows
    )


def test_log_ratio_is_mean_over_unigrams_and_bigrams(spark):
    raw_df = make_df(spark, "documents", enumerate(["a b", "a", "c"]))
    log_ratios = fit_log_ratios(raw_df.filter("doc_id = 0"), raw_df, smoothing=2)

    def compute_log_ratio(trusted_count: int, raw_count: int) -> float:
        raw_prob = (raw_count + 1) / (5 + 2**BUCKET_BITS)
        return math.log((trusted_count + 2 * raw_prob) / (3 + 2) / raw_prob)

    expected = [
        (compute_log_ratio(1, 2) + 2 * compute_log_ratio(1, 1)) / 3,
        compute_log_ratio(1, 2),
        compute_log_ratio(0, 1),
    ]
    assert_rows_equal(
        apply_quality_rules(raw_df, log_ratios).select("doc_id", "log_ratio"),
        enumerate(expected),
    )


def test_filter_matches_quality_labels_on_held_out_documents(spark, standard_tables):
    quality_labels = {
        doc_id: is_good for doc_id, is_good, _ in table_rows(standard_tables, "labels")
    }
    documents = table_rows(standard_tables, "documents")
    trusted_rows = [
        row for row in documents if quality_labels.get(row[0]) and row[0] % 2
    ]
    raw_df = make_df(spark, "documents", documents)
    scored_df = apply_quality_rules(
        raw_df, fit_log_ratios(make_df(spark, "documents", trusted_rows), raw_df)
    )
    rows = scored_df.filter("doc_id % 2 = 0 AND NOT base_failed").collect()
    for label in (0, 1):
        pass_rate = np.mean(
            [row.kept for row in rows if quality_labels.get(row.doc_id) == label]
        )
        assert pass_rate == pytest.approx(label, abs=0.05)


def test_only_fixed_thresholds_apply_without_trusted_text(spark):
    documents = with_clashing_columns(
        make_df(spark, "documents", [(1, prose(1)), (2, "short")])
    )
    scored_df = apply_quality_rules(
        documents, fit_log_ratios(documents.limit(0), documents)
    )
    assert_rows_equal(
        scored_df.select("doc_id", "log_ratio", "kept", "size"),
        [(1, 0.0, True, "mine"), (2, 0.0, False, "mine")],
    )
