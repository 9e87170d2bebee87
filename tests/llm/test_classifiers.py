"""Tests for the toxicity and quality classifiers. The toxic texts are synthetic."""

from dataclasses import replace
from zlib import crc32

import numpy as np
import pytest

from gaugeline.llm import queries
from gaugeline.llm.ftrl import Training, fit_ftrl, sample_labelled_texts
from gaugeline.llm.quality_classifier import score_quality, train_quality
from gaugeline.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.corpus import (
    make_df,
    prose,
    table_rows,
    with_clashing_columns,
    write_tables,
)
from tests.support import assert_rows_equal, collect_rows

# Per query: number of folds, held-out fold, decision threshold and label column index.
TASKS = {
    queries.toxicity_scores: (3, 1, 0.7, 2),
    queries.quality_scores: (5, 0, 0.3, 1),
}
parametrize_classifiers = pytest.mark.parametrize(
    "scores", TASKS, ids=lambda query: query.__name__
)


def is_held_out(query, doc_id: int | None) -> bool:
    num_folds, held_out_fold, _, _ = TASKS[query]
    return (
        doc_id is not None and crc32(str(doc_id).encode()) % num_folds == held_out_fold
    )


def test_ftrl_update_matches_published_formula():
    config = Training(alpha=0.5, beta=1.0, l1=0.1, l2=0.2, updates=2)
    features, z, n, weights = np.array([2.0, 0.0, 0.01, 1.0]), *np.zeros((3, 4))
    for _ in range(2):
        gradient = (1 / (1 + np.exp(-weights @ features)) - 1) * features
        z += gradient - (np.sqrt(n + gradient**2) - np.sqrt(n)) / 0.5 * weights
        n += gradient**2
        weights = (
            (abs(z) > 0.1) * (np.sign(z) * 0.1 - z) / ((1 + np.sqrt(n)) / 0.5 + 0.2)
        )
    fitted = fit_ftrl([(np.array([0, 2]), features[[0, 2]], 1)], 3, config)
    assert fitted == pytest.approx(weights) and fitted[0] > 0 == fitted[2]


def test_skip_grams_detect_toxic_phrase_of_benign_words(spark):
    def make_text(doc_id: int) -> str:
        toxic = f"you f{doc_id} donkey"
        clean = f"you f{doc_id} g{doc_id} h{doc_id} donkey"
        return (
            f"{prose(doc_id, 20)} {clean if doc_id % 4 else toxic} {prose(-doc_id, 20)}"
        )

    documents = make_df(spark, "documents", [(i, make_text(i)) for i in range(400)])
    labels = make_df(spark, "labels", [(i, 1, int(i % 4 == 0)) for i in range(400)])
    model = train_toxicity(
        with_clashing_columns(documents), with_clashing_columns(labels)
    )
    assert len(model.weights) < 10
    retrained = train_toxicity(documents.repartition(5), labels.repartition(3))
    assert (retrained.weights.tolist(), retrained.bias) == (
        model.weights.tolist(),
        model.bias,
    )

    unseen_texts = ["“YOU utter donkey”", "a donkey met you", prose(1, 50_000)]
    unseen_texts.append(f"{unseen_texts[-1]} you old donkey")
    unseen_df = with_clashing_columns(
        make_df(spark, "documents", enumerate(unseen_texts))
    )
    scored = score_toxicity(unseen_df, model)
    assert_rows_equal(
        scored.select("doc_id", "predicted", "label"),
        [(0, 1, "mine"), (1, 0, "mine"), (2, 0, "mine"), (3, 1, "mine")],
    )


def test_quality_model_detects_repetition_of_unseen_words(spark):
    def repeat_words(text: str) -> str:
        return " ".join(word for word in text.split() for _ in range(4))

    rows = [(i, prose(i) if i % 3 else repeat_words(prose(i, 15))) for i in range(150)]
    labels = make_df(spark, "labels", [(i, int(i % 3 > 0), 0) for i in range(150)])
    model = train_quality(make_df(spark, "documents", rows), labels)
    unseen_df = make_df(
        spark,
        "documents",
        [(0, repeat_words("quite new words")), (1, "quite new words")],
    )
    assert_rows_equal(
        score_quality(unseen_df, model).select("doc_id", "predicted"), [(0, 0), (1, 1)]
    )


@pytest.mark.parametrize(
    ("train", "score", "bad"),
    [(train_toxicity, score_toxicity, 1), (train_quality, score_quality, 0)],
)
def test_learns_rare_word_despite_many_stronger_ngrams(spark, train, score, bad):
    long_text = " ".join(f"r{i}" for i in range(5000))
    texts = [
        f"{long_text if i < 40 else 'donkey' if i < 60 else ''} n{i}"
        for i in range(200)
    ]
    labels = make_df(
        spark, "labels", [(i, int(i >= 60), int(i < 60)) for i in range(200)]
    )
    model = train(make_df(spark, "documents", enumerate(texts)), labels)
    unseen_df = make_df(spark, "documents", [(0, "old donkey"), (1, "old friend")])
    assert_rows_equal(
        score(unseen_df, model).select("doc_id", "predicted"), [(0, bad), (1, 1 - bad)]
    )


def test_training_sample_respects_row_and_byte_limits(spark):
    documents = make_df(spark, "documents", [(i, f"{i:0100}") for i in range(500)] * 2)
    labels = spark.range(500).selectExpr("id AS doc_id", "1 AS label")
    assert (
        sample_labelled_texts(
            documents, labels, replace(Training(), max_rows=40)
        ).count()
        == 40
    )
    assert (
        60
        < sample_labelled_texts(documents, labels, Training(max_bytes=10_000)).count()
        < 140
    )


@parametrize_classifiers
def test_every_row_has_score_and_held_out_flag(spark, corpus, scores):
    rows = scores(spark, corpus).collect()
    doc_ids = [doc_id for doc_id, _, _ in table_rows(corpus, "documents")]
    assert_rows_equal(
        [row[:2] for row in rows], [(i, is_held_out(scores, i)) for i in doc_ids]
    )
    threshold = TASKS[scores][2]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
        for row in rows
    )


@parametrize_classifiers
def test_predicts_held_out_labels_without_leakage(
    spark, standard_tables, tmp_path, scores
):
    rows = scores(spark, standard_tables).collect()
    labels = table_rows(standard_tables, "labels")
    ground_truth = {label[0]: label[TASKS[scores][3]] for label in labels}
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in ground_truth]
    y_true, y_pred = np.array(
        [(ground_truth[row.doc_id], row.predicted) for row in held_out_rows]
    ).T
    assert np.mean(y_true == y_pred) >= 0.94
    assert all(np.mean(y_pred[y_true == label] == label) >= 0.65 for label in (0, 1))

    flipped_labels = [
        (i, 1 - q, 1 - t) if is_held_out(scores, i) else (i, q, t) for i, q, t in labels
    ]
    documents = table_rows(standard_tables, "documents")
    rescored = scores(
        spark, write_tables(tmp_path, documents=documents, labels=flipped_labels)
    )
    assert_rows_equal(collect_rows(rescored), map(tuple, rows))


def test_score_defaults_to_one_half_without_labels(spark):
    documents = make_df(spark, "documents", [(1, "a b c"), (2, None)])
    model = train_toxicity(documents, make_df(spark, "labels", []))
    assert_rows_equal(
        score_toxicity(documents, model).select("score", "predicted"), [(0.5, 0)] * 2
    )
