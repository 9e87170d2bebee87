"""End-to-end tests for the corpus pipeline. The toxic and low-quality texts are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from gaugeline.llm.queries import load_piece_model
from gaugeline.sources.files import Folder
from gaugeline.workspace import stage
from tests.llm.corpus import (
    make_df,
    prose,
    table_rows,
    with_clashing_columns,
    write_tables,
)


def test_each_stage_filters_expected_documents_and_keeps_clean_ones(spark, tmp_path):
    clean = {i: prose(i, 100) for i in range(200)}
    toxic = {i: f"{prose(i)} you worthless idiot" for i in range(200, 240)}
    low_quality = {i: prose(i).replace(" ", " $$$ ") for i in range(240, 280)}
    duplicates = {i: clean[i - 280] + " again" * (i % 2) for i in range(280, 300)}
    texts = clean | toxic | low_quality | duplicates
    rows = [(i, text, "abc"[i % 3]) for i, text in texts.items()]
    labels = [(i, int(i not in low_quality), int(i in toxic)) for i in texts if i % 2]
    data_dir = write_tables(tmp_path, documents=rows, labels=labels)

    documents = with_clashing_columns(make_df(spark, "documents", rows))
    results = [documents]
    for _, transform in corpus_pipeline.STAGES:
        results.append(stage(transform(spark, results[-1], data_dir)))
    assert all(result.dtypes == documents.dtypes for result in results[:-1])

    id_counts = [
        Counter(row.doc_id for row in result.collect()) for result in results[1:]
    ]
    assert id_counts[:3] == [
        Counter([*ids])
        for ids in (clean | low_quality | duplicates, clean | duplicates, clean)
    ]
    assert Counter("abc"[i % 3] for i in id_counts[3].elements()) == {
        "a": 125,
        "b": 50,
        "c": 25,
    }
    assert id_counts[4] == id_counts[3]


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    data_dir = write_tables(tmp_path, documents=[(1, "a"), (2, "b"), (3, "c")])
    staged_files = []

    def make_filter_stage(condition: str):
        def transform(spark, docs, data_dir):
            staged_df = stage(docs)
            staged_files.extend(staged_df.inputFiles())
            return staged_df.filter(condition)

        return transform

    def run_pipeline(first_filter: str, second_filter: str) -> list[int]:
        stages = [
            ("first", make_filter_stage(first_filter)),
            ("second", make_filter_stage(second_filter)),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        result = corpus_pipeline.run(spark, data_dir, str(tmp_path / "work"))
        return [row.doc_id for row in result.collect()]

    with pytest.raises(Exception, match="stopped"):
        run_pipeline("doc_id > 1", "boolean(raise_error('stopped'))")
    assert run_pipeline("boolean(raise_error('run twice'))", "doc_id < 3") == [2]
    assert staged_files and not any(
        Folder(spark, path).exists() for path in staged_files
    )


def test_output_contains_token_ids_of_complete_input_texts(spark, corpus):
    processor = load_piece_model().processor()
    documents = table_rows(corpus, "documents")
    encoded_inputs = {
        (doc_id, tuple(processor.encode(text or ""))) for doc_id, text, _ in documents
    }
    rows = corpus_pipeline.run(spark, corpus).collect()
    output_counts = Counter((row.doc_id, tuple(row.ids)) for row in rows)
    assert bool(rows) == bool(documents) and output_counts.keys() <= encoded_inputs
    assert all(count <= 3 for count in output_counts.values())
    assert all(row.n_tokens == len(row.ids) for row in rows)
