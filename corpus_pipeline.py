"""Corpus preprocessing pipeline that converts raw documents to shuffled shards of token ids.

The pipeline filters out toxic documents, then low-quality documents, then near duplicates. The
remaining documents are resampled to the target source weights and tokenized. Both classifiers are
trained on the ``documents`` and ``labels`` tables in ``sf_dir``, and every stage processes its
entire input.

See each operator for its handling of nulls, empty texts, duplicate rows and empty tables. Every
stage except the last returns exactly its input columns, regardless of their names.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, struct

from gaugeline.llm import queries
from gaugeline.llm.mixing import plan_mix
from gaugeline.llm.near_duplicates import drop_near_duplicates
from gaugeline.llm.quality_classifier import score_quality
from gaugeline.llm.sentence_pieces import encode_pieces
from gaugeline.llm.toxicity import score_toxicity
from gaugeline.session import build_session
from gaugeline.sources.files import Folder
from gaugeline.workspace import scratch_folder, temporary_stages


def _filter_by_prediction(
    label: int, docs: DataFrame, score: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Keep documents predicted as ``label``, without overwriting any of their columns."""
    scored = score(docs.select("text", struct("*").alias("document")))
    return scored.filter(col("predicted") == label).select("document.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the toxicity model does not flag."""
    model = queries.train_toxicity_model(spark, sf_dir)
    return _filter_by_prediction(0, docs, lambda df: score_toxicity(df, model))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality model accepts."""
    model = queries.train_quality_model(spark, sf_dir)
    return _filter_by_prediction(1, docs, lambda df: score_quality(df, model))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% overlap of five-word shingles)."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source weights, using each document up to three times, and shuffle."""
    return plan_mix(docs, queries.SOURCE_WEIGHTS).shuffled(shard=None)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``source``, ``n_tokens`` and ``ids`` per row, including duplicates."""
    encoded = encode_pieces(docs, queries.load_piece_model())
    return encoded.select(
        "doc_id", "source", size("ids").cast("long").alias("n_tokens"), "ids"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_classifier", drop_low_quality),
    ("near_duplicates", deduplicate),
    ("source_mixing", mix_sources),
    ("sentence_pieces", tokenize),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, checkpointing each result to Parquet.

    Checkpoints persist in ``work_dir`` if given, or in the shared scratch folder until the
    application ends. A run resumes after any completed stages, so new input needs a new folder.
    """
    checkpoint_dir = Folder(spark, work_dir or scratch_folder(spark, "pipeline"))
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        success_marker = f"{name}.finished"
        if not checkpoint_dir.exists(success_marker):
            attempt_dir = checkpoint_dir.new_name(name)
            with temporary_stages():
                stage_fn(spark, docs, sf_dir).write.parquet(
                    f"{checkpoint_dir.path}/{attempt_dir}"
                )
            checkpoint_dir.publish_text(success_marker, attempt_dir)
        docs = spark.read.parquet(
            f"{checkpoint_dir.path}/{checkpoint_dir.read_text(success_marker)}"
        )
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new Parquet folder for the token ids")
    parser.add_argument(
        "--work-dir", help="keeps each stage's result, so that a run can resume"
    )
    args = parser.parse_args()
    tokens = run(build_session("corpus-pipeline"), args.tables, args.work_dir)
    tokens.write.parquet(args.output)


if __name__ == "__main__":
    main()
