"""Queries that run the operators on corpus tables, each as a function of ``(spark, data_dir)``.

The Parquet tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32

from gaugeline.llm.article_text import extract_article_text, text_fingerprint
from gaugeline.llm.batches import sanitize_text
from gaugeline.llm.ftrl import LinearModel
from gaugeline.llm.license_scan import build_license_index, scan_licenses
from gaugeline.llm.license_templates import FAMILY_NAMES
from gaugeline.llm.mixing import plan_mix, cyclic_weights
from gaugeline.llm.near_duplicates import SimilarityConfig, find_near_duplicate_clusters
from gaugeline.llm.one_bit_search import build_one_bit_index, search_one_bit_index
from gaugeline.llm.page_differencing import extract_main_text
from gaugeline.llm.quality_classifier import score_quality, train_quality
from gaugeline.llm.quality_rules import apply_quality_rules, fit_log_ratios
from gaugeline.llm.sentence_pieces import PieceModel, round_trip_pieces
from gaugeline.llm.toxicity import score_toxicity, train_toxicity
from gaugeline.llm.url_reputation import Rule, filter_urls
from gaugeline.operators.joins import ROW_BYTES, broadcast_if_small, salted_lookup_join
from gaugeline.sources.catalog import table_path
from gaugeline.workspace import materialize_with_metrics

SOURCE_WEIGHTS = cyclic_weights(5, 2, 1)
PIECE_MODEL_FILE = "piece_bpe_32k.model"
URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)
# A page whose URL contains any of these words is labelled bad, regardless of its text.
UNSAFE_URL_WORDS = (
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _in_fold(num_folds: int, fold: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _toxicity_held_out() -> Column:
    return _in_fold(3, 1).alias("held_out")


def _quality_held_out() -> Column:
    return _in_fold(5, 0).alias("held_out")


def train_toxicity_model(spark: SparkSession, data_dir: str) -> LinearModel:
    """Train the toxicity model, holding out a third of the labels for testing."""
    labels = read_table(spark, data_dir, "labels").filter(~_toxicity_held_out())
    return train_toxicity(read_table(spark, data_dir, "documents"), labels)


def train_quality_model(spark: SparkSession, data_dir: str) -> LinearModel:
    """Train the quality model, holding out a fifth of the labels for testing."""
    labels = read_table(spark, data_dir, "labels").filter(~_quality_held_out())
    return train_quality(read_table(spark, data_dir, "documents"), labels)


def load_piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    """Load the tokenizer from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    model_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return PieceModel.load(os.path.join(model_dir, PIECE_MODEL_FILE))


def label_pages(pages: DataFrame, documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each page's ``url`` and ``bad`` label, which is null if unknown.

    Labels are per document, so a page inherits the label of the document whose full text matches
    its article, ignoring whitespace. A text is bad if any copy is labelled toxic or low quality.
    Pages with an unsafe word in the URL are always labelled bad.
    """
    doc_labels = labels.selectExpr("doc_id", "toxic = 1 OR quality = 0 AS bad")
    labels_by_text, metrics = materialize_with_metrics(
        documents.select("doc_id", sanitize_text("text").alias("text"))
        .filter(col("text").rlike(r"(?U)\S"))
        .join(broadcast_if_small(doc_labels, doc_labels.count()), "doc_id")
        .groupBy(text_fingerprint(col("text")).alias("key"))
        .agg(F.max("bad").alias("bad")),
        bytes=f"sum(octet_length(key) + {ROW_BYTES})",
    )
    is_unsafe_url = col("url").rlike(rf"(?i)\b({'|'.join(UNSAFE_URL_WORDS)})\b")
    keyed_pages = pages.select(
        "url",
        text_fingerprint(extract_article_text(sanitize_text("html"))).alias("key"),
    )
    labelled_pages = salted_lookup_join(
        keyed_pages, labels_by_text, ["key"], "url", "left", metrics["bytes"]
    )
    return labelled_pages.select("url", (is_unsafe_url | col("bad")).alias("bad"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select("page_id", "url", "text", "n_chars", "n_shared_lines")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation and shards in a corpus-sized source mix."""
    return plan_mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS).account()


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to host reputation."""
    pages, documents, labels = (
        read_table(spark, data_dir, name) for name in ("pages", "documents", "labels")
    )
    verdicts = filter_urls(pages, label_pages(pages, documents, labels), URL_RULES)
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "bad_rate", "bad_rate_bound"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out from training."""
    documents = read_table(spark, data_dir, "documents")
    scored = score_toxicity(documents, train_toxicity_model(spark, data_dir))
    return scored.select("doc_id", _toxicity_held_out(), "score", "predicted")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search_one_bit_index(
        build_one_bit_index(vectors), vectors.filter("vec_id % 20 = 0"), 20
    )


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    return round_trip_pieces(
        read_table(spark, data_dir, "documents"), load_piece_model()
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality and flag whether its label was held out from training."""
    documents = read_table(spark, data_dir, "documents")
    scored = score_quality(documents, train_quality_model(spark, data_dir))
    return scored.select("doc_id", _quality_held_out(), "score", "predicted")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions of licence family mentions and all matched labels for each document."""
    documents = read_table(spark, data_dir, "documents")
    scanned = scan_licenses(documents, build_license_index(documents))
    family_matches = F.filter(
        "matches", lambda match: match["template"] < len(FAMILY_NAMES)
    )
    return scanned.withColumn("base", family_matches).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(matches.label)), ',') AS labels",
        "coalesce(array_max(matches.score), 0) AS score",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply quality rules, using documents labelled good and non-toxic as the trusted corpus."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    trusted_ids = (
        read_table(spark, data_dir, "labels")
        .filter("quality = 1 AND toxic = 0")
        .select("doc_id")
    )
    trusted = documents.join(
        broadcast_if_small(trusted_ids, trusted_ids.count()), "doc_id", "left_semi"
    )
    return apply_quality_rules(documents, fit_log_ratios(trusted, documents)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "log_ratio"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster at 85% three-word shingle similarity."""
    documents = read_table(spark, data_dir, "documents")
    return find_near_duplicate_clusters(
        documents, SimilarityConfig(width=3, threshold=0.85)
    )
