"""Deterministic quality filtering using fixed thresholds and similarity to a trusted corpus.

The trusted and raw corpora are each modelled as a multinomial over hashed unigrams and bigrams, as
in Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). A document's
score is its mean log-likelihood ratio per n-gram, and a fixed threshold replaces resampling.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gaugeline.llm.batches import (
    count_over_texts,
    map_texts,
    make_struct_array,
    with_struct_fields,
)
from gaugeline.llm.words import (
    ALPHANUMERICS_AND_SYMBOLS,
    TokenizedTexts,
    hash_ngrams,
    bucket_ngrams,
    splitmix64,
    split_words,
)

BUCKET_BITS = 16
NGRAM_SHAPES = ((0,), (0, 1))
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

_SIGNALS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    log_ratio double"""


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet. A log ratio of 0 means equally likely in both corpora."""

    min_words: int = 10
    max_repeat_percent: int = 20
    min_log_ratio: float = -0.3


def _ngram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts, ALPHANUMERICS_AND_SYMBOLS)
    return bucket_ngrams(words.hashes(), words.rows(), NGRAM_SHAPES, BUCKET_BITS)


def fit_log_ratios(
    trusted: DataFrame,
    raw: DataFrame,
    smoothing: float = 2.0**BUCKET_BITS,
    text: str = "text",
) -> np.ndarray:
    """Compute each bucket's trusted-to-raw log probability ratio, using both corpora in full.

    The trusted counts get ``smoothing`` pseudo-counts in total, following the raw distribution.
    Log ratios therefore shrink towards 0 with little trusted text, and equal 0 with none.
    """
    trusted_counts, raw_counts = (
        count_over_texts(
            corpus, text, lambda texts: _ngram_buckets(texts)[1], 2**BUCKET_BITS
        )
        for corpus in (trusted, raw)
    )
    raw_probs = (raw_counts + 1) / (raw_counts + 1).sum()
    trusted_probs = (trusted_counts + smoothing * raw_probs) / (
        trusted_counts.sum() + smoothing
    )
    return np.log(trusted_probs / raw_probs)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    """Count the words in each text covered by an n-gram that occurs more than once in that text."""
    rows = words.rows()
    ngram_hashes, starts = hash_ngrams(
        splitmix64(words.ids.astype(np.uint64)), rows, range(REPEAT_WINDOW)
    )
    ngram_hashes = splitmix64(ngram_hashes) + rows[starts].view(np.uint64)
    order = np.argsort(ngram_hashes)
    duplicates = np.flatnonzero(np.diff(ngram_hashes[order]) == 0)
    duplicate_starts = starts[order[np.concatenate([duplicates, duplicates + 1])]]
    is_repeated = np.zeros(len(rows), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[duplicate_starts + offset] = True
    return np.bincount(rows[is_repeated], minlength=len(words.lengths()))


def _compute_signals(texts: pa.Array, log_ratios: np.ndarray) -> pa.StructArray:
    words = split_words(texts)
    encoded = texts.cast(pa.large_binary()).to_pylist()
    word_lengths = pc.utf8_length(words.vocabulary.view(pa.large_string())).to_numpy()
    rows, buckets = _ngram_buckets(texts)
    ngram_counts = np.bincount(rows, minlength=len(texts)).clip(min=1)
    return make_struct_array(
        n_words=words.lengths(),
        word_chars=np.bincount(
            words.rows(), word_lengths[words.ids], len(texts)
        ).astype(np.int64),
        n_symbols=np.array(
            [len(text) - len(text.translate(None, SYMBOLS)) for text in encoded]
        ),
        n_dup_lines=np.array([_count_duplicate_lines(text) for text in encoded]),
        n_repeat_words=_count_repeated_words(words),
        log_ratio=np.bincount(rows, log_ratios[buckets], len(texts)) / ngram_counts,
    )


def apply_quality_rules(
    documents: DataFrame,
    log_ratios: np.ndarray,
    thresholds: QualityThresholds = QualityThresholds(),
    text: str = "text",
) -> DataFrame:
    """Compute quality signals and flags for each full text, in one pass without a shuffle.

    Words are delimited by ASCII whitespace. These columns are added or replaced:

    * ``n_words`` and ``word_chars``: the number of words and their total length in code points;
    * ``n_symbols``: the number of characters that are in ``SYMBOLS``;
    * ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    * ``n_repeat_words``: the number of words covered by 5-grams that repeat within the text;
    * ``log_ratio``: the mean of ``log_ratios`` over the text's n-grams;
    * ``base_failed``: whether the text has too few words or too many repeated words;
    * ``kept``: whether the text passes the base rules and meets the log ratio threshold.

    Null or empty text has all-zero signals and fails. Duplicate rows are preserved and get
    identical results.
    """
    signals = map_texts(
        text, lambda texts: _compute_signals(texts, log_ratios), _SIGNALS_SCHEMA
    )
    is_repetitive = 100 * col("n_repeat_words") > thresholds.max_repeat_percent * col(
        "n_words"
    )
    fails_base_rules = (col("n_words") < thresholds.min_words) | is_repetitive
    passes_all_rules = ~fails_base_rules & (
        col("log_ratio") >= thresholds.min_log_ratio
    )
    return with_struct_fields(documents, signals).withColumns(
        {"base_failed": fails_base_rules, "kept": passes_all_rules}
    )
