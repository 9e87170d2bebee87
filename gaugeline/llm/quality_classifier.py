"""Quality scoring with logistic regression over hashed word n-grams.

Quality depends on proportions, so each feature is the square root of an n-gram's relative
frequency. Runs of symbols count as words. A word that repeats the previous one is mapped to a
special token, so the model learns repetition as a general feature rather than per word.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from gaugeline.llm.ftrl import (
    LinearModel,
    SparseRows,
    Training,
    classify,
    fit,
    count_ngrams,
)
from gaugeline.llm.words import ALPHANUMERICS_AND_SYMBOLS, split_words

NGRAM_SHAPES = ((0,), (0, 1))
# Values are far below 1, so they need a higher learning rate and lower L1 than binary features.
TRAINING_CONFIG = Training(max_rows=20_000, alpha=10.0, l1=0.02, updates=50_000)
THRESHOLD = 0.3

_REPEATED_WORD_HASH = xxhash.xxh3_64_intdigest("the same word again")


def _extract_features(texts: pa.Array, wanted: np.ndarray) -> SparseRows:
    words = split_words(pc.utf8_lower(texts), ALPHANUMERICS_AND_SYMBOLS)
    hashes, rows = words.hashes(), words.rows()
    hashes[1:][(np.diff(words.ids) == 0) & (np.diff(rows) == 0)] = _REPEATED_WORD_HASH
    counts = count_ngrams(hashes, rows, NGRAM_SHAPES, wanted)
    return counts._replace(values=np.sqrt(counts.values / words.lengths()[counts.rows]))


def train_quality(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    training: Training = TRAINING_CONFIG,
) -> LinearModel:
    """Fit the model on a sample of labelled documents, bounded by ``training``; see ``fit``."""
    return fit(documents, labels, label, _extract_features, training)


def score_quality(
    documents: DataFrame,
    model: LinearModel,
    threshold: float = THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 for good quality) to every row.

    Texts are scored without truncation. Null or empty text is scored as having no known n-grams.
    Duplicate rows are preserved, and existing columns with the output names are replaced.
    """
    return classify(documents, model, threshold, text)
