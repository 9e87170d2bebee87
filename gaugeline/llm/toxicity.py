"""Toxicity scoring with sparse logistic regression over word n-grams and skip-grams.

Features are binary, so an insult has the same weight in a long text as in a short one. Skip-grams
match a phrase regardless of one or two intervening words. L1 regularization leaves few nonzero
weights, which are broadcast.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gaugeline.llm.ftrl import (
    LinearModel,
    SparseRows,
    Training,
    classify,
    fit,
    count_ngrams,
)
from gaugeline.llm.words import ALPHANUMERICS, split_words

# Unigrams, bigrams, and skip-grams with a gap of one or two words.
NGRAM_SHAPES = ((0,), (0, 1), (0, 2), (0, 3))
# Most toxic examples contain many insults. Dropout helps the model detect texts with only a few.
TRAINING_CONFIG = Training(dropout=0.3)
THRESHOLD = 0.7

# Non-ASCII spaces, quotes and dashes, which would otherwise be tokenized as part of a word.
_UNICODE_PUNCTUATION = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{3002}]"


def _extract_features(texts: pa.Array, wanted: np.ndarray) -> SparseRows:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _UNICODE_PUNCTUATION, " "
    )
    words = split_words(normalized, ALPHANUMERICS)
    counts = count_ngrams(words.hashes(), words.rows(), NGRAM_SHAPES, wanted)
    return counts._replace(values=np.ones(len(counts.keys)))


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    training: Training = TRAINING_CONFIG,
) -> LinearModel:
    """Fit the model on a sample of labelled documents, bounded by ``training``; see ``fit``."""
    return fit(documents, labels, label, _extract_features, training)


def score_toxicity(
    documents: DataFrame,
    model: LinearModel,
    threshold: float = THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 for toxic) to every row.

    Texts are scored in full. A null or empty text scores the same as one with no known n-grams.
    Duplicate rows are preserved, and existing ``score`` and ``predicted`` columns are replaced.
    """
    return classify(documents, model, threshold, text)
