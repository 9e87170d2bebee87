import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugeline.llm import batches
from gaugeline.llm.words import (
    ALPHANUMERICS_AND_SYMBOLS,
    NON_WHITESPACE,
    hash_ngrams,
    split_words,
)
from tests.support import assert_rows_equal

TEXT_LIST_STRATEGY = st.lists(st.text("ab1 \n\v!?é東", max_size=12), max_size=6)


@settings(deadline=None, database=None)
@given(TEXT_LIST_STRATEGY)
def test_split_words_matches_regex_tokenization(texts):
    for char_classes, pattern in (
        (NON_WHITESPACE, r"\S+"),
        (ALPHANUMERICS_AND_SYMBOLS, r"\w+|[!?]+"),
    ):
        words = split_words(pa.array(["sliced off", *texts])[1:], char_classes)
        flat_words = [
            word.decode() for word in words.vocabulary.take(words.ids).to_pylist()
        ]
        actual = [
            flat_words[start:stop]
            for start, stop in zip(words.bounds, words.bounds[1:])
        ]
        assert actual == [re.findall(pattern, text) for text in texts]


def test_ngram_hashes_respect_text_boundaries_and_depend_on_order_and_offsets():
    words = split_words(pa.array(["a b a", "b", "a x b"]))
    bigrams, bigram_starts = hash_ngrams(words.hashes(), words.rows(), (0, 1))
    skipgrams, skipgram_starts = hash_ngrams(words.hashes(), words.rows(), (0, 2))
    assert (bigram_starts.tolist(), skipgram_starts.tolist()) == ([0, 1, 4, 5], [0, 4])
    assert len({*bigrams, *skipgrams}) == 6


def test_slices_cover_batch_without_splitting_texts():
    texts = pa.array(["a", "b" * 2 * batches.SLICE_BYTES, "c", ""])
    assert list(batches.slices(texts)) == [slice(0, 2), slice(2, 4)]
    assert list(batches.slices(texts[:0])) == []


def test_udf_receives_invalid_utf8_as_replacement_characters(spark):
    # The bytes are deliberately invalid UTF-8.
    df = spark.sql("SELECT string(X'61FF') AS text")
    round_trip_col = batches.map_texts(
        "text", lambda texts: pa.array(texts.to_pylist()), "string"
    )
    assert_rows_equal(df.select(round_trip_col), [("a\N{REPLACEMENT CHARACTER}",)])
