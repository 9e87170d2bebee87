"""Tokenization and n-gram hashing for batches of texts, using flat arrays."""

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash


def build_byte_classes(*patterns: bytes) -> np.ndarray:
    """Map each byte to the 1-based index of the last pattern it matches, or 0 if none matches."""
    byte_classes = np.zeros(256, np.uint8)
    for class_id, pattern in enumerate(patterns, 1):
        byte_classes[
            [match.start() for match in re.finditer(pattern, bytes(range(256)))]
        ] = class_id
    return byte_classes


# Byte class tables for tokenization. A word is a run of bytes of the same nonzero class.
NON_WHITESPACE = build_byte_classes(rb"[^\x20\x09-\x0D]")
ALPHANUMERICS = build_byte_classes(rb"[0-9A-Za-z\x80-\xFF]")
ALPHANUMERICS_AND_SYMBOLS = build_byte_classes(
    rb"[^\x20\x09-\x0D]", rb"[0-9A-Za-z\x80-\xFF]"
)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply one SplitMix64 step, a bijective hash of unsigned 64-bit integers."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and their offsets: each text's start, then the end."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words. Text ``i`` is ``vocabulary[ids[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    def lengths(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def rows(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        vocab_hashes = map(
            xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(vocab_hashes, np.uint64, len(self.vocabulary))[self.ids]


def split_at_offsets(
    data: np.ndarray, starts: np.ndarray, bounds: np.ndarray
) -> TokenizedTexts:
    """Split ``data`` into words at ``starts`` and dictionary-encode them."""
    buffers = [None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    return TokenizedTexts(words.dictionary, words.indices.to_numpy(), bounds)


def split_words(
    texts: pa.Array, byte_classes: np.ndarray = NON_WHITESPACE
) -> TokenizedTexts:
    """Tokenize texts into runs of bytes of the same nonzero class. Texts must not be null."""
    data, offsets = utf8_bytes(texts)
    class_ids = np.frombuffer(
        data.tobytes().translate(byte_classes.tobytes()), np.uint8
    )
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = class_ids[1:] != class_ids[:-1]
    is_boundary[offsets] = True
    in_word = class_ids > 0
    is_word_start = is_boundary[:-1] & in_word
    bounds = np.searchsorted(np.flatnonzero(is_word_start), offsets)
    return split_at_offsets(
        data[in_word], np.flatnonzero(is_word_start[in_word]), bounds
    )


def hash_ngrams(
    hashes: np.ndarray, rows: np.ndarray, shape: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and start position of every n-gram that does not cross a text boundary.

    ``shape`` lists each word's offset from the first: (0, 1) is a bigram, and (0, 2) is a
    skip-gram that skips one word.
    """
    span = shape[-1]
    count = max(len(hashes) - span, 0)
    ngram_hashes = hashes[:count]
    for offset in shape[1:]:
        next_hashes = hashes[offset : offset + count]
        ngram_hashes = splitmix64(ngram_hashes + np.uint64(offset)) ^ next_hashes
    starts = np.flatnonzero(rows[:count] == rows[span : span + count])
    return ngram_hashes[starts], starts


def bucket_ngrams(
    hashes: np.ndarray, rows: np.ndarray, shapes: Sequence[Sequence[int]], bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket (of ``2 ** bits``) for all n-grams of ``shapes``."""
    ngrams = [hash_ngrams(hashes, rows, shape) for shape in shapes]
    buckets = np.concatenate(
        [ngram_hashes >> np.uint64(64 - bits) for ngram_hashes, _ in ngrams]
    )
    return np.concatenate([rows[starts] for _, starts in ngrams]), buckets.view(
        np.int64
    )
