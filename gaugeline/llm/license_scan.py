"""Detect license names and notices using a positional index of their rarest words.

The first pass over the corpus computes the document frequency of each license word. Each template
is then indexed by its words with the highest inverse document frequency (IDF) and their offsets. A
second pass looks up those words in every text. Where several occur at the template's relative
positions, its key phrases are checked for an exact match. Neither pass shuffles any text.
"""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gaugeline.llm.batches import (
    count_over_texts,
    map_texts,
    make_struct_array,
    with_struct_fields,
)
from gaugeline.llm.license_templates import TEMPLATES, Template
from gaugeline.llm.words import ALPHANUMERICS, TokenizedTexts, split_words

POSTINGS_PER_TEMPLATE = 6
# The fraction of a template's postings that must match at a candidate position.
MIN_MATCH_SCORE = 0.6
# Tolerate one inserted or deleted word per this many words, e.g. for a filled-in name.
WORDS_PER_DRIFT = 4

# A position packs the word offset into this many low bits and the row index into the high bits.
_WORD_BITS = 32
_SCAN_RESULT_SCHEMA = """
    n_words long,
    matches array<struct<template: int, label: string, first_word: long, score: double>>"""


@dataclass(frozen=True)
class _IndexEntry:
    """An indexed template. ``postings``, ``lead`` and ``phrases`` are offsets into ``words``."""

    label: str
    words: np.ndarray
    idf: np.ndarray
    phrases: list[range]
    postings: list[int]
    lead: int


@dataclass(frozen=True)
class LicenseIndex:
    vocabulary: pa.Array
    entries: list[_IndexEntry]


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return split_words(pc.ascii_lower(texts), ALPHANUMERICS)


def _find_key_phrases(template: Template) -> list[range]:
    offsets = _tokenize(pa.array(re.split(r"[][]", template.wording))).bounds
    phrases = [range(start, stop) for start, stop in zip(offsets[1::2], offsets[2::2])]
    if not phrases or not all(phrases):
        raise ValueError(
            f"The template for {template.label} needs key phrases with words"
        )
    return phrases


def _find_word_positions(
    tokens: TokenizedTexts, vocabulary: pa.Array
) -> list[np.ndarray]:
    """Return the packed positions of each license word, in ascending order."""
    word_ids = (
        pc.index_in(tokens.vocabulary, vocabulary).fill_null(-1).to_numpy()[tokens.ids]
    )
    hits = np.flatnonzero(word_ids >= 0)
    hits = hits[np.argsort(word_ids[hits], kind="stable")]
    rows = tokens.rows()[hits]
    positions = (rows << _WORD_BITS) + hits - tokens.bounds[rows]
    return np.split(
        positions, np.searchsorted(word_ids[hits], np.arange(1, len(vocabulary)))
    )


def build_license_index(
    documents: DataFrame, templates: Sequence[Template] = TEMPLATES, text: str = "text"
) -> LicenseIndex:
    """Index each template by its words with the lowest document frequency in ``documents``."""
    tokens = _tokenize(pa.array([template.wording for template in templates]))
    vocabulary = tokens.vocabulary

    def emit_distinct_word_ids(texts: pa.Array) -> np.ndarray:
        """Emit each word ID once per text containing it, plus a sentinel ID to count the texts."""
        doc_freqs = [
            len(np.unique(pos >> _WORD_BITS))
            for pos in _find_word_positions(_tokenize(texts), vocabulary)
        ]
        return np.repeat(np.arange(len(vocabulary) + 1), [*doc_freqs, len(texts)])

    counts = count_over_texts(
        documents, text, emit_distinct_word_ids, len(vocabulary) + 1
    )
    idf = np.log((counts[-1] + 2) / (counts[:-1] + 1))
    entries = []
    for template, words in zip(templates, np.split(tokens.ids, tokens.bounds[1:-1])):
        phrases, by_idf = (
            _find_key_phrases(template),
            np.argsort(-idf[words], kind="stable").tolist(),
        )
        anchor = next(
            offset for offset in by_idf if any(offset in phrase for phrase in phrases)
        )
        postings = by_idf[:POSTINGS_PER_TEMPLATE]
        entries.append(
            _IndexEntry(template.label, words, idf[words], phrases, postings, anchor)
        )
    return LicenseIndex(vocabulary, entries)


def _match_template(
    entry: _IndexEntry, positions: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position of the first key phrase and the score for each match of a template.

    The rarest key-phrase word (``entry.lead``) is the anchor. Every match must contain it, so only
    its positions need to be considered as candidates.
    """
    starts = positions[entry.words[entry.lead]] - entry.lead
    if not len(starts):
        return starts, np.zeros(0)

    def word_matches(offset: int, origins: np.ndarray, drift: int = 0) -> np.ndarray:
        actual = positions[entry.words[offset]]
        expected = origins + offset
        return np.searchsorted(actual, expected - drift) < np.searchsorted(
            actual, expected + drift + 1
        )

    def max_drift(offset: int) -> int:
        return abs(offset - entry.lead) // WORDS_PER_DRIFT

    posting_hits = sum(
        word_matches(offset, starts, max_drift(offset)) for offset in entry.postings
    )
    starts = starts[posting_hits >= math.ceil(MIN_MATCH_SCORE * len(entry.postings))]

    for phrase in reversed(entry.phrases):
        drift = 0 if entry.lead in phrase else max_drift(phrase.start)
        phrase_starts = np.full(len(starts), -1)
        for shift in range(-drift, drift + 1):
            is_match = np.all(
                [word_matches(offset, starts + shift) for offset in phrase], axis=0
            )
            phrase_starts[is_match] = starts[is_match] + shift + phrase.start
        starts, phrase_starts = (
            starts[phrase_starts >= 0],
            phrase_starts[phrase_starts >= 0],
        )

    aligned = np.array(
        [word_matches(i, starts, max_drift(i)) for i in range(len(entry.words))]
    )
    return phrase_starts, 1 - entry.idf @ ~aligned / entry.idf.sum()


def _scan_batch(texts: pa.Array, index: LicenseIndex) -> pa.StructArray:
    tokens = _tokenize(texts)
    positions = _find_word_positions(tokens, index.vocabulary)
    starts, scores = zip(
        *(_match_template(entry, positions) for entry in index.entries)
    )
    template_ids = np.repeat(
        np.arange(len(starts), dtype=np.int32), [len(pos) for pos in starts]
    )
    order = np.argsort(np.concatenate(starts), kind="stable")
    starts = np.concatenate(starts)[order]
    matches = make_struct_array(
        template=template_ids[order],
        label=pa.array([entry.label for entry in index.entries]).take(
            template_ids[order]
        ),
        first_word=starts % 2**_WORD_BITS,
        score=np.concatenate(scores)[order],
    )
    offsets = np.searchsorted(starts >> _WORD_BITS, np.arange(len(texts) + 1))
    return make_struct_array(
        n_words=tokens.lengths(), matches=pa.ListArray.from_arrays(offsets, matches)
    )


def scan_licenses(
    documents: DataFrame, index: LicenseIndex, text: str = "text"
) -> DataFrame:
    """Add ``n_words`` and ``matches``, which lists every template match in the full text.

    Words are runs of ASCII letters, digits and non-ASCII characters, indexed from 0. Each match has
    its ``template`` index, its ``label``, the ``first_word`` of its first key phrase, and a
    ``score`` of at most 1: the IDF-weighted fraction of template words that align. Matches may
    overlap and are sorted by position, then by template. A null or empty text has no words and no
    matches. Duplicate rows are preserved, and existing columns with either name are overwritten.
    """
    return with_struct_fields(
        documents,
        map_texts(text, lambda texts: _scan_batch(texts, index), _SCAN_RESULT_SCHEMA),
    )
