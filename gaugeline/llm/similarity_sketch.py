"""Shingling, similarity sketches and exact Jaccard comparison of a bounded group of sets.

Implements Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (2017). Two sketches match in
a coordinate with probability equal to the Jaccard similarity of their sets, and the match count
has the same concentration bounds as with independent MinHash functions. Sketching n shingles into
t coordinates takes O(n + t log t) time instead of O(n t).
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from gaugeline.llm.words import hash_ngrams, splitmix64, split_words

_VALUE_BITS = 48
_EMPTY_BIN = np.iinfo(np.uint64).max
_PLACEMENT_BATCH_SIZE = 2**16
_SHINGLE_BATCH_SIZE = 4096


class Banding(NamedTuple):
    """LSH banding parameters for a sketch of ``bands * rows`` coordinates."""

    bands: int
    rows: int

    @classmethod
    def for_threshold(cls, threshold: float, miss_rate: float) -> "Banding":
        """Choose a banding whose false negative rate at ``threshold`` is at most ``miss_rate``."""
        if not 0 < threshold <= 1:
            raise ValueError(
                f"The similarity must be above 0 and at most 1, not {threshold}"
            )
        rows = max((rows for rows in range(1, 17) if threshold**rows >= 0.3), default=1)
        bands = math.log(miss_rate) / math.log(max(1 - threshold**rows, miss_rate))
        return cls(math.ceil(bands), rows)


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's word shingles.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with at least one but fewer
    than ``shingle_size`` words yields a single shingle.
    """
    words = split_words(pc.ascii_lower(texts))
    hashes = words.hashes()
    shingles, starts = hash_ngrams(hashes, words.rows(), range(shingle_size))
    sets = np.split(shingles, np.searchsorted(starts, words.bounds[1:-1]))
    for row, (row_shingles, word_count) in enumerate(zip(sets, words.lengths())):
        if len(row_shingles):
            row_shingles.sort()
            sets[row] = row_shingles[
                np.append(True, row_shingles[1:] != row_shingles[:-1])
            ]
        elif word_count:
            row_hashes = hashes[words.bounds[row] : words.bounds[row + 1]]
            sets[row] = np.array(
                [xxhash.xxh3_64_intdigest(row_hashes.tobytes())], np.uint64
            )
    return sets


def sketch_sets(sets: Sequence[np.ndarray], size: int) -> np.ndarray:
    """Compute one sketch row of ``size`` coordinates per set.

    The first ``size`` rounds hash every shingle to a bin and a value. The next ``size`` rounds each
    assign all shingles to one bin, so no bin stays empty. A bin keeps the minimum value from the
    first round that fills it, and a set is finished as soon as all its bins are filled.
    """
    sketches = np.full((len(sets), size), _EMPTY_BIN)
    shingles = np.concatenate(sets)
    rows = np.repeat(np.arange(len(sets)), [len(shingle_set) for shingle_set in sets])
    next_round = 0
    while len(shingles):
        step = min(
            max(_PLACEMENT_BATCH_SIZE // len(shingles), 1),
            next_round + 1,
            2 * size - next_round,
        )
        rounds = np.arange(next_round, next_round + step, dtype=np.uint64)[:, None]
        hashes = splitmix64(shingles ^ splitmix64(rounds))
        bins = (hashes >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)
        if next_round + step > size:
            bins = np.where(rounds < size, bins, rounds % np.uint64(size))
        values = rounds << np.uint64(_VALUE_BITS) | hashes & np.uint64(
            2**_VALUE_BITS - 1
        )
        flat_indices = rows * size + bins.view(np.int64)
        np.minimum.at(sketches.reshape(-1), flat_indices.ravel(), values.ravel())
        unfinished = (sketches.max(axis=1) == _EMPTY_BIN)[rows]
        shingles = shingles[unfinished]
        rows = rows[unfinished]
        next_round = next_round + step
    return sketches


def compute_band_keys(sets: Sequence[np.ndarray], banding: Banding) -> np.ndarray:
    """Return one row per set, with a 64-bit LSH key for each band of its sketch."""
    sketches = sketch_sets(sets, banding.bands * banding.rows).reshape(
        len(sets), *banding
    )
    keys = splitmix64(np.arange(banding.bands, dtype=np.uint64))
    for row in range(banding.rows):
        keys = splitmix64(keys ^ sketches[:, :, row])
    return keys.view(np.int64)


def cluster_by_similarity(
    sets: Sequence[np.ndarray], threshold: Fraction
) -> np.ndarray:
    """Label each set with the lowest index in its connected component.

    Two sets are adjacent if their exact Jaccard similarity is at least ``threshold``.
    """
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    shingles = np.concatenate(sets)
    rows = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(shingles)
    is_boundary = np.concatenate([[True], np.diff(shingles[order]) != 0, [True]])
    is_shared = ~(is_boundary[:-1] & is_boundary[1:])
    rows = rows[order][is_shared]
    columns = np.cumsum(is_boundary[:-1][is_shared]) - 1

    intersection = np.diag(sizes)
    splits = np.flatnonzero(np.diff(columns // _SHINGLE_BATCH_SIZE)) + 1
    for batch_rows, batch_columns in zip(
        np.split(rows, splits), np.split(columns % _SHINGLE_BATCH_SIZE, splits)
    ):
        incidence = np.zeros((len(sets), batch_columns.max(initial=0) + 1), np.float32)
        incidence[batch_rows, batch_columns] = 1
        intersection += (incidence @ incidence.T).astype(np.int64)
    union = sizes[:, None] + sizes - intersection
    adjacency = threshold.denominator * intersection >= threshold.numerator * union

    labels = np.arange(len(sets))
    while not np.array_equal(
        min_labels := np.where(adjacency, labels, len(sets)).min(axis=1), labels
    ):
        labels = min_labels[min_labels]
    return labels
