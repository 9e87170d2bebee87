from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from gaugeline.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_clusters,
)
from gaugeline.llm.queries import near_duplicate_components
from gaugeline.llm.similarity_sketch import Banding, cluster_by_similarity, sketch_sets
from tests.llm.corpus import make_df, prose, table_rows, with_clashing_columns
from tests.support import assert_rows_equal


def brute_force_clusters(
    documents: list[tuple], width: int, percent: int
) -> list[tuple]:
    shingle_sets = []
    for _, text, *_ in documents:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingle_sets.append(
            {b" ".join(words[start : start + width]) for start in starts}
        )
    clusters = [{i} for i in range(len(shingle_sets))]
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right) if len(left) < 2 * len(right) < 4 * len(left) else 0
        if overlap and 100 * overlap >= percent * (len(left) + len(right) - overlap):
            merged = clusters[i] | clusters[j]
            for member in merged:
                clusters[member] = merged
    ids = [document[0] for document in documents]
    min_ids = [
        min({ids[i] for i in members} - {None}, default=None) for members in clusters
    ]
    return [
        (doc_id, len(shingles), min_id, doc_id == min_id)
        for doc_id, shingles, min_id in zip(ids, shingle_sets, min_ids)
    ]


def apply_random_edits(text: str, num_edits: int, rng: Random) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def random_set(size: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(2**64, size=size, dtype=np.uint64)


@pytest.mark.parametrize("size", [4, 40, 4000])
def test_sketch_match_rate_estimates_jaccard_similarity(size):
    unions = [random_set(size, seed) for seed in range(100)]
    left_sketches = sketch_sets([union[: 3 * size // 4] for union in unions], 256)
    right_sketches = sketch_sets([union[size // 4 :] for union in unions], 256)
    estimates = (left_sketches == right_sketches).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.01)
    assert estimates.std() < 1.2 * (0.25 / 256) ** 0.5


def test_sketch_is_fully_populated_and_independent_of_batch():
    singleton = random_set(1, 0)
    (sketch,) = sketch_sets([singleton], 252)
    assert len(set(sketch)) == 252 and sketch.max() < 2**64 - 1
    assert (
        sketch_sets([random_set(90_000, 1), singleton[:0], singleton], 252)[2] == sketch
    ).all()


@pytest.mark.parametrize("threshold", [0.2, 0.8, 0.85, 1.0])
def test_lsh_banding_meets_target_false_negative_rate(threshold):
    bands, rows = Banding.for_threshold(threshold, 1e-6)
    assert (1 - threshold**rows) ** bands <= 1e-6


def test_similarity_threshold_is_inclusive():
    first = random_set(20_000, 1)
    second = random_set(20_000, 2)
    sets = [first, second, first[:17_000], second[:16_999]]
    assert cluster_by_similarity(sets, Fraction(85, 100)).tolist() == [0, 1, 0, 3]


def test_clusters_match_brute_force(spark, corpus):
    expected = brute_force_clusters(
        table_rows(corpus, "documents"), width=3, percent=85
    )
    assert_rows_equal(near_duplicate_components(spark, corpus), expected)


@pytest.mark.usefixtures("no_broadcasts")
def test_large_clusters_and_chains_stay_connected_across_tiles(spark):
    rng, base_text = Random(0), prose(1, 150)
    texts = [base_text] * 100 + [
        apply_random_edits(base_text, rng.randrange(1, 7), rng) for _ in range(120)
    ]
    texts += [apply_random_edits(text, 1, rng) for text in texts[-40:]] + [
        prose(2, 150)
    ]
    for _ in range(40):
        texts.append(apply_random_edits(texts[-1], 3, rng))
    rng.shuffle(texts)
    documents = list(enumerate(texts))
    small_tile_config = SimilarityConfig(tile_shingles=2048)
    clusters_df = find_near_duplicate_clusters(
        make_df(spark, "documents", documents), small_tile_config
    )
    assert_rows_equal(clusters_df, brute_force_clusters(documents, width=5, percent=80))


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = prose(1, 200)
    rows = [
        (5, text),
        (5, text),
        (5, f"{text} more"),
        (None, text.upper()),
        (7, prose(2)),
    ]
    rows += [(8, ""), (9, ""), (9, ""), (10, None)]
    documents = with_clashing_columns(make_df(spark, "documents", rows))
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "id"),
        [(doc_id, "mine") for doc_id in (5, 7, 8, 9, 10)],
    )
