import math

import numpy as np
import pyarrow as pa
import pytest

from gaugeline.llm.one_bit_search import build_one_bit_index, search_one_bit_index
from gaugeline.llm.queries import nearest_vectors
from tests.llm.corpus import make_df, table_rows, with_clashing_columns
from tests.support import assert_rows_equal, collect_rows


def brute_force_neighbors(rows: list[tuple], k: int) -> list[tuple]:
    vectors = {
        vec_id: vector
        for vec_id, vector in rows
        if vec_id is not None and vector and None not in vector
        if any(vector) and all(map(math.isfinite, vector))
    }
    neighbors = []
    for query_id in (vec_id for vec_id in vectors if vec_id % 20 == 0):
        scores = {
            vec_id: math.fsum(a * b for a, b in zip(vectors[query_id], vector))
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        top_k_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        neighbors += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k_ids, 1)
        ]
    return neighbors


def make_uncentered_vectors(count: int) -> np.ndarray:
    """Generate vectors with a nonzero mean and widely varying norms."""
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(count, 24)) + 0.5) * rng.lognormal(0, 0.5, (count, 1))
    return vectors.astype(np.float32)


def test_search_returns_sorted_exact_scores_with_high_recall(spark, corpus):
    actual = collect_rows(nearest_vectors(spark, corpus))
    all_neighbors = brute_force_neighbors(table_rows(corpus, "embeddings"), k=10**6)
    exact = {
        (query_id, vec_id): (rank, score)
        for query_id, rank, vec_id, score in all_neighbors
    }
    assert [row[:2] for row in actual] == sorted(
        row[:2] for row in all_neighbors if row[1] <= 20
    )
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert all(
        score == pytest.approx(exact[query_id, vec_id][1], 1e-12)
        for query_id, _, vec_id, score in actual
    )
    assert sum(
        exact[query_id, vec_id][0] <= 20 for query_id, _, vec_id, _ in actual
    ) >= 0.98 * len(actual)


def test_estimates_are_unbiased_and_within_error_bounds(spark):
    vectors = make_uncentered_vectors(2000)
    index = build_one_bit_index(
        make_df(spark, "embeddings", enumerate(vectors.tolist()))
    )
    codes = index.rows.orderBy("vec_id").toArrow()
    assert set(pa.compute.binary_length(codes["code"]).to_pylist()) == {16}
    queries = np.random.default_rng(1).normal(size=(50, 24))
    errors = (
        np.array(list(index.quantizer.estimate(queries, codes))) - queries @ vectors.T
    )
    z_scores = errors / np.outer(np.linalg.norm(queries, axis=1), codes["error"])
    assert abs(z_scores.mean()) < 0.05 and np.mean(abs(z_scores) > 2.5) < 0.02


def test_blockwise_search_matches_brute_force_and_breaks_ties_by_lowest_id(spark):
    vectors = make_uncentered_vectors(900)
    vectors[::3] = 2 * vectors[0]
    rows = list(enumerate(vectors.tolist()))
    embeddings = with_clashing_columns(make_df(spark, "embeddings", rows))
    index = build_one_bit_index(embeddings)
    queries = embeddings.filter("vec_id % 20 = 0")
    result_df = search_one_bit_index(
        index, queries, k=5, deviations=6, block_bits=128 * 100
    )
    assert_rows_equal(result_df, brute_force_neighbors(rows, k=5))


def test_returns_all_candidates_when_fewer_than_k(spark):
    for rows in ([(0, [1.0]), (1, [-2.0]), (2, [1.0])], [(0, [1.0])]):
        embeddings = make_df(spark, "embeddings", rows)
        result_df = search_one_bit_index(
            build_one_bit_index(embeddings), embeddings.filter("vec_id = 0")
        )
        assert_rows_equal(result_df, brute_force_neighbors(rows, k=20))
