"""Maximum inner product search using randomly rotated one-bit quantization.

Implements RaBitQ (Gao and Long, 2024). Each vector is centred, randomly rotated into a
higher-dimensional space and quantized to sign bits, packed eight per byte. With two scalars
per vector, the sign bits give an unbiased estimate of any inner product and an error bound.
Only vectors whose upper bound reaches the best exact scores so far are rescored exactly.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from gaugeline.llm.batches import make_struct_array, with_struct_fields
from gaugeline.workspace import materialize_and_count, materialize_with_metrics, stage

# Each task holds one index block as floats, plus the estimates for one batch of queries.
BLOCK_BITS = 2**22
_QUERY_BATCH_SIZE = 64
_VECTOR_BATCH_SIZE = 1024
_CODE_SCHEMA = "code binary, scale double, error double"


def _to_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, zero-padding or truncating rows to ``dimension``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=dimension)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :dimension]


def _normalize_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    norms = np.linalg.norm(matrix, axis=1)
    return matrix / np.where(norms > 0, norms, 1)[:, None], norms


@dataclass(frozen=True)
class Quantizer:
    """RaBitQ quantizer: a centre and a rotation with orthonormal rows and one column per bit."""

    centre: np.ndarray
    rotation: np.ndarray

    def encode(self, vectors: pa.Array) -> pa.StructArray:
        """Encode vectors as packed sign bits with scale and standard error factors."""
        dimension, num_bits = self.rotation.shape
        unit_vectors, norms = _normalize_rows(
            _to_matrix(vectors, dimension) - self.centre
        )
        rotated = unit_vectors @ self.rotation
        cosine = np.where(
            norms > 0, np.abs(rotated).sum(axis=1) / math.sqrt(num_bits), 1
        ).clip(max=1)
        return make_struct_array(
            code=pa.array(map(bytes, np.packbits(rotated > 0, axis=1)), pa.binary()),
            scale=norms / cosine / math.sqrt(num_bits),
            error=norms / cosine * np.sqrt((1 - cosine**2) / (num_bits - 1)),
        )

    def estimate(self, queries: np.ndarray, codes: pa.Table) -> Iterator[np.ndarray]:
        """Yield each query's estimated inner products with all encoded vectors."""
        packed = np.frombuffer(b"".join(codes["code"].to_pylist()), np.uint8)
        signs = np.unpackbits(packed).reshape(len(codes), -1).astype(np.float32) * 2 - 1
        scale = codes["scale"].to_numpy()
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = queries[start : start + _QUERY_BATCH_SIZE]
            unit_vectors, norms = _normalize_rows(batch)
            dot_products = (unit_vectors @ self.rotation).astype(np.float32) @ signs.T
            yield from dot_products * scale * norms[:, None] + (batch @ self.centre)[
                :, None
            ]


@dataclass(frozen=True)
class OneBitIndex:
    """Quantized index. ``rows`` has ``vec_id``, ``vector``, ``code``, ``scale`` and ``error``."""

    rows: DataFrame
    row_count: int
    quantizer: Quantizer


def _filter_valid_vectors(df: DataFrame, vector: str) -> DataFrame:
    vectors = df.select(col("vec_id").cast("long"), col(vector).alias("vector"))
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('infinity'))"
    valid_vectors = vectors.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )
    return valid_vectors.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def build_one_bit_index(
    vectors: DataFrame,
    bits_per_dimension: int = 4,
    centre_sample_size: int = 2048,
    seed: int = 0,
    vector: str = "embedding",
) -> OneBitIndex:
    """Index all valid vectors, estimating the centre from at most ``centre_sample_size`` rows.

    Rows are dropped if ``vec_id`` is null, or the vector is null, zero or has a null or non-finite
    component. Rows are deduplicated by id, keeping the greatest vector in sort order. Shorter
    vectors are zero-padded.
    """
    valid_vectors, metrics = materialize_with_metrics(
        _filter_valid_vectors(vectors, vector),
        stage,
        count="count(*)",
        dimension="nvl(max(size(vector)), 1)",
    )
    dimension = metrics["dimension"]
    sample = (
        valid_vectors.orderBy(xxhash64("vec_id"))
        .limit(centre_sample_size)
        .toArrow()["vector"]
    )
    centre = (
        np.median(_to_matrix(sample, dimension), axis=0)
        if len(sample)
        else np.zeros(dimension)
    )
    num_bits = 64 * math.ceil(dimension * bits_per_dimension / 64)
    rotation = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(num_bits, dimension))
    ).Q.T
    quantizer = Quantizer(centre, rotation)

    @arrow_udf(_CODE_SCHEMA)
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _VECTOR_BATCH_SIZE):
                yield quantizer.encode(batch[start : start + _VECTOR_BATCH_SIZE])

    return OneBitIndex(
        with_struct_fields(valid_vectors, encode("vector")), metrics["count"], quantizer
    )


def _search_block(
    queries: pa.Table, block: pa.Table, quantizer: Quantizer, k: int, deviations: float
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each query's id with the ids and exact scores of its top ``k`` matches in the block."""
    dimension = len(quantizer.centre)
    block = block.sort_by("vec_id")
    ids = block["vec_id"].to_numpy()
    error_bounds = deviations * block["error"].to_numpy()
    vectors = _to_matrix(block["vector"], dimension)
    query_vectors = _to_matrix(queries["vector"], dimension)
    # The top matches may include the query's own row, so take the threshold at rank k + 1.
    cutoff_rank = min(k + 1, len(ids))
    num_probes = min(2 * k + 1, len(ids))
    estimates = quantizer.estimate(query_vectors, block)
    for query_id, query, estimate in zip(
        queries["vec_id"].to_pylist(), query_vectors, estimates
    ):
        probe_indices = np.argpartition(estimate, -num_probes)[-num_probes:]
        threshold = np.sort(vectors[probe_indices] @ query)[-cutoff_rank]
        is_candidate = estimate + np.linalg.norm(
            query
        ) * error_bounds >= threshold - 1e-6 * abs(threshold)
        is_candidate[probe_indices] = True
        candidates = np.flatnonzero(is_candidate & (ids != query_id))
        # Unlike a matrix product, this gives identical vectors exactly equal scores.
        scores = (vectors[candidates] * query).sum(axis=1)
        top_k = np.argsort(-scores, kind="stable")[:k]
        yield query_id, ids[candidates[top_k]], scores[top_k]


def _hash_block_id(num_blocks: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_blocks)).cast("int")


def _explode_block_ids(num_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(num_blocks - 1)))


def search_one_bit_index(
    index: OneBitIndex,
    queries: DataFrame,
    k: int = 20,
    deviations: float = 2.5,
    block_bits: int = BLOCK_BITS,
    vector: str = "embedding",
) -> DataFrame:
    """Return the top ``k`` inner products per query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Scores are exact in double precision, with ties broken by ascending id. A neighbour is missed
    only if its score is underestimated by more than ``deviations`` standard errors. Self-matches
    on ``vec_id`` are excluded, and queries are filtered and deduplicated like indexed rows. The
    result is empty if there are no valid queries or candidates.

    Each pair of query block and index block is searched in a task of bounded size, which emits up
    to ``k`` rows per query. Blocks are hash-partitioned by id, so duplicate vectors cause no skew.
    """
    quantizer = index.quantizer
    valid_queries, query_count = materialize_and_count(
        _filter_valid_vectors(queries, vector)
    )
    rows_per_block = max(block_bits // quantizer.rotation.shape[1], 1)
    num_index_blocks = max(math.ceil(index.row_count / rows_per_block), 1)
    num_query_blocks = max(math.ceil(4 * query_count / rows_per_block), 1)

    def search(query_block: pa.Table, index_block: pa.Table) -> pa.Table:
        matches = (
            list(_search_block(query_block, index_block, quantizer, k, deviations))
            if len(index_block)
            else []
        )
        types = pa.int64(), pa.list_(pa.int64()), pa.list_(pa.float64())
        columns = [
            pa.array([row[i] for row in matches], dtype)
            for i, dtype in enumerate(types)
        ]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    replicated_queries = valid_queries.withColumns(
        {
            "row": _hash_block_id(num_query_blocks),
            "column": _explode_block_ids(num_index_blocks),
        }
    )
    replicated_index = index.rows.withColumns(
        {
            "row": _explode_block_ids(num_query_blocks),
            "column": _hash_block_id(num_index_blocks),
        }
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        replicated_queries.groupBy("row", "column")
        .cogroup(replicated_index.groupBy("row", "column"))
        .applyInArrow(search, "query_id long, vec_id array<long>, score array<double>")
        .selectExpr("query_id", "inline(arrays_zip(vec_id, score))")
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )
