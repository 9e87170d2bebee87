"""Mix sources by target weight and distribute the result across shuffled shards of equal size.

Each source's documents are ordered by a seeded hash and repeated as needed to reach its target.
The resulting stream is split into a quota of blocks. A binary tree distributes these exact quotas
across the shards: each node samples its left subtree's allocation from a multivariate
hypergeometric distribution. The leaves therefore own disjoint ranges of each source's permuted
blocks, and each leaf is shuffled independently.

Each node's RNG is seeded by its position, so any task can route a block down the tree without
communication (Sanders et al., "Efficient Parallel Random Sampling", 2018). Texts are shuffled
once, directly to their shards, regardless of source size.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    broadcast,
    col,
    explode,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from gaugeline.llm.batches import temp_column_name, sanitize_text
from gaugeline.operators.joins import null_safe_join
from gaugeline.workspace import stage

Source = str | None
# Maps each source to its weight. Sources are passed in code point order, nulls last.
WeightFunction = Callable[[Sequence[Source]], Mapping[Source, float]]

# Every tree node stores a count per source, so a corpus with more sources is rejected.
MAX_SOURCES = 100_000
# NumPy's hypergeometric sampler requires a population below this limit.
MAX_BLOCKS = 10**9
MIN_SHARDS = 16
BLOCKS_PER_SHARD = 256
_KEY_BITS = 62


def cyclic_weights(*pattern: float) -> WeightFunction:
    """Return a function that assigns source weights by cycling through ``pattern``."""
    return lambda sources: dict(zip(sources, cycle(pattern)))


def allocate_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], total: int, max_epochs: int
) -> list[Fraction]:
    """Allocate ``total`` by weight, redistributing any excess over ``max_epochs * size``."""
    if any(weight < 0 for weight in weights):
        raise ValueError("Weights must not be negative")
    shares = {i: Fraction(weight) for i, weight in enumerate(weights) if weight}
    targets = [Fraction(0)] * len(sizes)
    budget = Fraction(total)
    remaining_weight = sum(shares.values())
    for i in sorted(shares, key=lambda i: sizes[i] / shares[i]):
        targets[i] = min(budget * shares[i] / remaining_weight, max_epochs * sizes[i])
        budget = budget - targets[i]
        remaining_weight = remaining_weight - shares[i]
    return targets


def assign_blocks_to_shards(
    sources: np.ndarray,
    block_ids: np.ndarray,
    quotas: np.ndarray,
    shards: range,
    seed: int,
) -> np.ndarray:
    """Return the shard of each block, given its source and its index within that source's quota."""
    shard_ids = np.full(len(block_ids), shards.start, np.int32)
    if len(shards) > 1 and len(block_ids):
        mid = len(shards) // 2
        rng = np.random.default_rng([seed, shards.start, shards.stop])
        left_quotas = rng.multivariate_hypergeometric(
            quotas, quotas.sum() * mid // len(shards)
        )
        is_left = block_ids < left_quotas[sources]
        right_ids = block_ids - left_quotas[sources]
        shard_ids[is_left] = assign_blocks_to_shards(
            sources[is_left], block_ids[is_left], left_quotas, shards[:mid], seed
        )
        shard_ids[~is_left] = assign_blocks_to_shards(
            sources[~is_left],
            right_ids[~is_left],
            quotas - left_quotas,
            shards[mid:],
            seed,
        )
    return shard_ids


@dataclass(frozen=True)
class _SourcePlans:
    """Per-source sampling plans: full epochs, key cutoff for the partial epoch, and block quota."""

    names: pa.Array
    epochs: np.ndarray
    cutoffs: np.ndarray
    quotas: np.ndarray
    strides: np.ndarray
    shard_count: int
    seed: int

    def shards_of(self, source_names: pa.Array, keys: pa.Array) -> pa.Array:
        """Return the shard IDs for each document, one per sampled copy."""
        source = pc.index_in(source_names, self.names).to_numpy()
        key = keys.to_numpy()
        copy_counts = self.epochs[source] + (key < self.cutoffs[source])
        offsets = np.append(0, np.cumsum(copy_counts))
        epoch = np.arange(offsets[-1]) - np.repeat(offsets[:-1], copy_counts)
        source = np.repeat(source, copy_counts)
        key = np.repeat(key, copy_counts)

        quota = self.quotas[source]
        n_epochs = (self.epochs + self.cutoffs / 2**_KEY_BITS)[source]
        block = np.minimum(
            ((epoch + key / 2**_KEY_BITS) / n_epochs * quota).astype(int), quota - 1
        )
        permuted = (block + 1) * self.strides[source] % quota
        shards = assign_blocks_to_shards(
            source, permuted, self.quotas, range(self.shard_count), self.seed
        )
        return pa.ListArray.from_arrays(offsets, shards)


def _random_coprime_stride(quota: int, rng: np.random.Generator) -> int:
    """Return a random stride coprime to ``quota``, so that it visits each block exactly once."""
    while math.gcd(stride := int(rng.integers(1, quota + 2)), quota) != 1:
        pass
    return stride


def _key(seed: int) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 64 - _KEY_BITS)


def _broadcast_source_table(
    spark: SparkSession, rows: Sequence[tuple], **columns: pa.DataType
) -> DataFrame:
    """Build a broadcast table with one row per source (at most ``MAX_SOURCES`` rows)."""
    schema = pa.schema({"source": pa.string(), **columns})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return broadcast(spark.createDataFrame(table))


def _find_sampling_cutoffs(
    doc_sizes: DataFrame, wanted: Mapping[Source, float]
) -> dict[Source, int]:
    """Find, per source, the key below which the total word count is closest to ``wanted``.

    Each pass sums word counts over 256 buckets of the remaining key range, then narrows to the
    bucket in which the target is reached. Only those sums are shuffled, never the documents.
    """
    cutoffs, shift = {}, _KEY_BITS
    ranges = [
        (source, 0, 2**_KEY_BITS, words) for source, words in wanted.items() if words
    ]
    cumulative_window = Window.partitionBy("source").orderBy("low")
    while ranges:
        shift = max(shift - 8, 0)
        types = {"low": pa.int64(), "high": pa.int64(), "wanted": pa.float64()}
        cutoff_buckets = (
            null_safe_join(
                doc_sizes,
                _broadcast_source_table(doc_sizes.sparkSession, ranges, **types),
                ["source"],
            )
            .filter("key BETWEEN low AND high")
            .groupBy("source", "wanted", shiftright("key", shift))
            .agg(
                F.min("key").alias("low"),
                F.max("key").alias("high"),
                F.sum("size").alias("size"),
            )
            .withColumn(
                "wanted",
                col("wanted") - (F.sum("size").over(cumulative_window) - col("size")),
            )
            .filter("wanted >= 0 AND wanted < size")
            .select("source", "low", "high", "wanted", "size")
            .collect()
        )
        cutoffs |= {
            source: low + (2 * words > size)
            for source, low, _, words, size in cutoff_buckets
        }
        ranges = [bucket[:4] for bucket in cutoff_buckets if bucket.low < bucket.high]
    return cutoffs


@dataclass(frozen=True)
class Mix:
    """A planned data mix that produces either the sampled documents or sampling statistics."""

    documents: DataFrame
    sized: DataFrame
    targets: DataFrame
    streams: _SourcePlans

    def _shards(self, key: Column) -> Column:
        source_plans = self.streams

        @arrow_udf("array<int>")
        def assign_shards(source_names: pa.Array, keys: pa.Array) -> pa.Array:
            return source_plans.shards_of(source_names, keys)

        return assign_shards(col("source").cast("string"), key)

    def account(self) -> DataFrame:
        """Return sampling statistics for each input row.

        The columns are ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``shards``.
        ``shards`` lists the shard of each sampled copy, and ``taken`` is their total word count.
        """
        with_shards = self.sized.withColumn("shards", self._shards(col("key")))
        return null_safe_join(with_shards, self.targets, ["source"]).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * size(shards) AS taken",
            "shards",
        )

    def shuffled(self, shard: str | None = "shard") -> DataFrame:
        """Return one row per sampled copy, one partition per shard, in reproducible random order.

        The shard ID is written to the column named by ``shard``, overwriting any existing column
        with that name. Pass None to omit it.
        """
        key = _key(self.streams.seed)
        temp_col = temp_column_name(self.documents)
        assignments = transform(
            self._shards(key),
            lambda shard_id, i: struct(shard_id.alias("shard"), i.alias("copy")),
        )
        mixed = (
            self.documents.withColumn(temp_col, explode(assignments))
            .repartitionById(self.streams.shard_count, col(temp_col)["shard"])
            .sortWithinPartitions(xxhash64(key, col(temp_col)["copy"]))
        )
        return (
            mixed.withColumn(shard, col(temp_col)["shard"]) if shard else mixed
        ).drop(temp_col)


def plan_mix(
    documents: DataFrame,
    weights: Mapping[Source, float] | WeightFunction,
    total_words: int | None = None,
    max_epochs: int = 3,
    shards: int | None = None,
    block_words: int = 2**15,
    seed: int = 0,
) -> Mix:
    """Plan a mix of ``total_words`` words by sampling whole documents, weighted by ``source``.

    The size of a ``text`` is its word count when split on ASCII whitespace, or 0 if null. The total
    defaults to the corpus size. Null is treated as a regular source, and a source with no weight or
    no words contributes nothing. Each source is within half a document of its target, and no
    document is sampled more than ``max_epochs`` times. For these guarantees, rows with the same
    ``doc_id`` and text count as one document and are sampled equally often. An empty corpus yields
    an empty mix. The result is independent of row order and partitioning.
    """
    size = regexp_count(sanitize_text("text"), lit(r"[^\x20\x09-\x0D]+")).cast("long")
    source = col("source").cast("string")
    doc_sizes = stage(
        documents.select("doc_id", source, size.alias("size"), _key(seed).alias("key"))
    )
    totals = (
        doc_sizes.groupBy("source").agg(F.sum("size")).orderBy(asc_nulls_last("source"))
    )
    sizes = dict(totals.limit(MAX_SOURCES + 1).collect())
    if len(sizes) > MAX_SOURCES:
        raise ValueError(f"Group the documents into at most {MAX_SOURCES} sources")

    weights = weights(list(sizes)) if callable(weights) else weights
    total = sum(sizes.values()) if total_words is None else total_words
    source_weights = [weights.get(name, 0) for name in sizes]
    targets = allocate_capped_targets(
        list(sizes.values()), source_weights, total, max_epochs
    )
    quotas = [math.ceil(target / block_words) for target in targets]
    if sum(quotas) >= MAX_BLOCKS:
        raise ValueError(
            f"Raise block_words so that there are fewer than {MAX_BLOCKS} blocks"
        )

    plan = list(zip(sizes, sizes.values(), targets))
    targets_df = _broadcast_source_table(
        documents.sparkSession,
        [(name, size, float(target)) for name, size, target in plan],
        source_size=pa.int64(),
        target=pa.float64(),
    )
    cutoffs = _find_sampling_cutoffs(
        doc_sizes, {name: float(target % size) for name, size, target in plan if size}
    )
    rng = np.random.default_rng(seed)
    source_plans = _SourcePlans(
        pa.array(sizes, pa.string()),
        epochs=np.array([target // max(size, 1) for _, size, target in plan]),
        cutoffs=np.array([cutoffs.get(name, 0) for name in sizes]),
        quotas=np.array(quotas),
        strides=np.array([_random_coprime_stride(quota, rng) for quota in quotas]),
        shard_count=shards
        or max(MIN_SHARDS, math.ceil(sum(quotas) / BLOCKS_PER_SHARD)),
        seed=seed,
    )
    return Mix(documents, doc_sizes, targets_df, source_plans)
