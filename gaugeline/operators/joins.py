"""Joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from gaugeline.workspace import Materializer, checkpoint, materialize_with_metrics

SALTS = 8
BROADCAST_BYTES = 64 * 2**20
HOT_BYTES = 8 * 2**20
# Estimated size of a row with a few numeric columns in a join's hash table.
ROW_BYTES = 128


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` like SQL ``USING``, but treat null keys as equal."""
    right_aliases = {key: f"_other_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def is_broadcastable(row_count: int) -> bool:
    """Return whether ``row_count`` narrow rows fit within the broadcast threshold."""
    return row_count * ROW_BYTES <= BROADCAST_BYTES


def broadcast_if_small(lookup: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to avoid a shuffle if ``row_count`` narrow rows fit the threshold."""
    return broadcast(lookup) if is_broadcastable(row_count) else lookup


def materialize_lookup(lookup: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, int]:
    """Materialize a lookup with a few numeric values per key and estimate its size in bytes."""
    key_bytes = (
        " + ".join(f"coalesce(octet_length(string(`{key}`)), 0)" for key in keys) or "0"
    )
    materialized, metrics = materialize_with_metrics(
        lookup, bytes=f"coalesce(sum({key_bytes} + {ROW_BYTES}), 0)"
    )
    return materialized, metrics["bytes"]


def salted_lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread: str,
    how: str = "inner",
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Join a per-key lookup to a large DataFrame without sending a hot key to a single task.

    The lookup grows with the number of keys, so it only gets a broadcast hint if its size,
    ``lookup_bytes``, is known and small. Otherwise each row is salted by hashing ``spread``, any
    column that varies within a key. Salting splits every key and gives both sides a plain
    shuffle, which adaptive query execution needs to split a skewed partition further.
    """
    if lookup_bytes is not None and lookup_bytes <= BROADCAST_BYTES:
        return null_safe_join(rows, broadcast(lookup), keys, how)
    salted = rows.selectExpr("*", f"pmod(hash({spread}), {SALTS}) AS _salt")
    replicated_lookup = lookup.selectExpr(
        "*", f"explode(sequence(0, {SALTS - 1})) AS _salt"
    )
    return null_safe_join(salted, replicated_lookup, [*keys, "_salt"], how).drop(
        "_salt"
    )


def hot_key_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    keep: Materializer = checkpoint,
    extra_bytes: str = "0",
) -> DataFrame:
    """Inner or left join a lookup with one entry per key, without shuffling rows with hot keys.

    Use this when the lookup is too large to replicate per salt and the rows are too similar to
    salt. The lookup's ``row_count`` is the number of rows with that key and is dropped from the
    result. ``extra_bytes`` is a SQL expression for an entry's size beyond a few numeric columns.
    A key is hot if its share of the rows exceeds its entry's share of ``HOT_BYTES``, so the
    broadcast of hot entries stays within that limit at any input size.
    """
    entry_bytes = f"({ROW_BYTES} + {extra_bytes})"
    lookup, metrics = materialize_with_metrics(
        lookup,
        keep,
        bytes=f"coalesce(sum({entry_bytes}), 0)",
        total="coalesce(sum(row_count), 0)",
    )
    if metrics["bytes"] <= BROADCAST_BYTES:
        return rows.join(broadcast(lookup.drop("row_count")), key, how)
    is_hot = expr(f"row_count / {entry_bytes}") > metrics["total"] / HOT_BYTES
    hot_lookup, cold_lookup = (
        lookup.filter(condition).drop("row_count") for condition in (is_hot, ~is_hot)
    )
    cold_joined = rows.join(broadcast(hot_lookup), key, "left_anti").join(
        cold_lookup, key, how
    )
    return rows.join(broadcast(hot_lookup), key).unionByName(cold_joined)


def split_by_candidate_keys(
    rows: DataFrame, other_rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those that may match a key in ``other_rows`` and those that cannot.

    If ``other_rows`` is small, its key hashes are broadcast as a prefilter, so only the candidates
    need a later shuffle. Otherwise every row is a candidate. ``other_rows`` should be cheap to count.
    """
    if other_rows.count() * ROW_BYTES > BROADCAST_BYTES:
        return rows, rows.limit(0)
    key_hashes = broadcast(other_rows.select(xxhash64(*keys).alias("_hash")))
    condition = xxhash64(*keys) == col("_hash")
    return rows.join(key_hashes, condition, "left_semi"), rows.join(
        key_hashes, condition, "left_anti"
    )
