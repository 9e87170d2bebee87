"""Cluster near-duplicate documents using locality-sensitive hashing (LSH) and exact verification.

1. Sketch every text. Texts with identical shingle sets are deduplicated into a single set.
2. Assign sets to the same bucket if their sketches match in a band.
3. Compare every bucket member with the bucket's pivot. This takes linear work and is enough to
   connect most groups of near-duplicates.
4. In buckets that still span several clusters, prune members with too many unique shingles to
   reach the threshold. This eliminates the large buckets caused by boilerplate.
5. Compare the remaining members outside a bucket's largest cluster with all its other members, so
   that no link within a bucket is missed.

Comparisons run in tiles of bounded size, which return one link per member rather than all pairs.
Only the texts of sets that share a bucket are sent to the tiles. Selecting them shuffles the corpus
once if there are too many keys to broadcast. Joins are skew-safe: none sends all rows of a large
bucket, cluster or duplicate group to a single task.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    first,
    greatest,
    isnull,
    least,
    lit,
    md5,
    monotonically_increasing_id,
    struct,
    unhex,
    when,
    xxhash64,
)

from gaugeline.llm.batches import (
    map_texts,
    slices,
    make_struct_array,
    temp_column_name,
    sanitize_text,
    with_struct_fields,
)
from gaugeline.llm.similarity_sketch import (
    Banding,
    compute_band_keys,
    cluster_by_similarity,
    build_shingle_sets,
)
from gaugeline.operators.graph.components import weak_components
from gaugeline.operators.joins import (
    broadcast_if_small,
    hot_key_join,
    split_by_candidate_keys,
)
from gaugeline.workspace import (
    checkpoint,
    materialize_and_count,
    stage,
    temporary_stages,
)

# Each set counts as at least this many shingles, which also bounds the number of sets per tile.
_MIN_WEIGHT = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose ``width``-word shingle sets reach a Jaccard ``threshold``.

    ``miss_rate`` is the probability that a pair exactly at the threshold shares no bucket.
    ``tile_shingles`` sets the size of the comparison tiles and does not affect the result.
    """

    width: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-6
    tile_shingles: int = 2**18

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)


def _row_key() -> Column:
    """Hash the ID and text into a row key that tolerates null and duplicate IDs."""
    return unhex(md5(concat_ws(":", "doc_id", xxhash64("text"))))


def _row_count() -> Column:
    return F.count("*").alias("row_count")


def _sketch_documents(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's key, shingle count, fingerprint and buckets. Empty sets never match."""
    banding = Banding.for_threshold(similarity.threshold, similarity.miss_rate)

    def sketch_batch(texts: pa.Array) -> pa.Array:
        sets = build_shingle_sets(texts, similarity.width)
        sizes = np.array([len(shingles) for shingles in sets])
        offsets = np.append(0, np.cumsum(sizes > 0)) * banding.bands
        return make_struct_array(
            n_shingles=sizes,
            fingerprint=pa.array(
                [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets]
            ),
            buckets=pa.ListArray.from_arrays(
                offsets, compute_band_keys(sets, banding)[sizes > 0].ravel()
            ),
        )

    sketches = map_texts(
        "text", sketch_batch, "n_shingles long, fingerprint binary, buckets array<long>"
    )
    keyed = documents.select("doc_id", "text", _row_key().alias("row_key"))
    fingerprint = expr("if(n_shingles > 0, fingerprint, row_key)")
    return (
        with_struct_fields(keyed, sketches)
        .drop("text")
        .withColumn("fingerprint", fingerprint)
    )


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    """Assign an ``id`` to each distinct set. ``first`` is its minimum row, with null IDs last."""
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "row_key")
    sets = sketches.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first"),
        F.max("n_shingles").alias("size"),
        first("buckets").alias("buckets"),
        _row_count(),
    )
    return sets.withColumn("id", monotonically_increasing_id())


def _bucket_members(sets: DataFrame) -> DataFrame:
    """Return the members of each bucket with multiple sets, using the smallest ID as ``pivot``."""
    members = sets.select("id", "size", explode("buckets").alias("bucket"))
    buckets = members.groupBy("bucket").agg(F.min("id").alias("pivot"), _row_count())
    return hot_key_join(members, buckets.filter("row_count > 1"), "bucket", keep=stage)


def _lookup_member_texts(
    members: DataFrame, sets: DataFrame, documents: DataFrame
) -> DataFrame:
    """Return one representative ``text`` for each member ``id``."""
    ids = members.select("id").distinct()
    member_keys = checkpoint(sets.join(ids, "id").select("id", "first.row_key"))
    texts = documents.select(
        _row_key().alias("row_key"), sanitize_text("text").alias("text")
    )
    candidates, _ = split_by_candidate_keys(texts, member_keys, ["row_key"])
    return (
        _deduplicate_by_key(candidates, "row_key")
        .join(member_keys, "row_key")
        .select("id", "text")
    )


def _deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per key, independent of input order. Each task deduplicates locally first."""
    temp_col = temp_column_name(df)
    content_hash = xxhash64(struct("*").cast("string"))
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(content_hash))
    return df.withColumn(temp_col, row_number).filter(col(temp_col) == 1).drop(temp_col)


def _build_pivot_groups(members: DataFrame) -> DataFrame:
    return members.selectExpr(
        "pivot AS `group`", "id", "size", "id = pivot AS open"
    ).distinct()


def _find_unresolved_members(members: DataFrame) -> DataFrame:
    """Return members of multi-cluster buckets, flagged ``open`` if outside the largest cluster.

    Buckets with identical members are deduplicated.
    """
    unresolved_buckets = (
        members.groupBy("bucket", "class")
        .agg(
            F.sum("size").alias("size"),
            bit_xor(xxhash64("id")).alias("digest"),
            _row_count(),
        )
        .groupBy("bucket")
        .agg(
            F.count("*").alias("classes"),
            expr("max(struct(size, class)).class AS largest"),
            bit_xor("digest").alias("digest"),
            F.sum("row_count").alias("row_count"),
        )
        .filter("classes > 1")
        .groupBy("digest", "largest", "row_count")
        .agg(F.min("bucket").alias("bucket"))
    )
    return hot_key_join(members, unresolved_buckets, "bucket").selectExpr(
        "bucket", "id", "size", "class", "class != largest AS open"
    )


def _prune_by_similarity_bound(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the members that could reach the threshold with another member of their bucket.

    A shingle unique to one member cannot be in any intersection. This gives an upper bound on the
    member's similarity: assume all its other shingles are shared with the bucket's smallest set.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[span] for batch in batches for span in slices(batch["text"])
        ):
            sets = build_shingle_sets(chunk["text"], similarity.width)
            set_ids = np.repeat(
                chunk["id"].to_numpy(), [len(shingles) for shingles in sets]
            )
            yield pa.record_batch(
                {"id": set_ids, "shingle": np.concatenate(sets).view(np.int64)}
            )

    ids, id_count = materialize_and_count(members.select("id").distinct())
    unique_counts = checkpoint(
        texts.join(broadcast_if_small(ids, id_count), "id")
        .mapInArrow(explode_shingles, "id long, shingle long")
        .groupBy("shingle")
        .agg(F.min("id").alias("id"), F.count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("id")
        .agg(F.count("*").alias("private"))
    )
    min_sizes = members.groupBy("bucket").agg(
        F.min("size").alias("smallest"), _row_count()
    )
    stats = hot_key_join(members, min_sizes, "bucket")
    stats = stats.join(
        broadcast_if_small(unique_counts, id_count), "id", "left"
    ).fillna(0)
    max_overlap = col("size") - col("private")
    threshold = similarity.exact_threshold
    min_union = col("private") + greatest(max_overlap, "smallest")
    return stats.filter(
        threshold.denominator * max_overlap >= threshold.numerator * min_union
    )


def _verify_candidate_links(
    groups: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare each group's ``open`` members with all its members, and return spanning links.

    Open and non-open members are hash-partitioned into separate tiles. Each open tile is paired
    with every other tile, and pairs run independently to spread a large group across executors.
    """
    width = similarity.width
    threshold = similarity.exact_threshold

    def find_links(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        ids = table["id"].to_numpy()
        root_ids = ids[
            cluster_by_similarity(
                build_shingle_sets(table["text"].combine_chunks(), width), threshold
            )
        ]
        return pa.table({"src": ids[root_ids != ids], "dst": root_ids[root_ids != ids]})

    def count_tiles(condition: Column) -> Column:
        weight = F.sum(when(condition, greatest("size", lit(_MIN_WEIGHT))).otherwise(0))
        return greatest(ceil(weight / similarity.tile_shingles), lit(1))

    groups = stage(groups)
    tile_counts = groups.groupBy("group").agg(
        count_tiles(col("open")).alias("n_open"),
        count_tiles(~col("open")).alias("n_other"),
        _row_count(),
    )
    tile_expr = "if(open, pmod(xxhash64(id), n_open), n_open + pmod(xxhash64(id), n_other)) AS tile"
    partner_expr = (
        "explode(sequence(0, if(open, n_open + n_other, n_open) - 1)) AS partner"
    )
    tile_pairs = (
        hot_key_join(groups, tile_counts, "group")
        .join(texts, "id")
        .selectExpr("`group`", "id", "text", tile_expr, partner_expr)
        .filter("tile != partner")
        .withColumns(
            {"low": least("tile", "partner"), "high": greatest("tile", "partner")}
        )
    )
    return tile_pairs.groupBy("group", "low", "high").applyInArrow(
        find_links, "src long, dst long"
    )


@temporary_stages()
def _cluster_sets(
    sets: DataFrame, documents: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, int]:
    """Return the linked sets, each with its cluster's ``group_id``, and their count."""
    members = stage(_bucket_members(sets))
    texts = stage(_lookup_member_texts(members, sets, documents))

    pivot_links = _verify_candidate_links(
        _build_pivot_groups(members), texts, similarity
    )
    clusters, count = materialize_and_count(
        weak_components(pivot_links).select("id", "group_id"), stage
    )
    non_pivots = members.filter("id != pivot").join(
        broadcast_if_small(clusters, count), "id", "left"
    )
    unresolved = stage(
        _find_unresolved_members(
            non_pivots.withColumn("class", coalesce("group_id", "id"))
        )
    )
    unresolved = _find_unresolved_members(
        stage(_prune_by_similarity_bound(unresolved, texts, similarity))
    )
    extra_links = _verify_candidate_links(
        unresolved.withColumnRenamed("bucket", "group"), texts, similarity
    )
    clusters = weak_components(clusters.toDF("src", "dst").union(extra_links))
    return materialize_and_count(
        sets.join(clusters, "id").select("fingerprint", "first", "group_id")
    )


def _cluster_documents(
    documents: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the row sketches and each ``fingerprint`` with its cluster representative, ``first``.

    Each fingerprint also has a ``row_count`` and an ``alone`` flag for single-row clusters.
    """
    sketches = stage(_sketch_documents(documents, similarity))
    sets = stage(_deduplicate_sets(sketches))
    linked_sets, count = _cluster_sets(sets, documents, similarity)
    cluster_mins = linked_sets.groupBy("group_id").agg(
        F.min("first").alias("least"), _row_count()
    )
    representatives = hot_key_join(linked_sets, cluster_mins, "group_id").select(
        "fingerprint", "least"
    )
    return sketches, sets.join(
        broadcast_if_small(representatives, count), "fingerprint", "left"
    ).selectExpr(
        "fingerprint",
        "coalesce(least, first) AS first",
        "row_count",
        "row_count = 1 AND least IS NULL AS alone",
    )


def find_near_duplicate_clusters(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest ID in the row's connected component, and ``kept`` is true when
    that is the row's own ID. A text that is null or has no words is never linked. Rows with the
    same ID are each clustered by their own text, and null IDs sort last. Columns other than
    ``doc_id`` and ``text`` are ignored, and an empty input yields an empty result.
    """
    sketches, clusters = _cluster_documents(documents, similarity)
    joined = hot_key_join(sketches, clusters.filter("NOT alone"), "fingerprint", "left")
    component_id = expr("if(first IS NULL, doc_id, first.doc_id)")
    return joined.withColumn("component_id", component_id).selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row, with the smallest ID, per ``find_near_duplicate_clusters`` cluster."""
    _, clusters = _cluster_documents(documents, similarity)
    key_col = temp_column_name(documents)
    representative_keys = clusters.select(
        col("first.row_key").alias(key_col)
    ).distinct()
    distinct_rows = _deduplicate_by_key(
        documents.withColumn(key_col, _row_key()), key_col
    )
    return distinct_rows.join(representative_keys, key_col, "left_semi").drop(key_col)
