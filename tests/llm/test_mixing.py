from collections import Counter, defaultdict
from itertools import cycle

import numpy as np
import pytest
from pyspark.sql.functions import explode, spark_partition_id

from gaugeline.llm import mixing
from gaugeline.llm.mixing import (
    allocate_capped_targets,
    assign_blocks_to_shards,
    plan_mix,
)
from gaugeline.llm.queries import source_mix
from gaugeline.llm.queries_sql import SOURCE_SIZES
from tests.llm.corpus import make_df, prose, sql_rows, table_rows, with_clashing_columns
from tests.support import assert_rows_equal, collect_rows

QUOTAS = np.array([600, 0, 300, 100])
SOURCES = np.repeat(np.arange(4), QUOTAS)
DRAWS = np.concatenate([np.arange(quota) for quota in QUOTAS])


def reference_targets(sizes: list[int], weights: list[int]) -> list[float]:
    """Compute expected targets by iteratively capping sources and redistributing the excess."""
    capped = set()
    while True:
        remaining_budget = sum(sizes) - sum(3 * sizes[i] for i in capped)
        uncapped_weight = sum(
            weight for i, weight in enumerate(weights) if i not in capped
        )
        targets = [
            3 * sizes[i] if i in capped else remaining_budget * weight / uncapped_weight
            for i, weight in enumerate(weights)
        ]
        over_cap = {i for i, target in enumerate(targets) if target > 3 * sizes[i]}
        if not over_cap:
            return targets
        capped |= over_cap


def test_redistributes_excess_from_capped_sources():
    assert allocate_capped_targets([10, 100, 890, 0], [5, 2, 1, 5], 1000, 3) == [
        30,
        300,
        670,
        0,
    ]
    assert allocate_capped_targets([10, 10], [1, 0], 1000, 3) == [30, 0]


@pytest.mark.parametrize("shards", [1, 7, 16, 2000])
def test_assigns_all_blocks_to_balanced_shards(shards):
    shard_ids = assign_blocks_to_shards(SOURCES, DRAWS, QUOTAS, range(shards), seed=1)
    sizes = np.bincount(shard_ids, minlength=shards)
    assert len(sizes) == shards and sizes.max() - sizes.min() <= 1
    subset = slice(None, None, 37)
    assert (
        assign_blocks_to_shards(
            SOURCES[subset], DRAWS[subset], QUOTAS, range(shards), 1
        )
        == shard_ids[subset]
    ).all()


def test_source_count_per_shard_is_hypergeometric():
    assignments = (
        assign_blocks_to_shards(SOURCES, DRAWS, QUOTAS, range(5), seed)
        for seed in range(600)
    )
    counts = [np.sum((shard_ids == 3) & (SOURCES == 2)) for shard_ids in assignments]
    assert np.mean(counts) == pytest.approx(200 * 0.3, abs=1)
    assert np.var(counts) == pytest.approx(200 * 0.3 * 0.7 * 800 / 999, rel=0.2)


def test_each_source_is_within_half_a_document_of_target(spark, corpus):
    rows = source_mix(spark, corpus).collect()
    assert_rows_equal([row[:3] for row in rows], sql_rows(corpus, SOURCE_SIZES))
    sizes, rows_by_size = Counter(), defaultdict(list)
    for _, text, source in table_rows(corpus, "documents"):
        sizes[source is None, source] += len((text or "").encode().split())
    for row in rows:
        rows_by_size[row.source_size].append(row)
        assert row.taken == len(row.shards) * row["size"] <= 3 * row["size"]
    ordered_sizes = [size for _, size in sorted(sizes.items())]
    weights = [weight for _, weight in zip(ordered_sizes, cycle([5, 2, 1]))]
    for size, target in zip(ordered_sizes, reference_targets(ordered_sizes, weights)):
        source_rows = rows_by_size[size]
        assert all(row.target == pytest.approx(target) for row in source_rows)
        abs_error = abs(sum(row.taken for row in source_rows) - target)
        assert (
            abs_error
            <= max(row["size"] * source_rows.count(row) for row in source_rows) / 2
        )


def test_shards_match_plan_regardless_of_input_partitioning(spark):
    rows = [(i, prose(i, 5 + i % 20), "hot" if i % 3 else "rare") for i in range(600)]
    documents = with_clashing_columns(
        make_df(spark, "documents", [*rows, (600, "a", "unweighted")])
    )
    plan, repartitioned_plan = (
        plan_mix(df, {"hot": 1, "rare": 3}, shards=4, block_words=50)
        for df in (documents, documents.repartition(5))
    )
    mixed_rows = plan.shuffled().withColumn("partition", spark_partition_id()).collect()
    assert [row[:-1] for row in mixed_rows] == [
        tuple(row) for row in repartitioned_plan.shuffled().collect()
    ]
    assert all(
        row.shard == row.partition and row["size"] == "mine" for row in mixed_rows
    )
    assignments_df = plan.account().select("doc_id", explode("shards"))
    assert_rows_equal(
        [(row.doc_id, row.shard) for row in mixed_rows], collect_rows(assignments_df)
    )
    for start in range(0, 500, 100):
        assert (
            55
            < sum(row.source == "rare" for row in mixed_rows[start : start + 100])
            < 92
        )
    assert {row.source for row in mixed_rows} == {"hot", "rare"}


def test_rejects_too_many_sources(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 1)
    with pytest.raises(ValueError, match="at most 1 sources"):
        plan_mix(make_df(spark, "documents", [(1, "a", "a"), (2, "b", "b")]), {})
