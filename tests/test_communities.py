"""Test the shuffle cost of a local move pass when there are too many communities to broadcast."""

from random import Random

from gaugeline.operators.graph import communities
from gaugeline.operators.graph.iteration import laid_out
from tests import graphs
from tests.support import assert_rows_equal


def count_shuffled_rows(plan) -> int:
    shuffle_metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        count_shuffled_rows(children.apply(index)) for index in range(children.size())
    )
    return child_total + (
        shuffle_metric.get().value() if shuffle_metric.isDefined() else 0
    )


def test_large_local_move_pass_shuffles_edges_once_and_matches_broadcast(
    spark, request, monkeypatch
):
    rng = Random(0)
    edges = {
        (src, dst) for src in range(80) for dst in range(src) if rng.random() < 0.6
    }
    edges |= graphs.reverse(edges)
    weighted_edges = [(*edge, 1) for edge in sorted(edges)]
    edges_df = spark.createDataFrame(
        weighted_edges, "src bigint, dst bigint, weight bigint"
    )
    level = communities._Level.of(edges_df, len(edges))
    state_df = level.degrees.selectExpr("*", "if(id < 20, 0, id) AS label")
    edges_with_degree_df = edges_df.join(level.degrees.toDF("dst", "degree"), "dst")
    with laid_out(edges_with_degree_df, len(edges), level.degrees) as partitioned_edges:
        expected = list(
            map(
                tuple,
                communities._run_local_move_pass(
                    level, partitioned_edges, state_df
                ).collect(),
            )
        )
        request.getfixturevalue("no_broadcasts")
        monkeypatch.setattr(communities, "_DEGREE_PER_PART", 45)
        actual_df = communities._run_local_move_pass(level, partitioned_edges, state_df)
        assert_rows_equal(list(map(tuple, actual_df.collect())), expected)
    assert any(moved for *_, moved in expected)
    assert (
        0
        < count_shuffled_rows(actual_df._jdf.queryExecution().executedPlan())
        < 1.2 * len(edges)
    )
