from collections import Counter, defaultdict
from itertools import pairwise, permutations
from random import Random

import pytest
from gaugeline.operators.graph import components, iteration, paths, routes
from gaugeline.operators.graph.communities import communities
from gaugeline.operators.graph.iteration import Graph, laid_out
from gaugeline.plans import web
from gaugeline.sources.files import Folder
from gaugeline.workspace import checkpoint, shared_folder
from tests import graphs
from tests.support import assert_rows_equal, parametrize_queries, collect_rows


@pytest.fixture
def frame(spark):
    return lambda edges: spark.createDataFrame(sorted(edges), "src bigint, dst bigint")


@parametrize_queries(web.web_pagerank)
def test_pagerank_is_within_one_percent(tables, result):
    scores = dict(result.rows)
    assert scores == pytest.approx(
        graphs.exact_pagerank(graphs.web_edges(tables)), rel=0.01
    )
    assert sum(scores.values()) == pytest.approx(1)


@parametrize_queries(web.web_hops_from_top_page)
def test_hops_from_top_page_are_minimal_with_valid_predecessors(tables, result):
    edges = graphs.web_edges(tables)
    in_degrees = Counter(dst for _, dst in edges)
    top_page = min(in_degrees, key=lambda page: (-in_degrees[page], page))
    expected = graphs.bfs_distances(graphs.successors(edges), top_page)
    assert_rows_equal([row[:2] for row in result.rows], expected.items())
    for page, hops, predecessor in result.rows:
        is_valid_predecessor = (predecessor, page) in edges and expected[
            predecessor
        ] == hops - 1
        assert is_valid_predecessor if hops else predecessor is None


@parametrize_queries(web.web_strong_components)
def test_strong_components_and_regions(tables, result):
    assert_rows_equal(result.rows, graphs.bow_tie(graphs.web_edges(tables)))


def test_strong_components_with_highest_degree_vertex_outside_core(frame):
    star = {(leaf, 50) for leaf in range(51, 56)} | {(50, leaf) for leaf in (1, 60, 61)}
    cycles = {(1, 2), (2, 3), (3, 1), (3, 4), (4, 5), (5, 6), (6, 4)}
    assert_rows_equal(
        components.strong_components(frame(star | cycles)),
        graphs.bow_tie(star | cycles),
    )


def test_long_chain_is_one_weak_component(frame):
    components_df = components.weak_components(
        frame({*pairwise(range(600)), (700, 700)})
    )
    assert_rows_equal(
        components_df, [*((page, 0, 600) for page in range(600)), (700, 700, 1)]
    )


@parametrize_queries(web.web_link_communities)
def test_communities_have_high_modularity_and_stay_within_weak_components(
    tables, result
):
    edges = graphs.web_edges(tables)
    members = defaultdict(set)
    rows = result.rows
    for page, community, _ in rows:
        members[community].add(page)
    assert [page for page, _, _ in rows] == sorted(graphs.vertices_of(edges))
    assert all(
        (label, size) == (min(members[label]), len(members[label]))
        for _, label, size in rows
    )
    adjacency = graphs.successors(edges | graphs.reverse(edges))
    assert all(
        pages <= graphs.bfs_distances(adjacency, label).keys()
        for label, pages in members.items()
    )
    assert (
        graphs.modularity(edges, {page: community for page, community, _ in rows})
        >= 0.5
    )


def test_linked_pairs_converge_to_one_community_without_oscillating(frame):
    communities_df = communities(frame({(page, page + 1) for page in range(0, 400, 2)}))
    assert_rows_equal(
        communities_df, [(page, page - page % 2, 2) for page in range(400)]
    )


@parametrize_queries(web.web_hop_plot_approx)
def test_hop_plot_is_within_fifteen_percent(tables, result):
    exact = graphs.count_pairs_within_hops(graphs.web_edges(tables), max_hops=10)
    estimates = dict(result.rows)
    assert estimates == pytest.approx(exact, rel=0.15)
    assert list(estimates.values()) == sorted(estimates.values())


def test_hop_plot_cleans_up_intermediate_sketches(spark, frame):
    num_pages = 300
    shared_dir = Folder(spark, shared_folder(spark))
    spokes = {(0, page * 700) for page in range(1, num_pages)}
    edges = spokes | graphs.reverse(spokes)
    initial_size = shared_dir.size()
    hop_plot_df = paths.hop_plot(frame(edges), max_hops=3)
    assert dict(collect_rows(hop_plot_df)) == pytest.approx(
        graphs.count_pairs_within_hops(edges, max_hops=3), rel=0.15
    )
    assert shared_dir.size() - initial_size < num_pages * 2**10 / 4


def test_edges_partitioned_by_id_block_are_all_traversed_without_reshuffle(
    frame, monkeypatch
):
    monkeypatch.setattr(iteration, "MIN_EDGES_PER_TASK", 10)
    edges = {(0, leaf) for leaf in range(1, 100)} | set(
        pairwise(range(2048, 8192, 256))
    )
    graph = Graph.of(frame(edges))
    with laid_out(
        graph.edges, graph.edge_count, edges_per_task=30, in_runs=True
    ) as partitioned_edges:
        block_partitions = collect_rows(
            partitioned_edges.edges.selectExpr(
                "src div 1024", "spark_partition_id()"
            ).distinct()
        )
        partitions_per_block = Counter(block for block, _ in block_partitions)
        assert partitions_per_block.pop(0) > 1 and set(
            partitions_per_block.values()
        ) == {1}
        messages_df = partitioned_edges.send(checkpoint(graph.vertices)).select(
            "src", "id"
        )
        assert_rows_equal(messages_df, edges)
        assert (
            messages_df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .count("ENSURE_REQ")
            == 1
        )


def assert_shortest_paths(
    actual: list[tuple], requests: list[tuple], edges: graphs.Edges
) -> None:
    """Check paths against BFS. Requests end with (origin, target); results append (hops, path)."""
    adjacency = graphs.successors(edges)
    vertices = graphs.vertices_of(edges)
    expected = []
    for *prefix, origin, target in requests:
        distances = graphs.bfs_distances(adjacency, origin)
        if origin in vertices and target in distances:
            expected.append((*prefix, origin, target, distances[target]))
    assert_rows_equal([row[:-1] for row in actual], expected)
    for *_, origin, target, length, path in actual:
        assert (path[0], path[-1], len(path)) == (origin, target, length + 1)
        assert set(pairwise(path)) <= edges


@pytest.mark.usefixtures("no_broadcasts")
def test_shortest_paths_with_deferred_and_shuffled_large_frontiers(frame, monkeypatch):
    monkeypatch.setattr(routes, "_FRONTIER_RATIO", 1)
    rng = Random(2)
    edges = {(rng.randrange(25), rng.randrange(25)) for _ in range(70)}
    requests = list(permutations(range(25), 2))
    paths_df = routes.shortest_paths(
        frame(edges), frame(requests).toDF("origin", "target")
    )
    assert_shortest_paths(collect_rows(paths_df), requests, edges)


def test_counts_reachable_vertices_when_origins_exceed_bitmask_width(spark, frame):
    rng = Random(1)
    edges = {(rng.randrange(150), rng.randrange(150)) for _ in range(400)}
    adjacency = graphs.successors(edges)
    expected = [
        (origin, hops, reached_count)
        for origin in range(140)
        for hops, reached_count in Counter(
            graphs.bfs_distances(adjacency, origin).values()
        ).items()
        if hops
    ]
    assert_rows_equal(
        paths.count_reachable_by_hops(Graph.of(frame(edges)), spark.range(140)),
        expected,
    )


def test_hub_edges_span_partitions_and_are_all_traversed(spark, frame, monkeypatch):
    monkeypatch.setattr(iteration, "MIN_EDGES_PER_TASK", 10)
    monkeypatch.setattr(iteration, "MAX_EDGES_PER_TASK", 30)
    edges = {(0, leaf) for leaf in range(1, 100)} | set(pairwise(range(99, 105)))
    graph = Graph.of(frame(edges))
    with laid_out(graph.edges, graph.edge_count) as partitioned_edges:
        hub_partitions_df = partitioned_edges.edges.selectExpr(
            "src", "spark_partition_id()"
        ).filter("src = 0")
        assert hub_partitions_df.distinct().count() > 1
    distances_df = paths.breadth_first_search(graph, spark.range(1)).select(
        "id", "hops"
    )
    assert_rows_equal(
        distances_df, graphs.bfs_distances(graphs.successors(edges), 0).items()
    )


def test_iteration_does_not_modify_caller_session(spark, frame):
    graph = Graph.of(frame(pairwise(range(5))))
    original_conf = spark.conf.getAll
    with laid_out(graph.edges, graph.edge_count):
        assert spark.conf.getAll == original_conf
    assert paths.breadth_first_search(graph, spark.range(1)).sparkSession is spark


def test_finds_path_longer_than_checkpoint_interval(frame):
    requests_df = frame([(0, 45)]).toDF("origin", "target")
    paths_df = routes.shortest_paths(frame(pairwise(range(50))), requests_df)
    assert_rows_equal(paths_df, [(0, 45, 45, list(range(46)))])


def test_iteration_recovers_from_edge_cache_eviction(spark, frame):
    graph = Graph.of(frame(pairwise(range(5))))
    with laid_out(graph.edges, graph.edge_count, graph.vertices) as partitioned_edges:
        step = partitioned_edges.step({"hops": "min(if(stay, hops, hops + 1))"})
        state_df = checkpoint(step(spark.range(1).selectExpr("id", "0 AS hops")))
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        assert_rows_equal(step(state_df), [(0, 0), (1, 1), (2, 2)])
