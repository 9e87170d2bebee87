"""Tests for graph load and report jobs. All inputs, including malformed lines, are synthetic."""

import pytest

from gaugeline.jobs import graph_load, graph_reports
from gaugeline.jobs.quarantine import LoadReport, quarantine_path
from gaugeline.sources.stored_table import read_rows
from tests.support import assert_rows_equal, stopped_at_commit, write_lines

EDGES = [(1, 2), (1, 3), (2, 4), (3, 4), (4, 1), (5, 4)]


@pytest.fixture
def crawl(tmp_path):
    write_lines(
        tmp_path / "crawl" / "a.txt",
        ["# from to", *(f"{src}\t{dst}" for src, dst in EDGES)],
    )
    write_lines(tmp_path / "crawl" / "b.txt", ["", " 01 2 ", "1,2", "1,2", "1\t2\t3"])
    return str(tmp_path / "crawl")


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


def test_loads_and_queries_edge_list(spark, crawl, target):
    for _ in range(2):
        assert graph_load.load_edge_list(spark, crawl, target) == LoadReport(
            sent=7, rejected=3
        )
    assert_rows_equal(
        read_rows(spark, target),
        [(*edge, 2 if edge == (1, 2) else 1) for edge in EDGES],
    )
    rejected_df = read_rows(spark, quarantine_path(target, "lines"))
    assert_rows_equal(
        rejected_df.select("line_text"), [("1,2",), ("1,2",), ("1\t2\t3",)]
    )

    neighbors_df = graph_reports.find_neighbors(spark, target, 1).select(
        "neighbor_id", "incoming"
    )
    assert_rows_equal(neighbors_df, [(2, False), (3, False), (4, True)])
    ranking_df = graph_reports.rank_by_in_degree(spark, target, limit=2)
    assert_rows_equal(ranking_df, [(1, 4, 3, 0.75), (2, 1, 1, 0.25)])
    assert_rows_equal(
        graph_reports.find_shortest_path(spark, target, 5, 2), [(5, 2, 3, [5, 4, 1, 2])]
    )
    assert graph_reports.analyse_graph(spark, target, "degrees").count() == 5


def test_reports_from_files_count_malformed_lines(spark, crawl, tmp_path):
    distribution_path = str(tmp_path / "spread")
    top_path = str(tmp_path / "top")
    expected_metrics = {"malformed_lines": 3}
    assert (
        graph_reports.report_in_degree_distribution(spark, crawl, distribution_path)
        == expected_metrics
    )
    assert (
        graph_reports.report_top_destinations(spark, crawl, top_path, limit=2)
        == expected_metrics
    )
    assert_rows_equal(read_rows(spark, distribution_path), [(0, 1), (1, 3), (3, 1)])
    assert_rows_equal(read_rows(spark, top_path), [(1, 4, 3), (2, 1, 1)])


def test_incremental_import_is_idempotent_after_failure(spark, tmp_path, target):
    first_path = write_lines(
        tmp_path / "1.csv", ["citing,cited", "9000000000,1", "9000000000,1", "x,7"]
    )
    second_path = write_lines(
        tmp_path / "2.csv", ["citing,cited", "9000000000,1", "2,2", "2,1"]
    )
    assert graph_load.import_citation_files(spark, first_path, target) == LoadReport(
        2, 1
    )
    with stopped_at_commit(2):
        graph_load.import_citation_files(spark, second_path, target)
    for path in (second_path, first_path):
        graph_load.import_citation_files(spark, path, target)
    vertices, _ = graph_load.graph_tables(spark, target)
    assert_rows_equal(vertices.read(), [(1,), (2,), (9000000000,)])
    assert_rows_equal(
        graph_load.read_vertex_degrees(spark, target),
        [(1, 0, 2), (2, 2, 1), (9 * 10**9, 1, 0)],
    )
    assert_rows_equal(
        read_rows(spark, quarantine_path(target)).select("citing_text"), [("x",)]
    )


def test_trial_graph_contains_first_complete_citations(spark, tmp_path, target):
    path = write_lines(
        tmp_path / "all.txt", ["# citing cited", "8\t7", "6\t", "8\t7", "5\t4"]
    )
    graph_load.cut_trial_graph_from_files(spark, path, target, 2, separator="\t")
    vertices, edges = graph_load.graph_tables(spark, target)
    assert_rows_equal(vertices.read(), [(7,), (8,)])
    assert_rows_equal(edges.read(), [(8, 7, 1, 2)])
