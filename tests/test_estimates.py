"""Compare approximate query results with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from gaugeline.operators.graph.degrees import find_frequent_destinations
from gaugeline.plans import climate, climate_sql, traffic, traffic_sql, web, web_sql
from tests.support import parametrize_queries, collect_rows, fetch_sql_rows


@parametrize_queries(climate.temperature_quantiles_approx)
def test_temperature_quantiles_are_observed_values_within_rank_tolerance(
    tables, result
):
    readings = dict(fetch_sql_rows(tables, climate_sql.SORTED_TEMPERATURES))
    rows = result.rows
    assert {row[:2] for row in rows} == {
        (name, len(values)) for name, values in readings.items()
    }
    for station, count, *estimates in rows:
        for quantile, estimate in zip((0.025, 0.5, 0.975), estimates):
            assert estimate in readings[station]
            assert bisect_left(readings[station], estimate) / count <= quantile + 0.002
            assert bisect_right(readings[station], estimate) / count >= quantile - 0.002


@parametrize_queries(climate.climate_cardinality_approx)
def test_cardinalities_are_within_five_percent(tables, result):
    exact = fetch_sql_rows(tables, climate_sql.EXACT_CARDINALITIES)
    for row, expected in zip(result.rows, sorted(exact), strict=True):
        assert row[:3] == expected[:3]
        assert row[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


@parametrize_queries(traffic.traffic_speed_percentiles_approx)
def test_speed_percentiles_are_within_resolution(tables, result):
    exact = fetch_sql_rows(tables, traffic_sql.EXACT_SPEED_PERCENTILES)
    for row, expected in zip(result.rows, sorted(exact), strict=True):
        assert row[:3] == expected[:3]
        assert row[3:] == pytest.approx(expected[3:], abs=0.25)


@parametrize_queries(web.web_heavy_destinations_approx)
def test_heavy_hitters_match_exact_counts(tables, result):
    counts = dict(fetch_sql_rows(tables, web_sql.LINES_PER_DESTINATION))
    total = sum(counts.values())
    heavy_hitters = [
        (page, count, total) for page, count in counts.items() if count >= 0.002 * total
    ]
    assert result.rows == sorted(heavy_hitters)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    dst_expr = (
        "CASE WHEN id % 500 = 0 THEN -1 WHEN id % 1000 = 1 THEN -2 ELSE id END AS dst"
    )
    destinations_df = spark.range(0, 500_000, numPartitions=7).selectExpr(dst_expr)
    ((page, count, total),) = collect_rows(
        find_frequent_destinations(destinations_df, share=0.002)
    )
    assert (page, total) == (-1, 500_000) and 1000 <= count <= 1250
