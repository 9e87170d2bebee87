"""Properties of physical plans that decide whether a query holds up on large data."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.functions import expr, spark_partition_id

from gaugeline import workspace
from gaugeline.operators.anomalies import detect_sigma_anomalies
from gaugeline.operators.joins import salted_lookup_join, materialize_lookup
from gaugeline.plans import climate, traffic, web
from gaugeline.plans.standard import write_log_path
from gaugeline.session import sql_settings

# Per query, the number of shuffles in the plan that it returns.
EXPECTED_SHUFFLE_COUNTS = {
    climate.hourly_mean_temperature: 2,
    climate.sliding_mean_temperature: 2,
    climate.hourly_gap_fill: 2,
    climate.climate_series_gaps: 2,
    climate.temperature_anomalies: 0,
    climate.seasonal_temperature_anomalies: 0,
    climate.trailing_baseline_anomalies: 2,
    climate.dashboard_window_means: 2,
    climate.dashboard_anomaly_count: 1,
    traffic.traffic_batch_window_totals: 1,
    traffic.traffic_turning_movements: 1,
    traffic.traffic_most_recent_rows: 0,
    web.web_page_degrees: 2,
}


def get_final_plan(rows: DataFrame) -> str:
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize(
    "query", EXPECTED_SHUFFLE_COUNTS, ids=lambda query: query.__name__
)
def test_a_query_scans_once_and_shuffles_no_more_than_it_must(
    spark, standard_tables, query
):
    plan = get_final_plan(query(spark, standard_tables))
    scans = [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "view_id" not in line
    ]
    assert len(scans) == 1
    assert len(re.findall(r"[+:]- Exchange ", plan)) == EXPECTED_SHUFFLE_COUNTS[query]
    assert not re.search("Python|CartesianProduct|NestedLoopJoin", plan)


@pytest.mark.parametrize(
    "query",
    [
        query
        for query in EXPECTED_SHUFFLE_COUNTS
        if query.__module__ == climate.__name__
    ],
    ids=lambda query: query.__name__,
)
def test_all_jobs_of_a_query_together_read_the_log_once(
    spark, odd_tables, monkeypatch, query
):
    rows_read = spark.sparkContext.accumulator(0)
    read_parquet = DataFrameReader.parquet
    row_count = spark.read.parquet(write_log_path(odd_tables)).count()

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def read_counting(reader, *paths):
        rows = read_parquet(reader, *paths)
        return (
            rows.mapInArrow(count_rows, rows.schema)
            if write_log_path(odd_tables) in paths
            else rows
        )

    monkeypatch.setattr(DataFrameReader, "parquet", read_counting)
    query(spark, odd_tables).collect()
    assert rows_read.value == row_count


def test_filters_and_columns_reach_the_scan(spark, standard_tables):
    with sql_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_final_plan(
            climate.dashboard_latest_temperature(spark, standard_tables)
        )
    pushed, columns = re.search(r"PushedFilters: (.*), ReadSchema: (.*)", plan).groups()
    assert (
        "EqualTo(measurement,climate)" in pushed
        and "GreaterThanOrEqual(point_time" in pushed
    )
    assert "precipitation_mm" not in columns and "written_at" not in columns


@pytest.mark.usefixtures("no_broadcasts")
def test_a_hot_key_is_spread_over_tasks_when_its_lookup_is_large(spark):
    rows = spark.range(1000).selectExpr("id", "'hot' AS key")
    lookup = (
        rows.groupBy("key").count().withColumn("key", expr("if(count > 0, key, '')"))
    )
    with sql_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        lookup, size = materialize_lookup(lookup, ["key"])
        joined = salted_lookup_join(rows, lookup, ["key"], "id", lookup_bytes=size)
        sizes = [
            size for _, size in joined.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(sizes) == 1000 and max(sizes) < 500


@pytest.mark.usefixtures("no_broadcasts")
def test_adaptive_execution_can_split_a_hot_series_beyond_its_salts(spark):
    records = spark.range(0, 200_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 'hot', string(id % 997)) AS station",
        "timestamp_seconds(id) AS point_time",
        "double(id) AS field_value",
    )
    settings = {
        "spark.sql.shuffle.partitions": "200",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with sql_settings(spark, settings):
        assert "skew=true" in get_final_plan(
            detect_sigma_anomalies(records, ["station"])
        )


def test_long_keys_count_towards_the_size_of_a_lookup(spark):
    rows = spark.range(10).selectExpr("repeat(string(id % 2), 1000) AS key")
    assert 2000 < materialize_lookup(rows.distinct(), ["key"])[1] < 3000


def test_intermediate_results_go_to_the_shared_folder(spark):
    shared = spark.conf.get(workspace.SHARED_FOLDER_SETTING)
    assert all(shared in name for name in workspace.stage(spark.range(3)).inputFiles())
    assert shared in spark.sparkContext.getCheckpointDir()


def test_temporary_stages_are_removed_and_others_stay(spark):
    lasting = workspace.stage(spark.range(3))
    with workspace.staged(lasting) as passing:
        files = [Path(name.removeprefix("file://")) for name in passing.inputFiles()]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert workspace.stage(lasting).count() == 3


def test_a_cluster_must_name_a_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=workspace.SHARED_FOLDER_SETTING):
        workspace.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
