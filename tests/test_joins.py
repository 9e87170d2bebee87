import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from gaugeline.operators import joins
from gaugeline.session import sql_settings
from tests.support import assert_rows_equal, collect_rows


@pytest.fixture
def rows(spark):
    """Build skewed rows: half with key 0, a few with null keys, and two or three per other key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id > 9 THEN id DIV 5 END AS key"
    return spark.range(2000, numPartitions=8).selectExpr("id", key_expr)


@pytest.fixture
def lookup(rows):
    key_stats_df = rows.groupBy("key").agg(
        F.min("id").alias("least"), count("*").alias("row_count")
    )
    return key_stats_df.filter("key % 3 = 0")


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("broadcast_bytes", [-1, joins.BROADCAST_BYTES])
def test_hot_key_join_matches_regular_join(
    monkeypatch, rows, lookup, how, broadcast_bytes
):
    monkeypatch.setattr(joins, "HOT_BYTES", 4 * joins.ROW_BYTES)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    expected_df = rows.join(lookup.drop("row_count"), "key", how)
    assert_rows_equal(
        joins.hot_key_join(rows, lookup, "key", how), collect_rows(expected_df)
    )


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize(("extra_bytes", "tasks"), [("0", 8), ("1000", 1)])
def test_hot_key_rows_skip_shuffle_when_lookup_row_fits_broadcast(
    spark, monkeypatch, rows, lookup, extra_bytes, tasks
):
    monkeypatch.setattr(joins, "HOT_BYTES", 4 * joins.ROW_BYTES)
    with sql_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = joins.hot_key_join(rows, lookup, "key", extra_bytes=extra_bytes)
        key_partitions = joined_df.select("key", spark_partition_id()).collect()
    assert (
        len({partition_id for key, partition_id in key_partitions if key == 0}) == tasks
    )
