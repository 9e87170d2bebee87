"""Running aggregates, row numbers and top-N queries that avoid sending a whole key to one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, spark_partition_id

from gaugeline.workspace import stage

Order = Sequence[Column | str]

# Top-N results up to this size are merged in one task. Larger ones use a distributed sort.
SHORT_LIST = 100_000


def with_preceding_aggregate(
    rows: DataFrame,
    name: str,
    agg_func: Callable[[str], Column],
    value: Column,
    keys: Sequence[str],
    block: Column,
    order_by: Order,
) -> DataFrame:
    """Add the ``F.sum`` or ``F.max`` of ``value`` over each key's preceding rows, or null if none.

    ``block`` must be non-decreasing in ``order_by`` order and should split the rows into ranges of
    bounded size. Each block is scanned independently, starting with an extra carry row that holds
    the aggregate of all earlier blocks.
    """
    with_blocks = rows.withColumns({"_block": block, "_value": value})
    preceding_frame = (Window.unboundedPreceding, -1)
    across_blocks = (
        Window.partitionBy(*keys).orderBy("_block").rowsBetween(*preceding_frame)
    )
    within_block = Window.partitionBy(*keys, "_block").orderBy(
        desc("_carry"), *order_by
    )
    carry_rows = (
        with_blocks.groupBy(*keys, "_block")
        .agg(agg_func("_value").alias("_value"))
        .withColumns(
            {"_value": agg_func("_value").over(across_blocks), "_carry": lit(True)}
        )
    )
    return (
        with_blocks.unionByName(carry_rows, allowMissingColumns=True)
        .withColumn(
            name, agg_func("_value").over(within_block.rowsBetween(*preceding_frame))
        )
        .filter("_carry IS NULL")
        .drop("_block", "_value", "_carry")
    )


def with_row_number(
    rows: DataFrame, name: str, keys: Sequence[str], block: Column, order_by: Order
) -> DataFrame:
    """Number each key's rows from 1. ``block`` splits the sorted rows into bounded ranges."""
    counted = with_preceding_aggregate(rows, name, F.sum, lit(1), keys, block, order_by)
    return counted.withColumn(name, expr(f"coalesce({name}, 0) + 1"))


def assign_range_blocks(rows: DataFrame, order_by: Order, name: str) -> DataFrame:
    """Range-partition rows by ``order_by`` into similarly sized blocks and add the block number.

    Range boundaries are sampled, so the result is staged to give every reader the same blocks.
    """
    return stage(
        rows.repartitionByRange(*order_by).withColumn(name, spark_partition_id())
    )


def top_n_rows(
    rows: DataFrame, order_by: Order, limit: int | None, name: str
) -> DataFrame:
    """Return the first ``limit`` rows of a total order, numbered from 1. None or 0 returns all."""
    if limit is not None and limit < 0:
        raise ValueError(f"The limit must not be negative, but is {limit}")
    if limit and limit <= SHORT_LIST:
        row_number = F.row_number().over(Window.orderBy(*order_by)).cast("long")
        return rows.orderBy(*order_by).limit(limit).withColumn(name, row_number)
    with_blocks = assign_range_blocks(rows, order_by, "_range")
    numbered = with_row_number(with_blocks, name, [], col("_range"), order_by).drop(
        "_range"
    )
    return numbered.filter(col(name) <= limit) if limit else numbered
