"""Approximate time-series aggregates using sketches, which merge across tasks in fixed memory."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)

from gaugeline.functions import clock
from gaugeline.operators.series import tag_columns


def quantiles(
    records: DataFrame,
    keys: Sequence[str],
    shares: Mapping[str, float],
    rank_error: float = 0.0005,
) -> DataFrame:
    """Compute approximate quantiles for each series.

    ``shares`` maps output column names to probabilities. Each result is an observed value whose
    rank is close to that of the exact quantile.
    """
    percentiles = percentile_approx(
        "field_value", list(shares.values()), int(1 / rank_error)
    )
    return records.groupBy(*keys).agg(
        count("*").alias("reading_count"),
        *[percentiles[index].alias(name) for index, name in enumerate(shares)],
    )


def estimate_cardinalities(writes: DataFrame, log2_registers: int = 14) -> DataFrame:
    """Count writes and estimate distinct points and tag sets per measurement and UTC year.

    The yearly sketches are merged into an overall ``all`` row, so the log is read once. The
    default size has a standard error of about 0.8%.
    """
    tags = tag_columns(writes)
    year = F.year(clock.utc_date("point_time")).alias("year")
    yearly_sketches = writes.groupBy("measurement", year).agg(
        count("*").alias("writes"),
        hll_sketch_agg(xxhash64(*tags, "point_time"), log2_registers).alias("points"),
        hll_sketch_agg(xxhash64("measurement", *tags), log2_registers).alias(
            "tag_sets"
        ),
    )
    return (
        yearly_sketches.withColumn(
            "period_label", expr("explode(array(string(year), 'all'))")
        )
        .groupBy("measurement", "period_label")
        .agg(
            F.sum("writes").alias("write_count"),
            hll_sketch_estimate(hll_union_agg("points")).alias("approx_points"),
            hll_sketch_estimate(hll_union_agg("tag_sets")).alias("approx_tag_sets"),
        )
    )
