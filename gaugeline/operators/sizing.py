"""Scale shuffle partition counts with input size to keep task sizes stable.

Adaptive query execution only coalesces partitions, based on their compressed size. Regular series
compress so well that a coalesced partition takes many times that size once hashed and sorted.
"""

import math
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame

from gaugeline.session import rebind_to_session, create_isolated_session
from gaugeline.sources.files import Folder
from gaugeline.workspace import checkpoint

STORED_BYTES_PER_TASK = 4 * 2**20

_MAX_TASKS = 2**16
_FILES_MEASURED = 256


def _estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the input files from a sample, without opening them."""
    files = sorted(rows.inputFiles())
    stride = 1 + len(files) // _FILES_MEASURED
    return stride * sum(
        Folder(rows.sparkSession, unquote(file)).size() for file in files[::stride]
    )


def _task_count(rows: DataFrame) -> int:
    return min(
        math.ceil(_estimate_input_bytes(rows) / STORED_BYTES_PER_TASK), _MAX_TASKS
    )


def repartition_by_input_size(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``rows`` by ``keys``, scaling the partition count with input file size.

    Spark chooses the partition count if the input is small or not file-based.
    """
    num_partitions = _task_count(rows)
    if num_partitions <= rows.sparkSession.sparkContext.defaultParallelism:
        return rows.repartition(*keys)
    return rows.repartition(num_partitions, *keys)


def run_with_scaled_shuffle_partitions(
    rows: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` with the shuffle partition count scaled to the input file size.

    Unlike repartitioning, this allows partial aggregation before the shuffle. If the current
    session has too few shuffle partitions, the result is computed eagerly in an isolated session.
    """
    spark = rows.sparkSession
    num_partitions = _task_count(rows)
    if num_partitions <= int(spark.conf.get("spark.sql.shuffle.partitions")):
        return transform(rows)
    settings = {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return rebind_to_session(
        spark,
        checkpoint(
            transform(rebind_to_session(create_isolated_session(spark, settings), rows))
        ),
    )
