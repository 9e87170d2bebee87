"""Partitioned logs of keyed messages, backed by a folder or a Kafka topic.

Both expose the columns ``msg_id``, ``partition_no``, ``msg_key``, ``msg_value`` and ``arrived_at``.
``arrival`` is a SQL expression that defines a total order over a log's messages, and ``position``
is a numeric expression that is non-decreasing in that order.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    pmod,
)
from pyspark.sql.streaming import DataStreamReader

from gaugeline.operators.ordering import assign_range_blocks
from gaugeline.sources.catalog import SCHEMAS
from gaugeline.sources.file_stream import read_file_stream
from gaugeline.sources.files import Folder

PARTITIONS = 3
KAFKA_SCHEME = "kafka://"

_SCHEMA = SCHEMAS["traffic_messages"]
_SETTINGS_FILE = "_log.json"
_KAFKA_PARTITION_BITS = 16


@dataclass(frozen=True)
class Delivery:
    """A named batch of rows to publish. The ``order`` columns must define a total order.

    ``key`` and ``value`` are evaluated after the sort to avoid shuffling large text payloads.
    """

    name: str
    rows: DataFrame
    order: Sequence[str]
    key: Column
    value: Column

    def partition(self, partitions: int) -> Column:
        return pmod(F.hash(self.key), lit(partitions))


class FolderLog:
    """A log stored as ``<log>/delivery-<last id>-<name>/partition=<n>/*.parquet``.

    ``msg_id`` orders the whole log but is not consecutive. Each partition is a set of sorted
    files, so any number of tasks can write to it concurrently.
    """

    arrival = position = "msg_id"

    def __init__(self, spark: SparkSession, path: str, partitions: int = PARTITIONS):
        self.spark = spark
        self._root = Folder(spark, path)
        self._partitions = partitions

    def read(self) -> DataFrame:
        return self.spark.read.schema(_SCHEMA).parquet(
            self._root.path, recursiveFileLookup=True
        )

    def stream(self, in_order: bool = False) -> DataFrame:
        """Stream the log from the start. With ``in_order``, deliveries never span micro-batches."""
        return read_file_stream(self.spark, self._root.path, _SCHEMA, in_order=in_order)

    def _last_ids(self) -> dict[str, int]:
        """Map each delivery name to the log's highest ``msg_id`` as of that delivery."""
        parts = [
            name.split("-", 2)
            for name in self._root.names()
            if name.startswith("delivery-")
        ]
        return {name: int(last_id) for _, last_id, name in parts}

    def create(self) -> None:
        if not self._root.exists(_SETTINGS_FILE):
            self._root.publish_text(
                _SETTINGS_FILE, json.dumps({"partitions": self._partitions})
            )

    def holds(self, name: str) -> bool:
        return name in self._last_ids()

    def publish(self, delivery: Delivery) -> int:
        """Append a delivery and return the number of messages sent.

        The log is created if it does not exist. The write is atomic and idempotent: a delivery
        whose name is already in the log is skipped.
        """
        self.create()
        partitions = json.loads(self._root.read_text(_SETTINGS_FILE))["partitions"]
        last_id_by_delivery = self._last_ids()
        if delivery.name in last_id_by_delivery:
            return 0
        last_id = max(last_id_by_delivery.values(), default=0)
        metrics = Observation()
        staging_name = self._root.new_name("_draft")
        (
            delivery.rows.repartitionByRange(*delivery.order)
            .sortWithinPartitions(*delivery.order)
            .withColumn("msg_id", monotonically_increasing_id() + (last_id + 1))
            .withColumn("partition", delivery.partition(partitions))
            .observe(
                metrics, count("*").alias("messages"), F.max("msg_id").alias("last_id")
            )
            .sortWithinPartitions("partition", "msg_id")
            .select(
                "msg_id",
                col("partition").alias("partition_no"),
                delivery.key.alias("msg_key"),
                delivery.value.alias("msg_value"),
                current_timestamp().alias("arrived_at"),
                "partition",
            )
            .write.partitionBy("partition")
            .parquet(f"{self._root.path}/{staging_name}")
        )
        for partition_id in range(partitions):
            self._root.create(f"{staging_name}/partition={partition_id}")
        self._root.publish(
            staging_name,
            f"delivery-{metrics.get['last_id'] or last_id}-{delivery.name}",
        )
        return metrics.get["messages"]


class KafkaLog:
    """A log backed by an existing Kafka topic. Requires Spark's Kafka connector on the classpath.

    Kafka does not track which deliveries were published, so they are recorded as marker files in
    the ``state`` folder.
    """

    arrival = "struct(arrived_at, msg_id)"
    position = "unix_micros(arrived_at)"

    def __init__(
        self,
        spark: SparkSession,
        address: str,
        partitions: int = PARTITIONS,
        state: str | None = None,
    ):
        self.spark = spark
        self._state = state
        servers, _, self.topic = address.removeprefix(KAFKA_SCHEME).partition("/")
        if not servers or not self.topic:
            raise ValueError(
                f"Expected {KAFKA_SCHEME}<servers>/<topic>, not {address!r}"
            )
        self.options = {"kafka.bootstrap.servers": servers}
        self._partitions = partitions

    def _open(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        options = {
            **self.options,
            "subscribe": self.topic,
            "startingOffsets": "earliest",
        }
        return self.from_records(reader.format("kafka").options(**options).load())

    def read(self) -> DataFrame:
        return self._open(self.spark.read)

    def stream(self, in_order: bool = False) -> DataFrame:
        """Stream the topic from the earliest offsets.

        ``in_order`` disables the rate limit so that no partition is read ahead of another.
        """
        rate_limit = {} if in_order else {"maxOffsetsPerTrigger": str(10**9)}
        return self._open(self.spark.readStream.options(**rate_limit))

    @staticmethod
    def from_records(records_df: DataFrame) -> DataFrame:
        return records_df.selectExpr(
            f"shiftleft(offset, {_KAFKA_PARTITION_BITS}) + partition AS msg_id",
            "partition AS partition_no",
            "string(key) AS msg_key",
            "string(value) AS msg_value",
            "timestamp AS arrived_at",
        )

    def to_records(self, delivery: Delivery) -> DataFrame:
        """Convert a delivery to Kafka records.

        Kafka only guarantees ordering per producer, so a single task writes each topic partition.
        """
        return (
            delivery.rows.withColumn("partition", delivery.partition(self._partitions))
            .repartitionById(self._partitions, "partition")
            .sortWithinPartitions(*delivery.order)
            .select(
                delivery.key.alias("key"), delivery.value.alias("value"), "partition"
            )
        )

    def slices(self, delivery: Delivery) -> list[DataFrame]:
        """Split the records into consecutive slices using distributed range partitioning."""
        df = assign_range_blocks(delivery.rows, delivery.order, "_slice")
        slice_ids = sorted(
            slice_id for (slice_id,) in df.select("_slice").distinct().collect()
        )
        slice_dfs = (df.filter(col("_slice") == slice_id) for slice_id in slice_ids)
        return [
            self.to_records(replace(delivery, rows=slice_df)) for slice_df in slice_dfs
        ]

    def _receipts(self) -> Folder:
        if self._state is None:
            raise ValueError("Publishing to a topic needs a folder for its state")
        return Folder(self.spark, f"{self._state}/_sent")

    def create(self) -> None:
        """Create the state folder only. The topic is managed externally."""
        self._receipts().create()

    def holds(self, name: str) -> bool:
        return self._receipts().exists(name)

    def publish(self, delivery: Delivery) -> int:
        """Publish a delivery unless it was already sent, and return the number of messages sent.

        Semantics are at-least-once: an interrupted delivery is resent in full on retry.
        """
        if self.holds(delivery.name):
            return 0
        sent_count = 0
        for records_df in self.slices(delivery):
            metrics = Observation()
            writer = records_df.observe(metrics, count("*").alias("messages")).write
            writer.format("kafka").options(**self.options, topic=self.topic).save()
            sent_count += metrics.get["messages"]
        self._receipts().publish_text(delivery.name, "")
        return sent_count


def open_log(
    spark: SparkSession,
    address: str,
    partitions: int = PARTITIONS,
    state: str | None = None,
) -> FolderLog | KafkaLog:
    """Open the log at a folder path or at ``kafka://<servers>/<topic>``."""
    if str(address).startswith(KAFKA_SCHEME):
        return KafkaLog(spark, str(address), partitions, state)
    return FolderLog(spark, str(address), partitions)
