"""Parquet tables with upserts and atomic commits, so a job can safely stop at any point.

Plain Parquet has no ``MERGE``, and overwriting a partition in place loses it if the job fails
midway. Writes are therefore copy-on-write: Spark rewrites the affected files to a new directory,
and a small JSON manifest then lists the current *parts* (directories or single files) of every
partition::

    <table>/_versions/000000000007.json
    <table>/write-<id>/period=20260801/*.parquet

The manifest also records job progress, so data and progress are committed atomically. A table
supports one writer at a time. Replaced parts are deleted only by the run that wrote them;
``unused_paths`` lists the rest for the table's owner to clean up.
"""

import json
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    day,
    lit,
    substring_index,
    xxhash64,
    year,
)
from pyspark.sql.types import StructType

from gaugeline.functions.clock import as_utc, in_range, utc_date
from gaugeline.operators.joins import (
    broadcast_if_small,
    null_safe_join,
    split_by_candidate_keys,
)
from gaugeline.sources.files import Folder, require_input
from gaugeline.workspace import cached

Combine = Callable[[DataFrame, DataFrame], DataFrame]
Reduce = Callable[[DataFrame], DataFrame]
Progress = Mapping[str, int | str | None]

# The ``period`` value for an unpartitioned table.
ALL_TIME = "all"

_VERSIONS = "_versions"
_NO_DATE = 0
# When a partition spans more directories than this, the smaller ones are compacted into one.
_MAX_FOLDERS_PER_PERIOD = 64


class StoredTable:
    """A versioned Parquet table, optionally partitioned by the day, month or year of a time column.

    Within a partition, files are range-clustered on the ``cluster_by`` columns, so updating a few
    of their values rewrites few files. An existing table keeps the layout it was created with.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        time_column: str | None = None,
        period: str = ALL_TIME,
        cluster_by: Sequence[str] = (),
    ):
        self.spark = spark
        self._root = Folder(spark, path)
        self.version = self._latest_version()
        manifest = (
            json.loads(self._root.read_text(_version_file(self.version)))
            if self.exists
            else {}
        )
        self.time_column: str | None = manifest.get("time_column", time_column)
        self.period: str = manifest.get("period", period)
        self.cluster_by: list[str] = manifest.get("cluster_by", list(cluster_by))
        self.progress: Progress = manifest.get("progress", {})
        self._schema = (
            StructType.fromJson(manifest["schema"]) if manifest else StructType()
        )
        self._parts = {
            int(label): parts for label, parts in manifest.get("folders", {}).items()
        }
        self._just_replaced: list[str] = manifest.get("just_replaced", [])

    @property
    def exists(self) -> bool:
        return self.version > 0

    def read(
        self, start: datetime | None = None, stop: datetime | None = None
    ) -> DataFrame:
        """Read the current snapshot, optionally limited to ``[start, stop)`` with partition pruning."""
        if start is None and stop is None:
            return self._read(self._parts_in(self._parts))
        labels = [
            label
            for label in self._parts
            if (start is None or label >= self._label_at(start))
            and (stop is None or label <= self._label_at(stop - timedelta.resolution))
        ]
        return self._read(self._parts_in(labels)).filter(self._in_range(start, stop))

    def read_periods_of(self, rows: DataFrame) -> DataFrame:
        """Read the partitions that cover the timestamps in ``rows``."""
        return self._read(self._parts_in(self._labels_of(rows)))

    def unseen(
        self, rows: DataFrame, keys: Sequence[str], predicate: str = "true"
    ) -> DataFrame:
        """Return the ``rows`` whose key is not in the table yet.

        Only stored rows matching ``predicate`` are checked. Cache ``rows``, as it is read repeatedly.
        """
        if not self.exists:
            return rows
        candidates_df, _ = split_by_candidate_keys(
            self.read_periods_of(rows).filter(predicate), rows, keys
        )
        return null_safe_join(rows, candidates_df.select(*keys), keys, "left_anti")

    def append(
        self,
        rows: DataFrame,
        progress: Progress | None = None,
        reduce: Reduce | None = None,
    ) -> None:
        """Append ``rows`` without reading the table. ``reduce`` aggregates rows during compaction."""
        self._commit(rows, [], progress)
        self._compact(reduce)

    def add_missing(self, rows: DataFrame) -> None:
        """Insert the ``rows`` that are not in the table yet. The input must already be distinct."""
        if not self.exists:
            self.append(rows)
            return
        with cached(rows):
            self.append(self.unseen(rows, rows.columns))

    def replace(self, rows: DataFrame, progress: Progress | None = None) -> None:
        """Overwrite the table with ``rows``, which may be derived from its current contents."""
        self._commit(rows, self._parts_in(self._parts), progress)

    def merge(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        combine: Combine,
        progress: Progress | None = None,
    ) -> None:
        """Merge ``rows`` into the table on ``keys`` using ``combine(existing_df, rows)``.

        Only files containing a matching key are rewritten. If the time column is not a key, an
        update can move a row between partitions, so all partitions are scanned. The initial write
        stores ``rows`` unchanged.
        """
        if not self.exists:
            self.replace(rows, progress)
            return
        keys = [key for key in keys if key in self._schema.names]
        with cached(rows):
            labels = (
                self._labels_of(rows) if self.time_column in keys else list(self._parts)
            )
            key_hashes_df = broadcast_if_small(
                rows.select(xxhash64(*keys).alias("_hash")), rows.count()
            )
            join_condition = xxhash64(*keys) == col("_hash")
            affected_files = self._single_out(
                self._read_with_files(labels).join(
                    key_hashes_df, join_condition, "semi"
                )
            )
            candidates_df, unmatched_df = split_by_candidate_keys(
                self._read(affected_files), rows, keys
            )
            merged_df = unmatched_df.unionByName(
                combine(candidates_df, rows), allowMissingColumns=True
            )
            self._commit(merged_df, affected_files, progress)
        self._compact()

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], progress: Progress | None = None
    ) -> None:
        """Upsert ``rows`` (one per key), replacing existing rows with the same key."""
        self.merge(
            rows,
            keys,
            lambda existing_df, updates_df: upsert_rows(existing_df, updates_df, keys),
            progress,
        )

    def expire(self, cutoff: datetime) -> None:
        """Delete rows older than ``cutoff``, rewriting only files in the cutoff's partition."""
        cutoff_label = self._label_at(cutoff)
        is_retained = self._in_range(cutoff, None)
        affected_files = self._single_out(
            self._read_with_files([cutoff_label]).filter(~is_retained)
        )
        expired_parts = self._parts_in(
            label for label in self._parts if label < cutoff_label
        )
        if affected_files or expired_parts:
            self._commit(
                self._read(affected_files).filter(is_retained),
                [*affected_files, *expired_parts],
            )
        self._discard_replaced()

    def unused_paths(self) -> list[str]:
        """List data directories and files in storage that the current version does not reference."""
        active_parts = set(self._parts_in(self._parts))
        ancestor_dirs = {
            part.rsplit("/", levels)[0] for part in active_parts for levels in (1, 2)
        }

        def find_unused(relative_path: str) -> list[str]:
            if relative_path in active_parts:
                return []
            if relative_path in ancestor_dirs:
                return [
                    path
                    for entry in self._data_in(relative_path)
                    for path in find_unused(entry)
                ]
            return (
                [f"{self._root.path}/{relative_path}"]
                if self._root.size(relative_path)
                else []
            )

        write_dirs = [name for name in self._root.names() if name.startswith("write-")]
        return [path for write_dir in write_dirs for path in find_unused(write_dir)]

    def _latest_version(self) -> int:
        """Find the latest version by exponential search, without listing all versions.

        Relies on versions being numbered consecutively from 1.
        """

        def is_missing(version: int) -> bool:
            return not self._root.exists(_version_file(version))

        upper_bound = next(
            2**exponent for exponent in range(64) if is_missing(2**exponent)
        )
        return bisect_left(
            range(1, upper_bound), True, upper_bound // 2, key=is_missing
        )

    def _compact(self, reduce: Reduce | None = None) -> None:
        """Compact fragmented partitions, skipping directories larger than all smaller ones combined."""
        parts_to_compact = []
        for parts in self._parts.values():
            if len(set(map(_write_dir_of, parts))) > _MAX_FOLDERS_PER_PERIOD:
                dir_sizes: Counter[str] = Counter()
                for part in parts:
                    dir_sizes[_write_dir_of(part)] += self._root.size(part)
                while (
                    2 * max(dir_sizes.values()) > dir_sizes.total()
                    and len(dir_sizes) > 2
                ):
                    del dir_sizes[max(dir_sizes, key=dir_sizes.get)]
                parts_to_compact += [
                    part for part in parts if _write_dir_of(part) in dir_sizes
                ]
        if parts_to_compact:
            self._commit(
                (
                    reduce(self._read(parts_to_compact))
                    if reduce
                    else self._read(parts_to_compact)
                ),
                parts_to_compact,
            )

    def _in_range(self, start: datetime | None, stop: datetime | None) -> Column:
        if self.time_column is None:
            raise ValueError(f"The table at {self._root.path} has no time column")
        return in_range(self.time_column, start, stop)

    def _label(self) -> Column:
        period_start = utc_date(self.time_column, self.period)
        date_key = (
            year(period_start).cast("long") * 10000
            + F.month(period_start) * 100
            + day(period_start)
        )
        return coalesce(date_key, lit(_NO_DATE))

    def _label_at(self, timestamp: datetime) -> int:
        if self.period == ALL_TIME:
            return _NO_DATE
        timestamp = as_utc(timestamp)
        month = 1 if self.period == "year" else timestamp.month
        return (
            timestamp.year * 10000
            + month * 100
            + (timestamp.day if self.period == "day" else 1)
        )

    def _labels_of(self, rows: DataFrame) -> list[int]:
        """Collect the partition values in ``rows``, bounded at one per calendar period."""
        if self.period == ALL_TIME:
            return [_NO_DATE]
        return [label for (label,) in rows.select(self._label()).distinct().collect()]

    def _parts_in(self, labels: Iterable[int]) -> list[str]:
        return [part for label in labels for part in self._parts.get(label, [])]

    def _data_in(self, folder: str) -> list[str]:
        return [
            f"{folder}/{name}"
            for name in self._root.names(folder)
            if name[0] not in "_."
        ]

    def _read(self, parts: Iterable[str]) -> DataFrame:
        if not self.exists:
            raise FileNotFoundError(f"No stored table at {self._root.path}")
        paths = [f"{self._root.path}/{part}" for part in parts]
        return self.spark.read.schema(self._schema).parquet(*paths)

    def _read_with_files(self, labels: Iterable[int]) -> DataFrame:
        depth = 2 if self.period == ALL_TIME else 3
        relative_path = substring_index("_metadata.file_path", "/", -depth)
        return self._read(self._parts_in(labels)).withColumn("_file", relative_path)

    def _single_out(self, rows: DataFrame) -> list[str]:
        """Return the source files of ``rows`` and expand their directories to files in ``_parts``."""
        files = [file for (file,) in rows.select("_file").distinct().collect()]
        files_by_folder = {
            folder: self._data_in(folder)
            for folder in {f.rsplit("/", 1)[0] for f in files}
        }
        for label, parts in self._parts.items():
            self._parts[label] = [
                file for part in parts for file in files_by_folder.get(part, [part])
            ]
        return files

    def _write(self, rows: DataFrame) -> dict[int, str]:
        write_dir = self._root.new_name("write")
        partition_cols = []
        if self.period != ALL_TIME:
            rows = rows.withColumn("period", self._label())
            partition_cols = ["period"]
        sort_cols = [
            *partition_cols,
            *self.cluster_by,
            *filter(None, [self.time_column]),
        ]
        # Both strategies limit small files while spreading a large partition across many tasks.
        if self.cluster_by:
            rows = rows.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
        elif partition_cols:
            rows = rows.hint("rebalance", "period").sortWithinPartitions(*sort_cols)
        rows.write.parquet(f"{self._root.path}/{write_dir}", partitionBy=partition_cols)
        if not partition_cols:
            return {_NO_DATE: write_dir}
        written_parts = {
            int(part.rpartition("=")[2]): part for part in self._data_in(write_dir)
        }
        if not written_parts:
            self._root.discard(write_dir)
        return written_parts

    def _commit(
        self,
        rows: DataFrame,
        replaced_parts: Sequence[str],
        progress: Progress | None = None,
    ) -> None:
        replaced_set = set(replaced_parts)
        parts = {
            label: [p for p in paths if p not in replaced_set]
            for label, paths in self._parts.items()
        }
        for label, part in self._write(rows).items():
            parts.setdefault(label, []).append(part)
        parts = {label: paths for label, paths in parts.items() if paths}
        new_fields = [
            field for field in rows.schema if field.name not in self._schema.names
        ]
        schema = StructType([*self._schema, *new_fields])
        manifest = {
            "version": self.version + 1,
            "time_column": self.time_column,
            "period": self.period,
            "cluster_by": self.cluster_by,
            "progress": {**self.progress, **(progress or {})},
            "schema": schema.jsonValue(),
            "folders": parts,
            "just_replaced": replaced_parts,
        }
        self._root.create(_VERSIONS)
        self._root.publish_text(
            _version_file(manifest["version"]), json.dumps(manifest)
        )
        # Replaced parts are retained for one extra version so in-flight readers can finish.
        self._discard_replaced()
        self.version, self.progress = manifest["version"], manifest["progress"]
        self._schema, self._parts, self._just_replaced = (
            schema,
            parts,
            list(replaced_parts),
        )

    def _discard_replaced(self) -> None:
        for part in self._just_replaced:
            self._root.discard(part)


def _version_file(version: int) -> str:
    return f"{_VERSIONS}/{version:012d}.json"


def _write_dir_of(part: str) -> str:
    return part.partition("/")[0]


def upsert_rows(
    existing_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all of ``updates_df`` plus the rows of ``existing_df`` with no matching key."""
    return null_safe_join(existing_df, updates_df, keys, "left_anti").unionByName(
        updates_df, allowMissingColumns=True
    )


def read_rows(
    spark: SparkSession,
    path: str,
    start: datetime | None = None,
    stop: datetime | None = None,
) -> DataFrame:
    """Read a stored table or plain Parquet files.

    The time range applies only to a stored table with a time column. A stored table's internal
    columns (prefixed with an underscore) are dropped.
    """
    table = StoredTable(spark, require_input(spark, path))
    if not table.exists:
        return spark.read.parquet(str(path))
    df = table.read(start, stop) if table.time_column else table.read()
    return df.drop(*(name for name in df.columns if name.startswith("_")))


def unused_paths(spark: SparkSession, path: str) -> list[str]:
    """List a stored table's replaced or expired data paths, which its owner may delete."""
    return StoredTable(spark, require_input(spark, path)).unused_paths()
