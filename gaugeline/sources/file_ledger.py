"""A ledger of delivered files, so incremental loads from a folder process each row once.

Files are identified by content, so rewriting, renaming or copying a file does not reprocess it.
If rows were appended, only those rows are new; any other change reprocesses the whole file.
Only files with a new path, size or modification time are opened to check for changes.
"""

from collections.abc import Callable
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, struct

from gaugeline.operators.joins import salted_lookup_join, materialize_lookup
from gaugeline.sources import text_files
from gaugeline.sources.stored_table import StoredTable
from gaugeline.workspace import checkpoint

_FILE_METADATA_COLUMNS = ["file_path", "file_size", "file_modification_time"]
_POSITION_COLUMNS = ("file_path", "file_id", "line_no", "row_id")
_FINGERPRINT_TYPE = "struct<last_line: long, digest: string>"


class NewRows(NamedTuple):
    """Undelivered rows and the name that identifies their delivery."""

    name: str
    rows: DataFrame


def _fingerprint_files(df: DataFrame) -> DataFrame:
    """Compute each file's fingerprint (``extent``): its last line number and a data digest."""
    data_cols = [coalesce(c, lit("")) for c in df.columns if c not in _POSITION_COLUMNS]
    extent = struct(F.max("line_no"), text_files.aggregate_digest(*data_cols)).cast(
        _FINGERPRINT_TYPE
    )
    return df.groupBy("file_path").agg(extent.alias("extent"))


def _drop_delivered_rows(
    df: DataFrame, files_df: DataFrame, ledger_df: DataFrame
) -> DataFrame:
    """Drop each file's leading rows if they match the fingerprint of its previous version."""
    latest_df = (
        ledger_df.join(files_df, "file_path", "left_semi")
        .groupBy("file_path")
        .agg(max_by("digest", "entry_no").alias("digest"))
    )
    known_df = ledger_df.filter("extent IS NOT NULL").select("digest", "extent")
    previous_df, size = materialize_lookup(
        latest_df.join(known_df, "digest").drop("digest"), ["file_path"]
    )
    if not size:
        return df

    def filter_rows(condition: str, fingerprints_df: DataFrame) -> DataFrame:
        joined_df = salted_lookup_join(
            df, fingerprints_df, ["file_path"], "line_no", "left", size
        )
        return joined_df.filter(condition).select(df.columns)

    prefixes_df = _fingerprint_files(
        filter_rows("line_no <= extent.last_line", previous_df)
    )
    unchanged_df = checkpoint(prefixes_df.intersect(previous_df))
    return filter_rows("line_no > coalesce(extent.last_line, 0)", unchanged_df)


def claim_new_rows(
    spark: SparkSession,
    input_dir: str,
    ledger: str,
    read: Callable[[list[str]], DataFrame],
    has_arrived: Callable[[str], bool],
) -> NewRows | None:
    """Record new files from ``input_dir`` in the table at ``ledger`` and return their new rows.

    ``read`` takes a list of file paths and returns their text columns, ``file_path`` and
    ``line_no``. The caller must deliver the rows under the returned name. If it fails before doing
    so, the next call detects the missing delivery via ``has_arrived`` and returns the rows again.
    """
    table, files_df = StoredTable(spark, ledger), text_files.list_files(
        spark, input_dir
    )
    last_delivery = table.progress.get("delivery")
    if last_delivery and not has_arrived(last_delivery):
        table.replace(
            table.read().filter(col("delivery") != last_delivery), {"delivery": ""}
        )
    if table.exists:
        files_df = files_df.join(table.read(), _FILE_METADATA_COLUMNS, "left_anti")
    # Safe to collect: Spark already keeps the input file listing on the driver.
    changed_paths = [path for (path,) in files_df.select("file_path").collect()]
    if not changed_paths:
        return None

    def append_to_ledger(entries_df: DataFrame, name: str) -> None:
        audit_cols = {"delivery": lit(name), "entry_no": lit(table.version)}
        table.append(entries_df.withColumns(audit_cols), {"delivery": name})

    files_df = checkpoint(
        files_df.join(
            text_files.content_digests(spark, input_dir, changed_paths), "file_path"
        )
    )
    new_files_df = (
        files_df.join(table.read(), "digest", "left_anti") if table.exists else files_df
    )
    path_by_digest = dict(
        new_files_df.groupBy("digest").agg(F.min("file_path")).collect()
    )
    if not path_by_digest:
        append_to_ledger(
            files_df.withColumn("extent", lit(None).cast(_FINGERPRINT_TYPE)), ""
        )
        return None

    name = sha256("".join(sorted(path_by_digest)).encode()).hexdigest()[:32]
    full_df = read(list(path_by_digest.values()))
    new_rows_df = (
        _drop_delivered_rows(full_df, files_df, table.read())
        if table.exists
        else full_df
    )
    append_to_ledger(
        files_df.join(_fingerprint_files(full_df), "file_path", "left"), name
    )
    return NewRows(name, new_rows_df)
