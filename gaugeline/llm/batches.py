"""Apply vectorised functions to text columns in slices of bounded size."""

from collections.abc import Callable, Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from gaugeline.llm.words import utf8_bytes

# Vectorised code uses about 40x its input size in memory, so limit the bytes per slice.
SLICE_BYTES = 2**19
_ROW_BYTES = 512


def sanitize_text(column: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into slices of about ``SLICE_BYTES``, never splitting an individual text."""
    offsets = utf8_bytes(texts)[1][:-1] + _ROW_BYTES * np.arange(len(texts))
    boundaries = np.flatnonzero(np.diff(offsets // SLICE_BYTES, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*boundaries, len(texts)]))


def map_texts(
    column: str, map_fn: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``map_fn``, which returns one value per text, to a column after ``sanitize_text``."""

    @arrow_udf(result_type)
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slices(texts):
                yield map_fn(texts[row_slice])

    return map_batches(sanitize_text(column))


def count_over_texts(
    documents: DataFrame,
    column: str,
    extract_ids: Callable[[pa.Array], np.ndarray],
    size: int,
) -> np.ndarray:
    """Count how often ``extract_ids`` returns each id below ``size``, across all texts.

    Each task pre-aggregates its counts, so it shuffles at most ``size`` rows. The driver also
    collects at most ``size`` rows.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(size, np.int64)
        for batch in batches:
            for row_slice in slices(batch[0]):
                totals += np.bincount(extract_ids(batch[0][row_slice]), minlength=size)
        seen_ids = np.flatnonzero(totals)
        yield pa.record_batch({"number": seen_ids, "total": totals[seen_ids]})

    texts = documents.select(sanitize_text(column))
    partial_counts = texts.mapInArrow(count_partition, "number long, total long")
    merged_counts = (
        partial_counts.groupBy("number").agg(F.sum("total").alias("total")).toArrow()
    )
    counts = np.zeros(size, np.int64)
    counts[merged_counts["number"].to_numpy()] = merged_counts["total"].to_numpy()
    return counts


def make_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name for suffix in count() if (name := f"_work{suffix}") not in existing_names
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing existing columns with the same names."""
    temp_name = temp_column_name(df)
    df = df.withColumn(temp_name, struct)
    fields = df.schema[temp_name].dataType.names
    return df.withColumns({field: col(temp_name)[field] for field in fields}).drop(
        temp_name
    )
