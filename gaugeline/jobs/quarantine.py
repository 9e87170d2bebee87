"""Quarantine invalid input, with its reject reason, before a load modifies its target.

*Validated* rows have a ``reject_reason`` column, which is null for valid rows. Parsed values are in
columns prefixed with an underscore, which are not written to the quarantine table.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from gaugeline.sources.stored_table import StoredTable
from gaugeline.workspace import checkpoint

logger = logging.getLogger(__name__)


class BadInputError(ValueError):
    """Raised when a strict load encounters invalid input."""


@dataclass(frozen=True)
class LoadReport:
    """Counts of the items a load sent downstream and rejected."""

    sent: int
    rejected: int


def quarantine_path(target: str, name: str = "rows") -> str:
    """Return the path of the quarantine table for loads into ``target``."""
    return f"{str(target).rstrip('/')}/_quarantine/{name}"


def quarantine_bad_rows(
    validated_df: DataFrame, table_path: str, strict: bool = False
) -> LoadReport:
    """Quarantine invalid rows, skipping those already stored. If ``strict``, then fail on any.

    This runs as a separate scan, so valid rows need not be materialised during validation.
    """
    observation = Observation()
    metrics = [
        "count_if(reject_reason IS NULL) AS sent",
        "count(reject_reason) AS rejected",
    ]
    raw_columns = [name for name in validated_df.columns if not name.startswith("_")]
    if "file_path" in raw_columns:
        # These ids depend on the other files in the load, so they would break deduplication.
        raw_columns = [
            name for name in raw_columns if name not in ("row_id", "file_id")
        ]
    observed_df = validated_df.observe(observation, *map(expr, metrics))
    rejected_df = checkpoint(
        observed_df.filter("reject_reason IS NOT NULL").select(raw_columns)
    )
    report = LoadReport(**observation.get)
    if report.rejected:
        StoredTable(validated_df.sparkSession, table_path).add_missing(rejected_df)
        total = report.sent + report.rejected
        message = (
            f"Rejected {report.rejected} of {total}; see the table at {table_path}"
        )
        if strict:
            raise BadInputError(message)
        logger.info(message)
    return report
