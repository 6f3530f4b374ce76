"""Merge only committed part files with the expected header, using quote-aware parsing.

The output holds all valid rows and no others. `incremental_export` does the same incrementally.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cardlake.schema import BRONZE_SCHEMA
from cardlake.sources.part_files import (
    HEADER,
    CommittedParts,
    with_csv_fields,
    write_part_files,
)
from cardlake.storage.files import Storage
from cardlake.storage.single_file import publish_lines
from cardlake.tables.stored import report_findings

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class CommittedMergeReport:
    """Valid rows with their source location, rejected lines, and files with mismatched headers."""

    data_rows: int
    kept: DataFrame
    rejected: DataFrame
    other_headers: DataFrame


def merge_committed(
    parts: CommittedParts, target: str, reports_path: str, single_file: bool = False
) -> CommittedMergeReport:
    """Merge into a new CSV folder at `target`, or overwrite the file `target` if `single_file`.

    Nothing is published if there are no valid rows. Excluded lines and files are recorded under
    `reports_path`, in the `rejected_lines` and `other_headers` tables.
    """
    rejected = report_findings(
        "rejected lines", parts.broken_lines, f"{reports_path}/rejected_lines"
    )
    header_mismatches = report_findings(
        "files set aside for their header",
        parts.other_headers(),
        f"{reports_path}/other_headers",
    )
    parent, _, name = target.rstrip("/").rpartition("/")
    if single_file:
        row_count = publish_lines(parts.whole_lines, HEADER, parent or ".", name)
    else:
        row_count = _publish_folder(parts.whole_lines, parent or ".", name)
    logger.info("merged %d rows into %s", row_count, target)
    valid_rows = with_csv_fields(parts.whole_lines).select(
        "file_name", "line_no", *BRONZE_SCHEMA.names
    )
    return CommittedMergeReport(row_count, valid_rows, rejected, header_mismatches)


def _publish_folder(valid_lines: DataFrame, parent: str, name: str) -> int:
    storage = Storage(valid_lines.sparkSession, parent)
    target = f"{parent}/{name}"
    if storage.exists(target):
        raise FileExistsError(target)
    with storage.staging_folder(parent) as staging:
        row_count = write_part_files(valid_lines, f"{staging}/rows")
        if row_count:
            storage.move(f"{staging}/rows", target)
    return row_count
