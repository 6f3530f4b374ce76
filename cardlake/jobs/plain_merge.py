"""Merge the consumer's part files into one file for a BI tool, line by line.

Files are selected by name and rows are validated by comma count. The merge needs no commit log,
accepts any header, and produces output that is safe for readers without quote handling. The
trade-off is that it includes uncommitted files and drops rows with a comma in a value;
`committed_merge` does neither.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    struct,
    when,
)

from cardlake.functions.csv_cells import naive_cell_count
from cardlake.functions.text import strip_whitespace
from cardlake.sources.text_folder import read_text_files
from cardlake.storage.scratch import ScratchScope
from cardlake.storage.single_file import publish_lines
from cardlake.tables.stored import report_findings

logger = logging.getLogger(__name__)

EXPORT_NAME = "transactions_merged.csv"

# Only files whose names start with "part-" and later contain ".csv" are merged.
PART_FILE_PATTERN = "part-*.csv*"


@dataclass(frozen=True)
class MergeReport:
    """Counts of merged files and data rows, plus the malformed lines that were dropped."""

    files: int
    data_rows: int
    malformed: DataFrame


def _is_part_file() -> Column:
    return col("file_name").like(PART_FILE_PATTERN.replace("*", "%"))


def _stripped_line_text() -> Column:
    return strip_whitespace(col("line_text"))


def _width() -> Column:
    return naive_cell_count(col("line_text"))


class PlainMerge:
    """Line-based CSV merge. The header is the first non-blank line 0 in file name order.

    Lines are trimmed and blank lines are ignored. All other files' line 0 is dropped unvalidated.
    """

    def __init__(self, lines_df: DataFrame):
        self._lines = lines_df
        self._data = lines_df.filter(_is_part_file() & (col("line_no") > 0))
        header_candidate = when(
            _stripped_line_text() != "",
            struct("file_name", _stripped_line_text().alias("text")),
        )
        first_lines_df = lines_df.filter(_is_part_file() & (col("line_no") == 0))
        self.files, header_row = first_lines_df.agg(
            count("*"), F.min(header_candidate)
        ).first()
        self.header = header_row.text if header_row else None
        # Files sorting before the header's file have a null expected field count, so all their
        # lines fail validation.
        self._expected_width = lit(None).cast("int")
        if header_row:
            field_count = self.header.count(",") + 1
            self._expected_width = when(
                col("file_name") >= header_row.file_name, field_count
            )
        self._fits = self._expected_width.eqNullSafe(_width())

    def kept_lines(self) -> DataFrame:
        """Return the data lines whose comma count matches the header's."""
        return self._data.filter(self._fits & (_stripped_line_text() != "")).withColumn(
            "line_text", _stripped_line_text()
        )

    def malformed_lines(self) -> DataFrame:
        """Return the malformed data lines with their expected and actual field counts."""
        return self._data.filter(~self._fits & (_stripped_line_text() != "")).select(
            "file_name",
            "line_no",
            self._expected_width.alias("expected_width"),
            _width().alias("found_width"),
            _stripped_line_text().alias("line_text"),
        )

    def publish(
        self, output_dir: str, reports_dir: str, file_name: str = EXPORT_NAME
    ) -> MergeReport:
        """Overwrite `output_dir/file_name` with the merged file, unless there are no data rows.

        Dropped lines are written to `reports_dir/malformed_lines`.
        """
        report_path = f"{reports_dir}/malformed_lines"
        malformed_df = report_findings(
            "malformed lines", self.malformed_lines(), report_path
        )
        row_count = 0
        if self.header is not None:
            row_count = publish_lines(
                self.kept_lines(), self.header, output_dir, file_name
            )
        if row_count:
            logger.info(
                "merged %d rows from %d files into %s", row_count, self.files, file_name
            )
        else:
            logger.warning("no data rows in %d files: nothing published", self.files)
        return MergeReport(self.files, row_count, malformed_df)

    def file_report(self, committed_df: DataFrame) -> DataFrame:
        """Return the status and line counts of each file that is in the directory or committed."""
        text = col("line_text")
        is_first_line = col("line_no") == 0
        is_data = _is_part_file() & (col("line_no") > 0) & (text != "")
        lines_df = self._lines.withColumns(
            {"line_text": _stripped_line_text(), "fits": self._fits}
        )
        counts_df = lines_df.groupBy("file_name").agg(
            bool_or(
                when(is_first_line & (text != ""), text.eqNullSafe(self.header))
            ).alias("same"),
            count("*").alias("line_count"),
            count_if(text == "").alias("blank_lines"),
            count_if(is_data & col("fits")).alias("kept_lines"),
            count_if(is_data & ~col("fits")).alias("malformed_lines"),
        )
        commit_flags_df = committed_df.select(
            "file_name", lit(True).alias("logged")
        ).distinct()
        header_state = "CASE same WHEN true THEN 'same' WHEN false THEN 'different' ELSE 'none' END"
        return counts_df.join(commit_flags_df, "file_name", "full").select(
            "file_name",
            isnotnull("logged").alias("committed"),
            _is_part_file().alias("name_matches"),
            expr(header_state).alias("header_state"),
            *(
                coalesce(name, lit(0)).alias(name)
                for name in (
                    "line_count",
                    "blank_lines",
                    "kept_lines",
                    "malformed_lines",
                )
            ),
        )


def merge_folder(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    reports_dir: str,
    file_name: str = EXPORT_NAME,
) -> MergeReport:
    """Merge the part files in `source_dir` into `output_dir/file_name`. Safe to run on a schedule.

    Unreadable files are skipped and reported in `reports_dir/unreadable_files`.
    """
    with ScratchScope():
        text_files = read_text_files(
            spark, f"{source_dir}/{PART_FILE_PATTERN}", base_names=True
        )
        report_findings(
            "unreadable files", text_files.unreadable, f"{reports_dir}/unreadable_files"
        )
        return PlainMerge(text_files.lines).publish(output_dir, reports_dir, file_name)
