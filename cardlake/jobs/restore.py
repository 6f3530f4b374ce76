"""Rebuild bronze from the CSV consumer's part files when the topic no longer retains the history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    col,
    expr,
    forall,
    isnull,
    lit,
    size,
    transform,
    when,
)
from pyspark.sql.types import StructType

from cardlake.functions.barrier import pushdown_barrier
from cardlake.functions.csv_cells import has_balanced_quotes, split_part_file_line
from cardlake.functions.text import (
    strip_whitespace,
    to_finite_number,
    to_instant,
    to_integer,
)
from cardlake.jobs.csv_load import LineLoader
from cardlake.operators.enrich import enrich
from cardlake.operators.joins import lookup
from cardlake.schema import (
    BRONZE_SCHEMA,
    INTEGER_FIELDS,
    RECORD_FIELDS,
    TEXT_LINE_SCHEMA,
)
from cardlake.storage.scratch import ScratchScope, materialize
from cardlake.tables.stored import report_findings

RESTORED_LINE_SCHEMA = StructType(
    [TEXT_LINE_SCHEMA["file_name"], TEXT_LINE_SCHEMA["line_no"], *BRONZE_SCHEMA]
)

# The remaining bronze columns are recomputed, so input files need not contain them.
_REQUIRED_COLUMNS = ["message_key", "kafka_timestamp", *RECORD_FIELDS]
_COLUMN_PARSERS = {
    "kafka_timestamp": to_instant,
    **dict.fromkeys(INTEGER_FIELDS, to_integer),
    "amount": to_finite_number,
}


class BronzeRestore(LineLoader):
    """Loader whose `accepted` table holds bronze rows with their source file and line number."""

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir, RESTORED_LINE_SCHEMA)
        self._set_aside_path = f"{base_dir}/files_set_aside"

    def restore(self, lines_df: DataFrame, committed_df: DataFrame) -> DataFrame:
        """Load lines from committed files, skipping those that are already stored.

        A file's first non-blank line is its header. Returns the files that were rejected because
        their header does not contain each required column exactly once.
        """
        with ScratchScope():
            committed_lines_df = lookup(
                lines_df,
                committed_df.select("file_name").distinct(),
                ["file_name"],
                "semi",
            )
            cleaned_df = committed_lines_df.withColumn(
                "line_text", pushdown_barrier(strip_whitespace(col("line_text")))
            )
            cleaned_df = cleaned_df.filter("line_text <> ''")
            headers_df = materialize(_parse_headers(cleaned_df))
            valid_headers_df = headers_df.filter("is_complete").drop("is_complete")
            data_lines_df = lookup(cleaned_df, valid_headers_df, ["file_name"]).filter(
                "line_text <> header"
            )
            self.add(
                valid_headers_df.select("file_name"),
                enrich(_parse_lines(data_lines_df)),
            )
            rejected_df = headers_df.filter("NOT is_complete").select("file_name")
            return report_findings(
                "files set aside for their header", rejected_df, self._set_aside_path
            )


def _parse_headers(lines_df: DataFrame) -> DataFrame:
    """Return each file's `header`, field count (`width`) and required column positions (`places`)."""
    column_names = col("names")

    def appears_once(name: Column) -> Column:
        return size(array_remove(column_names, name)) == size(column_names) - 1

    first_lines_df = lines_df.groupBy("file_name").agg(
        F.min("line_no").alias("line_no")
    )
    return (
        lines_df.join(first_lines_df, ["file_name", "line_no"])
        .withColumn("names", pushdown_barrier(split_part_file_line(col("line_text"))))
        .select(
            "file_name",
            col("line_text").alias("header"),
            size(column_names).alias("width"),
            transform(
                lit(_REQUIRED_COLUMNS), lambda name: array_position(column_names, name)
            ).alias("places"),
            forall(lit(_REQUIRED_COLUMNS), appears_once).alias("is_complete"),
        )
    )


def _parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse the required fields into typed columns and add the first applicable `reject_reason`."""
    raw_fields = {
        name: expr(f"nullif(get(cells, int(places[{i}]) - 1), '')")
        for i, name in enumerate(_REQUIRED_COLUMNS)
    }
    reason = (
        when(~has_balanced_quotes(col("line_text")), "unclosed_quote")
        .when(size("cells") != col("width"), "cell_count")
        .when(isnull("kafka_timestamp"), "kafka_timestamp")
    )
    for name in (*INTEGER_FIELDS, "amount"):
        reason = reason.when(isnull(name) & raw_fields[name].isNotNull(), name)
    return (
        lines_df.withColumn(
            "cells", pushdown_barrier(split_part_file_line(col("line_text")))
        )
        .withColumns(raw_fields)
        .withColumns(
            {name: parse(col(name)) for name, parse in _COLUMN_PARSERS.items()}
        )
        .withColumn("reject_reason", reason)
    )
