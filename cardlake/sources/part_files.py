"""Read and write the consumer's CSV part files, which hold bronze rows with a 24-column header."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, expr, isnull, lit, when
from pyspark.sql.types import DoubleType, IntegerType, StructField

from cardlake.frames import observe_row_count
from cardlake.functions.barrier import pushdown_barrier
from cardlake.functions.csv_cells import is_complete_part_file_row, split_part_file_line
from cardlake.functions.text import strip_whitespace, to_finite_number, to_integer
from cardlake.operators.joins import lookup
from cardlake.schema import BRONZE_SCHEMA
from cardlake.storage.scratch import materialize

HEADER = ",".join(BRONZE_SCHEMA.names)

# Part files store timestamps in UTC, truncated to milliseconds.
CSV_OPTIONS = {
    "header": "true",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
}


def read_part_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the committed part files with the bronze schema. Empty strings are read as null.

    Pass a plain directory path, because a glob would bypass the sink's commit log.
    """
    return (
        spark.read.schema(BRONZE_SCHEMA)
        .options(multiLine=True, **CSV_OPTIONS)
        .csv(folder)
    )


def write_part_files(valid_lines_df: DataFrame, folder: str) -> int:
    """Append lines as CSV files with headers, preserving field values. Return the row count."""
    fields_df, get_row_count = observe_row_count(
        with_csv_fields(valid_lines_df).select(*BRONZE_SCHEMA.names)
    )
    fields_df.write.mode("append").csv(
        folder,
        header=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return get_row_count()


class CommittedParts:
    """Trimmed data lines from committed files that start with the expected header.

    `whole_lines` holds the lines that have every field under quote-aware parsing, and
    `broken_lines` holds the malformed ones. Blank lines and repeated headers are excluded.
    """

    def __init__(self, lines_df: DataFrame, commit_log_df: DataFrame):
        self._lines = lines_df
        is_valid_header = (strip_whitespace(col("line_text")) == HEADER).alias(
            "right_header"
        )
        headers_df = lines_df.filter("line_no = 0").select("file_name", is_valid_header)
        committed_df = commit_log_df.select(
            "file_name", lit(True).alias("committed")
        ).distinct()
        self._files = materialize(committed_df.join(headers_df, "file_name", "left"))

        eligible_df = lookup(
            lines_df, self._files.filter("right_header"), ["file_name"], "semi"
        )
        data_lines_df = _with_stripped_text(eligible_df).filter(_is_data_line())
        self.whole_lines = data_lines_df.filter(_is_complete_row())
        self.broken_lines = data_lines_df.filter(~_is_complete_row())

    def other_headers(self) -> DataFrame:
        """Return the committed files whose first line does not match the expected header."""
        return self._files.filter("NOT right_header").select("file_name")

    def left_out(self) -> DataFrame:
        """Count the `lines` excluded from `whole_lines` and the affected `files`, by `reason`."""
        reason = (
            when(isnull("committed"), "uncommitted")
            .when(expr("right_header IS NOT TRUE"), "other_header")
            .when(_is_data_line() & ~_is_complete_row(), "broken_line")
        )
        return (
            _with_stripped_text(lookup(self._lines, self._files, ["file_name"], "left"))
            .select("file_name", reason.alias("reason"))
            .filter("reason IS NOT NULL")
            .groupBy("reason")
            .agg(count_distinct("file_name").alias("files"), count("*").alias("lines"))
        )


def _with_stripped_text(lines_df: DataFrame) -> DataFrame:
    return lines_df.withColumn(
        "line_text", pushdown_barrier(strip_whitespace(col("line_text")))
    )


def _is_data_line() -> Column:
    return ~col("line_text").isin("", HEADER)


def _is_complete_row() -> Column:
    return is_complete_part_file_row(col("line_text"), len(BRONZE_SCHEMA))


def with_csv_fields(lines_df: DataFrame) -> DataFrame:
    """Add a string column for each field in the header. Empty fields become null."""
    field_exprs = (
        f"nullif(get(_cells, {i}), '') AS {name}"
        for i, name in enumerate(BRONZE_SCHEMA.names)
    )
    split_df = lines_df.withColumn("_cells", split_part_file_line(col("line_text")))
    return split_df.selectExpr(*lines_df.columns, *field_exprs)


def with_typed_csv_fields(lines_df: DataFrame) -> DataFrame:
    """Add the CSV fields cast to the bronze schema. Values that fail to cast become null."""
    return with_csv_fields(lines_df).withColumns(
        {field.name: _cast_field(field) for field in BRONZE_SCHEMA}
    )


def _cast_field(field: StructField) -> Column:
    raw_value = col(field.name)
    if isinstance(field.dataType, IntegerType):
        return to_integer(raw_value)
    if isinstance(field.dataType, DoubleType):
        return to_finite_number(raw_value)
    return raw_value.try_cast(field.dataType)
