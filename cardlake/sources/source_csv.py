"""Parse source transaction CSV files, resolving column positions from each file's header."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_position,
    col,
    date_format,
    isnotnull,
    isnull,
    lit,
    reverse,
    size,
    transform,
    when,
)
from pyspark.sql.types import StructType

from cardlake.functions.barrier import pushdown_barrier
from cardlake.functions.csv_cells import split_source_line
from cardlake.functions.text import to_finite_number, to_integer
from cardlake.operators.enrich import processing_timestamp
from cardlake.operators.joins import lookup
from cardlake.schema import INTEGER_FIELDS, NUMERIC_FIELDS, TEXT_LINE_SCHEMA
from cardlake.storage.scratch import materialize

# Maps source CSV column names to record field names.
SOURCE_COLUMNS = {
    "User": "user_id",
    "Card": "card_number",
    "Year": "year",
    "Month": "month",
    "Day": "day",
    "Time": "time",
    "Amount": "amount",
    "Use Chip": "use_chip",
    "Merchant Name": "merchant_name",
    "Merchant City": "merchant_city",
    "Merchant State": "merchant_state",
    "Zip": "zip_code",
    "MCC": "mcc",
    "Errors?": "errors",
    "Is Fraud?": "is_fraud",
}
SOURCE_FIELDS = tuple(SOURCE_COLUMNS.values())

# Value of the `source` column for every record read from these files.
SOURCE_NAME = "csv_producer"

# Quarantine schema for lines that could not be parsed into a record.
REJECTED_LINE_SCHEMA = StructType([*TEXT_LINE_SCHEMA]).add("reject_reason", "string")

_ISO_LOCAL_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


class SourceFiles:
    """Parser for source CSV files supplied as numbered lines.

    `headers` has one row per file with a header (line 0), giving the source column positions
    (`places`) and missing column names (`lacks`). `data_lines` holds the remaining non-empty lines.
    """

    def __init__(self, lines_df: DataFrame):
        self.headers = materialize(
            _parse_column_positions(lines_df.filter("line_no = 0"))
        )
        self.data_lines = lines_df.filter("line_no > 0 AND line_text <> ''")

    def parsed(self) -> DataFrame:
        """Return the data lines with typed SOURCE_FIELDS and a `reject_reason`.

        The reason is 'header' if the file's header is missing or incomplete. Otherwise it is the
        name of the first missing or invalid numeric field, or null if the line is valid.
        """
        valid_headers_df = self.headers.filter(size("lacks") == 0).select(
            "file_name", "places"
        )
        typed_df = with_source_fields(
            lookup(self.data_lines, valid_headers_df, ["file_name"], "left")
        )
        reason = when(isnull("places"), "header")
        for name in NUMERIC_FIELDS:
            reason = reason.when(isnull(name), name)
        return typed_df.withColumn("reject_reason", reason).drop("places")


def split_accepted_rejected(parsed_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Materialize parsed lines and return (accepted, rejected). Only rejected rows keep `line_text`."""
    is_rejected = isnotnull("reject_reason")
    columns = {
        "line_text": when(is_rejected, col("line_text")),
        "is_rejected": is_rejected,
    }
    materialized_df = materialize(
        parsed_df.withColumns(columns), partition_by=["is_rejected"]
    )
    accepted_df, rejected_df = (
        materialized_df.filter(col("is_rejected") == value) for value in (False, True)
    )
    return accepted_df.drop("is_rejected", "line_text"), rejected_df.drop("is_rejected")


def with_source_fields(lines_df: DataFrame) -> DataFrame:
    """Add the typed SOURCE_FIELDS, using the per-file column positions in `places`.

    String values are unchanged. Invalid numbers and missing trailing fields become null.
    """
    field_exprs = (
        f"get(_cells, places[{i}]) AS {name}" for i, name in enumerate(SOURCE_FIELDS)
    )
    split_df = lines_df.withColumn(
        "_cells", pushdown_barrier(split_source_line(col("line_text")))
    )
    return split_df.selectExpr(*lines_df.columns, *field_exprs).withColumns(
        {name: to_integer(col(name)) for name in INTEGER_FIELDS}
        | {"amount": to_finite_number(col("amount"))}
    )


def with_ingest_metadata(df: DataFrame, now: datetime | None = None) -> DataFrame:
    """Add the `ingested_at` (local time) and `source` metadata columns."""
    return df.withColumns(
        {
            "ingested_at": date_format(
                processing_timestamp(now), _ISO_LOCAL_TIME_FORMAT
            ),
            "source": lit(SOURCE_NAME),
        }
    )


def _parse_column_positions(header_lines_df: DataFrame) -> DataFrame:
    """Find each header's column positions and missing columns. Duplicate names use the last position."""
    expected_columns = lit(list(SOURCE_COLUMNS))
    header = col("header")

    def find_last_index(name: Column) -> Column:
        return (size(header) - array_position(reverse(header), name)).cast("int")

    return header_lines_df.withColumn(
        "header", split_source_line(col("line_text"))
    ).select(
        "file_name",
        transform(expected_columns, find_last_index).alias("places"),
        array_except(expected_columns, header).alias("lacks"),
    )
