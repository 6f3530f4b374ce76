"""Load transaction CSV files, quarantining invalid lines without affecting other rows."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardlake.operators.joins import lookup
from cardlake.schema import RECORD_SCHEMA, TEXT_LINE_SCHEMA
from cardlake.sources.csv_records import assemble_multiline_records
from cardlake.sources.source_csv import (
    REJECTED_LINE_SCHEMA,
    SOURCE_FIELDS,
    SourceFiles,
    split_accepted_rejected,
    with_ingest_metadata,
)
from cardlake.storage.scratch import ScratchScope, materialize
from cardlake.tables.table import Table

_LINE_KEYS = ["file_name", "line_no"]

ACCEPTED_LINE_SCHEMA = StructType(
    [*(TEXT_LINE_SCHEMA[name] for name in _LINE_KEYS), *RECORD_SCHEMA]
)


class LineLoader:
    """Loads the `accepted` (typed rows) and `quarantine` (invalid lines) tables under one folder.

    A third table, `files`, tracks every file whose load has started. Stored lines are read for
    deduplication only when one of those is reloaded, so the cost of loading new files does not
    grow with the tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        accepted_schema: StructType,
        rejected_schema: StructType = REJECTED_LINE_SCHEMA,
    ):
        self.accepted = Table(spark, f"{folder}/accepted", accepted_schema)
        self.quarantine = Table(spark, f"{folder}/quarantine", rejected_schema)
        self._files = Table(spark, f"{folder}/files", "file_name STRING")

    def add(self, files: DataFrame, parsed: DataFrame) -> None:
        """Route the lines of `files` to a table by `reject_reason`, skipping those already stored.

        Lines are keyed by file name and line number. Each is parsed once for both tables.
        """
        reloaded_files = self._register(files)
        columns = dict.fromkeys(
            [*self.accepted.schema.names, *self.quarantine.schema.names]
        )
        accepted, rejected = split_accepted_rejected(parsed.select(*columns))
        _append_new_rows(self.accepted, accepted, reloaded_files)
        _append_new_rows(self.quarantine, rejected, reloaded_files)

    def _register(self, files: DataFrame) -> DataFrame | None:
        """Register new files and return those already registered, or None if all are new."""
        registered = self._files.read()
        self._files.append(files.join(registered, "file_name", "anti"), rebalance=False)
        self._files.compact()
        reloaded_files = registered.join(files, "file_name", "semi")
        return None if reloaded_files.isEmpty() else materialize(reloaded_files)


class CsvLoader(LineLoader):
    """Loads source files as typed records. With `multiline`, both tables include `line_count`."""

    def __init__(self, spark: SparkSession, folder: str, multiline: bool = False):
        self._extent = (
            StructType.fromDDL("line_count LONG") if multiline else StructType()
        )
        schemas = (
            StructType([*schema, *self._extent])
            for schema in (ACCEPTED_LINE_SCHEMA, REJECTED_LINE_SCHEMA)
        )
        super().__init__(spark, folder, *schemas)

    def load(self, lines: DataFrame, now: datetime | None = None) -> None:
        """Append the lines (or assembled records, with `multiline`) that are not yet stored."""
        with ScratchScope():
            records = (
                materialize(assemble_multiline_records(lines))
                if self._extent
                else lines
            )
            parsed = with_ingest_metadata(SourceFiles(records).parsed(), now)
            self.add(records.select("file_name").distinct(), parsed)

    def outcomes(self) -> DataFrame:
        """Return every loaded line with either its `reject_reason` or its parsed fields."""
        all_lines = self.accepted.read().unionByName(
            self.quarantine.read(), allowMissingColumns=True
        )
        return all_lines.select(
            *_LINE_KEYS, *self._extent.names, "reject_reason", *SOURCE_FIELDS
        )


def _append_new_rows(
    table: Table, df: DataFrame, reloaded_files: DataFrame | None
) -> None:
    df = df.select(*table.schema.names)
    if reloaded_files is not None:
        existing_keys = lookup(
            table.read().select(*_LINE_KEYS), reloaded_files, ["file_name"], "semi"
        )
        df = df.join(materialize(existing_keys), _LINE_KEYS, "anti")
    table.append(df, rebalance=False)
