"""Incremental BI export that appends only the part files committed since the last run."""

import json
import logging
from bisect import bisect_left
from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_seconds
from pyspark.sql.types import StringType, StructField, StructType

from cardlake.frames import observe_row_count, empty_dataframe
from cardlake.schema import BRONZE_SCHEMA, COMMITTED_FILE_SCHEMA
from cardlake.sources.part_files import CommittedParts, write_part_files
from cardlake.sources.text_folder import list_committed_files, read_text_files
from cardlake.storage.files import Storage
from cardlake.storage.scratch import ScratchScope, materialize

logger = logging.getLogger(__name__)

_MAX_RUNS = 10**8
_TAKEN_FILES = "_taken/files"
_SUMMARY = "_taken/run.json"
_STRING_ROW_SCHEMA = StructType(
    [StructField(name, StringType()) for name in BRONZE_SCHEMA.names]
)


@dataclass(frozen=True)
class ExportRun:
    """Summary of one export run: files processed, rows added and the cumulative row count."""

    number: int
    new_files: int
    rows_added: int
    export_rows: int


class IncrementalExport:
    """A CSV export that adds one `run=<number>` subfolder per run.

    Each run folder includes a manifest of its processed part files under `_taken`. The folder is
    staged and then committed with a single rename, so data and manifest stay consistent: an
    interrupted run leaves no output, and a rerun finds no new files.

    Manifests are compacted like carries in a binary counter: run 12 also lists the files of runs
    9 to 11, and run 8 those of all earlier runs. After n runs, at most log2(n) + 1 manifests cover
    every file.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._storage = Storage(spark, folder)

    def run(
        self, committed_files: DataFrame, read_lines: Callable[[DataFrame], DataFrame]
    ) -> ExportRun:
        """Append the valid lines of committed files that no earlier run has processed.

        `read_lines` receives those files and returns their lines. It may include other lines too.
        """
        previous_run = self.last_run()
        manifest_runs = _get_manifest_runs(previous_run.number)
        new_files = committed_files.join(
            self._taken_by(manifest_runs), "file_name", "anti"
        ).groupBy("file_name")
        new_files, file_count = observe_row_count(
            new_files.agg(F.min("committed_at").alias("committed_at"))
        )

        with ScratchScope(), self._storage.staging_folder(self.folder) as staging:
            files = materialize(new_files)
            staged_path = f"{staging}/run"
            if not file_count():
                return ExportRun(previous_run.number, 0, 0, previous_run.export_rows)
            entries_to_compact = self._taken_by(
                manifest_runs - _get_manifest_runs(previous_run.number + 1)
            )
            files.unionByName(entries_to_compact).hint("rebalance").write.parquet(
                f"{staged_path}/{_TAKEN_FILES}"
            )
            rows_added = write_part_files(
                CommittedParts(read_lines(files), files).whole_lines, staged_path
            )
            run = ExportRun(
                previous_run.number + 1,
                file_count(),
                rows_added,
                previous_run.export_rows + rows_added,
            )
            self._storage.create_text(
                f"{staged_path}/{_SUMMARY}", json.dumps(asdict(run))
            )
            self._storage.move(staged_path, self._run_folder(run.number))
        logger.info(
            "export run %d added %d rows from %d files",
            run.number,
            rows_added,
            run.new_files,
        )
        return run

    def run_on_folder(self, part_files_path: str) -> ExportRun:
        """Export from the consumer's folder, skipping files older than the oldest new file."""

        def read_recent_lines(new_files: DataFrame) -> DataFrame:
            earliest_commit = new_files.agg(
                unix_seconds(F.min("committed_at"))
            ).first()[0]
            since = datetime.fromtimestamp(earliest_commit, UTC)
            return read_text_files(
                self.spark, part_files_path, since, base_names=True
            ).all_lines()

        return self.run(
            list_committed_files(self.spark, part_files_path), read_recent_lines
        )

    def last_run(self) -> ExportRun:
        """Return the latest run that processed any files, or all zeros if there is none."""

        def is_run_missing(run: int) -> bool:
            return not self._storage.exists(self._run_folder(run))

        run_number = bisect_left(range(1, _MAX_RUNS), True, key=is_run_missing)
        if not run_number:
            return ExportRun(0, 0, 0, 0)
        summary = self._storage.read_text(f"{self._run_folder(run_number)}/{_SUMMARY}")
        return ExportRun(**json.loads(summary))

    def taken_files(self) -> DataFrame:
        """Return all committed files processed so far, including those that yielded no rows."""
        return self._taken_by(_get_manifest_runs(self.last_run().number))

    def read(self) -> DataFrame:
        """Read the exported rows with all columns as strings."""
        if not self.last_run().number:
            return empty_dataframe(self.spark, _STRING_ROW_SCHEMA)
        return self.spark.read.schema(_STRING_ROW_SCHEMA).csv(
            f"{self.folder}/run=*", header=True
        )

    def _taken_by(self, runs: set[int]) -> DataFrame:
        if not runs:
            return empty_dataframe(self.spark, COMMITTED_FILE_SCHEMA)
        manifest_paths = (f"{self._run_folder(run)}/{_TAKEN_FILES}" for run in runs)
        return self.spark.read.schema(COMMITTED_FILE_SCHEMA).parquet(*manifest_paths)

    def _run_folder(self, run_number: int) -> str:
        return f"{self.folder}/run={run_number:08d}"


def _get_manifest_runs(last_run: int) -> set[int]:
    """Return the runs whose manifests together list each file through `last_run` exactly once."""
    return {last_run >> bits << bits for bits in range(last_run.bit_length())}
