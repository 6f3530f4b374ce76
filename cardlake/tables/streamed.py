"""Read and compact the output of a streaming Parquet file sink."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_millis
from pyspark.sql.types import StructType

from cardlake.storage.files import Storage
from cardlake.tables.table import Batch, Pointer, Table

_WRITER_NAME = "file time"


class StreamedTable:
    """The union of a sink's `_compacted` table and the sink files newer than its high-water mark.

    The high-water mark is the modification time of the latest sink file compacted. Each batch is
    written after the previous one commits, so files from later batches are always newer.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        self._spark, self._path = spark, path.rstrip("/")
        self._schema, self._compacted = schema, None
        pointer = Pointer.load(Storage(spark, path), self._compacted_path)
        if pointer.version:
            self._schema = schema or StructType.fromJson(pointer.schema)
            self._compacted = Table(
                spark, self._compacted_path, self._schema, pointer.partitioning
            )

    @staticmethod
    def is_at(spark: SparkSession, path: str) -> bool:
        return Storage(spark, path).exists(f"{path}/_spark_metadata")

    def read(self) -> DataFrame:
        """Return each committed row exactly once, skipping sink files that are already compacted."""
        if self._compacted is None:
            return self._streamed()
        uncompacted_df = self._streamed().filter(
            _file_modification_millis() > self._mark
        )
        return self._compacted.read().unionByName(uncompacted_df)

    def absorb_new_files(self, partitioning: str) -> Table:
        """Copy rows from files past the high-water mark to the compacted table and return it."""
        sink_df = self._streamed()
        self._compacted = Table(
            self._spark, self._compacted_path, sink_df.schema, partitioning
        )
        # Compute the new mark before listing the files to copy, so it cannot skip an uncopied batch.
        (max_mtime,) = self._files().agg(F.max(_file_modification_millis())).first()
        uncompacted_df = self._streamed().filter(
            _file_modification_millis().between(self._mark + 1, max_mtime)
        )
        self._compacted.append(
            uncompacted_df, Batch(_WRITER_NAME, max_mtime), rebalance=False
        )
        return self._compacted

    def unused_paths(self) -> Iterator[str]:
        """Yield paths that `read` no longer needs. A lagging stream may still need the sink files."""
        compacted_files_df = (
            self._files()
            .filter(_file_modification_millis() <= self._mark)
            .select("path")
        )
        yield from (row.path for row in compacted_files_df.toLocalIterator())
        yield from self._compacted.unused_folders() if self._compacted else ()

    def file_count(self) -> int:
        """Return the number of files that `read` opens."""
        partitions = self._compacted.partitions() if self._compacted else ()
        uncompacted_count = (
            self._files().filter(_file_modification_millis() > self._mark).count()
        )
        return uncompacted_count + sum(
            self._compacted.file_count(partition) for partition in partitions
        )

    @property
    def _compacted_path(self) -> str:
        return f"{self._path}/_compacted"

    @property
    def _mark(self) -> int:
        return (self._compacted and self._compacted.last_batch(_WRITER_NAME)) or 0

    def _streamed(self) -> DataFrame:
        return self._spark.read.load(self._path, "parquet", self._schema)

    def _files(self) -> DataFrame:
        return self._spark.read.load(self._path, "binaryFile", ignoreMissingFiles=True)


def _file_modification_millis() -> Column:
    return unix_millis("_metadata.file_modification_time")
