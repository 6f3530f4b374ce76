"""Streaming source for Parquet files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardlake.storage.files import Storage


@dataclass(frozen=True)
class BatchLimit:
    """Maximum micro-batch size: a file count if `files` is set, otherwise a byte count."""

    files: int | None = None
    bytes: int = 1 << 40

    def options(self) -> dict[str, int]:
        if self.files is not None:
            return {"maxFilesPerTrigger": self.files}
        return {"maxBytesPerTrigger": self.bytes}


DEFAULT_LIMIT = BatchLimit()

# By default Spark silently skips a file that is a week older than the newest one it has seen.
_UNLIMITED_FILE_AGE = "36500d"


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    limit: BatchLimit = DEFAULT_LIMIT,
) -> DataFrame:
    """Stream a single Parquet file, or a directory of Parquet files as they arrive."""
    if Storage(spark, path).is_file(path):
        # The file source requires a directory or a glob, so express a single file as a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    reader = spark.readStream.schema(schema).options(
        maxFileAge=_UNLIMITED_FILE_AGE, **limit.options()
    )
    return reader.parquet(path)
