"""A directory of Parquet tables that provides the input for every job."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardlake.schema import COMMITTED_FILE_SCHEMA, DELIVERY_SCHEMA, TEXT_LINE_SCHEMA
from cardlake.sources.file_streams import read_parquet_stream
from cardlake.sources.topics import FolderTopic


@dataclass(frozen=True)
class Dataset:
    """Input tables stored at `<folder>/<name>.parquet`, each a single file or a directory."""

    spark: SparkSession
    folder: str

    def transactions(self) -> DataFrame:
        """Read the decoded transactions, one row per delivered message."""
        return self._read("card_transactions", DELIVERY_SCHEMA)

    def transaction_stream(self) -> DataFrame:
        return read_parquet_stream(
            self.spark, self._path("card_transactions"), DELIVERY_SCHEMA
        )

    def topic(self) -> FolderTopic:
        """Return the file-backed topic of transaction messages."""
        return FolderTopic(self._path("txn_messages"))

    def messages(self) -> DataFrame:
        return self.topic().read(self.spark)

    def source_lines(self) -> DataFrame:
        """Read the lines of the source transaction CSV files."""
        return self._read("source_csv_lines", TEXT_LINE_SCHEMA)

    def export_lines(self) -> DataFrame:
        """Read the lines of all files in the CSV consumer's output directory."""
        return self._read("export_csv_lines", TEXT_LINE_SCHEMA)

    def commit_log(self) -> DataFrame:
        """Read the log of files committed by the CSV consumer. It may contain duplicates."""
        return self._read("export_commit_log", COMMITTED_FILE_SCHEMA)

    def _path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(table_name))
