"""Bronze ingestion: decode, enrich and append each topic message exactly once."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cardlake.operators.enrich import to_bronze_rows
from cardlake.schema import BRONZE_SCHEMA, MESSAGE_SCHEMA, MESSAGE_POSITION_COLUMNS
from cardlake.sources.file_streams import read_parquet_stream
from cardlake.sources.topics import StartingPosition, Topic
from cardlake.storage.files import Storage
from cardlake.streaming import runtime
from cardlake.streaming.runtime import (
    AVAILABLE_NOW_TRIGGER,
    Locations,
    StreamGroup,
    Trigger,
)
from cardlake.tables.streamed import StreamedTable

TABLE_NAME = "bronze/transactions"
PROCESSING_TIME_TRIGGER = Trigger(seconds=10)


@dataclass(frozen=True)
class BronzeIngest:
    """The bronze table and its ingestion stream.

    `start_at` applies only when no checkpoint exists. `keep_positions` adds each message's
    partition and offset, so that a replay can be reconciled with previously stored rows.
    """

    spark: SparkSession
    topic: Topic
    at: Locations
    start_at: StartingPosition = "earliest"
    table_format: str = "parquet"
    keep_positions: bool = False

    @property
    def path(self) -> str:
        return self.at.table(TABLE_NAME)

    @property
    def checkpoint(self) -> str:
        return self.at.checkpoint(TABLE_NAME)

    @property
    def schema(self) -> StructType:
        return StructType(
            [*(MESSAGE_SCHEMA[name] for name in self._positions), *BRONZE_SCHEMA]
        )

    @property
    def _positions(self) -> tuple[str, ...]:
        return MESSAGE_POSITION_COLUMNS if self.keep_positions else ()

    def start(self, trigger: Trigger = PROCESSING_TIME_TRIGGER) -> StreamingQuery:
        """Start ingestion. The table is created first, so it is readable even with no messages."""
        self._create()
        messages_df = self.topic.stream(self.spark, self.checkpoint, self.start_at)
        writer = to_bronze_rows(messages_df, self._positions).writeStream.format(
            self.table_format
        )
        return runtime.start(
            self.spark, writer.option("path", self.path), self.checkpoint, trigger
        )

    def run(self, continuous: bool = False) -> None:
        """Process the backlog, then keep ingesting every ten seconds if `continuous` is set."""
        StreamGroup(self.start(AVAILABLE_NOW_TRIGGER)).await_all()
        if continuous:
            StreamGroup(self.start()).await_any()

    def read(self) -> DataFrame:
        """Return the rows committed so far."""
        if self.table_format == "parquet":
            return StreamedTable(self.spark, self.path, self.schema).read()
        return self.spark.read.format(self.table_format).load(self.path)

    def read_stream(self) -> DataFrame:
        """Read the table as a stream, starting with the rows already committed."""
        if self.table_format == "parquet":
            return read_parquet_stream(self.spark, self.path, self.schema)
        return self.spark.readStream.format(self.table_format).load(self.path)

    def _create(self) -> None:
        if not Storage(self.spark, self.path).exists(self.path):
            empty_df = self.spark.read.schema(self.schema).parquet()
            empty_df.write.format(self.table_format).save(self.path)
