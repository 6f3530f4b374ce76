"""Kafka and file-backed implementations of the transaction topic. Both return MESSAGE_SCHEMA rows."""

import json
from dataclasses import dataclass, field
from datetime import datetime
from typing import Literal, Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    isnull,
    lit,
    pmod,
    when,
)

from cardlake.schema import MESSAGE_SCHEMA
from cardlake.sources.file_streams import DEFAULT_LIMIT, BatchLimit, read_parquet_stream
from cardlake.storage.files import Storage

StartingPosition = Literal["earliest", "latest"] | datetime

# Require acks from all in-sync replicas, retry without reordering, and send small batches.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "3",
    "kafka.enable.idempotence": "true",
    "kafka.batch.size": "16384",
    "kafka.linger.ms": "10",
}

# Split a hot key's partition across tasks, and a large backlog across micro-batches.
CONSUMER_OPTIONS = {
    "maxRecordsPerPartition": "500000",
    "maxOffsetsPerTrigger": "1000000000",
}


class Topic(Protocol):
    """Interface for reading from and publishing to a topic."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic as a batch."""

    def stream(
        self,
        spark: SparkSession,
        checkpoint_dir: str,
        start: StartingPosition = "earliest",
    ) -> DataFrame:
        """Stream messages from `start`. An existing checkpoint takes precedence over `start`.

        Given a timestamp, each partition starts at its lowest offset at or after that timestamp.
        """

    def publish(self, messages_df: DataFrame) -> None:
        """Publish messages, preserving order within each (`message_key`, `file_name`) group.

        Messages are ordered by `sequence`, which must be non-negative and unique within the group.
        """


def _validate_starting_position(start: StartingPosition) -> None:
    is_aware_datetime = isinstance(start, datetime) and start.tzinfo is not None
    if not is_aware_datetime and start not in ("earliest", "latest"):
        raise ValueError(
            f"start must be 'earliest', 'latest' or a time with a zone: {start!r}"
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires spark-sql-kafka-0-10. `options` apply to both reader and writer."""

    brokers: str
    name: str
    options: dict[str, str] = field(default_factory=dict)

    def reader_options(self, start: StartingPosition) -> dict[str, str]:
        _validate_starting_position(start)
        offset_options = {"startingOffsets": start}
        if isinstance(start, datetime):
            offset_options = {
                "startingTimestamp": str(int(start.timestamp() * 1000)),
                "startingOffsetsByTimestampStrategy": "latest",
            }
        connection_options = {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
        }
        return connection_options | offset_options | CONSUMER_OPTIONS | self.options

    def writer_options(self) -> dict[str, str]:
        connection_options = {
            "kafka.bootstrap.servers": self.brokers,
            "topic": self.name,
        }
        return connection_options | PRODUCER_OPTIONS | self.options

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.format("kafka").options(**self.reader_options("earliest"))
        return from_kafka_rows(reader.load())

    def stream(
        self,
        spark: SparkSession,
        checkpoint_dir: str,
        start: StartingPosition = "earliest",
    ) -> DataFrame:
        reader = spark.readStream.format("kafka").options(**self.reader_options(start))
        return from_kafka_rows(reader.load())

    def publish(self, messages_df: DataFrame) -> None:
        to_kafka_rows(messages_df).write.format("kafka").options(
            **self.writer_options()
        ).save()


def from_kafka_rows(kafka_df: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to MESSAGE_SCHEMA."""
    return kafka_df.select("offset", "partition", "timestamp", "key", "value").toDF(
        *MESSAGE_SCHEMA.names
    )


def to_kafka_rows(messages_df: DataFrame) -> DataFrame:
    """Build sorted key/value rows partitioned by file and user, as Kafka only orders per producer."""
    partition_key = coalesce(
        col("message_key"), col("sequence").cast("string").cast("binary")
    )
    return (
        messages_df.repartition("file_name", partition_key)
        .sortWithinPartitions("sequence")
        .selectExpr("message_key AS key", "message_value AS value")
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a directory of Parquet files. Concurrent publishers are not supported."""

    path: str
    limit: BatchLimit = DEFAULT_LIMIT
    partitions: int = 12

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)

    def stream(
        self,
        spark: SparkSession,
        checkpoint_dir: str,
        start: StartingPosition = "earliest",
    ) -> DataFrame:
        messages_df = read_parquet_stream(spark, self.path, MESSAGE_SCHEMA, self.limit)
        if skipped_offsets := self._pinned_start(spark, checkpoint_dir, start):
            cases = " ".join(
                f"WHEN {partition} THEN kafka_offset > {offset}"
                for partition, offset in skipped_offsets
            )
            messages_df = messages_df.filter(
                f"CASE kafka_partition {cases} ELSE true END"
            )
        return messages_df

    def publish(self, messages_df: DataFrame) -> None:
        """Append messages, deriving offsets from `sequence` to avoid a shuffle and per-user skew.

        This leaves offset gaps within each partition, which topic consumers must tolerate anyway.
        """
        null_key_salt = when(isnull("message_key"), col("sequence"))
        records_df = messages_df.withColumns(
            {
                "kafka_offset": col("sequence")
                + self._next_offset(messages_df.sparkSession),
                "kafka_partition": pmod(
                    F.hash("message_key", null_key_salt), self.partitions
                ),
                "kafka_timestamp": current_timestamp(),
            }
        )
        records_df.select(*MESSAGE_SCHEMA.names).write.mode("append").parquet(self.path)

    def _next_offset(self, spark: SparkSession) -> int:
        if not Storage(spark, self.path).exists(self.path):
            return 0
        return (
            self.read(spark).agg(coalesce(F.max("kafka_offset") + 1, lit(0))).first()[0]
        )

    def _pinned_start(
        self, spark: SparkSession, checkpoint_dir: str, start: StartingPosition
    ) -> list[list[int]]:
        """Return each partition's last skipped offset, computed once and saved with the checkpoint."""
        _validate_starting_position(start)
        offsets_json = Storage(spark, checkpoint_dir).pinned_text(
            f"{checkpoint_dir}/skipped_offsets.json",
            lambda: json.dumps(self._last_offsets_before(spark, start)),
        )
        return json.loads(offsets_json)

    def _last_offsets_before(
        self, spark: SparkSession, start: StartingPosition
    ) -> list[list[int]]:
        if start == "earliest":
            return []
        last_skipped_offset = F.max("kafka_offset")
        if start != "latest":
            start_offset = F.min(
                when(col("kafka_timestamp") >= start, col("kafka_offset"))
            )
            last_skipped_offset = coalesce(start_offset - 1, last_skipped_offset)
        offsets_df = (
            self.read(spark).groupBy("kafka_partition").agg(last_skipped_offset)
        )
        return [list(row) for row in offsets_df.collect()]


def open_topic(location: str, limit: BatchLimit = DEFAULT_LIMIT) -> Topic:
    """Open a topic at `kafka://host:port[,host:port]/name[?option=value&...]` or a directory path."""
    if not location.startswith("kafka://"):
        return FolderTopic(location, limit)
    url = urlsplit(location)
    topic_name = url.path.removeprefix("/")
    if not url.netloc or not topic_name:
        raise ValueError("expected a topic of the form kafka://host:port/name")
    return KafkaTopic(url.netloc, topic_name, dict(parse_qsl(url.query)))
