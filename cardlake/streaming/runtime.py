"""Helpers for starting, awaiting and stopping streaming queries."""

import json
import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cardlake.session import changed_settings, is_local_mode
from cardlake.storage.files import Storage
from cardlake.storage.scratch import ScratchScope
from cardlake.tables.table import Batch

logger = logging.getLogger(__name__)

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
_ROCKSDB_PROVIDER = f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider"
_FS_CHECKPOINT_MANAGER = (
    f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
)

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_MIN_CLUSTER_PARTITIONS = 200
_POLL_SECONDS = 1
_start_lock = Lock()


@dataclass(frozen=True)
class Trigger:
    """Micro-batch trigger: an interval in seconds (0 for no delay), or None for `availableNow`."""

    seconds: int | None = None

    @property
    def drains(self) -> bool:
        return self.seconds is None

    def applied_to(self, writer: DataStreamWriter) -> DataStreamWriter:
        if self.drains:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=f"{self.seconds} seconds")


AVAILABLE_NOW_TRIGGER = Trigger()
ZERO_INTERVAL_TRIGGER = Trigger(0)


@dataclass(frozen=True)
class Locations:
    """Base paths for a job's tables and per-stream checkpoints."""

    tables: str
    checkpoints: str

    @classmethod
    def under(cls, base_path: str) -> "Locations":
        return cls(f"{base_path}/tables", f"{base_path}/checkpoints")

    def table(self, name: str) -> str:
        return f"{self.tables}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.checkpoints}/{name}"


class StreamGroup:
    """Queries with a shared lifecycle. As a context manager, stops them if the block raises."""

    def __init__(self, *queries: StreamingQuery):
        self.queries = list(queries)

    def __enter__(self) -> "StreamGroup":
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        if error is not None:
            self.stop()

    def add(self, query: StreamingQuery) -> None:
        self.queries.append(query)

    def await_all(self) -> None:
        """Wait for all queries to terminate. On the first failure, stop the others and re-raise."""
        with self:
            while active_queries := self._running():
                active_queries[0].awaitTermination(_POLL_SECONDS)

    def await_any(self) -> None:
        """Wait until any query ends or fails, or the process is interrupted, then stop them all."""
        try:
            while len(self._running()) == len(self.queries):
                time.sleep(_POLL_SECONDS)
        finally:
            self.stop()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()

    def _running(self) -> list[StreamingQuery]:
        """Return the active queries. If a query has failed, raise its exception."""
        active_queries = [query for query in self.queries if query.isActive]
        for query in self.queries:
            if query not in active_queries:
                query.awaitTermination()
        return active_queries


@dataclass(frozen=True)
class StreamJob:
    """A group of started queries and a function that reads their current output."""

    streams: StreamGroup
    read: Callable[[], DataFrame]

    @classmethod
    def of(cls, query: StreamingQuery, read: Callable[[], DataFrame]) -> "StreamJob":
        return cls(StreamGroup(query), read)

    def result(self) -> DataFrame:
        """Wait for `availableNow` queries to terminate, then read their output."""
        self.streams.await_all()
        return self.read()


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_path: str,
    trigger: Trigger,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a streaming query named after its checkpoint path, which must be unique to the query.

    `state_partitions` overrides the session's number of shuffle partitions. In either case, the
    first run fixes the partition count in the checkpoint.
    """
    defaults = _default_settings(spark, checkpoint_path)
    configured_writer = writer.option("checkpointLocation", checkpoint_path).queryName(
        checkpoint_path
    )
    with _start_lock:
        settings = {
            key: value
            for key, value in defaults.items()
            if not spark.conf.get(key, None)
        }
        if state_partitions:
            settings[_PARTITIONS_SETTING] = str(state_partitions)
        # A query copies the session configuration at startup.
        with changed_settings(spark, settings):
            query = trigger.applied_to(configured_writer).start()
    logger.info("started the stream at %s", checkpoint_path)
    return query


def append_parquet(
    df: DataFrame,
    at: Locations,
    name: str,
    trigger: Trigger,
    partition_by: Sequence[str] = (),
) -> StreamJob:
    """Append a stream to a Parquet directory. The sink's metadata log gives exactly-once output."""
    spark, path = df.sparkSession, at.table(name)
    writer = (
        df.writeStream.format("parquet").option("path", path).partitionBy(*partition_by)
    )
    query = start(spark, writer, at.checkpoint(name), trigger)
    return StreamJob.of(query, lambda: spark.read.schema(df.schema).parquet(path))


def for_each_batch(
    df: DataFrame,
    process_batch: Callable[[DataFrame, Batch], None],
    checkpoint_path: str,
    trigger: Trigger,
    output_mode: str = "append",
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a query that calls `process_batch` on each micro-batch.

    If the callback raises, the query fails and replays the batch on restart. Batches carry the
    query ID from the checkpoint, so a query with a fresh checkpoint is not mistaken for a replay
    of an old one. Scratch directories are removed after each batch.
    """
    spark = df.sparkSession

    @cache
    def get_query_id() -> str:
        return json.loads(
            Storage(spark, checkpoint_path).read_text(f"{checkpoint_path}/metadata")
        )["id"]

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ScratchScope():
            process_batch(batch_df, Batch(get_query_id(), batch_id))

    writer = df.writeStream.outputMode(output_mode).foreachBatch(run_batch)
    return start(spark, writer, checkpoint_path, trigger, state_partitions)


def _default_settings(spark: SparkSession, checkpoint_path: str) -> dict[str, str]:
    """Return the default Spark configuration for streaming queries.

    State is stored in RocksDB because user and merchant totals outgrow the JVM heap.
    """
    num_partitions = spark.sparkContext.defaultParallelism
    if not is_local_mode(spark):
        num_partitions = max(num_partitions, _MIN_CLUSTER_PARTITIONS)
    settings = {
        _PARTITIONS_SETTING: str(num_partitions),
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # By default a task falls back to sort-based aggregation at 128 sketches, mostly tiny ones.
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "100000",
    }
    if Storage(spark, checkpoint_path).is_mounted:
        # A plain rename is atomic on mounted storage, and the default checkpoint file manager
        # spawns subprocesses for each rename.
        settings["spark.sql.streaming.checkpointFileManagerClass"] = (
            _FS_CHECKPOINT_MANAGER
        )
    return settings
