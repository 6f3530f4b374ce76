"""Audit table recording the outcome of each stream's micro-batches."""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from threading import Condition, RLock

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQueryListener

from cardlake.tables.partitioning import partition_by_days
from cardlake.tables.table import Table

logger = logging.getLogger(__name__)

CREATED = "created"
APPENDED = "appended"
MERGED = "merged"
EMPTY = "empty"
FAILED = "failed"

_LOG_ENTRY_SCHEMA = (
    "stream_name STRING, batch_id BIGINT, outcome STRING, rows_written BIGINT, error STRING,"
    " logged_at TIMESTAMP"
)
_FLUSH_INTERVAL_SECONDS = 60
_EVENT_TIMEOUT_SECONDS = 60


def announce(
    stream_name: str,
    batch: int | None,
    outcome: str,
    rows: int = 0,
    error: str | None = None,
) -> None:
    """Write a batch outcome to the application log."""
    if error is None:
        logger.info("%s, batch %s: %s, %d rows", stream_name, batch, outcome, rows)
    else:
        logger.error("%s, batch %s: %s: %s", stream_name, batch, outcome, error)


class BatchLog:
    """Audit log with one entry per batch attempt, so a retried batch has multiple entries.

    Entries are buffered and written once a minute, on failure, or when `flush` is called.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(
            spark,
            path,
            _LOG_ENTRY_SCHEMA,
            partition_by_days("unix_seconds(logged_at)", 1),
        )
        self._lock = RLock()
        self._waiting: list[tuple] = []
        self._flushed_at = time.monotonic()

    def read(self) -> DataFrame:
        self.flush()
        return self._table.read()

    def record(
        self,
        stream_name: str,
        batch: int | None,
        outcome: str,
        rows: int = 0,
        error: str | None = None,
    ) -> None:
        """Add an entry. A failed write leaves it buffered and does not fail the stream."""
        announce(stream_name, batch, outcome, rows, error)
        with self._lock:
            self._waiting.append(
                (stream_name, batch, outcome, rows, error, datetime.now(UTC))
            )
            if error or time.monotonic() - self._flushed_at > _FLUSH_INTERVAL_SECONDS:
                try:
                    self.flush()
                except Exception:
                    logger.exception(
                        "could not store %d log entries yet", len(self._waiting)
                    )

    def flush(self) -> None:
        """Write buffered entries to the table."""
        with self._lock:
            self._flushed_at = time.monotonic()
            if self._waiting:
                schema = self._table.schema
                columns = [list(values) for values in zip(*self._waiting)]
                arrow_table = pa.table(columns, schema=to_arrow_schema(schema))
                self._table.append(
                    self._table.spark.createDataFrame(arrow_table, schema)
                )
                self._waiting = []
                self._table.compact()

    @contextmanager
    def watching_file_sink(self, stream_name: str, query_name: str) -> Iterator[None]:
        """Log batches for a sink that has no callback. Assumes one output row per input row."""
        listener = _FileSinkListener(self, stream_name, query_name)
        query_manager = self._table.spark.streams
        query_manager.addListener(listener)
        try:
            yield
        finally:
            listener.wait_until_quiet()
            query_manager.removeListener(listener)
            self.flush()


class _FileSinkListener(StreamingQueryListener):
    def __init__(self, log: BatchLog, stream_name: str, query_name: str):
        self._log = log
        self._stream = stream_name
        self._query_name = query_name
        self._runs: set = set()
        self._changed = Condition()

    def onQueryStarted(self, event) -> None:
        if event.name == self._query_name:
            with self._changed:
                self._runs.add(event.runId)

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        if progress.name == self._query_name and progress.numInputRows:
            outcome = CREATED if progress.batchId == 0 else APPENDED
            self._log.record(
                self._stream, progress.batchId, outcome, progress.numInputRows
            )

    def onQueryTerminated(self, event) -> None:
        if event.runId in self._runs:
            if event.exception:
                self._log.record(self._stream, None, FAILED, error=event.exception)
            with self._changed:
                self._runs.discard(event.runId)
                self._changed.notify_all()

    def wait_until_quiet(self) -> None:
        """Wait for every tracked run's termination event, up to the timeout.

        Events arrive asynchronously but in order, so termination means earlier events are logged.
        """
        with self._changed:
            self._changed.wait_for(lambda: not self._runs, _EVENT_TIMEOUT_SECONDS)
