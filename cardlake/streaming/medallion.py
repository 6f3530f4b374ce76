"""End-to-end medallion pipeline: ingest messages into bronze and aggregate into six gold tables."""

from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cardlake.analytics.gold import estimated_distinct
from cardlake.streaming import bronze, gold
from cardlake.streaming.batch_log import BatchLog
from cardlake.streaming.bronze import BronzeIngest
from cardlake.streaming.runtime import AVAILABLE_NOW_TRIGGER, StreamJob, Trigger


@dataclass(frozen=True)
class MedallionApp:
    """One bronze and six gold streams. Gold reads from bronze, so each message is decoded once."""

    ingest: BronzeIngest
    estimate_distinct: bool = False
    log: BatchLog | None = None

    def start(
        self,
        bronze_trigger: Trigger = bronze.PROCESSING_TIME_TRIGGER,
        gold_trigger: Trigger = gold.CONTINUOUS,
    ) -> StreamJob:
        """Ingest the backlog into bronze, then start all seven streams."""
        self.ingest.run()
        job = self._start_gold(gold_trigger)
        with job.streams:
            job.streams.add(self.ingest.start(bronze_trigger))
        return job

    def run(self, continuous: bool = False) -> DataFrame:
        """Process the backlog and return a combined view of the gold tables.

        If `continuous` is set, keep running until any stream terminates.
        """
        with self._bronze_logging():
            if not continuous:
                self.ingest.run()
                return self._start_gold(AVAILABLE_NOW_TRIGGER).result()
            job = self.start()
            job.streams.await_any()
            return job.read()

    def _start_gold(self, trigger: Trigger) -> StreamJob:
        return gold.start_gold_tables(
            self.ingest.read_stream(),
            self.ingest.at,
            trigger,
            estimated_distinct if self.estimate_distinct else None,
            self.ingest.table_format,
            self.log,
        )

    def _bronze_logging(self):
        if self.log is None:
            return nullcontext()
        return self.log.watching_file_sink(bronze.TABLE_NAME, self.ingest.checkpoint)
