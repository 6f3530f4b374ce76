"""A city gold table backfilled from historical CSV files and updated from the live topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, lit, try_divide

from cardlake.analytics.gold import CITY_PERFORMANCE
from cardlake.frames import empty_dataframe
from cardlake.functions.money import (
    ACTIVITY_COLUMNS,
    activity_aggregates,
    percentage,
    sum_columns,
)
from cardlake.operators.messages import decode
from cardlake.schema import RECORD_SCHEMA
from cardlake.sources.source_csv import (
    REJECTED_LINE_SCHEMA,
    SourceFiles,
    split_accepted_rejected,
)
from cardlake.sources.topics import StartingPosition, Topic
from cardlake.storage.scratch import ScratchScope
from cardlake.streaming.runtime import (
    AVAILABLE_NOW_TRIGGER,
    Locations,
    StreamJob,
    Trigger,
    for_each_batch,
)
from cardlake.tables.keyed import KeyedTable
from cardlake.tables.merge import upsert_aggregates
from cardlake.tables.stored import report_findings
from cardlake.tables.table import Batch

TABLE_NAME = "gold/city_performance_with_history"
QUARANTINE_TABLE = "history_quarantine"

_CITY_KEYS = CITY_PERFORMANCE.keys
_INPUT_COLUMNS = (*_CITY_KEYS, "amount", "is_fraud")
_SUM_COLUMNS = (*ACTIVITY_COLUMNS, "amount_count", "history_count")
_HISTORY_BATCH = Batch("history", 0)


class SeededCityGold:
    """Per-city aggregates over both historical data and live messages.

    Streaming state cannot be initialized from stored aggregates, so each batch is merged directly
    into the table. The table tracks the backfill and every applied batch, so replays are skipped.
    """

    def __init__(self, spark: SparkSession, at: Locations):
        self._spark = spark
        self._at = at
        schema = _aggregate_by_city(
            empty_dataframe(spark, RECORD_SCHEMA), from_history=False
        ).schema
        self._table = KeyedTable(spark, at.table(TABLE_NAME), schema, _CITY_KEYS)

    def has_history(self) -> bool:
        return self._table.has_applied(_HISTORY_BATCH)

    def load_history(self, source_lines: DataFrame) -> None:
        """Backfill the valid source rows once. Rejected lines go to `history_quarantine`."""
        if self.has_history():
            return
        with ScratchScope():
            parsed_df = SourceFiles(source_lines).parsed()
            accepted_df, rejected_df = split_accepted_rejected(
                parsed_df.select(*REJECTED_LINE_SCHEMA.names, *_INPUT_COLUMNS)
            )
            quarantine_path = self._at.table(QUARANTINE_TABLE)
            report_findings(
                "rejected history lines",
                rejected_df.drop(*_INPUT_COLUMNS),
                quarantine_path,
            )
            self._add(accepted_df, _HISTORY_BATCH)

    def start(
        self,
        topic: Topic,
        trigger: Trigger = AVAILABLE_NOW_TRIGGER,
        starting_position: StartingPosition = "earliest",
    ) -> StreamJob:
        """Start a stream that aggregates all messages by city, including undecodable ones."""
        checkpoint = self._at.checkpoint(TABLE_NAME)
        decoded_df = decode(topic.stream(self._spark, checkpoint, starting_position))
        stream_df = decoded_df.select(*_INPUT_COLUMNS)
        return StreamJob.of(
            for_each_batch(stream_df, self._add, checkpoint, trigger), self.read
        )

    def read(self) -> DataFrame:
        return self._table.read().select(
            *_CITY_KEYS,
            "transaction_count",
            "total_amount",
            try_divide("total_amount", "amount_count").alias("avg_amount"),
            "fraud_count",
            percentage("fraud_count", "transaction_count").alias("fraud_rate"),
            "history_count",
        )

    def _add(self, df: DataFrame, batch: Batch) -> None:
        upsert_aggregates(
            self._table,
            _aggregate_by_city(df, batch == _HISTORY_BATCH),
            sum_columns(*_SUM_COLUMNS),
            batch,
        )


def _aggregate_by_city(df: DataFrame, from_history: bool) -> DataFrame:
    return df.groupBy(*_CITY_KEYS).agg(
        *activity_aggregates(),
        count("amount").alias("amount_count"),
        count_if(lit(from_history)).alias("history_count"),
    )
