"""Gold layer: aggregate tables updated incrementally from a stream of enriched transactions."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cardlake.analytics.gold import (
    GOLD_AGGREGATIONS,
    GoldAggregation,
    DistinctCount,
    distinct_counts,
    estimated_distinct,
    side_by_side,
)
from cardlake.frames import cached
from cardlake.streaming import batch_log
from cardlake.streaming.batch_log import BatchLog
from cardlake.streaming.runtime import (
    AVAILABLE_NOW_TRIGGER,
    Locations,
    StreamGroup,
    StreamJob,
    Trigger,
    for_each_batch,
)
from cardlake.tables.delta import DeltaKeyedTable, DeltaLakeTable
from cardlake.tables.keyed import KeyedTable
from cardlake.tables.partitioning import UNPARTITIONED
from cardlake.tables.table import Batch, Table

CONTINUOUS = Trigger(seconds=6)

# Every state partition is checkpointed in every batch, even if it is empty.
_LOW_CARDINALITY_PARTITIONS = 2


def start_gold_table(
    enriched_df: DataFrame,
    analysis: GoldAggregation,
    at: Locations,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    count_distinct: DistinctCount | None = None,
    table_format: str = "parquet",
    log: BatchLog | None = None,
) -> StreamJob:
    """Maintain `gold/<analysis>` by upserting on the aggregation's full grouping key.

    Running totals are kept in streaming state, and each batch emits the updated groups. These
    overwrite the stored rows, so replaying a batch is idempotent. A failed write fails the
    stream before its checkpoint advances.
    """
    spark = enriched_df.sparkSession
    table_name = f"gold/{analysis.name}"
    totals_df = analysis(enriched_df, count_distinct)
    log_outcome = log.record if log else batch_log.announce
    if table_format == "delta":
        table = DeltaKeyedTable(
            spark, at.table(table_name), totals_df.schema, analysis.keys
        )
    else:
        partitioning = UNPARTITIONED if analysis.has_few_groups else None
        table = KeyedTable(
            spark, at.table(table_name), totals_df.schema, analysis.keys, partitioning
        )

    def upsert_batch(updates_df: DataFrame, batch: Batch) -> None:
        outcome = batch_log.MERGED if table.exists() else batch_log.CREATED
        try:
            row_count = table.upsert(updates_df, check_keys=False)
        except Exception as error:
            log_outcome(table_name, batch.number, batch_log.FAILED, error=str(error))
            raise
        log_outcome(
            table_name,
            batch.number,
            outcome if row_count else batch_log.EMPTY,
            row_count,
        )

    state_partitions = _LOW_CARDINALITY_PARTITIONS if analysis.has_few_groups else None
    query = for_each_batch(
        totals_df,
        upsert_batch,
        at.checkpoint(table_name),
        trigger,
        "update",
        state_partitions,
    )
    return StreamJob.of(query, table.read)


def start_gold_history(
    enriched_df: DataFrame,
    analysis: GoldAggregation,
    at: Locations,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    table_format: str = "parquet",
) -> StreamJob:
    """Append each batch's updated totals to `gold_history/<analysis>` instead of upserting them.

    The job's `read` includes `batch_id` and an `is_current` flag marking each key's latest row.
    """
    table_name = f"gold_history/{analysis.name}"
    totals_df = analysis(enriched_df)
    schema = totals_df.withColumn("batch_id", lit(0).cast("long")).schema
    table_cls = DeltaLakeTable if table_format == "delta" else Table
    table = table_cls(enriched_df.sparkSession, at.table(table_name), schema)

    def append_batch(updates_df: DataFrame, batch: Batch) -> None:
        # The table skips a replayed batch, but it must still be computed to update the state store.
        with cached(updates_df):
            if updates_df.count():
                batch_id = lit(batch.number).cast("long")
                table.append(updates_df.withColumn("batch_id", batch_id), batch)

    def read() -> DataFrame:
        latest_batch_id = F.max("batch_id").over(Window.partitionBy(*analysis.keys))
        return table.read().withColumn("is_current", col("batch_id") == latest_batch_id)

    query = for_each_batch(
        totals_df, append_batch, at.checkpoint(table_name), trigger, "update"
    )
    return StreamJob.of(query, read)


def start_gold_tables(
    enriched_df: DataFrame,
    at: Locations,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    count_distinct: DistinctCount | None = None,
    table_format: str = "parquet",
    log: BatchLog | None = None,
    view: Callable[[Mapping[str, DataFrame]], DataFrame] = side_by_side,
) -> StreamJob:
    """Start all six gold streams with separate checkpoints. `view` combines the tables on read."""
    jobs = {}
    with StreamGroup() as streams:
        for name, analysis in GOLD_AGGREGATIONS.items():
            jobs[name] = start_gold_table(
                enriched_df, analysis, at, trigger, count_distinct, table_format, log
            )
            streams.add(*jobs[name].streams.queries)
    return StreamJob(
        streams, lambda: view({name: job.read() for name, job in jobs.items()})
    )


def start_distinct_estimates(
    enriched_df: DataFrame, at: Locations, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamJob:
    """Start all six gold streams with approximate distinct counts, returned by the job's `read`."""
    return start_gold_tables(
        enriched_df, at, trigger, estimated_distinct, view=distinct_counts
    )
