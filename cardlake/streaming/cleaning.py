"""Data cleaning streams: quarantine invalid messages, deduplicate and apply corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from cardlake.functions.calendar import DAY, EVENT_DATE
from cardlake.functions.flags import all_null
from cardlake.operators.messages import decode, decode_message_key, validate
from cardlake.schema import (
    IDENTITY_FIELDS,
    MESSAGE_SCHEMA,
    RECORD_SCHEMA,
    RECORD_FIELDS,
)
from cardlake.sources.topics import StartingPosition, Topic
from cardlake.streaming.runtime import (
    AVAILABLE_NOW_TRIGGER,
    Locations,
    StreamJob,
    Trigger,
    append_parquet,
    for_each_batch,
)
from cardlake.tables.keyed import KeyedTable
from cardlake.tables.merge import upsert_aggregates, insert_if_absent
from cardlake.tables.partitioning import partition_by_days
from cardlake.tables.table import Batch, Table

VALIDATED_TABLE = "validated_messages"


def start_message_quarantine(
    spark: SparkSession,
    topic: Topic,
    at: Locations,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    start_at: StartingPosition = "earliest",
) -> StreamJob:
    """Store valid messages decoded, and quarantine invalid ones with their raw payload and reason.

    Both are partitions of one table, so a message is parsed once and one commit covers both.
    The job's `read` returns the quarantined messages.
    """
    validated_df = validate(
        topic.stream(spark, at.checkpoint(VALIDATED_TABLE), start_at)
    )
    routed_df = validated_df.selectExpr(
        *(name for name in MESSAGE_SCHEMA.names if name != "message_value"),
        "IF(reason IS NULL, NULL, message_value) AS message_value",
        "reason",
        *(f"IF(reason IS NULL, {name}, NULL) AS {name}" for name in RECORD_FIELDS),
        "IF(reason IS NULL, 'passed', 'quarantined') AS status",
    )
    job = append_parquet(
        routed_df, at, VALIDATED_TABLE, trigger, partition_by=["status"]
    )

    def read_quarantined() -> DataFrame:
        return (
            job.read()
            .filter("status = 'quarantined'")
            .select(*MESSAGE_SCHEMA.names, "reason")
        )

    return StreamJob(job.streams, read_quarantined)


def read_valid_messages(spark: SparkSession, at: Locations) -> DataFrame:
    """Return the decoded messages that passed validation in `start_message_quarantine`."""
    schema = StructType([*MESSAGE_SCHEMA, *RECORD_SCHEMA]).add("status", "string")
    valid_df = (
        spark.read.schema(schema)
        .parquet(at.table(VALIDATED_TABLE))
        .filter("status = 'passed'")
    )
    return valid_df.withColumn("message_key", decode_message_key()).drop(
        "message_value", "status"
    )


def _partition_by_event_date(partition_days: int) -> str:
    return partition_by_days(f"unix_date({EVENT_DATE}) * {DAY}L", partition_days)


def start_resend_filter(
    spark: SparkSession,
    topic: Topic,
    at: Locations,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    start_at: StartingPosition = "earliest",
    partition_days: int = 1,
) -> StreamJob:
    """Deduplicate records, appending the first occurrence of each to `unique_records`.

    Batches are checked against the target table, so deduplication needs no time limit or state
    store. Duplicates share an event date, so only the batch's own date partitions are scanned.
    """
    table_name = "unique_records"
    table = Table(
        spark,
        at.table(table_name),
        RECORD_SCHEMA,
        _partition_by_event_date(partition_days),
    )
    records_df = decode(
        topic.stream(spark, at.checkpoint(table_name), start_at)
    ).select(*RECORD_FIELDS)

    def process_batch(batch_df: DataFrame, _: Batch) -> None:
        insert_if_absent(
            table, batch_df.filter(~all_null(*RECORD_FIELDS)).distinct(), RECORD_FIELDS
        )

    query = for_each_batch(
        records_df, process_batch, at.checkpoint(table_name), trigger
    )
    return StreamJob.of(query, table.read)


def start_current_transactions(
    deliveries: DataFrame,
    at: Locations,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    partition_days: int = 1,
) -> StreamJob:
    """Keep one row per transaction in `current_transactions`, with its latest fraud label.

    The latest delivery is decided by arrival time and then id, not by the order of reading.
    """
    table_name = "current_transactions"
    # A leading hash makes the key sort as fast as an integer. The fields still determine equality.
    key_columns = ("identity_hash", *IDENTITY_FIELDS)
    updates_df = deliveries.filter(~all_null(*IDENTITY_FIELDS)).select(
        F.hash(*IDENTITY_FIELDS).alias("identity_hash"),
        *IDENTITY_FIELDS,
        struct("kafka_timestamp", "delivery_id", "is_fraud").alias("latest"),
        col("kafka_timestamp").alias("first_seen"),
        lit(1).cast("long").alias("delivery_count"),
    )
    agg_exprs = [
        F.max("latest").alias("latest"),
        F.min("first_seen").alias("first_seen"),
        F.sum("delivery_count").alias("delivery_count"),
    ]
    partition_expr = _partition_by_event_date(partition_days)
    table = KeyedTable(
        updates_df.sparkSession,
        at.table(table_name),
        updates_df.schema,
        key_columns,
        partition_expr,
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        upsert_aggregates(
            table, batch_df.groupBy(*key_columns).agg(*agg_exprs), agg_exprs, batch
        )

    def read() -> DataFrame:
        return table.read().select(
            "latest.delivery_id",
            "latest.kafka_timestamp",
            *IDENTITY_FIELDS,
            "latest.is_fraud",
            "first_seen",
            "delivery_count",
        )

    return StreamJob.of(
        for_each_batch(updates_df, process_batch, at.checkpoint(table_name), trigger),
        read,
    )
