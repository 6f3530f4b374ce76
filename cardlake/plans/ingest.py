"""Plans that ingest transactions: CSV files to the topic or a table, and messages to bronze."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from cardlake.jobs.csv_load import CsvLoader
from cardlake.jobs.monthly_bronze import MonthlyBronze
from cardlake.jobs.publish import publish_source_files, find_rejected_files
from cardlake.jobs.restore import BronzeRestore
from cardlake.operators.enrich import enrich
from cardlake.operators.messages import decode
from cardlake.plans.workspace import (
    HISTORY_PARTITION_DAYS,
    run_time_partitioned_stream,
    create_run_locations,
    drop_run_timestamps,
)
from cardlake.schema import MESSAGE_POSITION_COLUMNS
from cardlake.sources.dataset import Dataset
from cardlake.sources.source_csv import SOURCE_FIELDS
from cardlake.sources.topics import FolderTopic, StartingPosition
from cardlake.storage.scratch import new_work_folder
from cardlake.streaming import cleaning
from cardlake.streaming.bronze import BronzeIngest


def publish_csv_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the source files as keyed JSON messages, and read the messages back."""
    locations = create_run_locations(spark, "publish")
    topic = FolderTopic(locations.table("topic"))
    publish_source_files(
        Dataset(spark, data_dir).source_lines(), topic, locations.table("reports")
    )
    return decode(topic.read(spark)).select("message_key", *SOURCE_FIELDS, "source")


def refused_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source files rejected for publishing, each with its first validation error."""
    return find_rejected_files(Dataset(spark, data_dir).source_lines())


def csv_load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the source files with row-level validation and return the outcome of each line."""
    loader = CsvLoader(spark, new_work_folder(spark, "csv_load"))
    loader.load(Dataset(spark, data_dir).source_lines())
    return loader.outcomes()


def enriched_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored transactions with their derived columns."""
    return drop_run_timestamps(enrich(Dataset(spark, data_dir).transactions()))


def bronze_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all available messages from the topic and return the bronze table."""
    ingest = BronzeIngest(
        spark, Dataset(spark, data_dir).topic(), create_run_locations(spark, "bronze")
    )
    ingest.run()
    return drop_run_timestamps(ingest.read())


def replay_topic_from_time(
    spark: SparkSession,
    data_dir: str,
    start: StartingPosition = datetime(2024, 3, 1, tzinfo=UTC),
) -> DataFrame:
    """Replay the topic from `start` and return bronze rows with their partitions and offsets."""
    topic = Dataset(spark, data_dir).topic()
    locations = create_run_locations(spark, "replay")
    ingest = BronzeIngest(spark, topic, locations, start, keep_positions=True)
    ingest.run()
    return drop_run_timestamps(ingest.read())


def bronze_backfill(
    spark: SparkSession, data_dir: str, reload_month: date = date(2024, 1, 1)
) -> DataFrame:
    """Return bronze partitioned by arrival month, after a full load and a one-month backfill."""
    transactions = Dataset(spark, data_dir).transactions()
    bronze = MonthlyBronze(spark, new_work_folder(spark, "monthly_bronze"))
    bronze.load(transactions)
    bronze.load(transactions, months=[reload_month])
    return drop_run_timestamps(bronze.read())


def bronze_restore_from_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore bronze from the consumer's committed part files, with each row's file and line."""
    data = Dataset(spark, data_dir)
    restore_job = BronzeRestore(spark, new_work_folder(spark, "bronze"))
    restore_job.restore(data.export_lines(), data.commit_log())
    return drop_run_timestamps(restore_job.accepted.read())


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined messages with their validation failure reasons and payload sizes."""
    topic = Dataset(spark, data_dir).topic()
    locations = create_run_locations(spark, "quarantine")
    quarantined_df = cleaning.start_message_quarantine(spark, topic, locations).result()
    return quarantined_df.select(
        *MESSAGE_POSITION_COLUMNS,
        "reason",
        length("message_value").alias("value_bytes")
    )


def stream_drop_resent_messages(
    spark: SparkSession, data_dir: str, partition_days: int = HISTORY_PARTITION_DAYS
) -> DataFrame:
    """Deduplicate the topic's records by dropping redelivered messages."""
    topic = Dataset(spark, data_dir).topic()
    locations = create_run_locations(spark, "unique_records")
    return cleaning.start_resend_filter(
        spark, topic, locations, partition_days=partition_days
    ).result()


def current_transactions_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert one row per transaction, with the fraud label from its latest delivery."""
    return run_time_partitioned_stream(
        cleaning.start_current_transactions, Dataset(spark, data_dir)
    )
