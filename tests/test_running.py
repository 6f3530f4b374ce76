"""Test the streaming query lifecycle: startup, continuous execution, failure and shutdown."""

import time
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from cardlake.analytics.gold import GOLD_AGGREGATIONS, FRAUD_PATTERNS
from cardlake.schema import BRONZE_SCHEMA, MESSAGE_SCHEMA
from cardlake.sources.file_streams import BatchLimit
from cardlake.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_rows,
    to_kafka_rows,
    open_topic,
)
from cardlake.streaming.batch_log import BatchLog
from cardlake.streaming.bronze import BronzeIngest
from cardlake.streaming.csv_consumer import start_csv_consumer
from cardlake.streaming.gold import start_gold_table
from cardlake.streaming.medallion import MedallionApp
from cardlake.streaming.runtime import Trigger
from cardlake.tables.keyed import KeyedTable
from cardlake.tables.stored import open_table
from tests.comparing import assert_same_rows, collect_rows
from tests.made_up import (
    ARRIVAL_TIMESTAMP,
    create_df,
    make_message_rows,
    record,
    write_parquet,
)


@pytest.fixture
def topic(tmp_path) -> FolderTopic:
    (tmp_path / "topic").mkdir()
    return FolderTopic(str(tmp_path / "topic"), BatchLimit(files=1))


def publish_message(
    topic: FolderTopic, offset: int, payload: dict | None = None, **overrides
) -> None:
    rows = [row | overrides for row in make_message_rows([payload or record()], offset)]
    write_parquet(Path(topic.path, f"{offset}.parquet"), rows, MESSAGE_SCHEMA)


def get_ingested_offsets(ingest: BronzeIngest) -> list[int]:
    ingest.run()
    return sorted(
        offset for (offset,) in collect_rows(ingest.read().select("kafka_offset"))
    )


def test_bronze_table_exists_before_first_message(spark, topic, at):
    ingest = BronzeIngest(spark, topic, at)
    assert MedallionApp(ingest).run().isEmpty()
    assert ingest.read().columns == BRONZE_SCHEMA.names and ingest.read().isEmpty()
    publish_message(topic, 0)
    assert MedallionApp(ingest).run().count() == len(GOLD_AGGREGATIONS) - 1


def test_latest_skips_backlog_and_checkpoint_overrides_starting_offsets(
    spark, topic, at
):
    publish_message(topic, 5)
    assert (
        get_ingested_offsets(
            BronzeIngest(spark, topic, at, "latest", keep_positions=True)
        )
        == []
    )
    publish_message(topic, 6)
    assert get_ingested_offsets(
        BronzeIngest(spark, topic, at, "latest", keep_positions=True)
    ) == [6]
    publish_message(topic, 1, kafka_partition=3)
    assert get_ingested_offsets(
        BronzeIngest(spark, topic, at, "earliest", keep_positions=True)
    ) == [1, 6]


def test_starting_timestamp_resolves_offsets_instead_of_filtering_messages(
    spark, topic, at
):
    before_start = {"kafka_timestamp": ARRIVAL_TIMESTAMP - timedelta(microseconds=1)}
    publish_message(topic, 1, **before_start)
    publish_message(topic, 5)
    publish_message(topic, 900, **before_start)
    publish_message(topic, 7, kafka_partition=1, **before_start)
    assert get_ingested_offsets(
        BronzeIngest(spark, topic, at, ARRIVAL_TIMESTAMP, keep_positions=True)
    ) == [5, 900]


def test_gold_table_is_created_on_first_non_empty_batch(spark, topic, at):
    ingest = BronzeIngest(spark, topic, at)

    def process_available() -> None:
        ingest.run()
        start_gold_table(ingest.read_stream(), FRAUD_PATTERNS, at).result()

    publish_message(topic, 0)
    process_available()
    with pytest.raises(FileNotFoundError):
        open_table(spark, at.table("gold/fraud_patterns"))
    publish_message(topic, 1, record(is_fraud="Yes"))
    process_available()
    (row,) = open_table(spark, at.table("gold/fraud_patterns")).read().collect()
    assert row.fraud_count == 1 and row.analysis_timestamp is not None


def test_running_app_processes_new_messages_and_stops_all_queries_together(
    spark, topic, at
):
    publish_message(topic, 0)
    job = MedallionApp(BronzeIngest(spark, topic, at)).start(Trigger(1), Trigger(1))
    with job.streams:
        assert len(spark.streams.active) == 1 + len(GOLD_AGGREGATIONS)
        publish_message(topic, 1)
        deadline = time.monotonic() + 120
        while (
            job.read().filter("transaction_count = 2").count()
            < len(GOLD_AGGREGATIONS) - 1
        ):
            assert time.monotonic() < deadline
            time.sleep(0.5)
        job.streams.queries[2].stop()
        job.streams.await_any()
    assert not spark.streams.active


def test_failed_write_stops_all_queries_is_logged_and_is_retried_on_restart(
    spark, topic, at, monkeypatch
):
    batch_log = BatchLog(spark, at.table("batch_log"))
    original_upsert = KeyedTable.upsert
    app = MedallionApp(BronzeIngest(spark, topic, at), log=batch_log)

    def failing_upsert(table, *args, **kwargs):
        if table.path.endswith("user_behavior"):
            raise OSError("disk full")
        return original_upsert(table, *args, **kwargs)

    publish_message(topic, 0)
    app.run()
    publish_message(topic, 1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk full"
    ):
        patch.setattr(KeyedTable, "upsert", failing_upsert)
        app.run(continuous=True)
    assert not spark.streams.active

    assert {row.transaction_count for row in app.run().collect()} == {2}
    log_df = (
        batch_log.read().filter("stream_name RLIKE 'bronze|user'").drop("logged_at")
    )
    assert_same_rows(
        log_df,
        [
            ("bronze/transactions", 0, "created", 1, None),
            ("bronze/transactions", 1, "appended", 1, None),
            ("gold/user_behavior", 0, "created", 1, None),
            ("gold/user_behavior", 1, "failed", 0, "disk full"),
            ("gold/user_behavior", 1, "merged", 1, None),
        ],
    )


def test_csv_consumer_also_writes_to_console_sink(spark, topic, at):
    publish_message(topic, 0)
    job = start_csv_consumer(spark, topic, at, console=True)
    assert job.result().count() == 1
    file_progress, console_progress = (
        query.lastProgress for query in job.streams.queries
    )
    assert "Console" in console_progress.sink.description
    assert file_progress.numInputRows == console_progress.numInputRows == 1


def test_csv_consumer_stops_when_either_query_terminates(spark, topic, at):
    streams = start_csv_consumer(spark, topic, at, Trigger(1), console=True).streams
    streams.queries[1].stop()
    streams.await_any()
    assert not spark.streams.active


def test_starting_stream_preserves_session_config(spark, topic, at):
    original_conf = spark.conf.getAll
    BronzeIngest(spark, topic, at).run()
    assert spark.conf.getAll == original_conf


def test_kafka_options():
    topic = open_topic("kafka://one:9092,two:9092/payments")
    assert topic == KafkaTopic("one:9092,two:9092", "payments")
    assert topic.reader_options("latest") == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "payments",
        "startingOffsets": "latest",
        "maxRecordsPerPartition": "500000",
        "maxOffsetsPerTrigger": "1000000000",
    }
    timestamp_options = topic.reader_options(datetime(2024, 3, 1, tzinfo=UTC))
    assert timestamp_options["startingTimestamp"] == "1709251200000"
    assert (
        topic.writer_options().items()
        >= {"topic": "payments", "kafka.acks": "all"}.items()
    )
    with pytest.raises(ValueError):
        topic.reader_options(datetime(2024, 3, 1))
    with pytest.raises(ValueError):
        open_topic("kafka://one:9092")


def test_kafka_url_options_propagate_to_reader_and_writer():
    topic = open_topic(
        "kafka://one:9093/payments?kafka.security.protocol=SSL&kafka.linger.ms=50"
    )
    assert topic.reader_options("earliest")["kafka.security.protocol"] == "SSL"
    assert topic.writer_options()["kafka.linger.ms"] == "50"


def test_kafka_row_conversion(spark):
    incoming_df = create_df(
        spark,
        [(b"k", b"v", "payments", 3, 17, ARRIVAL_TIMESTAMP)],
        "key BINARY, value BINARY, topic STRING, partition INT, offset LONG, timestamp TIMESTAMP",
    )
    assert from_kafka_rows(incoming_df).schema == MESSAGE_SCHEMA
    assert collect_rows(from_kafka_rows(incoming_df).drop("kafka_timestamp")) == [
        (17, 3, b"k", b"v")
    ]

    outgoing_df = create_df(
        spark,
        [("f", sequence, b"u1", bytes([sequence])) for sequence in range(50)],
        "file_name STRING, sequence LONG, message_key BINARY, message_value BINARY",
    )
    kafka_rows = collect_rows(to_kafka_rows(outgoing_df.repartition(4)))
    assert kafka_rows == [(b"u1", bytes([sequence])) for sequence in range(50)]
