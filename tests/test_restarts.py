"""Test that streams match their single-batch results across micro-batches, restarts and replays."""

from collections.abc import Callable
from datetime import date
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from cardlake.analytics.gold import MERCHANT_PERFORMANCE, USER_BEHAVIOR
from cardlake.functions.calendar import arrived_before
from cardlake.operators.enrich import enrich
from cardlake.plans.workspace import drop_run_timestamps
from cardlake.schema import DELIVERY_SCHEMA, MESSAGE_SCHEMA, MESSAGE_POSITION_COLUMNS
from cardlake.sources.dataset import Dataset
from cardlake.sources.file_streams import read_parquet_stream
from cardlake.sources.topics import FolderTopic
from cardlake.streaming import alerts, cleaning, leaders, windows
from cardlake.streaming.bronze import BronzeIngest
from cardlake.streaming.csv_consumer import start_csv_consumer
from cardlake.streaming.gold import start_gold_history, start_gold_table
from cardlake.streaming.medallion import MedallionApp
from cardlake.streaming.seeded_gold import SeededCityGold
from cardlake.tables.table import Table
from tests import awkward
from tests.comparing import assert_matches_plan_sql
from tests.feeding import run_stream_with_restarts
from tests.made_up import make_delivery_rows, record, write_parquet

WEEKLY_PARTITIONING = {"partition_days": 7}

TRANSACTION_STREAMS = {
    "current_transactions_upsert": partial(
        cleaning.start_current_transactions, **WEEKLY_PARTITIONING
    ),
    "stream_city_hour_windows": partial(
        windows.start_city_hours, **WEEKLY_PARTITIONING
    ),
    "stream_merchant_fraud_alerts": windows.start_merchant_fraud_alerts,
    "stream_user_sessions": windows.start_user_sessions,
    "stream_card_bursts": alerts.start_card_bursts,
    "stream_error_retry_match": alerts.start_retry_matching,
    "stream_city_leaderboard": leaders.start_city_leaderboard,
    "gold_merchant_performance_stream": (
        lambda df, at: start_gold_table(enrich(df), MERCHANT_PERFORMANCE, at)
    ),
}


@pytest.fixture
def feed_transactions(spark, tmp_path, at):
    def feed(run_stream: Callable[[DataFrame], DataFrame]) -> DataFrame:
        input_dir = tmp_path / "input"

        def process_available() -> DataFrame:
            return run_stream(
                read_parquet_stream(spark, str(input_dir), DELIVERY_SCHEMA)
            )

        return run_stream_with_restarts(
            awkward.transaction_rows(),
            DELIVERY_SCHEMA,
            input_dir,
            at,
            process_available,
        )

    return feed


@pytest.fixture
def feed_messages(tmp_path, at):
    def feed(run_stream: Callable[[FolderTopic], DataFrame]) -> DataFrame:
        topic_dir = tmp_path / "topic"
        process_available = partial(run_stream, FolderTopic(str(topic_dir)))
        return run_stream_with_restarts(
            awkward.topic_rows(), MESSAGE_SCHEMA, topic_dir, at, process_available
        )

    return feed


@pytest.mark.parametrize(
    ("plan", "second_table"),
    [
        ("stream_merchant_fraud_alerts", "merchant_alerts"),
        ("stream_card_bursts", "card_uses"),
        ("stream_error_retry_match", "failures"),
        ("stream_city_leaderboard", "city_leaderboard"),
    ],
)
def test_failure_between_table_writes_loses_no_data(
    feed_transactions, at, awkward_data, monkeypatch, plan, second_table
):
    original_write = Table._write

    def failing_write(table, *args):
        if table.path.endswith(second_table):
            raise OSError("disk full")
        return original_write(table, *args)

    def fail_then_resume(df: DataFrame) -> DataFrame:
        with monkeypatch.context() as patch:
            patch.setattr(Table, "_write", failing_write)
            with pytest.raises(StreamingQueryException, match="disk full"):
                TRANSACTION_STREAMS[plan](df, at).result()
        return TRANSACTION_STREAMS[plan](df, at).result()

    assert_matches_plan_sql(feed_transactions(fail_then_resume), awkward_data, plan)


def test_refund_restores_merchant_absent_from_batch_to_leaderboard(spark, tmp_path, at):
    input_dir = tmp_path / "input"
    batches = [
        ({"a": 30.0, "b": 20.0, "c": 10.0}, "ab"),
        ({"c": 15.0}, "ac"),
        ({"a": -15.0}, "cb"),
    ]
    for batch_id, (sales, expected) in enumerate(batches):
        records = (
            record(merchant_name=name, amount=amount) for name, amount in sales.items()
        )
        write_parquet(
            input_dir / f"{batch_id}.parquet",
            make_delivery_rows(records),
            DELIVERY_SCHEMA,
        )
        stream_df = read_parquet_stream(spark, str(input_dir), DELIVERY_SCHEMA)
        leaderboard_df = (
            leaders.start_city_leaderboard(stream_df, at, places=2)
            .result()
            .orderBy("place")
        )
        assert (
            "".join(row.merchant_name for row in leaderboard_df.collect()) == expected
        )


def test_aggregated_and_rejected_counts_sum_to_input_count(spark, at, awkward_data):
    dataset = Dataset(spark, awkward_data)
    hourly_df = windows.start_city_hours(
        dataset.transaction_stream(), at, **WEEKLY_PARTITIONING
    ).result()
    rejected_df = spark.read.parquet(at.table(windows.REJECTED_EVENTS_TABLE))
    rejected_counts = dict(rejected_df.groupBy("reason").count().collect())
    aggregated_count = hourly_df.agg(F.sum("transaction_count")).first()[0]
    assert set(rejected_counts) == {"bad_event_time", "late", "early"}
    assert (
        aggregated_count + sum(rejected_counts.values())
        == dataset.transactions().count()
    )


def test_profile_alerts(spark, feed_transactions, at, awkward_data):
    is_history = arrived_before(date(2024, 4, 1))
    history_df = Dataset(spark, awkward_data).transactions().filter(is_history)
    alerts.UserProfiles(spark, at.tables).rebuild(history_df)
    result_df = feed_transactions(
        lambda df: alerts.start_profile_alerts(df.filter(~is_history), at).result()
    )
    assert_matches_plan_sql(result_df, awkward_data, "stream_profile_alerts")


def test_medallion(spark, feed_messages, tmp_path, at, awkward_data):
    gold_df = feed_messages(
        lambda topic: MedallionApp(BronzeIngest(spark, topic, at)).run()
    )
    bronze_df = BronzeIngest(spark, FolderTopic(str(tmp_path / "topic")), at).read()
    assert_matches_plan_sql(gold_df, awkward_data, "medallion_app")
    assert_matches_plan_sql(
        drop_run_timestamps(bronze_df), awkward_data, "bronze_ingest_stream"
    )


def test_csv_consumer(spark, feed_messages, at, awkward_data):
    result_df = feed_messages(
        lambda topic: start_csv_consumer(spark, topic, at).result()
    )
    assert_matches_plan_sql(
        drop_run_timestamps(result_df), awkward_data, "csv_consumer_stream"
    )


def test_resend_filter(spark, feed_messages, at, awkward_data):
    start_filter = partial(
        cleaning.start_resend_filter, spark, at=at, **WEEKLY_PARTITIONING
    )
    result_df = feed_messages(lambda topic: start_filter(topic).result())
    assert_matches_plan_sql(result_df, awkward_data, "stream_drop_resent_messages")


def test_quarantine(spark, feed_messages, at, awkward_data):
    quarantined_df = feed_messages(
        lambda topic: cleaning.start_message_quarantine(spark, topic, at).result()
    )
    sizes_df = quarantined_df.select(
        *MESSAGE_POSITION_COLUMNS,
        "reason",
        length("message_value").alias("value_bytes"),
    )
    input_df = Dataset(spark, awkward_data).messages()
    assert_matches_plan_sql(sizes_df, awkward_data, "message_quarantine")
    assert quarantined_df.drop("reason").exceptAll(input_df).isEmpty()
    valid_df = cleaning.read_valid_messages(spark, at).filter("amount IS NOT NULL")
    assert valid_df.count() + quarantined_df.count() == input_df.count()


def test_history_is_counted_once(spark, feed_messages, at, awkward_data):
    def run_stream(topic: FolderTopic) -> DataFrame:
        city_gold = SeededCityGold(spark, at)
        city_gold.load_history(Dataset(spark, awkward_data).source_lines())
        return city_gold.start(topic).result()

    assert_matches_plan_sql(
        feed_messages(run_stream), awkward_data, "gold_from_files_and_topic"
    )
