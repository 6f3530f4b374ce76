"""Streaming commands. By default, each processes the topic's backlog and then stops."""

from argparse import Namespace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from cardlake.analytics.gold import GOLD_AGGREGATIONS
from cardlake.cli.command import TABLES, TOPIC, Option, command
from cardlake.operators.enrich import to_bronze_rows
from cardlake.operators.messages import decode_deliveries
from cardlake.sources.text_folder import read_text_files
from cardlake.sources.topics import StartingPosition, open_topic
from cardlake.streaming import alerts, cleaning, csv_consumer, leaders, windows
from cardlake.streaming import gold as gold_streams
from cardlake.streaming.batch_log import BatchLog
from cardlake.streaming.bronze import BronzeIngest
from cardlake.streaming.medallion import MedallionApp
from cardlake.streaming.runtime import (
    AVAILABLE_NOW_TRIGGER,
    Locations,
    StreamJob,
    Trigger,
)
from cardlake.streaming.scoring import start_fraud_scoring
from cardlake.streaming.seeded_gold import SeededCityGold

MONITORS = {
    "current-transactions": cleaning.start_current_transactions,
    "city-hours": windows.start_city_hours,
    "merchant-alerts": windows.start_merchant_fraud_alerts,
    "sessions": windows.start_user_sessions,
    "bursts": alerts.start_card_bursts,
    "retries": alerts.start_retry_matching,
    "profile-alerts": alerts.start_profile_alerts,
    "leaderboard": leaders.start_city_leaderboard,
    "heavy-hitters": leaders.start_heavy_hitters,
}


def starting_position(text: str) -> StartingPosition:
    """Parse the --start value. Timestamps without a time zone are treated as UTC."""
    if text in ("earliest", "latest"):
        return text
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


_STREAM = (
    TOPIC,
    TABLES,
    Option("--checkpoints", "the folder for the streams' checkpoints"),
    Option(
        "--start",
        "where to begin without a checkpoint: earliest, latest or an ISO time (UTC by default)",
        type=starting_position,
        default="earliest",
    ),
)
_CONTINUOUS = Option(
    "--continuous", "keep running after the backlog", action="store_true"
)
_EVERY = Option(
    "--every", "keep running, a batch every so many seconds", type=int, default=None
)
_FORMAT = Option(
    "--format", "the table format", choices=("parquet", "delta"), default="parquet"
)
_POSITIONS = Option(
    "--positions", "keep partition and offset in bronze", action="store_true"
)


def _locations(args: Namespace) -> Locations:
    return Locations(args.tables, args.checkpoints)


def _build_bronze_ingest(spark: SparkSession, args: Namespace) -> BronzeIngest:
    topic = open_topic(args.topic)
    return BronzeIngest(
        spark, topic, _locations(args), args.start, args.format, args.positions
    )


def _read_message_stream(
    spark: SparkSession, args: Namespace, job_name: str
) -> DataFrame:
    start_position_path = _locations(args).checkpoint(f"start/{job_name}")
    return open_topic(args.topic).stream(spark, start_position_path, args.start)


def _await_termination(job: StreamJob, trigger: Trigger) -> None:
    if trigger.drains:
        job.streams.await_all()
    else:
        job.streams.await_any()


@command(*_STREAM, _CONTINUOUS, _FORMAT, _POSITIONS)
def bronze(spark: SparkSession, args: Namespace) -> None:
    """Decode and enrich the messages, and append them to the bronze table."""
    _build_bronze_ingest(spark, args).run(args.continuous)


@command(
    *_STREAM,
    _CONTINUOUS,
    _FORMAT,
    _POSITIONS,
    Option(
        "--estimate-distinct",
        "add estimated distinct counts to gold",
        action="store_true",
    ),
    Option(
        "--batch-log", "record every batch in the table batch_log", action="store_true"
    ),
)
def medallion(spark: SparkSession, args: Namespace) -> None:
    """Run the full pipeline: messages into bronze, and bronze into the six gold tables."""
    batch_log = (
        BatchLog(spark, _locations(args).table("batch_log")) if args.batch_log else None
    )
    MedallionApp(
        _build_bronze_ingest(spark, args), args.estimate_distinct, batch_log
    ).run(args.continuous)


@command(
    Option("analysis", "the table to keep", choices=GOLD_AGGREGATIONS),
    *_STREAM,
    _EVERY,
    _FORMAT,
    Option(
        "--append",
        "append changed totals instead of upserting them",
        action="store_true",
    ),
)
def gold(spark: SparkSession, args: Namespace) -> None:
    """Maintain one gold table directly from the topic."""
    start_stream = (
        gold_streams.start_gold_history
        if args.append
        else gold_streams.start_gold_table
    )
    bronze_df = to_bronze_rows(_read_message_stream(spark, args, args.analysis))
    trigger = Trigger(args.every)
    job = start_stream(
        bronze_df,
        GOLD_AGGREGATIONS[args.analysis],
        _locations(args),
        trigger,
        table_format=args.format,
    )
    _await_termination(job, trigger)


@command(
    Option("--csv", "the historical CSV files: a path or pattern"), *_STREAM, _EVERY
)
def gold_from_history(spark: SparkSession, args: Namespace) -> None:
    """Seed the city table from historical CSV files, then update it from the topic."""
    city_gold = SeededCityGold(spark, _locations(args))
    trigger = Trigger(args.every)
    if not city_gold.has_history():
        city_gold.load_history(read_text_files(spark, args.csv).all_lines())
    _await_termination(
        city_gold.start(open_topic(args.topic), trigger, args.start), trigger
    )


@command(
    *_STREAM,
    _CONTINUOUS,
    Option("--console", "also print the rows", action="store_true"),
)
def consume(spark: SparkSession, args: Namespace) -> None:
    """Decode and enrich the messages, and append them to a folder of CSV part files."""
    trigger = (
        csv_consumer.PROCESSING_TIME_TRIGGER
        if args.continuous
        else AVAILABLE_NOW_TRIGGER
    )
    job = csv_consumer.start_csv_consumer(
        spark,
        open_topic(args.topic),
        _locations(args),
        trigger,
        args.start,
        args.console,
    )
    _await_termination(job, trigger)


@command(*_STREAM, _EVERY)
def quarantine(spark: SparkSession, args: Namespace) -> None:
    """Decode and store valid messages, and quarantine invalid ones with a rejection reason."""
    topic = open_topic(args.topic)
    locations = _locations(args)
    trigger = Trigger(args.every)
    _await_termination(
        cleaning.start_message_quarantine(spark, topic, locations, trigger, args.start),
        trigger,
    )


@command(*_STREAM, _EVERY)
def drop_resent(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate resent messages, storing each distinct record once."""
    topic = open_topic(args.topic)
    locations = _locations(args)
    trigger = Trigger(args.every)
    _await_termination(
        cleaning.start_resend_filter(spark, topic, locations, trigger, args.start),
        trigger,
    )


@command(Option("monitor", "what to keep current", choices=MONITORS), *_STREAM, _EVERY)
def monitor(spark: SparkSession, args: Namespace) -> None:
    """Maintain windowed aggregates, sessions, alerts or leaderboards from the topic."""
    decoded_df = decode_deliveries(_read_message_stream(spark, args, args.monitor))
    trigger = Trigger(args.every)
    _await_termination(
        MONITORS[args.monitor](decoded_df, _locations(args), trigger), trigger
    )


@command(Option("--model", "a model saved by the train command"), *_STREAM, _EVERY)
def score(spark: SparkSession, args: Namespace) -> None:
    """Append a fraud score for every message."""
    topic = open_topic(args.topic)
    locations = _locations(args)
    trigger = Trigger(args.every)
    _await_termination(
        start_fraud_scoring(spark, topic, args.model, locations, trigger, args.start),
        trigger,
    )


COMMANDS = (
    medallion,
    bronze,
    gold,
    gold_from_history,
    consume,
    quarantine,
    drop_resent,
    monitor,
    score,
)
