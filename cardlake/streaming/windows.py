"""Event-time aggregations over tumbling, sliding and session windows."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    timestamp_seconds,
    unix_seconds,
    when,
    window,
)

from cardlake.frames import cached
from cardlake.functions.calendar import MINUTE, event_time
from cardlake.functions.flags import all_non_empty, is_fraud
from cardlake.functions.money import ACTIVITY_COLUMNS, activity_aggregates, sum_columns
from cardlake.operators.joins import join_by_key, lookup, prefilter_by_batch_keys
from cardlake.storage.scratch import materialize
from cardlake.streaming.event_time import (
    partition_by_event_second,
    filter_on_time_events,
    get_partitions_in_range,
    filter_rejected_events,
)
from cardlake.streaming.runtime import (
    AVAILABLE_NOW_TRIGGER,
    Locations,
    StreamJob,
    Trigger,
    append_parquet,
    for_each_batch,
)
from cardlake.tables.keyed import KeyedTable, get_key_bucket_count
from cardlake.tables.merge import upsert_aggregates
from cardlake.tables.partitioning import partition_by_days, partition_by_hash
from cardlake.tables.table import Batch, Table

REJECTED_EVENTS_TABLE = "set_aside"

ALERT_WINDOW = 60 * MINUTE
ALERT_STEP = 15 * MINUTE
SESSION_GAP = 30 * MINUTE

_CITY_KEYS = ("merchant_city", "merchant_state")
_MERCHANT_KEYS = ("merchant_name", "merchant_city")
_PANE_KEYS = (*_MERCHANT_KEYS, "event_second")
_ALERT_MEASURES = ("transaction_count", "fraud_count", "fraud_amount")
_ALERT_SCHEMA = (
    "window_start TIMESTAMP, merchant_name STRING, merchant_city STRING, transaction_count LONG,"
    " fraud_count LONG, fraud_amount DOUBLE"
)


def aggregate_by_city_hour(events_df: DataFrame) -> DataFrame:
    """Aggregate volume, amount and fraud by city and hourly tumbling window of `event_second`."""
    hourly_df = events_df.groupBy(window(event_time(), "1 hour"), *_CITY_KEYS).agg(
        *activity_aggregates()
    )
    return hourly_df.selectExpr(
        "window.start AS window_start",
        "window.end AS window_end",
        *_CITY_KEYS,
        *ACTIVITY_COLUMNS,
    )


def start_city_hours(
    transactions: DataFrame,
    at: Locations,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    partition_days: int = 1,
) -> StreamJob:
    """Upsert hourly aggregates into `city_hours` and append rejected events to `set_aside`."""
    table_name = "city_hours"
    events_df = filter_on_time_events(transactions).select(
        "event_second", *_CITY_KEYS, "amount", "is_fraud"
    )
    table = KeyedTable(
        events_df.sparkSession,
        at.table(table_name),
        aggregate_by_city_hour(events_df).schema,
        ("window_start", *_CITY_KEYS),
        _partition_by_window_start(partition_days),
    )
    merge_exprs = [
        F.max("window_end").alias("window_end"),
        *sum_columns(*ACTIVITY_COLUMNS),
    ]

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        upsert_aggregates(table, aggregate_by_city_hour(batch_df), merge_exprs, batch)

    with append_parquet(
        filter_rejected_events(transactions), at, REJECTED_EVENTS_TABLE, trigger
    ).streams as streams:
        streams.add(
            for_each_batch(events_df, process_batch, at.checkpoint(table_name), trigger)
        )
    return StreamJob(streams, table.read)


def aggregate_merchant_panes(events_df: DataFrame) -> DataFrame:
    """Aggregate by merchant and 15-minute pane. The output `event_second` is the pane start."""
    pane_start = col("event_second") - pmod("event_second", lit(ALERT_STEP))
    return events_df.groupBy(*_MERCHANT_KEYS, pane_start.alias("event_second")).agg(
        count("*").alias("transaction_count"),
        count_if(is_fraud()).alias("fraud_count"),
        F.sum(when(is_fraud(), col("amount"))).alias("fraud_amount"),
    )


def find_fraud_windows(panes_df: DataFrame, min_frauds: int) -> DataFrame:
    """Find each merchant's sliding windows that reach `min_frauds`, using only panes with fraud."""
    sliding_window = window(
        event_time(), f"{ALERT_WINDOW} seconds", f"{ALERT_STEP} seconds"
    )
    return (
        panes_df.filter("fraud_count > 0")
        .groupBy(sliding_window, *_MERCHANT_KEYS)
        .agg(*sum_columns("fraud_count"))
        .filter(col("fraud_count") >= min_frauds)
        .selectExpr("window.start AS window_start", *_MERCHANT_KEYS)
    )


def aggregate_sliding_windows(windows_df: DataFrame, panes_df: DataFrame) -> DataFrame:
    """Sum the four panes in each one-hour sliding window, per merchant."""
    joined_df = join_by_key(panes_df, _explode_into_panes(windows_df), _PANE_KEYS)
    return joined_df.groupBy("window_start", *_MERCHANT_KEYS).agg(
        *sum_columns(*_ALERT_MEASURES)
    )


def _explode_into_panes(windows_df: DataFrame) -> DataFrame:
    start = unix_seconds("window_start")
    pane_starts = sequence(start, start + ALERT_WINDOW - ALERT_STEP, lit(ALERT_STEP))
    return windows_df.withColumn("event_second", explode(pane_starts))


def _partition_by_window_start(days: int) -> str:
    return partition_by_days("unix_seconds(window_start)", days)


def start_merchant_fraud_alerts(
    transactions: DataFrame,
    at: Locations,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    partition_days: int = 1,
    min_frauds: int = 3,
) -> StreamJob:
    """Upsert a `merchant_alerts` row per merchant and sliding window that reaches `min_frauds`.

    Each batch appends its pane aggregates to `merchant_steps`, and alerts are computed from that
    table, so a batch that fails between the two writes is completed on replay. Only windows that
    contain one of the batch's panes are recomputed. Counts only grow, so alerts are never retracted.
    """
    spark = transactions.sparkSession
    table_name = "merchant_alerts"
    events_df = filter_on_time_events(
        transactions.filter(all_non_empty("merchant_name"))
    )
    events_df = events_df.select(*_MERCHANT_KEYS, "event_second", "amount", "is_fraud")
    pane_partitioning = partition_by_event_second(partition_days)
    panes_table = Table(
        spark,
        at.table("merchant_steps"),
        aggregate_merchant_panes(events_df).schema,
        pane_partitioning,
    )
    alert_keys = ("window_start", *_MERCHANT_KEYS)
    alerts_table = KeyedTable(
        spark,
        at.table(table_name),
        _ALERT_SCHEMA,
        alert_keys,
        _partition_by_window_start(partition_days),
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        new_panes_df = materialize(aggregate_merchant_panes(batch_df))
        overlap_seconds = ALERT_WINDOW - ALERT_STEP
        panes_table.append(new_panes_df, batch)
        candidate_panes_df = panes_table.read(
            get_partitions_in_range(
                new_panes_df, partition_days, overlap_seconds, overlap_seconds
            )
        )
        candidate_panes_df = prefilter_by_batch_keys(
            candidate_panes_df, new_panes_df, _MERCHANT_KEYS
        )
        alert_panes_df = _explode_into_panes(
            find_fraud_windows(candidate_panes_df, min_frauds)
        )
        affected_windows_df = join_by_key(
            alert_panes_df, new_panes_df, _PANE_KEYS, "semi"
        )
        affected_windows_df = materialize(
            affected_windows_df.select(*alert_keys).distinct()
        )
        alerts_table.upsert(
            aggregate_sliding_windows(affected_windows_df, candidate_panes_df),
            check_keys=False,
        )
        panes_table.compact()

    return StreamJob.of(
        for_each_batch(events_df, process_batch, at.checkpoint(table_name), trigger),
        alerts_table.read,
    )


def build_partial_sessions(events_df: DataFrame) -> DataFrame:
    """Aggregate by user and 30-minute slot. A user's events in one slot always share a session."""
    slot = floor(col("event_second") / SESSION_GAP).alias("slot")
    return (
        events_df.groupBy("user_id", slot)
        .agg(
            timestamp_seconds(F.min("event_second")).alias("session_start"),
            timestamp_seconds(F.max("event_second")).alias("session_end"),
            *activity_aggregates(),
        )
        .drop("slot")
    )


def merge_sessions(sessions_df: DataFrame) -> DataFrame:
    """Merge each user's partial and stored sessions that overlap or are at most `SESSION_GAP` apart.

    Regardless of event volume, the window function processes at most 48 partial and 48 stored
    sessions per user per day.
    """
    user_window = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    max_previous_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_seconds = unix_seconds("session_start") - unix_seconds(max_previous_end)
    return (
        sessions_df.withColumn("opens", gap_seconds > SESSION_GAP)
        .withColumn("session", count_if("opens").over(user_window))
        .groupBy("user_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *sum_columns(*ACTIVITY_COLUMNS),
        )
        .drop("session")
    )


def start_user_sessions(
    transactions: DataFrame,
    at: Locations,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    partition_days: int = 1,
) -> StreamJob:
    """Upsert open and closed sessions into `user_sessions`. A late event may merge two sessions.

    The table is partitioned by session end and user hash bucket. Each batch is merged only with
    its users' stored sessions that are within `SESSION_GAP` of their event-time range, and
    rewrites only the affected partitions.
    """
    spark = transactions.sparkSession
    table_name = "user_sessions"
    events_df = filter_on_time_events(transactions.filter(all_non_empty("user_id")))
    events_df = events_df.select("user_id", "event_second", "amount", "is_fraud")
    end_partitioning = partition_by_days("unix_seconds(session_end)", partition_days)
    table = KeyedTable(
        spark,
        at.table(table_name),
        build_partial_sessions(events_df).schema,
        ("user_id", "session_end"),
        partition_by_hash(
            ["user_id"], get_key_bucket_count(spark), within=end_partitioning
        ),
    )

    def read_candidate_sessions(partials_df: DataFrame) -> DataFrame:
        bounds_df = partials_df.groupBy("user_id").agg(
            (F.min("session_start") - timedelta(seconds=SESSION_GAP)).alias("since"),
            (F.max("session_end") + timedelta(seconds=SESSION_GAP)).alias("until"),
        )
        min_period_expr = F.min(
            expr(partition_by_days("unix_seconds(since)", partition_days))
        )
        min_period, upper_bound = bounds_df.agg(
            min_period_expr, unix_seconds(F.max("until"))
        ).first()
        if min_period is None:
            return table.read(())
        # Session ends have no upper bound, but predicate pushdown on `session_start` skips Parquet files.
        stored_df = table.read(
            {
                p
                for p in table.partitions()
                if p // get_key_bucket_count(spark) >= min_period
            }
        )
        filtered_df = stored_df.filter(
            col("session_start") <= timestamp_seconds(lit(upper_bound))
        )
        joined_df = lookup(filtered_df, materialize(bounds_df), ["user_id"])
        return joined_df.filter("session_start <= until AND session_end >= since").drop(
            "since", "until"
        )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        partials_df = build_partial_sessions(batch_df)
        if not table.exists():
            table.append(merge_sessions(partials_df), batch)
        elif not table.has_applied(batch):
            with cached(partials_df):
                candidates_df = materialize(read_candidate_sessions(partials_df))
                merged_df = merge_sessions(candidates_df.unionByName(partials_df))
                table.upsert(
                    merged_df, batch, check_keys=False, deletions=candidates_df
                )

    query = for_each_batch(events_df, process_batch, at.checkpoint(table_name), trigger)
    return StreamJob.of(query, table.read)
