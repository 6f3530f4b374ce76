"""Transaction alert streams: card bursts, failed transaction retries and profile anomalies."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lead,
    lit,
    timestamp_seconds,
    when,
)

from cardlake.frames import cached
from cardlake.functions.calendar import MINUTE, event_time
from cardlake.functions.flags import all_non_empty, has_error
from cardlake.operators.joins import HotKeys, lookup, prefilter_by_batch_keys
from cardlake.operators.ordered import (
    BLOCK_COLUMN,
    is_in_original_block,
    with_overlapping_time_blocks,
    asof_join,
    cumulative_window,
)
from cardlake.streaming.event_time import (
    partition_by_event_second,
    filter_on_time_events,
    get_partitions_in_range,
)
from cardlake.streaming.runtime import (
    AVAILABLE_NOW_TRIGGER,
    Locations,
    StreamJob,
    Trigger,
    for_each_batch,
)
from cardlake.tables.keyed import KeyedTable
from cardlake.tables.table import Batch, Table

BURST_SPAN, BURST_USES = 10 * MINUTE, 3
RETRY_WAIT = 5 * MINUTE

_CARD_USE_KEYS = ("card_number", "event_second")
_ATTEMPT_KEYS = ("card_number", "merchant_name", "amount")


def detect_bursts(uses_df: DataFrame) -> DataFrame:
    """Return the distinct card uses that end a burst containing at least one `is_new` use."""
    partition_cols = ("card_number", BLOCK_COLUMN)
    running_window = cumulative_window(partition_cols, 0)
    pre_burst_window = cumulative_window(partition_cols, BURST_SPAN + 1)
    event_second = col("event_second")
    next_second = lead(event_second).over(
        Window.partitionBy(*partition_cols).orderBy(event_second)
    )
    # The burst starts at the use following the last one before the burst window.
    burst_start = coalesce(
        F.max("following").over(pre_burst_window),
        F.min(event_second).over(running_window),
    )
    last_new_second = F.max(when(col("is_new"), event_second)).over(running_window)
    return (
        with_overlapping_time_blocks(uses_df, BURST_SPAN)
        .withColumn("following", next_second)
        .withColumns(
            {
                "use_count": count("*").over(running_window)
                - count("*").over(pre_burst_window),
                "burst_start": timestamp_seconds(burst_start),
                "changed": last_new_second >= event_second - BURST_SPAN,
            }
        )
        .filter(
            is_in_original_block() & col("changed") & (col("use_count") >= BURST_USES)
        )
        .select(*_CARD_USE_KEYS, "use_count", "burst_start")
    )


def start_card_bursts(
    transactions: DataFrame,
    at: Locations,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    partition_days: int = 1,
) -> StreamJob:
    """Upsert an alert into `card_bursts` for each third or later use of a card in ten minutes.

    History is stored in `card_uses`, so bursts are detected across batches and restarts, and an
    out-of-order use updates subsequent alerts. Redelivered records are deduplicated.
    """
    spark = transactions.sparkSession
    table_name = "card_bursts"
    events_df = filter_on_time_events(
        transactions.filter(all_non_empty("card_number"))
    ).select(*_CARD_USE_KEYS)
    partition_expr = partition_by_event_second(partition_days)
    uses_table = Table(spark, at.table("card_uses"), events_df.schema, partition_expr)
    alert_schema = (
        "card_number STRING, event_second LONG, use_count LONG, burst_start TIMESTAMP"
    )
    alerts_table = KeyedTable(
        spark, at.table(table_name), alert_schema, _CARD_USE_KEYS, partition_expr
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        if uses_table.has_applied(batch):
            return
        with cached(batch_df.distinct()) as new_uses_df:
            uses_df = new_uses_df.withColumn("is_new", lit(True))
            if uses_table.exists():
                partitions = get_partitions_in_range(
                    new_uses_df, partition_days, BURST_SPAN, BURST_SPAN
                )
                history_df = uses_table.read(partitions).withColumn(
                    "is_new", lit(False)
                )
                cards_df = new_uses_df.select("card_number").distinct()
                combined_df = lookup(
                    history_df, cards_df, ["card_number"], "semi"
                ).unionByName(uses_df)
                uses_df = combined_df.groupBy(*_CARD_USE_KEYS).agg(
                    bool_and("is_new").alias("is_new")
                )
            alerts_table.upsert(detect_bursts(uses_df), check_keys=False)
            uses_table.append(new_uses_df, batch)
        uses_table.compact()

    def read() -> DataFrame:
        return alerts_table.read().select(
            "card_number", event_time(), "use_count", "burst_start"
        )

    return StreamJob.of(
        for_each_batch(events_df, process_batch, at.checkpoint(table_name), trigger),
        read,
    )


def start_retry_matching(
    transactions: DataFrame,
    at: Locations,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    partition_days: int = 1,
) -> StreamJob:
    """Upsert each failed transaction into `failures`, with its successful retry if there is one.

    A retry has the same card, merchant and amount and occurs within five minutes. Either side may
    arrive first, so successes are stored in `successes`, and a stored failure is rematched
    when a success with the same join key arrives.
    """
    spark = transactions.sparkSession
    table_name = "failures"
    success_columns = ["delivery_id", *_ATTEMPT_KEYS, "event_second"]
    is_retry_candidate = (
        all_non_empty("card_number", "merchant_name")
        & isnotnull("amount")
        & ~has_error()
    )
    events_df = filter_on_time_events(
        transactions.filter(has_error() | is_retry_candidate)
    )
    events_df = events_df.select(*success_columns, "errors")

    partition_expr = partition_by_event_second(partition_days)
    successes_table = Table(
        spark,
        at.table("successes"),
        events_df.select(*success_columns).schema,
        partition_expr,
    )
    null_match_columns = dict.fromkeys(
        ("match_id", "match_second"), lit(None).cast("long")
    )
    schema = events_df.withColumns(null_match_columns).schema
    key_columns = ("delivery_id", "event_second")
    failures_table = KeyedTable(
        spark, at.table(table_name), schema, key_columns, partition_expr
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        if failures_table.has_applied(batch):
            return
        with cached(batch_df):
            failed_df, succeeded_df = batch_df.filter(has_error()), batch_df.filter(
                ~has_error()
            )
            successes_table.append(succeeded_df.select(*success_columns), batch)
            partitions = get_partitions_in_range(
                batch_df, partition_days, before=RETRY_WAIT
            )
            if failures_table.exists():
                history_df = failures_table.read(partitions).select(*events_df.columns)
                rematch_df = lookup(
                    history_df,
                    succeeded_df.select(*_ATTEMPT_KEYS).distinct(),
                    _ATTEMPT_KEYS,
                    "semi",
                )
                failed_df = rematch_df.unionByName(failed_df).distinct()
            candidates_df = successes_table.read(
                partitions | {partition + 1 for partition in partitions}
            )
            matched_df = asof_join(
                failed_df, candidates_df, _ATTEMPT_KEYS, RETRY_WAIT, forward=True
            )
            failures_table.upsert(matched_df, batch, check_keys=False)
        successes_table.compact()

    def read() -> DataFrame:
        return failures_table.read().select(
            "delivery_id",
            "card_number",
            "errors",
            event_time(),
            col("match_id").alias("retry_delivery_id"),
            (col("match_second") - col("event_second")).alias("retry_seconds"),
        )

    return StreamJob.of(
        for_each_batch(events_df, process_batch, at.checkpoint(table_name), trigger),
        read,
    )


class UserProfiles:
    """Per-user profile tables: one row per visited city, and the maximum transaction amount."""

    def __init__(self, spark: SparkSession, base_path: str):
        city_schema = "user_id STRING, merchant_city STRING, history_max DOUBLE"
        self.cities = Table(spark, f"{base_path}/profile_cities", city_schema)
        self.limits = Table(
            spark, f"{base_path}/profile_limits", "user_id STRING, history_max DOUBLE"
        )

    def rebuild(self, history_df: DataFrame) -> None:
        """Overwrite the profiles from `history_df`. Streams must restart to see the new data."""
        by_user_city = history_df.filter(all_non_empty("user_id")).groupBy(
            "user_id", "merchant_city"
        )
        self.cities.replace(
            by_user_city.agg(F.max("amount").alias("history_max")), rebalance=False
        )
        by_user = self.cities.read().groupBy("user_id")
        self.limits.replace(
            by_user.agg(F.max("history_max").alias("history_max")), rebalance=False
        )

    def alerts(self, batch_df: DataFrame) -> DataFrame:
        """Return profiled users' transactions in a new city or above their historical maximum."""
        user_keys = ["user_id"]
        user_city_keys = ["user_id", "merchant_city"]
        known_cities_df = self.cities.read().select(
            *user_city_keys, lit(True).alias("seen")
        )
        profiled_df = lookup(
            batch_df,
            prefilter_by_batch_keys(self.limits.read(), batch_df, user_keys),
            user_keys,
        )
        is_above_max = coalesce(col("amount") > col("history_max"), lit(False))
        is_new_city = coalesce(
            all_non_empty("merchant_city") & isnull("seen"), lit(False)
        )
        return (
            HotKeys(batch_df, user_city_keys)
            .lookup(
                profiled_df,
                prefilter_by_batch_keys(known_cities_df, batch_df, user_city_keys),
                "left",
            )
            .withColumns({"above_max": is_above_max, "new_city": is_new_city})
            .filter("above_max OR new_city")
            .drop("seen")
        )


def start_profile_alerts(
    transactions: DataFrame, at: Locations, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamJob:
    """Append rows that deviate from the `UserProfiles` under `at.tables` to `profile_alerts`."""
    spark = transactions.sparkSession
    table_name = "profile_alerts"
    profiles = UserProfiles(spark, at.tables)
    events_df = transactions.filter(all_non_empty("user_id"))
    events_df = events_df.select("delivery_id", "user_id", "amount", "merchant_city")
    schema = f"{events_df.schema.toDDL()}, history_max DOUBLE, above_max BOOLEAN, new_city BOOLEAN"
    table = Table(spark, at.table(table_name), schema)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            table.append(profiles.alerts(batch_df), batch)

    query = for_each_batch(events_df, process_batch, at.checkpoint(table_name), trigger)
    return StreamJob.of(query, table.read)
