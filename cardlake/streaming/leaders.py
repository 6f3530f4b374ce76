"""Streams that track the top merchants per city and heavy hitters (most frequent values)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    isnotnull,
    lit,
    row_number,
    when,
)

from cardlake.frames import cached
from cardlake.functions.flags import all_non_empty
from cardlake.functions.money import from_cents, total_cents
from cardlake.operators.joins import join_by_key, lookup
from cardlake.storage.scratch import materialize
from cardlake.streaming.runtime import (
    AVAILABLE_NOW_TRIGGER,
    Locations,
    StreamJob,
    Trigger,
    for_each_batch,
)
from cardlake.tables.keyed import KeyedTable
from cardlake.tables.table import Batch, Table

HEAVY_HITTER_FIELDS = ("user_id", "card_number", "merchant_name")

# The reporting threshold is 1 in 200 rows. With 1000 counters, the undercount is at most 1 in
# 1000 rows, and 1000 is the largest top-k limit that Spark still applies before the shuffle.
HEAVY_HITTER_DIVISOR = 200
MAX_COUNTERS = 1000

_CITY_KEYS = ("merchant_city", "merchant_state")
_MERCHANT_KEYS = (*_CITY_KEYS, "merchant_name")


def get_top_merchants_by_city(totals_df: DataFrame, places: int) -> DataFrame:
    """Return each city's top `places` merchants by total amount.

    Spark applies the limit within each task before the shuffle.
    """
    rank_window = Window.partitionBy(*_CITY_KEYS).orderBy(
        desc("total_cents"), "merchant_name"
    )
    return totals_df.select(
        *_CITY_KEYS,
        row_number().over(rank_window).alias("place"),
        "merchant_name",
        "transaction_count",
        from_cents("total_cents").alias("total_amount"),
        "total_cents",
    ).filter(col("place") <= places)


def start_city_leaderboard(
    transactions: DataFrame,
    at: Locations,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    places: int = 3,
) -> StreamJob:
    """Maintain each city's highest-grossing merchants in `city_leaderboard`.

    A refund can drop a top merchant below one that is not in the batch, so all totals are stored
    in `city_merchant_totals`. The leaderboard is keyed by city and rank, so an upsert replaces
    the merchant previously at that rank.
    """
    spark = transactions.sparkSession
    table_name = "city_leaderboard"
    totals_df = (
        transactions.filter(
            all_non_empty("merchant_name", "merchant_city") & isnotnull("amount")
        )
        .groupBy(*_MERCHANT_KEYS)
        .agg(count("*").alias("transaction_count"), total_cents().alias("total_cents"))
    )
    totals_table = KeyedTable(
        spark, at.table("city_merchant_totals"), totals_df.schema, _MERCHANT_KEYS
    )
    leaderboard_schema = get_top_merchants_by_city(totals_table.read(()), places).schema
    leaderboard_table = KeyedTable(
        spark, at.table(table_name), leaderboard_schema, (*_CITY_KEYS, "place")
    )

    def process_batch(updates_df: DataFrame, _: Batch) -> None:
        with cached(updates_df):
            totals_table.upsert(updates_df, check_keys=False)
            candidates_df = (
                _get_ranking_candidates(
                    updates_df, leaderboard_table.read(), totals_table
                )
                if leaderboard_table.exists()
                else updates_df
            )
            leaderboard_table.upsert(
                get_top_merchants_by_city(candidates_df, places), check_keys=False
            )

    query = for_each_batch(
        totals_df, process_batch, at.checkpoint(table_name), trigger, "update"
    )
    return StreamJob.of(query, lambda: leaderboard_table.read().drop("total_cents"))


def _get_ranking_candidates(
    updates_df: DataFrame, leaderboard_df: DataFrame, totals_table: KeyedTable
) -> DataFrame:
    """Return ranked and updated merchants, plus all others in cities where a ranked total fell."""
    new_totals_df = updates_df.select(
        *_MERCHANT_KEYS, col("total_cents").alias("new_cents")
    )
    joined_df = join_by_key(leaderboard_df, new_totals_df, _MERCHANT_KEYS, "left")
    candidates_df = (
        joined_df.filter("new_cents IS NULL")
        .select(updates_df.columns)
        .unionByName(updates_df)
    )
    rescan_cities_df = materialize(
        joined_df.filter("new_cents < total_cents").select(*_CITY_KEYS).distinct()
    )
    if rescan_cities_df.isEmpty():
        return candidates_df
    return candidates_df.unionByName(
        lookup(totals_table.read(), rescan_cities_df, _CITY_KEYS, "semi")
    ).distinct()


def merge_counters(summary_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Merge a batch into a Misra-Gries summary of `HEAVY_HITTER_FIELDS`.

    Batch counts are added to the summary, then the count ranked `MAX_COUNTERS` in each field is
    subtracted from all its counters, leaving fewer than `MAX_COUNTERS` positive. `slack` is the
    cumulative decrement, so the true count lies between `counter` and `counter + slack`.
    """
    unpivoted_df = batch_df.unpivot(
        [], list(HEAVY_HITTER_FIELDS), "field_name", "field_value"
    )
    increments_df = unpivoted_df.filter(all_non_empty("field_value")).withColumn(
        "counter", lit(1).cast("long")
    )
    batch_totals_df = increments_df.groupBy("field_name").agg(
        count("*").alias("total_rows")
    )
    totals_df = (
        summary_df.select("field_name", "total_rows", "slack")
        .distinct()
        .unionByName(batch_totals_df.withColumn("slack", lit(0)))
        .groupBy("field_name")
        .agg(F.sum("total_rows").alias("total_rows"), F.sum("slack").alias("slack"))
    )

    field_window = Window.partitionBy("field_name")
    rank = row_number().over(field_window.orderBy(desc("counter"), "field_value"))
    decrement = F.max(
        when(col("place") == MAX_COUNTERS, col("counter")).otherwise(0)
    ).over(field_window)
    top_counters_df = (
        summary_df.select(*increments_df.columns)
        .unionByName(increments_df)
        .groupBy("field_name", "field_value")
        .agg(F.sum("counter").alias("counter"))
        .withColumn("place", rank)
        .filter(col("place") <= MAX_COUNTERS)
        .withColumn("cut", decrement)
    )
    # Safe to broadcast: the totals have one row per tracked field.
    return top_counters_df.join(broadcast(totals_df), "field_name").selectExpr(
        "field_name",
        "field_value",
        "counter - cut AS counter",
        "total_rows",
        "slack + cut AS slack",
    )


def start_heavy_hitters(
    transactions: DataFrame, at: Locations, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamJob:
    """Find the users, cards and merchants with at least 0.5% of the rows, in bounded space.

    `heavy_hitters` holds at most `MAX_COUNTERS` rows per field. Regardless of arrival order,
    there are no false negatives, no value below 0.4% is reported, and the count error is at most
    0.05% of the rows.
    """
    table_name = "heavy_hitters"
    events_df = transactions.select(*HEAVY_HITTER_FIELDS)
    schema = "field_name STRING, field_value STRING, counter LONG, total_rows LONG, slack LONG"
    summary_table = Table(events_df.sparkSession, at.table(table_name), schema)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        summary_table.replace(
            merge_counters(summary_table.read(), batch_df), batch=batch, rebalance=False
        )

    def read() -> DataFrame:
        heavy_hitters_df = summary_table.read().filter(
            f"(counter + slack) * {HEAVY_HITTER_DIVISOR} >= total_rows"
        )
        return heavy_hitters_df.selectExpr(
            "field_name",
            "field_value",
            "counter + slack DIV 2 AS estimated_count",
            "total_rows",
        )

    return StreamJob.of(
        for_each_batch(events_df, process_batch, at.checkpoint(table_name), trigger),
        read,
    )
