"""Transaction sequence analytics: velocity, rapid state changes, double charges and refunds.

Where rows cannot be pre-aggregated, non-skewed keys use a single window. Only hot keys use the
more expensive block-partitioned path, which produces the same result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, timestamp_seconds, upper

from cardlake.functions.calendar import (
    DAY,
    HOUR,
    MINUTE,
    event_time,
    with_valid_event_second,
)
from cardlake.functions.flags import CHIP, SWIPE, all_non_empty, is_charge
from cardlake.functions.money import (
    amount_cents,
    overflow_cents,
    from_cents,
    sum_columns,
)
from cardlake.operators.joins import HotKeys
from cardlake.operators.ordered import (
    BLOCK_COLUMN,
    is_in_original_block,
    with_overlapping_time_blocks,
    asof_join,
    time_block,
    cumulative_window,
    with_previous_position,
)
from cardlake.storage.scratch import materialize

_USER_SECOND_KEYS = ("user_id", "event_second")
_MEASURE_COLUMNS = ("uses", "cents", "excess")
_CHARGE_KEYS = ("card_number", "merchant_name", "amount")


def user_velocity(transactions: DataFrame) -> DataFrame:
    """Return each transaction with its user's rolling 1h and 24h counts and 24h spend.

    A velocity spike can indicate a stolen card. Each window excludes its start second and includes
    all rows in the transaction's own second. `seconds_since_previous` is null for a user's first
    transaction.
    """

    def select_events(condition: Column) -> DataFrame:
        valid_df = with_valid_event_second(
            transactions.filter(condition & all_non_empty("user_id"))
        )
        measures = dict(
            zip(
                _MEASURE_COLUMNS,
                (lit(1), amount_cents(), overflow_cents()),
                strict=True,
            )
        )
        return valid_df.withColumns(measures).select(
            "delivery_id", *_USER_SECOND_KEYS, *measures
        )

    hot_users = HotKeys(transactions, ["user_id"])
    velocity_df = _with_velocity(select_events(~hot_users.hold_row()), ["user_id"])
    if hot_users.exist():
        hot_events = materialize(select_events(hot_users.hold_row()))
        velocity_df = velocity_df.unionByName(_with_velocity_by_second(hot_events))
    return velocity_df.select(
        "delivery_id",
        "user_id",
        event_time(),
        "count_1h",
        "count_24h",
        "amount_24h",
        "seconds_since_previous",
    )


def _with_velocity(df: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
    def rolling_sum(column: str, seconds: int) -> Column:
        end_sum, start_sum = (
            F.sum(column).over(cumulative_window(partition_keys, lag))
            for lag in (0, seconds)
        )
        return coalesce(end_sum, lit(0)) - coalesce(start_sum, lit(0))

    second = col("event_second")
    return df.withColumns(
        {
            "count_1h": rolling_sum("uses", HOUR),
            "count_24h": rolling_sum("uses", DAY),
            "amount_24h": from_cents(
                rolling_sum("cents", DAY) + rolling_sum("excess", DAY)
            ),
            "seconds_since_previous": second
            - F.max(second).over(cumulative_window(partition_keys, 1)),
        }
    ).drop(*_MEASURE_COLUMNS)


def _with_velocity_by_second(df: DataFrame) -> DataFrame:
    """Compute velocity per user and second within time blocks, then join it back to the rows."""
    per_second = materialize(
        df.groupBy(*_USER_SECOND_KEYS).agg(*sum_columns(*_MEASURE_COLUMNS))
    )
    # The previous transaction may be any number of blocks back. Add it with null measures.
    block_window = Window.partitionBy("user_id").orderBy(BLOCK_COLUMN)
    previous_events = (
        per_second.groupBy("user_id", time_block().alias(BLOCK_COLUMN))
        .agg(F.max("event_second").alias("last"))
        .select(
            "user_id",
            BLOCK_COLUMN,
            F.lag("last").over(block_window).alias("event_second"),
        )
        .filter("event_second IS NOT NULL")
    )
    blocks_df = with_overlapping_time_blocks(per_second, DAY).unionByName(
        previous_events, allowMissingColumns=True
    )
    velocity_df = (
        _with_velocity(blocks_df, ["user_id", BLOCK_COLUMN])
        .filter(is_in_original_block())
        .drop(BLOCK_COLUMN)
    )
    return HotKeys(per_second, _USER_SECOND_KEYS, count="uses").lookup(
        df.drop(*_MEASURE_COLUMNS), velocity_df
    )


def rapid_state_changes(transactions: DataFrame, within: int = HOUR) -> DataFrame:
    """Find a card's consecutive in-person uses in different states, at most `within` seconds apart.

    Such fast travel is unlikely, so the card may have been cloned. Transactions in the same second
    are ordered by delivery id. States are compared case-insensitively.
    """
    card_keys = ["card_number"]
    is_in_person = col("use_chip").isin(CHIP, SWIPE) & all_non_empty(
        *card_keys, "merchant_state"
    )
    event = struct(
        "event_second", "delivery_id", upper("merchant_state").alias("state")
    )

    def select_events(condition: Column) -> DataFrame:
        return with_valid_event_second(
            transactions.filter(condition & is_in_person)
        ).select(*card_keys, event.alias("later"))

    hot_cards = HotKeys(transactions, card_keys)
    previous_event = F.lag("later").over(Window.partitionBy(card_keys).orderBy("later"))
    pairs = select_events(~hot_cards.hold_row()).withColumn("earlier", previous_event)
    if hot_cards.exist():
        hot_events = materialize(select_events(hot_cards.hold_row()))
        pairs = pairs.unionByName(
            with_previous_position(hot_events, card_keys, "later", "earlier")
        )
    return pairs.selectExpr(
        "later.delivery_id",
        "card_number",
        "timestamp_seconds(later.event_second) AS event_time",
        "later.state AS to_state",
        "earlier.delivery_id AS previous_delivery_id",
        "earlier.state AS from_state",
        "later.event_second - earlier.event_second AS gap_seconds",
    ).filter(f"to_state <> from_state AND gap_seconds <= {within}")


def double_charges(transactions: DataFrame, within: int = 2 * MINUTE) -> DataFrame:
    """Find charges that repeat the previous one at most `within` seconds later.

    A repeat has the same card, merchant and amount but a later event time. Redelivered messages
    share an event time and are deduplicated into one charge. Failed attempts are excluded.
    """
    charges = (
        with_valid_event_second(transactions.filter(is_charge()))
        .groupBy(*_CHARGE_KEYS, "event_second")
        .agg(F.min("delivery_id").alias("delivery_id"))
    )
    charge_window = Window.partitionBy(*_CHARGE_KEYS, BLOCK_COLUMN).orderBy(
        "event_second"
    )
    lag_columns = {
        "previous_delivery_id": F.lag("delivery_id").over(charge_window),
        "gap_seconds": col("event_second") - F.lag("event_second").over(charge_window),
    }
    return (
        with_overlapping_time_blocks(charges, within)
        .withColumns(lag_columns)
        .filter(is_in_original_block() & (col("gap_seconds") <= within))
        .select("delivery_id", *_CHARGE_KEYS, event_time(), *lag_columns)
    )


def refund_matching(transactions: DataFrame, within: int = 60 * DAY) -> DataFrame:
    """Match each refund to the latest prior purchase with the same card, merchant and amount.

    Unmatched refunds are kept because they warrant review. A purchase must have succeeded at most
    `within` seconds before the refund. Multiple refunds can match the same purchase.
    """
    amount = col("amount")
    refunds = with_valid_event_second(transactions.filter(amount < 0)).withColumn(
        "amount", -amount
    )
    purchases = with_valid_event_second(transactions.filter(is_charge()))
    matched_df = asof_join(
        refunds.select("delivery_id", *_CHARGE_KEYS, "event_second"),
        purchases,
        _CHARGE_KEYS,
        within,
    )
    return matched_df.withColumn("amount", -amount).select(
        "delivery_id",
        *_CHARGE_KEYS,
        event_time(),
        col("match_id").alias("purchase_delivery_id"),
        timestamp_seconds("match_second").alias("purchase_time"),
    )
