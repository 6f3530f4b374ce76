"""Late-data filtering and partitioning helpers shared by the event-time streams.

Lateness depends on a row's own arrival time, not on previously processed rows. A watermark is
unsuitable because it would drop different rows on replay than in the live run and delay the
final windows. These streams store their state in tables partitioned by event date instead: a
batch reads only the affected partitions, and results are independent of processing order.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    isnull,
    sequence,
    unix_micros,
    when,
)

from cardlake.functions.barrier import pushdown_barrier
from cardlake.functions.calendar import DAY, event_second
from cardlake.tables.partitioning import partition_by_days

# Maximum difference between a row's arrival time and event time, in either direction.
ALLOWED_DELAY = DAY

_MICROS_PER_SECOND = 1_000_000


def _with_reject_reason(transactions: DataFrame) -> DataFrame:
    """Add `event_second` and a rejection `reason`, which is null for accepted rows."""
    delay_micros = (
        unix_micros("kafka_timestamp") - col("event_second") * _MICROS_PER_SECOND
    )
    reason = (
        when(isnull("event_second"), "bad_event_time")
        .when(delay_micros > ALLOWED_DELAY * _MICROS_PER_SECOND, "late")
        .when(delay_micros < -ALLOWED_DELAY * _MICROS_PER_SECOND, "early")
    )
    events_df = transactions.withColumn(
        "event_second", pushdown_barrier(event_second())
    )
    return events_df.withColumn("reason", reason)


def filter_on_time_events(transactions: DataFrame) -> DataFrame:
    """Return rows that arrived within the allowed delay, with `event_second` added."""
    return _with_reject_reason(transactions).filter("reason IS NULL").drop("reason")


def filter_rejected_events(transactions: DataFrame) -> DataFrame:
    """Return rejected rows with a `reason`: 'bad_event_time', 'late' or 'early'."""
    return (
        _with_reject_reason(transactions)
        .filter("reason IS NOT NULL")
        .drop("event_second")
    )


def partition_by_event_second(partition_days: int) -> str:
    return partition_by_days("event_second", partition_days)


def get_partitions_in_range(
    df: DataFrame, partition_days: int, before: int = 0, after: int = 0
) -> set[int]:
    """Return the partitions overlapping any row's [event_second - before, event_second + after].

    The size of the collected result is bounded by the date range, not the row count.
    """
    first, last = (
        expr(partition_by_days(f"event_second + {offset}", partition_days))
        for offset in (-before, after)
    )
    partition_range = sequence(first, last)
    return {row[0] for row in df.select(explode(partition_range)).distinct().collect()}
