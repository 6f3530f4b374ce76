"""Monthly close of merchant metrics into an append-only ledger.

Late arrivals and corrected fraud labels are booked as adjustments in the month they arrive, so a
merchant's entries always sum to the correct totals.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    lag,
    lit,
    row_number,
    struct,
    when,
)

from cardlake.analytics.gold import MERCHANT_PERFORMANCE
from cardlake.functions.calendar import (
    arrived_before,
    with_valid_event_date,
    event_date,
    month_index_to_date,
    month_index,
    month_start,
    utc_month,
)
from cardlake.functions.flags import YES, is_fraud
from cardlake.operators.joins import HotKeys, prefilter_by_batch_keys
from cardlake.schema import IDENTITY_FIELDS
from cardlake.storage.scratch import ScratchScope, materialize
from cardlake.tables.partitioning import partition_by_month
from cardlake.tables.table import Batch, Table

_WRITER_ID = "close month"
_GROUP_KEYS = ("close_month", "event_month", *MERCHANT_PERFORMANCE.keys)
_DELIVERY_ORDER = ("kafka_timestamp", "delivery_id", "is_fraud")
_ENTRY_SCHEMA = (
    "close_month DATE, event_month DATE, merchant_name STRING, merchant_city STRING, mcc STRING,"
    " entry_kind STRING, count_change LONG, amount_change DOUBLE, fraud_change LONG"
)


class MerchantLedger:
    """One entry per close month, merchant and event month whose count or fraud count changed."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(
            spark, path, _ENTRY_SCHEMA, partition_by_month("close_month")
        )

    def close(self, deliveries: DataFrame, through_date: date) -> None:
        """Close all open arrival months through the month of `through_date` in one commit.

        `deliveries` must fully cover those months and the closed ones, since a record may be
        redelivered at any time. From closed months, only redelivered transactions matter.
        """
        batch = Batch(_WRITER_ID, month_index(through_date))
        last_closed = self.table.last_batch(_WRITER_ID)
        if self.table.has_applied(batch):
            return
        arrived = deliveries.filter(
            arrived_before(month_index_to_date(batch.number + 1))
        )
        is_closed = (
            lit(False)
            if last_closed is None
            else arrived_before(month_index_to_date(last_closed + 1))
        )
        with ScratchScope():
            labels = _get_month_end_labels(arrived.filter(~is_closed))
            if last_closed is not None:
                labels = materialize(labels)
                prior_deliveries = prefilter_by_batch_keys(
                    arrived.filter(is_closed), labels, IDENTITY_FIELDS
                )
                labels = labels.unionByName(_get_month_end_labels(prior_deliveries))
            entries = _build_ledger_entries(labels).filter(
                month_index(col("close_month")) > (last_closed or 0)
            )
            self.table.append(entries, batch)


def _get_month_end_labels(deliveries: DataFrame) -> DataFrame:
    """Return deliveries with their fraud labels, including each transaction's latest per month.

    Most transactions arrive once, so deduplication is not worth a shuffle. It is applied only to
    hot keys with too many duplicates for one task, detected by card, date and time alone.
    """
    labels = with_valid_event_date(deliveries).select(
        *IDENTITY_FIELDS, *_DELIVERY_ORDER
    )
    hot_keys = HotKeys(labels, ["card_number", "year", "month", "day", "time"])
    if not hot_keys.exist():
        return labels
    latest_per_month = (
        labels.filter(hot_keys.hold_row())
        .groupBy(*IDENTITY_FIELDS, utc_month("kafka_timestamp"))
        .agg(F.max(struct(*_DELIVERY_ORDER)).alias("last"))
        .select(*IDENTITY_FIELDS, "last.*")
    )
    return labels.filter(~hot_keys.hold_row()).unionByName(latest_per_month)


def _build_ledger_entries(labels: DataFrame) -> DataFrame:
    """Compute the deltas for each close. A label change reverted in the same month nets to zero."""
    window = Window.partitionBy(*IDENTITY_FIELDS).orderBy(*_DELIVERY_ORDER)
    window_columns = {
        "place": row_number().over(window),
        "before": lag("is_fraud").over(window),
    }
    is_new = col("place") == 1
    was_fraud = col("before") == YES
    return (
        labels.withColumns(window_columns)
        .withColumn("event_date", event_date())
        .withColumns(
            {"event_month": month_start(), "close_month": utc_month("kafka_timestamp")}
        )
        .groupBy(*_GROUP_KEYS)
        .agg(
            expr(
                "IF(event_month < close_month, 'adjustment', 'regular') AS entry_kind"
            ),
            count_if(is_new).alias("count_change"),
            coalesce(F.sum(when(is_new, col("amount"))), lit(0.0)).alias(
                "amount_change"
            ),
            (count_if(is_fraud()) - count_if(was_fraud)).alias("fraud_change"),
        )
        .filter("count_change <> 0 OR fraud_change <> 0")
    )
