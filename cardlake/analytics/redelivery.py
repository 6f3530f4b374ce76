"""Reports on redelivered transactions: inflated totals and fraud label corrections.

Deliveries that match on all fields except the label and ingestion metadata are one transaction.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, unix_seconds, when

from cardlake.functions.calendar import DAY, event_date
from cardlake.functions.flags import NO, YES, all_null
from cardlake.schema import IDENTITY_FIELDS


def resend_inflation(deliveries: DataFrame) -> DataFrame:
    """Measure how much duplicate deliveries inflate transaction counts and amounts per event date.

    The gold tables count every message, so this is how much they overcount. Rows without a valid
    date are grouped under a null date.
    """
    duplicate_count = col("deliveries") - 1
    return (
        _aggregate_by_transaction(deliveries, count("*").alias("deliveries"))
        .groupBy(event_date().alias("event_date"))
        .agg(
            count("*").alias("transaction_count"),
            F.sum("amount").alias("total_amount"),
            F.sum(duplicate_count).alias("excess_count"),
            F.sum(duplicate_count * col("amount")).alias("excess_amount"),
            F.max("deliveries").alias("most_deliveries"),
        )
    )


def fraud_label_corrections(deliveries: DataFrame) -> DataFrame:
    """Count transactions redelivered with the opposite fraud label, by delay in whole days.

    Labels still within the usual correction window may change and should not be used for training.
    If both labels arrive in the same second, the transaction is treated as corrected to fraud.
    """

    def first_arrival_second(label: str) -> Column:
        return F.min(when(col("is_fraud") == label, unix_seconds("kafka_timestamp")))

    label_delay = col("lead")
    return (
        _aggregate_by_transaction(
            deliveries,
            (first_arrival_second(YES) - first_arrival_second(NO)).alias("lead"),
        )
        .filter(label_delay.isNotNull())
        .groupBy(
            when(label_delay >= 0, YES).otherwise(NO).alias("corrected_to"),
            floor(F.abs(label_delay) / DAY).alias("days_waited"),
        )
        .agg(
            count("*").alias("transaction_count"), F.sum("amount").alias("total_amount")
        )
    )


def _aggregate_by_transaction(deliveries: DataFrame, agg_expr: Column) -> DataFrame:
    decoded = deliveries.filter(~all_null(*IDENTITY_FIELDS))
    return decoded.groupBy(*IDENTITY_FIELDS).agg(agg_expr)
