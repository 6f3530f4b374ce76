"""Batch jobs for gold aggregates: full rebuild, or incremental monthly upsert or append."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from cardlake.analytics.gold import GOLD_AGGREGATIONS, MERCHANT_PERFORMANCE
from cardlake.functions.calendar import (
    arrived_before,
    month_index_to_date,
    month_index,
    utc_month,
)
from cardlake.functions.money import ACTIVITY_COLUMNS, activity_aggregates, sum_columns
from cardlake.storage.scratch import ScratchScope, materialize
from cardlake.tables.keyed import KeyedTable
from cardlake.tables.merge import upsert_aggregates
from cardlake.tables.table import Batch, Table

_WRITER_ID = "arrival month"


def rebuild_gold(bronze_df: DataFrame, gold_dir: str) -> None:
    """Recompute and overwrite the six gold tables in `gold_dir` from the full bronze data."""
    for name, aggregation in GOLD_AGGREGATIONS.items():
        totals_df = aggregation(bronze_df)
        table = KeyedTable(
            bronze_df.sparkSession,
            f"{gold_dir}/{name}",
            totals_df.schema,
            aggregation.keys,
        )
        table.replace(totals_df)


def _filter_new_months(table: Table, transactions_df: DataFrame) -> DataFrame:
    """Filter to months after the table's last committed month, so a refresh skips older files."""
    last_month = table.last_batch(_WRITER_ID)
    if last_month is None:
        return transactions_df
    return transactions_df.filter(~arrived_before(month_index_to_date(last_month + 1)))


def _for_each_month(
    transactions_df: DataFrame,
    keys: Sequence[str],
    total_col: str,
    process_batch: Callable[[DataFrame, Batch], None],
) -> None:
    """Aggregate by arrival month and key in one pass, then process each month in order."""
    month_col = utc_month("kafka_timestamp").alias("batch_month")
    totals_df = transactions_df.groupBy(month_col, *keys).agg(
        *activity_aggregates(total_col)
    )
    with ScratchScope():
        staged_df = materialize(totals_df, partition_by=["batch_month"])
        for (month_start,) in sorted(
            staged_df.select("batch_month").distinct().collect()
        ):
            batch = Batch(_WRITER_ID, month_index(month_start))
            process_batch(staged_df.filter(col("batch_month") == month_start), batch)


class MerchantTotals:
    """Running totals per merchant, upserted monthly. `history` stores a snapshot per month."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "merchant_name STRING, merchant_city STRING, mcc STRING, transaction_count LONG,"
            " total_amount DOUBLE, fraud_count LONG, first_month DATE, last_month DATE"
        )
        self.table = KeyedTable(spark, path, schema, MERCHANT_PERFORMANCE.keys)
        self.history = Table(spark, f"{path}/history", f"{schema}, batch_month DATE")

    def refresh(self, transactions_df: DataFrame) -> None:
        """Upsert the months after the last processed month. Each input month must be complete."""
        merge_exprs = [
            *sum_columns(*ACTIVITY_COLUMNS),
            F.min("first_month").alias("first_month"),
            F.max("last_month").alias("last_month"),
        ]

        def upsert_month(totals_df: DataFrame, batch: Batch) -> None:
            monthly_df = totals_df.withColumn("first_month", col("batch_month"))
            updates_df = monthly_df.withColumnRenamed("batch_month", "last_month")
            upsert_aggregates(
                self.table, updates_df, merge_exprs, batch, check_keys=True
            )
            snapshot_df = self.table.read().withColumn(
                "batch_month", lit(month_index_to_date(batch.number))
            )
            self.history.append(snapshot_df, batch, rebalance=False)

        incremental_df = _filter_new_months(self.history, transactions_df)
        _for_each_month(incremental_df, self.table.keys, "total_amount", upsert_month)

    def versions(self) -> DataFrame:
        """Return the snapshot for each `batch_month`, with the upsert action for each row."""
        action = (
            when(col("first_month") == col("batch_month"), "inserted")
            .when(col("last_month") == col("batch_month"), "replaced")
            .otherwise("kept")
        )
        return self.history.read().select(
            "batch_month",
            *self.table.keys,
            *ACTIVITY_COLUMNS,
            action.alias("upsert_action"),
        )


class UserTotalsLog:
    """Append-only monthly log of running totals per user."""

    _MEASURES = ("transaction_count", "total_spent", "fraud_count")

    def __init__(self, spark: SparkSession, path: str):
        totals_schema = "user_id STRING, transaction_count LONG, total_spent DOUBLE, fraud_count LONG"
        self.table = Table(spark, path, f"batch_month DATE, {totals_schema}")
        self._latest = KeyedTable(spark, f"{path}/latest", totals_schema, ["user_id"])

    def refresh(self, transactions_df: DataFrame) -> None:
        """Append the months after the last processed month. Each input month must be complete.

        Each month is upserted into a table of the latest totals per user to avoid reading the log.
        """

        def append_month(totals_df: DataFrame, batch: Batch) -> None:
            upsert_aggregates(
                self._latest,
                totals_df.drop("batch_month"),
                sum_columns(*self._MEASURES),
                batch,
            )
            running_totals_df = self._latest.read_matching(totals_df)
            entries_df = running_totals_df.withColumn(
                "batch_month", lit(month_index_to_date(batch.number))
            )
            self.table.append(entries_df, batch, rebalance=False)

        _for_each_month(
            _filter_new_months(self.table, transactions_df),
            ["user_id"],
            "total_spent",
            append_month,
        )

    def read(self) -> DataFrame:
        """Return all rows, with `is_current` flagging the latest row for each user."""
        latest_month = F.max("batch_month").over(Window.partitionBy("user_id"))
        return self.table.read().withColumn(
            "is_current", col("batch_month") == latest_month
        )
