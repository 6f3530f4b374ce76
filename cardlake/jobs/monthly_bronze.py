"""Batch-loaded bronze table partitioned by arrival month: append, reload and compact."""

from collections.abc import Collection
from datetime import date
from functools import reduce
from math import ceil
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from cardlake.frames import stacked
from cardlake.functions.calendar import (
    arrived_before,
    month_index_to_date,
    month_index,
    utc_month,
)
from cardlake.operators.enrich import enrich
from cardlake.schema import BRONZE_SCHEMA, DELIVERY_SCHEMA
from cardlake.session import changed_settings
from cardlake.tables.partitioning import partition_by_month
from cardlake.tables.table import Batch, Table

TARGET_FILE_BYTES = 128 << 20

SCHEMA = StructType([DELIVERY_SCHEMA["delivery_id"], *BRONZE_SCHEMA]).add(
    "arrival_month", "date"
)


class RowCountError(RuntimeError):
    """Raised when the row counts of compacted files do not match those of the original files."""


def _arrived_in(month: date) -> Column:
    month_idx = month_index(month)
    return ~arrived_before(month_index_to_date(month_idx)) & arrived_before(
        month_index_to_date(month_idx + 1)
    )


class MonthlyBronze:
    """Table of enriched deliveries. Loads do not shuffle; `compact` merges small files later."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, SCHEMA, partition_by_month("arrival_month"))

    def read(self) -> DataFrame:
        return self.table.read()

    def append(self, deliveries_df: DataFrame, batch: Batch | None = None) -> None:
        """Append deliveries to their partitions as new files. A replayed `batch` is skipped."""
        self.table.append(self._rows(deliveries_df), batch, rebalance=False)

    def load(
        self, deliveries_df: DataFrame, months: Collection[date] | None = None
    ) -> None:
        """Overwrite only the given arrival months, or the whole table if `months` is None."""
        partitions = None
        if months is not None:
            deliveries_df = deliveries_df.filter(
                reduce(or_, map(_arrived_in, months), lit(False))
            )
            partitions = {month_index(month) for month in months}
        self.table.replace(self._rows(deliveries_df), partitions, rebalance=False)

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact each month that has more files than needed at the target file size."""
        pack_small_files(self.table, target_bytes)

    def files_per_month(self) -> dict[date, int]:
        """Return the number of data files for each arrival month."""
        months = sorted(self.table.partitions())
        return {
            month_index_to_date(month): self.table.file_count(month) for month in months
        }

    @staticmethod
    def _rows(deliveries_df: DataFrame) -> DataFrame:
        enriched_df = enrich(deliveries_df).withColumn(
            "arrival_month", utc_month("kafka_timestamp")
        )
        return enriched_df.select(*SCHEMA.names)


def pack_small_files(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> None:
    """Compact each table partition that has more files than needed at the target file size.

    Each task coalesces several small files into a large one, which avoids a shuffle. The new
    files replace the old ones in a single commit, after their row counts are validated.
    """

    def count_rows_by_partition(df: DataFrame) -> dict[int, int]:
        return dict(df.groupBy(expr(f"bigint({table.partitioning})")).count().collect())

    def validate_row_counts(compacted_df: DataFrame) -> None:
        expected, actual = map(
            count_rows_by_partition, (table.read(target_file_counts), compacted_df)
        )
        if actual != expected:
            raise RowCountError(f"compaction read {expected} but wrote {actual}")

    target_file_counts = {
        partition: num_files
        for partition in table.partitions()
        if (num_files := ceil(table.size(partition) / target_bytes))
        < table.file_count(partition)
    }
    if target_file_counts:
        # Disable union output partitioning, which sends all single-file partitions to one task.
        with changed_settings(
            table.spark, {"spark.sql.unionOutputPartitioning": "false"}
        ):
            coalesced_dfs = (
                table.read([partition]).coalesce(num_files)
                for partition, num_files in target_file_counts.items()
            )
            table.replace(
                stacked(coalesced_dfs),
                target_file_counts,
                rebalance=False,
                verify=validate_row_counts,
            )
