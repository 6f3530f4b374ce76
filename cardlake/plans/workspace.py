"""Shared helpers for plans."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cardlake.sources.dataset import Dataset
from cardlake.storage.scratch import new_work_folder
from cardlake.streaming.runtime import Locations, StreamJob

# Plans process months of history at once, so they can use coarser partitions than live tables.
HISTORY_PARTITION_DAYS = 32


def create_run_locations(spark: SparkSession, label: str) -> Locations:
    """Create table and checkpoint locations for a new run under the shared work folder."""
    return Locations.under(new_work_folder(spark, label))


def run_time_partitioned_stream(
    start_stream: Callable[..., StreamJob],
    data: Dataset,
    partition_days: int = HISTORY_PARTITION_DAYS,
) -> DataFrame:
    """Process all transactions with a streaming job that partitions its tables by event time."""
    locations = create_run_locations(
        data.spark, start_stream.__name__.removeprefix("start_")
    )
    return start_stream(
        data.transaction_stream(), locations, partition_days=partition_days
    ).result()


def drop_run_timestamps(df: DataFrame) -> DataFrame:
    """Drop the processing-time columns so that results are reproducible."""
    return df.drop("processing_time", "analysis_timestamp")
