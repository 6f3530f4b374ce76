"""Export a topic to a single CSV file for the BI tool."""

from pyspark.sql import DataFrame, SparkSession

from cardlake.frames import empty_dataframe
from cardlake.jobs.plain_merge import EXPORT_NAME, MergeReport, merge_folder
from cardlake.schema import BRONZE_SCHEMA
from cardlake.sources.part_files import CSV_OPTIONS
from cardlake.sources.topics import Topic
from cardlake.storage.files import Storage
from cardlake.streaming.csv_consumer import PART_FILES, start_csv_consumer
from cardlake.streaming.runtime import Locations


def refresh_export(
    spark: SparkSession, topic: Topic, at: Locations, target: str
) -> MergeReport:
    """Drain the topic into part files and merge them. Nothing changes without new messages."""
    start_csv_consumer(spark, topic, at).streams.await_all()
    return merge_folder(spark, at.table(PART_FILES), target, at.table("merge_reports"))


def read_export(
    spark: SparkSession, target: str, file_name: str = EXPORT_NAME
) -> DataFrame:
    """Read the merged file with the bronze schema. The result is empty if none is published."""
    path = f"{target}/{file_name}"
    if not Storage(spark, path).exists(path):
        return empty_dataframe(spark, BRONZE_SCHEMA)
    return spark.read.schema(BRONZE_SCHEMA).options(**CSV_OPTIONS).csv(path)
