"""Plans that export transactions to BI tools: part files, merged exports and BI tables."""

import logging
from dataclasses import asdict
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cardlake.functions.calendar import arrived_before, utc_month
from cardlake.jobs.bi_export import read_export, refresh_export
from cardlake.jobs.committed_merge import merge_committed
from cardlake.jobs.dashboard import build_dashboard
from cardlake.jobs.incremental_export import IncrementalExport
from cardlake.jobs.masked_export import export_masked
from cardlake.jobs.plain_merge import EXPORT_NAME, PlainMerge
from cardlake.jobs.publish import publish_source_files
from cardlake.jobs.star_schema import StarSchema
from cardlake.operators.joins import lookup
from cardlake.plans.workspace import create_run_locations, drop_run_timestamps
from cardlake.sources.dataset import Dataset
from cardlake.sources.part_files import CommittedParts
from cardlake.sources.text_folder import read_text_files
from cardlake.sources.topics import FolderTopic
from cardlake.storage.scratch import materialize, new_work_folder
from cardlake.streaming.csv_consumer import start_csv_consumer

logger = logging.getLogger(__name__)

# Placeholder for running the masked export on sample data. The CLI requires a real secret.
SAMPLE_SECRET = "for sample data only"


def csv_consumer_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic to CSV and return the committed part files as typed rows."""
    topic = Dataset(spark, data_dir).topic()
    locations = create_run_locations(spark, "consumer")
    return drop_run_timestamps(start_csv_consumer(spark, topic, locations).result())


def merge_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the plain merge and return the lines of the published file."""
    merge = PlainMerge(Dataset(spark, data_dir).export_lines())
    locations = create_run_locations(spark, "merge")
    merge.publish(locations.table("export"), locations.table("reports"))
    published_lines = read_text_files(
        spark, locations.table(f"export/{EXPORT_NAME}"), line_end="\n"
    ).all_lines()
    return published_lines.select(col("line_no").alias("line_position"), "line_text")


def merge_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines dropped by the plain merge, with expected and actual field counts."""
    return PlainMerge(Dataset(spark, data_dir).export_lines()).malformed_lines()


def merge_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each file in the consumer's output folder."""
    data = Dataset(spark, data_dir)
    return PlainMerge(data.export_lines()).file_report(data.commit_log())


def csv_to_bi_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish, consume and merge the source files, then return the exported rows."""
    locations = create_run_locations(spark, "bi_export")
    topic = FolderTopic(locations.table("topic"))
    publish_source_files(
        Dataset(spark, data_dir).source_lines(), topic, locations.table("reports")
    )
    refresh_export(spark, topic, locations, locations.table("export"))
    export_df = read_export(spark, locations.table("export"))
    return drop_run_timestamps(export_df).drop("kafka_timestamp", "ingested_at")


def merge_committed_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge committed part files and return the retained rows with their source file and line."""
    data = Dataset(spark, data_dir)
    locations = create_run_locations(spark, "committed_merge")
    parts = CommittedParts(data.export_lines(), data.commit_log())
    return merge_committed(
        parts, locations.table("export"), locations.table("reports")
    ).kept


def merge_left_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files and lines excluded from the committed-file merge, by reason."""
    data = Dataset(spark, data_dir)
    return CommittedParts(data.export_lines(), data.commit_log()).left_out()


def incremental_merge_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the incremental export as of each month end and return file and row counts per run."""
    data = Dataset(spark, data_dir)
    commit_log = data.commit_log()
    commit_month = utc_month("committed_at")
    file_months = materialize(
        commit_log.groupBy("file_name").agg(F.min(commit_month).alias("run_month"))
    )
    # With a folder source, each run reads only its own files. Partition the lines table to match.
    lines = lookup(data.export_lines(), file_months, ["file_name"])
    lines = materialize(lines, partition_by=["run_month"])
    export = IncrementalExport(spark, new_work_folder(spark, "export"))
    runs = []
    for (run_month,) in sorted(commit_log.select(commit_month).distinct().collect()):
        month_lines = lines.filter(col("run_month") == run_month).drop("run_month")
        run_stats = export.run(
            commit_log.filter(commit_month <= run_month), lambda _: month_lines
        )
        runs.append({"run_month": run_month, **asdict(run_stats)})
    count_fields = dict.fromkeys(("new_files", "rows_added", "export_rows"), pa.int64())
    schema = pa.schema({"run_month": pa.date32(), **count_fields})
    return spark.createDataFrame(pa.Table.from_pylist(runs, schema))


def export_daily_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily dashboard metrics directly from the committed part files."""
    data = Dataset(spark, data_dir)
    return build_dashboard(CommittedParts(data.export_lines(), data.commit_log()))


def star_schema_load(
    spark: SparkSession, data_dir: str, second_load_from: date = date(2024, 3, 1)
) -> DataFrame:
    """Load the star schema in two batches and return the facts joined to their dimensions."""
    transactions = Dataset(spark, data_dir).transactions()
    star_schema = StarSchema(spark, new_work_folder(spark, "star"))
    star_schema.load(transactions.filter(arrived_before(second_load_from)))
    star_schema.load(transactions.filter(~arrived_before(second_load_from)))
    return star_schema.read()


def card_masked_export(
    spark: SparkSession, data_dir: str, secret: str = SAMPLE_SECRET
) -> DataFrame:
    """Export transactions for BI users, with card numbers masked and tokenised."""
    if secret == SAMPLE_SECRET:
        logger.warning(
            "these tokens use the sample secret; export real data with the mask command"
        )
    transactions = Dataset(spark, data_dir).transactions()
    return export_masked(transactions, new_work_folder(spark, "masked"), secret)
