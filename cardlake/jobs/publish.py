"""Publish transaction CSV files to the topic. Each file is published in full or not at all."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod

from cardlake.operators.joins import HotKeys
from cardlake.operators.messages import encode
from cardlake.sources.csv_records import assemble_multiline_records
from cardlake.sources.source_csv import SourceFiles, with_ingest_metadata
from cardlake.sources.text_folder import read_text_files
from cardlake.sources.topics import Topic
from cardlake.storage.scratch import ScratchScope, materialize
from cardlake.tables.stored import report_findings

_NUM_BUCKETS = 64


def publish_source_files(
    lines_df: DataFrame, topic: Topic, reports_dir: str, now: datetime | None = None
) -> DataFrame:
    """Publish every row of the valid files as JSON keyed by user.

    A whole file is rejected if its header lacks a column or any line has an invalid or missing
    number, so it can be fixed and resubmitted without producing duplicates. Returns the rejected
    files, which are also reported in `reports_dir/refused_files`.
    """
    with ScratchScope():
        source = SourceFiles(lines_df)
        parsed_df = materialize(source.parsed().drop("line_text"))
        files_df = materialize(
            _assign_buckets(_find_first_errors(parsed_df, source.headers))
        )
        rejected_df = report_findings(
            "refused files",
            _select_rejections(files_df),
            f"{reports_dir}/refused_files",
        )
        valid_df = _with_sequence_numbers(parsed_df, files_df.filter("fault IS NULL"))
        topic.publish(encode(with_ingest_metadata(valid_df, now)))
    return rejected_df


def publish_folder(
    spark: SparkSession,
    pattern: str,
    topic: Topic,
    reports_dir: str,
    multiline: bool = False,
) -> DataFrame:
    """Publish the CSV files at a path or glob pattern, and return those that were not published.

    Unreadable files are skipped and reported in `reports_dir/unreadable_files`. With
    `multiline`, quoted fields may span lines.
    """
    with ScratchScope():
        text_files = read_text_files(spark, pattern)
        report_path = f"{reports_dir}/unreadable_files"
        unreadable_df = report_findings(
            "unreadable files", text_files.unreadable, report_path
        )
        lines_df = (
            materialize(assemble_multiline_records(text_files.lines))
            if multiline
            else text_files.lines
        )
        rejected_df = publish_source_files(lines_df, topic, reports_dir)
    return rejected_df.unionByName(unreadable_df, allowMissingColumns=True)


def find_rejected_files(lines_df: DataFrame) -> DataFrame:
    """Return the files that would be rejected, each with its first error's `line_no` and `reason`."""
    source = SourceFiles(lines_df)
    return _select_rejections(_find_first_errors(source.parsed(), source.headers))


def _select_rejections(files_df: DataFrame) -> DataFrame:
    return files_df.filter("fault IS NOT NULL").select("file_name", "fault.*")


def _find_first_errors(parsed_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Return each file's last line number (`last_line`) and first error (`fault`), if any."""
    line_error_expr = """
        min(IF(reject_reason IS NULL, NULL, struct(
            first_line AS line_no,
            IF(reject_reason = 'header', 'no header', 'bad ' || reject_reason) AS reason)))
    """
    header_error_expr = (
        "struct(0L AS line_no, 'header lacks ' || array_join(lacks, ', ') AS reason)"
    )
    return (
        parsed_df.groupBy("file_name", "reject_reason")
        .agg(F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line"))
        .groupBy("file_name")
        .agg(
            expr(line_error_expr).alias("fault"), F.max("last_line").alias("last_line")
        )
        .join(headers_df, "file_name", "full")
        .withColumn("fault", expr(f"IF(size(lacks) > 0, {header_error_expr}, fault)"))
        .drop("lacks", "places")
    )


def _assign_buckets(files_df: DataFrame) -> DataFrame:
    """Assign each file a hash bucket (`lane`) and a line offset within it (`lane_start`)."""
    bucket = pmod(F.hash("file_name"), lit(_NUM_BUCKETS))
    end_offset = F.sum("last_line").over(
        Window.partitionBy("lane").orderBy("file_name")
    )
    return files_df.withColumn("lane", bucket).withColumn(
        "lane_start", end_offset - col("last_line")
    )


def _with_sequence_numbers(lines_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return the lines of the given files with a unique `sequence` that preserves per-file order.

    Sequence numbers are interleaved across buckets, so no coordination between buckets or
    sorting of lines is needed.
    """
    offsets_df = files_df.select("file_name", "lane", "lane_start")
    joined_df = HotKeys(files_df, ["file_name"], count="last_line").lookup(
        lines_df, offsets_df
    )
    return joined_df.withColumn(
        "sequence", expr(f"(lane_start + line_no) * {_NUM_BUCKETS} + lane")
    )
