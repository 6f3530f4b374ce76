"""Read text files as numbered lines, the input format for the CSV jobs."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    getbit,
    is_valid_utf8,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from cardlake.frames import empty_dataframe, stacked
from cardlake.schema import COMMITTED_FILE_SCHEMA, TEXT_LINE_SCHEMA
from cardlake.storage.files import Storage
from cardlake.storage.scratch import materialize

_UNREADABLE_FILE_SCHEMA = (
    StructType().add("file_name", "string").add("reason", "string")
)

# Spark reports local file URIs with a varying number of slashes after the scheme.
_LOCAL_PREFIX_PATTERN = r"^file:/*(?=/)"
_FAILED_FILE_PATTERN = re.compile(
    r"\[FAILED_READ_FILE\S*\] Encountered error while reading file (\S+)\.\s"
)


@dataclass(frozen=True)
class TextFolder:
    """The `lines` (TEXT_LINE_SCHEMA) of fully readable files, and `unreadable` files with a `reason`."""

    lines: DataFrame
    unreadable: DataFrame

    def all_lines(self) -> DataFrame:
        """Return the lines, raising OSError if any file was unreadable."""
        failure = self.unreadable.first()
        if failure is not None:
            raise OSError(f"cannot read {failure.file_name}: {failure.reason}")
        return self.lines


def read_text_files(
    spark: SparkSession,
    pattern: str,
    modified_since: datetime | None = None,
    base_names: bool = False,
    line_end: str | None = None,
) -> TextFolder:
    """Read a file, directory or glob as numbered lines. Large files are read in parallel.

    Files are identified by full path, or by base name if `base_names` is set, in which case files
    with duplicate names are reported as unreadable. Files older than `modified_since` are not
    opened. The line separator is CR, LF or CRLF unless `line_end` is given.

    The text is snapshotted to a scratch directory so that later passes see the same lines even if
    the source changes. Each line number is the line's position within its file split plus the line
    count of the preceding splits, so only the per-split counts need sorting.
    """
    if not Storage(spark, pattern).count_matches(pattern):
        return TextFolder(
            empty_dataframe(spark, TEXT_LINE_SCHEMA),
            empty_dataframe(spark, _UNREADABLE_FILE_SCHEMA),
        )
    reader = spark.read
    if modified_since is not None:
        cutoff = modified_since.astimezone(UTC) - timedelta(seconds=1)
        reader = reader.options(
            modifiedAfter=f"{cutoff:%Y-%m-%dT%H:%M:%S}", timeZone="UTC"
        )

    failed_paths: set[str] = set()
    snapshot_df = stacked(
        _materialize_readable_files(
            reader.text(pattern, lineSep=line_end), failed_paths
        )
    )
    file_name = _file_name_from_uri(col("address"), base_names)
    splits_df = materialize(_validate_splits(snapshot_df, file_name))
    lines_df = snapshot_df.join(
        splits_df.filter("reason IS NULL"), ["address", "split_start"]
    )
    failures_df = spark.createDataFrame(
        pa.table({"address": pa.array(failed_paths, pa.string())})
    )
    return TextFolder(
        lines_df.withColumn("line_no", col("read_order") + col("shift")).select(
            *TEXT_LINE_SCHEMA.names
        ),
        failures_df.select(file_name, lit("read_error").alias("reason")).union(
            splits_df.filter("reason IS NOT NULL")
            .select(*_UNREADABLE_FILE_SCHEMA.names)
            .distinct()
        ),
    )


def list_committed_files(spark: SparkSession, folder: str) -> DataFrame:
    """List a streaming sink's committed files by base name, as COMMITTED_FILE_SCHEMA rows.

    Spark lists the directory from the sink's commit log, so no data files are opened.
    """
    if not Storage(spark, folder).exists(folder):
        return empty_dataframe(spark, COMMITTED_FILE_SCHEMA)
    file_name = _file_name_from_uri(col("_metadata.file_path"), base_name=True)
    files_df = spark.read.load(folder, "binaryFile")
    return files_df.select(file_name, "modificationTime").toDF(
        *COMMITTED_FILE_SCHEMA.names
    )


def _materialize_readable_files(
    text_df: DataFrame, failed_paths: set[str], depth: int = 0
) -> Iterator[DataFrame]:
    """Yield snapshots of the fully readable files and add the others to `failed_paths`.

    Read errors are not ignored, so Spark retries transient failures and no file is partially
    ingested. After a persistent failure, the remaining files are bisected by path hash and retried,
    so that many corrupt files cost only a few passes.
    """
    file_uri = col("_metadata.file_path")
    try:
        yield materialize(
            text_df.select(
                file_uri.alias("address"),
                col("_metadata.file_block_start").alias("split_start"),
                monotonically_increasing_id().alias("read_order"),
                col("value").alias("line_text"),
            )
        )
    except (Py4JJavaError, PySparkException) as error:
        match = _FAILED_FILE_PATTERN.search(str(error))
        if (
            not match
            or (failed_path := re.sub(_LOCAL_PREFIX_PATTERN, "", match[1]))
            in failed_paths
        ):
            raise
        failed_paths.add(failed_path)
        path = regexp_replace(file_uri, _LOCAL_PREFIX_PATTERN, "")
        for bucket in (0, 1):
            in_bucket = (path != failed_path) & (
                getbit(xxhash64(path), lit(depth)) == bucket
            )
            yield from _materialize_readable_files(
                text_df.filter(in_bucket), failed_paths, depth + 1
            )


def _file_name_from_uri(file_uri: Column, base_name: bool) -> Column:
    """Decode a Spark file URI to a path or base name. `%20` becomes a space, but `+` is literal."""
    encoded_name = regexp_replace(
        file_uri, ".*/" if base_name else _LOCAL_PREFIX_PATTERN, ""
    )
    return url_decode(replace(encoded_name, lit("+"), lit("%2B"))).alias("file_name")


def _validate_splits(snapshot_df: DataFrame, file_name: Column) -> DataFrame:
    """Return each split's offset from read order to line number (`shift`) and any file error (`reason`)."""
    splits_df = snapshot_df.groupBy("address", "split_start").agg(
        F.min("read_order").alias("first_read"),
        count("*").alias("line_count"),
        bool_and(is_valid_utf8("line_text")).alias("is_utf8"),
    )
    file_window = Window.partitionBy("file_name")
    preceding_line_count = F.sum("line_count").over(
        file_window.orderBy("split_start")
    ) - col("line_count")
    reason = when(
        F.min("address").over(file_window) != F.max("address").over(file_window),
        "repeated_name",
    )
    return splits_df.select("*", file_name).select(
        "address",
        "split_start",
        "file_name",
        (preceding_line_count - col("first_read")).alias("shift"),
        reason.when(~bool_and("is_utf8").over(file_window), "not_utf8").alias("reason"),
    )
