"""Publish a single named text file for tools that cannot read a directory of part files."""

import os
import shutil
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession

from cardlake.frames import observe_row_count, stacked
from cardlake.storage.files import Storage


def publish_lines(lines_df: DataFrame, header: str, folder: str, file_name: str) -> int:
    """Write one UTF-8 file: `header`, then `line_text` sorted by the `file_name` and `line_no` columns.

    The lines are sorted and written in parallel, then the part files are concatenated. The result
    replaces the existing file in a single rename. If the input is empty, the existing file is left
    unchanged. Returns the number of lines written, excluding the header.
    """
    spark = lines_df.sparkSession
    storage = Storage(spark, folder)
    with storage.staging_folder(folder) as staging_dir:
        parts_dir = f"{staging_dir}/parts"
        sorted_df, get_row_count = observe_row_count(
            lines_df.orderBy("file_name", "line_no").select("line_text")
        )
        sorted_df.write.option("maxRecordsPerFile", 0).text(
            parts_dir, compression="none"
        )
        if get_row_count():
            part_names = sorted(storage.names(parts_dir), key=_parse_task_number)
            storage.create_text(f"{parts_dir}/header", f"{header}\n")
            _concat_files(
                spark,
                [f"{parts_dir}/{name}" for name in ("header", *part_names)],
                f"{staging_dir}/joined",
            )
            storage.replace_file(f"{staging_dir}/joined", f"{folder}/{file_name}")
    return get_row_count()


def _parse_task_number(part_name: str) -> int:
    return int(part_name.split("-")[1])


def _concat_files(spark: SparkSession, part_paths: list[str], target: str) -> None:
    """Concatenate files in order with the best strategy for the file system. The driver copies no data."""
    storage = Storage(spark, target)
    part_sizes = {path: size for path in part_paths if (size := storage.size(path))}
    if storage.can_relink():
        storage.relink(list(part_sizes), target)
    elif storage.is_mounted:
        # The executors just wrote the part files here, so they must share this mount.
        local_part_sizes = {
            storage.mounted_path(path): size for path, size in part_sizes.items()
        }
        _concat_in_parallel(spark, local_part_sizes, storage.mounted_path(target))
    else:
        _concat_sequentially(spark, list(part_sizes), target)


def _concat_sequentially(
    spark: SparkSession, part_paths: list[str], target: str
) -> None:
    """Concatenate part files in a single task, for file systems that only support sequential writes."""
    storage = Storage(spark, target)
    output_dir = f"{target}-task"
    lines_df = stacked(spark.read.text(path, lineSep="\n") for path in part_paths)
    lines_df.coalesce(1).write.option("maxRecordsPerFile", 0).text(
        output_dir, compression="none"
    )
    (part_name,) = storage.names(output_dir)
    storage.move(f"{output_dir}/{part_name}", target)


def _concat_in_parallel(
    spark: SparkSession, part_sizes: Mapping[str, int], target: str
) -> None:
    """Copy each part file to its byte offset in `target`, one task per part. Retries are idempotent."""

    # Nested functions are pickled by value, so executors do not need this package installed.
    def copy_part(path_and_offset: tuple[str, int]) -> None:
        part_path, offset = path_and_offset
        with open(part_path, "rb") as source_file, open(target, "r+b") as target_file:
            target_file.seek(offset)
            shutil.copyfileobj(source_file, target_file)
            target_file.flush()
            os.fsync(target_file.fileno())

    *offsets, total_size = accumulate(part_sizes.values(), initial=0)
    with open(target, "xb") as target_file:
        target_file.truncate(total_size)
    spark.sparkContext.parallelize(
        zip(part_sizes, offsets, strict=True), len(part_sizes)
    ).foreach(copy_part)
