"""Compact a bronze table that one stream appends to and other streams read.

Streams discover bronze files through the sink's metadata log, which is left unchanged. They resume
normally, and a lagging stream still receives every row exactly once. Small files are compacted into
a month-partitioned table in the hidden `_compacted` folder, along with a high-water mark. Batch
readers combine that table with the files written after the mark.
"""

from pyspark.sql import SparkSession

from cardlake.functions.calendar import ARRIVAL_DATE
from cardlake.jobs.monthly_bronze import TARGET_FILE_BYTES, pack_small_files
from cardlake.tables.partitioning import partition_by_month
from cardlake.tables.streamed import StreamedTable


def compact_streamed_bronze(
    spark: SparkSession, path: str, target_bytes: int = TARGET_FILE_BYTES
) -> tuple[int, int]:
    """Partition streamed data by arrival month, into as few files as the target size allows.

    Each of the two steps is a single commit, so readers always see every row exactly once. Returns
    the number of files a reader opens before and after compaction. Replaced files are listed by
    `StreamedTable.unused_paths` and can be deleted once every stream has processed them.
    """
    if not StreamedTable.is_at(spark, path):
        raise FileNotFoundError(f"{path} is not a folder that a stream writes")
    bronze = StreamedTable(spark, path)
    files_before = bronze.file_count()
    if files_before:
        if "kafka_timestamp" not in bronze.read().columns:
            raise ValueError(f"{path} has no kafka_timestamp to divide it by")
        monthly_table = bronze.absorb_new_files(partition_by_month(ARRIVAL_DATE))
        pack_small_files(monthly_table, target_bytes)
    return files_before, bronze.file_count()
