"""Open tables by path and persist job findings as tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardlake.storage.files import Storage
from cardlake.tables import delta
from cardlake.tables.keyed import KeyedTable
from cardlake.tables.streamed import StreamedTable
from cardlake.tables.table import Pointer, Table

logger = logging.getLogger(__name__)


def is_delta_table(spark: SparkSession, path: str) -> bool:
    return Storage(spark, path).exists(f"{path}/_delta_log")


def table_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a `Table` or a Delta table exists at `path`."""
    return Pointer.load(Storage(spark, path), path).version > 0 or is_delta_table(
        spark, path
    )


def open_table(spark: SparkSession, path: str) -> Table:
    """Open an existing table with its stored schema, keys and partitioning."""
    pointer = Pointer.load(Storage(spark, path), path)
    if pointer.version == 0:
        raise FileNotFoundError(f"no table at {path}")
    schema = StructType.fromJson(pointer.schema)
    if pointer.keys:
        return KeyedTable(spark, path, schema, pointer.keys, pointer.partitioning)
    return Table(spark, path, schema, pointer.partitioning)


def open_gold_table(spark: SparkSession, path: str) -> Table | delta.DeltaLakeTable:
    """Open an existing gold table, detecting its storage format."""
    if is_delta_table(spark, path):
        return delta.DeltaLakeTable(spark, path, read_stored(spark, path).schema)
    return open_table(spark, path)


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """Read a `Table`, Delta table, streaming file sink or plain Parquet at `path`."""
    if is_delta_table(spark, path):
        return spark.read.load(path, delta.FORMAT)
    if table_exists(spark, path):
        return open_table(spark, path).read()
    if StreamedTable.is_at(spark, path):
        return StreamedTable(spark, path).read()
    return spark.read.parquet(path)


def report_findings(description: str, findings_df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with the findings and read them back.

    Only the row count is logged: there may be many rows, and rejected lines contain card numbers.
    """
    table = Table(findings_df.sparkSession, path, findings_df.schema)
    if row_count := table.replace(findings_df, rebalance=False):
        logger.warning("%s: %d, listed in %s", description, row_count, path)
    return table.read()
