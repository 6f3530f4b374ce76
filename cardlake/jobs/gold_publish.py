"""Publish the six gold tables as plain Parquet folders that any BI tool can read."""

from pyspark.sql import DataFrame, SparkSession

from cardlake.analytics.gold import GOLD_AGGREGATIONS, GoldAggregation
from cardlake.frames import empty_dataframe
from cardlake.schema import BRONZE_SCHEMA
from cardlake.storage.files import Storage
from cardlake.storage.plain_folder import publish_parquet
from cardlake.tables.stored import table_exists, read_stored


def read_gold(
    spark: SparkSession, gold_path: str, aggregation: GoldAggregation
) -> DataFrame:
    """Read one table under `gold_path`. The result is empty if no batch has created it yet."""
    path = f"{gold_path}/{aggregation.name}"
    return (
        read_stored(spark, path)
        if table_exists(spark, path)
        else aggregation(empty_dataframe(spark, BRONZE_SCHEMA))
    )


def publish_gold(
    spark: SparkSession, gold_path: str, target: str
) -> dict[str, DataFrame]:
    """Overwrite `target/<table>` with a snapshot of each gold table and read the snapshots back."""
    if not Storage(spark, gold_path).exists(gold_path):
        raise FileNotFoundError(f"no gold tables at {gold_path}")
    return {
        name: publish_parquet(read_gold(spark, gold_path, agg), f"{target}/{name}")
        for name, agg in GOLD_AGGREGATIONS.items()
    }
