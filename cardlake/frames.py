"""Generic DataFrame utilities, independent of the transaction schema."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, inline, lit
from pyspark.sql.types import ArrayType, StructType


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognises as an empty relation."""
    return spark.range(0).select(inline(lit(None).cast(ArrayType(schema)))).limit(0)


def stacked(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def observe_row_count(
    df: DataFrame, where: Column | None = None
) -> tuple[DataFrame, Callable[[], int]]:
    """Count all rows, or those matching `where`, as a side effect of writing them.

    Returns the observed DataFrame and a callable that returns the count once it has been written.
    """
    observation = Observation()
    count = F.count("*") if where is None else count_if(where)
    return df.observe(observation, count.alias("rows")), lambda: observation.get["rows"]


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within a `with` block. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def broadcast_limit(spark: SparkSession) -> int:
    """spark.sql.autoBroadcastJoinThreshold in bytes; negative if nothing may be broadcast."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size is within the broadcast threshold. Runs no Spark job."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= broadcast_limit(df.sparkSession)
