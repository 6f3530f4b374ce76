"""Global ranking without a single-partition sort. Ties share a rank."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, desc

from cardlake.operators.ordered import with_preceding_aggregates


def top_n_values(df: DataFrame, column: str, n: int) -> Column:
    """Return a column's top `n` values, including duplicates, as an array-valued subquery."""
    return df.orderBy(desc(column)).limit(n).agg(collect_list(column)).scalar()


def rank_values_descending(df: DataFrame, column: str, rank_column: str) -> DataFrame:
    """Rank each distinct value of an integer column as 1 plus the count of higher-valued rows."""
    histogram = df.groupBy(column).count().withColumn("_descending", -col(column))
    preceding_counts = with_preceding_aggregates(
        histogram, [], "_descending", sums={rank_column: col("count")}
    )
    return preceding_counts.select(column, (col(rank_column) + 1).alias(rank_column))
