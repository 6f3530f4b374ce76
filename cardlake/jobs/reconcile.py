"""Reconcile a gold table against bronze and repair inconsistencies left by failed upserts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from cardlake.analytics.gold import GoldAggregation, exact_distinct
from cardlake.storage.plain_folder import publish_parquet
from cardlake.storage.scratch import ScratchScope, materialize
from cardlake.tables.delta import DeltaLakeTable
from cardlake.tables.table import Table

_FINDING_EXPR = """
    CASE WHEN stored_rows = 0 THEN 'missing'
         WHEN true_count IS NULL THEN 'orphaned'
         WHEN stored_rows > 1 THEN 'duplicated'
         WHEN NOT stored_count <=> true_count THEN 'stale'
         ELSE 'ok' END AS finding
"""


def check_gold(
    actual_df: DataFrame, expected_df: DataFrame, aggregation: GoldAggregation
) -> DataFrame:
    """Return one `finding` per key, with its number of stored rows and their maximum count.

    A key is 'missing', 'duplicated', 'stale' (count mismatch), 'orphaned' (no matching
    transactions) or 'ok'.
    """
    actual_counts_df = actual_df.select(
        *aggregation.keys, struct(aggregation.count).alias("claim")
    )
    expected_counts_df = expected_df.select(
        *aggregation.keys, col(aggregation.count).alias("true_count")
    )
    return (
        actual_counts_df.unionByName(expected_counts_df, allowMissingColumns=True)
        .groupBy(*aggregation.keys)
        .agg(
            count("claim").alias("stored_rows"),
            F.max(f"claim.{aggregation.count}").alias("stored_count"),
            F.max("true_count").alias("true_count"),
        )
        .selectExpr(*aggregation.keys, _FINDING_EXPR, "stored_rows", "stored_count")
    )


def reconcile_gold(
    gold_table: Table | DeltaLakeTable,
    bronze_df: DataFrame,
    aggregation: GoldAggregation,
    report_path: str,
) -> DataFrame:
    """Write the findings to `report_path` and return them. Repair the table if any is not 'ok'.

    The repaired rows go through the same check before they are committed. The table's streaming
    query should be stopped while this runs.
    """
    has_distinct_cols = set(aggregation.distinct) <= set(gold_table.schema.names)
    with ScratchScope():
        expected_df = materialize(
            aggregation(bronze_df, exact_distinct if has_distinct_cols else None)
        )
        findings_df = publish_parquet(
            check_gold(gold_table.read(), expected_df, aggregation), report_path
        )

        def validate_repair(repaired_df: DataFrame) -> None:
            mismatch = (
                check_gold(repaired_df, expected_df, aggregation)
                .filter("finding <> 'ok'")
                .first()
            )
            if mismatch is not None:
                raise RuntimeError(
                    f"the repair of {gold_table.path} would leave {mismatch}"
                )

        if not findings_df.filter("finding <> 'ok'").isEmpty():
            gold_table.replace(expected_df, verify=validate_repair)
    return findings_df
