"""Test each plan against its DuckDB reference query and on empty tables."""

import pytest
from pyspark.sql import SparkSession

from cardlake.plans import sql
from cardlake.plans.catalog import PLANS
from cardlake.session import changed_settings
from tests.awkward import LARGE_DATA_CONF
from tests.comparing import assert_matches_sql, run_duckdb_query

STATEMENTS = sql.load_statements()
MAX_CONCURRENT_CHECKS = 4


def on_sample_data(spark: SparkSession, data_dir: str, plan: str) -> None:
    assert_matches_sql(PLANS[plan](spark, data_dir), data_dir, STATEMENTS[plan])


def on_awkward_data_with_hot_keys(
    spark: SparkSession, data_dir: str, plan: str
) -> None:
    _, expected = run_duckdb_query(data_dir, STATEMENTS[plan])
    assert expected, "the data gives this plan nothing to find"
    with changed_settings(spark, LARGE_DATA_CONF):
        assert_matches_sql(PLANS[plan](spark, data_dir), data_dir, STATEMENTS[plan])


def on_empty_tables(spark: SparkSession, data_dir: str, plan: str) -> None:
    expected_count = {"busiest_hours": 8 * 24, "user_erasure": 7}.get(plan, 0)
    result_df = PLANS[plan](spark, data_dir)
    if plan == "stream_batch_log":
        result_df = result_df.filter("outcome <> 'empty'")
    assert result_df.count() == expected_count


CASES = [
    *((on_sample_data, plan) for plan in STATEMENTS),
    *((on_awkward_data_with_hot_keys, plan) for plan in STATEMENTS),
    *((on_empty_tables, plan) for plan in PLANS),
]


def test_every_sql_statement_has_a_matching_plan():
    assert set(STATEMENTS) <= set(PLANS)
