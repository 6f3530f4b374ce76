"""Test that the reports' physical plans avoid unscalable operators and redundant work."""

import re

import pytest
from pyspark.sql import DataFrame

from cardlake.analytics.gold import GOLD_AGGREGATIONS
from cardlake.cli.reports import REPORTS
from cardlake.operators.enrich import to_bronze_rows, enrich
from cardlake.operators.ordered import BLOCK_COLUMN
from cardlake.sources.dataset import Dataset

FORBIDDEN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)

# These plans use a single-partition sort, but only on per-block summary rows.
PLANS_WITH_RUNNING_TOTAL = ("top_merchants", "amount_threshold_backtest")


@pytest.fixture
def data(spark, small_data) -> Dataset:
    return Dataset(spark, small_data)


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", "2000")

    def get_physical_plan(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def get_scanned_columns(plan: str) -> set[str]:
    return set(re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1]))


@pytest.mark.parametrize("name", GOLD_AGGREGATIONS)
def test_gold_prunes_columns_and_partially_aggregates_before_single_shuffle(
    data, plan_of, name
):
    plan = plan_of(GOLD_AGGREGATIONS[name](enrich(data.transactions())))
    assert plan.count("Exchange") == 1 and "partial_count" in plan
    assert len(get_scanned_columns(plan)) <= 5


def test_fraud_filter_is_pushed_down_to_scan(data, plan_of):
    plan = plan_of(GOLD_AGGREGATIONS["fraud_patterns"](enrich(data.transactions())))
    assert re.search(r"PushedFilters: \[.*EqualTo\(is_fraud,Yes\)", plan)


def test_filters_on_decoded_fields_do_not_reparse_json(data, plan_of):
    bronze_df = to_bronze_rows(data.messages())
    filtered_plan = plan_of(
        bronze_df.where("amount > 0 AND is_fraud = 'Yes' AND hour = 3")
    )
    assert (
        filtered_plan.count("from_json") == plan_of(bronze_df).count("from_json") == 2
    )
    assert "Exchange" not in filtered_plan


@pytest.mark.parametrize("name", REPORTS)
def test_report_avoids_forbidden_operators_and_single_partition_row_sorts(
    data, plan_of, hot_keys, name
):
    plan = plan_of(REPORTS[name](data.transactions()))
    assert not [operator for operator in FORBIDDEN_OPERATORS if operator in plan]
    single_partition_sort_keys = set(
        re.findall(r"Sort \[(\w+)#.*\n.*Exchange SinglePartition", plan)
    )
    assert single_partition_sort_keys == (
        {BLOCK_COLUMN} if name in PLANS_WITH_RUNNING_TOTAL else set()
    )
