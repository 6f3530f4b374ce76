"""Test the six gold aggregations on inputs small enough to verify by hand."""

import pytest
from pyspark.sql import functions as F

from cardlake.analytics import gold
from cardlake.operators.enrich import enrich
from cardlake.plans.workspace import drop_run_timestamps
from cardlake.sources.dataset import Dataset
from tests.comparing import assert_same_rows
from tests.made_up import record, transactions


@pytest.fixture
def rows(spark):
    return enrich(
        transactions(
            spark,
            record(amount=10.0, is_fraud="Yes"),
            record(amount=-4.0, errors="", is_fraud="yes", mcc="2143"),
            record(amount=None, errors=None, user_id=""),
            record(amount=None, time="noon", user_id=None, is_fraud="Yes"),
        )
    )


def test_keeps_null_group_key_and_excludes_null_amounts_from_mean(rows):
    assert_same_rows(
        drop_run_timestamps(gold.HOURLY_PATTERNS(rows, gold.exact_distinct)),
        [
            (14, 3, 6.0, 3.0, 1, 33.33, 2, "hourly_patterns"),
            (None, 1, None, None, 1, 100.0, 0, "hourly_patterns"),
        ],
    )


def test_merchant_performance_has_one_row_per_mcc(rows):
    merchants_df = rows.transform(gold.MERCHANT_PERFORMANCE)
    assert_same_rows(
        merchants_df.select("mcc", "transaction_count"), [("0382", 3), ("2143", 1)]
    )


def test_empty_string_counts_as_error_unless_in_no_error_values(rows):
    def count_errors(**options) -> int:
        return gold.USER_BEHAVIOR(rows, **options).agg(F.sum("error_count")).first()[0]

    assert count_errors() == 1
    assert count_errors(no_error_values=("No", "")) == 0


def test_aggregation_totals_match_source_counts(spark, awkward_data):
    df = enrich(Dataset(spark, awkward_data).transactions())
    row_count = df.count()
    fraud_count = df.filter("is_fraud = 'Yes'").count()
    combined_df = gold.side_by_side(
        {name: aggregate(df) for name, aggregate in gold.GOLD_AGGREGATIONS.items()}
    )
    assert_same_rows(
        combined_df.groupBy("analysis_type").sum("transaction_count", "fraud_count"),
        [
            (name, None if name == "fraud_patterns" else row_count, fraud_count)
            for name in gold.GOLD_AGGREGATIONS
        ],
    )
