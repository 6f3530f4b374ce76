"""Verify that jobs handle extreme amounts and reject malformed messages."""

import json

import pytest

from cardlake.analytics import customers, merchants, quality, risk, sequences, trade
from cardlake.models.fraud import FraudModel
from cardlake.operators.messages import decode, validate
from cardlake.schema import DELIVERY_SCHEMA, RECORD_FIELDS
from cardlake.sources.file_streams import read_parquet_stream
from cardlake.streaming.leaders import start_city_leaderboard
from tests.comparing import assert_same_rows
from tests.made_up import (
    make_delivery_rows,
    messages,
    record,
    transactions,
    write_parquet,
)

parametrize_extreme_amounts = pytest.mark.parametrize("amount", [1e17, 1e300])


def make_sales_records(amount: float) -> list[dict]:
    """Build sales where merchant A charges `amount`, while B charges and refunds it.

    B also has two small sales that total 12.51 after rounding to cents.
    """
    merchant_b_fields = {"merchant_name": "B", "merchant_city": "B", "user_id": "B"}
    return [
        record(amount=amount, merchant_name="A", merchant_city="A", user_id="A"),
        record(amount=amount, day=1, **merchant_b_fields),
        record(amount=0.005, day=3, **merchant_b_fields),
        record(amount=-amount, day=5, **merchant_b_fields),
        record(amount=12.5, day=7, **merchant_b_fields),
    ]


@parametrize_extreme_amounts
def test_totals_preserve_cent_precision_with_extreme_amount(spark, amount):
    df = transactions(spark, *make_sales_records(amount))
    expected_totals = [("A", amount), ("B", 12.51)]
    for report_fn, columns in (
        (trade.top_cities_by_value, ("merchant_city", "total_amount")),
        (merchants.top_merchants, ("merchant_name", "total_amount")),
        (merchants.merchant_monthly_growth, ("merchant_name", "total_amount")),
        (customers.card_monthly_statements, ("user_id", "running_total")),
    ):
        assert_same_rows(report_fn(df).select(*columns), expected_totals)


@parametrize_extreme_amounts
def test_leaderboard_handles_extreme_amount(spark, tmp_path, at, amount):
    write_parquet(
        tmp_path / "in/0.parquet",
        make_delivery_rows(make_sales_records(amount)),
        DELIVERY_SCHEMA,
    )
    leaderboard_df = start_city_leaderboard(
        read_parquet_stream(spark, f"{tmp_path}/in", DELIVERY_SCHEMA), at
    ).result()
    assert_same_rows(
        leaderboard_df.select("merchant_name", "total_amount"),
        [("A", amount), ("B", 12.51)],
    )


@parametrize_extreme_amounts
def test_extreme_amount_expires_from_rolling_24h_spend(spark, amount):
    velocity_df = sequences.user_velocity(
        transactions(spark, *make_sales_records(amount))
    )
    expected = list(enumerate([amount, amount, 0.01, -amount, 12.5], 1))
    assert_same_rows(velocity_df.select("delivery_id", "amount_24h"), expected)


@parametrize_extreme_amounts
def test_outliers_recurring_charges_and_backtest_handle_extreme_amount(spark, amount):
    monthly_charges = [
        record(amount=amount, month=month, is_fraud="Yes") for month in (1, 2, 3)
    ]
    df = transactions(spark, *monthly_charges, *[record()] * 20)

    outliers_df = risk.user_amount_outliers(df).select("amount", "upper_fence")
    assert_same_rows(outliers_df, [(amount, 12.5)] * 3)
    recurring_df = customers.recurring_charges(df).select(
        "amount_cents", "charge_count"
    )
    assert_same_rows(recurring_df, [(None, 3)])
    thresholds_df = risk.amount_threshold_backtest(df).select(
        "threshold_cents", "flagged_count"
    )
    assert_same_rows(thresholds_df, [(2**63 - 1, 3), (1250, 23)])


def test_amount_overflowing_double_decodes_to_null_and_can_be_scored(spark, tmp_path):
    decoded_df = decode(messages(spark, json.dumps(record()).replace("12.5", "1e999")))
    assert_same_rows(decoded_df.select("user_id", "amount"), [("u1", None)])

    transactions_df = transactions(
        spark, record(amount=float("inf")), record(amount=1e300, is_fraud="Yes")
    )
    scored_df = FraudModel.train(transactions_df, str(tmp_path / "model")).score(
        transactions_df
    )
    assert scored_df.filter("fraud_score BETWEEN 0 AND 1").count() == 2


def test_rejects_json_with_trailing_content(spark):
    # These suffixes are intentionally malformed.
    suffixes = ['],"x":[1', '],"complete":true} junk', ',{"source":"x"}]}', ",{}", "]}"]
    messages_df = messages(
        spark, *(json.dumps(record()) + suffix for suffix in suffixes)
    )

    assert_same_rows(
        decode(messages_df).select(*RECORD_FIELDS).distinct(),
        [(None,) * len(RECORD_FIELDS)],
    )
    assert_same_rows(
        validate(messages_df).select("reason").distinct(), [("not_object",)]
    )
    assert quality.message_schema_drift(messages_df).count() == 0
