"""Test that a ledger close shuffles each delivery once and avoids task skew from duplicates."""

from datetime import date

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from cardlake.jobs.ledger import MerchantLedger
from cardlake.schema import RECORD_FIELDS
from tests.comparing import assert_same_rows
from tests.made_up import transactions
from tests.test_batch_costs import measure_max_stage_rows
from tests.test_maintenance import FEBRUARY, JANUARY, make_record_with_arrival_month
from tests.test_star_schema import measure_shuffle_bytes

MARCH = date(2024, 3, 1)


@pytest.fixture(autouse=True)
def tables_too_large_to_broadcast(configure) -> None:
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


def create_duplicate_deliveries_df(spark: SparkSession, row_count: int) -> DataFrame:
    transaction_df = broadcast(
        transactions(spark, make_record_with_arrival_month(1)).drop("delivery_id")
    )
    return (
        spark.range(row_count, numPartitions=2)
        .toDF("delivery_id")
        .crossJoin(transaction_df)
    )


def test_close_shuffles_each_transaction_once(spark, tmp_path):
    row_count = 10_000
    ledger = MerchantLedger(spark, str(tmp_path))
    # Each synthetic card number is 128 hex digits, which do not compress.
    df = create_duplicate_deliveries_df(spark, row_count).withColumn(
        "card_number", expr("sha2(string(delivery_id), 512)")
    )

    shuffle_bytes = measure_shuffle_bytes(spark, lambda: ledger.close(df, JANUARY))

    assert ledger.table.read().first().count_change == row_count
    assert 0 < shuffle_bytes / row_count < 1.5 * 128


def test_close_deduplicates_before_shuffle(spark, tmp_path, configure):
    configure("spark.cardlake.hotKeyRows", "1000")
    df = create_duplicate_deliveries_df(spark, 10_000)
    ledger = MerchantLedger(spark, str(tmp_path))

    assert df.count() == 10_000
    assert 0 < measure_max_stage_rows(spark, lambda: ledger.close(df, JANUARY)) < 10
    assert ledger.table.read().first().count_change == 1


@pytest.mark.parametrize("closes", [[MARCH], [JANUARY, FEBRUARY, MARCH]])
@pytest.mark.parametrize("hot_from", ["1", "4", "1000"])
def test_close_uses_latest_fraud_label_per_month(
    spark, tmp_path, configure, hot_from, closes
):
    configure("spark.cardlake.hotKeyRows", hot_from)
    date_only_fields = dict.fromkeys(RECORD_FIELDS) | {
        "year": 2024,
        "month": 1,
        "day": 20,
    }
    tied_fields = {"mcc": "tied", "time": "09:00:00"}
    df = transactions(
        spark,
        *(make_record_with_arrival_month(1, is_fraud=label) for label in ("No", "Yes")),
        *(make_record_with_arrival_month(2, is_fraud=label) for label in ("No", "Yes")),
        *(make_record_with_arrival_month(3, is_fraud=label) for label in ("Yes", None)),
        *(
            make_record_with_arrival_month(month) | date_only_fields
            for month in (2, 2, 3)
        ),
        *(
            make_record_with_arrival_month(
                1, **tied_fields, is_fraud=label, delivery_id=0
            )
            for label in ("yes", "Yes")
        ),
        *(
            make_record_with_arrival_month(
                2, **tied_fields, is_fraud=label, delivery_id=0
            )
            for label in ("Yes", "No", None)
        ),
        *(
            make_record_with_arrival_month(1, mcc="zero", amount=amount)
            for amount in (0.0, -0.0)
        ),
        make_record_with_arrival_month(1) | dict.fromkeys(RECORD_FIELDS),
        make_record_with_arrival_month(1, mcc="never arrived")
        | {"kafka_timestamp": None},
    )
    ledger = MerchantLedger(spark, str(tmp_path))

    for close_month in closes:
        ledger.close(df, close_month)

    assert_same_rows(
        ledger.table.read().drop("event_month", "merchant_name", "merchant_city"),
        [
            (JANUARY, "0382", "regular", 1, 12.5, 1),
            (JANUARY, "tied", "regular", 1, 12.5, 0),
            (JANUARY, "zero", "regular", 1, 0.0, 0),
            (FEBRUARY, None, "adjustment", 1, 0.0, 0),
            (FEBRUARY, "tied", "adjustment", 0, 0.0, 1),
            (MARCH, "0382", "adjustment", 0, 0.0, -1),
        ],
    )
