"""Test that facts resolve the correct dimension keys without shuffling attribute strings."""

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, concat, lit, sha2

from cardlake.jobs import star_schema
from cardlake.jobs.star_schema import CARD_ATTRIBUTES, MERCHANT_ATTRIBUTES, StarSchema
from tests.comparing import assert_same_rows, collect_rows
from tests.made_up import create_df, record, transactions

NUM_DIMENSION_MEMBERS = 500


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    jvm_context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        jvm_context.listenerBus().waitUntilEmpty()
        executors = jvm_context.statusStore().executorList(False)
        return sum(
            executors.apply(i).totalShuffleWrite() for i in range(executors.size())
        )

    initial_bytes = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - initial_bytes


def create_long_names_df(spark: SparkSession, num_rows: int) -> DataFrame:
    # Synthetic data: each card and merchant attribute is a 128-character hex string.
    member_id = (col("id") % NUM_DIMENSION_MEMBERS).cast("string")
    attributes = {
        name: sha2(concat(lit(name), member_id), 512)
        for name in (*CARD_ATTRIBUTES, *MERCHANT_ATTRIBUTES)
    }
    df = spark.range(num_rows, numPartitions=1).crossJoin(
        broadcast(transactions(spark, record()))
    )
    return df.withColumns(attributes | {"delivery_id": col("id")}).drop("id")


def test_load_does_not_shuffle_dimension_attributes_with_facts(
    spark, tmp_path, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")

    def measure_load_shuffle(num_rows: int) -> int:
        star = StarSchema(spark, str(tmp_path / str(num_rows)))
        shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: star.load(create_long_names_df(spark, num_rows))
        )
        assert star.facts.read().count() == num_rows
        return shuffle_bytes

    num_extra_facts = 10_000
    assert (
        0
        < (
            measure_load_shuffle(NUM_DIMENSION_MEMBERS + num_extra_facts)
            - measure_load_shuffle(NUM_DIMENSION_MEMBERS)
        )
        / num_extra_facts
        < 100
    )


@pytest.mark.parametrize("colliding", [CARD_ATTRIBUTES, MERCHANT_ATTRIBUTES])
def test_dimension_members_keep_distinct_keys_on_fingerprint_collision(
    spark, tmp_path, monkeypatch, hot_keys, colliding
):
    original_fingerprint = star_schema.fingerprint
    monkeypatch.setattr(
        star_schema,
        "fingerprint",
        lambda cols: original_fingerprint(cols[:1] if cols == colliding else cols),
    )
    df = transactions(
        spark, *[record()] * 50, record(card_number=None), record(mcc=None)
    )
    star = StarSchema(spark, str(tmp_path))
    star.load(df.filter("delivery_id = 1"))
    initial_rows = collect_rows(star.read())
    star.load(df)
    columns = ("delivery_id", *CARD_ATTRIBUTES, *MERCHANT_ATTRIBUTES)
    assert_same_rows(star.read().select(*columns), df.select(*columns))
    assert set(initial_rows) < set(collect_rows(star.read()))


def test_fingerprint_distinguishes_nulls_empty_strings_and_column_positions(spark):
    cards = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("", None),
        (None, ""),
        (None, None),
    ]
    df = create_df(spark, cards, "user_id STRING, card_number STRING")
    assert df.select(
        star_schema.fingerprint(CARD_ATTRIBUTES)
    ).distinct().count() == len(cards)
