"""Verify that erasure updates all gold tables in one pass over bronze, even with edge-case rows."""

from collections.abc import Callable

import pytest
from pyspark.sql import SparkSession

from cardlake.analytics.gold import GOLD_AGGREGATIONS, exact_distinct
from cardlake.jobs.erasure import erase_users
from cardlake.jobs.monthly_bronze import MonthlyBronze
from cardlake.jobs.monthly_gold import rebuild_gold
from cardlake.plans.workspace import drop_run_timestamps
from cardlake.schema import RECORD_FIELDS
from cardlake.tables.keyed import KeyedTable
from cardlake.tables.stored import table_exists, open_table, read_stored
from tests.comparing import assert_same_rows
from tests.made_up import create_df, record, transactions


def measure_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    scala_context = spark.sparkContext._jsc.sc()
    empty_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)

    def get_stage_row_counts() -> dict[int, int]:
        scala_context.listenerBus().waitUntilEmpty()
        stage_list = scala_context.statusStore().stageList(
            None, False, False, empty_quantiles, []
        )
        return {
            stage.stageId(): stage.inputRecords()
            for stage in map(stage_list.apply, range(stage_list.size()))
        }

    baseline_stage_id = max(get_stage_row_counts())
    action()
    row_counts = get_stage_row_counts()
    assert baseline_stage_id in row_counts, "Spark kept the figures of too few stages"
    return sum(
        count for stage_id, count in row_counts.items() if stage_id > baseline_stage_id
    )


def test_erasure_does_not_rescan_bronze_per_gold_table(spark, at):
    bronze_path = at.table("bronze")
    gold_path = at.table("gold")
    row_count = 2000
    records = [
        record(user_id="leaver", is_fraud="Yes"),
        *[record(is_fraud="Yes")] * (row_count - 1),
    ]
    MonthlyBronze(spark, bronze_path).load(transactions(spark, *records))
    rebuild_gold(read_stored(spark, bronze_path), gold_path)
    users_df = create_df(spark, [("leaver",)], "user_id STRING")

    assert (
        row_count
        < measure_rows_read(
            spark, lambda: erase_users(spark, bronze_path, gold_path, users_df)
        )
        < 4.5 * row_count
    )


@pytest.mark.parametrize("broadcast_limit", ["-1", "1k"])
def test_gold_matches_full_recompute_after_erasure(
    spark, at, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    configure("spark.cardlake.hotKeyRows", "3")
    records = [
        row | {"message_key": user_id, "delivery_id": 1}
        for user_id in ("leaver", "stayer", None)
        for row in (
            *[record(user_id=user_id, is_fraud="Yes")] * 2,
            record(
                user_id=user_id,
                merchant_name=user_id,
                amount=1e30 if user_id == "leaver" else 0.1,
            ),
            record(user_id="", amount=None, errors="Bad PIN"),
            dict.fromkeys(RECORD_FIELDS),
        )
    ]
    records.append(
        record(user_id="stayer", message_key="leaver", merchant_city="Elsewhere")
    )
    bronze_path = at.table("bronze")
    gold_path = at.table("gold")
    MonthlyBronze(spark, bronze_path).load(transactions(spark, *records))
    distinct_fn_by_table = dict.fromkeys(GOLD_AGGREGATIONS) | {
        "city_performance": exact_distinct
    }
    del distinct_fn_by_table["weekend_analysis"]
    for name, distinct_fn in distinct_fn_by_table.items():
        totals_df = GOLD_AGGREGATIONS[name](
            read_stored(spark, bronze_path), distinct_fn
        )
        KeyedTable(
            spark, f"{gold_path}/{name}", totals_df.schema, GOLD_AGGREGATIONS[name].keys
        ).replace(totals_df)
    users_df = create_df(
        spark, [("leaver",), ("leaver",), ("",), (None,)], "user_id STRING"
    )

    report_df = erase_users(spark, bronze_path, gold_path, users_df).tables

    assert_same_rows(
        report_df.select("table_name", "rows_before", "rows_after", "rows_changed"),
        [
            ("bronze", 16, 11, 0),
            ("hourly_patterns", 2, 2, 2),
            ("city_performance", 3, 3, 2),
            ("merchant_performance", 6, 5, 2),
            ("fraud_patterns", 1, 1, 1),
            ("user_behavior", 4, 3, 2),
            ("weekend_analysis", 0, 0, 0),
        ],
    )
    assert not table_exists(spark, f"{gold_path}/weekend_analysis")
    for name, distinct_fn in distinct_fn_by_table.items():
        expected_df = drop_run_timestamps(
            GOLD_AGGREGATIONS[name](read_stored(spark, bronze_path), distinct_fn)
        )
        assert_same_rows(
            drop_run_timestamps(read_stored(spark, f"{gold_path}/{name}")), expected_df
        )

    paths = [bronze_path, *(f"{gold_path}/{name}" for name in distinct_fn_by_table)]
    versions = [open_table(spark, path).version for path in paths]
    for noop_users_df in (users_df, users_df.limit(0)):
        rerun_report_df = erase_users(
            spark, bronze_path, gold_path, noop_users_df
        ).tables
        assert (
            rerun_report_df.filter(
                "rows_before = rows_after AND rows_changed = 0"
            ).count()
            == 7
        )
    assert [open_table(spark, path).version for path in paths] == versions
