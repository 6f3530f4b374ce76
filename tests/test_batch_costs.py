"""Verify that adding one row to a large table shuffles and writes few rows."""

from collections.abc import Callable
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import SparkSession

from cardlake.jobs.monthly_gold import UserTotalsLog
from cardlake.schema import DELIVERY_SCHEMA
from cardlake.sources.file_streams import read_parquet_stream
from cardlake.streaming import windows
from tests.made_up import (
    make_delivery_rows,
    make_event_time_fields,
    record,
    transactions,
    write_parquet,
)

START_TIMESTAMP = datetime(2024, 1, 1, 12, tzinfo=UTC)


@pytest.fixture(autouse=True)
def tables_too_large_to_broadcast(configure) -> None:
    configure("spark.sql.autoBroadcastJoinThreshold", "2500")


def make_fraud_record(entity_id: int, day_offset: int) -> dict:
    event_time = START_TIMESTAMP + timedelta(days=day_offset)
    key_fields = {"user_id": f"u{entity_id}", "merchant_name": f"m{entity_id}"}
    return record(
        **key_fields, **make_event_time_fields(event_time), is_fraud="Yes"
    ) | {"kafka_timestamp": event_time}


def measure_max_stage_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run the action and return the maximum number of rows shuffled or written by any stage."""
    scala_context = spark.sparkContext._jsc.sc()

    def get_stage_row_counts() -> dict[int, int]:
        scala_context.listenerBus().waitUntilEmpty()
        empty_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stage_list = scala_context.statusStore().stageList(
            None, False, False, empty_quantiles, []
        )
        stages = map(stage_list.apply, range(stage_list.size()))
        return {
            stage.stageId(): max(stage.shuffleWriteRecords(), stage.outputRecords())
            for stage in stages
        }

    baseline_stage_id = max(get_stage_row_counts())
    action()
    row_counts = get_stage_row_counts()
    assert baseline_stage_id in row_counts, "Spark kept the figures of too few stages"
    return max(
        count for stage_id, count in row_counts.items() if stage_id > baseline_stage_id
    )


@pytest.mark.parametrize(
    "start, stored_rows",
    [(windows.start_user_sessions, 2000), (windows.start_merchant_fraud_alerts, 8000)],
)
def test_late_arriving_row_rewrites_at_most_one_day(
    spark, tmp_path, at, start, stored_rows
):
    def ingest_batch(name: str, records: list[dict]):
        write_parquet(
            tmp_path / f"input/{name}.parquet",
            make_delivery_rows(records),
            DELIVERY_SCHEMA,
        )
        return start(
            read_parquet_stream(spark, str(tmp_path / "input"), DELIVERY_SCHEMA), at
        ).result()

    history = [
        make_fraud_record(entity_id, day)
        for entity_id in range(100)
        for day in range(20)
    ] * 3
    assert ingest_batch("history", history).count() == stored_rows
    assert (
        0
        < measure_max_stage_rows(
            spark, lambda: ingest_batch("early", [make_fraud_record(0, 0)])
        )
        <= stored_rows / 20
    )


def test_appending_month_does_not_shuffle_or_rewrite_log(spark, tmp_path):
    totals_log = UserTotalsLog(spark, str(tmp_path))
    totals_log.refresh(
        transactions(
            spark,
            *(
                make_fraud_record(entity_id, 31 * month)
                for entity_id in range(400)
                for month in range(3)
            ),
        )
    )
    assert (
        0
        < measure_max_stage_rows(
            spark,
            lambda: totals_log.refresh(transactions(spark, make_fraud_record(0, 100))),
        )
        < 150
    )
