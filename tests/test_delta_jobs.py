"""Tests for the Delta Lake writes issued by the gold jobs.

Delta is stubbed with Parquet, so the transaction log is not tested.
"""

import sys
from pathlib import Path
from unittest.mock import MagicMock

import pytest
from pyspark.sql import DataFrameWriter

from cardlake.analytics.gold import USER_BEHAVIOR
from cardlake.jobs.reconcile import reconcile_gold
from cardlake.operators.enrich import enrich
from cardlake.sources.dataset import Dataset
from cardlake.streaming.gold import start_gold_history
from cardlake.tables import delta
from cardlake.tables.stored import open_gold_table


@pytest.fixture
def saves(monkeypatch) -> list[dict]:
    """Redirect Delta writes to Parquet and record the mode and options of each write."""
    mock_delta = MagicMock()
    calls = []
    original_save = DataFrameWriter.save
    mock_delta.DeltaTable.isDeltaTable = lambda _, path: Path(path).exists()

    def record_save(
        writer: DataFrameWriter, path: str, table_format: str, mode: str, **options
    ):
        calls.append({"mode": mode, **options})
        original_save(writer, path, table_format, mode)

    monkeypatch.setitem(sys.modules, "delta", mock_delta)
    monkeypatch.setitem(sys.modules, "delta.tables", mock_delta)
    monkeypatch.setattr(delta, "FORMAT", "parquet")
    monkeypatch.setattr(DataFrameWriter, "save", record_save)
    return calls


def test_gold_history_tags_appends_with_query_and_batch_ids(
    spark, small_data, at, saves
):
    dataset = Dataset(spark, small_data)
    stream_df = enrich(dataset.transaction_stream())

    job = start_gold_history(stream_df, USER_BEHAVIOR, at, table_format="delta")
    history_df = job.result()

    assert saves == [
        {"mode": "append", "txnAppId": job.streams.queries[0].id, "txnVersion": 0}
    ]
    assert dict(history_df.dtypes)["batch_id"] == "bigint"
    assert (
        history_df.filter("is_current").count()
        == USER_BEHAVIOR(enrich(dataset.transactions())).count()
    )


def test_reconcile_overwrites_table_only_on_mismatch(
    spark, small_data, tmp_path, saves
):
    bronze_df = enrich(Dataset(spark, small_data).transactions())
    gold_path = tmp_path / "gold"
    USER_BEHAVIOR(bronze_df).limit(3).write.parquet(str(gold_path))
    (gold_path / "_delta_log").mkdir()
    gold_table = open_gold_table(spark, str(gold_path))

    def run_reconciliation(report_name: str) -> set[str]:
        report_df = reconcile_gold(
            gold_table, bronze_df, USER_BEHAVIOR, str(tmp_path / report_name)
        )
        return {row.finding for row in report_df.collect()}

    assert run_reconciliation("first") == {"ok", "missing"}
    assert run_reconciliation("second") == {"ok"}
    assert saves == [{"mode": "overwrite"}]
