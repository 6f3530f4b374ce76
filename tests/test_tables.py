"""Test table upserts, batch replays, failed writes and maintenance."""

import random
import sys
from importlib.util import find_spec
from pathlib import Path
from unittest.mock import MagicMock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from cardlake.functions.money import sum_columns
from cardlake.operators.joins import DuplicateKeyError
from cardlake.storage.files import OwnFolders, Storage
from cardlake.tables import table as tables
from cardlake.tables.delta import DeltaKeyedTable
from cardlake.tables.keyed import KeyedTable
from cardlake.tables.merge import upsert_aggregates, insert_if_absent
from cardlake.tables.partitioning import partition_by_days
from cardlake.tables.stored import open_table
from cardlake.tables.table import Batch, ConcurrentWriteError, Table
from tests.comparing import assert_same_rows
from tests.made_up import create_df

SCHEMA = "day INT, total LONG"


@pytest.fixture
def path(tmp_path) -> str:
    return str(tmp_path / "a table")


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, list(values), SCHEMA)


def make_day_partition_expr(days: int = 1) -> str:
    return partition_by_days("day * 86400", days)


def test_upsert_updates_inserts_and_matches_null_keys(spark, path, rows):
    table = KeyedTable(spark, path, SCHEMA, ["day"])
    table.upsert(rows((1, 10), (None, 1), (3, 3)))
    snapshot_df = table.read()
    for _ in range(2):
        table.upsert(rows((1, 17), (2, 7), (None, 5)))
        assert_same_rows(
            open_table(spark, path).read(), [(1, 17), (2, 7), (3, 3), (None, 5)]
        )
    assert_same_rows(snapshot_df, [(1, 10), (None, 1), (3, 3)])


def test_empty_batch_does_not_create_table(spark, path, rows):
    table = KeyedTable(spark, path, SCHEMA, ["day"])
    table.upsert(rows())
    assert not table.exists()
    assert table.read().columns == ["day", "total"] and table.read().isEmpty()
    with pytest.raises(FileNotFoundError):
        open_table(spark, path)


def test_upsert_rejects_duplicate_keys(spark, path, rows):
    with pytest.raises(DuplicateKeyError, match="'day': None"):
        KeyedTable(spark, path, SCHEMA, ["day"]).upsert(
            rows((None, 1), (None, 2), (3, 3))
        )


def test_failed_upsert_preserves_previous_version(spark, path, rows):
    table = KeyedTable(spark, path, SCHEMA, ["day"])
    table.upsert(rows((1, 10)))
    failing_df = spark.range(9).selectExpr(
        "int(id) AS day", "IF(id = 7, raise_error('lost'), id) AS total"
    )
    with pytest.raises(PySparkException):
        table.upsert(failing_df)
    assert_same_rows(open_table(spark, path).read(), [(1, 10)])
    assert len(list(Path(path, "data").iterdir())) == 1


@pytest.mark.parametrize("partitioning", [None, make_day_partition_expr(8)])
def test_upserts_and_deletes_match_dict_semantics(spark, path, rows, partitioning):
    table = KeyedTable(spark, path, SCHEMA, ["day"], partitioning)
    rng, expected = random.Random(3), dict.fromkeys([None, *range(20)], 0)
    table.upsert(rows(*expected.items()))
    for step in range(1, 6):
        upserts, deletes = (
            dict.fromkeys(rng.sample([None, *range(24)], 5), step) for _ in "ab"
        )
        table.upsert(
            rows(*upserts.items()), check_keys=False, deletions=rows(*deletes.items())
        )
        expected = {
            day: total for day, total in expected.items() if day not in deletes
        } | upserts
        assert_same_rows(open_table(spark, path).read(), list(expected.items()))


def test_upsert_rewrites_only_affected_buckets(spark, path, rows):
    table = KeyedTable(spark, path, SCHEMA, ["day"])
    table.upsert(rows(*((day, 0) for day in range(100))))
    original_files = set(table.read().inputFiles())
    table.upsert(rows((7, 1)))
    assert (
        len(original_files) > 1
        and len(original_files - set(table.read().inputFiles())) == 1
    )


def test_compaction_rewrites_only_fragmented_partitions(spark, path, rows):
    table = Table(spark, path, SCHEMA, make_day_partition_expr())
    table.append(rows((9, 9)))
    original_files = table.read().inputFiles()
    for step in range(3):
        table.append(rows((-1, step)))
    table.compact(min_folders=3)
    assert table.read([9]).inputFiles() == original_files and table.file_count(-1) == 1
    assert_same_rows(table.read([-1]), [(-1, step) for step in range(3)])


def test_write_lists_only_its_own_folder(spark, path, rows, monkeypatch):
    listed_folders, list_names = [], Storage.names
    Table(spark, path, SCHEMA).append(rows((1, 1)))
    monkeypatch.setattr(
        Storage,
        "names",
        lambda *args: listed_folders.append(args[1]) or list_names(*args),
    )
    Table(spark, path, SCHEMA).append(rows((2, 2)))
    assert [Path(folder).name[:10] for folder in listed_folders] == ["0000000002"]


def test_upsert_aggregates_rejects_duplicate_keys_when_check_is_enabled(
    spark, path, rows
):
    table = KeyedTable(spark, path, SCHEMA, ["day"])
    for batch_id in range(2):
        with pytest.raises(DuplicateKeyError):
            upsert_aggregates(
                table,
                rows((1, 1), (1, 2)),
                sum_columns("total"),
                Batch("a", batch_id),
                True,
            )
        upsert_aggregates(
            table, rows((1, 1)), sum_columns("total"), Batch("a", batch_id), True
        )
    assert_same_rows(table.read(), [(1, 2)])


def test_batch_writes_are_idempotent_per_writer(spark, path, rows):
    for batch in (
        Batch("a", 0),
        Batch("a", 1),
        Batch("a", 1),
        Batch("a", 0),
        Batch("b", 0),
    ):
        table = KeyedTable(spark, path, SCHEMA, ["day"], make_day_partition_expr())
        upsert_aggregates(table, rows((1, 1), (None, 2)), sum_columns("total"), batch)
    assert_same_rows(table.read(), [(1, 3), (None, 6)])


def test_small_batch_merges_into_table_too_large_to_broadcast(
    spark, path, rows, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "64")
    totals_table = KeyedTable(
        spark, f"{path}/totals", SCHEMA, ["day"], make_day_partition_expr(100)
    )
    first_seen_table = Table(
        spark, f"{path}/firsts", SCHEMA, make_day_partition_expr(100)
    )
    for batch_id, days in enumerate([(None, 1, 2, 3), (None, 1, 4), (1,)]):
        batch_df = rows(*((day, 10**batch_id) for day in days))
        upsert_aggregates(
            totals_table, batch_df, sum_columns("total"), Batch("a", batch_id)
        )
        insert_if_absent(first_seen_table, batch_df, ["day"])
    assert_same_rows(
        totals_table.read(), [(None, 11), (1, 111), (2, 1), (3, 1), (4, 10)]
    )
    assert_same_rows(
        first_seen_table.read(), [(None, 1), (1, 1), (2, 1), (3, 1), (4, 10)]
    )


def test_insert_if_absent_adds_only_new_keys(spark, path, rows):
    table = Table(spark, path, SCHEMA, make_day_partition_expr())
    insert_if_absent(table, rows((1, 1), (None, 1)), ["day"])
    insert_if_absent(table, rows((1, 2), (None, 2), (2, 2)), ["day"])
    assert_same_rows(table.read(), [(1, 1), (None, 1), (2, 2)])


def test_replace_overwrites_only_specified_partitions(spark, path, rows):
    table = Table(spark, path, SCHEMA, make_day_partition_expr())
    table.append(rows((1, 1), (2, 2), (3, 3)))
    original_files = table.read([3]).inputFiles()
    table.replace(rows((1, 10)), partitions=[1, 2])
    assert_same_rows(table.read(), [(1, 10), (3, 3)])
    assert table.read([3]).inputFiles() == original_files


def test_concurrent_write_is_detected(spark, path, rows):
    first_writer = Table(spark, path, SCHEMA)
    second_writer = Table(spark, path, SCHEMA)
    first_writer.append(rows((1, 1)))
    with pytest.raises(ConcurrentWriteError):
        second_writer.append(rows((2, 2)))


def test_partitioning_change_is_rejected(spark, path, rows):
    Table(spark, path, SCHEMA, make_day_partition_expr()).append(rows((1, 1)))
    with pytest.raises(ValueError, match="has partitioning"):
        Table(spark, path, SCHEMA, make_day_partition_expr(7)).append(rows((2, 2)))


def test_run_deletes_its_own_expired_folders_and_only_reports_those_of_other_runs(
    spark, path, rows, monkeypatch
):
    def list_versions_on_disk() -> list[int]:
        return sorted(
            int(folder.name.split("-")[0]) for folder in Path(path, "data").iterdir()
        )

    Table(spark, path, SCHEMA).replace(rows((0, 1)))
    OwnFolders.under.cache_clear()
    table = Table(spark, path, SCHEMA)
    for version in (2, 3):
        table.replace(rows((0, version)))
    assert list_versions_on_disk() == [1, 2, 3]
    monkeypatch.setattr(tables, "READER_SECONDS", 0)
    open_table(spark, path).replace(rows((0, 4)))
    assert list_versions_on_disk() == [1, 4]
    assert len(open_table(spark, path).unused_folders()) == 1


@pytest.mark.skipif(find_spec("delta") is not None, reason="Delta Lake is installed")
def test_delta_table_reports_missing_dependency(spark, path):
    with pytest.raises(RuntimeError, match="delta-spark"):
        DeltaKeyedTable(spark, path, SCHEMA, ["day"])


def test_delta_upsert_uses_null_safe_merge_on_all_key_columns(
    spark, path, rows, monkeypatch
):
    mock_delta = MagicMock()
    monkeypatch.setitem(sys.modules, "delta", mock_delta)
    monkeypatch.setitem(sys.modules, "delta.tables", mock_delta)
    table = DeltaKeyedTable(spark, path, rows().schema, ["day", "total"])

    mock_delta.DeltaTable.isDeltaTable.return_value = False
    assert table.upsert(rows()) == 0 and table.read().isEmpty()

    mock_delta.DeltaTable.isDeltaTable.return_value = True
    assert table.upsert(rows((None, 1), (None, 2))) == 2
    source_df, condition = mock_delta.DeltaTable.forPath().alias().merge.call_args.args
    matched_df = (
        rows((None, 1), (None, 3))
        .alias("stored")
        .join(source_df, expr(condition), "semi")
    )
    assert_same_rows(matched_df, [(None, 1)])
