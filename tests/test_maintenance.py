"""Test batch jobs on stored tables: monthly bronze, repairs, star schema and masked export."""

import hashlib
import hmac
from datetime import UTC, date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from cardlake.analytics.gold import USER_BEHAVIOR
from cardlake.frames import stacked
from cardlake.functions.calendar import arrived_before, event_date, month_index
from cardlake.jobs import live_bronze, monthly_bronze
from cardlake.jobs.erasure import find_inactive_users, erase_users
from cardlake.jobs.ledger import MerchantLedger
from cardlake.jobs.live_bronze import compact_streamed_bronze
from cardlake.jobs.masked_export import export_masked, tokenize_card_number
from cardlake.jobs.monthly_bronze import MonthlyBronze, RowCountError
from cardlake.jobs.monthly_gold import MerchantTotals, UserTotalsLog, rebuild_gold
from cardlake.jobs.reconcile import reconcile_gold
from cardlake.jobs.star_schema import CARD_ATTRIBUTES, MERCHANT_ATTRIBUTES, StarSchema
from cardlake.plans.exports import card_masked_export, star_schema_load
from cardlake.plans.workspace import drop_run_timestamps
from cardlake.schema import MESSAGE_SCHEMA
from cardlake.sources.dataset import Dataset
from cardlake.sources.topics import FolderTopic
from cardlake.streaming.bronze import BronzeIngest
from cardlake.streaming.gold import start_gold_table
from cardlake.tables.stored import read_stored
from cardlake.tables.streamed import StreamedTable
from cardlake.tables.table import Table
from tests.comparing import assert_same_rows, collect_rows
from tests.made_up import make_message_rows, record, transactions, write_parquet

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


def make_record_with_arrival_month(month: int, **overrides) -> dict:
    return record(**overrides) | {
        "kafka_timestamp": datetime(2024, month, 1, tzinfo=UTC)
    }


def test_reload_overwrites_only_the_requested_month(spark, tmp_path):
    bronze = MonthlyBronze(spark, str(tmp_path))
    bronze.load(
        transactions(
            spark,
            make_record_with_arrival_month(1),
            make_record_with_arrival_month(1),
            make_record_with_arrival_month(2),
        )
    )
    february_files = bronze.table.read([month_index(FEBRUARY)]).inputFiles()
    bronze.load(
        transactions(
            spark,
            make_record_with_arrival_month(1, amount=1.0),
            make_record_with_arrival_month(2, amount=1.0),
        ),
        [JANUARY],
    )
    amounts_df = bronze.read().select("arrival_month", "amount")
    assert_same_rows(amounts_df, [(JANUARY, 1.0), (FEBRUARY, 12.5)])
    assert bronze.table.read([month_index(FEBRUARY)]).inputFiles() == february_files


@pytest.fixture
def fragmented(spark, tmp_path, small_data) -> MonthlyBronze:
    bronze = MonthlyBronze(spark, str(tmp_path))
    bronze.append(Dataset(spark, small_data).transactions().repartition(6))
    return bronze


def test_compaction_preserves_rows_and_meets_target_file_size(fragmented):
    original_rows = collect_rows(fragmented.read())
    fragmented.compact(
        target_bytes=fragmented.table.size(month_index(JANUARY)) // 2 + 1
    )
    assert fragmented.files_per_month()[JANUARY] == 2
    fragmented.compact()
    assert set(fragmented.files_per_month().values()) == {1}
    assert_same_rows(fragmented.read(), original_rows)

    version = fragmented.table.version
    fragmented.compact()
    assert fragmented.table.version == version


def test_compaction_does_not_commit_on_row_count_mismatch(
    spark, fragmented, monkeypatch
):
    original_files = sorted(fragmented.read().inputFiles())
    monkeypatch.setattr(
        monthly_bronze, "stacked", lambda monthly_dfs: stacked(monthly_dfs).limit(5)
    )
    with pytest.raises(RowCountError):
        fragmented.compact()
    assert (
        sorted(MonthlyBronze(spark, fragmented.table.path).read().inputFiles())
        == original_files
    )


def test_streams_resume_after_bronze_compaction(spark, tmp_path, at, monkeypatch):
    ingest = BronzeIngest(spark, FolderTopic(str(tmp_path / "topic")), at)

    def ingest_message(offset: int, month: int) -> None:
        message = make_message_rows([record()], offset)[
            0
        ] | make_record_with_arrival_month(month)
        write_parquet(tmp_path / f"topic/{offset}.parquet", [message], MESSAGE_SCHEMA)
        ingest.run()

    def refresh_gold_and_get_count() -> int:
        gold_df = start_gold_table(ingest.read_stream(), USER_BEHAVIOR, at).result()
        return gold_df.first().transaction_count

    ingest_message(0, month=1)
    assert refresh_gold_and_get_count() == 1
    ingest_message(1, month=1)
    ingest_message(2, month=2)
    original_rows = collect_rows(ingest.read())
    assert compact_streamed_bronze(spark, ingest.path) == (3, 2)
    assert_same_rows(ingest.read(), original_rows)
    assert refresh_gold_and_get_count() == 3

    for path in StreamedTable(spark, ingest.path).unused_paths():
        if path.endswith(".parquet"):
            Path(path.removeprefix("file:")).unlink()
    ingest_message(3, month=2)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(live_bronze, "pack_small_files", lambda *_: 1 / 0)
        compact_streamed_bronze(spark, ingest.path)
    assert ingest.read().count() == 4
    assert compact_streamed_bronze(spark, ingest.path) == (3, 2)
    assert refresh_gold_and_get_count() == read_stored(spark, ingest.path).count() == 4


def test_ledger_records_late_arrivals_and_corrections_as_adjustments(spark, tmp_path):
    df = transactions(
        spark,
        *(
            make_record_with_arrival_month(1, is_fraud="Yes"),
            make_record_with_arrival_month(1, is_fraud="Yes"),
            make_record_with_arrival_month(2, is_fraud="No"),
        ),
        *(
            make_record_with_arrival_month(3),
            make_record_with_arrival_month(4, amount=5.0),
            make_record_with_arrival_month(4, day=32),
            make_record_with_arrival_month(5, amount=1.0),
        ),
    )
    for close_month in (JANUARY, JANUARY, date(2024, 4, 1)):
        ledger = MerchantLedger(spark, str(tmp_path))
        ledger.close(df, close_month)
    assert_same_rows(
        ledger.table.read().drop(
            "event_month", "merchant_name", "merchant_city", "mcc"
        ),
        [
            (JANUARY, "regular", 1, 12.5, 1),
            (FEBRUARY, "adjustment", 0, 0.0, -1),
            (date(2024, 4, 1), "adjustment", 1, 5.0, 0),
        ],
    )


def test_retrying_interrupted_erasure_removes_all_user_data(spark, at, monkeypatch):
    inactive_user_records = [
        make_record_with_arrival_month(1, user_id="leaver", mcc="1"),
        make_record_with_arrival_month(1, user_id="", message_key="leaver"),
    ]
    bronze_path = at.table("bronze")
    gold_path = at.table("gold")
    MonthlyBronze(spark, bronze_path).load(
        transactions(
            spark,
            make_record_with_arrival_month(1),
            make_record_with_arrival_month(2),
            *inactive_user_records,
        )
    )
    rebuild_gold(read_stored(spark, bronze_path), gold_path)
    inactive_users = find_inactive_users(
        read_stored(spark, bronze_path), datetime(2024, 2, 1, tzinfo=UTC)
    )
    original_write = Table._write

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            Table,
            "_write",
            lambda *args: original_write(*args) if args[0].keys else 1 / 0,
        )
        erase_users(spark, bronze_path, gold_path, inactive_users)
    receipt = erase_users(spark, bronze_path, gold_path, inactive_users)

    assert {row.transaction_count for row in receipt.tables.collect()} == {2, 0}
    assert receipt.old_folders == []
    assert not any(
        b"leaver" in file.read_bytes() for file in Path(at.tables).rglob("*.parquet")
    )


def test_monthly_totals_refresh_is_idempotent(spark, tmp_path):
    df = transactions(
        spark,
        make_record_with_arrival_month(1),
        make_record_with_arrival_month(2),
        make_record_with_arrival_month(2, amount=None),
    )
    for snapshot_df in (df.filter(arrived_before(FEBRUARY)), df, df):
        merchant_totals = MerchantTotals(spark, str(tmp_path / "upserted"))
        user_totals_log = UserTotalsLog(spark, str(tmp_path / "appended"))
        merchant_totals.refresh(snapshot_df)
        user_totals_log.refresh(snapshot_df)
    assert_same_rows(
        merchant_totals.versions().select(
            "batch_month", "transaction_count", "upsert_action"
        ),
        [(JANUARY, 1, "inserted"), (FEBRUARY, 3, "replaced")],
    )
    assert_same_rows(
        user_totals_log.read(),
        [(JANUARY, "u1", 1, 12.5, 0, False), (FEBRUARY, "u1", 3, 25.0, 0, True)],
    )


def test_reconcile_gold_reports_and_repairs_each_discrepancy_type(spark, tmp_path):
    def create_user_transactions(*user_ids):
        return transactions(spark, *(record(user_id=user_id) for user_id in user_ids))

    bronze_df = create_user_transactions("fine", "behind", "behind", "twice", None)
    report_path = str(tmp_path / "report")
    gold_table = Table(spark, str(tmp_path / "gold"), USER_BEHAVIOR(bronze_df).schema)
    gold_table.append(
        USER_BEHAVIOR(create_user_transactions("fine", "behind", "twice", "gone"))
    )
    gold_table.append(USER_BEHAVIOR(create_user_transactions("twice")))

    assert_same_rows(
        reconcile_gold(gold_table, bronze_df, USER_BEHAVIOR, report_path),
        [
            ("fine", "ok", 1, 1),
            ("behind", "stale", 1, 1),
            ("twice", "duplicated", 2, 1),
            ("gone", "orphaned", 1, 1),
            (None, "missing", 0, None),
        ],
    )
    assert_same_rows(
        drop_run_timestamps(gold_table.read()),
        drop_run_timestamps(USER_BEHAVIOR(bronze_df)),
    )
    version = gold_table.version
    rerun_report_df = reconcile_gold(gold_table, bronze_df, USER_BEHAVIOR, report_path)
    assert {row.finding for row in rerun_report_df.collect()} == {
        "ok"
    } and gold_table.version == version


def test_facts_match_source_with_one_surrogate_key_per_dimension_member(
    spark, awkward_data, hot_keys
):
    facts_df = star_schema_load(spark, awkward_data)
    attributes_df = facts_df.drop("card_key", "merchant_key")
    source_df = (
        Dataset(spark, awkward_data)
        .transactions()
        .withColumn("event_date", event_date())
    )
    assert_same_rows(attributes_df, source_df.select(*attributes_df.columns))
    for key_col, attribute_cols in (
        ("card_key", CARD_ATTRIBUTES),
        ("merchant_key", MERCHANT_ATTRIBUTES),
    ):
        pairs = set(collect_rows(facts_df.select(key_col, *attribute_cols)))
        keys = {pair[0] for pair in pairs} - {None}
        members = {pair[1:] for pair in pairs}
        assert len(keys) == len(members) == len(pairs)


def test_incremental_loads_preserve_keys_without_duplicating_facts(spark, tmp_path):
    df = transactions(
        spark,
        make_record_with_arrival_month(1),
        make_record_with_arrival_month(2, user_id="a"),
        make_record_with_arrival_month(2, mcc=None),
    )
    star = StarSchema(spark, str(tmp_path))
    star.load(df.filter(arrived_before(FEBRUARY)))
    initial_rows = collect_rows(star.read())
    for _ in range(2):
        star.load(df)
    assert star.read().count() == 3 and set(initial_rows) <= set(
        collect_rows(star.read())
    )
    assert [dimension.table.read().count() for dimension in star.dimensions] == [2, 2]


def test_export_masks_and_tokenizes_card_numbers(spark, tmp_path):
    # The secret and card numbers are synthetic test values.
    secret = "made-up secret"
    expected_masks = {
        "0900123456781234": "************1234",
        "1🌿345": "*🌿345",
        "1234": "****",
        "7": "*",
    }
    df = transactions(
        spark, *(record(card_number=card) for card in [*expected_masks, "", None])
    )

    def expected_token(card: str) -> str:
        digest = hmac.new(
            hashlib.sha256(secret.encode()).digest(), card.encode(), "sha256"
        )
        return digest.hexdigest().translate(str.maketrans("0123456789", "ghijklmnop"))

    export_masked(df, str(tmp_path), "an earlier made-up secret")
    assert_same_rows(
        export_masked(df, str(tmp_path), secret).select("masked_card", "card_token"),
        [(mask, expected_token(card)) for card, mask in expected_masks.items()]
        + [(None, None)] * 2,
    )
    assert spark.read.parquet(str(tmp_path)).count() == df.count()
    exported_bytes = b"".join(
        path.read_bytes() for path in Path(tmp_path).rglob("*") if path.is_file()
    )
    assert (
        b"card_number" not in exported_bytes and secret.encode() not in exported_bytes
    )


def test_hmac_key_is_not_exposed_in_query_plan(spark, small_data, capsys):
    # The secret is a synthetic test value.
    secret = "made-up secret"
    df = Dataset(spark, small_data).transactions()
    df.select(tokenize_card_number(spark, col("card_number"), secret)).explain(
        extended=True
    )
    key_prefix = hashlib.sha256(secret.encode()).digest()[:6]
    plan = capsys.readouterr().out.lower()
    assert not any(
        bytes(byte ^ pad for byte in key_prefix).hex() in plan
        for pad in (0, 0x36, 0x5C)
    )
    with pytest.raises(ValueError):
        tokenize_card_number(spark, col("card_number"), "")


def test_masked_export_preserves_other_columns(spark, awkward_data):
    passthrough_df = card_masked_export(spark, awkward_data).drop(
        "masked_card", "card_token"
    )
    assert_same_rows(
        passthrough_df,
        Dataset(spark, awkward_data).transactions().select(*passthrough_df.columns),
    )
