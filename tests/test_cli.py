"""End-to-end tests for every CLI command."""

import shlex
from pathlib import Path

import pytest

from cardlake.cli import build_parser
from cardlake.jobs.plain_merge import EXPORT_NAME
from cardlake.schema import RECORD_SCHEMA
from cardlake.tables.stored import read_stored
from tests.made_up import SOURCE_HEADER, make_source_line

STREAM_ARGS_TEMPLATE = (
    "--topic {0}/topic --tables {0}/tables --checkpoints {0}/checkpoints"
)


@pytest.fixture
def run(spark, tmp_path):
    def run_command(command: str) -> None:
        args = build_parser().parse_args(
            shlex.split(command.format(shlex.quote(str(tmp_path))))
        )
        args.run(spark, args)

    return run_command


@pytest.fixture
def rows_in(spark, tmp_path):
    return lambda table: read_stored(spark, str(tmp_path / table)).count()


@pytest.fixture
def published(run, tmp_path) -> None:
    rows = [
        make_source_line(),
        make_source_line(),
        make_source_line(user_id="u2", merchant_name='"Inn, Ltd."'),
    ]
    (tmp_path / "source.csv").write_text("\n".join([SOURCE_HEADER, *rows]))
    run("publish --csv {0}/source.csv --topic {0}/topic --report {0}/refused")


def test_csv_ingestion_and_export_commands(published, run, rows_in, tmp_path):
    parts_arg = "--parts {0}/tables/csv_parts"
    run(f"consume {STREAM_ARGS_TEMPLATE} --start 2020-01-01")
    run(f"merge {parts_arg} --target {{0}}/bi --report {{0}}/merge_report")
    run(
        f"merge-committed {parts_arg} --target {{0}}/bi/all.csv --report {{0}}/rejected --one-file"
    )
    run(f"merge-incremental {parts_arg} --target {{0}}/growing")
    (tmp_path / "tables/csv_parts/stray.csv").write_text("left,behind\n")
    run(f"restore {parts_arg} --tables {{0}}/restored")
    run(f"dashboard {parts_arg} --output {{0}}/days")
    run(f"audit-parts {parts_arg} --output {{0}}/files")

    def count_data_rows(*files: Path) -> int:
        return sum(len(file.read_text().splitlines()) - 1 for file in files)

    assert count_data_rows(tmp_path / "bi" / EXPORT_NAME) == 2
    assert count_data_rows(tmp_path / "bi" / "all.csv") == 3
    assert count_data_rows(*tmp_path.glob("growing/run=*/*.csv")) == 3
    assert (rows_in("days"), rows_in("restored/accepted")) == (1, 3)
    assert rows_in("files") == len(list(tmp_path.glob("tables/csv_parts/*.csv")))


def test_medallion_and_reconciliation_commands(published, run, rows_in, capsys):
    bronze_arg = "--transactions {0}/tables/bronze/transactions"
    user_table_arg = "--table {0}/tables/gold/user_behavior"
    run(f"medallion {STREAM_ARGS_TEMPLATE} --batch-log --estimate-distinct")
    run(f"bronze {STREAM_ARGS_TEMPLATE}")
    run("compact --table {0}/tables/bronze/transactions")
    run("unused --table {0}/tables/bronze/transactions")
    run("publish-gold --gold {0}/tables/gold --target {0}/bi")
    run(f"reconcile user_behavior {bronze_arg} {user_table_arg} --report {{0}}/r")
    run(f"show {user_table_arg}")
    run(f"unused {user_table_arg}")
    assert "cities_visited" in capsys.readouterr().out
    assert (rows_in("tables/batch_log"), rows_in("r"), rows_in("bi/user_behavior")) == (
        7,
        2,
        2,
    )


def test_bronze_and_topic_report_commands(spark, published, run, rows_in, tmp_path):
    bronze_arg = "--transactions {0}/tables/bronze/transactions"
    run(f"bronze {STREAM_ARGS_TEMPLATE} --positions")
    run(f"report user_velocity {bronze_arg} --output {{0}}/pace")
    run(f"active-users {bronze_arg} --sketches {{0}}/sketches --output {{0}}/active")
    run(
        f"forecast {bronze_arg} --learn-from 2024-01-01 --week-start 2024-01-22 --output {{0}}/week"
    )
    run("audit-topic schema --topic {0}/topic --output {0}/fields")
    run("snapshot --table {0}/pace --target {0}/plain")

    velocity_rows = spark.read.parquet(str(tmp_path / "plain")).collect()
    assert len({row.delivery_id for row in velocity_rows}) == 3
    assert sorted(row.count_1h for row in velocity_rows) == [1, 2, 2]
    assert (rows_in("active"), rows_in("week"), rows_in("fields")) == (
        1,
        7 * 24,
        len(RECORD_SCHEMA),
    )


def test_other_streaming_commands(published, run, rows_in, tmp_path):
    run(f"gold hourly_patterns {STREAM_ARGS_TEMPLATE} --append")
    run(f"gold-from-history --csv {{0}}/source.csv {STREAM_ARGS_TEMPLATE}")
    run(f"quarantine {STREAM_ARGS_TEMPLATE}")
    run(f"drop-resent {STREAM_ARGS_TEMPLATE}")
    run(f"monitor current-transactions {STREAM_ARGS_TEMPLATE}")
    run("load-csv --csv {0}/source.csv --tables {0}/tables")
    assert rows_in("tables/gold_history/hourly_patterns") == 1
    assert rows_in("tables/gold/city_performance_with_history") == 1
    assert (tmp_path / "tables/validated_messages/status=passed").exists()
    assert (
        rows_in("tables/unique_records") == rows_in("tables/current_transactions") == 2
    )
    assert rows_in("tables/accepted") == 3


def test_jobs_on_stored_transactions(
    spark, published, run, rows_in, small_data, tmp_path
):
    path = f"{small_data}/card_transactions.parquet"
    transactions_arg = f"--transactions {shlex.quote(path)}"
    # Dummy secret for testing only.
    (tmp_path / "secret").write_text("made-up secret\n")
    run(f"backfill {transactions_arg} --table {{0}}/bronze")
    run(
        f"backfill {transactions_arg} --table {{0}}/bronze --month 2023-12 --month 2024-01"
    )
    run("compact --table {0}/bronze")
    run(f"monthly-totals {transactions_arg} --tables {{0}}/tables")
    run(f"star {transactions_arg} --tables {{0}}/star")
    run(f"mask {transactions_arg} --table {{0}}/masked --secret-file {{0}}/secret")
    run(f"profiles {transactions_arg} --tables {{0}}/tables")
    run(f"train {transactions_arg} --model {{0}}/model")
    run(f"score --model {{0}}/model {STREAM_ARGS_TEMPLATE}")

    expected_count = spark.read.parquet(path).count()
    assert (
        rows_in("bronze")
        == rows_in("star/fact_transaction")
        == rows_in("masked")
        == expected_count
    )
    assert (
        rows_in("tables/profile_limits") > 0 and rows_in("tables/merchant_totals") > 0
    )
    assert spark.read.parquet(str(tmp_path / "tables/fraud_scores")).count() == 3


def test_close_months_and_erase_commands(published, run, rows_in):
    run(f"bronze {STREAM_ARGS_TEMPLATE} --positions")
    run("backfill --transactions {0}/tables/bronze/transactions --table {0}/bronze")
    run("build-gold --transactions {0}/bronze --gold {0}/gold")
    run("close-months --transactions {0}/bronze --table {0}/ledger --through 2999-01")
    run("erase --table {0}/bronze --gold {0}/gold --last-seen-before 2999-01-01")
    assert (rows_in("ledger"), rows_in("bronze"), rows_in("gold/user_behavior")) == (
        2,
        0,
        0,
    )


def test_compact_rejects_non_table_path(published, run):
    with pytest.raises(FileNotFoundError, match="no table"):
        run("compact --table {0}/topic")


def test_run_command_executes_plan(run, rows_in, small_data):
    run(f"run busiest_hours --data {shlex.quote(small_data)} --output {{0}}/hours")
    assert rows_in("hours") == 8 * 24


@pytest.mark.parametrize("line", ["", "bronze --topic t", "run no_such_plan --data d"])
def test_parser_rejects_invalid_commands(line):
    with pytest.raises(SystemExit):
        build_parser().parse_args(line.split())
