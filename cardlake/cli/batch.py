"""Batch commands: loads, merges, exports and maintenance."""

from argparse import Namespace
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import SparkSession

from cardlake.analytics.gold import GOLD_AGGREGATIONS
from cardlake.cli.command import (
    PARTS,
    TABLE,
    TABLES,
    TOPIC,
    TRANSACTIONS,
    Option,
    command,
    get_committed_parts,
    read_transactions,
)
from cardlake.functions.calendar import arrived_before, start_of_day
from cardlake.jobs import committed_merge, gold_publish
from cardlake.jobs.csv_load import CsvLoader
from cardlake.jobs.erasure import find_inactive_users, erase_users
from cardlake.jobs.incremental_export import IncrementalExport
from cardlake.jobs.ledger import MerchantLedger
from cardlake.jobs.live_bronze import compact_streamed_bronze
from cardlake.jobs.masked_export import export_masked
from cardlake.jobs.monthly_bronze import (
    TARGET_FILE_BYTES,
    MonthlyBronze,
    pack_small_files,
)
from cardlake.jobs.monthly_gold import MerchantTotals, UserTotalsLog, rebuild_gold
from cardlake.jobs.plain_merge import EXPORT_NAME, merge_folder
from cardlake.jobs.publish import publish_folder
from cardlake.jobs.reconcile import reconcile_gold
from cardlake.jobs.restore import BronzeRestore
from cardlake.jobs.star_schema import StarSchema
from cardlake.models.fraud import FraudModel
from cardlake.operators.enrich import enrich
from cardlake.sources.text_folder import list_committed_files, read_text_files
from cardlake.sources.topics import open_topic
from cardlake.streaming.alerts import UserProfiles
from cardlake.tables.stored import open_gold_table, open_table, read_stored
from cardlake.tables.streamed import StreamedTable


def month(text: str) -> date:
    """Parse a YYYY-MM string into the first day of that month."""
    return date.fromisoformat(f"{text}-01")


_CSV = Option("--csv", "the source CSV files: a file, a folder or a pattern")
_REPORT = Option("--report", "where to store what the job left out or found")
_MULTILINE = Option("--multiline", "let quoted cells span lines", action="store_true")
_GOLD = Option("--gold", "the folder of the six gold tables")


@command(_CSV, TOPIC, _REPORT, _MULTILINE)
def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish CSV rows as JSON messages keyed by user. Invalid files are rejected entirely."""
    publish_folder(spark, args.csv, open_topic(args.topic), args.report, args.multiline)


@command(_CSV, TABLES, _MULTILINE)
def load_csv(spark: SparkSession, args: Namespace) -> None:
    """Load CSV files, routing each row to the accepted or quarantine table."""
    CsvLoader(spark, args.tables, args.multiline).load(
        read_text_files(spark, args.csv).all_lines()
    )


@command(
    PARTS,
    Option("--target", "the folder for the merged file"),
    _REPORT,
    Option("--name", "the merged file's name", default=EXPORT_NAME),
)
def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge all part files into one file, dropping lines with a mismatched comma count."""
    merge_folder(spark, args.parts, args.target, args.report, args.name)


@command(
    PARTS,
    Option("--target", "the new folder, or the file to replace"),
    _REPORT,
    Option("--one-file", "publish one file instead of a folder", action="store_true"),
)
def merge_committed(spark: SparkSession, args: Namespace) -> None:
    """Merge the committed part files, respecting quotes."""
    parts = get_committed_parts(spark, args)
    committed_merge.merge_committed(parts, args.target, args.report, args.one_file)


@command(PARTS, Option("--target", "the export's folder"))
def merge_incremental(spark: SparkSession, args: Namespace) -> None:
    """Append the part files committed since the last run to an incremental export."""
    IncrementalExport(spark, args.target).run_on_folder(args.parts)


@command(
    TRANSACTIONS,
    TABLE,
    Option(
        "--month",
        "reload only this arrival month, as YYYY-MM",
        type=month,
        action="append",
    ),
)
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Enrich stored transactions into a bronze table partitioned by arrival month."""
    MonthlyBronze(spark, args.table).load(read_transactions(spark, args), args.month)


@command(
    TABLE,
    Option("--file-bytes", "the size to aim for", type=int, default=TARGET_FILE_BYTES),
)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a table's small files. Also supports streamed bronze tables."""
    if StreamedTable.is_at(spark, args.table):
        files_before, files_after = compact_streamed_bronze(
            spark, args.table, args.file_bytes
        )
    else:
        table = open_table(spark, args.table)
        files_before = sum(map(table.file_count, table.partitions()))
        pack_small_files(table, args.file_bytes)
        files_after = sum(map(table.file_count, table.partitions()))
    print(f"{files_before} files before, {files_after} after")


@command(PARTS, TABLES)
def restore(spark: SparkSession, args: Namespace) -> None:
    """Rebuild bronze from the committed part files into the accepted and quarantine tables."""
    committed_files = list_committed_files(spark, args.parts)
    lines = read_text_files(spark, args.parts, base_names=True).all_lines()
    BronzeRestore(spark, args.tables).restore(lines, committed_files)


@command(TRANSACTIONS, _GOLD)
def build_gold(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the six gold tables from all transactions in a single batch."""
    rebuild_gold(enrich(read_transactions(spark, args)), args.gold)


@command(_GOLD, Option("--target", "the folder for one plain Parquet folder per table"))
def publish_gold(spark: SparkSession, args: Namespace) -> None:
    """Publish the six gold tables for BI tools, replacing the previously published versions."""
    gold_publish.publish_gold(spark, args.gold, args.target)


@command(
    TABLE,
    _GOLD,
    Option(
        "--last-seen-before", "a day, in UTC", type=date.fromisoformat, default=None
    ),
    Option("--users", "or erase each user_id in this table", default=None),
)
def erase(spark: SparkSession, args: Namespace) -> None:
    """Erase users from a backfilled bronze table and from gold, and list the folders to delete."""
    if (args.users is None) == (args.last_seen_before is None):
        raise ValueError("give either --users or --last-seen-before")
    if args.users:
        users = read_stored(spark, args.users)
    else:
        users = find_inactive_users(
            read_stored(spark, args.table), start_of_day(args.last_seen_before)
        )
    result = erase_users(spark, args.table, args.gold, users)
    result.tables.show(truncate=False)
    for folder in result.old_folders:
        print(f"still to be deleted: {folder}")


@command(
    TRANSACTIONS, TABLE, Option("--through", "the last month, as YYYY-MM", type=month)
)
def close_months(spark: SparkSession, args: Namespace) -> None:
    """Close the open months in the merchant ledger."""
    MerchantLedger(spark, args.table).close(
        read_transactions(spark, args), args.through
    )


@command(TRANSACTIONS, TABLES)
def monthly_totals(spark: SparkSession, args: Namespace) -> None:
    """Add newly completed months to the merchant_totals and user_totals_log tables."""
    current_month = datetime.now(UTC).date().replace(day=1)
    completed_months_df = read_transactions(spark, args).filter(
        arrived_before(current_month)
    )
    MerchantTotals(spark, f"{args.tables}/merchant_totals").refresh(completed_months_df)
    UserTotalsLog(spark, f"{args.tables}/user_totals_log").refresh(completed_months_df)


@command(
    Option("analysis", "what the table holds", choices=GOLD_AGGREGATIONS),
    TRANSACTIONS,
    TABLE,
    _REPORT,
)
def reconcile(spark: SparkSession, args: Namespace) -> None:
    """Check a gold table against the transactions, and repair it."""
    bronze = enrich(read_transactions(spark, args))
    reconcile_gold(
        open_gold_table(spark, args.table),
        bronze,
        GOLD_AGGREGATIONS[args.analysis],
        args.report,
    )


@command(TRANSACTIONS, TABLES)
def star(spark: SparkSession, args: Namespace) -> None:
    """Add transactions to the fact table and its card and merchant dimensions."""
    StarSchema(spark, args.tables).load(read_transactions(spark, args))


@command(
    TRANSACTIONS,
    TABLE,
    Option("--secret-file", "a local file with the secret", type=Path),
)
def mask(spark: SparkSession, args: Namespace) -> None:
    """Export the transactions with card numbers masked and tokenised."""
    export_masked(
        read_transactions(spark, args), args.table, args.secret_file.read_text().strip()
    )


@command(TRANSACTIONS, TABLES)
def profiles(spark: SparkSession, args: Namespace) -> None:
    """Build the user profiles that the profile-alerts monitor checks against."""
    UserProfiles(spark, args.tables).rebuild(read_transactions(spark, args))


@command(TRANSACTIONS, Option("--model", "where to save the model"))
def train(spark: SparkSession, args: Namespace) -> None:
    """Train the fraud model on labelled transactions."""
    FraudModel.train(read_transactions(spark, args), args.model)


COMMANDS = (
    publish,
    load_csv,
    merge,
    merge_committed,
    merge_incremental,
    backfill,
    compact,
    restore,
    build_gold,
    publish_gold,
    erase,
    close_months,
    monthly_totals,
    reconcile,
    star,
    mask,
    profiles,
    train,
)
