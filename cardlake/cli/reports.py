"""Reporting and table inspection commands. None of them modify their input."""

from argparse import Namespace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardlake.analytics import (
    customers,
    estimates,
    merchants,
    network,
    quality,
    redelivery,
    risk,
    sequences,
    trade,
)
from cardlake.cli.command import (
    PARTS,
    TABLE,
    TOPIC,
    TRANSACTIONS,
    Option,
    command,
    get_committed_parts,
    read_transactions,
)
from cardlake.jobs.dashboard import build_dashboard
from cardlake.jobs.plain_merge import PlainMerge
from cardlake.models import anomaly, segments
from cardlake.models.forecast import forecast_week, detect_anomalous_hours
from cardlake.plans.catalog import PLANS
from cardlake.sources.text_folder import list_committed_files, read_text_files
from cardlake.sources.topics import open_topic
from cardlake.storage.plain_folder import publish_parquet
from cardlake.tables.stored import open_table, read_stored
from cardlake.tables.streamed import StreamedTable

# Reports whose only required input is the transactions DataFrame.
REPORTS = {
    report_fn.__name__: report_fn
    for report_fn in (
        trade.busiest_hours,
        trade.top_cities_by_value,
        trade.weekend_lift_by_category,
        trade.calendar_rollup,
        trade.fraud_cube,
        trade.large_transactions_when_where,
        trade.error_type_breakdown,
        merchants.top_merchants,
        merchants.merchant_monthly_growth,
        merchants.merchant_mcc_history,
        merchants.merchant_name_variants,
        customers.user_cohort_retention,
        customers.card_monthly_statements,
        customers.recurring_charges,
        estimates.amount_quantiles,
        risk.fraud_hotspots,
        risk.daily_fraud_trend,
        risk.users_above_average_risk,
        risk.user_amount_outliers,
        risk.common_points_of_purchase,
        risk.amount_threshold_backtest,
        sequences.user_velocity,
        sequences.rapid_state_changes,
        sequences.double_charges,
        sequences.refund_matching,
        network.shared_card_groups,
        network.fraud_ring_cores,
        network.fraud_risk_propagation,
        quality.field_quality_profile,
        quality.arrival_delay_profile,
        redelivery.resend_inflation,
        redelivery.fraud_label_corrections,
        anomaly.anomaly_scores,
        segments.segment_users,
    )
}
TOPIC_AUDITS = {
    "offsets": quality.topic_offset_audit,
    "schema": quality.message_schema_drift,
}

_OUTPUT = Option(
    "--output", "write Parquet to this folder instead of printing", default=None
)
_ROWS = Option("--rows", "how many rows to print", type=int, default=20)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        publish_parquet(df, args.output)
    else:
        df.show(args.rows, truncate=False)


@command(
    Option("name", "one of: %(choices)s", choices=REPORTS, metavar="REPORT"),
    TRANSACTIONS,
    _OUTPUT,
    _ROWS,
)
def report(spark: SparkSession, args: Namespace) -> None:
    """Run a report on stored transactions, such as the bronze table."""
    _write_or_show(REPORTS[args.name](read_transactions(spark, args)), args)


@command(
    TRANSACTIONS,
    Option("--sketches", "the table for the daily sketches"),
    _OUTPUT,
    _ROWS,
)
def active_users(spark: SparkSession, args: Namespace) -> None:
    """Store daily sketches of each state's users, and estimate 1, 7 and 30-day active users."""
    sketches = estimates.daily_user_sketches(read_transactions(spark, args))
    _write_or_show(
        estimates.rolling_active_users(publish_parquet(sketches, args.sketches)), args
    )


@command(
    TRANSACTIONS,
    Option("--learn-from", "the first day to learn from", type=date.fromisoformat),
    Option("--week-start", "the first day to forecast", type=date.fromisoformat),
    Option(
        "--unusual",
        "keep only the hours that turned out far from it",
        action="store_true",
    ),
    _OUTPUT,
    _ROWS,
)
def forecast(spark: SparkSession, args: Namespace) -> None:
    """Forecast one week of hourly transaction counts per state."""
    forecast_df = forecast_week(
        read_transactions(spark, args), args.learn_from, args.week_start
    )
    _write_or_show(
        detect_anomalous_hours(forecast_df) if args.unusual else forecast_df, args
    )


@command(PARTS, _OUTPUT, _ROWS)
def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Compute the daily dashboard metrics from the committed part files."""
    _write_or_show(build_dashboard(get_committed_parts(spark, args)), args)


@command(PARTS, _OUTPUT, _ROWS)
def audit_parts(spark: SparkSession, args: Namespace) -> None:
    """Report how the merge would handle each file in the consumer's folder."""
    merge = PlainMerge(
        read_text_files(spark, f"{args.parts}/*", base_names=True).all_lines()
    )
    _write_or_show(merge.file_report(list_committed_files(spark, args.parts)), args)


@command(Option("aspect", "what to audit", choices=TOPIC_AUDITS), TOPIC, _OUTPUT, _ROWS)
def audit_topic(spark: SparkSession, args: Namespace) -> None:
    """Check the topic's partitions for gaps and skew, or its messages for schema drift."""
    _write_or_show(TOPIC_AUDITS[args.aspect](open_topic(args.topic).read(spark)), args)


@command(
    Option("plan", "one of: %(choices)s", choices=PLANS, metavar="PLAN"),
    Option("--data", "the folder of input tables"),
    _OUTPUT,
    _ROWS,
)
def run(spark: SparkSession, args: Namespace) -> None:
    """Run any job end to end on a folder of input tables."""
    _write_or_show(PLANS[args.plan](spark, args.data), args)


@command(TABLE, _ROWS)
def show(spark: SparkSession, args: Namespace) -> None:
    """Print the first rows of a stored table."""
    read_stored(spark, args.table).show(args.rows, truncate=False)


@command(
    TABLE, Option("--target", "the folder to fill, or to replace an earlier copy in")
)
def snapshot(spark: SparkSession, args: Namespace) -> None:
    """Copy the current rows of a stored table to plain Parquet, which any tool can open."""
    publish_parquet(read_stored(spark, args.table), args.target)


@command(TABLE)
def unused(spark: SparkSession, args: Namespace) -> None:
    """List the folders and files of a stored table that its readers no longer need."""
    if StreamedTable.is_at(spark, args.table):
        paths = StreamedTable(spark, args.table).unused_paths()
    else:
        paths = open_table(spark, args.table).unused_folders()
    for path in paths:
        print(path)


COMMANDS = (
    report,
    active_users,
    forecast,
    dashboard,
    audit_parts,
    audit_topic,
    run,
    show,
    snapshot,
    unused,
)
