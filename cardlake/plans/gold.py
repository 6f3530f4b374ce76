"""Plans for the six gold aggregations: in batch, with distinct counts, and incremental."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.analytics import gold
from cardlake.analytics.gold import GoldAggregation, DistinctCount, exact_distinct
from cardlake.functions.calendar import utc_month
from cardlake.jobs.erasure import find_inactive_users, erase_users
from cardlake.jobs.ledger import MerchantLedger
from cardlake.jobs.monthly_bronze import MonthlyBronze
from cardlake.jobs.monthly_gold import MerchantTotals, UserTotalsLog, rebuild_gold
from cardlake.operators.enrich import enrich
from cardlake.plans.workspace import create_run_locations, drop_run_timestamps
from cardlake.sources.dataset import Dataset
from cardlake.storage.scratch import new_work_folder
from cardlake.streaming.batch_log import BatchLog
from cardlake.streaming.bronze import BronzeIngest
from cardlake.streaming.gold import start_distinct_estimates, start_gold_table
from cardlake.streaming.medallion import MedallionApp
from cardlake.streaming.seeded_gold import SeededCityGold


def _run_batch_analysis(
    aggregation: GoldAggregation,
    data: Dataset,
    count_distinct: DistinctCount | None = None,
) -> DataFrame:
    return drop_run_timestamps(aggregation(enrich(data.transactions()), count_distinct))


def _streamed(aggregation: GoldAggregation, data: Dataset) -> DataFrame:
    locations = create_run_locations(data.spark, aggregation.name)
    return drop_run_timestamps(
        start_gold_table(
            enrich(data.transaction_stream()), aggregation, locations
        ).result()
    )


def hourly_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, value and fraud by hour of day."""
    return _run_batch_analysis(gold.HOURLY_PATTERNS, Dataset(spark, data_dir))


def city_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, value and fraud by city and state."""
    return _run_batch_analysis(gold.CITY_PERFORMANCE, Dataset(spark, data_dir))


def merchant_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, value and fraud by merchant, city and category."""
    return _run_batch_analysis(gold.MERCHANT_PERFORMANCE, Dataset(spark, data_dir))


def fraud_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fraud by hour, city, amount band and card entry mode."""
    return _run_batch_analysis(gold.FRAUD_PATTERNS, Dataset(spark, data_dir))


def user_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spending, fraud and errors by user."""
    return _run_batch_analysis(gold.USER_BEHAVIOR, Dataset(spark, data_dir))


def weekend_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekend and weekday volume, value and fraud."""
    return _run_batch_analysis(gold.WEEKEND_ANALYSIS, Dataset(spark, data_dir))


def hourly_patterns_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, value, fraud and exact distinct users by hour of day."""
    return _run_batch_analysis(
        gold.HOURLY_PATTERNS, Dataset(spark, data_dir), exact_distinct
    )


def city_performance_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, value, fraud and exact distinct users and merchants by city and state."""
    return _run_batch_analysis(
        gold.CITY_PERFORMANCE, Dataset(spark, data_dir), exact_distinct
    )


def merchant_performance_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, value, fraud and exact distinct users by merchant, city and category."""
    return _run_batch_analysis(
        gold.MERCHANT_PERFORMANCE, Dataset(spark, data_dir), exact_distinct
    )


def fraud_patterns_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fraud and exact distinct victims by hour, city, amount band and card entry mode."""
    return _run_batch_analysis(
        gold.FRAUD_PATTERNS, Dataset(spark, data_dir), exact_distinct
    )


def user_behavior_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spending, fraud, errors and exact distinct cities and merchants by user."""
    user_metrics = _run_batch_analysis(
        gold.USER_BEHAVIOR, Dataset(spark, data_dir), exact_distinct
    )
    spending_columns = (
        "user_id",
        "transaction_count",
        "total_spent",
        "avg_transaction",
    )
    leading_columns = (*spending_columns, *gold.USER_BEHAVIOR.distinct)
    return user_metrics.select(
        *leading_columns, *user_metrics.drop(*leading_columns).columns
    )


def weekend_analysis_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekend and weekday volume, value, fraud and exact distinct users."""
    return _run_batch_analysis(
        gold.WEEKEND_ANALYSIS, Dataset(spark, data_dir), exact_distinct
    )


def gold_hourly_patterns_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert volume, value and fraud by hour of day from the stream."""
    return _streamed(gold.HOURLY_PATTERNS, Dataset(spark, data_dir))


def gold_city_performance_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert volume, value and fraud by city and state from the stream."""
    return _streamed(gold.CITY_PERFORMANCE, Dataset(spark, data_dir))


def gold_merchant_performance_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert volume, value and fraud by merchant, city and category from the stream."""
    return _streamed(gold.MERCHANT_PERFORMANCE, Dataset(spark, data_dir))


def gold_fraud_patterns_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert fraud metrics by hour, city, amount band and card entry mode from the stream."""
    return _streamed(gold.FRAUD_PATTERNS, Dataset(spark, data_dir))


def gold_user_behavior_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert spending, fraud and errors by user from the stream."""
    return _streamed(gold.USER_BEHAVIOR, Dataset(spark, data_dir))


def gold_weekend_analysis_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert weekend and weekday volume, value and fraud from the stream."""
    return _streamed(gold.WEEKEND_ANALYSIS, Dataset(spark, data_dir))


def medallion_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the topic through bronze and return all six gold tables in one DataFrame."""
    topic = Dataset(spark, data_dir).topic()
    locations = create_run_locations(spark, "medallion")
    return MedallionApp(BronzeIngest(spark, topic, locations)).run()


def stream_batch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bronze and gold streams and return their micro-batch log."""
    topic = Dataset(spark, data_dir).topic()
    locations = create_run_locations(spark, "medallion")
    batch_log = BatchLog(spark, locations.table("batch_log"))
    MedallionApp(BronzeIngest(spark, topic, locations), log=batch_log).run()
    return batch_log.read().drop("logged_at")


def stream_approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running approximate distinct counts for all six aggregations."""
    enriched_stream = enrich(Dataset(spark, data_dir).transaction_stream())
    return start_distinct_estimates(
        enriched_stream, create_run_locations(spark, "estimates")
    ).result()


def gold_from_files_and_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the city gold table from the source files, then update it from the topic."""
    data = Dataset(spark, data_dir)
    city_gold = SeededCityGold(spark, create_run_locations(spark, "cities"))
    city_gold.load_history(data.source_lines())
    return city_gold.start(data.topic()).result()


def gold_upsert_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return merchant totals per monthly upsert, showing inserted, updated and unchanged rows."""
    totals = MerchantTotals(spark, new_work_folder(spark, "merchant_totals"))
    totals.refresh(Dataset(spark, data_dir).transactions())
    return totals.versions()


def gold_append_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append user totals for each month and return the log with each user's current row flagged."""
    totals_log = UserTotalsLog(spark, new_work_folder(spark, "user_totals_log"))
    totals_log.refresh(Dataset(spark, data_dir).transactions())
    return totals_log.read()


def monthly_close_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly close for every arrival month and return the merchant ledger."""
    transactions = Dataset(spark, data_dir).transactions()
    ledger = MerchantLedger(spark, new_work_folder(spark, "ledger"))
    if latest_month := transactions.agg(F.max(utc_month("kafka_timestamp"))).first()[0]:
        ledger.close(transactions, latest_month)
    return ledger.table.read()


def user_erasure(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2024, 2, 1, tzinfo=UTC),
) -> DataFrame:
    """Erase users inactive since `cutoff` from bronze and gold, and return the erasure report."""
    locations = create_run_locations(spark, "erasure")
    bronze = MonthlyBronze(spark, locations.table("bronze"))
    bronze.load(Dataset(spark, data_dir).transactions())
    rebuild_gold(bronze.read(), locations.table("gold"))
    inactive_users = find_inactive_users(bronze.read(), cutoff)
    return erase_users(
        spark, locations.table("bronze"), locations.table("gold"), inactive_users
    ).tables
