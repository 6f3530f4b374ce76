"""Plans for business reports on the stored transactions."""

from pyspark.sql import DataFrame, SparkSession

from cardlake.analytics import customers, estimates, merchants, trade
from cardlake.sources.dataset import Dataset
from cardlake.storage.plain_folder import publish_parquet
from cardlake.storage.scratch import new_work_folder


def busiest_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours with the most transactions, overall and by day of week."""
    return trade.busiest_hours(Dataset(spark, data_dir).transactions())


def top_cities_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cities by transaction value, with their share of the total."""
    return trade.top_cities_by_value(Dataset(spark, data_dir).transactions())


def weekend_lift_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare average daily sales on weekends and weekdays, by merchant category."""
    return trade.weekend_lift_by_category(Dataset(spark, data_dir).transactions())


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up volume, value, fraud and users by day, month, quarter, year and grand total."""
    return trade.calendar_rollup(Dataset(spark, data_dir).transactions())


def large_transactions_when_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down large transactions by hour and city."""
    return trade.large_transactions_when_where(Dataset(spark, data_dir).transactions())


def error_type_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down errors by type and card entry mode."""
    return trade.error_type_breakdown(Dataset(spark, data_dir).transactions())


def top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top twenty merchants by volume and by value, with both ranks."""
    return merchants.top_merchants(Dataset(spark, data_dir).transactions())


def merchant_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each merchant's monthly transaction value, growth and share of the monthly total."""
    return merchants.merchant_monthly_growth(Dataset(spark, data_dir).transactions())


def merchant_mcc_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective periods of each merchant's dominant category code (MCC)."""
    return merchants.merchant_mcc_history(Dataset(spark, data_dir).transactions())


def merchant_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each merchant name variant to its canonical name and combined transaction totals."""
    return merchants.merchant_name_variants(Dataset(spark, data_dir).transactions())


def user_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly user retention by first-transaction cohort."""
    return customers.user_cohort_retention(Dataset(spark, data_dir).transactions())


def card_monthly_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly statements per user and card."""
    return customers.card_monthly_statements(Dataset(spark, data_dir).transactions())


def recurring_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect monthly subscription charges."""
    return customers.recurring_charges(Dataset(spark, data_dir).transactions())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate amount quantiles by category and card entry mode."""
    return estimates.amount_quantiles(Dataset(spark, data_dir).transactions())


def approx_rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 1-, 7- and 30-day active users per state from stored daily sketches."""
    sketches = estimates.daily_user_sketches(Dataset(spark, data_dir).transactions())
    stored_sketches = publish_parquet(sketches, new_work_folder(spark, "daily_users"))
    return estimates.rolling_active_users(stored_sketches)


def fraud_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a BI cube of volume and fraud by state, category, card entry mode and amount band."""
    cube = trade.fraud_cube(Dataset(spark, data_dir).transactions())
    return publish_parquet(cube, new_work_folder(spark, "fraud_cube"))
