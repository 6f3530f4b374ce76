"""Plans for fraud and billing analysis of the stored transactions."""

from pyspark.sql import DataFrame, SparkSession

from cardlake.analytics import network, risk, sequences
from cardlake.sources.dataset import Dataset


def fraud_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cities and merchants with a statistically significant excess of fraud."""
    return risk.fraud_hotspots(Dataset(spark, data_dir).transactions())


def daily_fraud_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's daily fraud rate with the preceding week."""
    return risk.daily_fraud_trend(Dataset(spark, data_dir).transactions())


def users_above_average_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users whose fraud or error rate exceeds the rate across all transactions."""
    return risk.users_above_average_risk(Dataset(spark, data_dir).transactions())


def user_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier purchases far above the user's typical amount."""
    return risk.user_amount_outliers(Dataset(spark, data_dir).transactions())


def common_points_of_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchants where many cards were used shortly before their first fraudulent charge."""
    return risk.common_points_of_purchase(Dataset(spark, data_dir).transactions())


def amount_threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest every amount threshold, reporting transactions flagged and fraud detected."""
    return risk.amount_threshold_backtest(Dataset(spark, data_dir).transactions())


def user_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with the user's velocity over the trailing hour and day."""
    return sequences.user_velocity(Dataset(spark, data_dir).transactions())


def rapid_state_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cards with card-present transactions in two states within an hour."""
    return sequences.rapid_state_changes(Dataset(spark, data_dir).transactions())


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate charges within two minutes of each other."""
    return sequences.double_charges(Dataset(spark, data_dir).transactions())


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to a candidate original purchase."""
    return sequences.refund_matching(Dataset(spark, data_dir).transactions())


def shared_card_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of users connected by shared cards, with their fraud metrics."""
    return network.shared_card_groups(Dataset(spark, data_dir).transactions())


def fraud_ring_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the densely connected core of the card-merchant fraud graph."""
    return network.fraud_ring_cores(Dataset(spark, data_dir).transactions())


def fraud_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score users and merchants by graph proximity to known fraud."""
    return network.fraud_risk_propagation(Dataset(spark, data_dir).transactions())
