"""Plans that monitor the transaction stream: windows, sessions, alerts and leaderboards."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardlake.functions.calendar import arrived_before
from cardlake.plans.workspace import run_time_partitioned_stream, create_run_locations
from cardlake.sources.dataset import Dataset
from cardlake.streaming import alerts, leaders, windows


def stream_city_hour_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, value and fraud per city in hourly tumbling event-time windows."""
    return run_time_partitioned_stream(
        windows.start_city_hours, Dataset(spark, data_dir)
    )


def stream_merchant_fraud_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect fraud spikes per merchant in one-hour sliding windows."""
    return run_time_partitioned_stream(
        windows.start_merchant_fraud_alerts, Dataset(spark, data_dir)
    )


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each user's transactions into sessions with a 30-minute inactivity gap."""
    return run_time_partitioned_stream(
        windows.start_user_sessions, Dataset(spark, data_dir)
    )


def stream_card_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag a card's third and subsequent transactions within ten minutes."""
    return run_time_partitioned_stream(
        alerts.start_card_bursts, Dataset(spark, data_dir)
    )


def stream_error_retry_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each failed transaction to its successful retry, if any."""
    return run_time_partitioned_stream(
        alerts.start_retry_matching, Dataset(spark, data_dir)
    )


def stream_profile_alerts(
    spark: SparkSession, data_dir: str, live_from: date = date(2024, 4, 1)
) -> DataFrame:
    """Flag new cities and maximum amounts from `live_from` on, against earlier user profiles."""
    data = Dataset(spark, data_dir)
    locations = create_run_locations(spark, "profile_alerts")
    history = data.transactions().filter(arrived_before(live_from))
    alerts.UserProfiles(spark, locations.tables).rebuild(history)
    live_stream = data.transaction_stream().filter(~arrived_before(live_from))
    return alerts.start_profile_alerts(live_stream, locations).result()


def stream_city_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's top three merchants by transaction value."""
    stream = Dataset(spark, data_dir).transaction_stream()
    return leaders.start_city_leaderboard(
        stream, create_run_locations(spark, "leaderboard")
    ).result()


def stream_approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate heavy hitters among the stream's users, cards and merchants."""
    stream = Dataset(spark, data_dir).transaction_stream()
    return leaders.start_heavy_hitters(
        stream, create_run_locations(spark, "heavy_hitters")
    ).result()
