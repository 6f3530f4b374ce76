"""Plans that train models on stored transactions and apply them to later ones."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cardlake.functions.calendar import arrived_before
from cardlake.models.anomaly import anomaly_scores
from cardlake.models.forecast import (
    compute_forecast_rmse,
    forecast_week,
    detect_anomalous_hours,
)
from cardlake.models.fraud import FraudModel, area_under_roc
from cardlake.models.segments import describe_segments, segment_users
from cardlake.plans.workspace import create_run_locations
from cardlake.sources.dataset import Dataset
from cardlake.storage.plain_folder import publish_parquet
from cardlake.storage.scratch import new_work_folder
from cardlake.streaming.scoring import start_fraud_scoring

logger = logging.getLogger(__name__)

# Default start dates for the training period and the forecast week.
LEARN_FROM = date(2023, 11, 1)
WEEK_START = date(2024, 4, 24)


def _report_metrics(
    spark: SparkSession, metrics: dict[str, float | None], path: str
) -> None:
    """Write model metrics as a single Parquet row and log them."""
    columns = (lit(value).cast("double").alias(name) for name, value in metrics.items())
    publish_parquet(
        spark.range(1, numPartitions=1).select(*columns), path, rebalance=False
    )
    logger.info("%s, stored in %s", metrics, path)


def fraud_classifier(
    spark: SparkSession, data_dir: str, score_from: date = date(2024, 4, 1)
) -> DataFrame:
    """Train a fraud model on rows that arrived before `score_from` and score the later rows."""
    transactions = Dataset(spark, data_dir).transactions()
    locations = create_run_locations(spark, "classifier")
    model = FraudModel.train(
        transactions.filter(arrived_before(score_from)), locations.table("model")
    )
    scored_df = model.score(transactions.filter(~arrived_before(score_from)))
    scores = scored_df.select("delivery_id", "is_fraud", "fraud_score")
    scores = publish_parquet(scores, locations.table("scores"), rebalance=False)
    _report_metrics(
        spark,
        {"area_under_roc": area_under_roc(scores, "fraud_score")},
        locations.table("metrics"),
    )
    return scores


def stream_fraud_scoring(
    spark: SparkSession, data_dir: str, training_cutoff: date = date(2024, 2, 1)
) -> DataFrame:
    """Score every message with a saved fraud model trained on rows before `training_cutoff`."""
    data = Dataset(spark, data_dir)
    locations = create_run_locations(spark, "scoring")
    FraudModel.train(
        data.transactions().filter(arrived_before(training_cutoff)),
        locations.table("model"),
    )
    return start_fraud_scoring(
        spark, data.topic(), locations.table("model"), locations
    ).result()


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an unsupervised anomaly score for each transaction relative to its user."""
    return anomaly_scores(Dataset(spark, data_dir).transactions())


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's features and segment, and write segment sizes and means to Parquet."""
    segmented_users = segment_users(Dataset(spark, data_dir).transactions())
    publish_parquet(
        describe_segments(segmented_users), new_work_folder(spark, "segments")
    )
    return segmented_users


def hourly_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    learn_from: date = LEARN_FROM,
    week_start: date = WEEK_START,
) -> DataFrame:
    """Return forecast and actual hourly transaction counts per state for one week."""
    forecast = forecast_week(
        Dataset(spark, data_dir).transactions(), learn_from, week_start
    )
    locations = create_run_locations(spark, "forecast")
    forecast = publish_parquet(forecast, locations.table("hours"))
    rmse_metrics = {
        f"rms_error_{name}": rmse
        for name, rmse in compute_forecast_rmse(forecast).asDict().items()
    }
    _report_metrics(spark, rmse_metrics, locations.table("metrics"))
    return forecast.drop("week_earlier_count")


def unusual_state_hours(
    spark: SparkSession,
    data_dir: str,
    learn_from: date = LEARN_FROM,
    week_start: date = WEEK_START,
) -> DataFrame:
    """Find the hours in the given week when a state's volume deviated sharply from its forecast."""
    forecast = forecast_week(
        Dataset(spark, data_dir).transactions(), learn_from, week_start
    )
    return detect_anomalous_hours(forecast).drop("week_earlier_count")
