"""Plans for data quality checks on the stored transactions and the topic."""

from pyspark.sql import DataFrame, SparkSession

from cardlake.analytics import quality, redelivery
from cardlake.sources.dataset import Dataset


def field_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blanks and whitespace padding in every record field, by arrival month."""
    return quality.field_quality_profile(Dataset(spark, data_dir).transactions())


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the latency from event time to stream arrival, by day."""
    return quality.arrival_delay_profile(Dataset(spark, data_dir).transactions())


def resend_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate deliveries inflate daily volume and value."""
    return redelivery.resend_inflation(Dataset(spark, data_dir).transactions())


def fraud_label_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fraud label reversals and report their delay in days."""
    return redelivery.fraud_label_corrections(Dataset(spark, data_dir).transactions())


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and types observed in messages to detect schema drift."""
    return quality.message_schema_drift(Dataset(spark, data_dir).messages())


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset gaps, out-of-order messages and the most frequent key per topic partition."""
    return quality.topic_offset_audit(Dataset(spark, data_dir).messages())
