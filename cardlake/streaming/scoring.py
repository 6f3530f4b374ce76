"""Score streaming messages for fraud using a saved model."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, when

from cardlake.functions.flags import all_null
from cardlake.models.fraud import FraudModel
from cardlake.operators.messages import decode
from cardlake.schema import MESSAGE_POSITION_COLUMNS, RECORD_FIELDS
from cardlake.sources.topics import StartingPosition, Topic
from cardlake.storage.files import Storage
from cardlake.streaming.runtime import (
    AVAILABLE_NOW_TRIGGER,
    Locations,
    StreamJob,
    Trigger,
    append_parquet,
)

TABLE_NAME = "fraud_scores"


def start_fraud_scoring(
    spark: SparkSession,
    topic: Topic,
    model_path: str,
    at: Locations,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    starting_position: StartingPosition = "earliest",
) -> StreamJob:
    """Append a score for every message to `fraud_scores`. Undecodable messages get a null score.

    The checkpoint is pinned to its first model and restarting with another raises ValueError,
    because scores from different models in one table would not be comparable.
    """
    model = FraudModel.load(model_path)
    checkpoint = at.checkpoint(TABLE_NAME)
    pinned_uid = Storage(spark, checkpoint).pinned_text(
        f"{checkpoint}/model", lambda: model.uid
    )
    if pinned_uid != model.uid:
        raise ValueError(
            f"{checkpoint} belongs to model {pinned_uid}, not to {model.uid}"
        )

    scored_df = model.score(decode(topic.stream(spark, checkpoint, starting_position)))
    score = when(~all_null(*RECORD_FIELDS), col("fraud_score")).alias("fraud_score")
    output_df = scored_df.select(
        *MESSAGE_POSITION_COLUMNS, "user_id", "amount", "is_fraud", score
    )
    return append_parquet(output_df, at, TABLE_NAME, trigger)
