"""User segmentation by purchase frequency, amount, channel and timing."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    lit,
    log,
    log1p,
    stddev_pop,
)

from cardlake.functions.calendar import (
    epoch_to_date,
    is_weekend,
    epoch_to_hour,
    with_valid_event_second,
)
from cardlake.functions.flags import ONLINE, all_non_empty
from cardlake.storage.scratch import materialize

FEATURES = (
    "log_count",
    "mean_log_amount",
    "online_share",
    "weekend_share",
    "night_share",
)
NIGHT_FROM, NIGHT_UNTIL = 20, 5


def build_user_features(transactions: DataFrame) -> DataFrame:
    """Aggregate each user's purchases into the FEATURES columns."""

    def share(condition: Column) -> Column:
        return count_if(condition) / count("*")

    event_second = col("event_second")
    purchases = with_valid_event_second(
        transactions.filter((col("amount") > 0) & all_non_empty("user_id"))
    )
    return purchases.groupBy("user_id").agg(
        log(count("*")).alias("log_count"),
        avg(log1p("amount")).alias("mean_log_amount"),
        share(col("use_chip") == ONLINE).alias("online_share"),
        share(is_weekend(epoch_to_date(event_second))).alias("weekend_share"),
        share(~epoch_to_hour(event_second).between(NIGHT_UNTIL, NIGHT_FROM - 1)).alias(
            "night_share"
        ),
    )


def segment_users(transactions: DataFrame, segments: int = 5) -> DataFrame:
    """Return each user's features and `segment`, using k-means on features scaled to unit variance."""
    users = materialize(build_user_features(transactions))
    stddevs = users.agg(*(stddev_pop(name).alias(name) for name in FEATURES)).first()
    scaled = [col(name) / stddevs[name] for name in FEATURES if stddevs[name]]
    if not scaled:
        return users.withColumn("segment", lit(0))

    user_vectors = users.withColumn("features", array_to_vector(array(*scaled)))
    model = KMeans(k=segments, predictionCol="segment", seed=0, tol=0.01).fit(
        user_vectors
    )
    return model.transform(user_vectors).drop("features")


def describe_segments(segmented: DataFrame) -> DataFrame:
    """Return the user count and feature means for each segment."""
    means = (avg(name).alias(name) for name in FEATURES)
    return segmented.groupBy("segment").agg(count("*").alias("users"), *means)
