"""Unsupervised anomaly scoring of transactions against each user's own behaviour.

The score is the sum of the surprisals (negative log-probabilities) of location, time of day, card
use and amount. Per-user statistics are smoothed towards the global ones, so a user with few rows is
mostly compared with the population. All statistics are integer sums, so scores are deterministic.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    floor,
    get,
    greatest,
    lit,
    log,
    log1p,
    lower,
)

from cardlake.functions.flags import CHIP, ONLINE, SWIPE
from cardlake.functions.money import sum_columns
from cardlake.operators.enrich import parse_hour
from cardlake.operators.joins import HotKeys
from cardlake.storage.scratch import materialize

# Weight of the global prior, as an equivalent number of the user's own rows.
_PRIOR_ROWS = 10

_HOURS_PER_DAY_PART = 3
_CARD_USES = (CHIP, SWIPE, ONLINE)

# Number of categories per feature. A value outside these categories has zero surprisal.
_CATEGORICAL_CARDINALITIES = {
    "day_part": 24 // _HOURS_PER_DAY_PART,
    "card_use": len(_CARD_USES),
}

# Scale for quantizing the log amount to an integer, and the floor on its per-user variance.
_AMOUNT_BUCKET_SCALE = 20
_MIN_VARIANCE = (_AMOUNT_BUCKET_SCALE / 4) ** 2

_USER_CITY_KEYS = ("user_id", "merchant_city")


def anomaly_scores(transactions: DataFrame) -> DataFrame:
    """Return a finite `anomaly_score` for each delivery. Higher scores are more anomalous."""
    features = _extract_features(transactions)
    aggs = {
        "rows": count("*"),
        "sized": count("size"),
        "size_sum": coalesce(F.sum("size"), lit(0)),
        "size_squares": coalesce(F.sum(col("size") * col("size")), lit(0)),
    } | {
        f"{feature}_{category}": count_if(col(feature) == category)
        for feature, cardinality in _CATEGORICAL_CARDINALITIES.items()
        for category in range(cardinality)
    }
    user_city_stats = materialize(
        features.groupBy(*_USER_CITY_KEYS).agg(
            *(v.alias(name) for name, v in aggs.items())
        )
    )
    user_stats = materialize(
        user_city_stats.groupBy("user_id").agg(*sum_columns(*aggs))
    )
    global_stats = user_stats.agg(*sum_columns(*aggs)).fillna(0).first().asDict()
    visits = user_city_stats.select(*_USER_CITY_KEYS, col("rows").alias("visits"))

    with_visits = HotKeys(user_city_stats, _USER_CITY_KEYS, count="rows").lookup(
        features, visits
    )
    enriched = HotKeys(user_stats, ["user_id"], count="rows").lookup(
        with_visits, user_stats
    )
    score = _location_surprisal() + _amount_surprisal(global_stats)
    for feature in _CATEGORICAL_CARDINALITIES:
        score += _categorical_surprisal(feature, global_stats)
    return enriched.select(
        "delivery_id", "user_id", "is_fraud", score.alias("anomaly_score")
    )


def _extract_features(transactions: DataFrame) -> DataFrame:
    hour = parse_hour()
    card_uses = lit([use.lower() for use in _CARD_USES])
    scaled_log_amount = log1p(F.abs("amount")) * _AMOUNT_BUCKET_SCALE
    return transactions.select(
        "delivery_id",
        *_USER_CITY_KEYS,
        "is_fraud",
        scaled_log_amount.try_cast("long").alias("size"),
        floor(hour / _HOURS_PER_DAY_PART).cast("int").alias("day_part"),
        (array_position(card_uses, lower("use_chip")) - 1)
        .cast("int")
        .alias("card_use"),
    )


def _location_surprisal() -> Column:
    return -log(col("visits") / (col("rows") + 1))


def _categorical_surprisal(feature: str, global_stats: dict[str, int]) -> Column:
    count_cols = [
        f"{feature}_{category}"
        for category in range(_CATEGORICAL_CARDINALITIES[feature])
    ]
    priors = {
        name: (global_stats[name] + 1) / (global_stats["rows"] + len(count_cols))
        for name in count_cols
    }
    smoothed_counts = array(
        *(col(name) + _PRIOR_ROWS * priors[name] for name in count_cols)
    )
    probability = get(smoothed_counts, col(feature)) / (col("rows") + _PRIOR_ROWS)
    return coalesce(-log(probability), lit(0.0))


def _amount_surprisal(global_stats: dict[str, int]) -> Column:
    def smoothed_mean(sum_col: str) -> Column:
        global_mean = global_stats[sum_col] / max(global_stats["sized"], 1)
        return (col(sum_col) + _PRIOR_ROWS * global_mean) / (col("sized") + _PRIOR_ROWS)

    mean = smoothed_mean("size_sum")
    variance = greatest(smoothed_mean("size_squares") - mean * mean, lit(_MIN_VARIANCE))
    return coalesce(F.pow(col("size") - mean, 2) / (2 * variance), lit(0.0))
