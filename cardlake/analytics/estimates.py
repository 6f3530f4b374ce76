"""Approximate aggregates using bounded-size sketches that merge map-side, before the shuffle."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    unix_date,
)

from cardlake.functions.calendar import with_valid_event_date
from cardlake.functions.flags import all_non_empty

PERCENTILES = (50, 90, 99)
ACTIVE_USER_DAYS = (1, 7, 30)

# The relative rank error of a quantile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 5000

# 8192 registers: at most 8 KB per state and day, and a typical error of 1.2%.
_HLL_LG_CONFIG_K = 13


def amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Compute approximate amount percentiles per merchant category and card entry mode.

    Useful for checking whether the fixed amount buckets suit a category. Count, minimum and maximum
    are exact, and each percentile is an observed amount.
    """
    fractions = [percent / 100 for percent in PERCENTILES]
    quantiles = percentile_approx("amount", fractions, _PERCENTILE_ACCURACY)
    groups = transactions.filter(isnotnull("amount")).groupBy("mcc", "use_chip")
    return groups.agg(
        count("*").alias("amount_count"),
        F.min("amount").alias("min_amount"),
        *(
            quantiles[index].alias(f"p{percent}")
            for index, percent in enumerate(PERCENTILES)
        ),
        F.max("amount").alias("max_amount"),
    )


def daily_user_sketches(transactions: DataFrame) -> DataFrame:
    """Compute the transaction count and a HyperLogLog sketch of users per state and day."""
    daily_groups = with_valid_event_date(
        transactions.filter(all_non_empty("user_id"))
    ).groupBy("merchant_state", "event_date")
    return daily_groups.agg(
        count("*").alias("transaction_count"),
        hll_sketch_agg("user_id", _HLL_LG_CONFIG_K).alias("users"),
    )


def rolling_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate rolling 1-, 7- and 30-day active users per state from `daily_user_sketches`."""
    date_window = Window.partitionBy("merchant_state").orderBy(unix_date("event_date"))
    return sketches.withColumns(
        {
            f"users_{days}d": hll_sketch_estimate(
                hll_union_agg("users").over(date_window.rangeBetween(1 - days, 0))
            )
            for days in ACTIVE_USER_DAYS
        }
    ).drop("users")
