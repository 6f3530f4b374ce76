"""Risk reports: fraud hotspots and trends, high-risk users and amount outliers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    grouping,
    isnotnull,
    sign,
    sqrt,
    struct,
    timestamp_seconds,
    try_divide,
    unix_date,
    when,
)

from cardlake.functions.calendar import (
    DAY,
    with_valid_event_date,
    with_valid_event_second,
)
from cardlake.functions.flags import all_non_empty, has_error, is_fraud, is_labelled
from cardlake.functions.money import (
    activity_aggregates,
    amount_cents,
    overflow_cents,
    from_cents,
    sum_columns,
)
from cardlake.operators.joins import HotKeys, lookup
from cardlake.operators.ordered import (
    exact_percentile,
    build_cumulative_histogram,
    with_preceding_aggregates,
)
from cardlake.storage.scratch import materialize

# A card counts as exposed at a merchant if used there within this window before its first fraud.
EXPOSURE_WINDOW_SECONDS = (1 * DAY, 30 * DAY)

IQR_MULTIPLIER = 3


def fraud_hotspots(
    transactions: DataFrame, min_rows: int = 30, min_z: float = 3
) -> DataFrame:
    """Find cities and merchants with significantly elevated fraud, using a binomial z-score.

    A raw fraud rate would rank a merchant with a single transaction first. Instead, each group's
    fraud count is compared with its expected count at the overall rate. Groups below `min_rows` are
    excluded because the sample is too small.
    """
    city_keys = ("merchant_city", "merchant_state")
    merchant_keys = ("merchant_name", *city_keys)
    count_columns = ("transaction_count", "fraud_count")
    merchants = transactions.groupBy(*merchant_keys).agg(*activity_aggregates())
    hotspot_kind = when(grouping("merchant_name") == 1, "city").otherwise("merchant")
    groups = merchants.groupingSets([merchant_keys, city_keys], *merchant_keys)
    overall_rate = transactions.agg(
        try_divide(count_if(is_fraud()), count("*"))
    ).scalar()
    expected_fraud = col("transaction_count") * col("overall")
    stddev = sqrt(expected_fraud * (1 - col("overall")))
    z_score = try_divide(col("fraud_count") - expected_fraud, stddev)
    return (
        groups.agg(hotspot_kind.alias("hotspot_kind"), *sum_columns(*count_columns))
        .filter(col("transaction_count") >= min_rows)
        .withColumn("overall", overall_rate)
        .withColumns({"expected_fraud": expected_fraud, "z_score": z_score})
        .filter(col("z_score") > min_z)
        .select(
            "hotspot_kind", *merchant_keys, *count_columns, "expected_fraud", "z_score"
        )
    )


def daily_fraud_trend(transactions: DataFrame) -> DataFrame:
    """Compute daily fraud counts per city, with rates for the trailing and prior seven days.

    Rates are percentages over calendar days, so days without transactions still count towards the
    window length. The windows run over daily aggregates rather than individual transactions.
    """
    city_keys = ("merchant_city", "merchant_state")
    date_window = Window.partitionBy(*city_keys).orderBy(unix_date("event_date"))

    def rolling_rate(start_offset: int, end_offset: int) -> Column:
        window = date_window.rangeBetween(start_offset, end_offset)
        return (
            100.0
            * F.sum("fraud_count").over(window)
            / F.sum("transaction_count").over(window)
        )

    daily_counts = (
        with_valid_event_date(transactions)
        .groupBy(*city_keys, "event_date")
        .agg(*activity_aggregates())
        .drop("total_amount")
    )
    return daily_counts.withColumns(
        {"fraud_rate_7d": rolling_rate(-6, 0), "prior_rate_7d": rolling_rate(-13, -7)}
    )


def users_above_average_risk(transactions: DataFrame) -> DataFrame:
    """Find users whose fraud or error rate exceeds the overall rate across all users' rows.

    A lift of 2 means twice the overall rate. `above_on` shows which rate is above average: 'fraud',
    'errors' or 'both'. Rows without a user are excluded from both per-user and overall rates.
    """
    valid_rows = transactions.filter(all_non_empty("user_id"))
    count_exprs = [
        count("*").alias("transaction_count"),
        count_if(is_fraud()).alias("fraud_count"),
        count_if(has_error()).alias("error_count"),
    ]

    def compute_lift(column: str) -> Column:
        overall_rate = try_divide(f"everyone.{column}", "everyone.transaction_count")
        return try_divide(col(column) / col("transaction_count"), overall_rate)

    def is_above_average(column: str) -> Column:
        """Compare rates by cross-multiplying as decimals to avoid rounding error and overflow."""
        return expr(
            f"""CAST({column} AS DECIMAL(18)) * CAST(everyone.transaction_count AS DECIMAL(18))
              > CAST(everyone.{column} AS DECIMAL(18)) * CAST(transaction_count AS DECIMAL(18))"""
        )

    high_fraud = is_above_average("fraud_count")
    high_errors = is_above_average("error_count")
    above_on = (
        when(high_fraud & high_errors, "both")
        .when(high_fraud, "fraud")
        .when(high_errors, "errors")
    )
    return (
        valid_rows.groupBy("user_id")
        .agg(*count_exprs)
        .withColumn("everyone", valid_rows.agg(struct(*count_exprs)).scalar())
        .withColumns(
            {
                "fraud_lift": compute_lift("fraud_count"),
                "error_lift": compute_lift("error_count"),
                "above_on": above_on,
            }
        )
        .filter("above_on IS NOT NULL")
        .drop("everyone")
    )


def user_amount_outliers(transactions: DataFrame, min_purchases: int = 20) -> DataFrame:
    """Find purchases more than three interquartile ranges above the user's exact upper quartile.

    Typical amounts vary by user, so `upper_fence` is computed per user. Users with fewer than
    `min_purchases` are excluded. Quartiles come from a histogram of amounts in cents, which stays
    small even for the most active user.
    """
    purchases = transactions.filter(
        (col("amount") > 0) & all_non_empty("user_id")
    ).select(
        "delivery_id",
        "user_id",
        (amount_cents() + overflow_cents()).alias("amount"),
        "is_fraud",
    )
    fences = materialize(
        build_cumulative_histogram(purchases, ["user_id"], "amount")
        .filter(col("key_rows") >= min_purchases)
        .groupBy("user_id")
        .agg(
            exact_percentile("amount", 25).alias("q1"),
            exact_percentile("amount", 75).alias("q3"),
        )
        .withColumn("upper_fence", expr(f"q3 + {IQR_MULTIPLIER} * (q3 - q1)"))
    )
    amount_columns = (
        from_cents(name).alias(name) for name in ("amount", "q1", "q3", "upper_fence")
    )
    outliers = lookup(purchases, fences, ["user_id"]).filter("amount > upper_fence")
    return outliers.select("delivery_id", "user_id", *amount_columns, "is_fraud")


def common_points_of_purchase(transactions: DataFrame, min_cards: int = 2) -> DataFrame:
    """Find merchants where several cards were used shortly before their first fraud.

    These are likely points of compromise. A large merchant sees many such cards by chance, so
    `exposed_share` reports them as a fraction of all cards used there.
    """
    merchant_keys = ("merchant_name", "merchant_city")
    frauds_by_card = with_valid_event_second(transactions.filter(is_fraud())).groupBy(
        "card_number"
    )
    first_frauds = materialize(
        frauds_by_card.agg(F.min("event_second").alias("first_fraud"))
    )
    visits = with_valid_event_second(
        transactions.filter(all_non_empty("card_number", "merchant_name"))
    )
    visits = visits.select("delivery_id", "card_number", *merchant_keys, "event_second")

    event_second = col("event_second")
    exposure_time = when(
        (col("first_fraud") - event_second).between(*EXPOSURE_WINDOW_SECONDS),
        event_second,
    )
    return (
        HotKeys(transactions, ["card_number"])
        .lookup(visits, first_frauds, "left")
        .groupBy(*merchant_keys, "card_number")
        .agg(F.min(exposure_time).alias("first"), F.max(exposure_time).alias("last"))
        .groupBy(*merchant_keys)
        .agg(
            count("first").alias("exposed_cards"),
            count("*").alias("all_cards"),
            (count("first") / count("*")).alias("exposed_share"),
            timestamp_seconds(F.min("first")).alias("first_exposure"),
            timestamp_seconds(F.max("last")).alias("last_exposure"),
        )
        .filter(col("exposed_cards") >= min_cards)
    )


def amount_threshold_backtest(transactions: DataFrame) -> DataFrame:
    """Backtest the fraud rule `amount >= threshold` with each observed amount as the threshold.

    The result is a precision-recall curve for choosing a threshold. Only rows with an amount and a
    valid label are included. Cent amounts that overflow 64 bits are clamped to the highest or
    lowest threshold, and `caught_cents` is null on 64-bit overflow.
    """
    in_range_cents = when(overflow_cents() == 0, amount_cents().try_cast("long"))
    threshold = coalesce(in_range_cents, sign("amount").cast("long") * (2**63 - 1))
    counts_by_amount = (
        transactions.filter(isnotnull("amount") & is_labelled())
        .groupBy(threshold.alias("threshold_cents"))
        .agg(count("*").alias("rows"), count_if(is_fraud()).alias("frauds"))
        .withColumn("descending", -col("threshold_cents"))
    )
    increments = {
        "flagged_count": col("rows"),
        "caught_count": col("frauds"),
        "caught_cents": col("frauds") * col("threshold_cents").cast("decimal(19)"),
    }
    totals = {"all_frauds": col("frauds")}
    return (
        with_preceding_aggregates(
            counts_by_amount, [], "descending", sums=increments, totals=totals
        )
        .withColumns({name: col(name) + value for name, value in increments.items()})
        .withColumn("caught_cents", col("caught_cents").try_cast("long"))
        .selectExpr(
            "threshold_cents",
            *increments,
            "caught_count / flagged_count AS rule_precision",
            "try_divide(caught_count, all_frauds) AS rule_recall",
        )
    )
