"""Transaction activity by time and location: rankings, calendar rollups and dashboard cubes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    count_distinct,
    count_if,
    dayofweek,
    explode,
    explode_outer,
    expr,
    grouping_id,
    inline,
    isnotnull,
    lag,
    lit,
    max_by,
    rank,
    size,
    split,
    struct,
    transform,
    trim,
    trunc,
    try_divide,
    when,
)

from cardlake.frames import stacked
from cardlake.functions.calendar import (
    epoch_to_date,
    with_valid_event_date,
    event_date,
    is_weekend,
    epoch_to_hour,
    month_start,
    with_valid_event_second,
)
from cardlake.functions.flags import all_non_empty, has_error, is_fraud
from cardlake.functions.money import (
    ACTIVITY_COLUMNS,
    BAND_UPPER_BOUNDS,
    BANDS,
    activity_aggregates,
    amount_category,
    from_cents,
    percentage,
    sum_columns,
    total_cents,
)
from cardlake.functions.text import empty_as_null
from cardlake.operators.enrich import parse_hour
from cardlake.operators.joins import join_by_key
from cardlake.operators.ranking import top_n_values
from cardlake.storage.scratch import materialize

CUBE_DIMENSIONS = ("merchant_state", "mcc", "use_chip", "amount_category")
LARGE_AMOUNT_THRESHOLD = BAND_UPPER_BOUNDS["Medium"]

_CITY_KEYS = ("merchant_city", "merchant_state")


def busiest_hours(transactions: DataFrame) -> DataFrame:
    """Rank all 24 hours by volume, per day of the week (1 is Sunday) and across all days (0).

    Hours without transactions are zero-filled so charts have no gaps. `day_share` is the hour's
    fraction of its day's count. Hours with equal counts share a `busy_rank`.
    """
    second = col("event_second")
    hourly_counts = (
        with_valid_event_second(transactions)
        .groupBy(
            dayofweek(epoch_to_date(second)).alias("day_of_week"),
            epoch_to_hour(second).alias("hour"),
        )
        .agg(F.count("*").alias("transaction_count"))
        .withColumn("day_of_week", explode(array("day_of_week", lit(0))))
    )
    hour_spine = transactions.sparkSession.range(8 * 24, numPartitions=1).selectExpr(
        "int(id DIV 24) AS day_of_week",
        "int(id % 24) AS hour",
        "0L AS transaction_count",
    )
    day_window = Window.partitionBy("day_of_week")
    count = col("transaction_count")
    return (
        hourly_counts.unionByName(hour_spine)
        .groupBy("day_of_week", "hour")
        .agg(*sum_columns("transaction_count"))
        .withColumns(
            {
                "day_share": try_divide(count, F.sum(count).over(day_window)),
                "busy_rank": rank().over(day_window.orderBy(count.desc())),
            }
        )
    )


def top_cities_by_value(transactions: DataFrame, top: int = 10) -> DataFrame:
    """Return the top cities by total amount, including ties, with their share of the grand total.

    Cities are keyed by name and state, and totals are net of refunds. Rows without a city or an
    amount are excluded. Ranks are computed against the `top` highest totals to avoid a global
    sort.
    """
    city_totals = (
        transactions.filter(all_non_empty("merchant_city") & isnotnull("amount"))
        .groupBy(*_CITY_KEYS)
        .agg(
            F.count("*").alias("transaction_count"), total_cents().alias("total_cents")
        )
    )
    city_totals = materialize(city_totals)
    total = col("total_cents")
    return (
        city_totals.withColumn("highest", top_n_values(city_totals, "total_cents", top))
        .select(
            *_CITY_KEYS,
            "transaction_count",
            from_cents(total).alias("total_amount"),
            (size(F.filter("highest", lambda x: x > total)) + 1).alias("value_rank"),
            try_divide(total, city_totals.agg(F.sum(total)).scalar()).alias(
                "value_share"
            ),
        )
        .filter(col("value_rank") <= top)
    )


def weekend_lift_by_category(transactions: DataFrame) -> DataFrame:
    """Compare each category's average daily activity on weekends and weekdays.

    Raw totals favour weekdays because there are more of them, so each day type is normalised by
    its number of distinct dates in the data. A `weekend_lift` above 1 means the category has more
    transactions per weekend day than per weekday.
    """
    is_weekend_day = is_weekend(col("event_date"))
    day_types = {"weekend": is_weekend_day, "weekday": ~is_weekend_day}
    daily_totals = materialize(
        with_valid_event_date(transactions)
        .groupBy("mcc", "event_date")
        .agg(*activity_aggregates())
    )
    distinct_dates = daily_totals.select("event_date").distinct()
    day_counts = struct(
        *(
            count_if(condition).alias(day_type)
            for day_type, condition in day_types.items()
        )
    )

    aggregates = [
        coalesce(F.sum(when(condition, col(measure))), lit(0)).alias(
            f"{day_type}_{suffix}"
        )
        for day_type, condition in day_types.items()
        for suffix, measure in (
            ("count", "transaction_count"),
            ("amount", "total_amount"),
        )
    ]
    return (
        daily_totals.groupBy("mcc")
        .agg(*aggregates)
        .withColumn("days", distinct_dates.agg(day_counts).scalar())
        .selectExpr(
            "mcc",
            "weekend_count",
            "weekday_count",
            "try_divide(weekend_amount, days.weekend) AS weekend_daily_amount",
            "try_divide(weekday_amount, days.weekday) AS weekday_daily_amount",
            """try_divide(try_divide(weekend_count, days.weekend),
                          try_divide(weekday_count, days.weekday)) AS weekend_lift""",
        )
    )


def calendar_rollup(transactions: DataFrame) -> DataFrame:
    """Roll up volume, value, fraud and exact user counts by day, month, quarter, year and overall.

    Distinct counts are not additive, so dashboards need separate rows for each grain. Counting
    each user only on their first active day of a period lets every grain be summed from daily
    values. Rows without a valid date are excluded.
    """
    valid_df = with_valid_event_date(transactions)
    daily_metrics = stacked(
        [
            valid_df.groupBy("event_date").agg(*activity_aggregates()),
            _newly_active_users(valid_df),
        ]
    )
    periods = [
        struct(
            lit(grain).alias("period_grain"),
            start.alias("period_start"),
            coalesce(f"{grain}_users", lit(0)).alias("unique_users"),
        )
        for grain, start in _period_starts().items()
    ]
    return (
        daily_metrics.select(inline(array(*periods)), *ACTIVITY_COLUMNS)
        .groupBy("period_grain", "period_start")
        .agg(*sum_columns(*ACTIVITY_COLUMNS, "unique_users"))
    )


def _period_starts() -> dict[str, Column]:
    """Map each grain to the start date of the period containing `event_date`."""
    truncated = {
        grain: trunc("event_date", grain) for grain in ("month", "quarter", "year")
    }
    return {"day": col("event_date"), **truncated, "all": lit(None).cast("date")}


def _newly_active_users(df: DataFrame) -> DataFrame:
    """Count, per day and grain, the users whose first activity in the period falls on that day.

    Active days are encoded as a bitmask, so only one row per user and month is shuffled.
    """
    previous_active_month = lag("month_start").over(
        Window.partitionBy("user_id").orderBy("month_start")
    )
    active_days = (
        df.filter(all_non_empty("user_id"))
        .groupBy("user_id", month_start())
        .agg(expr("bit_or(shiftleft(1L, day - 1)) AS day_bits"))
        .withColumn("last_month", previous_active_month)
        .withColumn("bit", explode(lit(list(range(31)))))
        .filter("getbit(day_bits, bit) = 1")
        .selectExpr(
            "date_add(month_start, bit) AS event_date",
            "IF(day_bits % shiftleft(1L, bit) = 0, last_month, month_start) AS last_active_month",
        )
    )
    last_active_month = col("last_active_month")
    return active_days.groupBy("event_date").agg(
        *(
            count_if(last_active_month.isNull() | (last_active_month < start)).alias(
                f"{grain}_users"
            )
            for grain, start in _period_starts().items()
        )
    )


def fraud_cube(transactions: DataFrame) -> DataFrame:
    """Aggregate volume and fraud for every subset of the dimensions.

    BI tools can slice the cube without scanning transactions. `rolled_up` is the grouping ID, with
    a bit set per omitted dimension, which distinguishes subtotals from actual nulls. Transactions
    are pre-aggregated to the finest grain, so the 16x expansion applies to totals, not raw rows.
    """
    base_totals = (
        transactions.withColumn("amount_category", amount_category())
        .groupBy(*CUBE_DIMENSIONS)
        .agg(*activity_aggregates(), F.count("amount").alias("amount_count"))
    )
    cube = base_totals.cube(*CUBE_DIMENSIONS).agg(
        grouping_id().cast("int").alias("rolled_up"),
        *sum_columns(*ACTIVITY_COLUMNS, "amount_count"),
    )
    return cube.select(
        "rolled_up",
        *CUBE_DIMENSIONS,
        "transaction_count",
        "total_amount",
        try_divide("total_amount", "amount_count").alias("avg_amount"),
        "fraud_count",
        percentage("fraud_count", "transaction_count").alias("fraud_rate"),
    )


def large_transactions_when_where(transactions: DataFrame) -> DataFrame:
    """Return the count, total, share and maximum of large transactions by city and hour.

    Large means the 'Large' band or above. `large_share` is their fraction of all rows for that city
    and hour. `max_delivery_id` identifies the largest, with ties broken by lowest delivery id.
    """
    large_amount = when(col("amount") >= LARGE_AMOUNT_THRESHOLD, col("amount")).alias(
        "large"
    )
    # Amounts below the threshold share a null key, leaving roughly one row per city and hour.
    per_amount = transactions.groupBy(
        *_CITY_KEYS, parse_hour().alias("hour"), large_amount
    ).agg(*activity_aggregates(), F.min("delivery_id").alias("delivery_id"))

    def sum_if_large(measure: str) -> Column:
        return F.sum(when(isnotnull("large"), col(measure)))

    hourly_totals = per_amount.groupBy(*_CITY_KEYS, "hour").agg(
        sum_if_large("transaction_count").alias("large_count"),
        sum_if_large("total_amount").alias("large_amount"),
        sum_if_large("fraud_count").alias("large_fraud_count"),
        (sum_if_large("transaction_count") / F.sum("transaction_count")).alias(
            "large_share"
        ),
        F.max("large").alias("max_amount"),
        max_by("delivery_id", "large").alias("max_delivery_id"),
    )
    return hourly_totals.filter("large_count > 0")


def error_type_breakdown(transactions: DataFrame) -> DataFrame:
    """Aggregate errors by type and card entry mode.

    A row counts once per distinct type in its comma-separated errors, or as 'Unspecified' if the
    error is blank. `error_rate` is a percentage of all rows with that entry mode, so chip, swipe
    and online are comparable.
    """
    tokens = transform(split("errors", ","), lambda token: trim(token))
    error_types = array_remove(array_distinct(tokens), "")
    error_counts = (
        transactions.filter(has_error())
        .withColumn("error_type", explode_outer(error_types))
        .fillna({"error_type": "Unspecified"})
        .groupBy("error_type", "use_chip")
        .agg(
            F.count("*").alias("error_count"),
            count_distinct(empty_as_null(col("user_id"))).alias("affected_users"),
            count_if(is_fraud()).alias("fraud_count"),
        )
    )
    joined_df = join_by_key(
        error_counts, transactions.groupBy("use_chip").count(), ["use_chip"]
    )
    return joined_df.withColumn("error_rate", expr("100D * error_count / count")).drop(
        "count"
    )


def daily_dashboard(enriched_df: DataFrame) -> DataFrame:
    """Compute daily metrics and counts per amount band. Invalid dates are grouped under null."""
    band_columns = {band: f"{band.lower().replace(' ', '_')}_count" for band in BANDS}
    return enriched_df.groupBy(event_date().alias("event_date")).agg(
        *activity_aggregates(),
        *(
            count_if(col("amount_category") == band).alias(band_columns[band])
            for band in BANDS
        ),
        count_distinct(empty_as_null(col("user_id"))).alias("unique_users"),
    )
