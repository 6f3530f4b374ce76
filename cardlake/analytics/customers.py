"""User and card reports: cohort retention, monthly statements and recurring charges.

Window functions run over months or distinct dates, so partition size is bounded for any user.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    expr,
    isnotnull,
    lag,
    when,
)

from cardlake.functions.calendar import with_valid_event_date, month_index, month_start
from cardlake.functions.flags import all_non_empty, has_error, is_charge, is_successful
from cardlake.functions.money import amount_cents, overflow_cents, from_cents
from cardlake.schema import IDENTITY_FIELDS

MONTHLY_GAP_DAYS = (28, 31)


def user_cohort_retention(transactions: DataFrame) -> DataFrame:
    """Compute active users, retention and spend over time for each monthly cohort.

    A user's cohort is the month of their earliest dated transaction. `retention` is the fraction of
    the cohort with a transaction `months_since` months later. Months with no activity are omitted.
    """
    user_months = (
        with_valid_event_date(transactions.filter(all_non_empty("user_id")))
        .groupBy("user_id", month_start())
        .agg(F.sum("amount").alias("spent"))
        .withColumn(
            "cohort_month", F.min("month_start").over(Window.partitionBy("user_id"))
        )
    )
    cohort_age = month_index(col("month_start")) - month_index(col("cohort_month"))
    cohorts = user_months.groupBy("cohort_month", cohort_age.alias("months_since")).agg(
        count("*").alias("active_users"), F.sum("spent").alias("total_spent")
    )
    # Every member is active in month 0, so the maximum active count is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_size", cohort_size).selectExpr(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_users",
        "active_users / cohort_size AS retention",
        "total_spent",
    )


def card_monthly_statements(transactions: DataFrame) -> DataFrame:
    """Compute monthly charges, refunds, failures and a running total per user and card.

    Deliveries are deduplicated on all fields except the label and ingestion metadata. Failed
    attempts are counted but excluded from amounts. `refunds` is positive, and `running_total` is
    cumulative charges minus refunds since the card's first month.
    """
    account_keys = ("user_id", "card_number")
    valid_rows = transactions.filter(all_non_empty(*account_keys) & isnotnull("amount"))
    charged = is_successful() & (col("amount") > 0)
    refunded = is_successful() & (col("amount") < 0)

    def sum_if(condition: Column, value: Column) -> Column:
        return F.sum(when(condition, value).otherwise(0))

    monthly_totals = (
        with_valid_event_date(valid_rows.select(*IDENTITY_FIELDS).distinct())
        .groupBy(*account_keys, month_start())
        .agg(
            count_if(charged).alias("charge_count"),
            count_if(has_error()).alias("failed_count"),
            (sum_if(charged, amount_cents()) + sum_if(charged, overflow_cents())).alias(
                "charges"
            ),
            (
                sum_if(refunded, -amount_cents()) - sum_if(refunded, overflow_cents())
            ).alias("refunds"),
            sum_if(is_successful(), amount_cents()).alias("net"),
            sum_if(is_successful(), overflow_cents()).alias("net_excess"),
        )
    )
    running_window = Window.partitionBy(*account_keys).orderBy("month_start")
    balance = F.sum("net").over(running_window) + F.sum("net_excess").over(
        running_window
    )
    return (
        monthly_totals.withColumn("running_total", balance)
        .withColumns(
            {name: from_cents(name) for name in ("charges", "refunds", "running_total")}
        )
        .drop("net", "net_excess")
    )


def recurring_charges(transactions: DataFrame, min_charges: int = 3) -> DataFrame:
    """Detect subscriptions: runs of equal, roughly monthly charges per card and merchant.

    Only successful charges count, deduplicated by date. Any gap outside MONTHLY_GAP_DAYS ends a
    run, so a paused subscription appears as two runs. `amount_cents` is null if it exceeds 64 bits.
    """
    keys = ("card_number", "merchant_name", "amount_cents", "excess")
    amount_columns = {"amount_cents": amount_cents(), "excess": overflow_cents()}
    charges = with_valid_event_date(transactions.filter(is_charge())).withColumns(
        amount_columns
    )
    date_window = Window.partitionBy(*keys).orderBy("event_date")
    gap_days = datediff("event_date", lag("event_date").over(date_window))
    return (
        charges.select(*keys, "event_date")
        .distinct()
        .withColumn("breaks", ~gap_days.between(*MONTHLY_GAP_DAYS))
        .withColumn("run", count_if("breaks").over(date_window))
        .groupBy(*keys, "run")
        .agg(
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
            count("*").alias("charge_count"),
        )
        .filter(col("charge_count") >= min_charges)
        .withColumn(
            "amount_cents", expr("IF(excess = 0, try_cast(amount_cents AS LONG), NULL)")
        )
        .drop("run", "excess")
    )
