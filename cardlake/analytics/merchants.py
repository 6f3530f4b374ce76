"""Merchant reports: rankings, monthly growth, category code history and name variants."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_min,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    java_method,
    lag,
    lead,
    lit,
    lower,
    regexp_replace,
    struct,
    trim,
    when,
)

from cardlake.functions.calendar import with_valid_event_date, month_start
from cardlake.functions.flags import all_non_empty
from cardlake.functions.money import from_cents, sum_columns, total_cents
from cardlake.operators.joins import lookup
from cardlake.operators.ranking import rank_values_descending, top_n_values
from cardlake.storage.scratch import materialize


def top_merchants(transactions: DataFrame, top: int = 20) -> DataFrame:
    """Return the top merchants by count or total amount, including ties, with both exact ranks.

    Merchants are keyed by name, city and category code. A top merchant on one metric may rank low
    on the other, so ranks come from a cumulative count over the distinct totals of all merchants.
    """
    keys = ("merchant_name", "merchant_city", "mcc")
    merchants = materialize(
        transactions.filter(all_non_empty("merchant_name"))
        .groupBy(*keys)
        .agg(
            count("*").alias("transaction_count"),
            coalesce(total_cents(), lit(0)).alias("total_cents"),
        )
    )

    def is_in_top_n(column: str) -> Column:
        return col(column) >= array_min(top_n_values(merchants, column, top))

    return (
        merchants.filter(is_in_top_n("transaction_count") | is_in_top_n("total_cents"))
        .join(
            rank_values_descending(merchants, "transaction_count", "count_rank"),
            "transaction_count",
        )
        .join(
            rank_values_descending(merchants, "total_cents", "value_rank"),
            "total_cents",
        )
        .select(
            *keys,
            "transaction_count",
            from_cents("total_cents").alias("total_amount"),
            "count_rank",
            "value_rank",
        )
    )


def merchant_monthly_growth(transactions: DataFrame) -> DataFrame:
    """Compute each merchant's monthly amount, month-over-month growth and share of the month.

    Merchants are grouped by name, so chains are aggregated across cities. `growth` is null if the
    previous month had no transactions or its total was not positive.
    """
    merchant_months = materialize(
        with_valid_event_date(
            transactions.filter(all_non_empty("merchant_name") & isnotnull("amount"))
        )
        .groupBy("merchant_name", month_start())
        .agg(total_cents().alias("total"))
    )
    # Safe to broadcast: one row per month, so at most 108,000 rows for four-digit years.
    monthly_totals = broadcast(
        merchant_months.groupBy("month_start").agg(F.sum("total").alias("whole"))
    )

    month_window = Window.partitionBy("merchant_name").orderBy("month_start")
    is_consecutive = lag("month_start").over(month_window) == add_months(
        "month_start", -1
    )
    total = col("total")
    previous = col("previous")
    overall_total = col("whole")
    return (
        merchant_months.withColumn(
            "previous", when(is_consecutive, lag(total).over(month_window))
        )
        .join(monthly_totals, "month_start")
        .select(
            "merchant_name",
            "month_start",
            from_cents(total).alias("total_amount"),
            from_cents(previous).alias("previous_amount"),
            when(previous > 0, (total - previous) / previous).alias("growth"),
            when(overall_total > 0, total / overall_total).alias("month_share"),
        )
    )


def merchant_mcc_history(transactions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each merchant's most frequent category code (MCC).

    The gold table splits a merchant's totals when its MCC changes; this shows when that happened.
    Each month is assigned its most frequent MCC, with ties broken by the lowest code. A period ends
    when that MCC changes. `valid_to` is exclusive, and null for the current period.
    """
    keys = ("merchant_name", "merchant_city")
    most_frequent_mcc = F.min(struct(-col("count"), "mcc"))["mcc"]
    monthly_codes = (
        with_valid_event_date(
            transactions.filter(all_non_empty("merchant_name", "mcc"))
        )
        .groupBy(*keys, month_start(), "mcc")
        .count()
        .groupBy(*keys, "month_start")
        .agg(
            most_frequent_mcc.alias("mcc"),
            F.sum("count").alias("transaction_count"),
            (F.sum("count") - F.max("count")).alias("other_code_count"),
        )
    )
    count_columns = ("transaction_count", "other_code_count")
    merchant_window = Window.partitionBy(*keys)
    month_window = merchant_window.orderBy("month_start")
    periods = (
        monthly_codes.withColumn("changes", col("mcc") != lag("mcc").over(month_window))
        .withColumn("period", count_if("changes").over(month_window))
        .groupBy(*keys, "period", "mcc")
        .agg(F.min("month_start").alias("valid_from"), *sum_columns(*count_columns))
    )
    valid_to = (
        lead("valid_from").over(merchant_window.orderBy("valid_from")).alias("valid_to")
    )
    return periods.select(*keys, "valid_from", valid_to, "mcc", *count_columns)


def _normalize_name(name: Column) -> Column:
    # Spark has no built-in Unicode NFC normalization, so call its bundled ICU library.
    normalizer = lit("com.ibm.icu.text.Normalizer")
    composed = java_method(normalizer, lit("compose"), name, lit(False))
    return trim(regexp_replace(lower(composed), " +", " "))


def merchant_name_variants(transactions: DataFrame) -> DataFrame:
    """Map names that differ only in case, spacing or Unicode form to the most frequent spelling.

    Join reports to this mapping to consolidate a merchant's transactions. Names that differ in
    accents or punctuation remain distinct. Normalization runs after aggregation, once per distinct
    spelling.
    """
    spellings = materialize(
        transactions.filter(trim("merchant_name") != "")
        .groupBy("merchant_name")
        .agg(count("*").alias("spelling_count"), F.sum("amount").alias("amount"))
        .withColumn("match_form", _normalize_name(col("merchant_name")))
    )
    canonical_name = F.min(struct(-col("spelling_count"), "merchant_name"))[
        "merchant_name"
    ]
    combined_totals = spellings.groupBy("match_form").agg(
        canonical_name.alias("canonical_name"),
        F.sum("spelling_count").alias("combined_count"),
        F.sum("amount").alias("combined_amount"),
    )
    return lookup(spellings, combined_totals, ["match_form"]).select(
        "merchant_name",
        "canonical_name",
        "spelling_count",
        "combined_count",
        "combined_amount",
    )
