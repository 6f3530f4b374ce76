"""Amount bands, exact cent arithmetic, and aggregates shared by most reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from cardlake.functions.flags import is_fraud

# Exclusive upper bound of each amount band. All other amounts fall in the top band.
BAND_UPPER_BOUNDS = {"Small": 50, "Medium": 500, "Large": 2000}
TOP_BAND = "Very Large"
BANDS = (*BAND_UPPER_BOUNDS, TOP_BAND)

# A trillion amounts below this limit, summed in cents, still fit a 38-digit decimal.
_EXACT_AMOUNT_LIMIT = "1e24D"


def amount_category() -> Column:
    """Return the band for `amount`. Refunds are 'Small'; null amounts fall in the top band."""
    cases = " ".join(
        f"WHEN amount < {limit} THEN '{band}'"
        for band, limit in BAND_UPPER_BOUNDS.items()
    )
    return expr(f"CASE {cases} ELSE '{TOP_BAND}' END")


def amount_cents() -> Column:
    """Round `amount` half up to whole cents, so that sums and ties do not depend on row order.

    Nearly every amount has two decimal places and needs only a multiplication. The rest are cast
    to decimal, which is much slower but treats 1.005 as written rather than as 1.00499... Amounts
    too large for a decimal return 0 here and are handled entirely by `overflow_cents`.
    """
    return expr(f"""CASE WHEN abs(amount) < 1e13D AND rint(amount * 100) / 100 = amount
                 THEN CAST(bigint(rint(amount * 100)) AS DECIMAL(28))
                 WHEN abs(amount) >= {_EXACT_AMOUNT_LIMIT} THEN 0
                 ELSE CAST(CAST(amount AS DECIMAL(28, 2)) * 100 AS DECIMAL(28)) END""")


def overflow_cents() -> Column:
    """Return cents too large for `amount_cents` as a double.

    These are summed separately so that smaller amounts do not lose precision.
    """
    return expr(f"IF(abs(amount) >= {_EXACT_AMOUNT_LIMIT}, amount * 100, 0D)")


def total_cents() -> Column:
    """Sum all amounts in cents, rounding to a double only after aggregation."""
    return F.sum(amount_cents()) + F.sum(overflow_cents())


def from_cents(cents: Column | str) -> Column:
    return (col(cents) if isinstance(cents, str) else cents) / 100.0


def percentage(numerator: str, denominator: str) -> Column:
    """Return `numerator` as a percentage of `denominator`, rounded half up to two decimals."""
    return F.round(col(numerator) / col(denominator) * 100, 2)


ACTIVITY_COLUMNS = ("transaction_count", "total_amount", "fraud_count")


def activity_aggregates(total_alias: str = "total_amount") -> list[Column]:
    """Return count, amount and fraud count aggregates, all additive across groups and batches."""
    return [
        count("*").alias("transaction_count"),
        F.sum("amount").alias(total_alias),
        count_if(is_fraud()).alias("fraud_count"),
    ]


def sum_columns(*columns: str) -> list[Column]:
    """Return aggregates that sum partial totals, preserving their column names."""
    return [F.sum(name).alias(name) for name in columns]
