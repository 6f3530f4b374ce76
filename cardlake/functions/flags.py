"""Predicates on a transaction's string columns. All string comparisons are exact."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

# Values of is_fraud and is_weekend. The errors column also uses NO to mean no error.
YES, NO = "Yes", "No"

# Values of use_chip.
CHIP = "Chip Transaction"
SWIPE = "Swipe Transaction"
ONLINE = "Online Transaction"


def is_fraud() -> Column:
    return col("is_fraud") == YES


def is_labelled() -> Column:
    """Match rows with a valid fraud label."""
    return col("is_fraud").isin(YES, NO)


def has_error(no_error_values: tuple[str, ...] = (NO,)) -> Column:
    """Match rows with an error. Null never matches; "" does unless it is in `no_error_values`."""
    return ~col("errors").isin(*no_error_values)


def is_successful() -> Column:
    """Match rows with no error."""
    return col("errors").isNull() | (col("errors") == NO)


def all_non_empty(*columns: str) -> Column:
    """Match rows where none of the given string columns is null or empty."""
    return reduce(and_, (col(name) != "" for name in columns))


def is_charge() -> Column:
    """Match successful purchases that have a card number and a merchant name."""
    return (
        (col("amount") > 0)
        & is_successful()
        & all_non_empty("card_number", "merchant_name")
    )


def all_null(*columns: str) -> Column:
    return expr(" AND ".join(f"`{name}` IS NULL" for name in columns))
