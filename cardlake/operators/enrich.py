"""Derived columns for bronze rows. All functions support batch and streaming DataFrames."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat_ws,
    current_timestamp,
    lit,
    substring_index,
    when,
)

from cardlake.functions.calendar import event_date, is_weekend
from cardlake.functions.flags import NO, YES
from cardlake.functions.money import amount_category
from cardlake.functions.text import to_integer
from cardlake.operators.messages import decode
from cardlake.schema import BRONZE_SCHEMA


def processing_timestamp(now: datetime | None = None) -> Column:
    """Return the timestamp of the run or batch. Pass `now` for reproducible results."""
    return current_timestamp() if now is None else lit(now)


def parse_hour() -> Column:
    """Parse the integer before any colon in `time`, with no range check: '25:61:00' gives 25."""
    return to_integer(substring_index("time", ":", 1))


def enrich(records: DataFrame, now: datetime | None = None) -> DataFrame:
    """Add transaction_datetime, hour, is_weekend, amount_category and processing_time.

    Malformed fields never raise an error: transaction_datetime concatenates the non-null parts
    without padding, and an invalid date is not treated as a weekend.
    """
    date_text = concat_ws("-", "year", "month", "day")
    return records.withColumns(
        {
            "transaction_datetime": concat_ws(" ", date_text, "time"),
            "hour": parse_hour(),
            "is_weekend": when(is_weekend(event_date()), YES).otherwise(NO),
            "amount_category": amount_category(),
            "processing_time": processing_timestamp(now),
        }
    )


def to_bronze_rows(
    messages: DataFrame, passthrough_cols: tuple[str, ...] = ()
) -> DataFrame:
    """Decode and enrich messages, returning `passthrough_cols` followed by the bronze columns."""
    return enrich(decode(messages)).select(*passthrough_cols, *BRONZE_SCHEMA.names)
