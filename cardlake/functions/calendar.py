"""Event time and arrival time helpers. All use UTC, regardless of the session time zone."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    dayofweek,
    expr,
    floor,
    month,
    pmod,
    timestamp_seconds,
    trunc,
    unix_seconds,
    year,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

SUNDAY, SATURDAY = 1, 7

# Validate arithmetically, because make_date raises on an invalid date in ANSI mode.
_HAS_VALID_DATE = """
    year BETWEEN 1000 AND 9999 AND month BETWEEN 1 AND 12 AND day BETWEEN 1 AND
        CASE WHEN month IN (4, 6, 9, 11) THEN 30
             WHEN month <> 2 THEN 31
             WHEN year % 4 = 0 AND (year % 100 <> 0 OR year % 400 = 0) THEN 29
             ELSE 28 END
"""
_HAS_VALID_TIME = r"time RLIKE r'^(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z'"

# Defined as SQL strings for use in table partition specs.
ARRIVAL_DATE = f"date_from_unix_date(int(floor(unix_seconds(kafka_timestamp) / {DAY})))"
EVENT_DATE = f"IF({_HAS_VALID_DATE}, make_date(year, month, day), NULL)"

_EVENT_SECOND = f"""
    unix_date({EVENT_DATE}) * {DAY}L
    + try_cast(substr(time, 1, 2) AS INT) * {HOUR}
    + try_cast(substr(time, 4, 2) AS INT) * {MINUTE}
    + try_cast(substr(time, 7, 2) AS INT)
"""


def event_date() -> Column:
    """Return the transaction date, or null if year (four digits), month and day are invalid."""
    return expr(EVENT_DATE)


def event_second() -> Column:
    """Return the event time in epoch seconds, or null without a valid date and exact HH:mm:ss."""
    return expr(f"IF({_HAS_VALID_TIME}, {_EVENT_SECOND}, NULL)")


def with_valid_event_date(transactions: DataFrame) -> DataFrame:
    """Filter to transactions with a valid date and add the `event_date` column."""
    return transactions.filter(_HAS_VALID_DATE).withColumn("event_date", event_date())


def with_valid_event_second(transactions: DataFrame) -> DataFrame:
    """Filter to transactions with a valid event time and add the `event_second` column."""
    valid = transactions.filter(f"{_HAS_VALID_DATE} AND {_HAS_VALID_TIME}")
    return valid.withColumn("event_second", expr(_EVENT_SECOND))


def event_time() -> Column:
    """Convert `event_second` to a timestamp aliased as `event_time`."""
    return timestamp_seconds("event_second").alias("event_time")


def month_start() -> Column:
    """Truncate `event_date` to the first day of its month, aliased as `month_start`."""
    return trunc("event_date", "month").alias("month_start")


def epoch_to_date(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a date."""
    return date_from_unix_date(floor(epoch_seconds / DAY).cast("int"))


def epoch_to_hour(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to the hour of day (0 to 23)."""
    return (pmod(epoch_seconds, DAY) / HOUR).cast("int")


def is_weekend(day: Column) -> Column:
    return dayofweek(day).isin(SUNDAY, SATURDAY)


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return epoch_to_date(unix_seconds(timestamp_col))


def utc_month(timestamp_col: str) -> Column:
    """Return the first day of the UTC month of a timestamp column."""
    return trunc(utc_date(timestamp_col), "month")


def month_index(day: Column | date) -> Column | int:
    """Convert a date or date column to months since year 0. Consecutive months differ by one."""
    if isinstance(day, date):
        return day.year * 12 + day.month - 1
    return year(day) * 12 + month(day) - 1


def month_index_to_date(index: int) -> date:
    """Convert a `month_index` back to the first day of that month."""
    return date(index // 12, index % 12 + 1, 1)


def start_of_day(day: date) -> datetime:
    return datetime.combine(day, time(), UTC)


def arrived_before(day: date) -> Column:
    """Match arrivals before `day`, using the raw timestamp so Parquet can skip row groups."""
    return col("kafka_timestamp") < start_of_day(day)
