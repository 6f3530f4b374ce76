"""Strict string parsing. Invalid input yields null instead of an error that would fail a stream."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, lit, substring, when

_MAX_WHITESPACE_CODE_POINT = 0x3000
WHITE_SPACE = "".join(
    filter(str.isspace, map(chr, range(_MAX_WHITESPACE_CODE_POINT + 1)))
)

# Line feeds, which occur only in multiline cells, are treated as spaces.
_INTEGER_PATTERN = r"^[ \n]*[+-]?\d+[ \n]*\z"
_DECIMAL_PATTERN = r"^[ \n]*[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d+)?[ \n]*\z"
_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace.

    `btrim` indexes every character, so text that starts and ends in visible ASCII bypasses it.
    """
    first_byte, last_byte = (substring(text.cast("binary"), pos, 1) for pos in (1, -1))
    is_trimmed = first_byte.between(b"!", b"~") & last_byte.between(b"!", b"~")
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITE_SPACE)))


def empty_as_null(text: Column) -> Column:
    return when(text != "", text)


def to_integer(text: Column) -> Column:
    """Parse a 32-bit integer with no decimal point, or return null. Allows surrounding spaces."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def to_instant(text: Column) -> Column:
    """Parse an ISO timestamp with an explicit UTC offset, or return null."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def to_finite_number(text: Column) -> Column:
    """Parse a finite number with no currency symbol or thousands separator, or return null."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)
