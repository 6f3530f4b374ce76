"""Strict JSON parsing with `from_json`: anything but one well-formed UTF-8 object yields null."""

from secrets import token_hex

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    try_validate_utf8,
    when,
)

_SENTINEL = f"x{token_hex(8)}"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}

# Matches a string or numeric member, capturing its key and its value's quote or decimal point.
_SIMPLE_MEMBER_PATTERN = r"""(?x)
    \G ( [{,] \x20? "\w*+" : \x20? )
    (?: (") (?: [^"\\\x00-\x1f]++ | \\["\\/bfnrt] | \\u\p{XDigit}{4} )*+ "
      | -? (?: 0 | [1-9]\d*+ ) (?: (\.) \d++ )?+
    ) (?= [,}] )"""


def parse_wrapped_json(text: Column, object_type: str, sentinel_field: str) -> Column:
    """Parse JSON text as a struct or map type. Use `unwrap_json_object` to extract the result.

    `from_json` ignores anything after the first value. To detect trailing content, the text is
    wrapped in an array, followed by a sentinel object with a random token in `sentinel_field`. The
    array's key is also random, so input that closes the array cannot forge the sentinel or reopen
    the array.
    """
    prefix = f'{{"{_SENTINEL}":['
    suffix = f',{{"{sentinel_field}":"{_SENTINEL}"}}]}}'
    wrapped = concat(lit(prefix), text, lit(suffix))
    return from_json(
        wrapped,
        f"{_SENTINEL} ARRAY<{object_type}>, broken STRING",
        _STRICT_JSON_OPTIONS,
    )


def unwrap_json_object(wrapper: Column, sentinel_field: str) -> Column:
    """Extract the object from `parse_wrapped_json`, or null if the input was not one object."""
    objects = wrapper[_SENTINEL]
    well_formed = wrapper["broken"].isNull() & (
        get(objects, 1)[sentinel_field] == _SENTINEL
    )
    return when(well_formed, get(objects, 0))


def decode_utf8(value: Column) -> Column:
    """Decode bytes to a string, returning null for invalid UTF-8."""
    return try_validate_utf8(value.cast("string"))


def json_shape(text: Column) -> Column:
    """Replace simple JSON member values with a placeholder of the same type: "11", 11 or 1.1.

    Messages that differ only in those values then compare equal. Replacement stops at the first
    member that does not match `_SIMPLE_MEMBER_PATTERN`, preserving keys, types and syntax errors.
    """
    return regexp_replace(text, _SIMPLE_MEMBER_PATTERN, r"$1$2\1$3\1$2")


def mark_strings(text: Column) -> Column:
    """Prefix the content of every JSON string, including keys, with an apostrophe.

    This distinguishes "12" from 12 when both are parsed as strings.
    """
    return regexp_replace(text, r'(?s)"((?:[^"\\]++|\\.)*+"?)', "\"'$1")


def marked_value_type(value: Column) -> Column:
    """Infer the JSON type of a value that was parsed as a string after `mark_strings`."""
    return (
        when(value.isNull(), "null")
        .when(value.startswith("'"), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike(r"^-?\d+\z"), "integer")
        .otherwise("decimal")
    )
