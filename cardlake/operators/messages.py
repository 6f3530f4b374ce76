"""Encode, decode and validate topic messages. Supports batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnull,
    make_valid_utf8,
    struct,
    to_json,
    when,
)

from cardlake.functions.calendar import event_second
from cardlake.functions.json_values import (
    unwrap_json_object,
    parse_wrapped_json,
    decode_utf8,
)
from cardlake.functions.text import empty_as_null
from cardlake.schema import (
    DELIVERY_SCHEMA,
    INTEGER_FIELDS,
    MESSAGE_POSITION_COLUMNS,
    NUMERIC_FIELDS,
    RECORD_SCHEMA,
    RECORD_FIELDS,
)

REQUIRED_FIELDS = ("user_id", "year", "month", "day", "time", "amount")

_OFFSETS_PER_PARTITION = 1 << 48

# Numeric fields are parsed as variants, which preserve the JSON type, so a type mismatch
# nulls only that field. String fields accept any JSON value as text.
_PERMISSIVE_RECORD_SCHEMA = "STRUCT<{}>".format(
    ", ".join(
        f"{name}: {'VARIANT' if name in NUMERIC_FIELDS else 'STRING'}"
        for name in RECORD_FIELDS
    )
)


def encode(records: DataFrame) -> DataFrame:
    """Replace the record fields with `message_key` (the user ID, if any) and a JSON `message_value`."""
    value = to_json(struct(*RECORD_FIELDS), {"ignoreNullFields": "false"})
    return records.withColumns(
        {
            "message_key": empty_as_null(col("user_id")).cast("binary"),
            "message_value": value.cast("binary"),
        }
    ).drop(*RECORD_FIELDS)


def decode(messages: DataFrame) -> DataFrame:
    """Replace `message_value` with the record fields, and decode `message_key` to a string.

    No messages are dropped. Missing or wrongly typed fields are null, as is an amount that overflows
    a double. A value that is not a single well-formed JSON object yields a row of null fields.
    """
    decoded = _with_parsed_fields(messages).withColumn(
        "message_key", decode_message_key()
    )
    return decoded.drop("message_value", "_declared", "_loose")


def decode_deliveries(messages: DataFrame) -> DataFrame:
    """Decode messages into DELIVERY_SCHEMA rows."""
    return select_delivery_columns(decode(messages))


def select_delivery_columns(decoded: DataFrame) -> DataFrame:
    """Select the DELIVERY_SCHEMA columns from decoded or bronze rows.

    `delivery_id` is derived from the Kafka partition and offset when present. Rows with neither
    those columns nor an ID can still be used by jobs that do not identify individual transactions.
    """
    if set(MESSAGE_POSITION_COLUMNS) <= set(decoded.columns):
        delivery_id = col("kafka_partition") * _OFFSETS_PER_PARTITION + col(
            "kafka_offset"
        )
        decoded = decoded.withColumn("delivery_id", delivery_id)
    return decoded.select(
        [name for name in DELIVERY_SCHEMA.names if name in decoded.columns]
    )


def validate(messages: DataFrame) -> DataFrame:
    """Add the record fields and `reason`: the first validation failure, or null if valid."""
    has_type_mismatch = " OR ".join(
        f"({name} IS NULL AND schema_of_variant(_loose.{name}) <> 'VOID')"
        for name in NUMERIC_FIELDS
    )
    has_missing_field = " OR ".join(f"{name} IS NULL" for name in REQUIRED_FIELDS)
    reason = (
        when(expr("coalesce(length(message_value), 0) = 0"), "empty")
        .when(isnull("_declared") & isnull("_loose"), "not_object")
        .when(expr(has_type_mismatch), "wrong_type")
        .when(expr(has_missing_field), "incomplete")
        .when(event_second().isNull(), "bad_event_time")
    )
    return (
        _with_parsed_fields(messages)
        .withColumn("reason", reason)
        .drop("_declared", "_loose")
    )


def decode_message_key() -> Column:
    """Decode `message_key` to a string, using the replacement character for invalid UTF-8."""
    return make_valid_utf8(col("message_key").cast("string"))


def _with_parsed_fields(messages: DataFrame) -> DataFrame:
    """Add the record fields and the parsed struct: `_declared` (strict) or `_loose` (permissive).

    Nearly all messages match the strict schema. Only the rest are reparsed with the permissive one.
    """
    text = decode_utf8(col("message_value"))
    fallback_fields = ", ".join(
        f"{_typed_field_expr(name)} AS {name}" for name in RECORD_FIELDS
    )
    permissive_record = parse_wrapped_json(text, _PERMISSIVE_RECORD_SCHEMA, "source")
    return (
        messages.withColumn(
            "_declared",
            parse_wrapped_json(text, RECORD_SCHEMA.simpleString(), "source"),
        )
        .withColumn("_declared", unwrap_json_object(col("_declared"), "source"))
        .withColumn("_loose", when(isnull("_declared"), permissive_record))
        .withColumn("_loose", unwrap_json_object(col("_loose"), "source"))
        # inline is a generator, which blocks filter pushdown from reparsing the JSON per field.
        .selectExpr(
            "*", f"inline(array(coalesce(_declared, struct({fallback_fields}))))"
        )
        .withColumn("amount", when(F.abs("amount") < float("inf"), col("amount")))
    )


def _typed_field_expr(name: str) -> str:
    value = f"_loose.{name}"
    if name in INTEGER_FIELDS:
        return (
            f"IF(schema_of_variant({value}) = 'BIGINT', try_cast({value} AS INT), NULL)"
        )
    if name in NUMERIC_FIELDS:
        type_name = f"substring_index(schema_of_variant({value}), '(', 1)"
        return f"IF({type_name} IN ('DECIMAL', 'BIGINT', 'DOUBLE'), try_cast({value} AS DOUBLE), NULL)"
    return value
