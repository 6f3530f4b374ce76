"""Explicit schemas. Types are never inferred: zip codes and card numbers must remain strings."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_INSTANT = TimestampType()


def _build_struct_fields(**field_types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in field_types.items()]


# The transaction payload of a message. All fields are nullable.
RECORD_SCHEMA = StructType(
    _build_struct_fields(
        user_id=_TEXT,
        card_number=_TEXT,
        year=_INT,
        month=_INT,
        day=_INT,
        time=_TEXT,
        amount=DoubleType(),
        use_chip=_TEXT,
        merchant_name=_TEXT,
        merchant_city=_TEXT,
        merchant_state=_TEXT,
        zip_code=_TEXT,
        mcc=_TEXT,
        errors=_TEXT,
        is_fraud=_TEXT,
        ingested_at=_TEXT,
        source=_TEXT,
    )
)
RECORD_FIELDS = tuple(RECORD_SCHEMA.names)
INTEGER_FIELDS = ("year", "month", "day")
NUMERIC_FIELDS = (*INTEGER_FIELDS, "amount")

# Natural key, as transactions have no ID. The fraud label and ingestion metadata may change.
IDENTITY_FIELDS = RECORD_FIELDS[: RECORD_FIELDS.index("is_fraud")]

# A message on the transaction topic: a JSON record, keyed by user.
MESSAGE_SCHEMA = StructType(
    _build_struct_fields(
        kafka_offset=_LONG,
        kafka_partition=_INT,
        kafka_timestamp=_INSTANT,
        message_key=BinaryType(),
        message_value=BinaryType(),
    )
)
MESSAGE_POSITION_COLUMNS = ("kafka_partition", "kafka_offset")

_ARRIVAL_FIELDS = _build_struct_fields(message_key=_TEXT, kafka_timestamp=_INSTANT)

# A decoded message. Each redelivery of a record gets a new delivery ID.
DELIVERY_SCHEMA = StructType(
    [*_build_struct_fields(delivery_id=_LONG), *_ARRIVAL_FIELDS, *RECORD_SCHEMA]
)

# An enriched message, as stored in the bronze table and the CSV part files.
BRONZE_SCHEMA = StructType(
    [
        *_ARRIVAL_FIELDS,
        *RECORD_SCHEMA,
        *_build_struct_fields(
            transaction_datetime=_TEXT,
            hour=_INT,
            is_weekend=_TEXT,
            amount_category=_TEXT,
            processing_time=_INSTANT,
        ),
    ]
)

# A line from a folder of text files, with a zero-based line number within its file.
TEXT_LINE_SCHEMA = StructType(
    _build_struct_fields(file_name=_TEXT, line_no=_LONG, line_text=_TEXT)
)

# A part file committed by the CSV consumer.
COMMITTED_FILE_SCHEMA = StructType(
    _build_struct_fields(file_name=_TEXT, committed_at=_INSTANT)
)
