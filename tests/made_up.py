"""Test data builders. All users, card numbers and merchants are synthetic."""

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardlake.schema import DELIVERY_SCHEMA, MESSAGE_SCHEMA, TEXT_LINE_SCHEMA
from cardlake.sources.source_csv import SOURCE_COLUMNS

ARRIVAL_TIMESTAMP = datetime(2024, 1, 20, 14, 30, 30, tzinfo=UTC)
SOURCE_HEADER = ",".join(SOURCE_COLUMNS)


def record(**overrides) -> dict:
    """Build a default Saturday afternoon purchase record with optional field overrides."""
    return {
        "user_id": "u1",
        "card_number": "0900000000000001",
        "year": 2024,
        "month": 1,
        "day": 20,
        "time": "14:30:25",
        "amount": 12.5,
        "use_chip": "Chip Transaction",
        "merchant_name": "Corner Shop",
        "merchant_city": "Testville",
        "merchant_state": "XA",
        "zip_code": "02101",
        "mcc": "0382",
        "errors": "No",
        "is_fraud": "No",
        "ingested_at": "2024-01-20T14:30:29.000001",
        "source": "csv_producer",
    } | overrides


def make_event_time_fields(event_time: datetime) -> dict:
    """Return a record's date and time fields for the given event time."""
    return {
        "year": event_time.year,
        "month": event_time.month,
        "day": event_time.day,
        "time": f"{event_time:%T}",
    }


def make_delivery_rows(records: Iterable[Mapping], first_id: int = 1) -> list[dict]:
    return [
        {
            "delivery_id": delivery_id,
            "message_key": row["user_id"],
            "kafka_timestamp": ARRIVAL_TIMESTAMP,
            **row,
        }
        for delivery_id, row in enumerate(records, first_id)
    ]


def make_message_rows(
    values: Iterable[dict | str | bytes | None], first_offset: int = 0
) -> list[dict]:
    def serialize(value: dict | str | bytes | None) -> bytes | None:
        payload = json.dumps(value) if isinstance(value, dict) else value
        return payload.encode() if isinstance(payload, str) else payload

    return [
        {
            "kafka_offset": offset,
            "kafka_partition": 0,
            "kafka_timestamp": ARRIVAL_TIMESTAMP,
            "message_key": b"u1",
            "message_value": serialize(value),
        }
        for offset, value in enumerate(values, first_offset)
    ]


def make_line_rows(lines_by_file: Mapping[str, Iterable[str | None]]) -> list[dict]:
    """Build one row per line of each file. None marks a missing line."""
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for file_name, file_lines in lines_by_file.items()
        for line_no, text in enumerate(file_lines)
        if text is not None
    ]


def make_source_line(**overrides) -> str:
    row = record(**overrides)
    return ",".join(str(row[name]) for name in SOURCE_COLUMNS.values())


def make_part_file_line(**overrides) -> str:
    timestamp = "2024-01-20T14:30:30.000Z"
    derived_values = ("2024-1-20 14:30:25", 14, "Yes", "Small")
    return ",".join(
        map(
            str,
            (
                "u1",
                timestamp,
                *record(**overrides).values(),
                *derived_values,
                timestamp,
            ),
        )
    )


def create_df(
    spark: SparkSession, rows: list[dict | tuple], schema: StructType | str
) -> DataFrame:
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(spark_schema)), spark_schema
    )


def transactions(spark: SparkSession, *records: Mapping) -> DataFrame:
    return create_df(spark, make_delivery_rows(records), DELIVERY_SCHEMA)


def messages(spark: SparkSession, *values: dict | str | bytes | None) -> DataFrame:
    return create_df(spark, make_message_rows(values), MESSAGE_SCHEMA)


def lines(
    spark: SparkSession, lines_by_file: Mapping[str, Iterable[str | None]]
) -> DataFrame:
    return create_df(spark, make_line_rows(lines_by_file), TEXT_LINE_SCHEMA)


def write_parquet(path: Path, rows: list[dict], schema: StructType) -> None:
    """Write a Parquet file atomically so a running stream never reads a partial file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), temp_path)
    temp_path.rename(path)
