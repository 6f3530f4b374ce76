"""A small synthetic dataset dense in boundary values, ties and corrupt records.

Low-cardinality users and amounts produce key collisions. Gaps between rows fall on and next to
every threshold the jobs use, and transaction sequences cross day, month and time block boundaries.
Malformed messages and lines are intentional.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

from pyspark.sql.types import StructType

from cardlake.operators.joins import HOT_KEY_ROWS_SETTING
from cardlake.operators.ordered import SECOND_BITS
from cardlake.schema import (
    COMMITTED_FILE_SCHEMA,
    DELIVERY_SCHEMA,
    MESSAGE_SCHEMA,
    RECORD_FIELDS,
    TEXT_LINE_SCHEMA,
)
from cardlake.sources.part_files import HEADER
from tests.made_up import (
    SOURCE_HEADER,
    make_event_time_fields,
    make_line_rows,
    make_message_rows,
    make_part_file_line,
    record,
    make_source_line,
    write_parquet,
)

# Force small inputs through the code paths for large, skewed data.
LARGE_DATA_CONF = {
    HOT_KEY_ROWS_SETTING: "40",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_SECONDS_PER_DAY = 86_400
_GAP_SECONDS = [
    0,
    0,
    1,
    59,
    120,
    121,
    300,
    301,
    600,
    601,
    900,
    1800,
    1801,
    3599,
    3600,
    3601,
    _SECONDS_PER_DAY,
]
_LONG_GAP_SECONDS = [
    _SECONDS_PER_DAY - 1,
    _SECONDS_PER_DAY,
    27 * _SECONDS_PER_DAY,
    28 * _SECONDS_PER_DAY,
    30 * _SECONDS_PER_DAY,
    31 * _SECONDS_PER_DAY,
    32 * _SECONDS_PER_DAY,
    60 * _SECONDS_PER_DAY,
]
_ARRIVAL_DELAY_SECONDS = [2.5] * 12 + [
    0,
    -0.5,
    7200,
    _SECONDS_PER_DAY,
    _SECONDS_PER_DAY + 1e-6,
    -_SECONDS_PER_DAY,
    -_SECONDS_PER_DAY - 1e-6,
    9 * _SECONDS_PER_DAY,
]

_BASE_FIELD_VALUES = {
    "user_id": ["busy"] * 6 + [f"u{number}" for number in range(12)],
    "card_number": ["0900000000000001"] * 5
    + [f"09000000000001{n:02d}" for n in range(10)],
    "amount": [9.99, 9.99, 9.99, 20.0, 20.0, 20.0, 1.005, 49.99, 50.0, 500.0, 2000.0],
    "use_chip": ["Chip Transaction", "Swipe Transaction", "Online Transaction"],
    "merchant_name": ["Café", "Café", " CAFÉ  ", 'The "Inn", Ltd.', "Shop 商店", "🌿"],
    "merchant_city": ["Testville", "Testville", "ONLINE"],
}
_VARYING_FIELD_VALUES = {
    "merchant_state": ["XA", "XA", "xa", "XB", ""],
    "mcc": ["0382", "2143"],
    "errors": ["No"] * 8 + ["PIN", "", "PIN, Funds,PIN,", " , "],
    "is_fraud": ["No"] * 5 + ["Yes"] * 3 + ["yes"],
}
_EDGE_CASE_TIMES = (
    "noon",
    "25:61:00",
    "24:00:00",
    "7:05:09",
    " 08:00:00",
    "-3",
    "",
    "1.5:0",
)
_FIELD_CORRUPTIONS = [
    *({name: None} for name in RECORD_FIELDS),
    *(
        {name: ""}
        for name in ("user_id", "card_number", "merchant_name", "merchant_city", "mcc")
    ),
    *({"time": time} for time in _EDGE_CASE_TIMES),
    *(
        {"amount": amount}
        for amount in (0.0, -0.0, 0.004, -2.675, 98_765_432.1, 499.999)
    ),
    *({"year": year} for year in (0, 24, 1969, 2042, 10_000)),
    {"month": 13},
    {"day": 0},
    {"month": 2, "day": 30},
    {"year": 2023, "month": 2, "day": 29},
    {"merchant_name": "long " * 2000 + "name"},
    dict.fromkeys(RECORD_FIELDS),
]

EDGE_CASE_PAYLOADS = [
    None,
    b"",
    b" ",
    b"null",
    b"{}",
    b"12",
    b"plain text",
    b"\x00\xff\xfe",
    b'{"user_id": "\xff"}',
    b'{"user_id": "cut',
    b'{"year": "2024", "user_id": "cut"',
    b'{"user_id": "a"} trailing',
    b'{"user_id": "a"}{"user_id": "b"}',
    b'{"user_id": "a"},{"user_id": "b"}',
    b'{"user_id": "a",}',
    b"{'user_id': 'a'}",
    b'{"user_id": "a", "amount": NaN}',
    b'{"user_id": "a", "user_id": "b", "year": 2024, "year": "x", "day": "x", "day": 3}',
    b'{"\\u0075ser_id": "escaped", "Amount": 1.0, "": 1e2}',
    json.dumps([record()]),
    json.dumps(record(), indent=1) + "\n",
    record(amount="12.5"),
    record(amount=12),
    record(amount=True, day=21.5),
    record(day=7.0),
    record(year=3_000_000_000),
    record(year=[2024]),
    record(user_id=7, mcc=False, zip_code={"a": [1, None]}),
    record(terminal={"year": "nested"}, tags=["x"]),
    record(
        merchant_name="two\nlines", merchant_city="\ttabbed ", errors='back\\slash, "q"'
    ),
]


def transaction_rows() -> list[dict]:
    rng = random.Random(7)
    first_block = int(datetime(2023, 12, 1, tzinfo=UTC).timestamp()) >> SECOND_BITS
    boundaries = [(first_block + block) << SECOND_BITS for block in range(0, 12, 2)]
    boundaries += [
        int(datetime(2024, month, 1, tzinfo=UTC).timestamp()) for month in (1, 3, 4)
    ]

    rows = []
    for sequence_index in range(70):
        base_fields = {
            name: rng.choice(values) for name, values in _BASE_FIELD_VALUES.items()
        }
        epoch_seconds = rng.choice(boundaries) - rng.choice(_GAP_SECONDS)
        for _ in range(3 if sequence_index % 3 == 0 else rng.randint(1, 9)):
            event_time = datetime.fromtimestamp(epoch_seconds, UTC)
            varying_fields = {
                name: rng.choice(values)
                for name, values in _VARYING_FIELD_VALUES.items()
            }
            row = record(
                **base_fields, **varying_fields, **make_event_time_fields(event_time)
            )
            if rng.random() < 0.15:
                row["amount"] = -row["amount"]
            arrival_time = event_time + timedelta(
                seconds=rng.choice(_ARRIVAL_DELAY_SECONDS)
            )
            rows.append(row | {"kafka_timestamp": arrival_time})
            epoch_seconds += rng.choice(
                _LONG_GAP_SECONDS if sequence_index % 3 == 0 else _GAP_SECONDS
            )

    rows += [rng.choice(rows) | corruption for corruption in _FIELD_CORRUPTIONS * 2]
    rows += [
        rng.choice(rows) | {"is_fraud": label} for label in ("Yes", "No", None) * 8
    ]
    hot_key_row = next(
        row for row in rows if row["user_id"] == "busy" and "Chip" in row["use_chip"]
    )
    rows += [
        hot_key_row | {"merchant_state": rng.choice("AAAB")}
        for _ in range(len(rows) // 2)
    ]
    rng.shuffle(rows)
    delivery_ids = rng.sample(range(-(10**6), 10**7), len(rows))
    return [
        row | {"delivery_id": delivery_id, "message_key": row["user_id"]}
        for delivery_id, row in zip(delivery_ids, rows)
    ]


def topic_rows() -> list[dict]:
    rng = random.Random(8)
    deliveries = transaction_rows()
    payloads = [
        {name: row[name] for name in RECORD_FIELDS} for row in deliveries[:250]
    ] + EDGE_CASE_PAYLOADS
    rows, offset = make_message_rows(payloads), 17
    for row, delivery in zip(
        rows, sorted(deliveries, key=lambda r: r["kafka_timestamp"])[::2]
    ):
        offset += rng.choice([1, 1, 1, 1, 2, 1 << 18, 10**12])
        row.update(
            kafka_offset=offset,
            kafka_partition=rng.choice([0, 0, 0, 5]),
            kafka_timestamp=delivery["kafka_timestamp"]
            + timedelta(days=rng.choice([0, 0, 20])),
            message_key=rng.choice([b"u1", b"u2", "ü".encode(), b"", None]),
        )
    rows[0].update(kafka_partition=11, message_key=None)
    rng.shuffle(rows)
    return rows


def source_files() -> dict[str, list[str | None]]:
    def reverse_with_extra_column(line: str) -> str:
        return ",".join(["extra", *reversed(line.split(","))])

    def quote_all_fields(line: str) -> str:
        return ",".join(f'"{field}"' for field in line.split(","))

    invalid_amounts = ("$9.10", "", "NaN", "inf", "1e999", '"1,000"', "1d", "0x10")
    return {
        "good.csv": [
            SOURCE_HEADER,
            *[make_source_line()] * 60,
            "",
            make_source_line(user_id="", zip_code="", errors=" "),
            make_source_line(merchant_name='"The ""Inn"", Ltd."'),
            make_source_line(merchant_name='5" Nails', merchant_city='""'),
            make_source_line(year=" 2024 ", month="+13", day="007", amount=" -1.5e2 "),
            make_source_line() + ",checked",
            "u9,0900,2024,2,29,noon,.5",
        ],
        "backwards.csv": [
            reverse_with_extra_column(SOURCE_HEADER),
            reverse_with_extra_column(make_source_line(merchant_city="Ürb")),
        ],
        "quoted.csv": [
            quote_all_fields(SOURCE_HEADER),
            quote_all_fields(make_source_line(amount="2000")),
        ],
        "only_header.csv": [SOURCE_HEADER],
        "renamed.csv": [
            SOURCE_HEADER.replace("Is Fraud?", "is fraud"),
            make_source_line(),
        ],
        "no_line_0.csv": [None, make_source_line()],
        "blank_line_0.csv": ["", SOURCE_HEADER, make_source_line()],
        "bad_numbers.csv": [
            SOURCE_HEADER,
            make_source_line(merchant_city="Elsewhere"),
            SOURCE_HEADER,
            " ",
            "u1,0900,2024,4,22",
            make_source_line(month="Mar", day="7.0"),
            make_source_line(day="7.0"),
            make_source_line(year="2147483648"),
            *(make_source_line(amount=amount) for amount in invalid_amounts),
        ],
    }


def part_files() -> dict[str, list[str | None]]:
    line = make_part_file_line()
    return {
        "part-0-blank-start.csv": ["  ", HEADER, line],
        "part-1.csv": [
            f" {HEADER}\t",
            *[line] * 50,
            f"\t{line} ",
            "",
            HEADER,
            line[:60],
            line + line,
            make_part_file_line(merchant_name=r'"The \"Inn\", Ltd."', user_id='""'),
            make_part_file_line(merchant_name=r'"\"Quoted\""', amount="NaN", month=13),
            make_part_file_line(
                merchant_name='5" Nails', zip_code="", errors=" padded "
            ),
            make_part_file_line(merchant_name='"never closed'),
        ],
        "part-2-only-header.csv": [HEADER],
        "part-3-narrow.csv": [HEADER.replace(",hour", ""), line.replace(",14,", ",")],
        "part-4-swapped.csv": [HEADER.replace("year,month", "month,year"), line],
        "part-5-no-line-0.csv": [None, line],
        "part-6.csv": [
            HEADER,
            make_part_file_line(user_id="u2", day=21, amount="1.0E7"),
        ],
        "part-7-uncommitted.csv": [HEADER, line],
        "part-1.csv.bak": [HEADER, line],
        ".part-1.csv.crc": ["crc 00"],
        "copy_of_part-1.csv": [HEADER, line],
    }


def commit_log_rows() -> list[dict]:
    file_names = [*list(part_files())[:7], "part-8-empty.csv"]
    entries = [
        {
            "file_name": name,
            "committed_at": datetime(2024, 1 + i // 3 * 2, 31, 23, tzinfo=UTC),
        }
        for i, name in enumerate(file_names)
    ]
    return entries + entries[1:3]


def write_dataset(output_dir: Path, empty: bool = False) -> str:
    tables: dict[str, tuple[list[dict], StructType]] = {
        "card_transactions": (transaction_rows(), DELIVERY_SCHEMA),
        "txn_messages": (topic_rows(), MESSAGE_SCHEMA),
        "source_csv_lines": (make_line_rows(source_files())[::-1], TEXT_LINE_SCHEMA),
        "export_csv_lines": (make_line_rows(part_files())[::-1], TEXT_LINE_SCHEMA),
        "export_commit_log": (commit_log_rows(), COMMITTED_FILE_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        write_parquet(output_dir / f"{name}.parquet", [] if empty else rows, schema)
    return str(output_dir)
