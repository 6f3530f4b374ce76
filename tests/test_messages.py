"""Test message decoding, validation and enrichment. The malformed values are synthetic."""

import json
from datetime import UTC, datetime

from cardlake.operators.enrich import to_bronze_rows, enrich
from cardlake.operators.messages import decode, decode_deliveries, encode, validate
from cardlake.schema import (
    BRONZE_SCHEMA,
    DELIVERY_SCHEMA,
    MESSAGE_SCHEMA,
    RECORD_SCHEMA,
    RECORD_FIELDS,
)
from tests.comparing import collect_rows
from tests.made_up import create_df, make_message_rows, messages, record, transactions

NON_OBJECT_PAYLOADS = [
    "garbage",
    "null",
    " ",
    '[{"user_id": "a"}]',
    '{"user_id": "a"',
    '{"user_id": "a"} and more',
    '{"user_id": "a"}, "tags": ["x"]',
    '{"user_id": "a"}]}',
    '{"user_id": "\\x,"year": 1}',
    '{"user_id": "raw\ttab"}',
    '{"year": 007}',
    b'{"user_id": "\xff"}',
]


def collect_non_null_fields(decoded_df) -> list[dict]:
    rows = (
        decoded_df.orderBy("kafka_offset").select(*RECORD_FIELDS).toArrow().to_pylist()
    )
    return [
        {name: value for name, value in row.items() if value is not None}
        for row in rows
    ]


def test_non_object_payload_decodes_to_row_with_null_fields(spark):
    payloads = [None, "", *NON_OBJECT_PAYLOADS]
    assert collect_non_null_fields(decode(messages(spark, *payloads))) == [{}] * len(
        payloads
    )


def test_type_mismatch_does_not_affect_other_fields(spark):
    cases = {
        '{"user_id": "a", "amount": "12.5", "year": "2024", "day": 3}': {
            "user_id": "a",
            "day": 3,
        },
        '{"month": 1.0, "day": 1e1, "year": 2147483648, "amount": 1e2}': {
            "amount": 100.0
        },
        '{"amount": "NaN", "mcc": ""}': {"mcc": ""},
        '{"amount": 123456789012345678901234567890}': {"amount": 1.2345678901234568e29},
        '{"user_id": 7, "mcc": true}': {"user_id": "7", "mcc": "true"},
        '{"time": [1, {}]}': {"time": "[1,{}]"},
        '{"year": 1, "year": "x", "day": "x", "day": 2}': {"day": 2},
        '{"Amount": 1.0, "broken": "x", "complete": false, "month": -0}': {"month": 0},
    }
    assert collect_non_null_fields(decode(messages(spark, *cases))) == list(
        cases.values()
    )


def test_encode_writes_explicit_nulls_and_round_trips(spark):
    records = [
        record(amount=0.1 + 0.2, merchant_name='"Café"\n\\ 🌿'),
        record(user_id="", amount=1e-300),
        dict.fromkeys(RECORD_FIELDS),
    ]
    encoded_df = encode(create_df(spark, records, RECORD_SCHEMA))
    encoded_rows = encoded_df.collect()
    assert [row.message_key for row in encoded_rows] == [b"u1", None, None]
    assert [json.loads(row.message_value) for row in encoded_rows] == records
    assert [
        row.asDict() for row in decode(encoded_df).select(*RECORD_FIELDS).collect()
    ] == records


def test_validate_returns_first_matching_rejection_reason(spark):
    cases = [
        (None, "empty"),
        ("", "empty"),
        *((payload, "not_object") for payload in NON_OBJECT_PAYLOADS),
        (record(year="2024", time=None), "wrong_type"),
        (record(amount={}), "wrong_type"),
        (record(amount=None, month=13), "incomplete"),
        ("{}", "incomplete"),
        (record(day=32), "bad_event_time"),
        (record(time="14:30:25\n"), "bad_event_time"),
        (record(user_id=7, memo="unknown", amount=3), None),
        (record(user_id="", mcc=None), None),
    ]
    validated_df = validate(
        messages(spark, *(payload for payload, _ in cases))
    ).orderBy("kafka_offset")
    assert [row.reason for row in validated_df.collect()] == [
        reason for _, reason in cases
    ]


def test_enrich_handles_malformed_dates_and_times(spark):
    cases = [
        ({}, ("2024-1-20 14:30:25", 14, "Yes")),
        ({"day": 22}, ("2024-1-22 14:30:25", 14, "No")),
        ({"day": 21, "time": ""}, ("2024-1-21 ", None, "Yes")),
        ({"month": 13, "time": "xx:1"}, ("2024-13-20 xx:1", None, "No")),
        ({"month": None, "time": None}, ("2024-20", None, "No")),
        ({"year": None, "month": None, "day": None}, (" 14:30:25", 14, "No")),
        ({"year": 24, "time": " 7 :05"}, ("24-1-20  7 :05", 7, "No")),
        (
            {"year": 1900, "month": 2, "day": 29, "time": "25"},
            ("1900-2-29 25", 25, "No"),
        ),
        (
            {"year": 2020, "month": 2, "day": 29, "time": "1.5:"},
            ("2020-2-29 1.5:", None, "Yes"),
        ),
        (dict.fromkeys(RECORD_FIELDS), ("", None, "No")),
    ]
    enriched_df = enrich(
        transactions(spark, *(record(**overrides) for overrides, _ in cases))
    )
    derived_df = enriched_df.orderBy("delivery_id").select(
        "transaction_datetime", "hour", "is_weekend"
    )
    assert collect_rows(derived_df) == [expected for _, expected in cases]


def test_amount_category_lower_bounds_are_inclusive(spark):
    expected_categories = {
        -3.0: "Small",
        49.99: "Small",
        50.0: "Medium",
        499.99: "Medium",
        500.0: "Large",
        1999.99: "Large",
        2000.0: "Very Large",
        None: "Very Large",
    }
    enriched_df = enrich(
        transactions(spark, *(record(amount=amount) for amount in expected_categories))
    )
    assert (
        dict(collect_rows(enriched_df.select("amount", "amount_category")))
        == expected_categories
    )


def test_enrich_accepts_fixed_processing_time(spark):
    enriched_df = enrich(
        transactions(spark, record()), now=datetime(2030, 1, 2, tzinfo=UTC)
    )
    assert collect_rows(enriched_df.select("processing_time")) == [
        (datetime(2030, 1, 2),)
    ]


def test_outputs_match_declared_schemas(spark):
    same_offset_rows = [
        row | {"kafka_partition": n}
        for n in (0, 1)
        for row in make_message_rows([record()])
    ]
    messages_df = create_df(spark, same_offset_rows, MESSAGE_SCHEMA)
    assert (
        to_bronze_rows(messages_df).schema.simpleString()
        == BRONZE_SCHEMA.simpleString()
    )
    assert (
        decode_deliveries(messages_df).schema.simpleString()
        == DELIVERY_SCHEMA.simpleString()
    )
    assert decode_deliveries(messages_df).select("delivery_id").distinct().count() == 2
