"""Tests for chat formatting. All chat turns are synthetic."""

from itertools import groupby
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from cardlake.llm.chat import format_conversations, extract_loss_text, parse_messages
from cardlake.operators.joins import HotKeys
from tests.llm.made_up import EDGE_CASE_TEXTS, table

CHAT_MESSAGE_SCHEMA = "conv_id long, turn long, role string, text string"


def test_merges_consecutive_same_role_messages_into_one_turn(spark):
    rows = [(1, 3, "assistant", "</turn>"), (1, 1, "user", "b🙂"), (1, 0, "user", "a")]
    rows.append((1, 2, "assistant", "c"))

    (result,) = format_conversations(table(spark, rows, CHAT_MESSAGE_SCHEMA)).collect()

    assert result.formatted == (
        r"<turn>user<text>a<more>b🙂</turn><turn>assistant<text>c<more><\/turn></turn>"
    )
    assert [
        result.formatted[start : start + length] for start, length in result.loss_spans
    ] == ["c", r"<\/turn>"]


def test_arbitrary_messages_round_trip(spark):
    rng = Random(1)
    fragments = [
        *"<\\/>\n",
        "turn>",
        "text>",
        "more>",
        "<turn>",
        "</turn>",
        "<more>",
        "$1",
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(600)
    ]
    texts += ["long " * 200_000, "<" + "\\" * 50_000 + "turn>"]
    roles = ["user", "assistant", "assistant", None, "<text>"]
    field_choices = [None, *range(40)], [None, *range(9)], roles
    rows = [(*map(rng.choice, field_choices), text) for text in texts]
    rows += rows[:20]
    conflicting_columns = dict.fromkeys(
        ["messages", "turns", "segments", "formatted"], lit(0)
    )

    result_df = format_conversations(
        table(spark, rows, CHAT_MESSAGE_SCHEMA).withColumns(conflicting_columns)
    ).select(
        "conv_id",
        parse_messages(col("formatted")),
        extract_loss_text(col("formatted"), col("loss_spans")),
    )

    assert result_df.count() == len({row[0] for row in rows})
    for conv_id, messages, loss_text in result_df.collect():
        conv_rows = [row[1:] for row in rows if row[0] == conv_id]
        conv_rows = [
            (turn is None, turn or 0, role or "", text or "")
            for turn, role, text in conv_rows
        ]
        assert messages == [message[2:] for message in sorted(conv_rows)]
        assert loss_text == "".join(
            text for role, text in messages if role == "assistant"
        )


def test_splits_long_conversations_into_parts(spark):
    rows = [(1, turn, "user", str(turn)) for turn in range(5)]
    parts_df = format_conversations(
        table(spark, rows, CHAT_MESSAGE_SCHEMA), turns_per_row=2
    )
    texts_df = parts_df.select("part", parse_messages(col("formatted"))["text"])
    assert sorted(texts_df.collect()) == [(0, ["0", "1"]), (1, ["2", "3"]), (2, ["4"])]


def format_chat_reference(
    messages: list[tuple[str, str]],
) -> tuple[str, list[tuple[int, int]]]:
    """Return the expected formatted text and loss spans. Messages must not contain control tokens."""
    formatted, spans = "", []
    for role, turn_messages in groupby(messages, lambda message: message[0]):
        for i, (_, text) in enumerate(turn_messages):
            formatted += "<more>" if i else f"<turn>{role}<text>"
            if role == "assistant":
                spans.append((len(formatted), len(text)))
            formatted += text
        formatted += "</turn>"
    return formatted, spans


@pytest.mark.parametrize("is_split", [False, True])
def test_conversations_of_any_length_match_reference(spark, request, is_split):
    rng = Random(2)
    texts = ["", "é🙂\n", "a few plain words", "🙂" * 1023, "x" * 2500]
    chats = {
        size: [
            (rng.choice(["user", "assistant"]), *rng.choices(texts, [30, 30, 30, 1, 1]))
            for _ in range(size)
        ]
        for size in (1, 2, 15, 16, 17, 255, 256, 257, 4096, 4097, 30_000)
    }
    rows = [
        (size, i - 5000 if i < size - 1 else None, *message)
        for size, chat in chats.items()
        for i, message in enumerate(chat)
    ]
    rng.shuffle(rows)
    messages_df = table(spark, rows, CHAT_MESSAGE_SCHEMA)
    if is_split:
        request.getfixturevalue("hot_keys")
    assert HotKeys(messages_df, ["conv_id"]).exist() == is_split

    loss_text = extract_loss_text(col("formatted"), col("loss_spans"))
    results = (
        format_conversations(messages_df).withColumn("loss_text", loss_text).collect()
    )

    assert sorted(row.conv_id for row in results) == list(chats)
    for row in results:
        chat = chats[row.conv_id]
        assert (row.formatted, row.loss_spans) == format_chat_reference(chat)
        assert row.loss_text == "".join(
            text for role, text in chat if role == "assistant"
        )


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(table(spark, [], CHAT_MESSAGE_SCHEMA)).collect() == []
