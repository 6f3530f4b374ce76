from itertools import groupby
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardlake.llm.suffix_array import suffix_array
from cardlake.llm.suffix_dedup import remove_repeated_passages
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    preserves_extra_columns,
    generate_random_text,
)


def deduplicate_substrings_reference(
    texts: list[str | None], min_bytes: int
) -> list[tuple[list, bytes]]:
    """Return each text's removed spans and retained bytes using a brute-force sliding window."""
    seen_windows, results = set(), []
    for data in ((text or "").encode() for text in texts):
        is_removed = bytearray(len(data))
        for offset in range(len(data) - min_bytes + 1):
            if data[offset : offset + min_bytes] in seen_windows:
                is_removed[offset : offset + min_bytes] = b"\1" * min_bytes
            seen_windows.add(data[offset : offset + min_bytes])
        runs = groupby(range(len(data)), is_removed.__getitem__)
        removed_runs = [list(run) for removed, run in runs if removed]
        retained_bytes = bytes(
            byte for byte, removed in zip(data, is_removed) if not removed
        )
        results.append(
            ([(run[0], run[-1] + 1) for run in removed_runs], retained_bytes)
        )
    return results


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from([1, 1, 1, 2, 2**31 - 1]), max_size=80))
def test_suffixes_are_sorted(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols, np.int32)).tolist() == expected


@pytest.mark.parametrize("min_bytes, shard_bytes", [(100, 2 << 20), (20, 1500)])
def test_removed_spans_match_brute_force(spark, hot_keys, min_bytes, shard_bytes):
    rng = Random(1)
    passages = [list(generate_random_text(rng, size)) for size in (3, 17, 18, 60)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "a" * 100,
        "b" * 101,
        "cd" * 400,
        "\0" * 150,
        "e" * 99,
        "e" * 99,
    ]
    for _ in range(60):
        edited_passages = (
            apply_random_edits(rng, rng.choice(passages), rng.randrange(3))
            for _ in range(3)
        )
        texts.append(
            generate_random_text(rng, rng.randrange(3)).join(
                map("".join, edited_passages)
            )
        )

    docs_df = create_documents_df(spark, enumerate(texts))
    actual = sorted(remove_repeated_passages(docs_df, min_bytes, shard_bytes).collect())

    assert [
        (row.removed_spans, row.kept) for row in actual
    ] == deduplicate_substrings_reference(texts, min_bytes)
    assert [row.n_bytes for row in actual] == [
        len((text or "").encode()) for text in texts
    ]
    assert preserves_extra_columns(actual)


def test_handles_long_texts_duplicate_rows_and_null_ids(spark):
    text = generate_random_text(Random(2), 60_000)
    rows = [
        (-5, text),
        (-5, text),
        (3, f"<{text}>"),
        (None, text),
        (4, text[:99]),
        (4, text[:100]),
    ]

    deduplicated_df = remove_repeated_passages(create_documents_df(spark, rows, "kept"))

    assert sorted(deduplicated_df.select("doc_id", "kept").collect()) == [
        (-5, text.encode()),
        (-5, text.encode()),
        (3, b"<>"),
        (4, b""),
        (4, text[:99].encode()),
    ]


def test_deduplicates_long_text_with_thousands_of_repeats(spark):
    # The characters around the repeated passage share leading and trailing UTF-8 bytes,
    # so span boundaries fall mid-character.
    repeated_passage = generate_random_text(Random(3), 20)
    text = repeated_passage.join(
        f"{chr(0x4E00 + i)}{i}{chr(0x4E00 + i)}" for i in range(5000)
    )

    (actual,) = remove_repeated_passages(
        create_documents_df(spark, [(1, text)])
    ).collect()

    assert len(actual.removed_spans) > 4000
    assert [(actual.removed_spans, actual.kept)] == deduplicate_substrings_reference(
        [text], 100
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []
