from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardlake.llm.edit_distance import is_within_edit_distance
from cardlake.llm.line_dedup import CodePointBuffer, Segmentation, deduplicate_lines
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    preserves_extra_columns,
    generate_random_text,
)


def edit_distance(a, b) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j + 1] + 1, row[j] + 1, prev_row[j] + (x != y)))
    return row[-1]


def deduplicate_lines_reference(
    texts: list[str | None], max_edits: int, min_chars: int
) -> list[str | None]:
    def is_duplicate(a: str, b: str) -> bool:
        if min(len(a), len(b)) < min_chars or abs(len(a) - len(b)) > max_edits:
            return a == b
        return edit_distance(a, b) <= max_edits

    seen_lines, results = set(), []
    for text in texts:
        retained_lines = []
        for line in (text or "").split("\n"):
            if not line.strip() or not any(
                is_duplicate(line, seen_line) for seen_line in seen_lines
            ):
                retained_lines.append(line)
            seen_lines.add(line)
        results.append(text and "\n".join(retained_lines))
    return results


@settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(st.integers(0, 2)), st.lists(st.integers(0, 2)), st.integers(0, 6))
def test_banded_edit_distance_matches_full_matrix(a, b, max_edits):
    assert is_within_edit_distance(np.array(a), np.array(b), max_edits) == (
        edit_distance(a, b) <= max_edits
    )


@pytest.mark.parametrize("max_edits", range(6))
def test_similar_lines_always_share_segment_key(max_edits):
    rng = Random(max_edits)
    segmentation = Segmentation(max_edits, min_chars=max_edits + 1)
    for _ in range(800):
        line = rng.choices(
            "abcdefghijklmnopqrstuvwé", k=rng.randint(2 * max_edits + 1, 200)
        )
        pair = pa.array(
            ["".join(line), "".join(apply_random_edits(rng, line, max_edits))]
        )
        line_indices, keys, is_segment = segmentation.substrings(CodePointBuffer(pair))
        for probe_index in (0, 1):
            assert set(keys[line_indices == probe_index]) & set(
                keys[(line_indices != probe_index) & is_segment]
            )


@pytest.mark.parametrize("max_edits, block_bytes", [(3, 1 << 20), (2, 200)])
def test_line_deduplication_matches_brute_force(
    spark, hot_keys, max_edits, block_bytes
):
    rng = Random(3)
    base_lines = [
        list(generate_random_text(rng, num_words))
        for num_words in (2, 3, 3, 4, 7, 11, 12)
    ]
    lines = [
        "".join(apply_random_edits(rng, rng.choice(base_lines), rng.randrange(6)))
        for _ in range(300)
    ]
    texts = EDGE_CASE_TEXTS * 2 + [
        "\n".join(lines[start : start + 5]) for start in range(0, 300, 5)
    ]
    docs_df = create_documents_df(spark, enumerate(texts))

    results = sorted(deduplicate_lines(docs_df, max_edits, 16, block_bytes).collect())

    assert [row.text for row in results] == deduplicate_lines_reference(
        texts, max_edits, 16
    )
    assert preserves_extra_columns(results)


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, rows_in_tiles):
    texts = [
        f"This page was last changed in revision {revision:04d}."
        for revision in range(5000)
    ]

    result_df = deduplicate_lines(
        create_documents_df(spark, enumerate(texts)), block_bytes=4400
    )

    assert result_df.filter("text <> ''").select("doc_id").collect() == [(0,)]
    assert sum(rows_in_tiles) < 3 * len(texts)


def test_handles_long_lines_duplicate_rows_and_null_ids(spark):
    line = generate_random_text(Random(4), 30_000)
    edited_line = f"x{line[1:90_000]}{line[90_001:]}y"
    rows = [
        (1, f"{line}\nend"),
        (1, f"{line}\nend"),
        (2, f"{edited_line}\n\nend\nnew"),
        (None, "new"),
    ]
    rows += [(3, None), (4, "end"), (4, "other")]

    result_df = deduplicate_lines(create_documents_df(spark, rows, "n_lines")).orderBy(
        "doc_id", "text"
    )

    assert result_df.select(
        "doc_id", "text", "n_lines", "n_lines_removed"
    ).collect() == [
        (1, f"{line}\nend", 2, 0),
        (1, f"{line}\nend", 2, 0),
        (2, "\nnew", 4, 2),
        (3, None, 0, 0),
        (4, "", 1, 1),
        (4, "other", 1, 0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(create_documents_df(spark, [])).collect() == []
