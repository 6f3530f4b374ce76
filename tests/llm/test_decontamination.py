import re
from random import Random

import pytest

from cardlake.llm.decontamination import WORD_PATTERN, find_contamination
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    preserves_extra_columns,
    generate_random_text,
    table,
)
from tests.test_star_schema import measure_shuffle_bytes

ITEM_SCHEMA = "item_id long, text string"


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, (text or "").encode().lower().decode())


def find_ngram_matches(
    text: str | None, items: list[tuple], window_words: int
) -> tuple[list, list]:
    words = tokenize_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = tokenize_words(item_text)
        ngram_size = min(len(item_words), window_words)
        ngrams = [
            item_words[start : start + ngram_size]
            for start in range(len(item_words) - ngram_size + 1)
        ]
        for start in range(len(words) if item_words else 0):
            if words[start : start + ngram_size] in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                item_ids.add(item_id)
    return sorted(hit_positions), sorted(item_ids - {None})


@pytest.mark.parametrize("max_broadcast_shingles", [0, 10**6])
def test_hits_match_brute_force(spark, hot_keys, max_broadcast_shingles):
    rng = Random(1)
    items = [
        (item_id, generate_random_text(rng, size, 3))
        for item_id, size in enumerate([3, 4, 5, 6, 7, 9, 15])
    ]
    items += [(10, items[5][1]), items[6], (11, None), (12, "?!"), (None, "ONE")]
    items.append((13, "école, 日本語"))
    texts = [
        *EDGE_CASE_TEXTS,
        "ÉCOLE 日本語 école-日本語",
        *(generate_random_text(rng, size, 3) for size in range(60)),
    ]

    results = find_contamination(
        create_documents_df(spark, enumerate(texts)),
        table(spark, items, ITEM_SCHEMA),
        window_words=6,
        max_broadcast_shingles=max_broadcast_shingles,
    ).collect()

    assert len(results) == len(texts) and preserves_extra_columns(results)
    for row in results:
        assert (row.hit_words, row.item_ids) == find_ngram_matches(row.text, items, 6)
        assert (row.n_words, row.n_hit) == (
            len(tokenize_words(row.text)),
            len(row.hit_words),
        )


def test_flags_contamination_at_five_percent_word_overlap(spark):
    item_text = " ".join(f"q{i}" for i in range(13))
    at_threshold, below_threshold = (
        f"{'x ' * padding_words}{item_text.upper()}." for padding_words in (247, 248)
    )
    rows = [
        (1, at_threshold),
        (1, at_threshold),
        (2, below_threshold),
        (3, item_text[:-4]),
        (None, item_text),
    ]
    rows.append((4, f"{generate_random_text(Random(2), 200_000)} {item_text}"))

    result_df = find_contamination(
        create_documents_df(spark, rows, "n_hit"),
        table(spark, [(5, item_text)], ITEM_SCHEMA),
    )

    assert sorted(result_df.select("doc_id", "n_hit", "contaminated").collect()) == [
        (1, 13, True),
        (1, 13, True),
        (2, 13, False),
        (3, 0, False),
        (4, 13, False),
    ]


def test_handles_empty_corpus_or_benchmark(spark):
    benchmark_df = table(spark, [(1, "a")], ITEM_SCHEMA)
    empty_benchmark_df = table(spark, [], ITEM_SCHEMA)
    assert (
        find_contamination(create_documents_df(spark, []), benchmark_df).collect() == []
    )
    assert (
        not find_contamination(
            create_documents_df(spark, [(1, "a")]), empty_benchmark_df
        )
        .first()
        .contaminated
    )


@pytest.mark.parametrize("max_broadcast_shingles", [0, 3, 10**6])
def test_returns_per_row_results_for_duplicate_ids_and_null_texts(
    spark, max_broadcast_shingles
):
    item_text = "a b c d e f"
    rows = [(1, text) for text in (item_text, item_text, f"x {item_text}", None, "?")]
    rows += [(2, item_text[2:]), (None, item_text)]

    result_df = find_contamination(
        create_documents_df(spark, rows),
        table(spark, [(5, item_text), (6, item_text), (None, item_text)], ITEM_SCHEMA),
        max_broadcast_shingles=max_broadcast_shingles,
    )

    assert sorted(
        result_df.select("doc_id", "n_words", "hit_words", "item_ids").collect()
    ) == [
        *[(1, 0, [], [])] * 2,
        *[(1, 6, [0, 1, 2, 3, 4, 5], [5, 6])] * 2,
        (1, 7, [1, 2, 3, 4, 5, 6], [5, 6]),
        (2, 5, [], []),
    ]


def test_match_verification_does_not_shuffle_document_text(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng = Random(3)
    item_text = generate_random_text(rng, 13)
    texts = [f"{generate_random_text(rng, 2000)} {item_text}" for _ in range(100)]
    docs_df = create_documents_df(spark, enumerate(texts))
    benchmark_df = table(spark, [(1, item_text)], ITEM_SCHEMA)

    def assert_hit_counts() -> None:
        result_df = find_contamination(docs_df, benchmark_df).select("n_words", "n_hit")
        assert result_df.collect() == [(2013, 13)] * len(texts)

    assert (
        0 < measure_shuffle_bytes(spark, assert_hit_counts) < sum(map(len, texts)) / 20
    )
