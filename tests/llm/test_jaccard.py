import re
from itertools import combinations
from random import Random

import numpy as np
import pytest

from cardlake.llm.components import connected_components, local_connected_components
from cardlake.llm.jaccard import find_near_duplicates, blocking_keys
from cardlake.llm.signature_tree import find_similar_pairs
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    preserves_extra_columns,
    generate_random_text,
    table,
)


def build_shingles(text: str | None, width: int) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def are_similar(a: set, b: set, threshold_percent: int) -> bool:
    return bool(a) and 100 * len(a & b) >= threshold_percent * len(a | b)


def find_connected_components(
    num_nodes: int, edges: list[tuple[int, int]]
) -> list[int]:
    labels = list(range(num_nodes))
    for a, b in edges:
        min_label, max_label = sorted((labels[a], labels[b]))
        labels = [min_label if label == max_label else label for label in labels]
    return labels


@pytest.mark.parametrize("percent", [30, 80, 85, 100])
def test_sets_at_similarity_threshold_share_blocking_key(percent):
    rng = np.random.default_rng(percent)
    for overlap in [*range(1, 300), 1000, 1023, 4096]:
        num_differences = overlap * (100 - percent) // percent
        for num_left_only in {0, num_differences // 2, num_differences}:
            tokens = rng.integers(
                1 << 64, size=overlap + num_differences, dtype=np.uint64
            )
            a = np.sort(tokens[: num_left_only + overlap])
            b = np.sort(tokens[num_left_only:])
            assert set(blocking_keys(a, percent)) & set(blocking_keys(b, percent))


def test_signature_tree_pairs_match_brute_force():
    rng = Random(1)
    token_sets = [
        {i % 7 * 30 + n for n in rng.sample(range(12), 1 + i % 11)} for i in range(150)
    ]
    token_arrays = [np.array(sorted(tokens), np.uint64) for tokens in token_sets]
    all_ids = np.arange(150)
    left_ids = np.arange(9)
    right_ids = np.arange(9, 150)

    self_join_pairs = sorted(
        map(sorted, zip(*find_similar_pairs(token_arrays, all_ids, all_ids, 60)))
    )
    cross_pairs = sorted(
        zip(*find_similar_pairs(token_arrays, left_ids, right_ids, 60))
    )

    expected_pairs = [
        (a, b)
        for a, b in combinations(all_ids, 2)
        if are_similar(token_sets[a], token_sets[b], 60)
    ]
    assert list(map(tuple, self_join_pairs)) == expected_pairs
    assert cross_pairs == [
        (a, b) for a, b in expected_pairs if a in left_ids and b in right_ids
    ]


def test_chain_and_star_components_resolve_to_min_node_id(spark):
    nodes = Random(2).sample(range(90), 90)
    edges = [*zip(nodes[:49], nodes[1:50]), *((nodes[50], leaf) for leaf in nodes[51:])]
    expected = find_connected_components(90, edges)
    edges_df = table(
        spark, [(max(edge), min(edge)) for edge in edges], "node long, root long"
    )

    assert local_connected_components(90, *np.array(edges).T).tolist() == expected
    assert sorted(connected_components(edges_df).collect()) == [
        (node, root) for node, root in enumerate(expected) if root != node
    ]


@pytest.mark.parametrize(
    "width, percent, block_bytes", [(5, 80, 1 << 20), (2, 85, 2400)]
)
def test_near_duplicates_match_brute_force(
    spark, hot_keys, width, percent, block_bytes
):
    rng, texts = Random(3), EDGE_CASE_TEXTS * 2
    for num_words in (3, 30, 64, 64, 130, 400):
        variants = [generate_random_text(rng, num_words).split()]
        for _ in range(25):
            variants.append(
                apply_random_edits(rng, rng.choice(variants), rng.randrange(3))
            )
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    shingle_sets = [build_shingles(text, width) for text in texts]
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if are_similar(shingle_sets[a], shingle_sets[b], percent)
    ]

    docs_df = create_documents_df(spark, enumerate(texts))
    results, results_without_counts = (
        sorted(
            find_near_duplicates(
                docs_df, width, percent, count_links, block_bytes
            ).collect()
        )
        for count_links in (True, False)
    )

    assert [row.n_shingles for row in results] == list(map(len, shingle_sets))
    assert [row.component_id for row in results] == find_connected_components(
        len(texts), edges
    )
    assert [row.n_links for row in results] == np.bincount(
        np.ravel(edges), None, len(texts)
    ).tolist()
    assert preserves_extra_columns(results)
    assert results_without_counts == [row[:-1] for row in results]


def test_work_is_linear_when_variants_match_only_the_original(spark, rows_in_tiles):
    rng = Random(5)
    original = generate_random_text(rng, 300).split()
    texts = [
        *(" ".join(apply_random_edits(rng, original, 6)) for _ in range(1000)),
        " ".join(original),
    ]

    result_df = find_near_duplicates(
        create_documents_df(spark, enumerate(texts)), 5, 80, False, 20_000
    )

    assert result_df.select("component_id").distinct().collect() == [(0,)]
    assert sum(rows_in_tiles) < 3 * len(texts)


def test_handles_long_texts_duplicate_rows_and_null_ids(spark):
    text = generate_random_text(Random(4), 300_000)
    rows = [
        (7, text),
        (7, text),
        (-3, f"{text} end"),
        (None, text),
        (9, "a b"),
        (9, "c"),
    ]

    result_df = find_near_duplicates(create_documents_df(spark, rows, "component_id"))

    assert sorted(result_df.select("doc_id", "component_id", "n_links").collect()) == [
        (-3, -3, 1),
        (7, -3, 1),
        (7, -3, 1),
        (9, 9, 0),
        (9, 9, 0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).collect() == []
