import numpy as np
import pytest
from pyspark.sql.functions import lit

from cardlake.llm.multi_index import MultiIndex
from cardlake.llm.neighbours import nearest_neighbours
from tests.llm.made_up import table

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def test_nearest_cells_are_ordered_by_summed_distance():
    rng = np.random.default_rng(1)
    index = MultiIndex.fit(rng.normal(size=(200, 5)), 6)
    query = rng.normal(size=5)
    first_codebook, second_codebook = index.codebooks
    distances = [
        np.linalg.norm(np.concatenate([a, b]) - query)
        for a in first_codebook
        for b in second_codebook
    ]
    assert list(index.nearest_cells(query)) == np.argsort(distances).tolist()


def test_clustered_vectors_reach_target_recall_with_small_scan_fraction():
    rng = np.random.default_rng(2)
    sample = 5 * rng.normal(size=(40, 16))[np.arange(4000) % 40] + rng.normal(
        size=(4000, 16)
    )
    assert MultiIndex.fit(sample, 64).share_for_recall(sample, 10, 0.97) < 0.06


def test_recall_against_brute_force(spark):
    embeddings = np.random.default_rng(3).normal(size=(12_000, 32))
    embeddings[::3] = embeddings[0]
    vectors_df = table(spark, enumerate(embeddings.tolist()), VECTOR_SCHEMA)

    results = nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id % 100 = 0"),
        sample_rows=3000,
        shard_bytes=200_000,
    ).collect()

    expected_pairs = {
        (query_id, neighbour_id)
        for query_id in range(0, len(embeddings), 100)
        for ranked_ids in [
            np.argsort(
                np.linalg.norm(embeddings - embeddings[query_id], axis=1), kind="stable"
            )
        ]
        for neighbour_id in ranked_ids[ranked_ids != query_id][:10]
    }
    assert len(results) == len(expected_pairs)
    assert len(
        expected_pairs & {(row.query_id, row.vec_id) for row in results}
    ) >= 0.94 * len(expected_pairs)
    for row in results:
        assert row.score == pytest.approx(
            np.linalg.norm(embeddings[row.query_id] - embeddings[row.vec_id])
        )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (0, [1, 0]),
        (9, [1, 3]),
        (8, [1, -3]),
        (7, [1, 0]),
        (7, [1, 0]),
        (7, [5, 5]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [1, float("-inf")],
        [1, 0, 0],
    ]
    vectors_df = table(
        spark,
        [*valid_rows, (None, [1, 0]), *enumerate(invalid_vectors, 10)],
        VECTOR_SCHEMA,
    )
    vectors_df = vectors_df.withColumns(
        dict.fromkeys(["cell", "shard", "score", "rank"], lit("x"))
    )

    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0 OR vec_id >= 10")
    )

    assert sorted(result_df.collect()) == [
        (0, 1, 7, 0.0),
        (0, 2, 8, 3.0),
        (0, 3, 9, 3.0),
    ]


def test_returns_no_rows_for_empty_input_or_self_match_only(spark):
    empty_df = table(spark, [], VECTOR_SCHEMA)
    single_vector_df = table(spark, [(1, [2.0])], VECTOR_SCHEMA)
    for vectors_df, queries_df in (
        (empty_df, single_vector_df),
        (single_vector_df, empty_df),
        (single_vector_df, single_vector_df),
    ):
        assert nearest_neighbours(vectors_df, queries_df).collect() == []
