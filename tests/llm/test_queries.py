"""Validate queries on the sample tables against SQL, brute-force results and held-out labels."""

from hashlib import sha256
from zlib import crc32

import duckdb
import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from cardlake.llm import queries, sql
from cardlake.llm.tokenizing import TOKEN_ID_DTYPE, resolve_tokenizer_path
from tests.llm.test_suffix_dedup import deduplicate_substrings_reference


def read(data_dir: str, table_name: str) -> pd.DataFrame:
    pdf = pd.read_parquet(f"{data_dir}/{table_name}.parquet")
    return pdf.set_index(pdf.columns[0]).sort_index()


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    num_positives = labels.sum()
    u_statistic = (
        scores.rank()[labels == 1].sum() - num_positives * (num_positives + 1) / 2
    )
    return u_statistic / num_positives / (len(labels) - num_positives)


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.near_duplicate_classes, sql.NEAR_DUPLICATE_CLASSES_SQL),
        (queries.benchmark_contamination, sql.BENCHMARK_CONTAMINATION_SQL),
    ],
    ids=["near duplicates", "contamination"],
)
def test_query_matches_reference_sql(spark, medium_data, query, statement):
    with duckdb.connect() as conn:
        for table_name in ("documents", "benchmark"):
            conn.read_parquet(f"{medium_data}/{table_name}.parquet").create_view(
                table_name
            )
        expected = conn.sql(statement).fetchall()
    assert sorted(query(spark, medium_data).collect()) == sorted(expected)


def test_piece_checksums_match_token_ids(spark, small_data):
    tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    )
    doc_token_ids = read(small_data, "documents").text.map(
        lambda text: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
    )

    pieces_pdf = queries.packed_pieces(spark, small_data).toPandas()

    assert (
        pieces_pdf.groupby("doc_id").length.sum().tolist()
        == doc_token_ids.map(len).tolist()
    )
    assert pieces_pdf.length.sum() > 0.97 * 2048 * pieces_pdf.sequence_id.nunique()
    for piece in pieces_pdf.itertuples():
        piece_token_ids = doc_token_ids[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == crc32(np.array(piece_token_ids, TOKEN_ID_DTYPE))


def test_passage_digests_match_brute_force(spark, small_data):
    texts = read(small_data, "documents").text
    expected = [
        (
            doc_id,
            num_bytes,
            num_bytes - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (spans, retained_bytes) in zip(
            texts.index, deduplicate_substrings_reference(texts.tolist(), 100)
        )
        for num_bytes in [len(texts[doc_id].encode())]
    ]
    assert sorted(queries.repeated_passages(spark, small_data).collect()) == expected


def test_toxicity_auc_and_accuracy_on_held_out_labels(spark, medium_data):
    scores_pdf = (
        queries.toxicity_scores(spark, medium_data).where("held_out").toPandas()
    )
    labeled_pdf = scores_pdf.join(read(medium_data, "labels"), on="doc_id", how="inner")
    assert area_under_roc(labeled_pdf.score, labeled_pdf.toxic) > 0.85
    assert (labeled_pdf.predicted == labeled_pdf.toxic).mean() > 0.93


def test_quality_auc_on_held_out_labels(spark, medium_data):
    grades_pdf = queries.quality_grades(spark, medium_data).where("held_out").toPandas()
    labeled_pdf = grades_pdf.join(read(medium_data, "labels"), on="doc_id", how="inner")
    assert area_under_roc(labeled_pdf.expected_grade, labeled_pdf.quality) > 0.9


def test_nearest_neighbour_recall_on_embeddings(spark, large_data):
    embeddings = np.stack(read(large_data, "embeddings").embedding).astype(np.float64)
    neighbours_pdf = queries.nearest_embeddings(spark, large_data).toPandas()
    kth_distances = neighbours_pdf.query_id.map(
        lambda query_id: np.sort(
            np.linalg.norm(embeddings - embeddings[query_id], axis=1)
        )[10]
    )
    assert len(neighbours_pdf) == len(embeddings) // 10
    assert (neighbours_pdf.score <= kth_distances + 1e-12).mean() >= 0.9
