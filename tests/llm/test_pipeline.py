"""Corpus pipeline tests. All documents, toxic terms and benchmark data are synthetic."""

from random import Random

import pytest
from pyspark.sql.functions import col, length

import corpus_pipeline
from cardlake.llm.corpus import store
from tests.llm.made_up import (
    create_documents_df,
    preserves_extra_columns,
    generate_random_text,
    table,
)

TOXIC, COPY, TRIMMED, NEAR_COPY, CONTAMINATED, NO_TEXT, EMPTY = range(1001, 1008)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    rng = Random(1)
    benchmark_text = generate_random_text(rng, 20)
    texts = {
        doc_id: generate_random_text(rng, rng.randint(180, 220))
        for doc_id in range(150)
    }
    texts |= {doc_id: texts[doc_id] + " groble" * 4 for doc_id in range(0, 150, 5)}
    texts |= {
        TOXIC: f"{generate_random_text(rng, 200)} groble groble groble groble",
        COPY: texts[1],
        TRIMMED: f"{texts[2]}!\nnew",
        NEAR_COPY: f"{texts[3]} with a few more words",
        CONTAMINATED: f"{generate_random_text(rng, 100)} {benchmark_text}",
        NO_TEXT: None,
        EMPTY: "",
    }
    docs_df = create_documents_df(
        spark, [*texts.items(), (None, "no id")], "contaminated", "n_lines_removed"
    )
    tables = {
        "documents": docs_df.withColumn("n_chars", length("text").cast("long")),
        "labels": spark.range(150).selectExpr(
            "id AS doc_id", "int(id % 5 = 0) AS toxic"
        ),
        "benchmark": table(spark, [(1, benchmark_text)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_each_stage_drops_only_expected_documents(spark, folder):
    docs_df, dropped_ids = spark.read.parquet(f"{folder}/documents.parquet"), []
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        filtered_df = store(stage(spark, docs_df, folder))
        assert filtered_df.dtypes == docs_df.dtypes
        ids_before, ids_after = (
            {row.doc_id for row in df.collect()} for df in (docs_df, filtered_df)
        )
        dropped_ids.append(ids_before - ids_after)
        docs_df = filtered_df

    assert dropped_ids == [
        {TOXIC, *range(0, 150, 5)},
        {COPY, None},
        {NEAR_COPY},
        {CONTAMINATED},
    ]
    assert preserves_extra_columns(docs_df.collect())
    assert docs_df.filter(col("doc_id") == TRIMMED).select(
        "text", "n_chars"
    ).first() == ("new", 3)
    assert pack_stage(spark, docs_df, folder).count() == docs_df.count()
