"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output, and all but the last preserve the input columns.
`sf_dir` is the folder containing the `documents`, `labels` and `benchmark` tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from cardlake.llm.corpus import nest_extra_columns, store, unnest_extra_columns
from cardlake.llm.decontamination import find_contamination
from cardlake.llm.jaccard import find_near_duplicates
from cardlake.llm.line_dedup import deduplicate_lines
from cardlake.llm.packing import tokenize_and_split, pack_pieces
from cardlake.llm.queries import (
    END_OF_DOCUMENT_ID,
    PACKING_TOKENIZER,
    read_table,
    read_training_labels,
)
from cardlake.llm.tokenizing import resolve_tokenizer_path
from cardlake.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity_model


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the tables in `sf_dir`."""
    model = fit_toxicity_model(
        read_table(spark, sf_dir, "documents"), read_training_labels(spark, sf_dir)
    )
    return docs.filter(model.score("text") < TOXICITY_THRESHOLD)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents left blank as a result.

    If present, `n_chars` is recomputed for documents whose text changed.
    """
    was_changed = col("n_lines_removed") > 0
    deduped_df = deduplicate_lines(nest_extra_columns(docs)).filter(
        ~was_changed | col("text").rlike(r"\S")
    )
    if "n_chars" in docs.columns:
        n_chars = when(was_changed, length("text")).otherwise(col("others.n_chars"))
        deduped_df = deduped_df.withColumn(
            "others", col("others").withField("n_chars", n_chars)
        )
    return unnest_extra_columns(deduped_df, docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per connected component (Jaccard >= 0.8 on 5-word shingles)."""
    components_df = find_near_duplicates(
        nest_extra_columns(docs), shingle_words=5, min_percent=80, count_links=False
    )
    return unnest_extra_columns(components_df.filter("doc_id = component_id"), docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    contamination_df = find_contamination(
        nest_extra_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return unnest_extra_columns(contamination_df.filter("NOT contaminated"), docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and split documents, then assign each piece a position in a 2,048-token sequence."""
    pieces_df = tokenize_and_split(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT_ID
    )
    return pack_pieces(pieces_df)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents`, writing each result as Parquet to the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
