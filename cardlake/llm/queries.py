"""Queries that run each operator over a full table in a folder of Parquet tables.

Large outputs, such as token ids and cleaned texts, are reported as digests, so that two runs can be
compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from cardlake.llm.chat import format_conversations, extract_loss_text, parse_messages
from cardlake.llm.decontamination import find_contamination
from cardlake.llm.jaccard import find_near_duplicates
from cardlake.llm.line_dedup import deduplicate_lines
from cardlake.llm.neighbours import nearest_neighbours
from cardlake.llm.packing import tokenize_and_split, pack_pieces
from cardlake.llm.quality import fit_quality
from cardlake.llm.suffix_dedup import remove_repeated_passages
from cardlake.llm.token_counts import count_tokens, read_word_pieces
from cardlake.llm.tokenizing import resolve_tokenizer_path
from cardlake.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity_model

PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1
WORD_PIECE_VOCABULARY = "piece_bpe_32k.model"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_held_out() -> Column:
    """Flag a deterministic 25% of ids as the holdout set, used for evaluation and never training."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labels").filter(~is_held_out())


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece after packing into 2,048-token sequences."""
    docs = read_table(spark, folder, "documents")
    pieces = tokenize_and_split(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pack_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def word_piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words, greedy WordPiece tokens and unknown words in each document."""
    vocabulary = read_word_pieces(resolve_tokenizer_path(WORD_PIECE_VOCABULARY))
    counts = count_tokens(read_table(spark, folder, "documents"), vocabulary)
    return counts.select("doc_id", "n_words", "n_tokens", "n_unknown")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines within edit distance 3 of an earlier line from each document."""
    cleaned = deduplicate_lines(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    return cleaned.select("doc_id", "text", "n_lines", "n_lines_removed")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.85 on 4-word shingles."""
    docs = read_table(spark, folder, "documents")
    clusters = find_near_duplicates(
        docs, shingle_words=4, min_percent=85, count_links=False
    )
    return clusters.select("doc_id", "n_shingles", "component_id")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document match benchmark 13-grams, and from which items."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _sha256(array_join(item_ids, ",")).alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and whether it meets the rejection threshold."""
    docs = read_table(spark, folder, "documents")
    score = fit_toxicity_model(docs, read_training_labels(spark, folder)).score("text")
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Search the full table for the 10 nearest neighbours of every 100th embedding."""
    embeddings = read_table(spark, folder, "embeddings")
    return nearest_neighbours(embeddings, embeddings.filter(col("vec_id") % 100 == 0))


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Format each conversation as training text, with the spans written by the assistant."""
    return format_conversations(read_table(spark, folder, "conversations"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeats of at least 100 bytes and report what each document loses and retains."""
    cleaned = remove_repeated_passages(read_table(spark, folder, "documents"))
    removed_bytes = aggregate(
        "removed_spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return cleaned.select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        _sha256(col("kept")).alias("kept_sha256"),
    )


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's expected grade and whether its top-grade probability is at least 0.5.

    Labels map to three grades: 0 for low quality, 1 for high quality but toxic, and 2 for high
    quality and non-toxic.
    """
    docs = read_table(spark, folder, "documents")
    ratings = read_training_labels(spark, folder).selectExpr(
        "doc_id", "quality * (2 - toxic) AS grade"
    )
    prediction = fit_quality(docs, ratings).grade("text", at_least=2)
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), prediction.alias("graded")
    )
    return scored.selectExpr(
        "doc_id", "held_out", "graded.*", "graded.tail_probability >= 0.5 AS selected"
    )


def chat_digests(messages: DataFrame) -> DataFrame:
    """Format conversations, then parse back and hash their messages and loss text."""
    formatted = col("formatted")
    parsed = format_conversations(messages).select(
        "conv_id",
        parse_messages(formatted).alias("messages"),
        extract_loss_text(formatted, col("loss_spans")).alias("loss_text"),
        length(formatted).cast("long").alias("formatted_chars"),
    )
    newline = lit("\n")
    lines = transform(
        "messages", lambda m: concat(m["role"], newline, m["text"], newline)
    )
    return parsed.select(
        "conv_id",
        size("messages").cast("long").alias("n_turns"),
        _sha256(array_join(lines, "")).alias("turns_sha256"),
        length("loss_text").cast("long").alias("loss_chars"),
        _sha256(col("loss_text")).alias("loss_sha256"),
        "formatted_chars",
    )


def _sha256(value: Column) -> Column:
    return sha2(value, 256)
