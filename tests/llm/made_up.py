"""Synthetic text and DataFrame builders for tests."""

from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "ONE",
    "Straße İstanbul ÉCOLE école",
    "日本語 の 文章 🙂    x",
    "tabs\tand\x0bvertical\x0cfeeds\r\nand a \x00 byte",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "edition others item key line lines words start piece rank block whole a.b".split()
)


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Build a (doc_id, text) DataFrame plus conflicting columns, each set to its own name."""
    docs_df = table(spark, rows, "doc_id long, text string")
    return docs_df.select(
        "*", *(lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns))
    )


def preserves_extra_columns(rows: list) -> bool:
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def generate_random_text(rng: Random, num_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def apply_random_edits(
    rng: Random, tokens: list[str], num_edits: int, alphabet: str = "xyzé🙂"
) -> list[str]:
    """Return a copy of `tokens` with random insertions, deletions and substitutions."""
    tokens = list(tokens)
    for _ in range(num_edits):
        position = rng.randrange(len(tokens) + 1)
        num_deleted, num_inserted = rng.choice([(0, 1), (1, 0), (1, 1)])
        tokens[position : position + num_deleted] = rng.choices(
            alphabet, k=num_inserted
        )
    return tokens
