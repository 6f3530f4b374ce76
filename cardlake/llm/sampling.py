"""Deterministic, size-limited sampling for model training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

_HASH_RANGE = 1 << 48


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return the `max_rows` rows with the lowest hash of `key`, regardless of partitioning."""
    key_hash = pmod(xxhash64(key), lit(_HASH_RANGE))
    # Pre-filter by hash so that each partition does not send `max_rows` rows to the global limit.
    fraction = min(1.0, (2 * max_rows + 100) / max(df.count(), 1))
    return (
        df.filter(key_hash < int(fraction * _HASH_RANGE))
        .orderBy(key_hash, key)
        .limit(max_rows)
    )


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample the `text` and `label` of at most `max_rows` documents, deduplicated by text.

    Null labels and labels with no matching document are ignored. If labels conflict, the highest
    is used.
    """
    valid_labels = (
        labels.filter(col(label_col).isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label_col).alias("label"))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    sampled_labels = broadcast(bounded_sample(valid_labels, "doc_id", max_rows))
    return (
        docs.select("doc_id", make_valid_utf8(coalesce("text", lit(""))).alias("text"))
        .join(sampled_labels, "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .groupBy("text")
        .agg(F.max("label").alias("label"))
    )
