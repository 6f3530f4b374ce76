"""Shared helpers for operators that compare documents.

These operators work on narrow tables and join their results back to the documents once. A document
is identified by `DOCUMENT_KEYS`: its id and a hash of its text. Rows with the same id and text are
one document and all receive its result, while rows that share only an id are distinct documents.
Rows with a null id cannot be referenced and are dropped.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from cardlake.frames import observe_row_count
from cardlake.session import changed_settings
from cardlake.storage.scratch import materialize

DOCUMENT_KEYS = ["doc_id", "edition"]

_MATERIALIZE_CONF = {
    # Upstream shuffle files are no longer needed once the rows are in shared storage.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def store(rows: DataFrame) -> DataFrame:
    """Materialize rows to shared storage, clean up their shuffle files, and read the rows back."""
    with changed_settings(rows.sparkSession, _MATERIALIZE_CONF):
        return materialize(rows)


def materialize_and_count(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize rows with `store` and count them, or count only those matching `condition`."""
    rows, get_count = observe_row_count(rows, condition)
    return store(rows), get_count()


def nest_extra_columns(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, nesting the rest in an `others` struct to avoid name clashes."""
    extra_columns = [
        f"`{name.replace('`', '``')}`"
        for name in docs.columns
        if not _is_core_column(name)
    ]
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        col("text").alias("text"),
        struct(*extra_columns).alias("others"),
    )


def unnest_extra_columns(
    rows: DataFrame, docs: DataFrame, **results: Column
) -> DataFrame:
    """Restore the columns nested by `nest_extra_columns(docs)` and append `results`.

    A result replaces any existing column of the same name.
    """
    columns = {
        name.lower(): (
            col(name) if _is_core_column(name) else col("others")[name].alias(name)
        )
        for name in docs.columns
    }
    columns |= {name: col("results")[name].alias(name) for name in results}
    results_struct = struct(*(value.alias(name) for name, value in results.items()))
    return rows.withColumn("results", results_struct).select(*columns.values())


def select_texts(docs: DataFrame) -> DataFrame:
    """Select the `DOCUMENT_KEYS` columns and `text`."""
    return _with_document_keys(docs).select(*DOCUMENT_KEYS, "text")


def join_texts(docs: DataFrame, selected_docs: DataFrame) -> DataFrame:
    """Join `text` onto `selected_docs`, which must be unique on `DOCUMENT_KEYS`."""
    return (
        select_texts(docs)
        .join(selected_docs.hint("shuffle_hash"), DOCUMENT_KEYS)
        .dropDuplicates(DOCUMENT_KEYS)
    )


def join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join `nest_extra_columns(docs)` to `results`, which is unique on `DOCUMENT_KEYS`."""
    return _with_document_keys(docs).join(
        results.hint("shuffle_hash"), DOCUMENT_KEYS, "left"
    )


def _is_core_column(name: str) -> bool:
    return name.lower() in ("doc_id", "text")


def _with_document_keys(docs: DataFrame) -> DataFrame:
    return (
        nest_extra_columns(docs)
        .filter("doc_id IS NOT NULL")
        .withColumn("edition", xxhash64("text"))
    )
