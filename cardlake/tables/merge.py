"""Merge a batch into a stored table, reading only the affected partitions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from cardlake.frames import cached
from cardlake.operators.joins import (
    join_by_key,
    prefilter_by_batch_keys,
    require_unique_keys,
)
from cardlake.tables.keyed import KeyedTable
from cardlake.tables.table import Batch, Table


def upsert_aggregates(
    table: KeyedTable,
    partials_df: DataFrame,
    merge_exprs: Sequence[Column],
    batch: Batch,
    check_keys: bool = False,
) -> None:
    """Merge partial aggregates, one row per key, into the table. A replayed batch is skipped.

    `merge_exprs` are the aggregate expressions that combine a stored row with a new row.
    `check_keys` rejects input with duplicate keys.
    """
    if table.has_applied(batch):
        return
    if not table.exists():
        table.upsert(partials_df, batch, check_keys)
        return
    with cached(partials_df):
        if check_keys:
            require_unique_keys(partials_df, table.keys)
        affected_partitions = table.partitions_of(partials_df)
        stored_df = table.read(affected_partitions)
        keys_df = partials_df.select(*table.keys)
        matched_df = join_by_key(
            prefilter_by_batch_keys(stored_df, keys_df, table.keys),
            keys_df,
            table.keys,
            "semi",
        )
        merged_df = (
            matched_df.unionByName(partials_df).groupBy(*table.keys).agg(*merge_exprs)
        )
        unchanged_df = join_by_key(stored_df, keys_df, table.keys, "anti")
        table.replace(unchanged_df.unionByName(merged_df), affected_partitions, batch)


def insert_if_absent(table: Table, df: DataFrame, keys: Sequence[str]) -> None:
    """Append rows whose key is not in the table. The partitioning must depend only on `keys`."""
    if not table.exists():
        table.append(df)
        return
    table.compact()
    with cached(df):
        stored_keys_df = table.read(table.partitions_of(df)).select(*keys)
        table.append(
            join_by_key(
                df, prefilter_by_batch_keys(stored_keys_df, df, keys), keys, "anti"
            )
        )
