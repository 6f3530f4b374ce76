"""Erase users from a batch-managed bronze table and their transactions from the six gold tables."""

import logging
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, when

from cardlake.analytics.gold import (
    ALL_GROUP_KEYS,
    GOLD_AGGREGATIONS,
    USER_BEHAVIOR,
    GoldAggregation,
    exact_distinct,
    summarize_gold_table,
)
from cardlake.frames import observe_row_count, stacked
from cardlake.functions.flags import all_non_empty, is_fraud
from cardlake.functions.money import ACTIVITY_COLUMNS, activity_aggregates
from cardlake.functions.text import empty_as_null
from cardlake.operators.joins import HotKeys, lookup, prefilter_by_batch_keys
from cardlake.storage.scratch import ScratchScope, materialize
from cardlake.tables.keyed import KeyedTable
from cardlake.tables.stored import table_exists, open_table
from cardlake.tables.table import Table

logger = logging.getLogger(__name__)

# Aggregates several gold tables in one pass over the output of `_explode_by_table`.
_COMBINED_AGGREGATION = GoldAggregation(
    "combined", ("table_name", *ALL_GROUP_KEYS), flags=("fraud", "error")
)


@dataclass(frozen=True)
class ErasureReport:
    """Per-table erasure results (`tables`) and stale folders from earlier runs (`old_folders`).

    No table references the stale folders, but they may hold erased rows until they are deleted.
    """

    tables: DataFrame
    old_folders: list[str]


def find_inactive_users(bronze: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the `user_id` of each user whose latest message arrived before `cutoff`."""
    users = bronze.filter(all_non_empty("user_id")).groupBy("user_id")
    last_seen = users.agg(F.max("kafka_timestamp").alias("last_seen"))
    return last_seen.filter(col("last_seen") < cutoff).select("user_id")


def erase_users(
    spark: SparkSession, bronze_path: str, gold_path: str, users: DataFrame
) -> ErasureReport:
    """Erase rows whose `user_id` (or `message_key`, if `user_id` is missing) is in `users`.

    Only the affected gold groups are recomputed. Bronze is updated last, so the rows to erase can
    still be identified after an interruption. Rerunning a completed erasure is a no-op.
    """
    bronze = open_table(spark, bronze_path)
    with ScratchScope() as scratch:
        owners = materialize(
            users.select(col("user_id").alias("owner")).dropna().distinct()
        )
        hot_keys = HotKeys(_with_owner(bronze.read()), ["owner"])

        def join_owners(df: DataFrame, how: str) -> DataFrame:
            return hot_keys.lookup(_with_owner(df), owners, how).drop("owner")

        erased, erased_count = observe_row_count(join_owners(bronze.read(), "semi"))
        erased, retained = materialize(erased), join_owners(bronze.read(), "anti")
        tables = {
            name: _open_gold_table(bronze, gold_path, agg)
            for name, agg in GOLD_AGGREGATIONS.items()
        }
        gold_report_rows = _apply_corrections(tables, erased, retained)

        affected_partitions = bronze.partitions_of(erased)
        bronze.replace(
            join_owners(bronze.read(affected_partitions), "anti"),
            affected_partitions,
            rebalance=False,
        )
        totals = bronze.read().agg(
            count("*").alias("group_count"), *activity_aggregates()
        )
        rows_before = col("group_count") + erased_count()
        report = scratch.keep(
            stacked(
                [_build_report_row("bronze", rows_before, 0, totals), *gold_report_rows]
            )
        )

    stale_folders = []
    for table in (bronze, *tables.values()):
        table.release_replaced()
        stale_folders += table.unused_folders()
    if stale_folders:
        logger.warning(
            "%d folders of earlier runs may still hold erased rows", len(stale_folders)
        )
    return ErasureReport(report, stale_folders)


def _with_owner(df: DataFrame) -> DataFrame:
    owner = coalesce(empty_as_null(col("user_id")), empty_as_null(col("message_key")))
    return df.withColumn("owner", owner)


def _open_gold_table(
    bronze: Table, gold_path: str, aggregation: GoldAggregation
) -> KeyedTable:
    spark = bronze.spark
    path = f"{gold_path}/{aggregation.name}"
    if table_exists(spark, path):
        return open_table(spark, path)
    return KeyedTable(spark, path, aggregation(bronze.read()).schema, aggregation.keys)


def _apply_corrections(
    tables: Mapping[str, KeyedTable], erased: DataFrame, retained: DataFrame
) -> list[DataFrame]:
    """Upsert recomputed groups, delete emptied ones, and return a report row for each table."""
    rows_before = {name: table.read().count() for name, table in tables.items()}
    rows_changed = dict.fromkeys(tables, 0)
    for name, affected_keys, totals in _compute_corrections(tables, erased, retained):
        rows_changed[name] = tables[name].upsert(
            totals, check_keys=False, deletions=affected_keys
        )
    return [
        _build_report_row(
            name,
            rows_before[name],
            rows_changed[name],
            summarize_gold_table(table.read(), GOLD_AGGREGATIONS[name]),
        )
        for name, table in tables.items()
    ]


def _compute_corrections(
    tables: Mapping[str, KeyedTable], erased: DataFrame, retained: DataFrame
) -> Iterator[tuple[str, DataFrame, DataFrame]]:
    """Yield the name, affected group keys and new totals of each existing table that is affected.

    Tables share one pass over the retained rows; only those with distinct counts need their own.
    """
    groups = (
        _explode_by_table(erased, tables).select(*_COMBINED_AGGREGATION.keys).distinct()
    )
    groups = materialize(groups, partition_by=["table_name"])
    affected_tables = {
        name for (name,) in groups.select("table_name").distinct().collect()
    }
    table_names = [
        name
        for name, table in tables.items()
        if name in affected_tables and table.exists()
    ]
    shared_pass_tables = [
        name
        for name in table_names
        if not _has_distinct_counts(tables[name], GOLD_AGGREGATIONS[name])
    ]
    if shared_pass_tables:
        remaining = prefilter_by_batch_keys(
            _explode_by_table(retained, shared_pass_tables),
            groups,
            _COMBINED_AGGREGATION.keys,
        )
        # A user with an ID is erased entirely or not at all, so their totals need no recomputation.
        remaining = remaining.filter(
            ~_belongs_to_tables([USER_BEHAVIOR]) | _is_user_id_missing()
        )
        combined = materialize(
            _COMBINED_AGGREGATION(remaining), partition_by=["table_name"]
        )
    for name in table_names:
        aggregation = GOLD_AGGREGATIONS[name]
        affected_keys = groups.filter(_belongs_to_tables([aggregation])).select(
            *aggregation.keys
        )
        if name in shared_pass_tables:
            totals = lookup(
                _extract_table_totals(combined, aggregation),
                affected_keys,
                aggregation.keys,
                "semi",
            )
        else:
            totals = aggregation(
                lookup(retained, affected_keys, aggregation.keys, "semi"),
                exact_distinct,
            )
        yield name, affected_keys, totals


def _has_distinct_counts(table: KeyedTable, aggregation: GoldAggregation) -> bool:
    return set(aggregation.distinct) <= set(table.schema.names)


def _is_user_id_missing() -> Column:
    return empty_as_null(col("user_id")).isNull()


def _belongs_to_tables(aggregations: Iterable[GoldAggregation]) -> Column:
    return col("table_name").isin([agg.name for agg in aggregations])


def _explode_by_table(df: DataFrame, table_names: Iterable[str]) -> DataFrame:
    """Emit each row once per `table_name` it contributes to, nulling other tables' group keys."""
    aggregations = [GOLD_AGGREGATIONS[name] for name in table_names]
    key_columns = {
        key: when(
            _belongs_to_tables(agg for agg in aggregations if key in agg.keys), col(key)
        )
        for key in ALL_GROUP_KEYS
    }
    return (
        df.withColumn("table_name", explode(lit([agg.name for agg in aggregations])))
        .filter(
            _belongs_to_tables(agg for agg in aggregations if not agg.fraud_only)
            | is_fraud()
        )
        .withColumns(key_columns)
    )


def _extract_table_totals(
    combined: DataFrame, aggregation: GoldAggregation
) -> DataFrame:
    """Select one table's rows from the combined totals and project them to its schema."""
    return combined.filter(_belongs_to_tables([aggregation])).select(
        *aggregation.keys,
        col(_COMBINED_AGGREGATION.count).alias(aggregation.count),
        col(_COMBINED_AGGREGATION.total).alias(aggregation.total),
        col(_COMBINED_AGGREGATION.mean).alias(aggregation.mean),
        *(
            f"{flag}_{measure}"
            for flag in aggregation.flags
            for measure in ("count", "rate")
        ),
        lit(aggregation.name).alias("analysis_type"),
        "analysis_timestamp",
    )


def _build_report_row(
    table_name: str, rows_before: Column | int, rows_changed: int, totals: DataFrame
) -> DataFrame:
    return totals.select(
        lit(table_name).alias("table_name"),
        lit(rows_before).cast("long").alias("rows_before"),
        col("group_count").alias("rows_after"),
        lit(rows_changed).cast("long").alias("rows_changed"),
        *ACTIVITY_COLUMNS,
    )
