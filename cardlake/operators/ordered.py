"""Running totals, lookbacks, quantiles and as-of joins that never sort a whole key in one task.

A window partitioned by key puts all of a key's rows in one task. These operators also partition by
blocks of an integer position (seconds, offsets, cents). With one row per position, a block's row
count is bounded by its width, and only one summary row per block crosses block boundaries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    first,
    floor,
    isnotnull,
    isnull,
    lit,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from cardlake.operators.joins import HotKeys, lookup
from cardlake.storage.scratch import materialize

BLOCK_COLUMN = "_block"

# Block widths, as powers of two: 262,144 positions, or about twelve days in seconds.
POSITION_BITS = 18
SECOND_BITS = 20


def _preceding_rows_window(keys: Sequence[str], order_col: str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    *,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    totals: Mapping[str, Column] | None = None,
    block: Column | None = None,
) -> DataFrame:
    """Add running aggregates over the preceding rows of each key, ordered by `position_col`.

    `position_col` must be non-null and should rarely repeat within a key; ties are ordered
    arbitrarily. On a key's first row, `sums` are 0 and `maxima` are null. `totals` are sums over the
    whole key. `block` is a number that must be non-decreasing in position; by default it buckets a
    numeric position into ranges of 2^POSITION_BITS. The input is read twice.
    """
    sums, maxima, totals = sums or {}, maxima or {}, totals or {}
    running_aggs = {**dict.fromkeys(sums, F.sum), **dict.fromkeys(maxima, F.max)}
    block = floor(col(position_col) / 2**POSITION_BITS) if block is None else block
    with_blocks = df.withColumns({BLOCK_COLUMN: block, **sums, **maxima, **totals})

    # One carry-in row per block summarizes all earlier blocks. Its null position sorts first.
    carry_in_rows = (
        with_blocks.groupBy(*keys, BLOCK_COLUMN)
        .agg(
            *(agg(name).alias(name) for name, agg in running_aggs.items()),
            *(F.sum(name).alias(name) for name in totals),
        )
        .withColumns(
            {
                name: agg(name).over(_preceding_rows_window(keys, BLOCK_COLUMN))
                for name, agg in running_aggs.items()
            }
            | {name: F.sum(name).over(Window.partitionBy(*keys)) for name in totals}
        )
    )
    block_window = _preceding_rows_window([*keys, BLOCK_COLUMN], position_col)
    return (
        with_blocks.unionByName(carry_in_rows, allowMissingColumns=True)
        .withColumns(
            {name: coalesce(F.sum(name).over(block_window), lit(0)) for name in sums}
            | {name: F.max(name).over(block_window) for name in maxima}
            | {name: first(name).over(block_window) for name in totals}
        )
        .filter(col(position_col).isNotNull())
        .drop(BLOCK_COLUMN)
    )


def with_previous_position(
    df: DataFrame, keys: Sequence[str], position_col: str, output_col: str
) -> DataFrame:
    """Add the previous `position_col` value within each key, like `lag`, for a position of any type.

    The blocks are Spark range partitions, so they are balanced for any distribution of positions.
    Range boundaries are sampled, so the blocks are materialized to keep both reads consistent.
    """
    partitioned = df.repartitionByRange(*keys, position_col).withColumn(
        BLOCK_COLUMN, spark_partition_id()
    )
    previous = {output_col: col(position_col)}
    return with_preceding_aggregates(
        materialize(partitioned),
        keys,
        position_col,
        maxima=previous,
        block=col(BLOCK_COLUMN),
    )


def time_block(epoch_seconds: Column | str = "event_second") -> Column:
    """Return the index of the twelve-day block containing `epoch_seconds`."""
    return shiftright(epoch_seconds, SECOND_BITS)


def with_overlapping_time_blocks(df: DataFrame, lookback_seconds: int) -> DataFrame:
    """Add the block of `event_second`, and replicate each block's trailing rows into the next block.

    A window partitioned by key and BLOCK_COLUMN then sees `lookback_seconds` of history for each
    original row. Use `is_in_original_block` afterwards to filter out the replicated rows.
    """
    if lookback_seconds > 1 << SECOND_BITS:
        raise ValueError(
            f"cannot look back further than a block: {lookback_seconds} seconds"
        )
    blocks = sequence(time_block(), time_block(col("event_second") + lookback_seconds))
    return df.withColumn(BLOCK_COLUMN, explode(blocks))


def is_in_original_block() -> Column:
    """Return a predicate that is false for rows replicated by `with_overlapping_time_blocks`."""
    return col(BLOCK_COLUMN) == time_block()


def cumulative_window(keys: Sequence[str], lag_seconds: int) -> WindowSpec:
    """Return a window from a key's first row to `lag_seconds` before the current `event_second`.

    Spark recomputes a sliding frame for every row, but updates an expanding frame incrementally.
    The difference of two expanding frames therefore gives a rolling sum in linear time.
    """
    window = Window.partitionBy(*keys).orderBy("event_second")
    return window.rangeBetween(Window.unboundedPreceding, -lag_seconds)


def build_cumulative_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Build a per-key histogram of integer values, with `value_rows`, `lower_rows` and `key_rows`."""
    histogram = df.groupBy(*keys, value_col).agg(F.count("*").alias("value_rows"))
    count = col("value_rows")
    return with_preceding_aggregates(
        histogram,
        keys,
        value_col,
        sums={"lower_rows": count},
        totals={"key_rows": count},
    )


def exact_percentile(value_col: str, percent: int) -> Column:
    """Aggregate `build_cumulative_histogram` rows to the value at 1-based rank ceil(percent * n / 100)."""
    return expr(
        f"min(IF((lower_rows + value_rows) * 100 >= key_rows * {percent}, `{value_col}`, NULL))"
    )


def asof_join(
    df: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    tolerance_seconds: int,
    forward: bool = False,
) -> DataFrame:
    """As-of join: add `match_id` and `match_second` of each row's nearest candidate, or nulls.

    A match has equal keys and is 1 to `tolerance_seconds` seconds earlier, or later if `forward`.
    Ties are broken by the lowest `delivery_id`. Both sides are unioned into one timeline, which
    avoids a many-to-many join regardless of how many rows share a key.
    """
    time_keys = [*keys, "event_second"]
    df = materialize(df)
    candidate_events = candidates.select(*time_keys, "delivery_id")
    timeline = materialize(
        lookup(candidate_events, df.select(*keys).distinct(), keys, "semi")
        .unionByName(df.select(*time_keys), allowMissingColumns=True)
        .groupBy(*time_keys)
        .agg(
            F.min("delivery_id").alias("id"),
            count_if(isnull("delivery_id")).alias("asking"),
        )
        .withColumn("place", col("event_second") * (-1 if forward else 1))
    )
    nearest_candidate = {
        "match": when(isnotnull("id"), struct("place", "event_second", "id"))
    }
    matches = (
        with_preceding_aggregates(
            timeline, keys, "place", maxima=nearest_candidate, block=time_block("place")
        )
        .filter(f"asking > 0 AND place - match.place <= {tolerance_seconds}")
        .selectExpr(
            *time_keys, "match.id AS match_id", "match.event_second AS match_second"
        )
    )
    return HotKeys(timeline, time_keys, count="asking").lookup(df, matches, "left")
