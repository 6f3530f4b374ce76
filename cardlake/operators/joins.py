"""Null-safe joins, with salting for skewed join keys."""

from collections.abc import Sequence
from functools import cached_property
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from cardlake.frames import broadcast_limit, can_broadcast

# Session config: the row count at which a key is considered hot and salted across tasks.
HOT_KEY_ROWS_SETTING = "spark.cardlake.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 200_000

# Any key outside the top MAX_HOT_KEYS accounts for less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 4096
MAX_SALT_BUCKETS = 8192
_SAMPLED_ROWS_PER_HOT_KEY = 100

_HASH_BYTES = 8


class DuplicateKeyError(ValueError):
    """Raised when a key that must be unique appears in more than one row."""


def require_unique_keys(rows: DataFrame, keys: Sequence[str]) -> None:
    """Raise `DuplicateKeyError` with the offending key if any key is duplicated."""
    duplicate = (
        rows.groupBy(*keys).agg(F.count("*").alias("_rows")).filter("_rows > 1").first()
    )
    if duplicate is not None:
        key = {name: duplicate[name] for name in keys}
        raise DuplicateKeyError(f"{duplicate['_rows']} rows have the key {key}")


def join_by_key(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti equi-join. Key columns are returned once."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in right_keys.items())
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def prefilter_by_batch_keys(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop target rows that cannot match a small batch before a join. False positives may remain.

    Wide keys quickly exceed the broadcast threshold, forcing the join to shuffle the whole target.
    Their hashes fit for much larger batches. The batch is read twice, so it should be cached.
    """
    if can_broadcast(target) or batch.count() * _HASH_BYTES > broadcast_limit(
        target.sparkSession
    ):
        return target
    hashes = broadcast(batch.select(xxhash64(*keys).alias("_hash")))
    return target.join(hashes, xxhash64(*keys) == col("_hash"), "semi")


class HotKeys:
    """Detects and salts the values of `keys` that have too many `rows` for one task.

    Hot keys are estimated lazily, in one pass over the key columns. For rows already aggregated
    per key, pass the name of their `count` column instead. Hot keys only affect partitioning,
    so false positives and false negatives do not change results.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], count: str | None = None):
        self._rows = rows
        self._keys = tuple(keys)
        self._count = count
        threshold = rows.sparkSession.conf.get(
            HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)
        )
        self._hot_from = int(threshold)

    @cached_property
    def sizes(self) -> dict[int, float]:
        """The estimated row count of each hot key, indexed by key hash."""
        key_hash = xxhash64(*self._keys)
        if self._count:
            sizes = self._rows.select(key_hash, col(self._count).alias("size"))
        elif can_broadcast(self._rows):
            return {}
        else:
            fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / self._hot_from)
            sample = self._rows.select(*self._keys).sample(fraction, seed=0)
            sizes = sample.groupBy(key_hash).agg(
                (F.count("*") / fraction).alias("size")
            )
        hot_keys = sizes.filter(col("size") >= self._hot_from)
        return dict(hot_keys.orderBy(desc("size")).take(MAX_HOT_KEYS))

    def exist(self) -> bool:
        return bool(self.sizes)

    def hold_row(self) -> Column:
        """Return a predicate that is true for rows with a hot key. Never null."""
        if not self.exist():
            return lit(False)
        columns = ", ".join(f"`{key}`" for key in self._keys)
        hashes = ", ".join(f"{key_hash}L" for key_hash in self.sizes)
        return expr(f"xxhash64({columns}) IN ({hashes})")

    def spread(self, rows: DataFrame) -> DataFrame:
        """Add the salt column `_slice`, hashed from the row so that task retries are deterministic.

        Rows need a column that distinguishes duplicates, such as an ID.
        """
        salt = pmod(xxhash64(*rows.columns), self._slices).cast("int")
        return rows.withColumn("_slice", when(self.hold_row(), salt).otherwise(0))

    def lookup(
        self, rows: DataFrame, dimension: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join rows skewed on these hot keys to a dimension that has one row per key.

        A dimension within the broadcast threshold is broadcast, so skew does not matter. Otherwise
        each hot key is salted, and its dimension row is replicated to every salt bucket.
        """
        if can_broadcast(dimension) or not self.exist():
            return join_by_key(rows, dimension, self._keys, how)
        max_salt = when(self.hold_row(), self._slices - 1).otherwise(0)
        replicated = dimension.withColumn("_slice", explode(sequence(lit(0), max_salt)))
        return join_by_key(
            self.spread(rows), replicated, [*self._keys, "_slice"], how
        ).drop("_slice")

    @property
    def _slices(self) -> int:
        return min(
            MAX_SALT_BUCKETS,
            4 * ceil(max(self.sizes.values(), default=1) / self._hot_from),
        )


def lookup(
    rows: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a dimension that has one row per key, salting skewed keys as needed."""
    return HotKeys(rows, keys).lookup(rows, dimension, how)
