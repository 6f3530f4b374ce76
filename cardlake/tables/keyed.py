"""Tables that support upsert by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardlake.frames import cached, stacked
from cardlake.operators.joins import (
    join_by_key,
    prefilter_by_batch_keys,
    require_unique_keys,
)
from cardlake.tables.partitioning import partition_by_hash
from cardlake.tables.table import Batch, Table

# Spark config key for the number of hash buckets in a new table.
KEY_BUCKETS_SETTING = "spark.cardlake.keyBuckets"
DEFAULT_KEY_BUCKETS = 4


def get_key_bucket_count(spark: SparkSession) -> int:
    return int(spark.conf.get(KEY_BUCKETS_SETTING, str(DEFAULT_KEY_BUCKETS)))


class KeyedTable(Table):
    """A table with one row per key, maintained by upsert. Key comparison is null-safe.

    An upsert is an anti-join and a union over the affected partitions. The table is partitioned by
    key hash by default; a custom partitioning must depend only on the key columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        partitioning: str | None = None,
    ):
        super().__init__(spark, path, schema)
        self.keys = tuple(keys)
        self.partitioning = (
            partitioning
            or self._current.partitioning
            or partition_by_hash(keys, get_key_bucket_count(spark))
        )

    def read_matching(self, batch_df: DataFrame) -> DataFrame:
        """Return stored rows whose keys are in `batch_df`, which is read twice and should be cached."""
        stored_df = prefilter_by_batch_keys(
            self.read(self.partitions_of(batch_df)), batch_df, self.keys
        )
        return join_by_key(stored_df, batch_df.select(*self.keys), self.keys, "semi")

    def upsert(
        self,
        updates_df: DataFrame,
        batch: Batch | None = None,
        check_keys: bool = True,
        deletions: DataFrame | None = None,
    ) -> int:
        """Idempotently upsert `updates_df` by key and return the number of rows upserted.

        Stored rows whose key appears only in `deletions` are deleted in the same commit.
        `check_keys` can be disabled when the updates are already grouped by key.
        """
        if self.has_applied(batch):
            return 0
        if not self.exists():
            if check_keys:
                require_unique_keys(updates_df, self.keys)
            return self.append(updates_df, batch)
        with cached(updates_df):
            update_count = updates_df.count()
            if check_keys:
                require_unique_keys(updates_df, self.keys)
            if update_count or deletions is not None:
                change_dfs = (
                    [updates_df] if deletions is None else [updates_df, deletions]
                )
                changed_keys_df = stacked(df.select(*self.keys) for df in change_dfs)
                affected_partitions = self.partitions_of(changed_keys_df)
                unchanged_df = join_by_key(
                    self.read(affected_partitions), changed_keys_df, self.keys, "anti"
                )
                self.replace(
                    unchanged_df.unionByName(updates_df), affected_partitions, batch
                )
        return update_count
