"""Delta Lake gold tables. Requires a Spark session with the Delta package and extension."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardlake.frames import cached, empty_dataframe
from cardlake.operators.joins import require_unique_keys
from cardlake.tables.table import Batch

FORMAT = "delta"


class DeltaLakeTable:
    """The subset of the `Table` API used by gold histories and repairs, backed by Delta commits."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        try:
            from delta.tables import DeltaTable
        except ImportError as exc:
            raise RuntimeError(
                "the delta table format needs the delta-spark package"
            ) from exc
        self._delta = DeltaTable
        self.spark = spark
        self.path = path
        self.schema = schema

    def exists(self) -> bool:
        return self._delta.isDeltaTable(self.spark, self.path)

    def read(self) -> DataFrame:
        if not self.exists():
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.load(self.path, FORMAT)

    def append(self, rows: DataFrame, batch: Batch) -> None:
        """Append rows idempotently. Delta skips batches that this writer has already committed."""
        rows.write.save(
            self.path, FORMAT, "append", txnAppId=batch.writer, txnVersion=batch.number
        )

    def replace(
        self, rows: DataFrame, verify: Callable[[DataFrame], None] | None = None
    ) -> None:
        """Overwrite the table with `rows`. Nothing is written if `verify` raises."""
        rows = empty_dataframe(self.spark, self.schema).unionByName(rows)
        if verify:
            verify(rows)
        rows.write.save(self.path, FORMAT, "overwrite")


class DeltaKeyedTable(DeltaLakeTable):
    """The subset of the `KeyedTable` API used by the gold streams, backed by Delta MERGE."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ):
        super().__init__(spark, path, schema)
        self.keys = tuple(keys)

    def upsert(self, updates_df: DataFrame, check_keys: bool = True) -> int:
        """Upsert `updates_df` by key and return the number of rows upserted."""
        with cached(updates_df):
            update_count = updates_df.count()
            if check_keys:
                require_unique_keys(updates_df, self.keys)
            if update_count and self.exists():
                self._merge(updates_df)
            elif update_count:
                updates_df.write.save(self.path, FORMAT)
        return update_count

    def _merge(self, updates_df: DataFrame) -> None:
        merge_condition = " AND ".join(
            f"stored.`{key}` <=> changed.`{key}`" for key in self.keys
        )
        target = self._delta.forPath(self.spark, self.path).alias("stored")
        merge_builder = target.merge(updates_df.alias("changed"), merge_condition)
        merge_builder.whenMatchedUpdateAll().whenNotMatchedInsertAll().execute()
