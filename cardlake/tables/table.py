"""Parquet tables with atomic commits, which plain Parquet folders do not support.

Spark writes to a new folder under `data/`, and the write is committed by replacing the pointer file
with one that references it. A job that fails mid-write therefore leaves the table unchanged. The
pointer also records each writer's last batch number, so replayed batches can be detected.
"""

import json
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import DoubleType, StructType

from cardlake.frames import observe_row_count, empty_dataframe
from cardlake.storage.files import OwnFolders, Storage
from cardlake.tables.partitioning import UNPARTITIONED

# Grace period during which readers can still use folders replaced by a later write.
READER_SECONDS = 600

_PARTITION_COLUMN = "partition"
_COMPACTION_FOLDER_THRESHOLD = 32


class Batch(NamedTuple):
    """A batch identifier. Batch numbers increase monotonically per writer."""

    writer: str
    number: int


class ConcurrentWriteError(RuntimeError):
    """Another writer changed the table after this one opened it."""


@dataclass(frozen=True)
class Pointer:
    """Table snapshot metadata. Entries in `folders` have the form `data/<write>/partition=<number>`."""

    version: int = 0
    schema: dict | None = None
    keys: Sequence[str] = ()
    partitioning: str | None = None
    folders: Sequence[str] = ()
    batches: dict[str, int] = field(default_factory=dict)

    @classmethod
    def load(cls, storage: Storage, path: str) -> "Pointer":
        """Load the pointer for the table at `path`. Version 0 means the table does not exist."""
        if not storage.exists(f"{path}/current.json"):
            return cls()
        return cls(**json.loads(storage.read_text(f"{path}/current.json")))

    def save(self, storage: Storage, path: str) -> None:
        storage.create_text(
            f"{path}/current.json", json.dumps(asdict(self)), replace=True
        )


class Table:
    """A snapshot of a table at open time, plus any writes made through this instance.

    Only one writer at a time is supported. Replaced folders are removed after `READER_SECONDS` if
    this process wrote them. Folders from earlier runs are never removed; `unused_folders` lists them.
    """

    keys: tuple[str, ...] = ()

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partitioning: str = UNPARTITIONED,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partitioning = partitioning
        self._storage = Storage(spark, path)
        self._current = Pointer.load(self._storage, self.path)
        self._own = OwnFolders.under(self.path)

    @property
    def version(self) -> int:
        return self._current.version

    def exists(self) -> bool:
        return self.version > 0

    def last_batch(self, writer: str) -> int | None:
        return self._current.batches.get(writer)

    def has_applied(self, batch: Batch | None) -> bool:
        """Return whether `batch` has already been committed to the table."""
        last_committed = self.last_batch(batch.writer) if batch else None
        return last_committed is not None and batch.number <= last_committed

    def partitions(self) -> set[int]:
        return set(map(_parse_partition_value, self._current.folders))

    def size(self, partition: int) -> int:
        """Return the size of a partition in bytes."""
        return sum(
            self._storage.size(f"{self.path}/{name}")
            for name in self._folders([partition])
        )

    def file_count(self, partition: int) -> int:
        folders = self._folders([partition])
        return sum(
            self._storage.count_matches(f"{self.path}/{name}/part-*")
            for name in folders
        )

    def partitions_of(self, rows: DataFrame) -> set[int]:
        """Collect the partitions of `rows`. The date range and bucket count bound the result size."""
        if self.partitioning == UNPARTITIONED:
            return {0}
        return {
            row[0] for row in rows.selectExpr(self.partitioning).distinct().collect()
        }

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the given partitions (all by default). A table that does not exist reads as empty."""
        return self._scan(self._folders(partitions))

    def append(
        self, rows: DataFrame, batch: Batch | None = None, rebalance: bool = True
    ) -> int:
        """Append rows unless `batch` is already committed, and return the number written."""
        return self.replace(rows, (), batch, rebalance)

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[int] | None = None,
        batch: Batch | None = None,
        rebalance: bool = True,
        verify: Callable[[DataFrame], None] | None = None,
    ) -> int:
        """Overwrite the given partitions (all by default) and return the number of rows written.

        `rebalance` shuffles the rows into evenly sized files. `verify` receives the rows read back
        from the new files; if it raises, the write is not committed.
        """
        if self.has_applied(batch):
            return 0
        stored_partitioning = self._current.partitioning
        stored_keys = tuple(self._current.keys)
        if self.exists() and (stored_partitioning, stored_keys) != (
            self.partitioning,
            self.keys,
        ):
            raise ValueError(
                f"{self.path} has partitioning {stored_partitioning!r} and keys {stored_keys}"
            )

        folder = self._storage.new_folder(
            f"{self.path}/data", f"{self.version + 1:010d}"
        )
        with folder.removed_on_failure():
            row_count = self._write(rows, folder.path, rebalance)
            relative_path = folder.path.removeprefix(f"{self.path}/")
            added_folders = [
                f"{relative_path}/{name}"
                for name in self._storage.names(folder.path)
                if row_count
            ]
            if verify:
                verify(self._scan(added_folders))
            if Pointer.load(self._storage, self.path).version != self.version:
                raise ConcurrentWriteError(
                    f"{self.path} changed after version {self.version}"
                )
        if added_folders:
            self._own.add(folder, added_folders)
        else:
            folder.remove()
        if added_folders or partitions is None or self._folders(partitions):
            self._commit(added_folders, set(self._folders(partitions)), batch)
        return row_count

    def compact(self, min_folders: int = _COMPACTION_FOLDER_THRESHOLD) -> None:
        """Rewrite partitions that are spread across at least `min_folders` folders."""
        folder_counts = Counter(map(_parse_partition_value, self._current.folders))
        if fragmented := [
            partition
            for partition, count in folder_counts.items()
            if count >= min_folders
        ]:
            self.replace(self.read(fragmented), fragmented)

    def release_replaced(self) -> None:
        """Immediately remove replaced folders written by this process, even with active readers."""
        self._own.remove_retired(after_seconds=0)

    def unused_folders(self) -> list[str]:
        """List data folders from old versions and failed writes, for a retention policy to remove."""
        active_folders = set(self._current.folders)
        return [
            f"{self.path}/data/{write_folder}/{partition_folder}"
            for write_folder in self._storage.names(f"{self.path}/data")
            if int(write_folder.partition("-")[0]) <= self.version
            for partition_folder in self._storage.names(
                f"{self.path}/data/{write_folder}"
            )
            if f"data/{write_folder}/{partition_folder}" not in active_folders
        ]

    def _folders(self, partitions: Collection[int] | None) -> list[str]:
        folders = self._current.folders
        return [
            name
            for name in folders
            if partitions is None or _parse_partition_value(name) in partitions
        ]

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        paths = [f"{self.path}/{folder}" for folder in folders]
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _write(self, rows: DataFrame, folder: str, rebalance: bool) -> int:
        # The union applies the table's columns and Spark session. Batches from a stateful stream use
        # a session with adaptive query execution disabled, which cannot split large partitions.
        rows = empty_dataframe(self.spark, self.schema).unionByName(rows)
        rows = rows.withColumn(_PARTITION_COLUMN, expr(self.partitioning))
        if rebalance:
            # Exclude doubles from the shuffle keys: a retried task may round a sum differently.
            non_double_columns = [
                field.name for field in self.schema if field.dataType != DoubleType()
            ]
            shuffle_keys = (
                (self.keys or non_double_columns)
                if self.partitioning == UNPARTITIONED
                else [_PARTITION_COLUMN]
            )
            rows = rows.hint("rebalance", *shuffle_keys)
        rows, get_row_count = observe_row_count(rows)
        rows.write.partitionBy(_PARTITION_COLUMN).parquet(folder)
        return get_row_count()

    def _commit(
        self, added_folders: list[str], replaced_folders: set[str], batch: Batch | None
    ) -> None:
        pointer = Pointer(
            version=self.version + 1,
            schema=self.schema.jsonValue(),
            keys=self.keys,
            partitioning=self.partitioning,
            folders=[
                name for name in self._current.folders if name not in replaced_folders
            ]
            + added_folders,
            batches=self._current.batches
            | ({batch.writer: batch.number} if batch else {}),
        )
        pointer.save(self._storage, self.path)
        self._current = pointer
        self._own.retire(replaced_folders)
        self._own.remove_retired(READER_SECONDS)


def _parse_partition_value(folder: str) -> int:
    return int(folder.rpartition("=")[2])
