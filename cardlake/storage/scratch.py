"""Scratch space on shared storage that is accessible to all executors and survives executor loss."""

from collections.abc import Sequence
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from tempfile import TemporaryDirectory

from pyspark.sql import DataFrame, SparkSession

from cardlake.session import is_local_mode
from cardlake.storage.files import OwnPath, Storage

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope_folders: ContextVar[list[OwnPath] | None] = ContextVar(
    "scope_folders", default=None
)


@cache
def _get_process_temp_dir() -> TemporaryDirectory:
    return TemporaryDirectory(prefix="cardlake-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by spark.checkpoint.dir. Only a one-machine session may leave it unset."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return Path(_get_process_temp_dir().name).as_uri()


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is deleted when the enclosing `ScratchScope` exits."""
    root = get_shared_folder(spark)
    folder = Storage(spark, root).new_folder(root, prefix)
    if (tracked_folders := _scope_folders.get()) is not None:
        tracked_folders.append(folder)
    return folder.path


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `df` to a scratch directory and read it back, so it is computed only once.

    This truncates the lineage and gives Spark accurate size statistics for join planning.
    Filters on the `partition_by` columns then benefit from partition pruning.
    """
    path = new_work_folder(df.sparkSession, "rows")
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class ScratchScope:
    """Context manager that deletes, on exit, the scratch directories its thread created inside it.

    DataFrames are lazy, so finish reading a job's result inside the block. Scratch directories
    created outside any scope are left in place, like Spark's own checkpoints.
    """

    def __init__(self) -> None:
        self._folders: list[OwnPath] = []
        self._outer_folders = _scope_folders.get()

    def __enter__(self) -> "ScratchScope":
        _scope_folders.set(self._folders)
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        _scope_folders.set(self._outer_folders)
        for folder in self._folders:
            folder.remove()

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize `df` so that it remains readable after this scope exits."""
        token = _scope_folders.set(self._outer_folders)
        try:
            return materialize(df)
        finally:
            _scope_folders.reset(token)
