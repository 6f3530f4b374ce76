"""Publish a plain Parquet directory for tools that cannot read a version pointer or commit log."""

import re

from pyspark.sql import DataFrame

from cardlake.storage.files import Storage

_FILE_NAME_PATTERN = re.compile(r"rows-\d{6,}\.parquet")


def publish_parquet(df: DataFrame, folder: str, rebalance: bool = True) -> DataFrame:
    """Overwrite `folder` with `df` and return a DataFrame that reads the published files.

    The data is staged first, so a failed write leaves the target unchanged. It is written to at
    least as many files as the target already has, and each file replaces its previous version in
    a single rename. Raises FileExistsError if the target contains anything other than previously
    published files. `rebalance` shuffles the rows into evenly sized files.
    """
    reader = df.sparkSession.read.schema(df.schema)
    storage = Storage(df.sparkSession, folder)
    existing_files = storage.names(folder)
    if unexpected_files := [
        name for name in existing_files if not _FILE_NAME_PATTERN.fullmatch(name)
    ]:
        raise FileExistsError(
            f"{folder} holds {unexpected_files[0]}, which is not part of a publication"
        )

    with storage.staging_folder(folder) as staging_dir:
        staged_path = f"{staging_dir}/rows"
        (df.hint("rebalance") if rebalance else df).write.parquet(staged_path)
        if len(storage.names(staged_path)) < len(existing_files):
            repartitioned_df, staged_path = (
                reader.parquet(staged_path).repartition(len(existing_files)),
                f"{staging_dir}/spread",
            )
            repartitioned_df.write.parquet(staged_path)
        staged_files = storage.names(staged_path)
        if len(staged_files) < len(existing_files):
            raise FileExistsError(
                f"too few rows for the files in {folder}; use a new folder"
            )
        for index, name in enumerate(staged_files):
            storage.replace_file(
                f"{staged_path}/{name}", f"{folder}/rows-{index:06d}.parquet"
            )
    return reader.parquet(folder)
