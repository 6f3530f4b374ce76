"""Helpers for running a stream incrementally, with a restart and a batch replay between inputs."""

from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cardlake.streaming.runtime import Locations
from tests.made_up import write_parquet

NUM_INPUT_FILES = 3


def remove_last_checkpoint_commits(at: Locations) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between batch write and commit."""
    for commits_dir in Path(at.checkpoints).rglob("commits"):
        batch_ids = [
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        ]
        if batch_ids:
            (commits_dir / str(max(batch_ids))).unlink()
            (commits_dir / f".{max(batch_ids)}.crc").unlink(missing_ok=True)


def run_stream_with_restarts(
    rows: list[dict],
    schema: StructType,
    input_dir: Path,
    at: Locations,
    run_stream: Callable[[], DataFrame],
) -> DataFrame:
    """Split rows round-robin across files, restarting and draining the stream after each file."""
    for file_index in range(NUM_INPUT_FILES):
        remove_last_checkpoint_commits(at)
        write_parquet(
            input_dir / f"{file_index}.parquet",
            rows[file_index::NUM_INPUT_FILES],
            schema,
        )
        result_df = run_stream()
    return result_df
