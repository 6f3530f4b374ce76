"""Test scratch locations and file operations, including that a run deletes only its own files."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from cardlake.storage import scratch
from cardlake.storage.files import Storage
from cardlake.storage.plain_folder import publish_parquet
from cardlake.storage.scratch import ScratchScope, materialize, get_shared_folder


@pytest.fixture
def shared(configure, tmp_path) -> Path:
    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    configure(scratch.SHARED_FOLDER_SETTING, str(tmp_path))
    return tmp_path


def test_scratch_scope_deletes_only_its_own_folders(spark, shared):
    (shared / "of another job").mkdir()
    with ScratchScope() as scope:
        retained_df = scope.keep(materialize(spark.range(5)).filter("id > 2"))
        assert len(list(shared.iterdir())) == 3
    assert len(list(shared.iterdir())) == 2 and (shared / "of another job").exists()
    assert retained_df.count() == 2


def make_stub_session(master: str, conf: dict[str, str]) -> SimpleNamespace:
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_shared_folder_is_required_outside_local_mode():
    conf = {scratch.SHARED_FOLDER_SETTING: "hdfs:///scratch/"}
    assert get_shared_folder(make_stub_session("yarn", conf)) == "hdfs:///scratch"
    assert get_shared_folder(make_stub_session("local[2]", {})).startswith("file:")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_stub_session("yarn", {}))


def test_existing_text_file_is_never_overwritten(spark, tmp_path):
    storage = Storage(spark, str(tmp_path))
    path = str(tmp_path / "pinned")
    assert storage.pinned_text(path, lambda: "first") == "first"
    assert storage.pinned_text(path, lambda: "second") == "first"
    with pytest.raises(FileExistsError):
        storage.create_text(path, "third")
    assert [file.name for file in tmp_path.iterdir()] == ["pinned"]


def test_staging_folder_is_deleted_on_failure(spark, tmp_path):
    storage = Storage(spark, str(tmp_path))
    with pytest.raises(OSError, match="disk full"), storage.staging_folder(
        str(tmp_path)
    ) as folder:
        Path(folder, "half written").touch()
        raise OSError("disk full")
    assert not list(tmp_path.iterdir())


def test_publish_replaces_previous_output_only_on_success(spark, tmp_path):
    def read_published_ids() -> list[int]:
        return sorted(row.id for row in spark.read.parquet(str(tmp_path)).collect())

    publish_parquet(spark.range(90, numPartitions=3), str(tmp_path), rebalance=False)
    with pytest.raises(PySparkException):
        publish_parquet(spark.range(5).selectExpr("1 DIV id AS id"), str(tmp_path))
    with pytest.raises(FileExistsError, match="too few rows"):
        publish_parquet(spark.range(0), str(tmp_path))
    assert read_published_ids() == list(range(90))
    publish_parquet(spark.range(100, 110), str(tmp_path))
    assert (
        read_published_ids() == list(range(100, 110))
        and len(list(tmp_path.iterdir())) == 3
    )


def test_publish_rejects_folder_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError, match="notes.txt"):
        publish_parquet(spark.range(1), str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_listing_preserves_special_characters_and_excludes_hidden_files(
    spark, tmp_path
):
    storage = Storage(spark, str(tmp_path))
    assert storage.names(str(tmp_path)) == storage.names(f"{tmp_path}/missing") == []

    names = [
        "a b",
        "a,b",
        "a%20b",
        "line\nbreak",
        "é🙂",
        *(f"part-{i}" for i in range(5000)),
    ]
    for name in (*names, "_SUCCESS", ".hidden"):
        (tmp_path / name).touch()
    (tmp_path / "month=3").mkdir()

    assert storage.names(str(tmp_path)) == sorted([*names, "month=3"])
