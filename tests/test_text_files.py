"""Tests for reading text files as lines, publishing them, and merging part files on disk."""

import csv
import gzip
import io
import json
import random
from datetime import UTC, datetime
from pathlib import Path

import pytest

from cardlake.jobs.bi_export import read_export, refresh_export
from cardlake.jobs.committed_merge import merge_committed
from cardlake.jobs.csv_load import CsvLoader
from cardlake.jobs.incremental_export import ExportRun, IncrementalExport
from cardlake.jobs.plain_merge import EXPORT_NAME, PlainMerge, merge_folder
from cardlake.jobs.publish import publish_folder, publish_source_files
from cardlake.jobs.restore import BronzeRestore
from cardlake.schema import COMMITTED_FILE_SCHEMA, MESSAGE_SCHEMA
from cardlake.sources.csv_records import assemble_multiline_records
from cardlake.sources.dataset import Dataset
from cardlake.sources.part_files import HEADER, CommittedParts
from cardlake.sources.text_folder import list_committed_files, read_text_files
from cardlake.sources.topics import FolderTopic
from cardlake.storage.files import Storage
from cardlake.streaming.csv_consumer import PART_FILES, start_csv_consumer
from tests.comparing import assert_same_rows, collect_rows
from tests.made_up import (
    ARRIVAL_TIMESTAMP,
    SOURCE_HEADER,
    create_df,
    lines,
    make_message_rows,
    make_part_file_line,
    record,
    make_source_line,
    write_parquet,
)


@pytest.fixture
def reports(tmp_path) -> str:
    return str(tmp_path / "reports")


def write_files(folder: Path, files: dict[str, str | bytes]) -> str:
    folder.mkdir(exist_ok=True)
    for name, content in files.items():
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def test_lines_are_numbered_across_file_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "4096")
    lines_by_file = {
        "big one+%41.txt": [f"line {n}" if n % 7 else "" for n in range(1, 3000)],
        "b": ["é"],
    }
    files = {name: "\r\n".join(content) for name, content in lines_by_file.items()}
    folder = write_files(
        tmp_path, files | {"empty": "", "packed.gz": gzip.compress(b"p\n")}
    )
    expected = [
        (name, *line)
        for name, content in lines_by_file.items()
        for line in enumerate(content)
    ]
    actual_df = read_text_files(spark, folder, base_names=True).all_lines()
    assert_same_rows(actual_df, [*expected, ("packed.gz", 0, "p")])


def test_unreadable_files_are_skipped_entirely(spark, tmp_path):
    # All but the first two files are intentionally corrupted.
    compressed = gzip.compress("".join(f"{n}\n" for n in range(200_000)).encode())
    files = {
        "good": "a\n",
        "nothing.gz": gzip.compress(b""),
        "latin": b"fine\ncaf\xe9\n",
        "broken.gz": b"not gzip at all",
        "cut off+é%41.gz": compressed[: len(compressed) // 2],
    }
    folder = read_text_files(spark, write_files(tmp_path, files), base_names=True)
    assert_same_rows(folder.lines, [("good", 0, "a")])
    assert_same_rows(
        folder.unreadable,
        [
            ("latin", "not_utf8"),
            ("broken.gz", "read_error"),
            ("cut off+é%41.gz", "read_error"),
        ],
    )
    with pytest.raises(OSError, match="cannot read"):
        folder.all_lines()


def test_same_named_files_in_different_folders_are_each_loaded_once(spark, tmp_path):
    for day in (1, 2):
        write_files(
            tmp_path / f"d{day}",
            {"tx.csv": f"{SOURCE_HEADER}\n{make_source_line(day=day)}\n"},
        )
    loader = CsvLoader(spark, str(tmp_path / "load"))
    for pattern in ("d1/tx.csv", "*/tx.csv"):
        loader.load(read_text_files(spark, f"{tmp_path}/{pattern}").all_lines())
    assert_same_rows(
        loader.accepted.read().select("file_name", "line_no", "day"),
        [(f"{tmp_path}/d{day}/tx.csv", 1, day) for day in (1, 2)],
    )
    by_base_name = read_text_files(spark, f"{tmp_path}/*/tx.csv", base_names=True)
    assert_same_rows(by_base_name.unreadable, [("tx.csv", "repeated_name")])


def test_multiline_record_boundaries_match_csv_module(spark):
    rng, expected = random.Random(5), []
    files = {
        str(name): [
            "".join(rng.choices('a",,"', k=rng.randrange(5))) for _ in range(40)
        ]
        for name in range(40)
    }
    for name, file_lines in files.items():
        reader = csv.reader(io.StringIO("\n".join([*file_lines, ""])))
        start_line = 0
        for _ in reader:
            record_lines = file_lines[start_line : reader.line_num]
            expected.append(
                (name, start_line, "\n".join(record_lines), len(record_lines))
            )
            start_line = reader.line_num
    assert_same_rows(assemble_multiline_records(lines(spark, files)), expected)


def test_restore_accepts_legacy_schemas_and_reports_rejected_files_and_rows(
    spark, tmp_path
):
    def to_legacy_layout(line: str) -> str:
        return ",".join(line.split(",")[-2::-1])

    # The last five lines of the first file are intentionally malformed.
    valid_line = make_part_file_line()
    malformed_lines = [
        f'{valid_line},"open',
        f"{valid_line},x",
        valid_line.replace(".000Z", "", 1),
    ]
    malformed_lines += [
        make_part_file_line(day="7.0"),
        make_part_file_line(amount="1e999"),
    ]
    files = {
        "now": ["", HEADER, make_part_file_line(year=""), HEADER, *malformed_lines],
        "old": map(to_legacy_layout, [HEADER, valid_line]),
        "twice": [f"{HEADER},mcc", f"{valid_line},1"],
        "uncommitted": [HEADER, valid_line],
    }
    lines_df = lines(spark, files)
    commit_log_df = create_df(
        spark,
        [(name, ARRIVAL_TIMESTAMP) for name in ("now", "now", "old", "twice")],
        COMMITTED_FILE_SCHEMA,
    )
    for _ in range(2):
        restore_job = BronzeRestore(spark, str(tmp_path))
        assert_same_rows(restore_job.restore(lines_df, commit_log_df), [("twice",)])
    assert_same_rows(
        restore_job.accepted.read().select(
            "file_name", "line_no", "year", "zip_code", "is_weekend"
        ),
        [("now", 2, None, "02101", "No"), ("old", 1, 2024, "02101", "Yes")],
    )
    assert_same_rows(
        restore_job.quarantine.read().select("line_no", "reject_reason"),
        list(
            enumerate(
                ["unclosed_quote", "cell_count", "kafka_timestamp", "day", "amount"], 4
            )
        ),
    )


def test_publish_rejects_invalid_files_with_reasons(spark, tmp_path):
    source = write_files(
        tmp_path / "in",
        {
            "good.csv": f"{SOURCE_HEADER}\n{make_source_line()}\n",
            "dollars.csv": f"{SOURCE_HEADER}\n{make_source_line()}\n{make_source_line(amount='$12.50')}\n",
            "no_zip.csv": SOURCE_HEADER.replace("Zip,", ""),
            "binary.csv": b"\xff\xfe",
        },
    )
    topic = FolderTopic(str(tmp_path / "topic"))
    assert_same_rows(
        publish_folder(spark, source, topic, str(tmp_path / "report")),
        [
            (f"{source}/dollars.csv", 2, "bad amount"),
            (f"{source}/no_zip.csv", 0, "header lacks Zip"),
            (f"{source}/binary.csv", None, "not_utf8"),
        ],
    )
    assert topic.read(spark).count() == 1


def test_messages_for_same_user_share_partition_and_preserve_order(
    spark, tmp_path, configure, reports
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    topic = FolderTopic(str(tmp_path / "topic"))
    now = datetime(2030, 1, 2, tzinfo=UTC)
    for start in (0, 100):
        source_lines = [
            make_source_line(user_id=f"u{n % 2}", amount=n)
            for n in range(start, start + 100)
        ]
        repartitioned_df = lines(
            spark, {"f": [SOURCE_HEADER, *source_lines]}
        ).repartition(3)
        publish_source_files(repartitioned_df, topic, reports, now)

    messages = (
        topic.read(spark)
        .filter("message_key = binary('u0')")
        .orderBy("kafka_offset")
        .collect()
    )
    assert len({row.kafka_partition for row in messages}) == 1
    assert [json.loads(row.message_value) for row in messages] == [
        record(user_id="u0", amount=amount, ingested_at="2030-01-02T05:45:00.000000")
        for amount in range(0, 200, 2)
    ]


def test_message_offsets_are_unique_across_many_files(spark, tmp_path, reports):
    files = {
        f"{n}.csv": [SOURCE_HEADER, *[make_source_line()] * (n % 4)] for n in range(400)
    }
    topic = FolderTopic(str(tmp_path / "topic"))
    publish_source_files(lines(spark, files), topic, reports)
    offsets = collect_rows(topic.read(spark).select("kafka_offset"))
    assert len(set(offsets)) == len(offsets) == 600


def test_reloading_files_appends_only_new_rows(spark, tmp_path):
    initial_files = {
        "a.csv": [
            SOURCE_HEADER,
            make_source_line(),
            make_source_line(),
            make_source_line(year=""),
        ]
    }
    for files in (
        initial_files,
        initial_files | {"b.csv": [SOURCE_HEADER, make_source_line()]},
    ):
        loader = CsvLoader(spark, str(tmp_path))
        loader.load(lines(spark, files))
    assert_same_rows(
        loader.accepted.read().select("file_name", "line_no", "zip_code", "source"),
        [
            (*line, "02101", "csv_producer")
            for line in [("a.csv", 1), ("a.csv", 2), ("b.csv", 1)]
        ],
    )
    assert_same_rows(
        loader.quarantine.read(), [("a.csv", 3, make_source_line(year=""), "year")]
    )


def test_plain_merge_overwrites_export_without_leftover_files(spark, tmp_path, reports):
    target = tmp_path / "new" / "export"
    initial_files = {
        "part-1.csv": 'a,b\n1,"x,y"\n2\n3,4,5\n\n 6,ok\t\n',
        "other.csv": "a,b\n0,0\n",
    }
    # The last part file is intentionally corrupted.
    new_files = {
        "part-2.csv": "c,d\n8,\n9,fine",
        "part-3.csv": "",
        "part-4.csv": b"a,b\n1,\xff\n",
    }
    for files in (initial_files, new_files):
        report = merge_folder(
            spark, write_files(tmp_path / "parts", files), str(target), reports
        )

    assert [path.name for path in target.iterdir()] == [EXPORT_NAME]
    assert (target / EXPORT_NAME).read_text() == "a,b\n6,ok\n8,\n9,fine\n"
    assert (report.files, report.data_rows) == (2, 3)
    assert_same_rows(
        report.malformed.drop("line_text"),
        [("part-1.csv", 1, 2, 3), ("part-1.csv", 2, 2, 1), ("part-1.csv", 3, 2, 3)],
    )


@pytest.mark.parametrize("files", [None, {}, {"part-1.csv": "a,b\n1\n"}])
def test_plain_merge_preserves_previous_export_when_no_valid_rows(
    spark, tmp_path, files
):
    target = write_files(tmp_path / "export", {EXPORT_NAME: "previous"})
    if files is not None:
        write_files(tmp_path / "parts", files)
    report = merge_folder(
        spark, str(tmp_path / "parts"), target, str(tmp_path / "reports")
    )
    assert report.data_rows == 0
    remaining_files = {path.name: path.read_text() for path in Path(target).iterdir()}
    assert remaining_files == {EXPORT_NAME: "previous"}


@pytest.mark.parametrize("is_mounted", [True, False])
def test_parts_from_multiple_tasks_are_concatenated_in_order_on_any_storage(
    spark, tmp_path, configure, monkeypatch, reports, is_mounted
):
    monkeypatch.setattr(Storage, "is_mounted", is_mounted)
    monkeypatch.setattr(Storage, "can_relink", lambda _: False)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", "13")
    configure("spark.sql.files.maxPartitionBytes", "100")
    files = {
        f"part-{name}.csv": ["h", *(f"{name}\r{n}" for n in range(200))]
        for name in "BaÉ"
    }
    target = write_files(tmp_path / "export", {EXPORT_NAME: "previous"})
    PlainMerge(lines(spark, files).repartition(5)).publish(target, reports)
    expected = ["h", *(line for content in files.values() for line in content[1:]), ""]
    assert Path(target, EXPORT_NAME).read_bytes().decode().split("\n") == expected


def test_refresh_export_is_idempotent_without_new_messages(
    spark, tmp_path, at, reports
):
    topic = FolderTopic(str(tmp_path / "topic"))
    target = str(tmp_path / "export")
    source_lines = [
        SOURCE_HEADER,
        make_source_line(),
        make_source_line(),
        make_source_line(merchant_name='"Inn, Ltd."'),
    ]
    publish_source_files(lines(spark, {"f": source_lines}), topic, reports)
    report = refresh_export(spark, topic, at, target)
    initial_rows = collect_rows(read_export(spark, target))
    assert (report.data_rows, report.malformed.count(), len(initial_rows)) == (2, 1, 2)
    refresh_export(spark, topic, at, target)
    assert collect_rows(read_export(spark, target)) == initial_rows


@pytest.mark.parametrize("one_file", [False, True])
def test_committed_merge_output_matches_report(
    spark, awkward_data, tmp_path, reports, one_file
):
    dataset = Dataset(spark, awkward_data)
    target = str(tmp_path / "out" / "merged")
    parts = CommittedParts(dataset.export_lines(), dataset.commit_log())
    report = merge_committed(parts, target, reports, one_file)
    assert Path(target).is_file() == one_file
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["merged"]
    assert_same_rows(
        spark.read.csv(target, header=True), report.kept.drop("file_name", "line_no")
    )
    assert (report.data_rows, report.rejected.count()) == (55, 3)
    assert {name[:6] for (name,) in collect_rows(report.other_headers)} == {
        "part-0",
        "part-3",
        "part-4",
    }


def test_committed_merge_skips_publish_when_no_valid_rows(spark, tmp_path, reports):
    files = {
        "part-1.csv": [HEADER, "cut,off"],
        "part-2.csv": [HEADER, make_part_file_line()],
    }
    commit_log_df = create_df(
        spark, [("part-1.csv", ARRIVAL_TIMESTAMP)], COMMITTED_FILE_SCHEMA
    )
    target = tmp_path / "merged"
    merge_committed(
        CommittedParts(lines(spark, files), commit_log_df), str(target), reports
    )
    assert not target.exists()


def test_incremental_export_processes_each_committed_file_exactly_once(
    spark, tmp_path, at
):
    topic = FolderTopic(str(tmp_path / "topic"))
    parts_path = at.table(PART_FILES)
    export = IncrementalExport(spark, str(tmp_path / "export"))

    def produce_and_consume(merchant_name: str, offset: int) -> None:
        rows = make_message_rows([record(merchant_name=merchant_name)], offset)
        write_parquet(Path(topic.path, f"{offset}.parquet"), rows, MESSAGE_SCHEMA)
        start_csv_consumer(spark, topic, at).result()

    def raise_interrupt(_):
        raise KeyboardInterrupt

    produce_and_consume('The "Inn", Ltd.', 0)
    write_files(
        Path(parts_path), {"part-stray.csv": f"{HEADER}\n{make_part_file_line()}\n"}
    )
    assert export.run_on_folder(parts_path) == ExportRun(1, 1, 1, 1)
    assert export.run_on_folder(parts_path) == ExportRun(1, 0, 0, 1)

    produce_and_consume("Later", 1)
    with pytest.raises(KeyboardInterrupt):
        export.run(list_committed_files(spark, parts_path), raise_interrupt)
    assert export.run_on_folder(parts_path) == ExportRun(2, 1, 1, 2)
    assert_same_rows(
        export.read().select("merchant_name"), [('The "Inn", Ltd.',), ("Later",)]
    )


def test_incremental_export_reads_few_manifest_files_per_run(spark, tmp_path):
    export = IncrementalExport(spark, str(tmp_path))
    for run_number, expected_manifest_count in enumerate([1, 1, 2, 1, 2], 1):
        commit_log_df = create_df(
            spark,
            [(f"part-{n}.csv", ARRIVAL_TIMESTAMP) for n in range(run_number)],
            COMMITTED_FILE_SCHEMA,
        )
        assert export.run(commit_log_df, lambda _: lines(spark, {})) == ExportRun(
            run_number, 1, 0, 0
        )
        processed_files_df = export.taken_files()
        assert (processed_files_df.count(), len(processed_files_df.inputFiles())) == (
            run_number,
            expected_manifest_count,
        )
