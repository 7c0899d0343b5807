"""Tests for batch and streaming reads from the folder data source."""

import os
import time
from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from rxweave.sources import listing
from rxweave.sources.listing import (
    FolderReader,
    FolderStreamReader,
    scan_folder,
    watch_folder,
)
from tests.compare import collect_sorted_rows
from tests.helpers import write_sample_files


def collect_file_names(partitions) -> list[str]:
    batches = (batch for partition in partitions for batch in partition.batches())
    return sorted(name for batch in batches for name in batch["file_name"].to_pylist())


def test_scan_folder_lists_only_top_level_files(spark, tmp_path):
    folder = tmp_path / "in [b]ox %41"
    files = [file for file in write_sample_files(folder) if "nested" not in file[0]]
    (folder / ".d.json.crc").touch()
    (folder / "dangling.json").symlink_to(tmp_path / "nothing")
    expected = sorted(
        (path, datetime(2020, 1, 1), len(text.encode())) for path, _, text in files
    )
    assert collect_sorted_rows(scan_folder(spark, str(folder))) == expected
    assert collect_sorted_rows(scan_folder(spark, f"{folder}/", ".Json")) == [
        file for file in expected if "log" not in file[0]
    ]


def test_empty_folder_returns_no_rows_and_missing_folder_raises(spark, tmp_path):
    assert scan_folder(spark, str(tmp_path)).count() == 0
    with pytest.raises(PySparkException, match="FileNotFoundError"):
        scan_folder(spark, f"{tmp_path}/missing").count()


def test_large_folder_listing_is_distributed_across_tasks(spark, tmp_path, monkeypatch):
    names = [f"{'._a'[i % 3]}{i}.json" for i in range(100_000)]
    for name in names:
        os.mknod(tmp_path / name)
    client = spark.sparkContext._gateway._gateway_client
    calls = []
    send_command = client.send_command

    def spy_send_command(command, *args, **kwargs):
        calls.append(command[0])
        return send_command(command, *args, **kwargs)

    monkeypatch.setattr(client, "send_command", spy_send_command)
    listing_df = scan_folder(spark, str(tmp_path)).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    actual = listing_df.toArrow()
    assert sorted(actual["file_path"].to_pylist()) == sorted(
        f"{tmp_path}/{name}" for name in names
    )
    assert len(actual["task"].unique()) > 1 and calls.count("c") < 500


def test_stream_resumes_from_checkpoint_and_detects_files_with_old_mtime(
    spark, tmp_path
):
    folder = tmp_path / "incoming"

    def add_backdated_file(name: str) -> None:
        (staging_path := tmp_path / name).touch()
        os.utime(staging_path, (0, 0))
        staging_path.rename(folder / name)
        time.sleep(0.05)

    def run_stream() -> list[str]:
        writer = watch_folder(spark, str(folder), ".json").writeStream.trigger(
            availableNow=True
        )
        writer.start(
            f"{tmp_path}/seen", checkpointLocation=f"{tmp_path}/state"
        ).awaitTermination()
        sink_rows = collect_sorted_rows(
            spark.read.load(f"{tmp_path}/seen"), "file_path"
        )
        return [os.path.basename(path) for (path,) in sink_rows]

    folder.mkdir()
    for name in ("_first.json", "first.log"):
        add_backdated_file(name)
    assert run_stream() == ["_first.json"]
    for name in (".second.json", "second.log"):
        add_backdated_file(name)
    assert run_stream() == run_stream() == [".second.json", "_first.json"]


def test_offset_advances_only_when_folder_may_have_changed(tmp_path, monkeypatch):
    reader = FolderStreamReader(FolderReader(f"file:{tmp_path}"))
    monkeypatch.setattr(listing, "_TICK_NS", 10**12)
    assert reader.latestOffset() != reader.latestOffset()
    monkeypatch.setattr(listing, "_TICK_NS", 0)
    assert (stable_offset := reader.latestOffset()) == reader.latestOffset()
    time.sleep(0.05)
    (tmp_path / "new").touch()
    assert reader.latestOffset() != stable_offset


def test_replaced_folder_triggers_full_listing(tmp_path):
    for folder in ("older", "newer"):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / f"{folder}.json").touch()
        time.sleep(0.05)
    old_reader, new_reader = (
        FolderStreamReader(FolderReader(f"file:{tmp_path}/{name}", slices=3))
        for name in ("older", "newer")
    )
    assert collect_file_names(
        old_reader.partitions(new_reader.latestOffset(), old_reader.latestOffset())
    ) == ["older.json"]


def test_unmounted_storage_is_fully_listed_in_single_partition(tmp_path, monkeypatch):
    write_sample_files(tmp_path)
    reader = FolderStreamReader(FolderReader(f"file:{tmp_path}", slices=3))
    expected = collect_file_names(reader.folder.partitions())
    monkeypatch.setattr(listing, "is_mounted", lambda uri: False)
    start = reader.latestOffset()
    end = reader.latestOffset()
    assert start != end and len(reader.partitions(start, end)) == 1
    assert collect_file_names(reader.partitions(start, end)) == expected
