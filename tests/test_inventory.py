"""Tests for recursive folder listing and the file inventory."""

import hashlib
import os
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from rxweave.cli import parse_arguments
from rxweave.sources import listing
from rxweave.sources.listing import walk_folder
from rxweave.workflows import inventory
from rxweave.workflows.inventory import update_inventory
from tests.compare import assert_rows, collect_sorted_rows
from tests.helpers import write_sample_files


def write_file_with_mtime(path: Path, text: str, year: int = 2020) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, "utf-8")
    os.utime(path, (0, datetime(year, 1, 1, tzinfo=UTC).timestamp()))


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_walk_folder_lists_files_recursively_without_duplicates(spark, tmp_path):
    folder = tmp_path / "in [b]ox %41"
    files = write_sample_files(folder) + write_sample_files(
        folder / ".hidden" / "藥.json"
    )
    (folder / "empty").mkdir()
    (folder / "loop").symlink_to(folder)
    expected = sorted((path, mtime, len(text.encode())) for path, mtime, text in files)
    assert collect_sorted_rows(walk_folder(spark, str(folder))) == expected
    json_files = [file for file in expected if file[0].lower().endswith(".json")]
    assert collect_sorted_rows(walk_folder(spark, f"{folder}/", ".Json")) == json_files
    with pytest.raises(PySparkException, match="FileNotFoundError"):
        walk_folder(spark, f"{tmp_path}/missing")


def test_mounted_and_unmounted_storage_list_same_subfolders(tmp_path, monkeypatch):
    write_sample_files(tmp_path)
    partition = listing.ListingPartition(f"file:{tmp_path}/", with_folders=True)
    expected = sorted(partition.entries())
    monkeypatch.setattr(listing, "is_mounted", lambda uri: False)
    assert sorted(partition.entries()) == expected and ("v=1/", None, None) in expected


def test_inventory_reports_changes_since_previous_run(spark, tmp_path):
    folder = tmp_path / "results"
    output = f"{tmp_path}/inventory"
    contents = {
        "same": "a",
        "old/same": "a",
        "touched": "b",
        "changed": "c",
        "gone": "d",
        "shut": "e",
    }
    for name, text in contents.items():
        write_file_with_mtime(folder / name, text)
    initial_df = update_inventory(spark, str(folder), output).select(
        "file_path", "sha256", "status"
    )
    assert_rows(
        initial_df, [(name, digest(text), "new") for name, text in contents.items()]
    )

    write_file_with_mtime(folder / "touched", "b", 2021)
    write_file_with_mtime(folder / "changed", "藥" * 10**6)
    write_file_with_mtime(folder / "again", "a", 2021)
    # Size and mtime are unchanged, so this edit could only be detected by reading the file.
    write_file_with_mtime(folder / "shut", "E")
    (folder / "gone").unlink()
    updated_df = update_inventory(spark, str(folder), output)
    assert collect_sorted_rows(updated_df.drop("modified_at")) == [
        ("again", 1, digest("a"), "new", "old/same", 3),
        ("changed", 3 * 10**6, digest("藥" * 10**6), "changed", "changed", 1),
        ("gone", 1, digest("d"), "removed", None, None),
        ("old/same", 1, digest("a"), "unchanged", "old/same", 3),
        ("same", 1, digest("a"), "unchanged", "old/same", 3),
        ("shut", 1, digest("e"), "unchanged", "shut", 1),
        ("touched", 1, digest("b"), "touched", "touched", 1),
    ]

    args = parse_arguments(["inventory", str(folder), output])
    args.command(spark, args)
    assert collect_sorted_rows(spark.read.parquet(f"{output}/report")) == [
        ("unchanged", 6, 3 * 10**6 + 5, 2)
    ]


def test_inventory_handles_many_duplicates_and_file_deleted_after_listing(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    folder = tmp_path / "results"
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    names = [f"{i % 30}/{i}" for i in range(300)]
    for name in [*names, "passing"]:
        write_file_with_mtime(folder / name, "")

    def walk_then_delete_file(*args):
        listing_df = walk_folder(*args)
        (folder / "passing").unlink()
        return listing_df

    monkeypatch.setattr(inventory, "walk_folder", walk_then_delete_file)
    files = update_inventory(session, str(folder), f"{tmp_path}/inventory")
    assert_rows(
        files.select("file_path", "original", "n_copies"),
        [(n, "0/0", 300) for n in names],
    )


def test_empty_folder_returns_empty_inventory(spark, tmp_path):
    (tmp_path / "results").mkdir()
    assert update_inventory(
        spark, f"{tmp_path}/results", f"{tmp_path}/inventory"
    ).isEmpty()
