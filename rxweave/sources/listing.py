"""A batch and streaming Spark data source that lists the files directly in a folder.

Spark's built-in listing recurses into subfolders, skips empty files and those that start with `_`
or `.`, and keeps every name on the driver. This source lists the folder in tasks and returns Arrow
batches. It never opens a file.

On a mounted file system, reading names is cheap but `stat` calls are expensive. Every task
therefore reads all names and stats only those in its hash partition. Other stores return metadata
with the names, in pages that cannot be fetched in parallel, so a single task lists them.

Recursive listing is breadth-first. On any store, the folders of a level are listed in parallel.
"""

import os
import re
import stat
import time
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, timestamp_millis
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)

from rxweave.runtime import materialize, get_parallelism
from rxweave.sources.filesystem import Folder, is_mounted, resolve_arrow_filesystem

_COLUMNS = "file_name STRING, size BIGINT, millis BIGINT"
_SCHEMA = pa.schema(
    {"file_name": pa.string(), "size": pa.int64(), "millis": pa.int64()}
)
_PAGE_FILES = 10_000
# Every slice reads all file names, so additional slices would not speed up the listing.
_MOST_SLICES = 16
# The coarsest file system timestamp resolution is two seconds.
_TICK_NS = 2 * 10**9
# Hadoop creates a checksum file next to each file that it writes to a local disk.
_CHECKSUM_FILE = re.compile(r"\..+\.crc")


def scan_folder(spark: SparkSession, folder: str, suffix: str = "") -> DataFrame:
    """Return the `file_path`, `modified_at` and `size` of files ending in `suffix`, ignoring case.

    Every Spark action lists the folder again, and fails if the folder does not exist.
    """
    return _load_listing(spark, spark.read, folder, suffix)


def watch_folder(spark: SparkSession, folder: str, suffix: str = "") -> DataFrame:
    """Stream the rows of `scan_folder` with at-least-once delivery.

    The offset is the folder's last change time, according to the file system's clock. An unchanged
    folder is not listed. Each micro-batch contains the files added or changed since the previous
    offset, regardless of their `modified_at`. Stores that do not track change times return all
    files in every micro-batch.
    """
    return _load_listing(spark, spark.readStream, folder, suffix)


def walk_folder(spark: SparkSession, folder: str, suffix: str = "") -> DataFrame:
    """Return a snapshot of the `scan_folder` rows for a folder and all its subfolders.

    The subfolders found at each level stay in a DataFrame, from which tasks list the next level.
    Symlinks to folders are not followed. A subfolder deleted before it is listed counts as empty.
    """
    address = Folder(spark, folder).address().rstrip("/")
    parallelism = get_parallelism(spark)
    is_folder = col("file_name").endswith("/")
    pending_df = spark.sql("SELECT '' AS file_name")
    num_pending = 1
    file_dfs = []
    while num_pending:
        # Split folders into slices only when there are too few folders to keep all tasks busy.
        num_slices = (
            min(max(parallelism // num_pending, 1), _MOST_SLICES)
            if is_mounted(address)
            else 1
        )
        slices_df = pending_df.selectExpr(
            "file_name", f"explode(sequence(0, {num_slices - 1})) AS number"
        )
        list_slices = partial(_list_slices, address, suffix, num_slices)
        repartitioned_df = slices_df.repartition(parallelism, "file_name", "number")
        level_df = materialize(repartitioned_df.mapInArrow(list_slices, _COLUMNS))
        file_dfs.append(level_df.filter(~is_folder))
        num_pending = (pending_df := level_df.filter(is_folder)).count()
    return _to_file_metadata(reduce(DataFrame.unionByName, file_dfs), folder)


def _list_slices(
    address: str, suffix: str, count: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def list_entries(parent: str, slice_id: int) -> Iterator[tuple]:
        partition = ListingPartition(
            f"{address}/{parent}", suffix, slice_id, count, with_folders=True
        )
        try:
            yield from (
                (parent + name, *metadata) for name, *metadata in partition.entries()
            )
        except FileNotFoundError:
            if not parent:
                raise

    slices = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    return _to_record_batches(
        entry for parent, slice_id in slices for entry in list_entries(parent, slice_id)
    )


def _to_record_batches(entries: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    for page in batched(entries, _PAGE_FILES):
        yield pa.record_batch(list(zip(*page, strict=True)), schema=_SCHEMA)


def _load_listing(spark: SparkSession, reader, folder: str, suffix: str) -> DataFrame:
    spark.dataSource.register(FolderListingDataSource)
    num_slices = min(spark.sparkContext.defaultParallelism, _MOST_SLICES)
    options = {
        "address": Folder(spark, folder).address(),
        "suffix": suffix,
        "slices": num_slices,
    }
    return _to_file_metadata(
        reader.load(format=FolderListingDataSource.name(), **options), folder
    )


def _to_file_metadata(listing_df: DataFrame, folder: str) -> DataFrame:
    return listing_df.select(
        concat(lit(f"{folder.rstrip('/')}/"), "file_name").alias("file_path"),
        timestamp_millis("millis").cast("timestamp_ntz").alias("modified_at"),
        "size",
    )


@dataclass
class ListingPartition(InputPartition):
    """Files whose names hash to slice `number` of `count` and whose ctime is at least `since_ns`.

    `with_folders` also includes subfolders, with a trailing slash and no size or timestamp.
    """

    address: str
    suffix: str = ""
    number: int = 0
    count: int = 1
    since_ns: int = 0
    with_folders: bool = False

    def batches(self) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(self.entries())

    def entries(self) -> Iterator[tuple]:
        mount_path = _get_mount_path(self.address)
        return self._mounted(mount_path) if mount_path else self._remote()

    def _owns(self, name: str) -> bool:
        return zlib.crc32(os.fsencode(name)) % self.count == self.number

    def _takes(self, name: str) -> bool:
        return (
            self._owns(name)
            and name.lower().endswith(self.suffix.lower())
            and not _CHECKSUM_FILE.fullmatch(name)
        )

    def _mounted(self, path: str) -> Iterator[tuple]:
        with os.scandir(path) as entries:
            for entry in entries:
                if self.with_folders and entry.is_dir(follow_symlinks=False):
                    if self._owns(entry.name):
                        yield f"{entry.name}/", None, None
                    continue
                if not self._takes(entry.name):
                    continue
                try:
                    file_stat, link_stat = entry.stat(), entry.stat(
                        follow_symlinks=False
                    )
                except FileNotFoundError:
                    # Skip dangling symlinks and files that were renamed during the listing.
                    continue
                if (
                    stat.S_ISREG(file_stat.st_mode)
                    and link_stat.st_ctime_ns >= self.since_ns
                ):
                    yield entry.name, file_stat.st_size, file_stat.st_mtime_ns // 10**6

    def _remote(self) -> Iterator[tuple]:
        fs, path = resolve_arrow_filesystem(self.address)
        for entry in fs.get_file_info(FileSelector(path)):
            if entry.is_file and self._takes(entry.base_name):
                yield entry.base_name, entry.size, entry.mtime_ns and entry.mtime_ns // 10**6
            elif self.with_folders and entry.type == FileType.Directory:
                yield f"{entry.base_name}/", None, None


def _get_mount_path(address: str) -> str | None:
    return resolve_arrow_filesystem(address)[1] if is_mounted(address) else None


@dataclass
class FolderReader(DataSourceReader):
    address: str
    suffix: str = ""
    slices: int = 1

    def partitions(self, since_ns: int = 0) -> list[ListingPartition]:
        num_slices = self.slices if _get_mount_path(self.address) else 1
        return [
            ListingPartition(self.address, self.suffix, i, num_slices, since_ns)
            for i in range(num_slices)
        ]

    def read(self, partition: ListingPartition) -> Iterator[pa.RecordBatch]:
        return partition.batches()


@dataclass
class FolderStreamReader(DataSourceStreamReader):
    folder: FolderReader

    def initialOffset(self) -> dict:
        return {"inode": None, "changed_ns": 0, "unsure_at": None}

    def latestOffset(self) -> dict:
        """Return the latest offset from a single `stat` call on the folder.

        While `unsure_at` is set, every trigger produces a micro-batch. It is set for `_TICK_NS`
        after each change, because another change in that interval might not advance the ctime.
        """
        now = time.time_ns()
        if not (path := _get_mount_path(self.folder.address)):
            return self.initialOffset() | {"unsure_at": now}
        dir_stat = os.stat(path)
        unsure_at = now if now < dir_stat.st_ctime_ns + _TICK_NS else None
        return {
            "inode": dir_stat.st_ino,
            "changed_ns": dir_stat.st_ctime_ns,
            "unsure_at": unsure_at,
        }

    def partitions(self, start: dict, end: dict) -> list[ListingPartition]:
        # A new inode means the folder was replaced and may contain files of any age, so list all.
        return self.folder.partitions(
            start["changed_ns"] if start["inode"] == end["inode"] else 0
        )

    def read(self, partition: ListingPartition) -> Iterator[pa.RecordBatch]:
        return partition.batches()


class FolderListingDataSource(DataSource):
    """Folder listing source with options `address` (from `Folder.address`), `suffix` and `slices`."""

    @classmethod
    def name(cls) -> str:
        return "rxweave_folder"

    def schema(self) -> str:
        return _COLUMNS

    def reader(self, schema) -> FolderReader:
        suffix = self.options.get("suffix", "")
        num_slices = int(self.options.get("slices", 1))
        return FolderReader(self.options["address"], suffix, num_slices)

    def streamReader(self, schema) -> FolderStreamReader:
        return FolderStreamReader(self.reader(schema))
