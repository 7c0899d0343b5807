"""Parallel writes of single text files that are too large for one task.

The text fragments are sorted across the cluster, and each task spools its partition to shared
storage. The sizes of the spooled byte ranges (extents) determine their offsets in the output file.
On a mounted file system, each task then copies its own extents to those offsets. Other stores are
append-only, so one task concatenates all extents of a file. In both cases a task holds only one
buffer of data in memory, and a file becomes visible only when it is complete.
"""

import os
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, md5

from rxweave.operators.groups import repartition_by_group
from rxweave.runtime import materialize, new_scratch_path, get_parallelism
from rxweave.sources.filesystem import Folder, is_mounted, resolve_arrow_filesystem
from rxweave.sources.textfiles import escape_path_name

_BUFFER_BYTES = 1 << 20
_EXTENT = pa.schema(
    {name: pa.string() for name in ("file_name", "spool")}
    | {name: pa.int64() for name in ("section", "task", "start", "end")}
)


def write_large_files(
    fragments_df: DataFrame, folder: str, separator: str = ""
) -> DataFrame:
    """Write one UTF-8 file per `file_name`, with its `text` ordered by `section` and `place`.

    Fragments within a section are joined with `separator`. Existing files with the same names are
    overwritten, and other files are left untouched. Returns each `file_name` and its `size` in bytes.
    """
    spark = fragments_df.sparkSession
    output_dir = Folder(spark, folder)
    spool_dir = Folder(spark, new_scratch_path(spark, "spools"))
    output_dir.create()
    spool_dir.create()
    sort_columns = ["file_name", "section", "place"]
    spooled_df = materialize(
        fragments_df.repartitionByRange(get_parallelism(spark), *sort_columns)
        .sortWithinPartitions(sort_columns)
        .select("file_name", "section", col("text").cast("binary"))
        .mapInArrow(
            partial(_spool, spool_dir.address(), separator.encode()),
            "file_name STRING, spool STRING, section BIGINT, task BIGINT, start BIGINT, end BIGINT",
        )
    )
    # Every fragment was spooled with a leading separator. Skip the first separator of each section.
    is_first_extent = col("task") == F.min("task").over(
        Window.partitionBy("file_name", "section")
    )
    length = col("end") - col("start")
    end_offset = F.sum(length).over(
        Window.partitionBy("file_name").orderBy("section", "task")
    )
    extents_df = (
        spooled_df.repartition("file_name")
        .withColumn(
            "start",
            col("start") + is_first_extent.cast("int") * len(separator.encode()),
        )
        .withColumn("offset", end_offset - length)
        .withColumn(
            "draft", format_string(f".{uuid.uuid4().hex}%s.tmp", md5("file_name"))
        )
    )
    in_place = is_mounted(output_dir.address())
    copy_plan_df = repartition_by_group(
        extents_df, ["task" if in_place else "file_name"]
    )
    copy_plan_df = copy_plan_df.sortWithinPartitions("draft", "offset")
    _foreach_partition(
        copy_plan_df, partial(_copy_extents, output_dir.address(), in_place)
    )
    files_df = extents_df.groupBy("file_name", "draft").agg(F.sum(length).alias("size"))
    _foreach_partition(
        repartition_by_group(files_df, ["draft"]),
        partial(_commit_temp_files, output_dir.address()),
    )
    return files_df.drop("draft")


def _foreach_partition(df: DataFrame, action: partial) -> None:
    """Call `action` on the rows of each partition. The action must be idempotent."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        action(row for batch in batches for row in batch.to_pylist())
        return iter(())

    df.mapInArrow(process_partition, "done BOOLEAN").write.save(
        format="noop", mode="append"
    )


def _spool(
    address: str, separator: bytes, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    spool_uri = f"{address}/{uuid.uuid4().hex}"
    partition_id = TaskContext.get().partitionId()
    fs, path = resolve_arrow_filesystem(spool_uri)
    fragments = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    extents = []
    with fs.open_output_stream(path, buffer_size=_BUFFER_BYTES) as stream:
        for (file_name, section), section_fragments in groupby(
            fragments, itemgetter(0, 1)
        ):
            start = stream.tell()
            stream.writelines(
                separator + (text or b"") for _, _, text in section_fragments
            )
            extents.append(
                (file_name, spool_uri, section, partition_id, start, stream.tell())
            )
    if extents:
        yield pa.record_batch(list(zip(*extents, strict=True)), schema=_EXTENT)


def _copy_extents(address: str, in_place: bool, extents: Iterable[dict]) -> None:
    fs, folder = resolve_arrow_filesystem(address)

    def open_temp_file(path: str) -> BinaryIO:
        if in_place:
            return open(os.open(path, os.O_WRONLY | os.O_CREAT, 0o666), "wb")
        return fs.open_output_stream(path)

    for temp_name, file_extents in groupby(extents, itemgetter("draft")):
        with open_temp_file(f"{folder}/{temp_name}") as stream:
            for extent in file_extents:
                if in_place and extent["start"] < extent["end"]:
                    stream.seek(extent["offset"])
                    # Without a lock, a network file system may write back whole shared pages.
                    os.lockf(
                        stream.fileno(), os.F_LOCK, extent["end"] - extent["start"]
                    )
                spool_fs, spool_path = resolve_arrow_filesystem(extent["spool"])
                with spool_fs.open_input_file(spool_path) as spool:
                    for pos in range(extent["start"], extent["end"], _BUFFER_BYTES):
                        stream.write(
                            spool.read_at(min(_BUFFER_BYTES, extent["end"] - pos), pos)
                        )


def _commit_temp_files(address: str, files: Iterable[dict]) -> None:
    fs, folder = resolve_arrow_filesystem(address)
    for file in files:
        temp_path = f"{folder}/{file['draft']}"
        final_path = f"{folder}/{escape_path_name(file['file_name'])}"
        # A previous task attempt may already have moved the file.
        if fs.get_file_info(temp_path).is_file:
            fs.move(temp_path, final_path)
        if (size := fs.get_file_info(final_path).size) != file["size"]:
            raise OSError(f"{final_path} has {size} bytes instead of {file['size']}")
