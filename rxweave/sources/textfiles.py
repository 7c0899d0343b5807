"""Read and write many UTF-8 text files in one job.

An input file is either a plain file or a `file=<name>` directory of part files. Characters that
are unsafe in a path are percent-encoded in output file names.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    replace,
    struct,
    try_url_decode,
    when,
)

from rxweave.functions.runs import base_name
from rxweave.runtime import materialize, get_parallelism
from rxweave.sources.filesystem import Folder, resolve_arrow_filesystem
from rxweave.sources.listing import scan_folder

FILE_COLUMN = "file"

_FILES_PER_TASK = 256
# Matches invalid file name characters, glob characters and hidden-file prefixes ("." or "_").
_UNSAFE_CHARS_PATTERN = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?[\\\]^{]|^[._]""")


def escape_path_name(name: str) -> str:
    return _UNSAFE_CHARS_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", name)


def unescape_path_name(name: Column) -> Column:
    """Decode a percent-encoded name, preserving plus signs."""
    decoded = try_url_decode(replace(name, lit("+"), lit("%2B")))
    return coalesce(when(name.contains("%"), decoded), name)


def scan_files(reader: DataFrameReader, path: str, schema: str) -> DataFrame:
    """Load `path` with an explicit schema and add a `file_name` column."""
    df = reader.schema(schema).load(path)
    if FILE_COLUMN not in df.columns:
        return df.withColumn(
            "file_name", unescape_path_name(col("_metadata.file_name"))
        )
    df = reader.schema(f"{schema}, {FILE_COLUMN} STRING").load(path)
    return df.withColumnRenamed(FILE_COLUMN, "file_name")


def file_position() -> Column:
    """Return a sort key that restores file order, regardless of how the files were split."""
    row_id = monotonically_increasing_id().alias("row")
    return struct("_metadata.file_name", "_metadata.file_block_start", row_id)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, glob or folder as `file_name`, a sortable `line_id` and `line_text`."""
    df = scan_files(
        spark.read.format("text").option("lineSep", "\n"), path, "value STRING"
    )
    text = expr(r"IF(endswith(value, '\r'), left(value, length(value) - 1), value)")
    return df.select(
        "file_name", file_position().alias("line_id"), text.alias("line_text")
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Like `read_lines`, but `line_id` is the 1-based line number within each file.

    Lines are counted locally per input split, so the cumulative sum only sorts those counts.
    """
    split_expr = (
        "struct(line_id.file_name AS part, line_id.file_block_start AS start) AS split"
    )
    lines = read_lines(spark, path).selectExpr(
        "file_name", split_expr, "line_id.row", "line_text"
    )
    lines = materialize(lines)
    running_total = F.sum("count").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    offsets = (
        lines.groupBy("file_name", "split")
        .agg(count("*").alias("count"), F.max("row").alias("last_row"))
        .select("file_name", "split", (running_total - col("last_row")).alias("shift"))
    )
    lines_with_offsets = lines.join(materialize(offsets), ["file_name", "split"])
    return lines_with_offsets.selectExpr(
        "file_name", "row + shift AS line_id", "line_text"
    )


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot the `file_path` and `modified_at` of each file in a folder (non-recursive)."""
    return materialize(scan_folder(spark, folder).drop("size"))


def with_file_text(files: DataFrame, folder: str) -> DataFrame:
    """Add `file_text` to a listing of `folder`. Executors read the files only if it is used."""
    spark = files.sparkSession
    address = Folder(spark, folder).address()

    @arrow_udf("BINARY")
    def read_contents(file_names: pa.Array) -> pa.Array:
        fs, path = resolve_arrow_filesystem(address)

        def read_bytes(file_name: str) -> bytes:
            with fs.open_input_stream(
                f"{path}/{file_name}", compression=None
            ) as stream:
                return stream.read()

        return pa.array(map(read_bytes, file_names.to_pylist()), pa.binary())

    partitioned = files.repartition(files.count() // _FILES_PER_TASK + 1, "file_path")
    return partitioned.withColumn(
        "file_text", read_contents(base_name("file_path")).cast("string")
    )


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's files (non-recursive) as `file_path`, `modified_at` and `file_text`."""
    return with_file_text(list_folder(spark, folder), folder)


def write_files(lines: DataFrame, folder: str) -> None:
    """Write `line_text` to one plain file per `file_name`, ordered by `line_no`.

    A single task writes each file to a temporary path and then renames it, so partial files are
    never visible. Existing files with the same names are overwritten and all others are kept. This
    scales to any number of result files, since their size does not grow with the input.
    """
    target = Folder(lines.sparkSession, folder)
    target.create()
    (
        lines.repartition(get_parallelism(lines.sparkSession), "file_name")
        .sortWithinPartitions("file_name", "line_no", "line_text")
        .select("file_name", "line_text")
        .mapInArrow(partial(_commit_files, target.address()), "file_name STRING")
        .write.save(format="noop", mode="append")
    )


def _commit_files(
    address: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = resolve_arrow_filesystem(address)
    lines = (
        line
        for batch in batches
        for line in zip(*batch.to_pydict().values(), strict=True)
    )
    for file_name, file_lines in groupby(lines, itemgetter(0)):
        temp_path = f"{folder}/.{uuid.uuid4().hex}.tmp"
        with fs.open_output_stream(temp_path, buffer_size=1 << 16) as stream:
            stream.writelines(f"{text or ''}\n".encode() for _, text in file_lines)
        fs.move(temp_path, f"{folder}/{escape_path_name(file_name)}")
        yield pa.record_batch({"file_name": [file_name]})
