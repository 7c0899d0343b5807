"""Incremental inventory of a shared folder, tracking new, changed, removed and duplicate files.

Sites resend their results under different names and subfolders, so duplicates are detected by
content hash. After the first run, only new files and files whose size or mtime changed are read.
"""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, substr

from rxweave.operators.groups import repartition_by_group, salted_join
from rxweave.runtime import materialize
from rxweave.sources.filesystem import Folder, resolve_arrow_filesystem
from rxweave.sources.listing import walk_folder
from rxweave.sources.tables import write_report, write_table

_KNOWN = "file_path STRING, modified_at TIMESTAMP_NTZ, size BIGINT, sha256 STRING, status STRING"
_BUFFER_BYTES = 1 << 20


def update_inventory(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Update the table `<output>/files` from a recursive listing of `folder` and return it.

    Each row has the relative `file_path`, `modified_at`, `size` and `sha256`. Among the `n_copies`
    files with identical content, the `original` is the oldest, with ties broken by path. `status`
    compares the file with the previous inventory:

    - new: not in the previous inventory;
    - unchanged: same size and mtime, so the file was not read;
    - touched: different mtime, same content;
    - changed: different content;
    - removed: no longer exists. Reported once, with its last known values and no duplicate info.

    `<output>/report` has the file and byte totals per status. `folder` is not modified, and
    `output` should be outside it.
    """
    relative_path = substr("file_path", lit(len(folder.rstrip("/")) + 2))
    listing = walk_folder(spark, folder).withColumn("file_path", relative_path)
    files = _detect_changes(
        listing,
        _read_previous_inventory(spark, output),
        Folder(spark, folder).address(),
    )
    inventory = write_table(_with_duplicate_info(files), f"{output}/files")
    totals = inventory.groupBy("status").agg(
        expr("count(*) AS n_files"),
        expr("sum(size) AS n_bytes"),
        expr("sum(IF(file_path <> original, size, 0)) AS n_copied_bytes"),
    )
    write_report(totals, output)
    return inventory


def _read_previous_inventory(spark: SparkSession, output: str) -> DataFrame:
    """Read the files present at the last run. Files missed by an interrupted run count as new."""
    if not Folder(spark, output).has("files"):
        return spark.createDataFrame([], _KNOWN).limit(0)
    return (
        spark.read.schema(_KNOWN)
        .parquet(f"{output}/files")
        .filter("status <> 'removed'")
    )


def _detect_changes(
    listing: DataFrame, inventory: DataFrame, address: str
) -> DataFrame:
    """Compare the listing with the previous inventory and return each file's digest and status."""
    current = listing.selectExpr("file_path", "struct(modified_at, size) AS now")
    previous = inventory.selectExpr(
        "file_path", "struct(modified_at, size) AS last", "sha256 AS earlier"
    )
    joined = materialize(current.join(previous, "file_path", "full"))
    needs_hash = expr("now IS NOT NULL AND NOT now <=> last")
    hashed = materialize(_with_digests(joined.filter(needs_hash), address))
    skipped = joined.filter(~needs_hash).withColumn(
        "sha256", expr("IF(now IS NULL, NULL, earlier)")
    )
    status = """CASE WHEN sha256 IS NULL THEN 'removed' WHEN last IS NULL THEN 'new'
        WHEN now <=> last THEN 'unchanged' WHEN sha256 = earlier THEN 'touched'
        ELSE 'changed' END"""
    return (
        hashed.unionByName(skipped)
        .withColumn("seen", expr("IF(sha256 IS NULL, last, now)"))
        .filter("seen IS NOT NULL")
        .selectExpr(
            "file_path",
            "seen.*",
            "nvl(sha256, earlier) AS sha256",
            f"{status} AS status",
        )
    )


def _with_digests(files: DataFrame, address: str) -> DataFrame:
    schema = files.withColumn("sha256", lit(None).cast("string")).schema
    return repartition_by_group(files, ["file_path"]).mapInArrow(
        partial(_add_digests, address), schema
    )


def _add_digests(
    address: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash files in chunks to bound memory use. Files deleted since the listing get a null hash."""
    filesystem, folder = resolve_arrow_filesystem(address)

    def hash_file(path: str) -> str | None:
        hasher = hashlib.sha256()
        try:
            with filesystem.open_input_stream(
                f"{folder}/{path}", compression=None
            ) as stream:
                while chunk := stream.read(_BUFFER_BYTES):
                    hasher.update(chunk)
        except FileNotFoundError:
            return None
        return hasher.hexdigest()

    for batch in batches:
        digests = pa.array(map(hash_file, batch["file_path"].to_pylist()), pa.string())
        yield batch.append_column("sha256", digests)


def _with_duplicate_info(files: DataFrame) -> DataFrame:
    """Add `original` and `n_copies` per content hash to the files that still exist.

    The join is salted to handle skew: one hash, such as the empty file's, may dominate a folder.
    """
    present, removed = (files.filter(f"status {op} 'removed'") for op in ("<>", "="))
    hash_stats = present.groupBy("sha256").agg(
        expr("min(struct(modified_at, file_path)).file_path AS original"),
        expr("count(*) AS n_copies"),
        expr("count(*) AS weight"),
    )
    joined = salted_join(
        present, materialize(hash_stats), ["sha256"], "weight", col("file_path")
    )
    return removed.unionByName(joined, allowMissingColumns=True)
