"""Bucketed Parquet folders that preserve hash partitioning so downstream jobs can skip a shuffle.

Spark tracks bucketing only in its catalog. This module records the bucket spec in a marker file
inside the folder, and registers a uniquely named catalog table only while the folder is being
written or opened. Any later application can reuse the buckets, with or without a metastore.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rxweave.runtime import new_scratch_path
from rxweave.sources.filesystem import Folder

_BUCKET_MARKER = "_BUCKETS"


class BucketSpec(NamedTuple):
    """Hash partitioning into `count` buckets by `keys`, which must be plain column names.

    The hash matches `repartition(count, *keys)`, so repartitioning first gives one file per task.
    """

    keys: Sequence[str]
    count: int


@contextmanager
def _temp_external_table(
    spark: SparkSession, folder: Folder, schema: StructType, buckets: BucketSpec
) -> Iterator[str]:
    """Yield the name of a temporary external table over `folder`. Dropping it keeps the files."""
    table = f"rxweave_{uuid.uuid4().hex}"
    location = folder.address().replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE {table} ({schema.toNullable().toDDL()}) USING parquet LOCATION '{location}'"
        f" CLUSTERED BY ({', '.join(buckets.keys)}) INTO {buckets.count} BUCKETS"
    )
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE {table}")


def write_bucketed_table(
    df: DataFrame, path: str, buckets: BucketSpec, overwrite: bool = False
) -> None:
    """Write `df` to a new or overwritten folder, capping the bucket count at the session limit."""
    spark = df.sparkSession
    n_buckets = min(
        buckets.count, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    folder = Folder(spark, path)
    folder.create()
    with _temp_external_table(
        spark, folder, df.schema, BucketSpec(buckets.keys, n_buckets)
    ) as table:
        # Spark can clean up shuffle files after an insert completes, but not after saveAsTable.
        df.write.insertInto(table, overwrite)
    if any(name.startswith("part-") for name in folder.names(".")):
        folder.touch("-".join([_BUCKET_MARKER, str(n_buckets), *buckets.keys]))
    else:
        # Empty buckets produce no files, so write an empty file to preserve the schema.
        df.limit(0).write.parquet(path, "append")


def open_table(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read the Parquet folder at `path`, preserving its hash partitioning if it is bucketed."""
    folder = Folder(spark, path)
    df = (spark.read.schema(schema) if schema else spark.read).parquet(path)
    marker = next(
        (name for name in folder.names(".") if name.startswith(_BUCKET_MARKER)), None
    )
    if marker is None:
        return df
    _, n_buckets, *keys = marker.split("-")
    with _temp_external_table(
        spark, folder, df.schema, BucketSpec(keys, int(n_buckets))
    ) as table:
        return spark.table(table)


def materialize_in_buckets(df: DataFrame, buckets: BucketSpec) -> DataFrame:
    """Like `materialize`, but joins and aggregations on the bucket keys skip shuffling the result."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "buckets")
    write_bucketed_table(df, path, buckets)
    return open_table(spark, path, df.schema)
