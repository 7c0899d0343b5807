"""Readers and writers for a dataset's Parquet tables and for plain result tables."""

import logging
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rxweave.functions.herbal import FEATURES
from rxweave.runtime import materialize, get_parallelism
from rxweave.sources.buckets import BucketSpec, open_table, write_bucketed_table
from rxweave.sources.filesystem import Folder

log = logging.getLogger(__name__)

# Entries that Spark writes to a table folder: part files, partition folders and marker files.
_TABLE_ENTRY_PATTERN = re.compile(r"part-|\w+=|[_.]")
_MAX_LOGGED_ROWS = 50
_ROW_GROUP_BYTES = 128 << 20

SCHEMAS = {
    "prescription_lines": (
        "prescription_id BIGINT, patient_id BIGINT, clinic_id BIGINT, visit_date DATE,"
        " drug_name STRING, dose_grams DOUBLE, supply_days INT, cohort STRING,"
        " received_at TIMESTAMP_NTZ"
    ),
    "claim_file_lines": "line_id BIGINT, file_name STRING, line_text STRING",
    "abstracts": "doc_id BIGINT, pub_year INT, doc_text STRING, fetched_at TIMESTAMP_NTZ",
    "result_files": "file_path STRING, modified_at TIMESTAMP_NTZ, file_text STRING",
    "network_edges": (
        "network_id BIGINT, source_id BIGINT, target_id BIGINT, source_label STRING,"
        " target_label STRING, freq BIGINT, support_pct DOUBLE, lift DOUBLE"
    ),
    "drug_features": "line_no BIGINT, drug_name STRING, "
    + ", ".join(f"{feature} STRING" for feature in FEATURES),
    "drug_names": (
        "line_no BIGINT, drug_type STRING, drug_name STRING, latin STRING, pinyin STRING,"
        " kampo STRING"
    ),
    "mechanism_keywords": "line_no BIGINT, cohort STRING, keyword STRING",
    "studies": (
        "cohort STRING, collection_name STRING, title STRING, search_phrase STRING,"
        " file_name STRING, supports_pct ARRAY<DOUBLE>, confidences_pct ARRAY<DOUBLE>"
    ),
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet`, using its declared schema if it has one."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{folder}/{name}.parquet")


def read_repartitioned(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table for costly per-row work, repartitioning if too few row groups would idle cores."""
    df = read_table(spark, folder, name)
    num_cores = spark.sparkContext.defaultParallelism
    if 2 * len(df.inputFiles()) >= num_cores:
        return df
    estimated_row_groups = (
        Folder(spark, folder).size(f"{name}.parquet") / _ROW_GROUP_BYTES
    )
    return df if 2 * estimated_row_groups >= num_cores else df.repartition(num_cores)


def read_stream(
    spark: SparkSession, path: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving in `path`, using the declared schema of table `name`."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def write_table(
    frame: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    bucket_by: Sequence[str] = (),
) -> DataFrame:
    """Write `frame` to `path` and return the stored table.

    An existing table is overwritten only after `frame` is fully materialized. Raises
    `FileExistsError` if the folder contains anything other than a table. With `bucket_by`, the
    partitioning by those columns is preserved when the table is read through `open_table`.
    """
    if partition_by and bucket_by:
        raise ValueError("a table has either partition folders or buckets")
    spark = frame.sparkSession
    existing_entries = Folder(spark, path).names(".")
    if not all(map(_TABLE_ENTRY_PATTERN.match, existing_entries)):
        raise FileExistsError(f"{path} is not a table and will not be replaced")
    if existing_entries:
        frame = materialize(frame)
    if bucket_by:
        bucket_spec = BucketSpec(bucket_by, get_parallelism(spark))
        write_bucketed_table(
            frame.repartition(bucket_spec.count, *bucket_by),
            path,
            bucket_spec,
            overwrite=True,
        )
        stored_df = open_table(spark, path, frame.schema)
    else:
        writer = frame.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        )
        writer.partitionBy(*partition_by).parquet(path)
        stored_df = spark.read.schema(frame.schema).parquet(path)
    log.info("wrote %s", path)
    return stored_df


def write_report(frame: DataFrame, output_dir: str) -> DataFrame:
    """Write a job's metrics to the table `<output_dir>/report` and log the first rows."""
    report_df = write_table(frame, f"{output_dir}/report")
    if log.isEnabledFor(logging.INFO):
        log.info(
            "%s", report_df.limit(_MAX_LOGGED_ROWS).toPandas().to_string(index=False)
        )
    return report_df
