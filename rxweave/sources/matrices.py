"""One-hot encoded matrices with one column per item, for tools that do not accept baskets.

Each group's matrix is a `<group>=<value>` folder of gzipped CSV part files with headers. Rows are
rendered from item ids by repeating `,0`, so Spark never handles thousands of columns. The cost
scales with basket size, and the item list is never collected to the driver.
"""

import io
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import csv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_prepend, asc_nulls_first, expr, regexp_extract

from rxweave.operators.vectors import (
    STRIP_PRESENT_SUFFIX,
    encode_baskets,
    assign_item_columns,
)
from rxweave.runtime import materialize, get_parallelism
from rxweave.sources.filesystem import resolve_arrow_filesystem
from rxweave.sources.textfiles import unescape_path_name

MAX_LINES_PER_PART = 1_000_000

_TOTALS_SCHEMA = (
    "item STRING, n_ones BIGINT, n_zeros BIGINT, first_id BIGINT, last_id BIGINT"
)
_BLOCK_BYTES = 4 << 20

# Spark's partition folder name for a null or empty group value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_MATRIX_ROW_EXPR = """concat(
    tid,
    array_join(transform(ids, (id, i) -> repeat(',0', id - nvl(get(ids, i - 1), -1) - 1)), ',1'),
    ',1',
    repeat(',0', int(last_id - array_max(ids))))"""


def write_matrices(
    transactions_df: DataFrame,
    folder: str,
    group_col: str,
    key: str = "tid",
    rename: tuple[str, str] = STRIP_PRESENT_SUFFIX,
    part_lines: int = MAX_LINES_PER_PART,
) -> None:
    """Write one matrix per group: the numeric transaction id as `key`, then the items in order.

    Each part file covers at most about `part_lines` rows of `transactions_df`. Columns are named by
    `assign_item_columns`, so a name collision fails the job.
    """
    item_counts_df = transactions_df.groupBy(group_col, "item").count()
    dictionary_df = materialize(
        assign_item_columns(item_counts_df, [group_col], rename, key)
    )
    max_lines_df = (
        dictionary_df.groupBy(group_col)
        .agg(F.sum("count").alias("lines"))
        .agg(F.max("lines"))
    )
    num_parts = max(
        get_parallelism(transactions_df.sparkSession),
        (max_lines_df.first()[0] or 0) // part_lines + 1,
    )

    sorted_item_names = expr(
        "sort_array(collect_list(struct(item_id, column_name))).column_name"
    )
    column_names = array_prepend(sorted_item_names, key)
    header_expr = """array_join(transform(names, name -> '"' || replace(name, '"', '""') || '"'), ',')"""
    headers_df = (
        dictionary_df.groupBy(group_col)
        .agg(column_names.alias("names"))
        .selectExpr(
            group_col,
            f"explode(sequence(0, {num_parts - 1})) AS part",
            f"{header_expr} AS header",
        )
    )
    baskets_df = encode_baskets(transactions_df, dictionary_df, [group_col]).selectExpr(
        "*", f"pmod(hash(tid), {num_parts}) AS part"
    )
    (
        baskets_df.unionByName(headers_df, allowMissingColumns=True)
        .repartitionById(num_parts, "part")
        .sortWithinPartitions(group_col, asc_nulls_first("tid"))
        .selectExpr(group_col, f"coalesce(header, {_MATRIX_ROW_EXPR})")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(group_col)
        .text(folder, compression="gzip")
    )


def compute_matrix_totals(
    spark: SparkSession, folder: str, group_col: str
) -> DataFrame:
    """Count the ones and zeros of each stored `item`, and find the first and last id with a one.

    Each part file is streamed from storage one block at a time.
    """

    def compute_partial_totals(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for part_file in (row for batch in batches for row in batch.to_pylist()):
            for block in _blocks(part_file["path"]):
                totals = _compute_block_totals(block)
                yield totals.append_column(
                    group_col, pa.repeat(part_file[group_col], totals.num_rows)
                )

    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    partition_value = regexp_extract(
        "path", rf"/{group_col}=(?:{_HIVE_DEFAULT_PARTITION}|([^/]*))/[^/]*\z", 1
    )
    return (
        files_df.select("path", unescape_path_name(partition_value).alias(group_col))
        .mapInArrow(compute_partial_totals, f"{_TOTALS_SCHEMA}, {group_col} STRING")
        .groupBy(group_col, "item")
        .agg(
            expr("sum(n_ones) AS n_ones"),
            expr("sum(n_zeros) AS n_zeros"),
            expr("min(first_id) AS first_id"),
            expr("max(last_id) AS last_id"),
        )
    )


class _MatrixBlock(NamedTuple):
    """Consecutive part file rows. `held` is a boolean matrix of ascending `ids` by `items`."""

    items: pa.Array
    ids: np.ndarray
    held: np.ndarray


def _blocks(address: str) -> Iterator[_MatrixBlock]:
    """Read a part file one block at a time. Arrow's streaming reader would prefetch dozens.

    Every cell is a comma and a digit, so cells are located by their offset from the end of the line.
    """
    fs, path = resolve_arrow_filesystem(address)
    with io.BufferedReader(
        fs.open_input_stream(path, compression="gzip"), 1 << 16
    ) as stream:
        header = stream.readline()
        # A quoted column name may contain line breaks.
        while header.count(b'"') % 2 and (next_line := stream.readline()):
            header += next_line
        _, *item_names = csv.read_csv(
            pa.BufferReader(header),
            read_options=csv.ReadOptions(block_size=len(header) + 1, use_threads=False),
            parse_options=csv.ParseOptions(newlines_in_values=True),
        ).schema.names
        items = pa.array(item_names, pa.string())
        width = 2 * len(item_names) + 1
        while lines := stream.readlines(_BLOCK_BYTES):
            ids = np.array([int(line[:-width]) for line in lines], np.int64)
            cells = np.frombuffer(b"".join(line[-width:] for line in lines), np.uint8)
            yield _MatrixBlock(
                items, ids, cells.reshape(len(lines), width)[:, 1::2] == ord("1")
            )


def _compute_block_totals(block: _MatrixBlock) -> pa.RecordBatch:
    items, ids, has_item = block
    num_ones = has_item.sum(axis=0)
    first_ids = ids[has_item.argmax(axis=0)]
    last_ids = ids[::-1][has_item[::-1].argmax(axis=0)]
    return pa.record_batch(
        {
            "item": items,
            "n_ones": num_ones,
            "n_zeros": len(ids) - num_ones,
            "first_id": pa.array(first_ids, mask=num_ones == 0),
            "last_id": pa.array(last_ids, mask=num_ones == 0),
        }
    )
