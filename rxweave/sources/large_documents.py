"""Read and write network documents of any size without any task processing a whole document.

The format is that of `rxweave.sources.documents`. On read, tasks scan byte-range splits and extract
the entries in batches. This leaves a small outline with a placeholder for each run of consecutive
entries. Spark parses the outline to find each run's array and position, then parses each batch as
a small standalone document.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    from_json,
    left,
    length,
    lit,
    posexplode,
    sort_array,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rxweave.operators.groups import salted_join
from rxweave.runtime import materialize, get_parallelism
from rxweave.sources import json_splits
from rxweave.sources.documents import document_edges, document_nodes, parse_documents
from rxweave.sources.filesystem import Folder, resolve_arrow_filesystem
from rxweave.sources.large_files import write_large_files
from rxweave.sources.listing import scan_folder

SPLIT_BYTES = 8 << 20
# An outline is loaded as a single value. A network's outline takes about 40 bytes per split.
MAX_OUTLINE_BYTES = 64 << 20

# A task holds one row group of stored batches at a time. These two limits keep that to about 4 MB.
_BATCH_BYTES = 8 << 10
_BATCHES_PER_GROUP = 512
_OUTPUT_BYTES = 4 << 20
_SUMMARY_SCHEMA = "quotes BIGINT, rise_outside BIGINT, rise_inside BIGINT"
# A batch has a `run` ID and the index of its `first` entry in the run. Both are null for outlines.
_FRAGMENT_SCHEMA = "run BIGINT, first BIGINT, text BINARY"
_PLACEHOLDERS_SCHEMA = "ARRAY<STRUCT<run: BIGINT, size: BIGINT>>"


class StoredNetworks(NamedTuple):
    """The parsed contents of a folder's documents. All three DataFrames include `file_path`.

    `documents` has each file's `readable` flag, `size`, `run_tag` and `collection`. `nodes` and
    `edges` hold the output of `document_nodes` and `document_edges` for the readable files.
    """

    documents: DataFrame
    nodes: DataFrame
    edges: DataFrame


def write_large_documents(
    networks: DataFrame, nodes: DataFrame, edges: DataFrame, folder: str
) -> DataFrame:
    """Write one document per row of `networks`, one entry per line, and return each file's `size`.

    All three DataFrames need a `file_name` and a `data` struct. Nodes and edges also need a `place`
    sort key, of the same type in both, that orders them within their arrays.
    """
    entry = to_json(struct("data"), {"ignoreNullFields": "false"})
    header = concat(left(entry, length(entry) - 1), lit(',"elements":{"nodes":[\n'))
    envelope_parts = posexplode(array(header, lit('\n],"edges":[\n'), lit("\n]}}\n")))
    envelopes = networks.select("file_name", envelope_parts.alias("number", "text"))
    sections = [
        envelopes.selectExpr("file_name", "2 * number AS section", "text"),
        nodes.select(
            "file_name", lit(1).alias("section"), "place", entry.alias("text")
        ),
        edges.select(
            "file_name", lit(3).alias("section"), "place", entry.alias("text")
        ),
    ]
    fragments = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), sections
    )
    return write_large_files(fragments, folder, ",\n")


def read_large_documents(
    spark: SparkSession,
    folder: str,
    files: DataFrame | None = None,
    *,
    split_bytes: int = SPLIT_BYTES,
    **parse_options,
) -> StoredNetworks:
    """Read the `.json` files directly in `folder`, or those listed in `files` (`file_path`, `size`).

    A document is readable if it is exactly one JSON object. A syntax error anywhere, or an entry or
    outline over the size limit, excludes all of its entries. `parse_options` is forwarded to
    `parse_documents`. `split_bytes` does not affect the result.
    """
    files = materialize(scan_folder(spark, folder, ".json") if files is None else files)
    uri = Folder(spark, folder).address()
    starts_expr = f"explode(sequence(0, greatest(size - 1, 0), {split_bytes})) AS start"
    splits = files.selectExpr(
        "file_path", "size", starts_expr, f"{split_bytes} AS length"
    )
    # A file's last split needs no summary, so single-split files are read only once.
    summaries = _map_splits(
        splits.where("start + length < size"), uri, _read_split_summary, _SUMMARY_SCHEMA
    )
    scanned = _map_splits(
        _with_parser_state(splits, summaries),
        uri,
        _read_split_fragments,
        _FRAGMENT_SCHEMA,
    )
    fragments = materialize(scanned, _BATCHES_PER_GROUP)

    outlines = _parse_outlines(fragments.where("run IS NULL"))
    batch_documents = _batches_to_documents(
        fragments.where("run IS NOT NULL"), outlines
    )
    parsed = parse_documents(batch_documents, keep=["before"], **parse_options)
    entries = parsed.select("file_path", "before", "readable", "nodes", "edges")
    batches = materialize(entries, _BATCHES_PER_GROUP)

    file_validity = batches.groupBy("file_path").agg(
        bool_and("readable").alias("sound")
    )
    documents = materialize(
        files.select("file_path", "size")
        .join(outlines, "file_path")
        .join(file_validity, "file_path", "left")
        .withColumn("readable", expr("readable AND sound IS NOT FALSE"))
        .selectExpr(
            "file_path",
            "size",
            "readable",
            *(
                f"IF(readable, {name}, NULL) AS {name}"
                for name in ("run_tag", "collection")
            ),
        )
    )
    valid_files = documents.where("readable").select("file_path", "size")
    valid_batches = salted_join(
        batches, valid_files, ["file_path"], "size", col("before")
    )
    nodes, edges = (
        extract(valid_batches, ["before"])
        .withColumn(pos_column, col(pos_column) + col("before"))
        .drop("before")
        for extract, pos_column in (
            (document_nodes, "node_pos"),
            (document_edges, "edge_pos"),
        )
    )
    return StoredNetworks(documents, nodes, edges)


def _map_splits(
    splits: DataFrame, uri: str, reader: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply `reader` to each split, prefixing its rows with the split's `file_path` and `start`."""
    schema = f"file_path STRING, start BIGINT, {schema}"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (fs, folder), rows, n_bytes = resolve_arrow_filesystem(uri), [], 0
        for split in (row for batch in batches for row in batch.to_pylist()):
            file_name = split["file_path"].rpartition("/")[2]
            with fs.open_input_file(f"{folder}/{file_name}") as source:
                rows += [
                    (split["file_path"], split["start"], *row)
                    for row in reader(source, split)
                ]
            if (
                n_bytes := n_bytes + min(split["length"], split["size"])
            ) >= _OUTPUT_BYTES:
                yield pa.record_batch(
                    list(zip(*rows, strict=True)), schema=arrow_schema
                )
                rows, n_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows, strict=True)), schema=arrow_schema)

    repartitioned = splits.repartition(
        get_parallelism(splits.sparkSession), "start", "file_path"
    )
    return repartitioned.mapInArrow(read_partition, schema)


def _read_split_summary(source: pa.NativeFile, split: dict) -> list[tuple]:
    return [json_splits.summarize_split(source, split["start"], split["length"])]


def _with_parser_state(splits: DataFrame, summaries: DataFrame) -> DataFrame:
    """Add the parser state at the start of each split: `in_string` and nesting `depth`."""
    preceding = Window.partitionBy("file_path").orderBy("start")
    preceding = preceding.rowsBetween(Window.unboundedPreceding, -1)
    depth_delta = expr("IF(in_string, rise_inside, rise_outside)")
    return (
        splits.join(summaries, ["file_path", "start"], "left")
        .withColumn(
            "in_string", coalesce(F.sum("quotes").over(preceding), lit(0)) % 2 == 1
        )
        .withColumn("depth", coalesce(F.sum(depth_delta).over(preceding), lit(0)))
    )


def _read_split_fragments(source: pa.NativeFile, split: dict) -> Iterator[tuple]:
    """Yield a split's entry batches, followed by its outline fragment."""
    scan_args = (split[key] for key in ("start", "length", "in_string", "depth"))
    text, outline = json_splits.scan_split(source, *scan_args)
    for index, run in enumerate(outline):
        if isinstance(run, json_splits.EntryRun):
            run_id = split["start"] + int(run.starts[0])
            n_entries = len(run.starts)
            batch_starts = np.flatnonzero(
                np.diff(run.starts // _BATCH_BYTES, prepend=-1)
            ).tolist()
            for first, end in zip(
                batch_starts, [*batch_starts[1:], n_entries], strict=True
            ):
                yield run_id, first, text[run.starts[first] : run.ends[end - 1]]
            outline[index] = b'{"run":%d,"size":%d}' % (run_id, n_entries)
    yield None, None, b"".join(outline)


def _parse_outlines(fragments: DataFrame) -> DataFrame:
    """Reassemble and parse each file's outline, keeping its node and edge placeholders in `lists`."""
    sizes = fragments.groupBy("file_path").agg(F.sum(length("text")).alias("size"))
    sorted_fragments = sort_array(collect_list(struct("start", "text")))["text"]
    outline_texts = (
        fragments.join(
            sizes.where(f"size <= {MAX_OUTLINE_BYTES}"), "file_path", "left_semi"
        )
        .groupBy("file_path")
        .agg(array_join(sorted_fragments.cast("array<string>"), "").alias("file_text"))
    )
    schema = (
        f"elements STRUCT<nodes: {_PLACEHOLDERS_SCHEMA}, edges: {_PLACEHOLDERS_SCHEMA}>"
    )
    placeholders = from_json("file_text", schema)["elements"]
    files = sizes.join(outline_texts, "file_path", "left").withColumn(
        "lists", placeholders
    )
    parsed = parse_documents(files, [], [], keep=["lists"])
    return materialize(parsed.drop("file_text", "nodes", "edges"))


def _batches_to_documents(batches: DataFrame, outlines: DataFrame) -> DataFrame:
    """Wrap each batch as a standalone document. `before` is its offset in the original array."""
    run_size = coalesce("entry.size", lit(1))
    running_total = F.sum(run_size).over(
        Window.partitionBy("file_path", "list").orderBy("place")
    )
    unpivot_expr = (
        "stack(2, 'nodes', lists.nodes, 'edges', lists.edges) AS (list, entries)"
    )
    runs = materialize(
        outlines.selectExpr("file_path", unpivot_expr)
        .selectExpr("file_path", "list", "posexplode(entries) AS (place, entry)")
        .select(
            "file_path", "entry.run", "list", (running_total - run_size).alias("before")
        )
    )
    null_rows = runs.where("run IS NULL").selectExpr(
        "*", "0L AS first", "binary('null') AS text"
    )
    # The left join keeps runs outside the node and edge arrays, which must also be valid JSON.
    joined = (
        batches.drop("start")
        .join(runs, ["file_path", "run"], "left")
        .unionByName(null_rows)
    )
    wrapped = """format_string('{"elements":{"%s":[', nvl(list, '')) || string(text) || ']}}'"""
    return joined.selectExpr(
        "file_path", "before + first AS before", f"{wrapped} AS file_text"
    )
