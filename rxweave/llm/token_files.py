"""Write a corpus as bit-packed token files and read it back.

Tasks write directly to shared storage, using file names unique to each task attempt. The `manifest`
table is written last and lists only files from attempts that Spark accepted, so a lost executor can
leave orphaned files but cannot corrupt the corpus.
"""

import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from rxweave.llm.arrays import to_binary_array, mark_group_starts, runs
from rxweave.llm.bitpack import TokenReader, TokenWriter
from rxweave.llm.corpus import (
    SHARD_BYTES,
    Corpus,
    ddl_to_arrow_schema,
    iter_chunks,
    limit_arrow_batch_size,
)
from rxweave.llm.tokens import TASK_BYTES, Encoder
from rxweave.sources.filesystem import Folder, resolve_arrow_filesystem

_DOCUMENT_SCHEMA = "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
_TOKENS_PER_READ = 1 << 20


def write_token_files(
    docs: DataFrame, encoder: Encoder, path: str, file_tokens: int = 1 << 28
) -> DataFrame:
    """Write the token ids of all rows to the new directory `path`, sorted by ascending `doc_id`.

    Returns the manifest: each `file` with its `n_tokens` and its global token offset `start`. Files
    roll over at a document boundary shortly after reaching `file_tokens` tokens. `path` must be
    accessible through PyArrow from every executor.

    Null or empty text is encoded as just the end token, and long text is never split. Null `doc_id`
    values sort last, and ties are broken by text hash. Duplicate rows are all written, and other
    columns are ignored. An empty DataFrame produces an empty manifest.
    """
    spark, corpus = docs.sparkSession, Corpus.of(docs)
    n_partitions = corpus.tasks(TASK_BYTES)
    sort_cols = [asc_nulls_last("doc_id"), "text_hash", "copy"]
    sorted_docs = (
        corpus.every_copy()
        .repartitionByRange(n_partitions, *sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    bits = max(encoder.largest_id().bit_length(), 1)
    write = partial(
        _write_partition, encoder, Folder(spark, path).address(), bits, file_tokens
    )
    files = sorted_docs.select("doc_id", "text").mapInArrow(
        write, "file STRING, n_tokens BIGINT"
    )
    manifest = files.selectExpr(
        "*", "sum(n_tokens) OVER (ORDER BY file) - n_tokens AS start"
    )
    with limit_arrow_batch_size(spark):
        manifest.write.parquet(f"{path}/manifest")
    return spark.read.parquet(f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each stored `doc_id` with its global token offset `start`, `n_tokens` and 32-bit `ids`."""
    manifest = spark.read.parquet(f"{path}/manifest")
    read = partial(
        _read_files,
        Folder(spark, path).address(),
        ddl_to_arrow_schema(_DOCUMENT_SCHEMA),
    )
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read, _DOCUMENT_SCHEMA
    )


def _write_partition(
    encoder: Encoder,
    address: str,
    bits: int,
    file_tokens: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    fs, folder = resolve_arrow_filesystem(address)
    fs.create_dir(folder)
    # Batches are slightly larger than a shard, so they only need splitting when files are smaller.
    chunks = iter_chunks(batches, min(2 * SHARD_BYTES, file_tokens))
    for file_idx, first_chunk in enumerate(chunks):
        file_name = f"{TaskContext.get().partitionId():09d}-{file_idx:06d}-{uuid.uuid4().hex}.tokens"
        with fs.open_output_stream(f"{folder}/{file_name}") as stream:
            writer = TokenWriter(stream, bits)
            for chunk in chain([first_chunk], chunks):
                writer.append(chunk["doc_id"], *encoder.encode(chunk["text"]))
                if writer.n_tokens >= file_tokens:
                    break
            writer.finish()
        yield pa.record_batch({"file": [file_name], "n_tokens": [writer.n_tokens]})


def _read_files(
    address: str, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = resolve_arrow_filesystem(address)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with fs.open_input_file(f"{folder}/{entry['file']}") as stream:
            reader = TokenReader(stream)
            doc_ranges = runs(mark_group_starts(reader.bounds[:-1] // _TOKENS_PER_READ))
            for first_doc, n_docs in zip(*doc_ranges, strict=True):
                offsets = reader.bounds[first_doc : first_doc + n_docs + 1]
                documents = {
                    "doc_id": reader.doc_ids[first_doc : first_doc + n_docs],
                    "start": entry["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_array(
                        reader.tokens(offsets[0], offsets[-1]), offsets - offsets[0]
                    ),
                }
                yield from pa.table(documents, schema=schema).to_batches()
