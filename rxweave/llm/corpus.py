"""What the corpus operators share: document keys, bounded shards and joining results back."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from functools import reduce, wraps
from operator import and_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    pmod,
    shiftright,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rxweave.llm.arrays import lengths_to_offsets, mark_group_starts, runs
from rxweave.runtime import (
    can_broadcast,
    materialize,
    new_scratch_path,
    scratch_scope,
    setting,
)

# Ids may be null or repeated, so a document is known by its id together with a hash of its text.
KEY = ["doc_id", "text_hash"]

# A task holds this much text at a time; its arrays then take some tens of megabytes.
SHARD_BYTES = 4 << 20

# What a row counts for besides its text, so that a shard of empty texts is bounded too.
_ROW_BYTES = 256
_COPIES_PER_LOT = 1024

# In a Bloom filter, a key sets four bits in one of at most two million 64-bit words.
_FILTER_WORDS = 1 << 21
_KEYS_PER_WORD = 6
_BITS_PER_KEY = 4


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(name).cast("string"), lit(""))


def key_columns(qualifier: str = "") -> list[Column]:
    """The expressions behind `KEY`."""
    return [
        col(f"{qualifier}doc_id").cast("long"),
        xxhash64(text_or_empty(f"{qualifier}text")),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Each row's `KEY` and its `text`, which is never null."""
    return docs.select(*key_columns(), text_or_empty()).toDF(*KEY, "text")


class Corpus(NamedTuple):
    """One row per document, with `KEY`, `text` and its number of `copies`, and their bytes."""

    documents: DataFrame
    size: int
    has_copies: bool

    @classmethod
    def of(cls, docs: DataFrame) -> "Corpus":
        """Measure `docs` in one scan. Texts are shuffled only if there are rows to merge."""
        rows = select_keyed_texts(docs)
        size, most = (
            rows.groupBy(KEY)
            .agg(F.sum(octet_length("text") + _ROW_BYTES), F.count("*"))
            .toDF(*KEY, "size", "copies")
            .agg(F.sum("size"), F.max("copies"))
            .first()
        )
        if not most or most == 1:
            return cls(rows.withColumn("copies", lit(1).cast("long")), size or 0, False)
        return cls(
            rows.groupBy(*KEY, "text").agg(F.count("*").alias("copies")), size, True
        )

    def parts(self, part_bytes: int) -> int:
        """Into how many parts of about `part_bytes` the corpus falls."""
        return self.size // part_bytes + 1

    def tasks(self, task_bytes: int) -> int:
        """How many tasks of about `task_bytes` it takes, rounded to keep all cores equally busy."""
        cores = self.documents.sparkSession.sparkContext.defaultParallelism
        return cores * max(round(self.size / task_bytes / cores), 1)

    def every_copy(self) -> DataFrame:
        """All rows again, with a `copy` number that tells repeated rows apart and spreads them."""
        if not self.has_copies:
            return self.documents.selectExpr(*KEY, "0L AS copy", "text")
        lots = f"explode(sequence(0L, copies - 1, {_COPIES_PER_LOT})) AS lot"
        copies = f"explode(sequence(lot, least(lot + {_COPIES_PER_LOT}, copies) - 1)) AS copy"
        spread = self.documents.selectExpr("*", lots).repartition(*KEY, "lot")
        return spread.selectExpr(*KEY, copies, "text")


def hash_bucket(count: int, *columns: str) -> Column:
    """A number below `count` that depends on the columns' values alone."""
    return pmod(xxhash64(*columns), lit(count)).cast("int")


def _join_by_key(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    theirs = [col(f"results.{name}") for name in KEY]
    same = [
        own.eqNullSafe(other)
        for own, other in zip(key_columns("docs."), theirs, strict=True)
    ]
    return docs.alias("docs").join(results.alias("results"), reduce(and_, same), how)


def join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Add the columns of `results`, which has at most one row per `KEY`; null where it has none."""
    added = [name for name in results.columns if name not in KEY]
    joined = _join_by_key(docs.drop(*added), results, "left")
    return joined.select("docs.*", *(f"results.{name}" for name in added))


def anti_join_by_key(docs: DataFrame, unwanted: DataFrame) -> DataFrame:
    """The rows whose `KEY` is not in `unwanted`, with all their columns untouched.

    No text is shuffled while the keys' measured size allows a broadcast. Beyond that, only the rows
    that a Bloom filter of the keys cannot clear are.
    """
    unwanted = materialize(unwanted.select(KEY))
    if can_broadcast(unwanted):
        return _join_by_key(docs, unwanted, "left_anti")
    sieve, passes = _build_bloom_filter(
        unwanted, xxhash64(*KEY), xxhash64(*key_columns())
    )
    doubtful = _join_by_key(
        docs.join(sieve, passes, "left_semi"), unwanted, "left_anti"
    )
    return docs.join(sieve, passes, "left_anti").union(doubtful)


def bloom_prefilter(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """The rows whose keys occur in the stored table `wanted`, and a few others, without a shuffle.

    This spares a selective join from shuffling the rows that it would discard.
    """
    hashed = xxhash64(*keys)
    name = unused_name("key")
    if can_broadcast(hashes := wanted.select(hashed.alias(name))):
        return rows.join(hashes, hashed == col(name), "left_semi")
    return rows.join(*_build_bloom_filter(wanted, hashed, hashed), "left_semi")


def _build_bloom_filter(
    keys: DataFrame, held: Column, probed: Column
) -> tuple[DataFrame, Column]:
    """A Bloom filter of the hashes `held` by a stored table, and the join condition of a probe.

    Its size is bounded for the broadcast, so beyond tens of millions of keys more and more passes.
    """
    n_words = min(keys.count() // _KEYS_PER_WORD + 1, _FILTER_WORDS)
    number = unused_name("word")
    bits = unused_name("bits")

    def word(hashed: Column) -> Column:
        return pmod(shiftright(hashed, 6 * _BITS_PER_KEY), lit(n_words))

    def mask(hashed: Column) -> Column:
        places = (
            shiftright(hashed, 6 * n).bitwiseAND(63) for n in range(_BITS_PER_KEY)
        )
        ones = (
            call_function("shiftleft", expr("1L"), place.cast("int"))
            for place in places
        )
        return reduce(lambda some, more: some.bitwiseOR(more), ones)

    words = keys.groupBy(word(held).alias(number)).agg(bit_or(mask(held)).alias(bits))
    has_all_bits = col(bits).bitwiseAND(mask(probed)) == mask(probed)
    return broadcast(words), (word(probed) == col(number)) & has_all_bits


def fetch_texts(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Join keyed texts to a stored table of `KEY`s, and shuffle few texts but the wanted ones."""
    likely, keyed = (
        rows.withColumn("document", struct(*KEY)).drop(*KEY)
        for rows in (bloom_prefilter(texts, wanted, KEY), wanted)
    )
    return likely.join(keyed, "document").select("document.*", "*").drop("document")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)`, with `value` computed once however often `body` and its lambdas use it."""
    return transform(array(value), lambda bound: body(bound))[0]


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, so that each holds at most `chunk_bytes` and one more `text`."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + _ROW_BYTES
        for first, count in zip(
            *runs(mark_group_starts(lengths_to_offsets(sizes)[:-1] // chunk_bytes)),
            strict=True,
        ):
            yield batch.slice(first, count)


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def map_chunks(
    rows: DataFrame,
    kernel: Callable[[pa.RecordBatch], dict],
    schema: str,
    chunk_bytes: int,
) -> DataFrame:
    """Apply `kernel`, which returns the columns of `schema`, to bounded chunks, unshuffled."""
    columns = ddl_to_arrow_schema(schema)

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, chunk_bytes):
            yield from pa.table(kernel(chunk), schema=columns).to_batches()

    return rows.mapInArrow(apply, schema)


def unused_name(label: str) -> str:
    """A name for a passing column that none of the caller's columns has."""
    return f"{label}_{uuid.uuid4().hex}"


def with_computed_columns(
    rows: DataFrame,
    inputs: dict[str, Column],
    kernel: Callable[[pa.RecordBatch], dict],
    schema: str,
    chunk_bytes: int,
) -> DataFrame:
    """Add the columns of `schema`, which `kernel` computes row for row from chunks of `inputs`.

    The other columns never leave the JVM, so they may be of any type.
    """
    columns = ddl_to_arrow_schema(schema)
    names = list(inputs)
    result = unused_name("result")

    @arrow_udf(StructType.fromDDL(schema))
    def compute(*values: pa.Array) -> pa.Array:
        pieces = iter_chunks([pa.record_batch(list(values), names)], chunk_bytes)
        tables = [pa.table(kernel(piece), schema=columns) for piece in pieces]
        return pa.concat_tables(tables).to_struct_array().combine_chunks()

    computed = rows.withColumn(result, compute(*inputs.values()))
    return computed.withColumns(
        {name: col(result)[name] for name in columns.names}
    ).drop(result)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Have Spark free each action's shuffle files when it ends, rather than at some later time."""
    return setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager:
    """Have Spark hand Python a shard's worth of rows at a time, as both sides buffer a batch."""
    return setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(SHARD_BYTES)
    )


def self_cleaning(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Run a job of many steps at once, and keep nothing on disk but a table of its result.

    Each step's shuffle files go as soon as the step is stored, and the steps' tables at the end.
    """

    @wraps(job)
    def run(frame: DataFrame, *arguments, **options) -> DataFrame:
        spark = frame.sparkSession
        path = new_scratch_path(spark, job.__name__)
        with eager_shuffle_cleanup(spark), scratch_scope(spark):
            result = job(frame, *arguments, **options)
            result.write.parquet(path)
        return spark.read.schema(result.schema).parquet(path)

    return run
