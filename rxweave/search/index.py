"""A persistent positional inverted index of all article terms.

Postings are partitioned into shards by term hash and sorted by term within each file. A lookup
reads only the shards for its terms, and uses Parquet statistics and dictionaries to skip row
groups. Text is tokenized by `as_phrase`, and positions are zero-based.

Later articles are appended as segments with the same layout. All segments are read together.
"""

import math
import uuid
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    first,
    lit,
    pmod,
    posexplode_outer,
    sort_array,
    split,
    struct,
    xxhash64,
)

from rxweave.functions.names import as_phrase
from rxweave.runtime import iter_distinct_values, materialize, get_parallelism
from rxweave.sources.filesystem import Folder
from rxweave.sources.tables import write_table

# Composite document key. Every fetched version of an article is indexed as a separate document.
TEXT = ["doc_id", "fetched_at", "pub_year", "version"]

_COMPLETE = "_INDEX_COMPLETE"
_BUILD = "_BUILD_"
# Maximum number of terms to push down as a scan filter. Larger sets are filtered by a join.
_PUSHED_TERMS = 5_000
_FILES_PER_TASK = 4


class ArticleIndex(NamedTuple):
    """The postings and lexicon tables of an article index.

    `postings` holds the `positions` of each `term` in each document, keyed by `TEXT`.
    `lexicon` holds each term's `shard` and document frequency, `n_texts`.
    """

    postings: DataFrame
    lexicon: DataFrame

    def lookup(self, terms: DataFrame) -> DataFrame:
        """Return the postings for `terms`, a materialized table with `term` and `shard` columns.

        The result may include other terms, so the caller must filter it with a join.
        """
        term_rows = terms.select("term", "shard").distinct().take(_PUSHED_TERMS + 1)
        if len(term_rows) > _PUSHED_TERMS:
            return self.postings.filter(
                col("shard").isin(list(iter_distinct_values(terms, "shard")))
            )
        # A SQL IN list needs only one JVM call. Terms contain no quotes or backslashes to escape.
        shards_sql = ", ".join({str(row.shard) for row in term_rows} or ["NULL"])
        terms_sql = ", ".join([f"'{row.term}'" for row in term_rows] or ["NULL"])
        return self.postings.filter(
            f"shard IN ({shards_sql}) AND term IN ({terms_sql})"
        )


def open_index(spark: SparkSession, path: str) -> ArticleIndex:
    """Open the index at `path`, raising `FileNotFoundError` if it is missing or incomplete."""
    if not _is_complete(spark, path):
        raise FileNotFoundError(f"{path} holds no complete article index")
    schema = spark.read.parquet(f"{path}/layout").schema
    segments = _list_segments(spark, path)
    postings = (
        spark.read.schema(schema).parquet(f"{segment}/postings") for segment in segments
    )
    lexicon = spark.read.parquet(*(f"{segment}/lexicon" for segment in segments))
    if len(segments) > 1:
        lexicon = lexicon.groupBy("term", "shard").agg(
            F.sum("n_texts").alias("n_texts")
        )
    return ArticleIndex(reduce(DataFrame.unionByName, postings), lexicon)


def index_articles(
    articles: DataFrame, path: str, refresh: bool = False
) -> ArticleIndex:
    """Return the index at `path`, building it only on `refresh` or if it is missing or incomplete.

    Rows are deduplicated, and documents with null text or no tokens are skipped. Each shard is
    salted by document and written by several tasks, so a term that appears in every article
    does not cause skew.
    """
    spark = articles.sparkSession
    if not refresh and _is_complete(spark, path):
        return open_index(spark, path)
    return _write_segment(
        articles, path, math.isqrt(_FILES_PER_TASK * get_parallelism(spark))
    )


def add_articles(articles: DataFrame, path: str) -> ArticleIndex:
    """Append unindexed documents as a new segment, creating the index at `path` if needed.

    Existing data is never rewritten and a segment is visible only once complete, so a failed batch
    is safe to retry. Each segment adds a scan to every search; a refresh rebuilds the index as a
    single segment. Concurrent writers are not supported.
    """
    spark = articles.sparkSession
    if not _is_complete(spark, path):
        return index_articles(articles, path)
    indexed_docs = spark.read.parquet(
        *(
            _get_or_create_texts_table(spark, segment)
            for segment in _list_segments(spark, path)
        )
    )
    incoming_docs = _with_version(articles).withColumn("text", struct(*TEXT))
    unindexed_docs = incoming_docs.join(
        indexed_docs.select(struct(*TEXT).alias("text")), "text", "left_anti"
    )
    new_docs = materialize(
        unindexed_docs.drop("text").filter(as_phrase("doc_text") != "")
    )
    if not new_docs.isEmpty():
        build_id, n_shards = _get_latest_build(spark, path)
        _write_segment(
            new_docs, f"{path}/additions/{build_id}/{uuid.uuid4().hex}", n_shards
        )
    return open_index(spark, path)


def _is_complete(spark: SparkSession, segment: str) -> bool:
    return Folder(spark, f"{segment}/postings").has(_COMPLETE)


def _get_latest_build(spark: SparkSession, path: str) -> tuple[str, int]:
    """Return the latest full build's ID and the shard count that appended segments must use."""
    marker = next(
        name
        for name in Folder(spark, path).names("postings")
        if name.startswith(_BUILD)
    )
    build_id, n_shards = marker.removeprefix(_BUILD).split("_")
    return build_id, int(n_shards)


def _list_segments(spark: SparkSession, path: str) -> list[str]:
    """List the paths of the latest full build and its completed incremental segments."""
    additions_dir = f"{path}/additions/{_get_latest_build(spark, path)[0]}"
    added_segments = (
        f"{additions_dir}/{name}" for name in Folder(spark, additions_dir).names(".")
    )
    return [
        path,
        *(segment for segment in added_segments if _is_complete(spark, segment)),
    ]


def _get_or_create_texts_table(spark: SparkSession, segment: str) -> str:
    """Return the path of a segment's document key table, built lazily from position 0 postings."""
    relative_path = f"texts/{_get_latest_build(spark, segment)[0]}"
    if not (table_dir := Folder(spark, f"{segment}/{relative_path}")).has(_COMPLETE):
        schema = spark.read.parquet(f"{segment}/layout").schema
        postings = spark.read.schema(schema).parquet(f"{segment}/postings")
        write_table(
            postings.filter("positions[0] = 0").select(TEXT),
            f"{segment}/{relative_path}",
        )
        table_dir.touch(_COMPLETE)
    return f"{segment}/{relative_path}"


def _write_segment(articles: DataFrame, path: str, n_shards: int) -> ArticleIndex:
    # Use as many salt buckets as shards, with a file per (shard, salt) combination.
    n_buckets = lit(n_shards)
    shard, salt = (
        pmod(xxhash64(*key), n_buckets).cast("int") for key in (["term"], TEXT)
    )
    partitioned_postings = (
        _build_postings(articles).withColumn("shard", shard).repartition("shard", salt)
    )
    sorted_postings = partitioned_postings.sortWithinPartitions(
        "shard", "term", "doc_id"
    )
    postings = write_table(sorted_postings, f"{path}/postings", ["shard"])
    doc_frequencies = postings.groupBy("term", "shard").agg(count("*").alias("n_texts"))
    lexicon = write_table(doc_frequencies, f"{path}/lexicon")
    # Store the schema separately, since an empty index has no shard files to infer it from.
    write_table(postings.limit(0), f"{path}/layout")
    postings_dir = Folder(articles.sparkSession, f"{path}/postings")
    postings_dir.touch(f"{_BUILD}{uuid.uuid4().hex}_{n_shards}")
    postings_dir.touch(_COMPLETE)
    return ArticleIndex(postings, lexicon)


def _with_version(articles: DataFrame) -> DataFrame:
    return articles.withColumn("version", xxhash64("doc_text"))


def _build_postings(articles: DataFrame) -> DataFrame:
    """Build postings, shuffling once to deduplicate documents and grouping terms within partitions."""
    return (
        _with_version(articles)
        .filter("doc_text IS NOT NULL")
        .groupBy(TEXT)
        .agg(split(as_phrase(first("doc_text")), " ").alias("words"))
        .select(*TEXT, posexplode_outer("words").alias("position", "term"))
        .filter("term <> ''")
        .groupBy(*TEXT, "term")
        .agg(sort_array(collect_list("position")).alias("positions"))
    )
