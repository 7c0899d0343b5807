"""Detect benchmark contamination in training documents using per-shard suffix arrays.

Each task builds a word-level suffix array for each shard it reads and binary-searches it for every
suffix of every benchmark item. The corpus is scanned once and its text is not shuffled. The
benchmark is split by size into blocks in shared storage, and a task loads one block at a time.

Words are runs of ASCII letters, digits and non-ASCII characters. Only ASCII letters are lowercased.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    expr,
    min_by,
    octet_length,
    sort_array,
    struct,
)

from rxweave.llm import arrays
from rxweave.llm.corpus import (
    KEY,
    SHARD_BYTES,
    select_keyed_texts,
    map_chunks,
    self_cleaning,
    join_results,
    anti_join_by_key,
)
from rxweave.llm.spans import SPANS_TYPE
from rxweave.llm.suffixes import find_match_ranges, rank_suffixes
from rxweave.llm.words import ALPHANUMERIC_TABLE, TokenizedTexts, split_words
from rxweave.runtime import materialize, new_scratch_path
from rxweave.sources.filesystem import Folder, resolve_arrow_filesystem

BLOCK_BYTES = 8 << 20


@self_cleaning
def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: float = 5,
    *,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Compute the benchmark overlap of each document, keyed by (`doc_id`, `text_hash`).

    `benchmark` must have `item_id` and `text` columns. A match is at least `window` consecutive
    words of an item, or all words of a shorter item. `matches` holds the maximal matches as word
    spans, which together cover `n_hit` of the `n_words`. `item_ids` lists the matched items. A
    document is `contaminated` if it has matches covering at least `min_percent` of its words.

    Items without words never match. Items that share an ID are listed once, and items with a null
    ID count toward `n_hit` but are not listed. See the package documentation for document edge cases.
    """
    if window < 1:
        raise ValueError("a window must hold at least one word")
    schema = (
        f"doc_id BIGINT, text_hash BIGINT, n_words BIGINT, matches {SPANS_TYPE},"
        f" item_ids ARRAY<{_get_item_id_type(benchmark)}>, n_hit BIGINT"
    )
    search_fn = partial(_find_document_overlaps, window)
    return (
        _search_shards(docs, benchmark, search_fn, schema, shard_bytes, block_bytes)
        .withColumn("item_ids", sort_array(array_distinct(array_compact("item_ids"))))
        .distinct()
        .selectExpr(
            "*", f"n_hit > 0 AND 100 * n_hit >= {min_percent} * n_words AS contaminated"
        )
    )


def mark_contamination(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Add the output columns of `find_overlaps` to every row."""
    return join_results(docs, find_overlaps(docs, benchmark, **options))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop rows that `find_overlaps` flags as contaminated, leaving the columns unchanged."""
    return anti_join_by_key(
        docs, find_overlaps(docs, benchmark, **options).filter("contaminated")
    )


@self_cleaning
def longest_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = 5,
    *,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each item's longest verbatim match, if it has at least `min_words` words.

    A match spans `length` words, from word offset `item_start` in the item and `doc_start` in
    document `doc_id`. Ties are broken by earliest position in the item, then in the corpus.
    """
    schema = (
        f"item_id {_get_item_id_type(benchmark)}, length INT, item_start INT,"
        " doc_id BIGINT, text_hash BIGINT, doc_start INT"
    )
    search_fn = partial(_find_item_matches, min_words)
    matches = _search_shards(
        docs, benchmark, search_fn, schema, shard_bytes, block_bytes
    )
    sort_key = expr(
        "struct(-length, item_start, doc_id IS NULL, doc_id, text_hash, doc_start)"
    )
    best_match = min_by(struct("length", "item_start", "doc_id", "doc_start"), sort_key)
    return (
        matches.groupBy("item_id")
        .agg(best_match.alias("best"))
        .select("item_id", "best.*")
    )


class _ShardIndex:
    """Word-level suffix array of a shard. Each document ends with a unique sentinel."""

    def __init__(self, shard: pa.RecordBatch):
        self.documents = shard.sort_by([(name, "ascending") for name in KEY])
        words = split_words(self.documents["text"], ALPHANUMERIC_TABLE)
        self._vocabulary = words.vocabulary
        sentinels = len(words.vocabulary) + np.arange(len(shard))
        self._text = np.insert(words.codes, words.bounds[1:], sentinels)
        self.bounds = words.bounds + np.arange(len(shard) + 1)
        self.order, _ = rank_suffixes(self._text)

    def search(
        self, items: TokenizedTexts
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Run `find_match_ranges` for every suffix of every item."""
        codes = pc.index_in(items.vocabulary, self._vocabulary).fill_null(-1).to_numpy()
        suffix_lengths = np.repeat(items.bounds[1:], np.diff(items.bounds)) - np.arange(
            len(items.codes)
        )
        return find_match_ranges(
            self._text, self.order, codes[items.codes], suffix_lengths
        )


class _BenchmarkBlocks:
    """Benchmark block reader. Caches the latest block, so a one-block benchmark is read once per task."""

    def __init__(self, uris: list[str]):
        self._addresses, self._kept = uris, {}

    def __iter__(self) -> Iterator[tuple[pa.Array, TokenizedTexts]]:
        """Yield the item IDs and tokenized texts of each block."""
        for uri in self._addresses:
            if uri not in self._kept:
                filesystem, path = resolve_arrow_filesystem(uri)
                with filesystem.open_input_file(path) as source:
                    block = pq.ParquetFile(source).read(use_threads=False)
                words = split_words(block["text"], ALPHANUMERIC_TABLE)
                self._kept = {uri: (block["item_id"].combine_chunks(), words)}
            yield self._kept[uri]


def _get_item_id_type(benchmark: DataFrame) -> str:
    return benchmark.select("item_id").dtypes[0][1]


def _search_shards(
    docs: DataFrame,
    benchmark: DataFrame,
    search_fn: Callable[[_BenchmarkBlocks, pa.RecordBatch], dict],
    schema: str,
    shard_bytes: int,
    block_bytes: int,
) -> DataFrame:
    """Write the benchmark in blocks and run `search_fn` on each document shard against all blocks."""
    spark = docs.sparkSession
    items = materialize(
        benchmark.select("item_id", "text").filter("text IS NOT NULL").distinct()
    )
    n_blocks = (
        items.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // block_bytes + 1
    path = new_scratch_path(spark, "benchmark")
    items.repartition(n_blocks).write.parquet(path)
    folder = Folder(spark, path)
    block_uris = [
        f"{folder.address()}/{name}"
        for name in folder.names(".")
        if name[:5] == "part-"
    ]
    return map_chunks(
        select_keyed_texts(docs),
        partial(search_fn, _BenchmarkBlocks(block_uris)),
        schema,
        shard_bytes,
    )


def _mark_matches(
    index: _ShardIndex, items: TokenizedTexts, window: int, match_lengths: np.ndarray
) -> tuple:
    """Record the longest match starting at each word in `match_lengths`; return (document, item) indices."""
    item_lengths = np.diff(items.bounds)
    item_idx = np.repeat(np.arange(len(item_lengths)), item_lengths)
    min_lengths = np.minimum(item_lengths, window)[item_idx]
    pairs = [np.zeros(0, np.int64)]
    for length, suffix_idx, low, high in index.search(items):
        # Ranges for one match length are identical or disjoint, so deduplicate them by lower bound.
        qualifying = np.flatnonzero(min_lengths[suffix_idx] <= length)
        distinct = qualifying[np.unique(low[qualifying], return_index=True)[1]]
        starts = index.order[
            arrays.concat_ranges(low[distinct], (high - low)[distinct])
        ]
        match_lengths[starts] = np.maximum(match_lengths[starts], length)

        at_threshold = np.flatnonzero(min_lengths[suffix_idx] == length)
        distinct = at_threshold[
            np.unique(
                (low << 32 | item_idx[suffix_idx])[at_threshold], return_index=True
            )[1]
        ]
        counts = (high - low)[distinct]
        doc_idx = arrays.find_sequence_indices(
            index.bounds, index.order[arrays.concat_ranges(low[distinct], counts)]
        )
        pairs.append(
            np.unique(doc_idx << 32 | np.repeat(item_idx[suffix_idx[distinct]], counts))
        )
    return np.divmod(np.unique(np.concatenate(pairs)), 1 << 32)


def _find_document_overlaps(
    window: int, blocks: _BenchmarkBlocks, shard: pa.RecordBatch
) -> dict:
    index = _ShardIndex(shard)
    match_lengths = np.zeros(len(index.order), np.int64)
    pairs = []
    for item_ids, items in blocks:
        doc_idx, item_idx = _mark_matches(index, items, window, match_lengths)
        pairs.append(pa.table({"text": doc_idx, "item_id": item_ids.take(item_idx)}))
    matched_items = pa.concat_tables(pairs).sort_by("text")
    item_offsets = np.searchsorted(
        matched_items["text"].to_numpy(), np.arange(len(shard) + 1)
    )

    starts = np.flatnonzero(match_lengths)
    ends = starts + match_lengths[starts]
    is_maximal = arrays.mark_group_starts(np.maximum.accumulate(ends))
    starts = starts[is_maximal]
    ends = ends[is_maximal]
    doc_offsets = index.bounds[arrays.find_sequence_indices(index.bounds, starts)]
    matches = pa.StructArray.from_arrays(
        [starts - doc_offsets, ends - doc_offsets], ["start", "end"]
    )
    match_offsets = np.searchsorted(starts, index.bounds)
    # Count only words past the end of the previous match to avoid double-counting overlaps.
    new_word_counts = np.minimum(ends - starts, np.diff(ends, prepend=0))
    return {
        **{name: index.documents[name] for name in KEY},
        "n_words": np.diff(index.bounds) - 1,
        "matches": arrays.to_list_array(matches, match_offsets),
        "item_ids": arrays.to_list_array(
            matched_items["item_id"].combine_chunks(), item_offsets
        ),
        "n_hit": np.diff(arrays.lengths_to_offsets(new_word_counts)[match_offsets]),
    }


def _find_item_matches(
    min_words: int, blocks: _BenchmarkBlocks, shard: pa.RecordBatch
) -> dict:
    index = _ShardIndex(shard)
    matches = pa.concat_tables(
        _find_longest_block_matches(index, min_words, *block) for block in blocks
    )
    return dict(zip(matches.column_names, matches.columns, strict=True))


def _find_longest_block_matches(
    index: _ShardIndex, min_words: int, item_ids: pa.Array, items: TokenizedTexts
) -> pa.Table:
    best_matches = np.zeros((4, len(item_ids)), np.int64)
    for length, suffix_idx, low, high in index.search(items):
        item_idx, first_idx = np.unique(
            arrays.find_sequence_indices(items.bounds, suffix_idx), return_index=True
        )
        best_matches[:, item_idx] = (
            np.full_like(item_idx, length),
            suffix_idx[first_idx],
            low[first_idx],
            high[first_idx],
        )
    item_idx = np.flatnonzero(best_matches[0] >= max(min_words, 1))
    length, suffix_idx, low, high = best_matches[:, item_idx]
    starts = np.array(
        [index.order[lo:hi].min() for lo, hi in zip(low, high, strict=True)], np.int64
    )
    doc_idx = arrays.find_sequence_indices(index.bounds, starts)
    return pa.table(
        {
            "item_id": item_ids.take(item_idx),
            "length": length,
            "item_start": suffix_idx - items.bounds[item_idx],
            **{name: index.documents[name].take(doc_idx) for name in KEY},
            "doc_start": starts - index.bounds[doc_idx],
        }
    )
