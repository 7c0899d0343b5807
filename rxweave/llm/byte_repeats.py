"""Exact byte-level substring deduplication using blockwise suffix arrays.

A suffix array of the whole corpus would not fit in memory, but equal substrings only need to be in
the same shard. Each substring is therefore partitioned by its minimizer, the minimum hash of its
shorter substrings. Adjacent substrings usually share a minimizer and are shuffled together as a
passage. Each shard of passages then builds its suffix array one bucket at a time and compares
adjacent suffixes.

Passages are counted before any text is shuffled: identical passages are sorted once with their
copy count, and passages whose minimizer occurs nowhere else are skipped. If a skewed minimizer's
distinct passages exceed the shard size, they are repartitioned using wider minimizers.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    expr,
    first,
    greatest,
    inline,
    lit,
    sequence,
    struct,
    substring,
    transform,
    when,
)
from xxhash import xxh3_128_digest

from rxweave.llm import arrays
from rxweave.llm.corpus import (
    KEY,
    Corpus,
    hash_bucket,
    let,
    map_chunks,
    self_cleaning,
    text_or_empty,
)
from rxweave.llm.spans import find_span_gaps, merge_spans, with_removed_spans
from rxweave.llm.suffixes import BlockwiseSorter, sliding_byte_windows
from rxweave.operators.groups import per_group
from rxweave.runtime import materialize

# The two halves of a passage's 128-bit hash.
_DIGEST_COLUMNS = ["digest_low", "digest_high"]
_PASSAGE_SCHEMA = (
    "doc_id BIGINT, text_hash BIGINT, copies BIGINT, offset INT, size INT, minimizer BIGINT,"
    " periodic BOOLEAN, digest_low BIGINT, digest_high BIGINT"
)
_SPAN_SCHEMA = "digest_low BIGINT, digest_high BIGINT, start INT, end INT"

# In UTF-8, a character's leading byte is followed by up to three bytes in this range.
_CONTINUATION_BYTE_RANGE = b"\x80", b"\xbf"

# Hashing uses eight bytes per input byte and is fastest when the hashes fit in the CPU cache.
_HASH_CHUNK_BYTES = 1 << 17


@self_cleaning
def find_duplicate_bytes(
    docs: DataFrame, length: int = 400, *, shard_bytes: int = 2 << 20
) -> DataFrame:
    """Return the maximal byte spans covered by duplicate substrings of `length` bytes.

    Each span is a range `[start, end)` in the UTF-8 text of a document (`doc_id`, `text_hash`).
    All occurrences are reported, including the first and those that overlap or share a document.
    Substrings never cross document boundaries. Duplicate rows count as separate occurrences. Other
    edge cases follow the package docstring, and `shard_bytes` does not affect the result.
    """
    if length < 1:
        raise ValueError("a string must hold at least one byte")
    texts = Corpus.of(docs).documents.withColumn("text", col("text").cast("binary"))
    widths = sorted({(length + 2) // 3, length - length // 25, length})
    return merge_spans(_find_duplicate_spans(texts, length, widths, shard_bytes))


def remove_duplicate_bytes(docs: DataFrame, length: int = 400, **options) -> DataFrame:
    """Remove the spans found by `find_duplicate_bytes` from each `text`, keeping all rows.

    Adds `removed_spans`, `n_removed` and the exact `kept_bytes`. If a span splits a multi-byte
    character, the whole character is removed from `text`. Null text stays null.
    """
    with_spans = with_removed_spans(docs, find_duplicate_bytes(docs, length, **options))

    def concat_retained(slice_fn: Callable[[Column, Column, Column], Column]) -> Column:
        def extract_segments(raw: Column) -> Column:
            gaps = find_span_gaps(col("removed_spans"), F.length(raw))
            return transform(gaps, lambda gap: slice_fn(raw, gap.start, gap.end))

        return array_join(
            let(text_or_empty().cast("binary"), extract_segments).cast("array<string>"),
            "",
        )

    deduplicated_text = when(
        col("n_removed") > 0, concat_retained(_slice_at_char_boundaries)
    )
    with_spans = with_spans.withColumn(
        "kept_bytes", concat_retained(_slice_bytes).cast("binary")
    )
    return with_spans.withColumn("text", coalesce(deduplicated_text, "text"))


def _slice_bytes(raw: Column, start: Column, end: Column) -> Column:
    return substring(raw, start + 1, end - start)


def _slice_at_char_boundaries(raw: Column, start: Column, end: Column) -> Column:
    def is_boundary(offset: Column) -> Column:
        return ~_slice_bytes(raw, offset, offset + 1).between(
            *map(lit, _CONTINUATION_BYTE_RANGE)
        )

    aligned_start = array_min(F.filter(sequence(start, start + 3), is_boundary))
    aligned_end = array_max(F.filter(sequence(end - 3, end), is_boundary))
    return _slice_bytes(raw, aligned_start, greatest(aligned_start, aligned_end))


def _find_duplicate_spans(
    texts: DataFrame, length: int, widths: list[int], shard_bytes: int
) -> DataFrame:
    """Find duplicate spans in `texts`, partitioning by minimizers of `widths[0]` bytes."""
    width, *remaining_widths = widths
    split_fn = partial(_split_passages, length, width)
    occurrences = materialize(
        map_chunks(texts, split_fn, _PASSAGE_SCHEMA, _HASH_CHUNK_BYTES)
    )
    is_repeated = expr("sum(copies) > 1 OR any(periodic) AS recurs")
    repeated_minimizers = materialize(
        occurrences.groupBy("minimizer").agg(is_repeated).filter("recurs")
    )
    occurrences = materialize(
        occurrences.join(repeated_minimizers, "minimizer", "left_semi")
    )

    # Any occurrence of a passage can be used to fetch its bytes.
    location_exprs = [first(name).alias(name) for name in (*KEY, "offset")]
    distinct_passages = materialize(
        occurrences.groupBy(*_DIGEST_COLUMNS, "minimizer", "size").agg(
            expr("sum(copies) copies"), *location_exprs
        )
    )
    minimizer_sizes = distinct_passages.groupBy("minimizer").agg(
        F.sum("size").alias("load")
    )
    total_bytes, max_bytes = minimizer_sizes.agg(F.sum("load"), F.max("load")).first()
    passages = _with_passage_text(distinct_passages, texts)

    spans = texts.sparkSession.createDataFrame([], _SPAN_SCHEMA).limit(0)
    if remaining_widths and (max_bytes or 0) > shard_bytes:
        skewed_minimizers = materialize(minimizer_sizes.filter(f"load > {shard_bytes}"))
        passages = materialize(passages.join(skewed_minimizers, "minimizer", "left"))
        skewed_passages = passages.filter("load IS NOT NULL").select(
            *_DIGEST_COLUMNS, "text", "copies"
        )
        spans = _find_duplicate_spans(
            skewed_passages.toDF(*KEY, "text", "copies"),
            length,
            remaining_widths,
            shard_bytes,
        )
        passages = passages.filter("load IS NULL")
    shard_id = hash_bucket((total_bytes or 0) // shard_bytes + 1, "minimizer").alias(
        "shard"
    )
    shards = passages.select(*_DIGEST_COLUMNS, "text", "copies", shard_id)
    shard_spans = per_group(
        shards, ["shard"], partial(_compare_suffixes, length), _SPAN_SCHEMA
    )
    spans = shard_spans.drop("shard").union(spans)
    return occurrences.join(materialize(spans), _DIGEST_COLUMNS).selectExpr(
        *KEY, "offset + start AS start", "offset + end AS end"
    )


def _with_passage_text(passages: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each passage's `text`, shuffling each document once regardless of its passage count."""
    passage_list = collect_list(
        struct(*_DIGEST_COLUMNS, "minimizer", "copies", "offset", "size")
    )
    passages_by_doc = passages.groupBy(struct(*KEY).alias("document")).agg(
        passage_list.alias("wanted")
    )
    joined = texts.select(struct(*KEY).alias("document"), "text").join(
        passages_by_doc, "document"
    )

    def extract_passages(text: Column) -> Column:
        def add_text(passage: Column) -> Column:
            return passage.withField(
                "text", substring(text, passage.offset + 1, passage.size)
            )

        return transform("wanted", add_text)

    return joined.select(inline(let(col("text"), extract_passages)))


def _split_passages(length: int, width: int, chunk: pa.RecordBatch) -> dict:
    """Group up to `length` consecutive substrings with the same minimizer into each passage.

    A passage is flagged `periodic` if it may contain the same substring twice, which requires its
    minimizer to occur twice within it.
    """
    data, offsets = arrays.get_bytes_and_offsets(chunk["text"])
    hashes = arrays.rolling_hashes(data, width)
    minimizers = arrays.rolling_min(hashes, length - width + 1)
    start_limits = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    boundaries = np.sort(
        np.concatenate(
            [
                np.flatnonzero(arrays.mark_group_starts(minimizers)),
                offsets,
                start_limits,
            ]
        )
    )
    starts = boundaries[:-1]
    run_lengths = np.diff(boundaries)
    passages_per_run = -(-run_lengths // length)
    ends = np.repeat(boundaries[1:], passages_per_run)
    starts = (
        np.repeat(starts, passages_per_run)
        + arrays.concat_ranges(0, passages_per_run) * length
    )
    doc_indices = arrays.find_sequence_indices(offsets, starts)
    in_bounds = starts < start_limits[doc_indices]
    starts, doc_indices = starts[in_bounds], doc_indices[in_bounds]
    ends = np.minimum(ends[in_bounds], starts + length) + length - 1

    raw = data.data
    boundaries = zip(starts.tolist(), ends.tolist(), strict=True)
    digests = np.frombuffer(
        b"".join([xxh3_128_digest(raw[start:end]) for start, end in boundaries]),
        np.int64,
    )
    return {
        **{name: chunk[name].take(doc_indices) for name in (*KEY, "copies")},
        "offset": starts - offsets[doc_indices],
        "size": ends - starts,
        "minimizer": minimizers[starts].view(np.int64),
        "periodic": _is_repeated_minimizer(minimizers[starts], hashes),
        "digest_low": digests[::2],
        "digest_high": digests[1::2],
    }


def _is_repeated_minimizer(minimizers: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    candidates = np.sort(hashes[hashes <= minimizers.max(initial=0)])
    return (
        np.searchsorted(candidates, minimizers, side="right")
        - np.searchsorted(candidates, minimizers)
        > 1
    )


def _compare_suffixes(length: int, passages: pa.Table) -> dict:
    """Return the duplicate spans in a shard of passages.

    A suffix marks a duplicate if it shares its first `length` bytes with an adjacent suffix in
    sorted order, or if its passage has multiple copies.
    """
    data, offsets = arrays.get_bytes_and_offsets(passages["text"])
    suffixes = arrays.window_starts(offsets, length)
    windows = sliding_byte_windows(data, length)
    is_duplicate = np.repeat(passages["copies"].to_numpy() > 1, np.diff(offsets))
    sorted_suffixes = suffixes[:0]
    for bucket in BlockwiseSorter(data).buckets(suffixes):
        sorted_suffixes = np.concatenate([sorted_suffixes[-1:], bucket])
        matches = np.flatnonzero(~arrays.mark_group_starts(windows[sorted_suffixes]))
        is_duplicate[sorted_suffixes[matches]] = is_duplicate[
            sorted_suffixes[matches - 1]
        ] = True

    starts = suffixes[is_duplicate[suffixes]]
    passage_indices = arrays.find_sequence_indices(offsets, starts)
    run_starts, run_lengths = arrays.runs(
        arrays.mark_group_starts(passage_indices, starts - np.arange(len(starts)))
    )
    span_starts = starts[run_starts] - offsets[passage_indices[run_starts]]
    digests = {
        name: passages[name].take(passage_indices[run_starts])
        for name in _DIGEST_COLUMNS
    }
    return {
        **digests,
        "start": span_starts,
        "end": span_starts + run_lengths - 1 + length,
    }
