"""Detection of repeated word sequences using fixed-size blocks as anchors.

Every text is indexed as non-overlapping blocks of half a window, so the first occurrence of any
window contains a whole block. Probing that index at every word therefore finds every repeat. Hits
are then extended by comparing the actual words, so hashes only select candidates.

1. Document shards send their blocks and probes, counted and packed, to the index buckets.
2. Each bucket tells the shards which of their probes hit a block that occurs more than once.
3. Each shard extracts the passage around every hit and deduplicates the passages locally.
4. The passages of a block are grouped and extended together, avoiding pairwise comparisons.
5. Consecutive matches are merged into maximal repeats.

The shards are materialized once and never reshuffled. Probes and responses are routed through the
relays of `rxweave.llm.routing`, so that their row count grows linearly with the corpus.
"""

from functools import partial, reduce
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    flatten,
    lit,
    regexp_extract_all,
    sequence,
    size,
    transform,
    when,
)

from rxweave.llm import arrays
from rxweave.llm.corpus import (
    KEY,
    SHARD_BYTES,
    Corpus,
    ddl_to_arrow_schema,
    hash_bucket,
    let,
    self_cleaning,
)
from rxweave.llm.routing import FAN_OUT, PACKETS, RoutingNetwork, Records
from rxweave.llm.spans import find_span_gaps, merge_spans, with_removed_spans
from rxweave.llm.words import (
    WHITESPACE_CHARS,
    WORD_PATTERN,
    TokenizedTexts,
    split_words,
)
from rxweave.operators.groups import per_group
from rxweave.runtime import materialize
from rxweave.sources.buckets import BucketSpec, materialize_in_buckets

_TASK_BYTES = 32 << 20

_MATCH_SCHEMA = (
    "doc_id BIGINT, text_hash BIGINT, start INT, end INT,"
    " source_id BIGINT, source_hash BIGINT, source_start INT"
)
# Holds a shard's passages and its locally resolved matches, which have a null passage.
_MATCH_AND_PASSAGE_SCHEMA = f"{_MATCH_SCHEMA}, bucket INT, lead INT, passage BINARY"

_NO_HIT = np.iinfo(np.uint64).max


class _IndexConfig(NamedTuple):
    window: int
    buckets: int
    crowd: int
    fan_out: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    @property
    def network(self) -> RoutingNetwork:
        return RoutingNetwork(self.buckets, self.fan_out)


@self_cleaning
def find_repeats(
    docs: DataFrame,
    window: int = 20,
    *,
    shard_bytes: int = SHARD_BYTES,
    crowd: int = 20_000,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Find every sequence of `window` or more words that duplicates one starting earlier.

    Words `start` up to `end` of a document (`doc_id`, `text_hash`) equal those from `source_start`
    of the same or an earlier document (`source_id`, `source_hash`). A repeat extends as long as its
    windows share that source, and the repeats cover every repeated window. Words are delimited by
    ASCII whitespace. See the package docstring for how irregular rows are handled.

    `crowd` is the skew threshold: a block with more hits is extended across many tasks, one window
    at a time. `crowd`, `shard_bytes` and `fan_out` do not affect which words are covered.
    """
    if window < 1:
        raise ValueError("a window must hold at least one word")
    if fan_out < 2:
        raise ValueError("a relay must reach at least two places")
    corpus = Corpus.of(docs)
    layout = _IndexConfig(window, corpus.parts(shard_bytes), crowd, fan_out)
    sharded_docs = corpus.documents.select(
        *KEY, "text", hash_bucket(layout.buckets, *KEY).alias("shard")
    )
    bucket_spec = BucketSpec(["shard"], corpus.tasks(_TASK_BYTES))
    shards = materialize_in_buckets(
        sharded_docs.repartition(bucket_spec.count, "shard"), bucket_spec
    )
    probes = per_group(
        shards, ["shard"], partial(_build_probe_records, layout), PACKETS
    )
    lookups = layout.network.deliver(probes, "shard", "bucket")
    responses = per_group(
        lookups, ["bucket"], partial(_resolve_probes, layout), PACKETS
    )
    hits = materialize(layout.network.deliver(responses, "bucket", "shard"))

    arrow_schema = ddl_to_arrow_schema(_MATCH_AND_PASSAGE_SCHEMA)
    with_hits = shards.groupBy("shard").cogroup(hits.groupBy("shard"))
    shard_results = materialize(
        with_hits.applyInArrow(
            lambda shard, shard_hits: _extract_passages(
                layout, shard, shard_hits, arrow_schema
            ),
            _MATCH_AND_PASSAGE_SCHEMA,
        )
    )
    passages = shard_results.filter("passage IS NOT NULL")
    passages = passages.select(*KEY, "start", "bucket", "lead", "passage")
    extended = per_group(
        passages, ["bucket"], partial(_extend_hits, layout), _MATCH_SCHEMA
    ).drop("bucket")
    matches = extended.unionByName(
        shard_results.filter("bucket IS NULL").select(extended.columns)
    )

    alignment_keys = ["source_id", "source_hash", "shift"]
    repeats = merge_spans(
        matches.selectExpr("*", "source_start - start AS shift"), alignment_keys
    )
    return repeats.selectExpr("*", "start + shift AS source_start").select(
        matches.columns
    )


def remove_repeats(docs: DataFrame, window: int = 20, **options) -> DataFrame:
    """Remove the spans found by `find_repeats` from each `text`, keeping first occurrences.

    Adds `removed_spans`, as word offsets into the original text, and `n_removed`. Remaining words
    keep their leading whitespace. Null texts and texts without repeats are unchanged, and no rows
    are dropped.
    """
    with_spans = with_removed_spans(docs, find_repeats(docs, window, **options))

    def join_remaining_words(words: Column) -> Column:
        gaps = find_span_gaps(col("removed_spans"), size(words))
        indices = flatten(transform(gaps, lambda gap: sequence(gap.start, gap.end - 1)))
        return array_join(transform(indices, lambda index: words[index]), "")

    spaced_words = regexp_extract_all(
        "text", lit(rf"\G[{WHITESPACE_CHARS}]*+{WORD_PATTERN}"), 0
    )
    deduplicated_text = when(
        col("n_removed") > 0, let(spaced_words, join_remaining_words)
    )
    return with_spans.withColumn("text", coalesce(deduplicated_text, "text"))


def _compute_rolling_keys(
    words: TokenizedTexts, hashes: np.ndarray, width: int, n_buckets: int
) -> tuple:
    """Return the start and key of each n-gram of `width` words.

    A key has the bucket in its high bits and a hash in its low 32 bits.
    """
    starts = arrays.window_starts(words.bounds, width)
    return starts, arrays.rolling_hashes(hashes, width)[starts] % np.uint64(
        n_buckets << 32
    )


def _build_probe_records(layout: _IndexConfig, shard: pa.Table) -> dict:
    """Emit a record per distinct probe. Its value is twice its count, plus 1 if also a block."""
    words = split_words(shard["text"])
    starts, keys = _compute_rolling_keys(
        words, words.hashes(), layout.block, layout.buckets
    )
    word_offsets = arrays.concat_ranges(0, np.diff(words.bounds))[starts]
    probes, counts = np.unique(keys, return_counts=True)
    values = 2 * counts
    values[
        np.searchsorted(probes, np.sort(keys[word_offsets % layout.block == 0]))
    ] |= 1
    sender = np.full(len(probes), shard["shard"][0].as_py())
    return layout.network.send(Records(probes >> 32, sender, probes, values))


def _resolve_probes(layout: _IndexConfig, lookups: pa.Table) -> dict:
    """Emit a record per probe that hits a repeated block. Its value flags skewed blocks."""
    probes = Records.of(lookups)
    hits, block_idx = arrays.lookup_sorted(
        np.sort(probes.key[probes.value % 2 == 1]), probes.key
    )
    totals = np.bincount(block_idx, probes.value[hits] // 2)[block_idx]
    # Every block matches itself once, so a repeat needs more than one hit.
    hits = hits[totals > 1]
    totals = totals[totals > 1]
    sender = np.full(len(hits), lookups["bucket"][0].as_py())
    responses = Records(
        probes.sender[hits], sender, probes.key[hits], totals > layout.crowd
    )
    return layout.network.send(responses)


def _assign_window_anchors(
    layout: _IndexConfig, words: TokenizedTexts, shard_hits: pa.Table
) -> tuple:
    """Return the start, end, anchor and bucket of each run of windows extended from the same hit.

    A window with several hits uses the one with the smallest key. That choice depends only on its
    words, so all its occurrences are grouped under the same block.
    """
    hits = Records.of(shard_hits)
    hit_keys = hits.sender.astype(np.uint64) << 32 | hits.key
    sort_order = np.argsort(hit_keys)
    hashes = words.hashes()
    starts, keys = _compute_rolling_keys(words, hashes, layout.block, layout.buckets)
    matched_idx, sorted_idx = arrays.lookup_sorted(hit_keys[sort_order], keys)

    priority = np.full(len(hashes), _NO_HIT)
    priority[starts[matched_idx]] = keys[matched_idx] << 32 | np.arange(
        len(matched_idx), dtype=np.uint64
    )
    windows, window_keys = _compute_rolling_keys(
        words, hashes, layout.window, layout.buckets
    )
    min_priority = arrays.rolling_min(priority, layout.block)[windows]
    has_anchor = min_priority != _NO_HIT
    windows = windows[has_anchor]
    hit_idx = min_priority[has_anchor].astype(np.uint32)

    is_skewed = hits.value[sort_order[sorted_idx[hit_idx]]] == 1
    bucket = (
        np.where(is_skewed, window_keys[has_anchor], keys[matched_idx[hit_idx]]) >> 32
    )
    run_starts, run_lengths = arrays.runs(arrays.mark_group_starts(hit_idx) | is_skewed)
    ends = windows[run_starts] + run_lengths - 1 + layout.window
    return (
        windows[run_starts],
        ends,
        starts[matched_idx[hit_idx[run_starts]]],
        bucket[run_starts],
    )


def _extract_passages(
    layout: _IndexConfig, shard: pa.Table, shard_hits: pa.Table, schema: pa.Schema
) -> pa.Table:
    shard = shard.sort_by([(name, "ascending") for name in KEY])
    words = split_words(shard["text"])
    start, end, anchor, bucket = _assign_window_anchors(layout, words, shard_hits)
    doc_idx = arrays.find_sequence_indices(words.bounds, start)
    doc_keys = shard.select(KEY).take(doc_idx)
    word_offsets = start - words.bounds[doc_idx]

    seen: dict[bytes, int] = {}
    byte_ranges = zip(
        words.starts[start].tolist(), words.ends[end - 1].tolist(), strict=True
    )
    first_idx = np.array(
        [seen.setdefault(words.data[a:b], i) for i, (a, b) in enumerate(byte_ranges)],
        int,
    )
    is_duplicate = first_idx != np.arange(len(first_idx))
    unique_idx = np.flatnonzero(~is_duplicate)
    duplicate_idx = np.flatnonzero(is_duplicate)
    passages = {
        **{name: doc_keys[name].take(unique_idx) for name in KEY},
        "start": word_offsets[unique_idx],
        "bucket": bucket[unique_idx],
        "lead": (anchor - start)[unique_idx],
        "passage": list(seen),
    }
    is_run_start = arrays.mark_group_starts(
        doc_idx[duplicate_idx],
        doc_idx[first_idx[duplicate_idx]],
        (start - start[first_idx])[duplicate_idx],
    )
    is_run_start[1:] |= start[duplicate_idx[1:]] > end[duplicate_idx[:-1]]
    run_starts, run_lengths = arrays.runs(is_run_start)
    head = duplicate_idx[run_starts]
    tail = duplicate_idx[run_starts + run_lengths - 1]
    matches = _build_matches(
        doc_keys, word_offsets, head, first_idx[head], 0, end[tail] - start[head]
    )
    tables = [
        pa.table(columns, schema=pa.schema(map(schema.field, columns)))
        for columns in (matches, passages)
    ]
    return pa.concat_tables(tables, promote_options="default")


def _extend_hits(layout: _IndexConfig, hits: pa.Table) -> dict:
    """Extend all hits of a bucket to the left and to the right, one word at a time.

    Hits that match so far form an equivalence class, identified by its earliest hit. A window is
    repeated if an earlier hit matches it far enough on both sides.
    """
    hits = hits.sort_by([(name, "ascending") for name in (*KEY, "start")])
    words = split_words(hits["passage"])
    anchor_offset = hits["lead"].to_numpy()
    block_size = layout.block
    extension_size = layout.window - layout.block
    hit_ids = np.arange(len(hits))
    passage_lengths = np.diff(words.bounds)

    def refine_classes(classes: np.ndarray, offset: int) -> np.ndarray:
        position = anchor_offset + offset
        word_code = len(hits) + words.codes.take(
            words.bounds[:-1] + position, mode="clip"
        )
        # Outside the bounds of its passage, a hit matches no other hit.
        return arrays.first_occurrence_indices(
            classes << 32
            | np.where(
                (0 <= position) & (position < passage_lengths), word_code, hit_ids
            )
        )

    block_classes = reduce(refine_classes, range(block_size), np.zeros_like(hit_ids))
    left = list(
        accumulate(range(-1, -block_size, -1), refine_classes, initial=block_classes)
    )
    right = list(
        accumulate(
            range(block_size, layout.window), refine_classes, initial=block_classes
        )
    )
    left_extents = range(block_size - 1, -1, -1)
    earliest = np.column_stack(
        [
            arrays.first_occurrence_indices(
                left[extent] << 32 | right[extension_size - extent]
            )
            for extent in left_extents
        ]
    )
    hit_idx, window_idx = np.nonzero(earliest != hit_ids[:, None])
    source_idx = earliest[hit_idx, window_idx]
    run_starts, run_lengths = arrays.runs(
        arrays.mark_group_starts(
            hit_idx, source_idx, window_idx - np.arange(len(window_idx))
        )
    )
    anchor = hits["start"].to_numpy() + anchor_offset
    shift = window_idx[run_starts] - (block_size - 1)
    return _build_matches(
        hits,
        anchor,
        hit_idx[run_starts],
        source_idx[run_starts],
        shift,
        run_lengths - 1 + layout.window,
    )


def _build_matches(
    doc_keys: pa.Table,
    position: np.ndarray,
    repeat_idx: np.ndarray,
    source_idx: np.ndarray,
    shift: np.ndarray | int,
    length: np.ndarray,
) -> dict:
    """Build matches between rows of `doc_keys`, starting `shift` words from their `position`."""
    return {
        **{name: doc_keys[name].take(repeat_idx) for name in KEY},
        "start": position[repeat_idx] + shift,
        "end": position[repeat_idx] + shift + length,
        "source_id": doc_keys["doc_id"].take(source_idx),
        "source_hash": doc_keys["text_hash"].take(source_idx),
        "source_start": position[source_idx] + shift,
    }
