"""Find word pairs at edit distance one, using Bloom filters to prune candidate edits.

One blocked Bloom filter is built per word length. Tasks compute the hashes of each word's edits
without building the strings, and probe the filter for the edited length. Only the hits are built as
strings and shuffled to an exact join with the vocabulary, which removes false positives.

Each pair is generated once: an insertion is found as a deletion from the longer word, and a letter
is only substituted with a higher code point. Filters are broadcast in fixed-size slices. If they do
not fit in one slice, each slice takes a separate pass over the words of the relevant lengths.
"""

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from rxweave.llm import bloom
from rxweave.llm.arrays import (
    GOLDEN_GAMMA,
    mark_group_starts,
    mix64,
    concat_ranges,
    runs,
)
from rxweave.llm.corpus import SHARD_BYTES, map_chunks
from rxweave.operators.groups import per_group
from rxweave.runtime import materialize

BROADCAST_BYTES = 32 << 20

# Longer words have more edits, so they get more bits to keep false positives below one per word.
_BITS_PER_LETTER = 2
_MIN_BITS_PER_WORD = 16
_BLOCKS_PER_PAGE = 1 << 11
_PROBES_PER_BATCH = 1 << 16


class _FilterShard(NamedTuple):
    """The Bloom filter block range for one word length, and the `letters` used in those words."""

    first_block: int
    n_blocks: int
    letters: np.ndarray

    def blocks(self, hashes: np.ndarray) -> np.ndarray:
        return self.first_block + bloom.get_block_indices(hashes, self.n_blocks)


def find_single_edit_pairs(
    vocabulary: DataFrame, *, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Return each pair of words at edit distance one once, as `word`, `n`, `other` and `other_n`.

    An edit inserts, deletes or substitutes one code point. `vocabulary` (`word`, `n`) must be
    materialized, with distinct, non-empty words. `broadcast_bytes` caps the size of each broadcast
    and does not affect the result.
    """
    other_words = vocabulary.selectExpr("word AS other", "n AS other_n")
    candidates = find_bloom_candidates(vocabulary, broadcast_bytes)
    return candidates.join(other_words, "other").select("word", "n", "other", "other_n")


def find_bloom_candidates(
    vocabulary: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Return each `word` and its `n` with every edit (`other`) that passes the Bloom filters."""
    spark = vocabulary.sparkSession
    words = vocabulary.selectExpr("word AS text", "n", "length(word) AS length")
    shards = _lay_out_shards(words)
    blocks_per_broadcast = max(8 * broadcast_bytes // bloom.BLOCK_BITS, 1)
    blocks_per_page = min(blocks_per_broadcast, _BLOCKS_PER_PAGE)
    blocks_per_broadcast -= blocks_per_broadcast % blocks_per_page
    pages = _build_pages(words, shards, blocks_per_page)

    schema = "word STRING, n BIGINT, other STRING"
    candidate_dfs = [spark.createDataFrame([], schema).limit(0)]
    total_blocks = sum(shard.n_blocks for shard in shards.values())
    for start in range(0, total_blocks, blocks_per_broadcast):
        blocks = range(start, min(start + blocks_per_broadcast, total_blocks))
        active_shards = {
            length: shard
            for length, shard in shards.items()
            if blocks.start < shard.first_block + shard.n_blocks
            and shard.first_block < blocks.stop
        }
        probe_words = words.filter(
            col("length").between(min(active_shards), max(active_shards) + 1)
        )
        bits = spark.sparkContext.broadcast(
            _collect_filter_blocks(pages, blocks, blocks_per_page)
        )
        try:
            probe = partial(_probe_edits, active_shards, bits, start)
            candidate_dfs.append(
                materialize(map_chunks(probe_words, probe, schema, SHARD_BYTES))
            )
        finally:
            bits.destroy()
    return reduce(lambda acc, df: acc.union(df), candidate_dfs)


def _lay_out_shards(words: DataFrame) -> dict[int, _FilterShard]:
    """Assign consecutive filter block ranges to the word lengths, in ascending order.

    The result is small, since k distinct lengths require at least k^2/2 letters of input.
    """
    letter_expr = "posexplode(array_distinct(split(text, ''))) AS (place, letter)"
    length_stats = (
        words.selectExpr("length", letter_expr)
        .groupBy("length")
        .agg(
            expr("count_if(place = 0)"), expr("sort_array(collect_set(ascii(letter)))")
        )
    )
    shards, first_block = {}, 0
    for length, n_words, letters in sorted(
        zip(*length_stats.toArrow().to_pydict().values())
    ):
        bits_per_word = min(
            max(_BITS_PER_LETTER * length, _MIN_BITS_PER_WORD), bloom.BLOCK_BITS
        )
        n_blocks = -(-n_words * bits_per_word // bloom.BLOCK_BITS)
        shards[length] = _FilterShard(
            first_block, n_blocks, np.array(letters, np.uint64)
        )
        first_block += n_blocks
    return shards


def _build_pages(
    words: DataFrame, shards: dict[int, _FilterShard], blocks_per_page: int
) -> DataFrame:
    """Build and materialize the filter `bits` in pages. Each page is built by a single task."""

    def assign_blocks(chunk: pa.RecordBatch) -> dict:
        hashes = np.zeros(len(chunk), np.uint64)
        blocks = np.zeros(len(chunk), np.int64)
        for rows, letters in _group_by_length(chunk):
            hashes[rows] = _positional_hashes(letters, np.arange(letters.shape[1])).sum(
                axis=1
            )
            blocks[rows] = shards[letters.shape[1]].blocks(hashes[rows])
        page, block = np.divmod(blocks, blocks_per_page)
        return {"page": page, "block": block, "hash": hashes.view(np.int64)}

    def build_page(page: pa.Table) -> dict:
        hashes = page["hash"].to_numpy().view(np.uint64)
        return {
            "bits": [
                bloom.build(hashes, page["block"].to_numpy(), blocks_per_page).tobytes()
            ]
        }

    block_assignments = map_chunks(
        words, assign_blocks, "page BIGINT, block INT, hash BIGINT", SHARD_BYTES
    )
    return materialize(
        per_group(block_assignments, ["page"], build_page, "bits BINARY")
    )


def _collect_filter_blocks(
    pages: DataFrame, blocks: range, blocks_per_page: int
) -> np.ndarray:
    first_page = blocks[0] // blocks_per_page
    last_page = blocks[-1] // blocks_per_page
    page_table = pages.filter(col("page").between(first_page, last_page)).toArrow()
    bits = np.zeros(
        (last_page - first_page + 1, blocks_per_page * bloom.LANES), np.uint64
    )
    for page, page_bits in zip(
        page_table["page"].to_pylist(), page_table["bits"], strict=True
    ):
        bits[page - first_page] = np.frombuffer(page_bits.as_buffer(), np.uint64)
    return bits.reshape(-1, bloom.LANES)


def _group_by_length(chunk: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and code point matrix of the words of each length."""
    lengths = chunk["length"].to_numpy()
    sort_order = np.argsort(lengths, kind="stable")
    for start, count in zip(*runs(mark_group_starts(lengths[sort_order])), strict=True):
        rows = sort_order[start : start + count]
        encoded = "".join(chunk["text"].take(rows).to_pylist()).encode("utf-32-le")
        yield rows, np.frombuffer(encoded, "<u4").astype(np.uint64).reshape(count, -1)


def _positional_hashes(letters: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Hash each letter with its position.

    A word's hash is the sum of these, so it can be updated incrementally for an edit.
    """
    return mix64(letters + (positions + 2).astype(np.uint64) * GOLDEN_GAMMA)


def _iter_deletions(letters: np.ndarray) -> Iterator[tuple]:
    """Yield the hashes and flat indices of all single-letter deletions.

    Only the first in a run of equal letters is deleted, to avoid duplicates.
    """
    positions = np.arange(letters.shape[1])
    letter_hashes = _positional_hashes(letters, positions)
    shifted_hashes = _positional_hashes(letters, positions - 1)
    prefix_hashes = np.cumsum(letter_hashes, axis=1) - letter_hashes
    suffix_hashes = shifted_hashes.sum(axis=1, keepdims=True) - np.cumsum(
        shifted_hashes, axis=1
    )
    is_run_start = np.ones(letters.shape, dtype=bool)
    is_run_start[:, 1:] = letters[:, 1:] != letters[:, :-1]
    yield (prefix_hashes + suffix_hashes)[is_run_start], np.flatnonzero(
        is_run_start
    ), None


def _iter_substitutions(alphabet: np.ndarray, letters: np.ndarray) -> Iterator[tuple]:
    """Yield the hashes, flat indices and new letters of the substitutions, in bounded batches."""
    length = letters.shape[1]
    letter_hashes = _positional_hashes(letters, np.arange(length))
    partial_hashes = (letter_hashes.sum(axis=1, keepdims=True) - letter_hashes).ravel()
    first_greater = np.searchsorted(alphabet, letters.ravel(), side="right")
    batch_size = max(_PROBES_PER_BATCH // len(alphabet), 1)
    for start in range(0, letters.size, batch_size):
        flat_indices = np.arange(start, min(start + batch_size, letters.size))
        counts = len(alphabet) - first_greater[flat_indices]
        new_letters = alphabet[concat_ranges(first_greater[flat_indices], counts)]
        hashes = np.repeat(partial_hashes[flat_indices], counts) + _positional_hashes(
            new_letters, np.repeat(flat_indices % length, counts)
        )
        yield hashes, np.repeat(flat_indices, counts), new_letters


def _probe_edits(
    shards: dict[int, _FilterShard],
    bits: Broadcast,
    first_block: int,
    chunk: pa.RecordBatch,
) -> dict:
    words = chunk["text"].to_pylist()
    source_rows = []
    edits = []
    for rows, letters in _group_by_length(chunk):
        length = letters.shape[1]
        for target_length in shards.keys() & {length - 1, length}:
            shard = shards[target_length]
            generate_edits = (
                _iter_deletions
                if target_length < length
                else partial(_iter_substitutions, shard.letters)
            )
            for hashes, flat_indices, new_letters in generate_edits(letters):
                hits = bloom.probe(
                    bits.value, hashes, shard.blocks(hashes) - first_block
                )
                hit_rows = rows[flat_indices[hits] // length].tolist()
                positions = flat_indices[hits] % length
                replacements = (
                    [""] * len(hits)
                    if new_letters is None
                    else map(chr, new_letters[hits].tolist())
                )
                for row, position, letter in zip(
                    hit_rows, positions.tolist(), replacements, strict=True
                ):
                    edits.append(
                        words[row][:position] + letter + words[row][position + 1 :]
                    )
                source_rows += hit_rows
    source_rows = np.array(source_rows, np.int64)
    return {
        "word": chunk["text"].take(source_rows),
        "n": chunk["n"].take(source_rows),
        "other": edits,
    }
