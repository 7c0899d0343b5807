"""Item and pair counting on stored bit vectors, without unpacking them into baskets.

Each task transposes a block of vectors in 64 x 64 bit tiles, giving each item a column of words
with one bit per transaction. An item's count is the popcount of its column, and a pair's count is
the popcount of the bitwise AND of two columns. Only these partial counts are shuffled.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from rxweave.functions.measures import Proportion, percent, meets_threshold
from rxweave.operators.baskets import count_baskets, build_item_dictionary
from rxweave.operators.groups import (
    salted_join,
    append_group_keys,
    schema_with_group_keys,
    with_group_values,
)
from rxweave.operators.rules import PairCounts, pair_counts
from rxweave.operators.vectors import WORD_BITS
from rxweave.runtime import materialize

# Number of words (16 MB) that a task buffers before counting.
WORDS_PER_BLOCK = 1 << 21


class PackedBaskets(NamedTuple):
    """The output of `pack_bit_vectors` and the item dictionary used to encode it.

    Both include the `by` columns. `analyze` and `threshold_sweep` accept this in place of a
    baskets DataFrame.
    """

    vectors: DataFrame
    dictionary: DataFrame


def count_packed_pairs(
    baskets: PackedBaskets,
    min_support: Proportion,
    by: Sequence[str] = (),
    min_count: int = 1,
    *,
    block_words: int = WORDS_PER_BLOCK,
) -> PairCounts:
    """Count pairs in two scans of the vectors. Equivalent to `count_pairs` on unpacked baskets.

    The first scan counts items. The second masks out infrequent items before counting pairs, so
    a basket with thousands of rare items adds no pairs.
    """
    vectors = baskets.vectors
    totals = count_baskets(baskets.vectors, by)
    item_lookup = baskets.dictionary.selectExpr(*by, "item_id AS bit", "item")
    item_counts = _aggregate_block_counts(
        vectors, by, _count_block_items, ["bit", "freq"], block_words
    )
    frequent_items = (
        with_group_values(item_counts.filter(f"freq >= {min_count}"), totals, by)
        .filter(meets_threshold("freq", min_support))
        .join(item_lookup, [*by, "bit"])
        .select(*by, "bit", "item", "freq", "num_transactions")
        .withColumn("support_pct", percent("freq"))
    )
    item_dictionary = build_item_dictionary(frequent_items, by)
    marginals = materialize(
        item_dictionary.unionByName(totals, allowMissingColumns=True)
    )
    items = marginals.filter("item IS NOT NULL")

    masked_vectors = _mask_vectors(vectors.filter("n_items > 1"), items, by)
    pair_cols = ["source_bit", "target_bit", "num_both"]
    cooccurrences = _aggregate_block_counts(
        masked_vectors, by, _count_block_pairs, pair_cols, block_words
    )
    for end in ("source", "target"):
        ids = items.selectExpr(*by, f"bit AS {end}_bit", f"item_id AS {end}_id")
        cooccurrences = cooccurrences.join(ids, [*by, f"{end}_bit"])
    return pair_counts(marginals.drop("bit"), cooccurrences, min_support, by, min_count)


def transpose_bits(rows: np.ndarray) -> np.ndarray:
    """Transpose a bit matrix of 64-bit words: bit j of output `[w, i]` is bit i of row 64 * w + j.

    All tiles are transposed at once by swapping the off-diagonal quadrants of successively smaller
    blocks (Warren, Hacker's Delight, section 7-3).
    """
    n_words = rows.shape[1]
    tiles = np.pad(rows, ((0, -len(rows) % WORD_BITS), (0, 0)))
    shift = WORD_BITS // 2
    mask = (1 << WORD_BITS // 2) - 1
    while shift:
        top, bottom = tiles.reshape(-1, 2, shift * n_words).swapaxes(0, 1)
        delta = ((top >> shift) ^ bottom) & mask
        top ^= delta << shift
        bottom ^= delta
        shift //= 2
        mask ^= mask << shift
    return (
        tiles.reshape(-1, WORD_BITS, n_words)
        .swapaxes(1, 2)
        .reshape(-1, WORD_BITS * n_words)
    )


def _count_set_bits(columns: np.ndarray) -> np.ndarray:
    return np.bitwise_count(columns).sum(axis=0, dtype=np.int64)


def _count_block_items(columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the items present in a block and their counts, most frequent first."""
    counts = _count_set_bits(columns)
    items = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    return items, counts[items]


def _count_block_pairs(columns: np.ndarray) -> np.ndarray:
    """Return the lower item index, higher item index and count of each pair present in a block.

    Each item is ANDed only with more frequent items, and only over its own nonzero words. This
    keeps the many rare items cheap, since they have few nonzero words.
    """
    items, _ = _count_block_items(columns)
    sorted_columns = np.ascontiguousarray(columns[:, items])
    results = [np.zeros((3, 0), np.int64)]
    for rank, bitmap in enumerate(sorted_columns.T):
        word_indices = np.flatnonzero(bitmap)
        counts = _count_set_bits(
            sorted_columns[word_indices, :rank] & bitmap[word_indices, None]
        )
        cooccurring = np.flatnonzero(counts)
        pair = items[cooccurring], items[rank]
        results.append([np.minimum(*pair), np.maximum(*pair), counts[cooccurring]])
    return np.concatenate(results, axis=1)


def _mask_vectors(vectors: DataFrame, items: DataFrame, by: Sequence[str]) -> DataFrame:
    """Mask vectors to the bits of `items`, truncating after the mask's last nonzero word."""
    mask_words = items.groupBy(*by, expr(f"bit DIV {WORD_BITS} AS word_no")).agg(
        expr(f"bit_or(shiftleft(1L, int(bit % {WORD_BITS}))) AS word"),
        expr("max(num_transactions) AS weight"),
    )
    mask_expr = "transform(sequence(0, array_max(map_keys(words))), word_no -> nvl(words[word_no], 0L))"
    masks = materialize(
        mask_words.groupBy(*by, "weight")
        .agg(expr("map_from_entries(collect_list(struct(word_no, word))) AS words"))
        .selectExpr(*by, "weight", f"{mask_expr} AS mask")
    )
    bits_expr = "zip_with(slice(bits, 1, size(mask)), mask, (word, wanted) -> word & wanted) AS bits"
    joined = salted_join(vectors, masks, by, "weight", col("tid"))
    return joined.filter("mask IS NOT NULL").selectExpr(*by, bits_expr)


def _aggregate_block_counts(
    vectors: DataFrame,
    by: Sequence[str],
    kernel: Callable[[np.ndarray], Iterable[np.ndarray]],
    output_cols: list[str],
    block_words: int,
) -> DataFrame:
    """Apply `kernel` to each transposed block and sum the partial counts.

    The last of `output_cols` is the count column; the others are grouping keys.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _coalesce_batches(batches, block_words):
            for block in _split_by_group(table, by):
                words = (
                    block["bits"].combine_chunks().flatten().to_numpy().view(np.uint64)
                )
                counts = kernel(transpose_bits(words.reshape(len(block), -1)))
                yield from append_group_keys(
                    block, by, pa.table(list(counts), output_cols)
                ).to_batches()

    schema = schema_with_group_keys(
        vectors, by, ", ".join(f"{name} BIGINT" for name in output_cols)
    )
    *keys, count_col = output_cols
    partial_counts = vectors.select(*by, "bits").mapInArrow(count_partition, schema)
    return partial_counts.groupBy(*by, *keys).agg(F.sum(count_col).alias(count_col))


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], block_words: int
) -> Iterator[pa.Table]:
    """Coalesce batches into tables of about `block_words` words, at most one batch over."""
    buffer, n_words = [], 0
    for batch in batches:
        buffer.append(batch)
        n_words += len(batch["bits"].values)
        if n_words >= block_words:
            yield pa.Table.from_batches(buffer)
            buffer, n_words = [], 0
    if n_words:
        yield pa.Table.from_batches(buffer)


def _split_by_group(table: pa.Table, by: Sequence[str]) -> Iterable[pa.Table]:
    if not by:
        return [table]
    indexed = table.select(by).append_column("row", pa.array(np.arange(len(table))))
    groups = indexed.group_by(by, use_threads=False).aggregate([("row", "list")])
    return (table.take(row_indices.values) for row_indices in groups["row_list"])
