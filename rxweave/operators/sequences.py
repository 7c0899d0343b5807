"""Sequential pattern mining over itemsets, for example to find common treatment pathways."""

from collections.abc import Iterator, Sequence
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rxweave.functions.measures import Proportion
from rxweave.operators.chunked import (
    bitmap,
    find_frequent_items,
    mine_frequent_patterns,
    build_item_bitmaps,
)

HISTORIES_PER_CHUNK = 5_000


def mine_frequent_sequences(
    histories: DataFrame,
    min_support: Proportion,
    by: Sequence[str] = (),
    min_count: int = 1,
    histories_per_chunk: int = HISTORIES_PER_CHUNK,
) -> DataFrame:
    """Return each group's frequent sequences as `items`, with `freq` and `num_transactions`.

    A history's `items` column is an ordered list of itemsets. A history supports a sequence if
    each of the sequence's itemsets is a subset of a separate one, in order. Gaps are allowed.
    """
    return mine_frequent_patterns(
        histories,
        _mine_chunk,
        _count_support,
        min_support,
        by,
        histories_per_chunk,
        min_count,
    )


class _SequenceBitmap:
    """A chunk's histories encoded as a single bitmap (Ayres et al., KDD 2002).

    Each history uses one bit per itemset plus a guard bit that stops carries and borrows, so one
    addition or subtraction operates on all histories at once.
    """

    def __init__(self, histories: pa.Array):
        itemsets = histories.flatten()
        positions = (
            np.arange(len(itemsets)) + pc.list_parent_indices(histories).to_numpy()
        )
        self.items = itemsets.flatten()
        self._places = positions[pc.list_parent_indices(itemsets)]
        self.anywhere = bitmap(positions)
        self._firsts = self.anywhere & ~(self.anywhere << 1)

    def bitmaps(self, target_items: pa.Array) -> dict[str, int]:
        return build_item_bitmaps(self.items, self._places, target_items)

    def after_first(self, mask: int) -> int:
        """Return a bitmap of the positions after each history's first set bit in `mask`."""
        guarded_mask = mask | ~self.anywhere
        return self.anywhere & ~(guarded_mask ^ (guarded_mask - self._firsts))

    def histories_with(self, mask: int) -> int:
        return ((mask + self.anywhere) & ~self.anywhere).bit_count()


def _mine_chunk(histories: pa.Array, min_count: int) -> Iterator[list]:
    """Mine depth first by S-steps (new itemset) and I-steps (greater item in the last itemset)."""
    index = _SequenceBitmap(histories)
    item_bitmaps = index.bitmaps(find_frequent_items(index.items, min_count))

    def find_extensions(items: Sequence[str], search_mask: int) -> dict[str, int]:
        candidates = ((item, item_bitmaps[item] & search_mask) for item in items)
        return {
            item: mask
            for item, mask in candidates
            if index.histories_with(mask) >= min_count
        }

    frequent_items = find_extensions(sorted(item_bitmaps), index.anywhere)
    stack = [
        ([[item]], end_mask, frequent_items, frequent_items)
        for item, end_mask in frequent_items.items()
    ]
    while stack:
        sequence, end_mask, s_candidates, i_candidates = stack.pop()
        yield sequence
        *prefix, last_itemset = sequence
        s_extensions = find_extensions(s_candidates, index.after_first(end_mask))
        i_extensions = find_extensions(
            [item for item in i_candidates if item > last_itemset[-1]], end_mask
        )
        for item, mask in s_extensions.items():
            stack.append(([*sequence, [item]], mask, s_extensions, s_extensions))
        for item, mask in i_extensions.items():
            stack.append(
                ([*prefix, [*last_itemset, item]], mask, s_extensions, i_extensions)
            )


def _count_support(histories: pa.Array, sequences: pa.Array) -> Iterator[int]:
    index = _SequenceBitmap(histories)
    item_bitmaps = index.bitmaps(pc.unique(sequences.flatten().flatten()))
    for first, *rest in sequences.to_pylist():
        end_mask = reduce(and_, map(item_bitmaps.get, first))
        for itemset in rest:
            end_mask = reduce(
                and_, map(item_bitmaps.get, itemset), index.after_first(end_mask)
            )
        yield index.histories_with(end_mask)
