"""Low-support frequent itemset mining with projected databases (Li et al., RecSys 2008).

Two-pass mining replicates every candidate to every chunk, which is too costly with millions of
candidates. This module partitions the baskets by prefix instead. Items are ranked by ascending
frequency, and a prefix's projected database holds the suffix of each basket containing that prefix.
A small database is fully mined in one task. A large one is repeatedly split by extending its
prefix. The most frequent item ranks last, so it has no projected database, and duplicate rows are
merged before every shuffle.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, greatest, lit, row_number

from rxweave.functions.measures import Proportion, min_required_count
from rxweave.operators.baskets import get_frequent_items, members
from rxweave.operators.groups import (
    repartition_by_group,
    salted_join,
    append_group_keys,
    schema_with_group_keys,
)
from rxweave.runtime import cached, materialize

# A projected database with this many items, and each mining step on it, uses about 100 MB per task.
TASK_ITEMS = 1_000_000


def mine_projected_itemsets(
    baskets: DataFrame,
    min_support: Proportion,
    by: Sequence[str] = (),
    max_size: int | None = None,
    min_count: int = 1,
    *,
    task_items: int = TASK_ITEMS,
) -> DataFrame:
    """Return the same rows as `frequent_itemsets`, plus `item_freqs` aligned with `items`.

    Shuffle volume scales with the baskets rather than the number of itemsets. `task_items` does
    not affect the result.
    """
    with cached(baskets):
        rank = row_number().over(Window.partitionBy(*by).orderBy("freq", "item")) - 1
        frequent_items = get_frequent_items(baskets, min_support, by, min_count)
        items = materialize(frequent_items.withColumn("rank", rank))
        required_count = greatest(
            min_required_count(min_support), lit(min_count)
        ).alias("needed")
        ranks = items.select(*by, "item", "rank", "freq", required_count)
        rows = materialize(
            salted_join(members(baskets), ranks, [*by, "item"], "freq", col("tid"))
            .groupBy("tid", *by, "needed")
            .agg(expr("sort_array(collect_list(rank)) AS rest"))
            .groupBy(*by, "needed", "rest")
            .agg(F.count("*").alias("weight"))
            .withColumn("prefix", array().cast("array<int>"))
        )

    keys, itemset_dfs = [*by, "needed", "prefix"], []
    for size in count(1):
        extended_rows = rows.selectExpr(
            "*", "posexplode(rest) AS (place, next)"
        ).selectExpr(
            *by,
            "needed",
            "array_append(prefix, next) AS prefix",
            "slice(rest, place + 2, size(rest)) AS rest",
            "weight",
        )
        aggregates = F.sum("weight").alias("freq"), F.sum(F.size("rest")).alias("load")
        prefixes = materialize(
            extended_rows.groupBy(keys).agg(*aggregates).filter("freq >= needed")
        )
        itemset_dfs.append(prefixes.select(*by, "prefix", "freq"))
        if size == max_size:
            break
        small_databases = _databases(
            extended_rows, prefixes.filter(f"load BETWEEN 1 AND {task_items}"), keys
        )
        itemset_dfs.append(_mine_databases(small_databases, by, max_size, task_items))
        if (large_prefixes := prefixes.filter(f"load > {task_items}")).isEmpty():
            break
        rows = materialize(_databases(extended_rows, large_prefixes, keys))
    return _decode_item_ranks(reduce(DataFrame.unionByName, itemset_dfs), items, by)


def _databases(rows: DataFrame, prefixes: DataFrame, keys: list[str]) -> DataFrame:
    """Build the projected databases of `prefixes`, summing the weights of duplicate suffixes."""
    prefix_loads = prefixes.select(*keys, "load")
    return (
        salted_join(
            rows.filter("size(rest) > 0"), prefix_loads, keys, "load", col("rest")
        )
        .groupBy(*keys, "rest")
        .agg(F.sum("weight").alias("weight"))
    )


def _decode_item_ranks(
    itemsets: DataFrame, items: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Map ranks to items using one lookup array per group; minimum support bounds its length."""
    lookup = items.groupBy(*by, "num_transactions").agg(
        expr(
            "sort_array(collect_list(struct(rank, struct(item, freq) AS item))).item AS ranked"
        )
    )
    lookup = materialize(lookup.withColumn("weight", col("num_transactions")))
    return (
        salted_join(itemsets, lookup, by, "weight", col("prefix"))
        .withColumn("held", expr("sort_array(transform(prefix, rank -> ranked[rank]))"))
        .selectExpr(
            *by,
            "held.item AS items",
            "freq",
            "num_transactions",
            "held.freq item_freqs",
        )
    )


class _ProjectedDatabase(NamedTuple):
    """Suffix items for a batch of patterns. Each `row`'s entries are contiguous, in rank order."""

    pattern: np.ndarray
    row: np.ndarray
    item: np.ndarray
    weight: np.ndarray


def _mine_databases(
    rows: DataFrame, by: Sequence[str], max_size: int | None, task_items: int
) -> DataFrame:
    def mine_database(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        database = pa.Table.from_batches(batches)
        suffixes = database["rest"].combine_chunks()
        min_count = database["needed"][0].as_py()
        row_ids = pc.list_parent_indices(suffixes).to_numpy()
        weights = database["weight"].to_numpy()[row_ids]
        entries = _ProjectedDatabase(
            np.zeros(len(row_ids), np.int64),
            row_ids,
            suffixes.flatten().to_numpy(),
            weights,
        )
        prefix = np.array([database["prefix"][0].as_py()], np.int32)
        for patterns, freq in _extend_patterns(
            prefix, entries, min_count, max_size, task_items
        ):
            offsets = np.arange(len(patterns) + 1, dtype=np.int32) * patterns.shape[1]
            itemsets = {
                "prefix": pa.ListArray.from_arrays(offsets, patterns.ravel()),
                "freq": freq,
            }
            yield from append_group_keys(database, by, pa.table(itemsets)).to_batches()

    keys = ["prefix", *by]
    schema = schema_with_group_keys(rows, by, "prefix ARRAY<INT>, freq BIGINT")
    return (
        repartition_by_group(rows, keys)
        .groupBy(keys)
        .applyInArrow(mine_database, schema)
    )


def _extend_patterns(
    patterns: np.ndarray,
    entries: _ProjectedDatabase,
    min_count: int,
    max_size: int | None,
    batch_size: int,
) -> Iterable[tuple[np.ndarray, np.ndarray]]:
    """Yield all frequent extensions of `patterns`, one per array row, with their support counts.

    Patterns are extended in batches whose projected databases total about `batch_size` items.
    Each batch is fully mined before the next is projected.
    """
    keys, child_ids = np.unique(
        entries.pattern << 32 | entries.item, return_inverse=True
    )
    freq = np.bincount(child_ids, entries.weight).astype(np.int64)
    if not (is_frequent := freq >= min_count).any():
        return
    children = np.column_stack(
        [patterns[keys[is_frequent] >> 32], keys[is_frequent].astype(np.int32)]
    )
    yield children, freq[is_frequent]
    if children.shape[1] == max_size:
        return

    entry_mask = is_frequent[child_ids]
    child_ids = (np.cumsum(is_frequent) - 1)[child_ids[entry_mask]]
    _, row_ids, items, weights = (column[entry_mask] for column in entries)
    suffix_lengths = (
        np.searchsorted(row_ids, row_ids, side="right") - np.arange(len(row_ids)) - 1
    )
    database_sizes = np.bincount(child_ids, suffix_lengths).astype(np.int64)
    batch_ids = ((np.cumsum(database_sizes) - database_sizes) // batch_size)[child_ids]
    batch_order = np.argsort(batch_ids, kind="stable")
    for start, end in pairwise(
        [0, *np.flatnonzero(np.diff(batch_ids[batch_order])) + 1, len(batch_ids)]
    ):
        lengths = suffix_lengths[batch_order[start:end]]
        source_idx = np.repeat(batch_order[start:end], lengths)
        offsets = (
            np.arange(len(source_idx))
            - np.repeat(np.cumsum(lengths) - lengths, lengths)
            + 1
        )
        projected = _ProjectedDatabase(
            child_ids[source_idx],
            source_idx,
            items[source_idx + offsets],
            weights[source_idx],
        )
        yield from _extend_patterns(
            children, projected, min_count, max_size, batch_size
        )
