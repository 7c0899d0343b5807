"""Frequent itemsets of any size, and the rules between them."""

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from operator import and_

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, desc, expr, size

from rxweave.functions.measures import Proportion, cross_difference, min_required_count
from rxweave.operators.baskets import count_baskets
from rxweave.operators.chunked import (
    find_frequent_items,
    mine_frequent_patterns,
    build_item_bitmaps,
)
from rxweave.operators.groups import get_top_n_per_group
from rxweave.operators.rules import DEFAULT_THRESHOLDS, Thresholds, filter_rules
from rxweave.runtime import cached, materialize

BASKETS_PER_CHUNK = 20_000

# Where the search for the commonest sets starts, and how fast it lowers the support.
_TOP_K_INITIAL_SUPPORT = 0.004
_TOP_K_SUPPORT_STEP = 4


def frequent_itemsets(
    baskets: DataFrame,
    min_support: Proportion,
    by: Sequence[str] = (),
    max_size: int | None = None,
    chunk_baskets: int = BASKETS_PER_CHUNK,
    min_count: int = 1,
) -> DataFrame:
    """Each group's frequent sets: sorted `items`, their `freq` and `num_transactions`."""
    mine = partial(_mine_chunk, max_size)
    return mine_frequent_patterns(
        baskets, mine, _count_support, min_support, by, chunk_baskets, min_count
    )


def _build_bitmaps(baskets: pa.Array, wanted: pa.Array) -> dict[str, int]:
    """For each wanted item, an integer with one bit set per basket that holds it."""
    return build_item_bitmaps(
        baskets.flatten(), pc.list_parent_indices(baskets).to_numpy(), wanted
    )


def _mine_chunk(
    max_size: int | None, baskets: pa.Array, min_count: int
) -> Iterator[list]:
    bitmaps = _build_bitmaps(baskets, find_frequent_items(baskets.flatten(), min_count))
    return _extend_prefix([], sorted(bitmaps.items()), min_count, max_size)


def _extend_prefix(
    prefix: list, options: list, min_count: int, max_size: int | None
) -> Iterator[list]:
    """Extend `prefix`, depth first, by each (item, bitmap) option and then by the later ones."""
    for position, (item, bitmap) in enumerate(options):
        itemset = [*prefix, item]
        yield itemset
        if len(itemset) != max_size:
            joint = ((other, bitmap & bits) for other, bits in options[position + 1 :])
            viable = [
                (other, bits) for other, bits in joint if bits.bit_count() >= min_count
            ]
            yield from _extend_prefix(itemset, viable, min_count, max_size)


def _count_support(baskets: pa.Array, itemsets: pa.Array) -> Iterator[int]:
    bitmaps = _build_bitmaps(baskets, pc.unique(itemsets.flatten()))
    return (
        reduce(and_, map(bitmaps.get, items)).bit_count()
        for items in itemsets.to_pylist()
    )


def mine_top_itemsets(
    baskets: DataFrame, sizes: Sequence[int], count: int, by: Sequence[str]
) -> DataFrame:
    """Each group's `count` commonest sets of each size, by `place`, ties in item order.

    The support is lowered, for the groups that still need it, until enough sets are frequent or
    all that repeat are. The result is exact although rare combinations are never enumerated.
    """
    keys = list(by)

    def best(sets: DataFrame) -> DataFrame:
        sized = sets.withColumn("size", size("items")).filter(col("size").isin(*sizes))
        return get_top_n_per_group(sized, [*by, "size"], [desc("freq"), "items"], count)

    def unfilled(groups: DataFrame, sets: DataFrame) -> DataFrame:
        filled = best(sets).groupBy(*by).count().filter(f"count = {count * len(sizes)}")
        return materialize(groups.join(filled, keys, "left_anti"))

    def with_more(sets: DataFrame, more: DataFrame) -> DataFrame:
        return materialize(
            sets.unionByName(more.join(sets, [*by, "items"], "left_anti"))
        )

    def repeated(rows: DataFrame, support: float) -> DataFrame:
        return frequent_itemsets(rows, support, by, max(sizes), min_count=2)

    with cached(baskets):
        support = _TOP_K_INITIAL_SUPPORT
        sets = repeated(baskets, support)
        short = unfilled(count_baskets(baskets, by), sets)
        while not (
            lowerable := short.filter(min_required_count(support) > 2)
        ).isEmpty():
            support /= _TOP_K_SUPPORT_STEP
            sets = with_more(
                sets, repeated(baskets.join(lowerable, keys, "left_semi"), support)
            )
            short = unfilled(short, sets)
        if short.isEmpty():
            return best(sets)
        # The places left go to sets that occur once, in item order, and a basket's first `count`
        # sets in that order lie within this many of its items.
        leading = F.slice("items", 1, count + max(sizes) - 1)
        rest = baskets.join(short, keys, "left_semi").withColumn("items", leading)
        return best(with_more(sets, frequent_itemsets(rest, 0, by, max(sizes))))


def _leave_one_out(itemsets: DataFrame) -> DataFrame:
    """One row per set of several items and `member`, with the `rest` of the set."""
    return (
        itemsets.filter("size(items) > 1")
        .selectExpr("*", "explode(items) AS member")
        .selectExpr("*", "array_remove(items, member) AS rest")
    )


def closed_itemsets(itemsets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The sets that every larger set is rarer than; `is_maximal` if no larger set is frequent."""
    extended = (
        _leave_one_out(itemsets)
        .groupBy(*by, col("rest").alias("items"))
        .agg(expr("max(freq) AS extended_freq"))
    )
    return (
        itemsets.join(extended, [*by, "items"], "left")
        .filter("extended_freq IS DISTINCT FROM freq")
        .selectExpr(*itemsets.columns, "extended_freq IS NULL AS is_maximal")
    )


def attach_rule_counts(
    itemsets: DataFrame, single: str, rest: str, by: Sequence[str]
) -> DataFrame:
    """Split every set into one item and the others, and look up the counts of both sides.

    `single` and `rest` say which side of the rule, "lhs" or "rhs", each part becomes.
    """
    splits = _leave_one_out(itemsets).selectExpr(
        *by,
        f"member AS {single}",
        f"rest AS {rest}",
        "freq AS num_both",
        "num_transactions",
    )
    singles = itemsets.filter("size(items) = 1").selectExpr(
        *by, f"items[0] AS {single}", f"freq AS num_{single}"
    )
    rests = itemsets.selectExpr(*by, f"items AS {rest}", f"freq AS num_{rest}")
    return splits.join(singles, [*by, single]).join(rests, [*by, rest])


def derive_one_to_many_rules(
    itemsets: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Rules from one item to all the other items of a frequent set."""
    return filter_rules(attach_rule_counts(itemsets, "lhs", "rhs", by), thresholds)


def many_to_one_rules(
    itemsets: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Rules from several items to one that beat `best_single`, the confidence of any one alone."""
    candidates = attach_rule_counts(itemsets, "rhs", "lhs", by)
    singles = candidates.filter("size(lhs) = 1").selectExpr(
        *by, "lhs[0] AS member", "rhs", "num_lhs AS num_member", "num_both AS num_pair"
    )
    rules = filter_rules(candidates.filter("size(lhs) > 1"), thresholds)
    beats_single = cross_difference("num_both", "num_member", "num_pair", "num_lhs") > 0
    return (
        rules.selectExpr("*", "explode(lhs) AS member")
        .join(singles, [*by, "member", "rhs"])
        .groupBy(*rules.columns)
        .agg(
            expr("max(num_pair / num_member) AS best_single"),
            bool_and(beats_single).alias("beats_all"),
        )
        .filter("beats_all")
        .drop("beats_all")
    )
