"""One-to-one association rules."""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    desc,
    expr,
    lit,
    pmod,
    try_element_at,
    xxhash64,
)

from rxweave.functions.measures import (
    Proportion,
    exceeds_threshold,
    lift_exceeds,
    meets_threshold,
    rule_measures,
)
from rxweave.operators.baskets import (
    count_baskets,
    build_item_dictionary,
    get_frequent_items,
    members,
)
from rxweave.runtime import cached, can_broadcast, materialize

SUPPORT_DEFINITIONS = ("pair", "antecedent")

LOT_BASKETS = 1_000_000
# Maximum number of groups to salt. Any smaller group holds less than 0.1% of the baskets.
_SALTED_GROUPS = 1_000


@dataclass(frozen=True)
class Thresholds:
    """Thresholds an item pair must meet to qualify as a rule `lhs -> rhs`.

    With `support_on="pair"`, the pair must reach `min_support` and its confidence must exceed
    `min_confidence`. With `support_on="antecedent"`, only `lhs` must reach `min_support`, and the
    confidence may equal `min_confidence`. In both cases, lift must exceed `min_lift` and the pair
    must occur in at least `min_count` baskets.
    """

    min_support: float = 0.005
    min_confidence: float = 0.2
    min_lift: float = 1.0
    support_on: str = "pair"
    min_count: int = 1

    def __post_init__(self):
        for name in ("min_support", "min_confidence"):
            if not 0 <= getattr(self, name) <= 1:
                raise ValueError(
                    f"{name} must be between 0 and 1, not {getattr(self, name)}"
                )
        if self.support_on not in SUPPORT_DEFINITIONS:
            raise ValueError(f"support_on must be one of {SUPPORT_DEFINITIONS}")

    @property
    def pair_support(self) -> Decimal:
        """Lower bound on the pair support of any qualifying rule."""
        support = Decimal(str(self.min_support))
        return (
            support
            if self.support_on == "pair"
            else support * Decimal(str(self.min_confidence))
        )

    def accepts(self, per_row: bool = False) -> Column:
        """Return a predicate that is true when a pair's counts meet the thresholds.

        With `per_row`, use each row's `min_support` and `min_confidence` columns.
        """
        support = "min_support" if per_row else self.min_support
        confidence = "min_confidence" if per_row else self.min_confidence
        if self.support_on == "pair":
            is_strong_rule = meets_threshold("num_both", support) & exceeds_threshold(
                "num_both", confidence, "num_lhs"
            )
        else:
            is_strong_rule = meets_threshold("num_lhs", support) & meets_threshold(
                "num_both", confidence, "num_lhs"
            )
        return (
            is_strong_rule
            & lift_exceeds(self.min_lift)
            & expr(f"num_both >= {self.min_count}")
        )


DEFAULT_THRESHOLDS = Thresholds()


@dataclass(frozen=True)
class PairCounts:
    """Aggregated counts needed to derive rules. Their size does not grow with the basket count.

    `totals` has each group's `num_transactions`. `items` has the frequent items, as returned by
    `build_item_dictionary`. `pairs` has both directions of every frequent pair: `lhs` and `rhs`,
    their ids `source_id` and `target_id`, and the four counts.
    """

    totals: DataFrame
    items: DataFrame
    pairs: DataFrame


def count_pairs(
    baskets: DataFrame,
    min_support: Proportion,
    by: Sequence[str] = (),
    min_count: int = 1,
) -> PairCounts:
    """Count frequent items and pairs in two passes over the baskets."""
    with cached(baskets):
        frequent_items = build_item_dictionary(
            get_frequent_items(baskets, min_support, by, min_count), by
        )
        totals = count_baskets(baskets, by)
        marginals = materialize(
            frequent_items.unionByName(totals, allowMissingColumns=True)
        )
        co_occurrences = count_co_occurrences(
            baskets, marginals.filter("item IS NOT NULL"), by
        )
        return pair_counts(marginals, co_occurrences, min_support, by, min_count)


def pair_counts(
    marginals: DataFrame,
    co_occurrences: DataFrame,
    min_support: Proportion,
    by: Sequence[str],
    min_count: int,
) -> PairCounts:
    """Build `PairCounts`, materializing the frequent pairs in `co_occurrences`.

    `marginals` holds the frequent items, plus each group's total in a row with a null `item`.
    """
    items = marginals.filter("item IS NOT NULL")
    totals = marginals.filter("item IS NULL")
    candidates = attach_pair_counts(
        co_occurrences.filter(f"num_both >= {min_count}"), items, by
    )
    pairs = materialize(
        _expand_both_directions(
            candidates.filter(meets_threshold("num_both", min_support)), by
        )
    )
    return PairCounts(totals.select(*by, "num_transactions"), items, pairs)


def count_co_occurrences(
    baskets: DataFrame, items: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Count the baskets containing each pair of frequent items, with `source_id < target_id`.

    Baskets are first pruned to frequent items, which bounds their size regardless of the input.
    Pairs are aggregated map-side, so only partial counts are shuffled.
    """
    item_lookup = items.select(*by, "item", "item_id")
    if by and not can_broadcast(item_lookup):
        pruned_baskets = _prune_baskets_by_group(baskets, items, by)
    else:
        ids_expr = expr("sort_array(collect_list(item_id)) AS ids")
        pruned_baskets = (
            members(baskets)
            .join(item_lookup, [*by, "item"])
            .groupBy("tid", *by)
            .agg(ids_expr)
        )
    return (
        pruned_baskets.selectExpr(
            *by, "ids", "posexplode(ids) AS (position, target_id)"
        )
        .selectExpr(*by, "explode(slice(ids, 1, position)) AS source_id", "target_id")
        .groupBy(*by, "source_id", "target_id")
        .agg(expr("count(*) AS num_both"))
    )


def _prune_baskets_by_group(
    baskets: DataFrame, items: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return each basket's sorted frequent item `ids` when `items` is too large to broadcast.

    Whole baskets are shuffled once and joined to one item lookup map per group. The largest
    groups are salted, with the map replicated to each salt bucket.
    """
    group_hash = xxhash64(*by)
    lookup = materialize(
        items.groupBy(*by).agg(
            expr("map_from_entries(collect_list(struct(item, item_id))) AS id_of"),
            expr(f"ceil(max(num_transactions) / {LOT_BASKETS}) AS lots"),
        )
    )
    skewed_groups = (
        lookup.filter("lots > 1")
        .groupBy(group_hash.alias("key"))
        .agg(F.max("lots").alias("lots"))
    )
    salted_groups = materialize(
        skewed_groups.orderBy(desc("lots")).limit(_SALTED_GROUPS)
    )
    bucket_counts = salted_groups.selectExpr(
        "map_from_entries(collect_list(struct(key, lots)))"
    ).scalar()
    num_buckets = coalesce(try_element_at(bucket_counts, group_hash), lit(1))
    replicated_lookup = lookup.withColumn("lots", num_buckets).selectExpr(
        "*", "explode(sequence(0, lots - 1)) AS lot"
    )
    ids_expr = "sort_array(array_compact(transform(items, item -> id_of[item]))) AS ids"
    salted_baskets = baskets.withColumn("lot", pmod(xxhash64("tid"), num_buckets))
    return salted_baskets.join(replicated_lookup, [*by, "lot"]).selectExpr(
        *by, ids_expr
    )


def attach_pair_counts(
    pairs: DataFrame, items: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Look up the names and counts of `source_id` and `target_id`, and the basket total."""
    lhs_items = items.selectExpr(
        *by,
        "item_id AS source_id",
        "item AS lhs",
        "freq AS num_lhs",
        "num_transactions",
    )
    rhs_items = items.selectExpr(
        *by, "item_id AS target_id", "item AS rhs", "freq AS num_rhs"
    )
    return pairs.join(lhs_items, [*by, "source_id"]).join(rhs_items, [*by, "target_id"])


def _expand_both_directions(pairs: DataFrame, by: Sequence[str]) -> DataFrame:
    stack_expr = """stack(2,
        lhs, rhs, source_id, target_id, num_lhs, num_rhs,
        rhs, lhs, target_id, source_id, num_rhs, num_lhs
    ) AS (lhs, rhs, source_id, target_id, num_lhs, num_rhs)"""
    return pairs.selectExpr(*by, stack_expr, "num_both", "num_transactions")


def add_rule_metrics(rules: DataFrame) -> DataFrame:
    """Add support, confidence, lift and conviction. Conviction is null at 100% confidence."""
    return rules.withColumns(rule_measures())


def filter_rules(
    candidates: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the candidate rules that meet `thresholds`, with their metrics."""
    return add_rule_metrics(candidates.filter(thresholds.accepts()))


def mine_rules(
    baskets: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Mine association rules per group, with metrics relative to that group's basket count."""
    counts = count_pairs(baskets, thresholds.pair_support, by, thresholds.min_count)
    return filter_rules(counts.pairs, thresholds)
