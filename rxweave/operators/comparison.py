"""Evaluate item pairs against baskets for comparisons, tests, recommendations and summaries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, expr, row_number

from rxweave.functions.measures import Proportion, independence_measures
from rxweave.operators.baskets import (
    count_baskets,
    item_counts,
    build_item_dictionary,
    get_frequent_items,
    members,
)
from rxweave.operators.groups import (
    cross_join_groups,
    compute_lower_median,
    get_top_n_per_group,
)
from rxweave.operators.rules import (
    Thresholds,
    attach_pair_counts,
    count_co_occurrences,
    mine_rules,
    add_rule_metrics,
)
from rxweave.runtime import cached, materialize


def occurrences(baskets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Join each basket to the `pairs` it contains, using any extra pair columns as join keys.

    Each item is checked only against the items it is paired with in `pairs`.
    """
    join_keys = [name for name in pairs.columns if name != "rhs"]
    basket_items = members(baskets).withColumnRenamed("item", "lhs")
    return basket_items.join(pairs, join_keys).filter("array_contains(items, rhs)")


def _add_pair_metrics(
    group_pairs: DataFrame, pairs: DataFrame, baskets: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add counts and metrics to `group_pairs`, which holds each group's pairs and basket total."""
    pair_counts = (
        occurrences(baskets, pairs)
        .groupBy(*by, "lhs", "rhs")
        .agg(expr("count(*) AS num_both"))
    )
    item_frequencies = materialize(item_counts(baskets, by))
    pairs_with_counts = (
        group_pairs.join(pair_counts, [*by, "lhs", "rhs"], "left")
        .join(item_frequencies.toDF(*by, "lhs", "num_lhs"), [*by, "lhs"], "left")
        .join(item_frequencies.toDF(*by, "rhs", "num_rhs"), [*by, "rhs"], "left")
    )
    return add_rule_metrics(
        materialize(pairs_with_counts.fillna(0, ["num_both", "num_lhs", "num_rhs"]))
    )


def compare_rules_across_groups(
    baskets: DataFrame, thresholds: Thresholds, by: Sequence[str]
) -> DataFrame:
    """Compute metrics in every group for each pair that qualifies as a rule in any group.

    `is_rule` flags whether it qualifies in the row's group; `n_groups` counts groups where it does.
    """
    with cached(baskets):
        rules = mine_rules(baskets, thresholds, by)
        pairs = rules.groupBy("lhs", "rhs").agg(expr("count(*) AS n_groups"))
        group_pairs = cross_join_groups(pairs, count_baskets(baskets, by), by)
        pair_metrics = _add_pair_metrics(
            group_pairs, pairs.drop("n_groups"), baskets, by
        )
    return pair_metrics.withColumn("is_rule", thresholds.accepts())


def evaluate_rules_by_slice(
    baskets: DataFrame, thresholds: Thresholds, by: Sequence[str], slice_by: str
) -> DataFrame:
    """Mine each group's rules, then compute their metrics for each non-null `slice_by` value."""
    with cached(baskets):
        pairs = mine_rules(baskets, thresholds, by).select(*by, "lhs", "rhs")
        sliced_baskets = baskets.filter(f"{slice_by} IS NOT NULL")
        slice_keys = [*by, slice_by]
        return _add_pair_metrics(
            pairs.join(count_baskets(sliced_baskets, slice_keys), list(by)),
            pairs,
            sliced_baskets,
            slice_keys,
        )


def run_independence_tests(
    baskets: DataFrame, min_support: Proportion, by: Sequence[str] = ()
) -> DataFrame:
    """Test every pair of frequent items for independence, including pairs that never co-occur.

    `min_support` bounds the number of frequent items and therefore the size of the result.
    """
    with cached(baskets):
        items = materialize(
            build_item_dictionary(get_frequent_items(baskets, min_support, by), by)
        )
        pair_counts = materialize(count_co_occurrences(baskets, items, by))
    all_pairs = items.filter("item_id > 0").selectExpr(
        *by, "explode(sequence(0, item_id - 1)) AS source_id", "item_id AS target_id"
    )
    pairs_with_counts = all_pairs.join(
        pair_counts, [*by, "source_id", "target_id"], "left"
    ).fillna(0, ["num_both"])
    return attach_pair_counts(pairs_with_counts, items, by).withColumns(
        independence_measures()
    )


def recommend_items(
    baskets: DataFrame, rules: DataFrame, top_n: int, by: Sequence[str] = ()
) -> DataFrame:
    """Recommend the `top_n` items not already in each basket, ranked by confidence in `place`.

    Each recommendation includes its best rule. Rules are ranked once up front, so the per-basket
    ranking only compares integers.
    """
    rank_window = Window.partitionBy(*by).orderBy(desc("confidence"), "rhs", "lhs")
    ranked_rules = rules.select(
        *by, "lhs", "rhs", "confidence", row_number().over(rank_window).alias("rank")
    )
    candidates = (
        members(baskets)
        .join(ranked_rules.selectExpr(*by, "lhs AS item", "rhs", "rank"), [*by, "item"])
        .filter("NOT array_contains(items, rhs)")
        .groupBy("tid", *by, "rhs")
        .agg(expr("min(rank) AS rank"))
        .drop("rhs")
    )
    return get_top_n_per_group(candidates, ["tid", *by], ["rank"], top_n).join(
        ranked_rules, [*by, "rank"]
    )


def summarize_pair_sources(
    baskets: DataFrame, pairs: DataFrame, source_col: str, by: Sequence[str]
) -> DataFrame:
    """Summarize the distribution of each pair's baskets by `source_col`, e.g. clinic or patient.

    Returns `n_sources` and `top_share`, the top source's share of baskets with a non-null source.
    """
    pair_keys = [*by, "lhs", "rhs"]
    return (
        occurrences(baskets.filter(f"{source_col} IS NOT NULL"), pairs)
        .groupBy(source_col, *pair_keys)
        .count()
        .groupBy(*pair_keys)
        .agg(
            expr("count(*) AS n_sources"), expr("max(count) / sum(count) AS top_share")
        )
    )


def compute_dose_ratios(
    transactions: DataFrame, pairs: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute each pair's lower `median` dose ratio of `lhs` to `rhs` over `n_dosed` baskets.

    If an item appears more than once in a basket, its maximum `dose` is used.
    """
    pair_keys = [*by, "lhs", "rhs"]
    pair_items = pairs.selectExpr(*by, "explode(array(lhs, rhs)) AS item")
    basket_doses = (
        transactions.filter("dose IS NOT NULL")
        .join(pair_items, [*by, "item"], "left_semi")
        .groupBy("tid", *by, "item")
        .agg(expr("max(dose) AS dose"))
        .groupBy("tid", *by)
        .agg(expr("map_from_entries(collect_list(struct(item, dose))) AS doses"))
        .selectExpr("*", "map_keys(doses) AS items")
    )
    ratio_histogram = materialize(
        occurrences(basket_doses, pairs)
        .groupBy(*pair_keys, expr("doses[lhs] / doses[rhs] AS value"))
        .agg(expr("count(*) AS weight"))
    )
    basket_counts = ratio_histogram.groupBy(*pair_keys).agg(
        expr("sum(weight) AS n_dosed")
    )
    return basket_counts.join(
        compute_lower_median(ratio_histogram, pair_keys), pair_keys
    )
