"""Group transaction rows into baskets and compute the denominators for downstream measures."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, row_number

from rxweave.functions.measures import Proportion, percent, meets_threshold
from rxweave.functions.names import without_spaces
from rxweave.operators.groups import with_group_values

VALID_LINE_FILTER = "tid IS NOT NULL AND item IS NOT NULL AND item <> ''"


def clean_item_names(
    lines: DataFrame, tid: str = "prescription_id", item: str = "drug_name"
) -> DataFrame:
    """Add `tid` and `item` (the item name with spaces removed) to every line."""
    return lines.withColumns({"tid": col(tid), "item": without_spaces(item)})


def get_valid_transactions(
    lines: DataFrame,
    by: Sequence[str] = (),
    tid: str = "prescription_id",
    item: str = "drug_name",
) -> DataFrame:
    """Return the cleaned lines with a transaction id, a non-empty item and no null `by` columns."""
    conditions = [VALID_LINE_FILTER, *(f"{name} IS NOT NULL" for name in by)]
    return clean_item_names(lines, tid, item).filter(" AND ".join(conditions))


def build_baskets(
    transactions: DataFrame, by: Sequence[str] = (), **aggregates: Column
) -> DataFrame:
    """Return one row per transaction with its distinct `items` in code-point order.

    Items are deduplicated before the shuffle. `tid` is the first grouping key because Spark sorts
    by a prefix of the first column, and `by` columns have low cardinality.
    """
    extra_aggregates = [column.alias(name) for name, column in aggregates.items()]
    return (
        transactions.filter("tid IS NOT NULL AND item IS NOT NULL")
        .groupBy("tid", *by)
        .agg(expr("sort_array(collect_set(item)) AS items"), *extra_aggregates)
    )


def members(baskets: DataFrame) -> DataFrame:
    """Explode baskets into one row per `item`. Regrouping these rows by basket needs no shuffle."""
    return baskets.selectExpr("*", "explode(items) AS item")


def count_baskets(baskets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return baskets.groupBy(*by).agg(expr("count(*) AS num_transactions"))


def item_counts(baskets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return members(baskets).groupBy(*by, "item").agg(expr("count(*) AS freq"))


def get_frequent_items(
    baskets: DataFrame,
    min_support: Proportion,
    by: Sequence[str] = (),
    min_count: int = 1,
) -> DataFrame:
    """Return the frequent items with `freq`, `support_pct` and their group's `num_transactions`.

    A group has at most (mean basket size / `min_support`) frequent items, regardless of its size.
    """
    counts = item_counts(baskets, by).filter(f"freq >= {min_count}")
    return (
        with_group_values(counts, count_baskets(baskets, by), by)
        .filter(meets_threshold("freq", min_support))
        .withColumn("support_pct", percent("freq"))
    )


def build_item_dictionary(items: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add `item_id`, the zero-based rank of each group's distinct items in code-point order."""
    rank = row_number().over(Window.partitionBy(*by).orderBy("item"))
    return items.withColumn("item_id", rank.cast("bigint") - 1)


def summarize_input(lines: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count cleaned lines, ignored lines, baskets and items per group, with basket size stats."""
    line_stats = (
        lines.groupBy(*by, expr(f"CASE WHEN {VALID_LINE_FILTER} THEN item END AS item"))
        .count()
        .groupBy(*by)
        .agg(
            expr("sum(count) AS n_lines"),
            expr("sum(IF(item IS NULL, count, 0)) AS n_ignored"),
            expr("count(item) AS n_items"),
        )
    )
    basket_stats = (
        build_baskets(lines.filter(VALID_LINE_FILTER), by)
        .groupBy(*by)
        .agg(
            expr("count(*) AS n_baskets"),
            expr("sum(size(items)) / count(*) AS mean_size"),
            expr("bigint(max(size(items))) AS max_size"),
        )
    )
    return line_stats.join(basket_stats, list(by), "left").fillna(0, ["n_baskets"])


def compute_marginal_totals(baskets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the marginal totals `n` of the basket-by-item table.

    `item` is null in basket totals, `tid` is null in item totals, and both are in the grand total.
    """
    per_basket = baskets.selectExpr(*by, "tid", "bigint(size(items)) AS n")
    per_item_and_overall = (
        item_counts(baskets, by)
        .groupingSets([[*by, "item"], [*by]], *by, "item")
        .agg(expr("sum(freq) AS n"))
    )
    return per_basket.unionByName(per_item_and_overall, allowMissingColumns=True)
