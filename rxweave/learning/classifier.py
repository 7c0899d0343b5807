"""Multinomial naive Bayes classifier that predicts a prescription's disease cohort from its drugs.

The model is a DataFrame with one row per drug, so the unbounded vocabulary of free-text names is
never collected on a single node.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    element_at,
    expr,
    lit,
    log,
    struct,
    when,
    zip_with,
)

from rxweave.operators.groups import salted_join
from rxweave.runtime import materialize

# Log probabilities are summed as fixed-point integers, so the result is independent of row order.
_FIXED_POINT_SCALE = 2**32


def _explode_with_prior_item(baskets: DataFrame) -> DataFrame:
    """Explode each basket into one row per `item`, plus an empty-string sentinel for the prior."""
    return baskets.selectExpr("*", "explode(array_union(items, array(''))) AS item")


def fit_classifier(baskets: DataFrame) -> DataFrame:
    """Fit the model, returning each `item` with `n_baskets` and `log_chances` in `cohorts` order.

    Uses Laplace (add-one) smoothing. The row for the empty item holds the cohort log priors.
    """
    counts = materialize(
        _explode_with_prior_item(baskets).groupBy("item", "cohort").count()
    )
    totals = counts.groupBy("cohort").agg(
        expr("sum(IF(item = '', count, 0))"), expr("sum(IF(item = '', 0, count))")
    )
    cohorts, basket_counts, item_totals = (
        totals.orderBy("cohort").toArrow().to_pydict().values()
    )
    if not cohorts:
        raise ValueError("there are no baskets to learn from")
    vocab_size = counts.select("item").distinct().count() - 1
    is_prior = col("item") == ""
    denominators = when(
        is_prior, lit([sum(basket_counts) + len(cohorts)] * len(cohorts))
    )
    denominators = denominators.otherwise(
        lit([item_total + vocab_size for item_total in item_totals])
    )
    log_probs = zip_with(
        lit(cohorts),
        denominators,
        lambda cohort, n: log((coalesce(col("counts")[cohort], lit(0)) + 1) / n),
    )
    item_counts = counts.groupBy("item").agg(
        expr("map_from_entries(collect_list(struct(cohort, count))) AS counts"),
        expr("sum(count) AS n_baskets"),
    )
    model_columns = {"log_chances": log_probs, "cohorts": when(is_prior, lit(cohorts))}
    return materialize(item_counts.withColumns(model_columns).drop("counts"))


def classify(model: DataFrame, baskets: DataFrame) -> DataFrame:
    """Return the distinct baskets with their `predicted_cohort` and its `probability`.

    Only `items` is used for scoring, and unseen drugs are ignored. Ties go to the first cohort.
    """
    cohorts = model.filter("item = ''").first().cohorts
    weights = model.select("item", "n_baskets", "log_chances")
    sum_exprs = (
        f"sum(bigint(log_chances[{index}] * {_FIXED_POINT_SCALE}))"
        for index in range(len(cohorts))
    )
    scores = ", ".join(
        f"{sum_expr} / count_if(item = '') / {_FIXED_POINT_SCALE}"
        for sum_expr in sum_exprs
    )
    softmax_denominator = "aggregate(scores, 0D, (total, score) -> total + exp(score - array_max(scores)))"
    best_position = array_position("scores", array_max("scores")).cast("int")
    basket = struct(baskets.columns)
    return (
        salted_join(
            _explode_with_prior_item(baskets), weights, ["item"], "n_baskets", basket
        )
        .groupBy(baskets.columns)
        .agg(expr(f"array({scores}) AS scores"))
        .withColumn("predicted_cohort", element_at(lit(cohorts), best_position))
        .withColumn("probability", 1 / expr(softmax_denominator))
        .drop("scores")
    )
