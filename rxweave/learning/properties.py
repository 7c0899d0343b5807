"""Predict a drug's qi from co-prescribed drugs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_position, expr, get, lit, when

from rxweave.functions.herbal import QI_KINDS
from rxweave.operators.baskets import members

# A basket's vote is split among co-prescribed drugs in integer units to keep sums exact.
_VOTE_SCALE = 100_000


def known_qi(features: DataFrame) -> DataFrame:
    """Add `qi`: the label with the highest positive score (first on ties), or null if none."""
    qi_scores = F.slice("features", 1, len(QI_KINDS))
    max_score = array_max(qi_scores)
    label = get(lit(QI_KINDS), array_position(qi_scores, max_score).cast("int") - 1)
    return features.withColumn("qi", when(max_score > 0, label))


def predict_qi(baskets: DataFrame, examples: DataFrame) -> DataFrame:
    """Return `predicted_qi` for each prescribed `item`, using only the `qi` labels in `examples`.

    Each basket casts one vote per drug, split across the labels of its other drugs. Votes are
    aggregated per basket, so the cost is linear in basket size. A drug's own label is excluded
    from its votes, and ties go to the label with the most examples.
    """
    label_indices = range(len(QI_KINDS))
    examples = examples.filter("qi IS NOT NULL").select("item", "qi")
    count_exprs = [
        expr(f"count_if(qi = '{label}') AS n{i}") for i, label in enumerate(QI_KINDS)
    ]
    vote_weight = f"({_VOTE_SCALE} DIV greatest(size(items) - 1, 1))"
    vote_exprs = [
        expr(f"sum({vote_weight} * (n{i} - int(qi <=> '{label}'))) AS votes{i}")
        for i, label in enumerate(QI_KINDS)
    ]
    basket_keys = [name for name in baskets.columns if name != "items"]
    label_counts = (
        members(baskets)
        .join(examples, "item", "left")
        .groupBy(basket_keys)
        .agg(*count_exprs)
    )
    prior = examples.agg(*count_exprs).selectExpr("struct(*)").scalar()
    candidates_sql = ", ".join(
        f"struct(votes{i} AS votes, prior.n{i} AS n, '{QI_KINDS[i]}' AS kind)"
        for i in label_indices
    )
    return (
        members(baskets.join(label_counts, basket_keys))
        .join(examples, "item", "left")
        .groupBy("item")
        .agg(*vote_exprs)
        .withColumn("prior", prior)
        .selectExpr("item", f"greatest({candidates_sql}).kind AS predicted_qi")
    )
