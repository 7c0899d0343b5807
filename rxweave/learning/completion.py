"""Recommend missing drugs for a partial prescription."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from rxweave.operators.baskets import members
from rxweave.operators.groups import get_top_n_per_group
from rxweave.operators.rules import Thresholds, count_pairs, filter_rules
from rxweave.sources.tables import write_table

# Weak rules still rank candidates well; rules below these thresholds only add noise.
LEARNING_THRESHOLDS = Thresholds(
    min_support=0.0005, min_confidence=0.05, min_lift=0, min_count=2
)

# Pseudocount added to each drug's basket count to smooth the confidence of rare rules.
_PRIOR_BASKETS = 10
# Weights are scaled to integers so that scores do not depend on summation order.
_WEIGHT_SCALE = 1_000_000


@dataclass(frozen=True)
class CompletionModel:
    """Association-rule recommender for prescriptions.

    Ranks candidates by their summed rule weights in `companions`, and fills any remaining slots
    from `commonest`, the cohort's most frequent drugs.
    """

    companions: DataFrame
    commonest: DataFrame

    @classmethod
    def fit(
        cls, baskets: DataFrame, thresholds: Thresholds = LEARNING_THRESHOLDS
    ) -> "CompletionModel":
        counts = count_pairs(
            baskets, thresholds.pair_support, ["cohort"], thresholds.min_count
        )
        weight_expr = (
            f"bigint({_WEIGHT_SCALE} * pow(num_both / (num_lhs + {_PRIOR_BASKETS}), 2))"
        )
        companions = filter_rules(counts.pairs, thresholds).selectExpr(
            "cohort", "lhs AS item", "rhs AS companion", f"{weight_expr} AS weight"
        )
        ranking_expr = "sort_array(collect_list(struct(-freq, item))).item AS commonest"
        return cls(companions, counts.items.groupBy("cohort").agg(expr(ranking_expr)))

    def save(self, path: str) -> "CompletionModel":
        return CompletionModel(
            write_table(self.companions, f"{path}/companions"),
            write_table(self.commonest, f"{path}/commonest"),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CompletionModel":
        return cls(
            spark.read.parquet(f"{path}/companions"),
            spark.read.parquet(f"{path}/commonest"),
        )

    def complete(self, baskets: DataFrame, count: int = 5) -> DataFrame:
        """Add ranked `suggestions` and a `baseline` of the most frequent drugs not in the basket."""
        basket_keys = ["tid", "cohort"]
        scores = (
            members(baskets)
            .join(self.companions, ["cohort", "item"])
            .filter("NOT array_contains(items, companion)")
            .groupBy(*basket_keys, "companion")
            .agg(expr("sum(weight) AS score"))
        )
        top_candidates = (
            get_top_n_per_group(
                scores, basket_keys, [desc("score"), "companion"], count
            )
            .groupBy(*basket_keys)
            .agg(
                expr(
                    "sort_array(collect_list(struct(place, companion))).companion AS voted"
                )
            )
        )
        baseline_expr = f"array_except(slice(nvl(commonest, array()), 1, size(items) + {count}), items)"
        ranking_expr = "array_union(nvl(voted, array()), baseline)"
        return (
            baskets.join(top_candidates, basket_keys, "left")
            .join(self.commonest, "cohort", "left")
            .selectExpr("*", f"slice({baseline_expr}, 1, {count}) AS baseline")
            .selectExpr(
                *baskets.columns,
                f"slice({ranking_expr}, 1, {count}) AS suggestions",
                "baseline",
            )
        )
