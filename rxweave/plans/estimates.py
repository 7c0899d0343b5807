"""Approximate queries with documented error bounds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, percentile_approx

from rxweave.functions.fields import valid_dose_or_null
from rxweave.functions.names import without_spaces
from rxweave.operators.baskets import get_valid_transactions
from rxweave.operators.estimates import (
    bootstrap_rules,
    estimate_reach,
    find_overlapping_items,
)
from rxweave.operators.itemsets import frequent_itemsets
from rxweave.operators.rules import mine_rules
from rxweave.plans.dataset import COHORT_KEY, STRONG_THRESHOLDS, Dataset

DOSE_PERCENTILES = (25, 50, 75, 99)
DOSE_RANK_ERROR = 0.001

# Midpoint between the overlap that must be reported (0.3) and the one that must be excluded (0.2).
MIN_OVERLAP = 0.25
MIN_OVERLAP_BASKETS = 5


def approx_patient_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct patients per drug to about 1%, by cohort and overall (null cohort)."""
    transactions = get_valid_transactions(
        Dataset(spark, folder).lines(), COHORT_KEY, tid="patient_id"
    )
    return estimate_reach(transactions, COHORT_KEY).selectExpr(
        "cohort", "item AS drug", "reach AS n_patients"
    )


def approx_dose_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily dose percentiles per drug and cohort, with at most 0.1% rank error."""
    lines = Dataset(spark, folder).lines()
    doses = lines.select(
        "cohort",
        without_spaces("drug_name").alias("drug"),
        valid_dose_or_null("dose_grams").alias("dose"),
    )
    probabilities = [percentile / 100 for percentile in DOSE_PERCENTILES]
    percentiles_agg = percentile_approx(
        "dose", probabilities, round(1 / DOSE_RANK_ERROR)
    ).alias("doses")
    percentile_exprs = (
        f"doses[{i}] AS p{percentile}" for i, percentile in enumerate(DOSE_PERCENTILES)
    )
    return (
        doses.filter("drug <> '' AND dose IS NOT NULL")
        .groupBy("drug", "cohort")
        .agg(expr("count(*) AS n_doses"), percentiles_agg)
        .selectExpr("cohort", "drug", "n_doses", *percentile_exprs)
    )


def approx_frequent_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Preview each cohort's frequent itemsets at a minimum support of 1%.

    This threshold leaves few candidates, so every basket is counted and the result is exact.
    """
    itemsets = frequent_itemsets(
        Dataset(spark, folder).baskets(), STRONG_THRESHOLDS.min_support, COHORT_KEY
    )
    support_expr = "freq / num_transactions AS support"
    return itemsets.selectExpr(
        "cohort", "items AS drugs", support_expr, "num_transactions AS n_baskets"
    )


def approx_inseparable_drugs(spark: SparkSession, folder: str) -> DataFrame:
    """Find drug pairs whose prescriptions overlap heavily, even when their support is low."""
    baskets = Dataset(spark, folder).baskets()
    pairs = find_overlapping_items(
        baskets, MIN_OVERLAP, MIN_OVERLAP_BASKETS, COHORT_KEY
    )
    return pairs.withColumnsRenamed({"item_a": "drug_a", "item_b": "drug_b"})


def rule_confidence_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Bootstrap an interval for each strong rule's confidence and its pass rate across resamples."""
    rules = mine_rules(Dataset(spark, folder).baskets(), STRONG_THRESHOLDS, COHORT_KEY)
    resampled = bootstrap_rules(rules, STRONG_THRESHOLDS, COHORT_KEY)
    return resampled.select(
        "cohort", "lhs", "rhs", "confidence", "low", "high", "survival"
    )
