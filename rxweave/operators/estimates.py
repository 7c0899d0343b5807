"""Approximate algorithms with known error, for when exact computation is too expensive."""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    expr,
    hll_sketch_agg,
    pandas_udf,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from rxweave.operators.baskets import members
from rxweave.operators.comparison import occurrences
from rxweave.operators.rules import Thresholds
from rxweave.runtime import cached, materialize

# A HyperLogLog sketch with 2^14 registers estimates distinct counts with a 0.8% standard error.
_SKETCH_BITS = 14

# MinHash signatures are sized for 12 expected matches at the threshold; candidates need at least 5.
_EXPECTED_MATCHES = 12
_REQUIRED_MATCHES = 5


def estimate_reach(transactions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Estimate each item's distinct `tid` count as `reach`, per group and overall (null `by`).

    The input is scanned once; overall estimates merge the per-group HyperLogLog sketches.
    """
    return (
        transactions.groupBy("item", *by)
        .agg(hll_sketch_agg("tid", _SKETCH_BITS).alias("sketch"))
        .groupingSets([["item", *by], ["item"]], "item", *by)
        .agg(expr("hll_sketch_estimate(hll_union_agg(sketch)) AS reach"))
    )


def find_overlapping_items(
    baskets: DataFrame, min_overlap: float, min_count: int, by: Sequence[str] = ()
) -> DataFrame:
    """Find item pairs whose baskets have a Jaccard similarity (`overlap`) >= `min_overlap`.

    Items are not pruned by support, so pairs are not enumerated from the baskets. Candidates come
    from fixed-length MinHash signatures (Cohen et al., ICDE 2000), and only those are counted.
    Reported overlaps are exact; the false negative rate at the threshold is below 1%.
    """
    with cached(baskets):
        candidates = materialize(
            _find_minhash_candidates(baskets, min_overlap, min_count, by)
        )
        pair_keys = [*by, "lhs", "rhs"]
        overlaps = (
            occurrences(baskets, candidates.select(pair_keys))
            .groupBy(pair_keys)
            .count()
            .join(candidates, pair_keys)
            .selectExpr(
                *candidates.columns, "count / (freq_a + freq_b - count) AS overlap"
            )
            .withColumnsRenamed({"lhs": "item_a", "rhs": "item_b"})
        )
        return materialize(overlaps.where(f"overlap >= {min_overlap}"))


def _find_minhash_candidates(
    baskets: DataFrame, min_overlap: float, min_count: int, by: Sequence[str]
) -> DataFrame:
    """Find item pairs whose MinHash values match for several hash functions.

    The match probability per function equals the pair's Jaccard similarity. An item maps to each
    of its baskets with probability 1 / freq, so even a very large basket's bucket contains only
    some of its rare items.
    """
    seeds = range(math.ceil(_EXPECTED_MATCHES / min_overlap))
    hashed_baskets = baskets.selectExpr(
        *by, "items", *(f"xxhash64({seed}, tid) AS hash{seed}" for seed in seeds)
    )
    minhash_exprs = ", ".join(f"min(hash{seed})" for seed in seeds)
    signatures = materialize(
        members(hashed_baskets)
        .groupBy(*by, "item")
        .agg(expr("count(*) AS freq"), expr(f"array({minhash_exprs}) AS hashes"))
        .where(f"freq >= {min_count}")
    ).selectExpr(*by, "explode(hashes) AS bucket", "item", "freq")
    return (
        signatures.toDF(*by, "bucket", "lhs", "freq_a")
        .join(signatures.toDF(*by, "bucket", "rhs", "freq_b"), [*by, "bucket"])
        .where(
            f"lhs < rhs AND least(freq_a, freq_b) >= {min_overlap} * greatest(freq_a, freq_b)"
        )
        .groupBy(*by, "lhs", "rhs", "freq_a", "freq_b")
        .count()
        .where(f"count >= {_REQUIRED_MATCHES}")
        .drop("count")
    )


def bootstrap_rules(
    rules: DataFrame,
    thresholds: Thresholds,
    by: Sequence[str] = (),
    resamples: int = 200,
) -> DataFrame:
    """Add a 95% bootstrap interval for rule confidence (`low`, `high`) and a `survival` rate.

    `survival` is the fraction of resamples in which the rule meets `thresholds`. Each basket falls
    into one cell of the rule's 2x2 contingency table. Sampling N baskets with replacement is
    therefore one multinomial draw over those four counts, which avoids rescanning the baskets.
    """

    def bootstrap_rule(
        total: int, num_lhs: int, num_rhs: int, num_both: int, seed: int
    ) -> tuple:
        contingency = np.array(
            [
                num_both,
                num_lhs - num_both,
                num_rhs - num_both,
                total - num_lhs - num_rhs + num_both,
            ]
        )
        draws = np.random.default_rng(seed).multinomial(
            total, contingency / total, resamples
        )
        joint_counts, lhs_only, rhs_only, _ = draws[draws[:, :2].any(axis=1)].T.astype(
            float
        )
        lhs_counts = joint_counts + lhs_only
        rhs_counts = joint_counts + rhs_only
        confidence = joint_counts / lhs_counts
        if thresholds.support_on == "pair":
            support_counts = joint_counts
            meets_confidence = confidence > thresholds.min_confidence
        else:
            support_counts = lhs_counts
            meets_confidence = confidence >= thresholds.min_confidence
        meets_thresholds = (
            meets_confidence
            & (support_counts / total >= thresholds.min_support)
            & (total * joint_counts > thresholds.min_lift * lhs_counts * rhs_counts)
            & (joint_counts >= thresholds.min_count)
        )
        return (
            *np.percentile(confidence, [2.5, 97.5]),
            meets_thresholds.sum() / resamples,
        )

    @pandas_udf("low DOUBLE, high DOUBLE, survival DOUBLE")
    def bootstrap_udf(counts: pd.DataFrame) -> pd.DataFrame:
        rows = [bootstrap_rule(*rule) for rule in counts.itertuples(index=False)]
        return pd.DataFrame(rows, columns=["low", "high", "survival"])

    seed = shiftrightunsigned(xxhash64(*by, "lhs", "rhs"), 1).alias("seed")
    counts = struct("num_transactions", "num_lhs", "num_rhs", "num_both", seed)
    return rules.withColumn("resampled", bootstrap_udf(counts)).select(
        *rules.columns, "resampled.*"
    )
