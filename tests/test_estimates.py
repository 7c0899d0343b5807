"""Test that estimates match brute-force results within their stated error bounds."""

import math
import random
from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from rxweave.operators.estimates import (
    bootstrap_rules,
    estimate_reach,
    find_overlapping_items,
)
from rxweave.operators.rules import Thresholds, mine_rules
from rxweave.plans import estimates
from rxweave.plans.combinations import itemsets_sql
from rxweave.plans.shared_sql import COHORT_COUNTS_CTE, STRONG_RULES_CTE
from tests.compare import assert_matches_sql, assert_rows, collect_sorted_rows, run_sql
from tests.helpers import make_baskets_df, random_baskets, count_subsets

NAMED_DRUG_LINES_SQL = """(
    SELECT *, replace(drug_name, ' ', '') AS drug FROM prescription_lines WHERE drug <> '')"""


def test_patient_reach_approximates_exact_distinct_count(spark, odd_data):
    exact_sql = f"""
        SELECT cohort, drug, count(DISTINCT patient_id) FROM {NAMED_DRUG_LINES_SQL}
        WHERE patient_id IS NOT NULL GROUP BY GROUPING SETS ((cohort, drug), (drug))"""
    expected = {row[:2]: row[2] for row in run_sql(exact_sql, odd_data)[1]}
    actual = {
        row[:2]: row[2]
        for row in collect_sorted_rows(estimates.approx_patient_reach(spark, odd_data))
    }
    assert actual == pytest.approx(expected, rel=0.03, abs=1)


def test_high_cardinality_reach_deduplicates_patients_across_cohorts(spark):
    transactions_df = spark.range(400_000).selectExpr(
        "id DIV 200000 cohort", "id % 300000 tid", "'a' item"
    )
    actual = dict(
        collect_sorted_rows(
            estimate_reach(transactions_df, ["cohort"]), "cohort", "reach"
        )
    )
    assert actual == pytest.approx({0: 200_000, 1: 200_000, None: 300_000}, rel=0.03)


@pytest.mark.parametrize("dataset", ["odd_data", "medium_data"])
def test_dose_quantiles_are_observed_values_within_rank_error(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    exact_sql = f"""
        SELECT cohort, drug, list(dose_grams ORDER BY dose_grams) FROM {NAMED_DRUG_LINES_SQL}
        WHERE dose_grams > 0 AND isfinite(dose_grams) GROUP BY ALL"""
    expected = {row[:2]: row[2] for row in run_sql(exact_sql, data_dir)[1]}
    for cohort, drug, n, *quantiles in collect_sorted_rows(
        estimates.approx_dose_quantiles(spark, data_dir)
    ):
        doses = expected.pop((cohort, drug))
        rank_tolerance = 0.002 * n + 1
        assert n == len(doses)
        for probability, quantile in zip(
            (0.25, 0.5, 0.75, 0.99), quantiles, strict=True
        ):
            min_rank = bisect_left(doses, quantile) + 1
            max_rank = bisect_right(doses, quantile)
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= probability * n
                <= max_rank + rank_tolerance
            )
    assert not expected


def test_approx_itemsets_are_exact_for_small_cohorts(spark, odd_data):
    exact_sql = f"""WITH RECURSIVE {itemsets_sql(0.01)}
        SELECT grp AS cohort, drugs, freq / n AS support, n AS n_baskets FROM itemsets"""
    assert_matches_sql(
        estimates.approx_frequent_itemsets(spark, odd_data), exact_sql, odd_data
    )


def test_approx_itemsets_count_all_baskets_in_large_cohort(spark, tmp_path):
    spark.range(400_000).selectExpr(
        "id AS prescription_id",
        "explode(array('a', IF(id % 100 = 0, 'b', NULL), IF(id < 3999, 'c', NULL))) AS drug_name",
        "'x' AS cohort",
    ).write.parquet(f"{tmp_path}/prescription_lines.parquet")
    supports = [(["a"], 1), (["b"], 0.01), (["a", "b"], 0.01)]
    expected = [("x", drugs, support, 400_000) for drugs, support in supports]
    assert_rows(estimates.approx_frequent_itemsets(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("dataset", ["odd_data", "medium_data"])
def test_inseparable_drugs_have_high_recall_and_exact_jaccard_scores(
    spark, request, dataset
):
    data_dir = request.getfixturevalue(dataset)
    exact_sql = f"""WITH {COHORT_COUNTS_CTE}
        SELECT grp, lhs, rhs, l, r, f / (l + r - f) AS overlap
        FROM pairs WHERE lhs < rhs AND least(l, r) >= 5 AND overlap >= 0.25"""
    expected = set(run_sql(exact_sql, data_dir)[1])
    actual = set(
        collect_sorted_rows(estimates.approx_inseparable_drugs(spark, data_dir))
    )
    assert actual <= expected
    assert len(actual) >= 0.99 * len(expected)


def test_finds_common_and_rare_overlaps_with_oversized_basket(spark):
    unrelated_items = [f"loner {i}" for i in range(2_000)]
    baskets = random_baskets(2, 20_000) + ["yz"] * 5
    counts = count_subsets(baskets, [1, 2])
    overlaps = [
        (a, b, counts[a,], counts[b,], n / (counts[a,] + counts[b,] - n))
        for (a, b), n in count_subsets(baskets, [2]).items()
    ]
    baskets_df = make_baskets_df(
        spark, x=[*baskets, unrelated_items, *([item] for item in unrelated_items * 9)]
    )
    assert_rows(
        find_overlapping_items(baskets_df, 0.25, 5),
        [row for row in overlaps if row[4] >= 0.25],
    )


def test_confidence_intervals_match_binomial_standard_error(spark, medium_data):
    rule_counts_sql = (
        f"WITH {STRONG_RULES_CTE} SELECT grp, lhs, rhs, n, l, f, lift FROM rules"
    )
    expected = {row[:3]: row[3:] for row in run_sql(rule_counts_sql, medium_data)[1]}
    intervals_df = estimates.rule_confidence_intervals(spark, medium_data)
    for *rule, p, low, high, survival in collect_sorted_rows(intervals_df):
        n_baskets, lhs_count, pair_count, lift = expected.pop(tuple(rule))
        std_error = math.sqrt(p * (1 - p) / lhs_count)
        assert 0 <= low <= high <= 1
        if min(pair_count, lhs_count - pair_count) >= 30:
            assert (low, high) == pytest.approx(
                (p - 1.96 * std_error, p + 1.96 * std_error), abs=std_error
            )
        if pair_count >= max(100, 0.02 * n_baskets) and p >= 0.6 and lift >= 1.5:
            assert survival >= 0.95
    assert not expected


def test_bootstrap_matches_direct_basket_resampling(spark):
    baskets = ["ab"] * 9 + ["a"] * 11 + ["b"] * 10 + ["c"] * 70
    thresholds = Thresholds(0.08, 0.4)
    rng, replicates = random.Random(1), []
    for _ in range(4_000):
        sample = rng.choices(baskets, k=100)
        pair_count = sample.count("ab")
        lhs_count = pair_count + sample.count("a")
        rhs_count = pair_count + sample.count("b")
        replicates.append(
            (
                pair_count / lhs_count,
                pair_count >= 8
                and 5 * pair_count > 2 * lhs_count
                and 100 * pair_count > lhs_count * rhs_count,
            )
        )
    confidences, meets_thresholds = zip(*replicates, strict=True)
    rules_df = mine_rules(make_baskets_df(spark, x=baskets), thresholds).filter(
        "lhs = 'a'"
    )
    (actual,) = collect_sorted_rows(
        bootstrap_rules(rules_df, thresholds, resamples=4_000),
        "low",
        "high",
        "survival",
    )
    expected = (*np.percentile(confidences, [2.5, 97.5]), np.mean(meets_thresholds))
    assert actual == pytest.approx(expected, abs=0.04)
