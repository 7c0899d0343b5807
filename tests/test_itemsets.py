"""Tests for frequent itemset mining against brute-force counts and MLlib."""

import string

import pytest
from pyspark.ml.fpm import FPGrowth

from rxweave.operators import projected
from rxweave.operators.itemsets import frequent_itemsets, mine_top_itemsets
from rxweave.operators.projected import mine_projected_itemsets
from tests.compare import assert_rows, collect_sorted_rows
from tests.helpers import TEN_BASKETS, make_baskets_df, random_baskets, count_subsets


@pytest.mark.parametrize(
    ("support", "count"), [(0.2, 10), (0.1, 16), (0, 16), (0.9, 0)]
)
def test_itemset_count_by_min_support(spark, support, count):
    assert (
        frequent_itemsets(make_baskets_df(spark, x=TEN_BASKETS), support).count()
        == count
    )


@pytest.mark.parametrize("chunk_baskets", [1, 200, 20_000])
def test_itemsets_are_exact_for_any_chunk_size(spark, chunk_baskets):
    cohorts = {
        "large": random_baskets(1, 2000),
        "small": random_baskets(2, 50),
        "single": ["a"],
    }
    actual = frequent_itemsets(
        make_baskets_df(spark, **cohorts), 0.04, ["cohort"], None, chunk_baskets
    )
    assert_rows(
        actual,
        [
            (cohort, subset, count, len(baskets))
            for cohort, baskets in cohorts.items()
            for subset, count in count_subsets(baskets).items()
            if 25 * count >= len(baskets)
        ],
    )


@pytest.mark.parametrize(
    ("task_items", "max_size"), [(1, None), (40, None), (40, 3), (9999, None)]
)
def test_projected_itemsets_are_exact_for_any_prefix_partitioning(
    spark, task_items, max_size
):
    session = spark.newSession()
    session.conf.set(
        "spark.sql.autoBroadcastJoinThreshold", "-1" if max_size else "10m"
    )
    large_cohort = [*random_baskets(1, 2000), *["abcdj"] * 1000]
    cohorts = {"large": large_cohort, "small": random_baskets(2, 50), "single": ["a"]}
    baskets = make_baskets_df(session, **cohorts)
    actual = mine_projected_itemsets(
        baskets, 0.001, ["cohort"], max_size, 2, task_items=task_items
    )
    sizes = range(1, (max_size or 8) + 1)
    counts = {
        name: count_subsets(cohort_baskets, sizes)
        for name, cohort_baskets in cohorts.items()
    }
    assert_rows(
        actual,
        [
            (
                name,
                subset,
                count,
                len(cohorts[name]),
                [counts[name][item,] for item in subset],
            )
            for name in cohorts
            for subset, count in counts[name].items()
            if 1000 * count >= len(cohorts[name]) and count >= 2
        ],
    )


@pytest.mark.parametrize(
    ("baskets", "support"), [(TEN_BASKETS, 0), (TEN_BASKETS, 0.9), ([], 0.1)]
)
def test_projected_and_chunked_mining_match_without_grouping(spark, baskets, support):
    baskets = make_baskets_df(spark, x=baskets)
    actual = mine_projected_itemsets(baskets, support).drop("item_freqs")
    assert_rows(actual, collect_sorted_rows(frequent_itemsets(baskets, support)))


def test_projected_databases_do_not_grow_with_itemset_count(spark, monkeypatch):
    row_counts = []
    build_databases = projected._databases

    def spy_databases(*args):
        databases = build_databases(*args)
        row_counts.append(databases.count())
        return databases

    monkeypatch.setattr(projected, "_databases", spy_databases)
    baskets = make_baskets_df(spark, x=[string.ascii_lowercase[:18]] * 3000)
    assert mine_projected_itemsets(baskets, 0.001).count() == 2**18 - 1
    assert row_counts == [17]


def test_itemsets_match_fp_growth(spark):
    baskets = make_baskets_df(spark, x=random_baskets(3, 512))
    expected = FPGrowth(minSupport=1 / 64).fit(baskets).freqItemsets
    actual = collect_sorted_rows(frequent_itemsets(baskets, 1 / 64), "items", "freq")
    assert actual == collect_sorted_rows(
        expected.selectExpr("sort_array(items)", "freq")
    )


def test_top_itemsets_are_exact_at_low_support(spark):
    sparse_cohort = [[f"single {i}"] for i in range(3000)] + ["abcd", "abc", "cdef"]
    cohorts = {
        "dense": random_baskets(4, 1000),
        "sparse": sparse_cohort,
        "pairs only": ["ab"],
        "one wide basket": [string.ascii_lowercase, "abc", "abd", "xyz"],
    }
    expected = []
    for cohort, baskets in cohorts.items():
        for size in (2, 3):
            ranked = sorted(
                (-n, subset) for subset, n in count_subsets(baskets, [size]).items()
            )
            expected += [
                (cohort, rank, subset, -n)
                for rank, (n, subset) in enumerate(ranked[:5], 1)
            ]
    top_itemsets = mine_top_itemsets(
        make_baskets_df(spark, **cohorts), (2, 3), 5, ["cohort"]
    )
    assert_rows(top_itemsets.select("cohort", "place", "items", "freq"), expected)


def test_top_itemsets_do_not_enumerate_all_subsets_of_large_basket(spark):
    large_basket = [f"{i:04d}" for i in range(5000)]
    top_itemsets = mine_top_itemsets(
        make_baskets_df(spark, x=[large_basket, large_basket[-3:]]), [3], 2, ["cohort"]
    )
    assert collect_sorted_rows(top_itemsets, "place", "items", "freq") == [
        (1, large_basket[-3:], 2),
        (2, large_basket[:3], 1),
    ]
