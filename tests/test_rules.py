"""Test pairwise association rules, threshold sweeps and end-to-end analysis on small inputs."""

import re
from math import nan

import pytest

from rxweave.operators.analysis import analyze
from rxweave.operators.baskets import build_baskets
from rxweave.operators.enrich import Metadata
from rxweave.operators.rules import (
    Thresholds,
    count_co_occurrences,
    count_pairs,
    mine_rules,
)
from rxweave.operators.sweep import (
    concat_runs,
    find_invalid_thresholds,
    param_grid,
    threshold_sweep,
)
from tests.compare import assert_rows, get_physical_plan, collect_sorted_rows
from tests.helpers import (
    TEN_BASKETS,
    make_baskets_df,
    create_df,
    random_baskets,
    make_sample_literature,
    count_subsets,
    make_transactions_df,
)

RULE_COLUMNS = ["lhs", "rhs", "num_both", "confidence", "lift", "conviction"]
COHORT_KEYS = ["cohort"]


def test_min_support_is_inclusive_and_min_confidence_is_exclusive(spark):
    rules = mine_rules(make_baskets_df(spark, x=TEN_BASKETS), Thresholds(0.2, 0.4))
    assert_rows(
        rules.select(RULE_COLUMNS),
        [
            ("a", "b", 3, 0.6, 2, 1.75),
            ("d", "e", 3, 0.6, 2, 1.75),
            ("b", "a", 3, 1, 2, None),
            ("e", "d", 3, 1, 2, None),
            ("c", "a", 2, 1, 2, None),
            ("f", "d", 2, 1, 2, None),
        ],
    )


def test_antecedent_support_keeps_rare_pairs_and_confidence_ties(spark):
    thresholds = Thresholds(0.2, 0.4, support_on="antecedent")
    actual = collect_sorted_rows(
        mine_rules(make_baskets_df(spark, x=TEN_BASKETS), thresholds), "lhs", "rhs"
    )
    assert " ".join(map("".join, actual)) == "ab ac ba ca cb de df ed fd fe"


def test_thresholds_tolerate_floating_point_error(spark):
    baskets = make_baskets_df(spark, x=["ab"] * 7 + ["c"] * 93)
    assert collect_sorted_rows(mine_rules(baskets, Thresholds(0.07, 0.5)), "lhs") == [
        ("a",),
        ("b",),
    ]


def test_min_lift_is_exclusive(spark):
    baskets = make_baskets_df(spark, x=["ab", "a", "b", "c"])
    assert mine_rules(baskets, Thresholds(0.1, 0.1)).isEmpty()
    assert mine_rules(baskets, Thresholds(0.1, 0.1, min_lift=0.99)).count() == 2


@pytest.mark.parametrize(
    "settings",
    [
        {"min_support": -0.1},
        {"min_confidence": 40},
        {"min_support": nan},
        {"support_on": "rhs"},
    ],
)
def test_invalid_thresholds_are_rejected(settings):
    with pytest.raises(ValueError):
        Thresholds(**settings)


def test_pair_counts_ignore_duplicates_and_do_not_truncate_large_baskets(spark):
    baskets = [
        *random_baskets(1, 200),
        [*"abcdefghij", *(f"rare {i}" for i in range(5000))],
    ]
    tx = make_transactions_df(spark, x=baskets)
    counts = count_pairs(build_baskets(tx.union(tx).repartition(5)), 0.05)
    expected = count_subsets([*baskets[:-1], "abcdefghij"], [2])
    assert_rows(
        counts.pairs.filter("lhs < rhs").select("lhs", "rhs", "num_both"),
        [
            (*pair, count)
            for pair, count in expected.items()
            if count >= 0.05 * len(baskets)
        ],
    )


def test_threshold_sweep_over_cohorts_matches_separate_runs(spark):
    baskets = make_baskets_df(spark, x=random_baskets(2, 300), y=random_baskets(3, 40))
    grid = param_grid([0.1, 0.03, 0.1], [0.3])
    assert grid == [(0.03, 0.3), (0.1, 0.3)]
    rules = threshold_sweep(baskets, grid, COHORT_KEYS)
    for iteration, thresholds in enumerate(grid):
        expected = collect_sorted_rows(
            mine_rules(baskets.filter("cohort = 'y'"), Thresholds(*thresholds)),
            *RULE_COLUMNS,
        )
        assert expected
        assert (
            collect_sorted_rows(
                rules.filter(f"cohort = 'y' AND iteration = {iteration}"), *RULE_COLUMNS
            )
            == expected
        )


@pytest.mark.parametrize("grid", [[], [(0.1, 0.2), (1.5, 0.2)]])
def test_invalid_grids_are_rejected(spark, grid):
    with pytest.raises(ValueError):
        threshold_sweep(make_baskets_df(spark, x=TEN_BASKETS), grid)


def test_analysis_without_grouping_columns(spark):
    metadata = Metadata(
        mechanisms=make_sample_literature(spark, "beta eases itch").mechanisms()
    )
    analysis = analyze(
        make_baskets_df(spark, x=TEN_BASKETS), Thresholds(0.2, 0.4), metadata=metadata
    )
    assert_rows(analysis.summary, [(10, 0, 0.2, 0.4, 6, 6, 4, 2, 0.5)])
    assert collect_sorted_rows(
        analysis.nodes, "id", "label", "support_pct", "community", "mechanisms"
    )[:4] == [
        (0, "a", 50, "G0", []),
        (1, "b", 30, "G0", ["itch"]),
        (2, "c", 20, "G0", []),
        (3, "d", 50, "G1", []),
    ]


def test_node_ids_are_frequent_item_ranks_per_run(spark):
    grid = param_grid([0.2, 0.3, 0.9], [0.4])
    analysis = analyze(make_baskets_df(spark, x=TEN_BASKETS), by=COHORT_KEYS, grid=grid)
    assert collect_sorted_rows(
        analysis.nodes.filter("label = 'e'"), "iteration", "id"
    ) == [(0, 4), (1, 3)]
    assert collect_sorted_rows(analysis.summary, "iteration", "n_rules", "modularity")[
        2
    ] == (2, 0, None)


def test_infrequent_consequents_are_assigned_node_ids(spark):
    baskets = make_baskets_df(spark, x=["ab", "b", "c", "c"])
    analysis = analyze(
        baskets, Thresholds(0.5, 0.5, support_on="antecedent"), COHORT_KEYS
    )
    assert collect_sorted_rows(
        analysis.edges, "source_id", "target_id", "target_label"
    ) == [(1, 0, "a")]


def test_concat_runs_skips_empty_runs_and_rejects_schema_mismatch(spark):
    first = create_df(spark, [(1,)], "n INT")
    third = create_df(spark, [(3,)], "n INT")
    assert collect_sorted_rows(
        concat_runs([first, create_df(spark, [], "other STRING"), third])
    ) == [(1, 0), (3, 2)]
    with pytest.raises(ValueError, match="run 1"):
        concat_runs([first, create_df(spark, [(1,)], "n BIGINT")])


def test_dropped_threshold_values_are_reported(spark):
    study = ("x", "X", None, None, "f", [0.0, 1.0], [None, 140.0, 100.0])
    studies = create_df(spark, [study], "studies")
    assert collect_sorted_rows(
        find_invalid_thresholds(studies), "setting", "value"
    ) == [
        ("confidences_pct", None),
        ("confidences_pct", 140),
        ("supports_pct", 0),
    ]


def test_grouped_mining_does_not_shuffle_by_item(spark, monkeypatch):
    cohorts = {
        "hot": random_baskets(1, 300),
        "mild": random_baskets(2, 40),
        "bare": ["a", "b"],
    }
    expected = collect_sorted_rows(
        mine_rules(
            make_baskets_df(spark, **cohorts), Thresholds(0.05, 0.2), COHORT_KEYS
        )
    )

    monkeypatch.setattr("rxweave.operators.rules.LOT_BASKETS", 50)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    baskets = make_baskets_df(session, **cohorts)
    assert (
        collect_sorted_rows(mine_rules(baskets, Thresholds(0.05, 0.2), COHORT_KEYS))
        == expected
    )
    plan = get_physical_plan(
        count_co_occurrences(
            baskets, count_pairs(baskets, 0.05, COHORT_KEYS).items, COHORT_KEYS
        )
    )
    assert re.search(r"hashpartitioning\(cohort#\d+, lot#", plan)
    assert not re.search(r"hashpartitioning\(cohort#\d+, item#", plan)
