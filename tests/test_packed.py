"""Test pair mining on bit vectors against brute-force subset counts."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rxweave.operators.packed import PackedBaskets, count_packed_pairs, transpose_bits
from rxweave.operators.rules import Thresholds, count_pairs
from rxweave.operators.sweep import param_grid, threshold_sweep
from rxweave.operators.vectors import pack_bit_vectors, assign_item_columns
from rxweave.runtime import materialize
from tests.compare import Step, assert_rows, collect_sorted_rows, stored_steps
from tests.helpers import (
    TEN_BASKETS,
    make_baskets_df,
    count_subsets,
    make_transactions_df,
)

COHORT_KEYS = ["cohort"]


def create_packed_baskets(spark, by=COHORT_KEYS, **cohorts) -> PackedBaskets:
    tx = make_transactions_df(spark, **cohorts)
    dictionary = materialize(assign_item_columns(tx.select(*by, "item").distinct(), by))
    return PackedBaskets(materialize(pack_bit_vectors(tx, dictionary, by)), dictionary)


def generate_skewed_baskets(seed: int, n_baskets: int, n_drugs: int) -> list[list[str]]:
    """Generate skewed baskets with frequent drugs spread across the bit vector's words."""
    rng = random.Random(seed)
    drugs = rng.sample([f"drug{number:03}" for number in range(n_drugs)], n_drugs)
    weights = [1 / rank for rank in range(1, n_drugs + 1)]
    return [rng.choices(drugs, weights, k=rng.randint(1, 9)) for _ in range(n_baskets)]


@settings(deadline=None, max_examples=30)
@given(st.integers(1, 200), st.integers(1, 4), st.integers(0, 99))
def test_transpose_bits_matches_unpacked_transpose(n_rows, n_words, seed):
    words = np.random.default_rng(seed).integers(0, 2**64, (n_rows, n_words), np.uint64)
    before = np.unpackbits(words.view(np.uint8), axis=1, bitorder="little")
    columns = np.ascontiguousarray(transpose_bits(words).T)
    after = np.unpackbits(columns.view(np.uint8), axis=1, bitorder="little")
    assert np.array_equal(after[:, :n_rows], before.T) and not after[:, n_rows:].any()


@pytest.mark.parametrize("block_words", [1, 1 << 20])
def test_pair_counts_match_brute_force_across_vector_widths(spark, block_words):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    cohorts = {
        "wide": generate_skewed_baskets(1, 900, 300),
        "narrow": generate_skewed_baskets(2, 130, 20),
    }
    cohorts |= {
        "lonely": ["a", "b"],
        "full": [[f"{number:03}" for number in range(128)]] * 2,
    }
    expected = []
    for name, baskets in cohorts.items():
        counts = count_subsets(baskets, [1, 2])
        for itemset, freq in counts.items():
            if len(itemset) == 2 and 200 * freq >= len(baskets):
                expected += [
                    (name, a, b, counts[a,], freq) for a, b in (itemset, itemset[::-1])
                ]
    actual = count_packed_pairs(
        create_packed_baskets(session, **cohorts),
        0.005,
        COHORT_KEYS,
        block_words=block_words,
    )
    assert_rows(
        actual.pairs.select("cohort", "lhs", "rhs", "num_lhs", "num_both"), expected
    )
    assert_rows(
        actual.totals, [(name, len(baskets)) for name, baskets in cohorts.items()]
    )


@pytest.mark.parametrize("by", [[], COHORT_KEYS])
@pytest.mark.parametrize(("support", "count"), [(0.2, 1), (0, 3), (0.9, 1)])
def test_packed_counts_match_unpacked_counts(spark, by, support, count):
    actual = count_packed_pairs(
        create_packed_baskets(spark, by, x=TEN_BASKETS), support, by, count
    )
    expected = count_pairs(make_baskets_df(spark, x=TEN_BASKETS), support, by, count)
    for table in ("totals", "items", "pairs"):
        assert getattr(actual, table).dtypes == getattr(expected, table).dtypes
        assert_rows(
            getattr(actual, table), collect_sorted_rows(getattr(expected, table))
        )


def test_empty_input_returns_empty_counts(spark):
    counts = count_packed_pairs(create_packed_baskets(spark, x=[]), 0.1, COHORT_KEYS)
    assert counts.totals.isEmpty() and counts.items.isEmpty() and counts.pairs.isEmpty()


def test_threshold_sweep_shuffles_only_counts(spark):
    cohorts = {
        "x": generate_skewed_baskets(3, 400, 150),
        "y": generate_skewed_baskets(4, 90, 70),
    }
    vectors = create_packed_baskets(spark, **cohorts)
    grid = param_grid([0.02, 0.05], [0.2, 0.4])
    thresholds = Thresholds(support_on="antecedent")
    with stored_steps() as steps:
        rules = threshold_sweep(vectors, grid, COHORT_KEYS, thresholds)
    shuffled_columns = [
        columns for step in [*steps, Step.of(rules)] for columns in step.exchanges
    ]
    assert shuffled_columns and not any(
        columns & {"tid", "bits"} for columns in shuffled_columns
    )
    expected = collect_sorted_rows(
        threshold_sweep(
            make_baskets_df(spark, **cohorts), grid, COHORT_KEYS, thresholds
        )
    )
    assert expected
    assert_rows(rules, expected)


def test_pair_counts_are_correct_without_mask_broadcast(spark):
    session = spark.newSession()
    baskets = generate_skewed_baskets(5, 300, 100)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    actual = count_packed_pairs(
        create_packed_baskets(session, x=baskets, y=TEN_BASKETS), 0.02, COHORT_KEYS
    )
    expected = count_pairs(
        make_baskets_df(spark, x=baskets, y=TEN_BASKETS), 0.02, COHORT_KEYS
    )
    assert_rows(actual.pairs, collect_sorted_rows(expected.pairs))
