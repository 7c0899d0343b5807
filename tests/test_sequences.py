"""Test frequent sequence mining against brute-force subsequence counts."""

import random
from collections import Counter
from itertools import combinations

import pytest

from rxweave.operators.sequences import mine_frequent_sequences
from rxweave.operators.visits import build_patient_histories
from rxweave.plans.dataset import COHORT_KEY, Dataset
from rxweave.plans.patients import frequent_drug_sequences
from tests.compare import assert_rows, collect_sorted_rows
from tests.helpers import create_df


def enumerate_subsequences(history: list[list[str]]) -> set[tuple]:
    subsequences = {()}
    for visit in history:
        subsets = [subset for size in (1, 2, 3) for subset in combinations(visit, size)]
        subsequences |= {
            (*prefix, subset) for prefix in subsequences for subset in subsets
        }
    return subsequences - {()}


@pytest.mark.parametrize("chunk_histories", [1000, 40])
def test_sequences_match_brute_force(spark, chunk_histories):
    rng = random.Random(1)

    def generate_visit() -> list[str]:
        return sorted(set(rng.choices("abcdef", [9, 6, 3, 1, 1, 1], k=3)))

    sizes = {"large": 900, "small": 30}
    rows = [
        (cohort, tid, [generate_visit() for _ in range(rng.randint(1, 4))])
        for cohort, size in sizes.items()
        for tid in range(size)
    ]
    counts = Counter(
        (cohort, sequence)
        for cohort, _, history in rows
        for sequence in enumerate_subsequences(history)
    )
    expected = [
        (cohort, sequence, freq, sizes[cohort])
        for (cohort, sequence), freq in counts.items()
        if freq >= max(sizes[cohort] / 20, 3)
    ]
    histories = create_df(
        spark, rows, "cohort STRING, tid BIGINT, items ARRAY<ARRAY<STRING>>"
    )
    assert_rows(
        mine_frequent_sequences(histories, 0.05, COHORT_KEY, 3, chunk_histories),
        expected,
    )


def test_sequence_support_matches_patient_histories(spark, medium_data):
    def contains_sequence(history: list[set], sequence: list[list[str]]) -> bool:
        remaining_visits = iter(history)
        return all(
            any(visit.issuperset(drugs) for visit in remaining_visits)
            for drugs in sequence
        )

    histories = collect_sorted_rows(
        build_patient_histories(Dataset(spark, medium_data).lines(), COHORT_KEY)
    )
    histories = [(cohort, list(map(set, visits))) for _, cohort, visits in histories]
    sequences = collect_sorted_rows(frequent_drug_sequences(spark, medium_data))
    for cohort, sequence, n_steps, n_patients, support in random.Random(1).sample(
        sequences, 100
    ):
        cohort_histories = [history for name, history in histories if name == cohort]
        assert (
            n_patients
            == sum(contains_sequence(history, sequence) for history in cohort_histories)
            >= 10
        )
        assert support == n_patients / len(cohort_histories) >= 0.02
        assert n_steps == len(sequence) > 1
