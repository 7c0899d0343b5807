import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rxweave.llm.suffixes import (
    BlockwiseSorter,
    build_difference_cover,
    find_match_ranges,
    rank_suffixes,
)

# Use a small alphabet with long runs and periodic repeats so suffixes share long common prefixes.
REPETITIVE_SEQUENCES = st.lists(
    st.tuples(
        st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=3),
        st.integers(1, 90),
    ),
    max_size=5,
).map(lambda runs: b"".join(bytes(unit) * repeats for unit, repeats in runs))

thorough_settings = settings(max_examples=200, deadline=None, database=None)


@pytest.mark.parametrize("order", range(4))
def test_difference_cover_generates_all_residues(order):
    period, cover = build_difference_cover(order)
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@thorough_settings
@given(REPETITIVE_SEQUENCES)
def test_prefix_doubling_sorts_all_suffixes(text):
    suffix_array, rank = rank_suffixes(np.frombuffer(text, np.uint8))
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    assert rank[suffix_array].tolist() == list(range(len(text)))


@thorough_settings
@given(REPETITIVE_SEQUENCES, st.integers(0, 1), st.integers(1, 3), st.integers(5, 200))
def test_concatenated_buckets_equal_suffix_array(text, cover_order, step, bucket_size):
    suffixes = np.arange(0, len(text), step)
    buckets = BlockwiseSorter(np.frombuffer(text, np.uint8), cover_order).buckets(
        suffixes, bucket_size
    )
    assert np.concatenate(list(buckets)).tolist() == sorted(
        suffixes, key=lambda start: text[start:]
    )


def test_bucket_size_is_bounded_when_all_prefixes_are_equal():
    sorter = BlockwiseSorter(np.full(50_000, ord("a"), np.uint8))
    assert max(map(len, sorter.buckets(np.arange(50_000), 1000))) < 1100


@thorough_settings
@given(
    REPETITIVE_SEQUENCES,
    st.lists(st.sampled_from([0, 1, 7, 255]), max_size=8).map(bytes),
)
def test_binary_search_finds_every_occurrence(text, pattern):
    symbols = np.array([*text, 256])
    query = np.array(list(pattern), np.int64)
    suffix_array, _ = rank_suffixes(symbols)
    matches = {
        (suffix, length, pos)
        for length, *ranges in find_match_ranges(
            symbols, suffix_array, query, np.arange(len(query), 0, -1)
        )
        for suffix, low, high in zip(*ranges, strict=True)
        for pos in suffix_array[low:high]
    }
    assert matches == {
        (start, end - start, pos)
        for end in range(len(pattern) + 1)
        for start in range(end)
        for pos in range(len(text))
        if text.startswith(pattern[start:end], pos)
    }
