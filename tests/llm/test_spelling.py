import random
from itertools import combinations

import numpy as np
import pytest
from pyspark import SparkContext

from rxweave.llm import bloom
from rxweave.llm.arrays import mix64
from rxweave.llm.near_words import find_bloom_candidates, find_single_edit_pairs
from rxweave.llm.spelling import count_words, group_variants, extract_word_occurrences
from rxweave.runtime import materialize
from tests.compare import assert_rows, collect_sorted_rows
from tests.helpers import create_df
from tests.llm.samples import documents, with_conflicting_columns


def make_vocabulary_df(spark, counts):
    return materialize(create_df(spark, counts, "word STRING, n BIGINT"))


def is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer, strict=True)) == 1
    return len(longer) - len(shorter) == 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def variants(counts: dict[str, int], pairs) -> list[tuple]:
    """Return the expected `group_variants` rows, given the word pairs at edit distance 1."""
    neighbors_by_word = {word: [] for word in counts}
    for left, right in pairs:
        neighbors_by_word[left].append(right)
        neighbors_by_word[right].append(left)
    parents, expected = {}, []
    for word, neighbors in neighbors_by_word.items():
        best = min(
            neighbors, key=lambda neighbor: (-counts[neighbor], neighbor), default=None
        )
        parents[word] = best if best and counts[best] >= 2 * counts[word] else None
    for word, parent in parents.items():
        root = word
        while parents[root]:
            root = parents[root]
        expected.append(
            (
                word,
                parent,
                root,
                counts[word],
                len(neighbors_by_word[word]),
                counts.get(parent),
            )
        )
    return expected


def random_counts(
    seed: int, size: int, alphabet: str, max_length: int
) -> dict[str, int]:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(alphabet, k=rng.randint(1, max_length)))
        for _ in range(size)
    )
    return {word: 2 ** rng.randrange(9) for word in words}


def test_bloom_filter_has_no_false_negatives_and_few_false_positives():
    keys, absent_keys = np.split(
        mix64(np.arange(1, 1_032_001, dtype=np.uint64)), [32_000]
    )
    bits = bloom.build(keys, bloom.get_block_indices(keys, 1000), 1000)
    assert len(bloom.probe(bits, keys, bloom.get_block_indices(keys, 1000))) == len(
        keys
    )
    assert (
        0
        < len(
            bloom.probe(bits, absent_keys, bloom.get_block_indices(absent_keys, 1000))
        )
        < 2000
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 512])
def test_variant_groups_match_brute_force(spark, monkeypatch, broadcast_bytes):
    broadcast_sizes = []
    original_broadcast = SparkContext.broadcast

    def record_broadcast(sc, value):
        broadcast_sizes.append(value.nbytes)
        return original_broadcast(sc, value)

    monkeypatch.setattr(SparkContext, "broadcast", record_broadcast)
    counts = random_counts(1, 1500, "abÿ￮😀", 7)
    pairs = [pair for pair in combinations(counts, 2) if is_one_edit_apart(*pair)]
    result = group_variants(
        make_vocabulary_df(spark, counts.items()), broadcast_bytes=broadcast_bytes
    )
    assert_rows(result, variants(counts, pairs))
    assert max(broadcast_sizes) <= broadcast_bytes


def test_bloom_filter_prunes_candidates_and_join_removes_false_positives(spark):
    counts = random_counts(2, 60_000, "abcdefghijklmnopqrstuvwxyz", 8)
    words = make_vocabulary_df(
        spark, [(word, n) for word, n in counts.items() if len(word) > 3]
    )
    candidates = collect_sorted_rows(find_bloom_candidates(words), "word", "other")
    true_positives = [(word, other) for word, other in candidates if other in counts]
    assert 0 < len(candidates) - len(true_positives) < words.count() / 5
    assert (
        collect_sorted_rows(find_single_edit_pairs(words), "word", "other")
        == true_positives
    )


def test_grouping_handles_ties_ratios_chains_and_edge_case_rows(spark):
    long_word = "ab" * 50_000
    counts = [
        ("carts", 3),
        ("darts", 6),
        ("cards", 6),
        ("bards", 11),
        (long_word, 1),
        (long_word + "b", 2),
    ]
    counts += [("z" * length, 2**length) for length in range(1, 13)]
    chain = [("z" * length, "z" * (length + 1)) for length in range(1, 12)]
    pairs = [
        ("carts", "darts"),
        ("carts", "cards"),
        ("cards", "bards"),
        (long_word, long_word + "b"),
        *chain,
    ]
    edge_case_rows = [
        (None, 5),
        ("", 5),
        ("parts", None),
        ("tarts", 0),
        ("carts", 1),
        ("carts", 2),
    ]
    vocabulary = with_conflicting_columns(
        make_vocabulary_df(spark, counts[1:] + edge_case_rows), "form", "root", "other"
    )
    assert_rows(group_variants(vocabulary), variants(dict(counts), pairs))


def test_counts_words_across_full_texts(spark):
    texts = ["Élan ÉLAN, élan×x 語ab1ab", None, "", "ab " * 300_000, "AB", "AB"]
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts]), "word"
    )
    word_counts = count_words(extract_word_occurrences(docs), min_length=2, min_count=1)
    assert_rows(word_counts, [("ab", 300_004), ("Élan", 2), ("élan×x", 1)])
    assert_rows(count_words(extract_word_occurrences(docs), 3, 2), [("Élan", 2)])


def test_empty_input_has_no_variants(no_docs):
    result = group_variants(count_words(extract_word_occurrences(no_docs)))
    assert result.isEmpty()
    assert result.columns == ["word", "form", "root", "n", "n_near", "form_n"]
