import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from rxweave.llm import corpus, near_duplicates, queries
from rxweave.llm.bagminhash import Bags, compute_signatures
from rxweave.llm.corpus import KEY, fetch_texts, select_keyed_texts, anti_join_by_key
from rxweave.llm.near_duplicates import (
    drop_near_duplicates,
    mark_near_duplicates,
    with_bags,
)
from rxweave.llm.words import WORD_PATTERN
from rxweave.runtime import materialize
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.samples import (
    assert_columns_preserved,
    documents,
    apply_random_edits,
    collect_in_corpus_order,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def count_shingles(text: str) -> Counter:
    words = re.findall(WORD_PATTERN, text)
    return Counter(" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def brute_force_representatives(rows: list[tuple]) -> list[int]:
    """Compare all pairs and return the lowest row index in each row's connected component."""
    bags, labels = [count_shingles(text) for _, text in rows], list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        overlap = sum(
            min(bags[a][shingle], bags[b][shingle])
            for shingle in bags[a].keys() & bags[b].keys()
        )
        if overlap and 9 * overlap >= 4 * (bags[a].total() + bags[b].total()):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels


def expected_clusters(docs) -> list[tuple]:
    rows = collect_in_corpus_order(docs)
    representatives = brute_force_representatives(rows)
    pairs = zip(rows, representatives, strict=True)
    return [
        (row[0], rows[i][0], representatives.count(i), row == rows[i])
        for row, i in pairs
    ]


@pytest.mark.parametrize(
    "weights",
    [
        ([1], [3]),
        ([1, 1, 1, 0], [0, 1, 1, 1]),
        ([5, 100, 2], [6, 37, 0]),
        ([9**9, 1], [8**9, 7]),
    ],
)
def test_signatures_estimate_weighted_jaccard_similarity(weights):
    weights = np.array(weights)
    bag_ids, elements = np.nonzero(weights)
    bags = Bags(
        elements.astype(np.uint64),
        weights[bag_ids, elements],
        np.searchsorted(bag_ids, [0, 1, 2]),
    )
    match_rate = np.mean(
        [np.equal(*compute_signatures(bags, 256, seed)) for seed in range(100)]
    )
    assert match_rate == pytest.approx(
        weights.min(0).sum() / weights.max(0).sum(), abs=0.01
    )


def test_signature_is_independent_of_other_bags():
    elements = np.arange(900, dtype=np.uint64)
    weights = np.arange(900) % 5 + 1
    batched = compute_signatures(Bags(elements, weights, np.array([0, 3, 900])), 64)
    single = compute_signatures(Bags(elements[3:], weights[3:], np.array([0, 897])), 64)
    assert np.array_equal(batched[1], single[0])


def test_clusters_match_brute_force(spark):
    original = generate_text(1, 120)
    passage = generate_text(2, 100)
    revisions = [generate_text(3, 120)]
    for step in range(25):
        revisions.append(apply_random_edits(revisions[-1], step, 3))
    texts = [apply_random_edits(original, n, n % 9) for n in range(200)] + revisions
    texts += [f"{passage} {generate_text(10 + n, 4 + n % 25)}" for n in range(80)]
    docs = documents(spark, [(n * 7919 % 1000, text) for n, text in enumerate(texts)])
    assert_rows(mark_near_duplicates(docs).drop("text"), expected_clusters(docs))


def make_templated_docs(count: int) -> list[tuple]:
    """Generate documents from a 240-word template with 12 slots of four possible values each.

    About one pair in 70 is a near-duplicate.
    """
    rng = random.Random(count)
    template = generate_text(1, 240).split()
    texts = [
        [
            f"{word}{rng.randrange(4)}" if i % 20 == 9 else word
            for i, word in enumerate(template)
        ]
        for _ in range(count)
    ]
    return list(enumerate(map(" ".join, texts)))


def test_templated_docs_match_brute_force_with_salted_joins(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs = documents(session, make_templated_docs(250))
    assert_rows(mark_near_duplicates(docs).drop("text"), expected_clusters(docs))


def test_comparisons_scale_linearly_for_templated_docs(spark, monkeypatch):
    pair_counts = []

    def with_bags_spy(pairs, bags):
        pair_counts[-1] += pairs.count()
        return with_bags(pairs, bags)

    monkeypatch.setattr(near_duplicates, "with_bags", with_bags_spy)
    for count in (800, 3200):
        pair_counts.append(0)
        marked = mark_near_duplicates(documents(spark, make_templated_docs(count)))
        assert_rows(marked.select("class_id", "class_size").distinct(), [(0, count)])
    assert (
        pair_counts[1] < 6 * pair_counts[0] and pair_counts[1] < 3200 * 150
    ), pair_counts


@pytest.mark.parametrize(
    ("broadcast_limit", "words"), [("10m", 9), ("-1", 9), ("-1", 1)]
)
def test_prefilter_size_does_not_affect_join_results(
    spark, monkeypatch, broadcast_limit, words
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    monkeypatch.setattr(corpus, "_FILTER_WORDS", words)
    rows = make_edge_case_rows() + [(doc_id, "short") for doc_id in range(100, 200)]
    docs = with_conflicting_columns(documents(session, rows))
    predicate = "doc_id IS NULL OR doc_id % 3 = 0"
    keys = materialize(select_keyed_texts(docs.where(predicate)).select(KEY).distinct())
    assert_rows(
        fetch_texts(select_keyed_texts(docs), keys),
        collect_sorted_rows(select_keyed_texts(docs.where(predicate))),
    )
    assert_rows(
        anti_join_by_key(docs, keys),
        collect_sorted_rows(docs.where(f"NOT ({predicate})")),
    )


def test_threshold_is_inclusive_and_counts_repeated_shingles(spark):
    phrase = generate_text(3, 10) + " "
    texts = [
        generate_text(1, 104),
        generate_text(1, 84),
        generate_text(2, 104),
        generate_text(2, 83),
        phrase * 5,
        phrase * 20,
    ]
    marked = mark_near_duplicates(documents(spark, list(enumerate(texts))))
    assert_rows(marked.select("doc_id", "class_id"), enumerate([0, 0, 2, 3, 4, 5]))


def test_keeps_one_edge_case_row_per_cluster(odd_docs):
    rows = collect_in_corpus_order(odd_docs)
    deduplicated = drop_near_duplicates(odd_docs.selectExpr("*", "'mine' AS kept"))
    expected = [rows[i] for i in set(brute_force_representatives(rows))]
    assert_rows(deduplicated.selectExpr("doc_id", "coalesce(text, '')"), expected)
    assert_columns_preserved(deduplicated, "kept")


def test_query_matches_brute_force(spark, small_data):
    expected = expected_clusters(spark.read.parquet(f"{small_data}/documents.parquet"))
    assert_rows(queries.near_duplicate_classes(spark, small_data), expected)


def test_skewed_join_key_is_spread_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    neighbors = session.range(1, 30_001)
    bags = session.range(30_001).selectExpr("id", "array(id) AS bag")
    for pair_exprs in (("id", "0L"), ("0L", "id")):
        joined = with_bags(neighbors.selectExpr(*pair_exprs).toDF("id", "other"), bags)
        actual = joined.selectExpr("*", "spark_partition_id() AS task").toPandas()
        assert sorted(actual.id + actual.other) == list(range(1, 30_001))
        assert actual.bag.str[0].equals(actual.id) and actual.other_bag.str[0].equals(
            actual.other
        )
        assert actual.task.value_counts().max() < len(actual) / 3
