"""Test article indexing and search against brute-force evaluation of each query on each text."""

import random
import re
from dataclasses import replace
from datetime import datetime
from itertools import product

import pytest
from pyspark.sql.functions import raise_error

from rxweave.operators.enrich import with_search_terms
from rxweave.plans.dataset import Dataset
from rxweave.search import index as index_module
from rxweave.search.drugs import find_drug_keyword_matches
from rxweave.search.evaluation import search_articles
from rxweave.search.index import add_articles, index_articles, open_index
from rxweave.search.syntax import ACCEPT, compile_search
from tests.compare import (
    assert_rows,
    get_shuffled_columns,
    get_physical_plan,
    collect_sorted_rows,
    stored_steps,
)
from tests.helpers import create_df

FETCHED = datetime(2020, 1, 1)
WORDS = ["radix", "tang", "itch", "mast", "cell", "jiǎ", "藥", "7"]
NAMES = "item STRING, latin STRING, pinyin STRING, kampo STRING"


def create_abstracts_df(spark, *texts):
    return create_df(
        spark, [(n, 2000, text, FETCHED) for n, text in enumerate(texts)], "abstracts"
    )


def generate_random_query(rng: random.Random, depth: int) -> str:
    if depth == 0 or rng.random() < 0.2:
        return '"{}"'.format(
            "-".join(rng.choices([*WORDS, "absent"], k=rng.randint(1, 3)))
        )
    subqueries = [
        generate_random_query(rng, depth - 1) for _ in range(rng.randint(2, 3))
    ]
    query = rng.choice([" AND ", " OR "]).join(subqueries)
    return f"({query})" if rng.random() < 0.7 else query


def holds(search: str, contains_phrase) -> bool:
    """Evaluate a query using Python's `and` and `or`, which have the same precedence as AND and OR."""
    expression = re.sub(
        r'"(.*?)"', lambda match: str(contains_phrase(match[1])), search
    )
    return eval(expression.replace("AND", "and").replace("OR", "or"))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    return [" ".join(rng.choices(WORDS, k=rng.randint(1, 40))) for _ in range(60)]


@pytest.fixture(scope="module")
def index_path(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("index"))
    index_articles(create_abstracts_df(spark, *texts), path)
    return path


@pytest.mark.parametrize(
    "search",
    [
        '"a"',
        '"a" OR "b" AND "c"',
        '("a" OR "b") AND ("c" OR "d" AND "a")',
        '(("a")AND("b"))OR"c"',
    ],
)
def test_compiled_query_matches_truth_table(search):
    steps = compile_search(search)
    for truth_values in product([False, True], repeat=4):
        assignment = dict(zip("abcd", truth_values, strict=True))
        step_idx = 0
        while step_idx >= 0:
            step_idx = (
                steps[step_idx].if_found
                if assignment[steps[step_idx].text]
                else steps[step_idx].if_missing
            )
        assert (step_idx == ACCEPT) == holds(
            search.replace("OR", " OR "), assignment.get
        )


@pytest.mark.parametrize(
    "search",
    [
        "a",
        '"a',
        '"a" "b"',
        '"a" AND',
        'OR "a"',
        '("a"',
        '"a")',
        "()",
        '"a" NOT "b"',
        '"a" and "b"',
    ],
)
def test_malformed_queries_are_rejected(search):
    with pytest.raises(ValueError, match="search|phrases"):
        compile_search(search)


def test_operators_and_quotes_inside_phrases_are_literals():
    steps = compile_search('"AND" AND ("x-("y")" OR "this OR that")')
    assert [step[:2] for step in steps] == [
        ("AND", 0),
        ('x-("y")', 1),
        ("this OR that", 1),
    ]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_random_queries_match_brute_force(
    spark, texts, index_path, monkeypatch, broadcast_limit
):
    session = spark.newSession()
    rng = random.Random(1)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    if broadcast_limit == "-1":
        monkeypatch.setattr(index_module, "_PUSHED_TERMS", 2)
    searches = sorted({generate_random_query(rng, 3) for _ in range(150)})
    expected = [
        (search, doc_id)
        for search, (doc_id, text) in product(searches, enumerate(texts))
        if holds(
            search,
            lambda phrase, text=text: f" {phrase.replace('-', ' ')} " in f" {text} ",
        )
    ]
    assert 500 < len(expected) < len(searches) * len(texts) - 500
    matches = search_articles(open_index(session, index_path), searches)
    assert_rows(matches.select("search", "doc_id"), expected)


def test_match_positions_include_overlaps_and_are_grouped_by_clause(spark, tmp_path):
    articles = create_abstracts_df(
        spark, "La-la,\nLA; itch la", None, "", "?!", "lá lá itch"
    )
    index = index_articles(articles, str(tmp_path))
    searches = [
        '("la la" OR "nothing" OR "itch la") AND "ITCH"',
        '"--" OR "lá"',
        '"?"',
        " ",
    ]
    assert_rows(
        search_articles(index, searches).select("doc_id", "phrases", "positions"),
        [(0, ["itch", "itch la", "la la"], [[0, 1, 3], [3]]), (4, ["lá"], [[0, 1]])],
    )


def test_drug_name_and_keyword_must_match_same_article_version(spark, tmp_path):
    refetched_at = datetime(2021, 1, 1)
    versions = [
        (1, 2000, "alpha root", FETCHED),
        (1, 2000, "itch", FETCHED),
        (2, 2000, "itch, or alpha root", FETCHED),
        (2, 2000, "itch, or alpha root", FETCHED),
        (2, None, "jiǎ for itch", FETCHED),
        (2, 2000, "itch jiǎ", refetched_at),
    ]
    index = index_articles(create_df(spark, versions, "abstracts"), str(tmp_path))
    names = create_df(
        spark, [("a", 'Alpha "root" ', "jiǎ", '" OR "'), ("b", None, "", " ")], NAMES
    )
    keywords = create_df(
        spark, [("Itch",), ('"itch"',), (None,), ("-",)], "keyword STRING"
    )
    assert_rows(
        find_drug_keyword_matches(index, names, keywords),
        [
            ("a", "itch", 2, FETCHED, [0, 1, 2], [0, 2]),
            ("a", "itch", 2, refetched_at, [1], [0]),
        ],
    )


def test_stored_search_terms_are_valid_queries(spark, odd_data, tmp_path):
    data = Dataset(spark, odd_data)
    index = index_articles(data.articles(), str(tmp_path / "index"))
    terms = with_search_terms(data.names()).selectExpr("item", "search_term1 AS search")
    matches = set(collect_sorted_rows(search_articles(index, terms), "item", "doc_id"))
    assert (
        matches
        >= set(collect_sorted_rows(data.literature().links(), "item", "doc_id"))
        != set()
    )


def test_indexed_evidence_matches_full_scan(spark, odd_data, tmp_path):
    literature = Dataset(spark, odd_data).literature()
    index = index_articles(literature.articles, str(tmp_path / "index"))
    unreadable_articles = literature.articles.withColumn(
        "doc_text", raise_error("read").cast("string")
    )
    indexed_literature = replace(literature, articles=unreadable_articles, index=index)
    expected = collect_sorted_rows(
        literature.stored_evidence(str(tmp_path / "scanned"))
    )
    assert expected
    assert_rows(
        indexed_literature.stored_evidence(str(tmp_path / "searched")), expected
    )


def test_only_a_complete_index_is_reused(spark, tmp_path):
    def find_doc_ids(index, search):
        return collect_sorted_rows(search_articles(index, [search]), "doc_id")

    path = str(tmp_path)
    updated_articles = create_abstracts_df(spark, "other", "new words")
    with pytest.raises(FileNotFoundError):
        open_index(spark, path)
    index_articles(create_abstracts_df(spark), path)
    assert find_doc_ids(index_articles(updated_articles, path), '"words"') == []
    assert find_doc_ids(
        index_articles(create_abstracts_df(spark, "words"), path, True), '"words"'
    ) == [(0,)]
    (tmp_path / "postings" / "_INDEX_COMPLETE").unlink()
    assert find_doc_ids(index_articles(updated_articles, path), '"words"') == [(1,)]


def test_search_prunes_to_one_shard_and_shuffles_postings_once(spark, index_path):
    with stored_steps() as steps:
        matches = search_articles(
            open_index(spark, index_path), ['"itch" AND "itch itch"']
        )
    plan = get_physical_plan(matches)
    assert re.search(r"PartitionFilters: \[.*\(shard#\d+ = \d+\)", plan)
    assert "EqualTo(term,itch)" in plan
    assert len(get_shuffled_columns(matches)) == 1
    assert not any("positions" in step.plan for step in steps)


def test_incremental_index_with_overlapping_batches_matches_full_build(
    spark, texts, index_path, tmp_path
):
    path = str(tmp_path)
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "13")
    for session, count in ((spark, 20), (other_session, 45), (spark, 60), (spark, 60)):
        incremental_index = add_articles(
            create_abstracts_df(session, *texts[:count], None, "?!"), path
        )
    full_index = open_index(spark, index_path)
    assert len(list(tmp_path.glob("additions/*/*"))) == 2
    assert collect_sorted_rows(incremental_index.postings) == collect_sorted_rows(
        full_index.postings
    )
    assert collect_sorted_rows(incremental_index.lexicon) == collect_sorted_rows(
        full_index.lexicon
    )
    searches = ['("radix tang" OR "藥") AND "mast cell"']
    assert (
        collect_sorted_rows(search_articles(incremental_index, searches))
        == collect_sorted_rows(search_articles(full_index, searches))
        != []
    )


def test_incremental_index_ignores_incomplete_and_superseded_additions(spark, tmp_path):
    def collect_term_counts(index):
        return collect_sorted_rows(index.lexicon, "term", "n_texts")

    path = str(tmp_path)
    undated_articles = create_df(spark, [(7, None, "itch", FETCHED)], "abstracts")
    index_articles(create_abstracts_df(spark), path)
    add_articles(undated_articles, path)
    assert collect_term_counts(add_articles(undated_articles, path)) == [("itch", 1)]
    next(tmp_path.glob("additions/*/*/postings/_INDEX_COMPLETE")).unlink()
    assert collect_term_counts(open_index(spark, path)) == []
    assert collect_term_counts(add_articles(undated_articles, path)) == [("itch", 1)]
    index_articles(create_abstracts_df(spark, "tang"), path, refresh=True)
    assert collect_term_counts(
        add_articles(create_abstracts_df(spark, "tang"), path)
    ) == [("tang", 1)]
