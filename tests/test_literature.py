"""Tests for phrase matching and persisted literature evidence."""

from dataclasses import replace

from pyspark.sql.functions import sort_array

from rxweave.operators.enrich import build_item_catalog
from rxweave.operators.literature import (
    Lexicon,
    collect_item_mechanisms,
    count_literature_hits,
)
from tests.compare import collect_sorted_rows
from tests.helpers import create_df, make_sample_literature, make_sample_metadata


def test_names_match_consecutive_whole_words(spark):
    expected_by_text = {
        "ALPHA–\nroot, beta": ["a", "b"],
        "alpha alpha root": ["a"],
        "Jiǎ": ["a"],
        "jia alpha rooted betas; alpha and root; alpha": None,
        "": None,
        None: None,
    }
    literature = make_sample_literature(spark, *expected_by_text)
    mentions = Lexicon(literature.catalog).mentions(literature.articles)
    items_by_doc = dict(mentions.select("doc_id", sort_array("items")).collect())
    assert [
        items_by_doc.get(doc_id) for doc_id in range(len(expected_by_text))
    ] == list(expected_by_text.values())


def test_context_phrase_filters_hits(spark):
    literature = make_sample_literature(spark, "beta, itch", "beta, itch in Dry-Skin")
    for phrase, expected in [
        ("dry skin", [(1,)]),
        (None, [(0,), (1,)]),
        ("absent", []),
    ]:
        contexts = create_df(
            spark, [("x", phrase)], "cohort STRING, search_phrase STRING"
        )
        assert collect_sorted_rows(literature.links(contexts), "doc_id") == expected


def test_mechanisms_are_filtered_by_min_docs(spark):
    hits = count_literature_hits(
        make_sample_literature(spark, "beta itch mast cell", "itch beta").links()
    )
    assert collect_sorted_rows(collect_item_mechanisms(hits)) == [
        ("x", "b", ["itch", "mast cell"])
    ]
    assert collect_sorted_rows(collect_item_mechanisms(hits, min_docs=2)) == [
        ("x", "b", ["itch"])
    ]


def test_stored_evidence_is_reused_without_reading_articles(spark, tmp_path):
    path = f"{tmp_path}/evidence"
    metadata = make_sample_metadata(spark)
    literature = replace(
        make_sample_literature(spark, "alpha root, beta: itch"),
        catalog=build_item_catalog(metadata.names, metadata.features),
    )
    stored_df = literature.stored_evidence(path).selectExpr(
        "item", "kampo", "features[0]"
    )
    assert collect_sorted_rows(stored_df) == [("a", None, 1), ("b", "Beta", None)]

    unreadable_df = literature.articles.filter("raise_error(doc_text) IS NULL")
    assert (
        replace(literature, articles=unreadable_df).stored_evidence(path).count() == 2
    )
    refreshed_df = make_sample_literature(spark, "beta, mast cell").stored_evidence(
        path, refresh=True
    )
    assert collect_sorted_rows(refreshed_df, "item", "keyword") == [("b", "mast cell")]
