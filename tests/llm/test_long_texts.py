"""Scalability tests on a multi-megabyte text whose thousands of matches require linear time."""

import pytest

from rxweave.llm.byte_repeats import remove_duplicate_bytes
from rxweave.llm.contamination import find_overlaps
from rxweave.llm.near_duplicates import mark_near_duplicates
from rxweave.llm.pii import find_personal_data
from rxweave.llm.quality import with_quality_metrics
from rxweave.llm.word_repeats import remove_repeats
from rxweave.runtime import materialize
from tests.compare import assert_rows
from tests.llm.samples import documents, generate_text

NUM_REPEATS = 8000
# The email address is synthetic test data.
REPEATED_TEXT = f"{generate_text(1, 59)} ann@example.org"


@pytest.fixture(scope="module")
def long_doc(spark):
    text = " ".join(f"{REPEATED_TEXT} verse{i}of{i}" for i in range(NUM_REPEATS))
    return materialize(documents(spark, [(1, text)]))


def test_quality_metrics(long_doc):
    metrics = with_quality_metrics(long_doc).select("n_words", "n_repeat_words")
    assert_rows(metrics, [(61 * NUM_REPEATS, 60 * NUM_REPEATS)])


def test_word_deduplication(long_doc):
    cleaned = remove_repeats(long_doc).selectExpr("n_removed", "size(split(text, ' '))")
    assert_rows(cleaned, [(60 * (NUM_REPEATS - 1), 60 + NUM_REPEATS)])


def test_byte_deduplication(long_doc):
    cleaned = remove_duplicate_bytes(long_doc).first()
    assert len(cleaned.removed_spans) == NUM_REPEATS and "example" not in cleaned.text


def test_benchmark_overlap(spark, long_doc):
    overlaps = find_overlaps(
        long_doc, documents(spark, [(1, REPEATED_TEXT)]).toDF("item_id", "text")
    )
    assert_rows(
        overlaps.selectExpr("size(matches)", "n_hit"), [(NUM_REPEATS, 62 * NUM_REPEATS)]
    )


def test_pii_detection(long_doc):
    assert_rows(
        find_personal_data(long_doc).selectExpr("size(pii_spans)"), [(NUM_REPEATS,)]
    )


def test_benchmark_overlap_with_periodic_text(spark):
    docs = documents(spark, [(1, "0 " * 1_000_000)])
    overlaps = find_overlaps(
        docs, documents(spark, [(1, "0 " * 300)]).toDF("item_id", "text")
    )
    assert_rows(overlaps.select("n_words", "n_hit"), [(1_000_000, 1_000_000)])


def test_near_duplicates(long_doc):
    longer = long_doc.selectExpr("2L", "text || ' and three more'")
    halved = long_doc.selectExpr("3L", "left(text, length(text) DIV 2)")
    marked = mark_near_duplicates(long_doc.union(longer).union(halved))
    assert_rows(marked.select("doc_id", "class_id"), [(1, 1), (2, 1), (3, 3)])
