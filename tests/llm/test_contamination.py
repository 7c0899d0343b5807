import re
import string

import pytest

from rxweave.llm import queries
from rxweave.llm.contamination import (
    drop_contaminated,
    longest_matches,
    mark_contamination,
)
from rxweave.runtime import materialize
from tests.compare import (
    assert_matches_sql,
    assert_rows,
    get_physical_plan,
    collect_sorted_rows,
)
from tests.llm.samples import (
    assert_columns_preserved,
    documents,
    collect_in_corpus_order,
    generate_text,
)

ITEMS_SCHEMA = "item_id STRING, text STRING"
ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokenize_words(text: str | None) -> tuple[str, ...]:
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            (text or "").translate(ASCII_LOWERCASE_TABLE),
        )
    )


def brute_force_contamination(docs, items: list[tuple], window: int) -> list[tuple]:
    item_ids_by_ngram: dict[tuple, set] = {}
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram.setdefault(words[start : start + window], set()).add(
                item_id
            )
    results = []
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in collect_in_corpus_order(docs):
        words = tokenize_words(text)
        hit_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(words[start : start + size]):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids - {None}
        contaminated = 20 * len(hit_positions) >= len(words) > 0
        results.append(
            (doc_id, len(words), len(hit_positions), sorted(matched_ids), contaminated)
        )
    return results


def assert_matches_brute_force(
    docs, items: list[tuple], window: int, **options
) -> None:
    benchmark = docs.sparkSession.createDataFrame(items, ITEMS_SCHEMA)
    marked = mark_contamination(docs, benchmark, window=window, **options)
    actual = marked.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated")
    assert_rows(actual, brute_force_contamination(docs, items, window))


@pytest.mark.parametrize("options", [{}, {"shard_bytes": 3000, "block_bytes": 500}])
def test_handles_edge_case_documents_and_items(odd_docs, options):
    items = [
        ("passage", generate_text(1, 40).replace(" ", ", ").replace("k", "K")),
        ("passage", generate_text(9, 13)),
        ("overlapping", generate_text(1, 50)),
        ("short", "One!"),
        ("short", "One!"),
        ("echo", "la " * 30),
        ("buried", generate_text(7, 14)),
        (None, generate_text(12, 20)),
        ("null", None),
        ("wordless", "?! ..."),
    ]
    assert_matches_brute_force(odd_docs, items, 13, **options)


def test_matches_brute_force_with_small_vocabulary(spark):
    docs = documents(spark, [(n, generate_text(n, 4 * n, 3)) for n in range(40)])
    items = [(str(n), generate_text(100 + n, 4 + n, 3)) for n in range(12)]
    assert_matches_brute_force(docs, items, 7, shard_bytes=5000)


def test_drops_documents_with_at_least_five_percent_overlap(spark, odd_docs, no_docs):
    item = generate_text(50, 13)
    benchmark = spark.createDataFrame([("a", item)], ITEMS_SCHEMA)
    texts = [
        f"{generate_text(1, 247)} {item}",
        f"{generate_text(1, 248)} {item}",
        generate_text(50, 12),
    ]
    docs = documents(spark, list(enumerate(texts))).selectExpr(
        "*", "'mine' AS contaminated"
    )
    decontaminated = drop_contaminated(docs, benchmark)
    assert collect_sorted_rows(decontaminated, "doc_id", "contaminated") == [
        (1, "mine"),
        (2, "mine"),
    ]
    assert drop_contaminated(no_docs, benchmark).isEmpty()
    unfiltered = drop_contaminated(odd_docs, benchmark.limit(0))
    assert unfiltered.count() == odd_docs.count()
    assert_columns_preserved(unfiltered)


def test_dropping_few_documents_does_not_shuffle_text(spark):
    session = spark.newSession()
    # The full overlap table exceeds this broadcast threshold; the contaminated keys do not.
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "4000")
    docs = materialize(
        documents(session, [(n, generate_text(n, 20)) for n in range(3000)])
    )
    decontaminated = drop_contaminated(
        docs, session.createDataFrame([("a", generate_text(7, 20))], ITEMS_SCHEMA)
    )
    assert "hashpartitioning" not in get_physical_plan(decontaminated)
    assert set(range(3000)) - {row.doc_id for row in decontaminated.collect()} == {7}


def test_finds_longest_matches_across_shards(spark):
    texts = ["x b c d", "y y c d e f g", "c d e f g", "e f g h", "p q"]
    docs = documents(spark, list(enumerate(texts)))
    items = [
        ("long", "a b c d e f g h"),
        ("tie", "y y c z x b c"),
        ("weak", "p q"),
        ("none", ""),
    ]
    actual = longest_matches(
        docs, spark.createDataFrame(items, ITEMS_SCHEMA), 3, shard_bytes=1
    )
    assert_rows(actual, [("long", 5, 2, 1, 2), ("tie", 3, 0, 1, 0)])


def test_query_matches_reference_sql(spark, medium_data):
    marked = queries.benchmark_overlap(spark, medium_data)
    assert not marked.filter("contaminated").isEmpty()
    assert_matches_sql(marked, queries.BENCHMARK_OVERLAP_SQL, medium_data)
