import re

import numpy as np
import pyarrow as pa
import pytest

from rxweave.llm import queries, routing
from rxweave.llm.routing import FAN_OUT, PACKETS, RoutingNetwork, Records
from rxweave.llm.word_repeats import find_repeats, remove_repeats
from rxweave.llm.words import WORD_PATTERN
from rxweave.operators.groups import per_group
from tests.compare import (
    assert_matches_sql,
    assert_rows,
    collect_sorted_rows,
    stored_steps,
)
from tests.llm.samples import (
    assert_columns_preserved,
    documents,
    apply_random_edits,
    collect_in_corpus_order,
    generate_text,
)


def assert_matches_brute_force(docs, window: int, **options) -> None:
    input_rows = collect_in_corpus_order(docs)
    seen_ngrams = set()
    expected = {}
    for document in dict.fromkeys(input_rows):
        words, removed_positions = re.findall(WORD_PATTERN, document[1]), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen_ngrams:
                removed_positions.update(range(start, start + window))
            seen_ngrams.add(ngram)
        remaining_words = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        expected[document] = document[0], len(removed_positions), remaining_words
    cleaned_df = remove_repeats(docs, window, **options)
    remaining_words = f"regexp_extract_all(coalesce(text, ''), r'{WORD_PATTERN}', 0)"
    assert_rows(
        cleaned_df.selectExpr("doc_id", "n_removed", remaining_words),
        map(expected.get, input_rows),
    )


@pytest.mark.parametrize(
    "options", [{}, {"shard_bytes": 20_000, "crowd": 2, "fan_out": 3}]
)
def test_edge_case_documents_match_brute_force(odd_docs, options):
    assert_matches_brute_force(odd_docs, 20, **options)


@pytest.mark.parametrize(
    ("window", "vocabulary", "crowd"),
    [(1, 3000, 2), (7, 3, 10_000), (12, 2, 10_000), (12, 2, 55)],
)
def test_deduplicates_blocks_repeated_in_many_contexts(
    spark, window, vocabulary, crowd
):
    docs = documents(
        spark, [(n, generate_text(n, 3 * n, vocabulary)) for n in range(50)]
    )
    assert_matches_brute_force(docs, window, shard_bytes=4000, crowd=crowd)


def test_deduplicates_boilerplate_and_near_duplicates(spark):
    passage = generate_text(1, 45)
    original = generate_text(2, 200)
    texts = [
        f"{generate_text(100 + n, n % 23, 4)} {passage} {generate_text(300 + n, 9, 4)}"
        for n in range(150)
    ]
    texts += [apply_random_edits(original, n, n % 12) for n in range(100)]
    docs = documents(spark, list(enumerate(texts)))
    assert_matches_brute_force(docs, 20, shard_bytes=30_000, crowd=120, fan_out=4)


def test_reports_full_repeated_span_with_source(spark):
    passage = generate_text(1, 137)
    input_rows = [
        (1, f"{generate_text(2, 13)} {passage} a"),
        (2, f"b\nc  {passage}\td\n"),
        (3, generate_text(1, 19)),
    ]
    docs = documents(spark, input_rows)
    repeats_df = find_repeats(docs, shard_bytes=500)
    assert_rows(repeats_df.drop("text_hash", "source_hash"), [(2, 2, 139, 1, 13)])
    assert collect_sorted_rows(remove_repeats(docs), "doc_id", "text") == [
        input_rows[0],
        (2, "b\nc\td"),
        input_rows[2],
    ]


def test_handles_extra_columns_null_text_and_empty_input(odd_docs, no_docs):
    cleaned_df = remove_repeats(odd_docs.selectExpr("*", "'mine' AS n_removed"))
    assert_columns_preserved(cleaned_df)
    assert collect_sorted_rows(
        cleaned_df.filter("doc_id = 1"), "text", "n_removed"
    ) == [(None, 0)]
    assert remove_repeats(no_docs).isEmpty()
    assert find_repeats(odd_docs.filter("text IS NULL")).isEmpty()


@pytest.mark.parametrize(("buckets", "hops"), [(220, 1), (10**6, 2), (25 * 10**6, 3)])
def test_packets_per_shard_are_bounded_by_fan_out(buckets, hops):
    network = RoutingNetwork(buckets)
    records = Records(*np.random.default_rng(0).integers(0, buckets, (4, 500_000)))
    packets = pa.table(network.send(records))
    assert len(packets) <= FAN_OUT and len(network.spans()) == hops
    assert sorted(zip(*Records.of(packets), strict=True)) == sorted(
        zip(*records, strict=True)
    )


@pytest.mark.parametrize(("size", "fan_out"), [(33, 32), (80, 32), (70, 8)])
def test_relay_load_does_not_exceed_records_per_sender(
    spark, monkeypatch, size, fan_out
):
    network = RoutingNetwork(size, fan_out)
    bucket_ids = np.arange(size)
    relay_loads = []

    def send_to_all_buckets(group: pa.Table) -> dict:
        return network.send(
            Records(
                bucket_ids,
                np.full(size, group["id"][0].as_py()),
                bucket_ids,
                bucket_ids,
            )
        )

    def per_group_spy(relay_df, by, *args):
        relay_loads.extend(
            collect_sorted_rows(
                relay_df.selectExpr(*by, "length(key) / 4 AS n").groupBy(by).sum("n")
            )
        )
        return per_group(relay_df, by, *args)

    monkeypatch.setattr(routing, "per_group", per_group_spy)
    packets_df = per_group(spark.range(size), ["id"], send_to_all_buckets, PACKETS)
    delivered = [
        (bucket_id, sender)
        for bucket_id, senders in collect_sorted_rows(
            network.deliver(packets_df, "id", "place"), "place", "sender"
        )
        for sender in np.frombuffer(senders, np.uint32)
    ]
    assert sorted(delivered) == [
        (bucket_id, sender) for bucket_id in bucket_ids for sender in bucket_ids
    ]
    assert max(load for *_, load in relay_loads) <= size


def test_materialized_shards_are_not_reshuffled(odd_docs):
    with stored_steps() as steps:
        find_repeats(odd_docs, shard_bytes=20_000)
    assert steps and not any(
        "text" in exchange for step in steps for exchange in step.exchanges
    )


def test_query_matches_reference_sql(spark, medium_data):
    cleaned_df = queries.repeated_words(spark, medium_data)
    assert_matches_sql(cleaned_df, queries.REPEATED_WORDS_SQL, medium_data)
