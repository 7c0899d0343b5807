import hashlib
import random
import re
from collections import Counter

import pytest

from rxweave.llm import queries
from rxweave.llm.byte_repeats import remove_duplicate_bytes
from tests.compare import assert_rows
from tests.llm.samples import (
    assert_columns_preserved,
    documents,
    collect_in_corpus_order,
    generate_text,
)


def brute_force_deduplicate(docs, length: int) -> list[tuple]:
    """Return the ID, removed spans and remaining bytes for each document."""
    encoded_docs = [
        (doc_id, text.encode()) for doc_id, text in collect_in_corpus_order(docs)
    ]

    def hash_windows(raw: bytes) -> list[int]:
        return [
            hash(raw[start : start + length]) for start in range(len(raw) - length + 1)
        ]

    counts = Counter(
        window_hash for _, raw in encoded_docs for window_hash in hash_windows(raw)
    )
    results = []
    for doc_id, raw in encoded_docs:
        duplicate_mask = bytearray(len(raw))
        for start, window_hash in enumerate(hash_windows(raw)):
            if counts[window_hash] > 1:
                duplicate_mask[start : start + length] = b"x" * length
        kept_bytes = bytes(
            byte
            for byte, is_duplicate in zip(raw, duplicate_mask, strict=True)
            if not is_duplicate
        )
        results.append(
            (
                doc_id,
                [match.span() for match in re.finditer(b"x+", duplicate_mask)],
                kept_bytes,
            )
        )
    return results


def assert_matches_brute_force(docs, length: int, **options):
    cleaned = remove_duplicate_bytes(docs, length, **options)
    assert_rows(
        cleaned.select("doc_id", "removed_spans", "kept_bytes"),
        brute_force_deduplicate(docs, length),
    )
    return cleaned


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    cleaned = assert_matches_brute_force(
        odd_docs.selectExpr("*", "1 AS kept_bytes"), 400
    )
    assert_columns_preserved(cleaned)
    assert cleaned.filter("text IS NULL").count() == 2
    assert remove_duplicate_bytes(no_docs).isEmpty()


@pytest.mark.parametrize("length", [1, 13])
def test_matches_brute_force_with_small_alphabet(spark, length):
    rng = random.Random(length)
    texts = ["".join(rng.choices("a\0", k=4 * n)) + chr(48 + n) for n in range(40)]
    assert_matches_brute_force(
        documents(spark, list(enumerate(texts))), length, shard_bytes=3000
    )


def test_handles_skew_from_passage_shared_by_all_documents(spark):
    passage = generate_text(1, 25)
    texts = [
        f"{generate_text(100 + n, 12, 9)} {passage} {generate_text(300 + n, 12, 9)}"
        for n in range(120)
    ]
    assert_matches_brute_force(
        documents(spark, list(enumerate(texts))), 100, shard_bytes=900
    )


def test_handles_boundaries_overlaps_and_split_characters(spark):
    texts = ["0123456789", "<0123456789>", "abcdefghi", "abcdefghi", "z" * 11, "y" * 10]
    texts += ["KLMNO", "PQRST", "KLMNOPQRST", "-ABCDEFGHIé-", "+ABCDEFGHIè+"]
    cleaned = remove_duplicate_bytes(documents(spark, list(enumerate(texts))), 10)
    expected = ["", "<>", *texts[2:4], "", *texts[5:9], "--", "++"]
    assert_rows(cleaned.select("doc_id", "text"), enumerate(expected))
    assert_rows(
        cleaned.filter("doc_id = 9").select("kept_bytes", "n_removed"),
        [(b"-\xa9-", 10)],
    )


def test_query_matches_brute_force(spark, small_data):
    expected = []
    for doc_id, spans, kept_bytes in brute_force_deduplicate(
        spark.read.parquet(f"{small_data}/documents.parquet"), 400
    ):
        num_removed = sum(end - start for start, end in spans)
        summary = (
            len(kept_bytes) + num_removed,
            num_removed,
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        expected.append((doc_id, *summary, spans, kept_bytes.decode(errors="ignore")))
    assert_rows(queries.duplicated_bytes(spark, small_data), expected)


def test_decoding_drops_only_partial_characters(spark):
    replacement_char = "\N{REPLACEMENT CHARACTER}"
    shared = "what both texts say"
    # The characters on either side of the shared words differ by one byte between the texts.
    texts = [
        f"{replacement_char}a{replacement_char}é{shared}😀{replacement_char}b{replacement_char}",
        f"c©{shared}😁",
    ]
    docs = spark.createDataFrame(enumerate(texts), "doc_id BIGINT, text STRING")
    cleaned = sorted(
        remove_duplicate_bytes(docs, length=12).select("doc_id", "text").collect()
    )
    assert [row.text for row in cleaned] == [
        f"{replacement_char}a{replacement_char}{replacement_char}b{replacement_char}",
        "c",
    ]
