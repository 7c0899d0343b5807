import zlib
from collections import Counter, defaultdict
from itertools import count

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from rxweave.llm import queries
from rxweave.llm.packing import (
    TIERS,
    Piece,
    assemble_sequences,
    assign_steps,
    pack_documents,
    plan_sequences,
)
from rxweave.llm.tokens import ID_TYPE, Encoder, get_tokenizer_path
from tests.compare import get_shuffled_columns, collect_sorted_rows
from tests.llm.samples import documents, collect_in_corpus_order, generate_text
from tests.llm.test_tokens import reference_token_ids


def make_encoder() -> Encoder:
    return Encoder(get_tokenizer_path(queries.PACKING_VOCABULARY), queries.END_ID)


def encode_corpus(docs) -> list[tuple[int | None, list[int]]]:
    tokenizer_path = get_tokenizer_path(queries.PACKING_VOCABULARY)
    return [
        (doc_id, reference_token_ids(text, tokenizer_path))
        for doc_id, text in collect_in_corpus_order(docs)
    ]


def get_padding_lengths(pieces: list) -> list[int]:
    """Assert that pieces are contiguous and return each underfilled sequence's padding length."""
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id, piece.tier]
        sequence_lengths[piece.sequence_id, piece.tier] += piece.length
    assert all(length <= tier for (_, tier), length in sequence_lengths.items())
    return [
        tier - length for (_, tier), length in sequence_lengths.items() if length < tier
    ]


def assert_tokens_packed_once(pieces: list, docs) -> None:
    actual = Counter(
        (piece.doc_id, piece.doc_tokens, position, token_id)
        for piece in pieces
        for position, token_id in enumerate(
            np.frombuffer(piece.ids, ID_TYPE).tolist(), piece.start
        )
    )
    expected = (
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in encode_corpus(docs)
        for indexed_token in enumerate(ids)
    )
    assert actual == Counter(expected)


def test_long_sequences_are_filled_from_shorter_tiers():
    assert list(plan_sequences([13, 3, 6, 4, 4], [4, 8])) == [
        (8, [Piece(8, 0, 0)]),
        (8, [Piece(6, 2, 0), Piece(2, 1, 0)]),
        (8, [Piece(5, 0, 8), Piece(1, 1, 2), Piece(2, 3, 0)]),
        (4, [Piece(4, 4, 0)]),
        (4, [Piece(2, 3, 2)]),
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 70), max_size=40))
def test_only_last_planned_sequence_needs_padding(lengths):
    plan = list(plan_sequences(lengths, [4, 8, 32]))
    assert all(
        sum(piece.length for piece in pieces) == tier for tier, pieces in plan[:-1]
    )
    positions = [
        (p.document, p.start + n)
        for _, pieces in plan
        for p in pieces
        for n in range(p.length)
    ]
    assert sorted(positions) == [
        (d, n) for d, length in enumerate(lengths) for n in range(length)
    ]


def brute_force_pack(lengths: list[int], tiers: list[int]) -> list[tuple]:
    """Pack documents by scanning a single unsorted list of pending pieces.

    Return (document, start, length, sequence, offset, tier) for each piece.
    """
    max_tier, placements = tiers[-1], []
    pending = [
        (min(max_tier, length - start), document, start)
        for document, length in enumerate(lengths)
        for start in range(0, length, max_tier)
    ]
    for sequence in count():
        if not pending:
            return placements
        tier, offset = min(tier for tier in tiers if tier >= max(pending)[0]), 0
        while pending and (remaining := tier - offset):
            best_fit = max(
                (piece for piece in pending if piece[0] <= remaining),
                default=min(pending),
            )
            pending.remove(best_fit)
            length, document, start = best_fit
            if length > remaining:
                pending.append((length - remaining, document, start + remaining))
            placements.append(
                (document, start, min(length, remaining), sequence, offset, tier)
            )
            offset += min(length, remaining)


def test_query_matches_brute_force(spark, small_data):
    encoded_docs = encode_corpus(spark.read.parquet(f"{small_data}/documents.parquet"))
    placements = brute_force_pack([len(ids) for _, ids in encoded_docs], list(TIERS))
    columns = ["doc_id", "start", "length", "sequence_id", "offset", "tier"]
    actual = collect_sorted_rows(queries.packed_pieces(spark, small_data), *columns)
    assert actual == sorted(
        (encoded_docs[document][0], *rest) for document, *rest in placements
    )


def test_packs_multi_megabyte_text_without_token_loss(spark):
    docs = documents(spark, [(1, generate_text(1, 200_000)), (2, "short")])
    pieces = collect_sorted_rows(
        assign_steps(pack_documents(docs, make_encoder())), "doc_id", "start", "ids"
    )
    packed = np.frombuffer(b"".join(ids for *_, ids in pieces), ID_TYPE)
    assert packed.tolist() == [
        token_id for _, ids in encode_corpus(docs) for token_id in ids
    ]


def test_packs_edge_case_rows_regardless_of_partitioning(odd_docs, no_docs):
    packed = pack_documents(odd_docs, make_encoder(), pool_bytes=100_000)
    pieces = packed.collect()
    assert_tokens_packed_once(pieces, odd_docs)
    assert len(get_padding_lengths(pieces)) <= len(
        {piece.sequence_id >> 32 for piece in pieces}
    )
    repacked = pack_documents(
        odd_docs.repartition(5), make_encoder(), pool_bytes=100_000
    )
    assert collect_sorted_rows(repacked) == collect_sorted_rows(packed)
    assert assign_steps(pack_documents(no_docs, make_encoder())).isEmpty()


def test_sequences_contain_ordered_pieces_followed_by_padding(odd_docs):
    packed = assign_steps(pack_documents(odd_docs, make_encoder(), pool_bytes=100_000))
    piece_counts, padding_ids = Counter(), []
    for sequence in assemble_sequences(packed, pad_id=50_256).collect():
        ids = np.frombuffer(sequence.ids, ID_TYPE)
        assert len(ids) == sequence.tier
        padding_ids += ids[sequence.n_tokens :].tolist()
        for offset, length, doc_id, start in sequence.pieces:
            piece_counts[
                sequence.step, doc_id, start, ids[offset : offset + length].tobytes()
            ] += 1
    assert piece_counts == Counter(
        (p.step, p.doc_id, p.start, bytes(p.ids)) for p in packed.collect()
    )
    assert set(padding_ids) == {50_256}
    assert assemble_sequences(packed.drop("step", "rank").filter("false")).isEmpty()


def test_assign_steps_does_not_shuffle_token_ids_with_broadcast_disabled(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "13")
    docs = documents(session, [(n, generate_text(n, 9 * n)) for n in range(90)])
    pieces = pack_documents(docs, make_encoder(), pool_bytes=30_000)
    pieces = pieces.withColumn("pool", lit("mine"))
    pieces_with_steps = assign_steps(pieces)
    assert collect_sorted_rows(
        pieces_with_steps, *pieces.columns
    ) == collect_sorted_rows(pieces)
    shuffled_columns = get_shuffled_columns(pieces_with_steps)
    assert shuffled_columns and not any(
        {"piece", "ids"} & columns for columns in shuffled_columns
    )


def test_duplicate_rows_are_spread_across_pools(spark):
    docs = documents(spark, [(1, "the same again")] * 3000)
    packed = pack_documents(docs, make_encoder(), pool_bytes=100_000).filter(
        "start = 0"
    )
    pool_sizes = Counter(piece.sequence_id >> 32 for piece in packed.collect())
    assert pool_sizes.total() == 3000 and max(pool_sizes.values()) < 500


def test_query_minimizes_padding_and_balances_steps(spark, small_data):
    pieces = queries.packed_pieces(spark, small_data).collect()
    token_ids_by_doc = dict(
        encode_corpus(spark.read.parquet(f"{small_data}/documents.parquet"))
    )
    for piece in pieces:
        expected_ids = token_ids_by_doc[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(np.array(expected_ids, ID_TYPE))
    assert sum(piece.length for piece in pieces) == sum(
        map(len, token_ids_by_doc.values())
    )
    assert len(get_padding_lengths(pieces)) <= 1

    token_counts = defaultdict(Counter)
    costs = defaultdict(Counter)
    for piece in pieces:
        token_counts[piece.step, piece.tier][piece.rank] += piece.length
        costs[piece.step][piece.rank] += piece.length**2
    assert sorted(step for step, _ in token_counts) == list(range(len(token_counts)))
    partial_steps = [
        ranks for ranks in token_counts.values() if list(ranks.values()) != [2048] * 8
    ]
    assert len(partial_steps) <= len({tier for _, tier in token_counts}) + 1
    synchronized_cost = sum(
        max(ranks.values()) * len(ranks) for ranks in costs.values()
    )
    assert synchronized_cost < 1.1 * sum(ranks.total() for ranks in costs.values())
