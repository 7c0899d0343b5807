import io
import json
import zlib
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rxweave.llm import queries
from rxweave.llm.bitpack import (
    BLOCK_TOKENS,
    TokenReader,
    TokenWriter,
    pack_ids,
    unpack_ids,
)
from rxweave.llm.token_files import read_token_files, write_token_files
from rxweave.llm.tokens import ID_TYPE, Encoder, get_tokenizer_path
from tests.compare import assert_rows
from tests.llm.samples import documents, collect_in_corpus_order, generate_text

VOCABULARIES = [queries.PACKING_VOCABULARY, queries.FILE_VOCABULARY]
FRAGMENTS = [
    *" \n\t\r\x1c\x85\u00a0\u2003\u3000.,!'<=aZ7éΣİ語😀\u0301\u0338\0\U0010fffd",
    *("  ", " the", "'s", "'ll", "<|endoftext|>"),
]

tokenizer_at = cache(Tokenizer.from_file)
encoder_at = cache(Encoder)


def reference_token_ids(text: str, path: str) -> list[int]:
    return [
        *tokenizer_at(path).encode(text, add_special_tokens=False).ids,
        queries.END_ID,
    ]


def assert_matches_reference_tokenizer(texts: list[str], path: str) -> None:
    ids, offsets = encoder_at(path, queries.END_ID).encode(pa.array(texts, pa.string()))
    assert [ids[a:b].tolist() for a, b in pairwise(offsets)] == [
        reference_token_ids(t, path) for t in texts
    ]


@pytest.mark.parametrize("vocabulary", VOCABULARIES)
@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=4)
)
def test_per_word_encoding_matches_reference_tokenizer(vocabulary, texts):
    assert_matches_reference_tokenizer(texts, get_tokenizer_path(vocabulary))


@pytest.mark.parametrize("vocabulary", VOCABULARIES)
def test_special_token_literals_can_be_encoded_as_plain_text(vocabulary):
    path = get_tokenizer_path(vocabulary)
    text = "one <|endoftext|> two.<|endoftext|>three"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    ids, _ = Encoder(path, queries.END_ID, specials_as_text=True).encode(
        pa.array([text])
    )
    assert ids[:-1].tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert tokenizer.token_to_id("<|endoftext|>") in set(
        reference_token_ids(text, path)
    ) - set(ids)


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    config = json.loads(Path(get_tokenizer_path(VOCABULARIES[0])).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixing.json").write_text(json.dumps(config))
    assert_matches_reference_tokenizer(
        ["One, two.\nThree", ""], str(tmp_path / "prefixing.json")
    )


@pytest.mark.parametrize("bits", [1, 7, 15, 16, 17, 31, 32])
def test_packed_ids_use_exact_bit_width(bits):
    ids = np.random.default_rng(bits).integers(1 << bits, size=192).astype(ID_TYPE)
    packed_int = sum(int(token_id) << (bits * i) for i, token_id in enumerate(ids))
    assert pack_ids(ids, bits) == packed_int.to_bytes(192 * bits // 8, "little")
    assert np.array_equal(unpack_ids(pack_ids(ids, bits), bits), ids)


def test_token_file_supports_random_access_and_detects_corruption():
    ids = (
        np.random.default_rng(0)
        .integers(1 << 11, size=3 * BLOCK_TOKENS + 5)
        .astype(ID_TYPE)
    )
    writer = TokenWriter(stream := io.BytesIO(), 11)
    writer.append(pa.array([7, None]), ids[:100], np.array([0, 1, 100]))
    writer.append(pa.array([9]), ids[100:], np.array([0, len(ids) - 100]))
    with pytest.raises(ValueError, match="does not fit"):
        writer.append(pa.array([10]), np.array([1 << 11], ID_TYPE), np.array([0, 1]))
    with pytest.raises(ValueError, match="not a complete"):
        TokenReader(io.BytesIO(stream.getvalue()))
    writer.finish()

    reader = TokenReader(stream)
    assert reader.doc_ids.to_pylist() == [7, None, 9]
    for start, stop in [
        (0, len(ids)),
        (5, 5),
        (BLOCK_TOKENS - 1, BLOCK_TOKENS + 1),
        (9000, 9001),
    ]:
        assert np.array_equal(reader.tokens(start, stop), ids[start:stop])
    with pytest.raises(IndexError):
        reader.tokens(0, len(ids) + 1)

    # Simulate corruption by flipping one bit in the first block.
    stream.getbuffer()[10] ^= 1
    assert np.array_equal(reader.tokens(9000, 9010), ids[9000:9010])
    with pytest.raises(ValueError, match="block 0"):
        reader.tokens(0, 1)


def expected_documents(docs, path: str) -> list[tuple]:
    encoded = [
        (n, np.array(reference_token_ids(text, path), ID_TYPE))
        for n, text in collect_in_corpus_order(docs)
    ]
    offsets = accumulate((len(ids) for _, ids in encoded), initial=0)
    return [
        (n, offset, len(ids), ids.tobytes())
        for (n, ids), offset in zip(encoded, offsets, strict=False)
    ]


def test_edge_case_rows_round_trip_across_multiple_files(spark, odd_docs, tmp_path):
    tokenizer_path = get_tokenizer_path(queries.FILE_VOCABULARY)
    output_path = f"file:{tmp_path}/to kens"
    manifest = write_token_files(
        odd_docs, Encoder(tokenizer_path, 1), output_path, file_tokens=500
    )
    assert manifest.count() > spark.sparkContext.defaultParallelism
    # Simulate a partial file left behind by a failed task attempt.
    (tmp_path / "to kens" / "000000000-000000-lost.tokens").write_bytes(b"half a file")
    assert_rows(
        read_token_files(spark, output_path),
        expected_documents(odd_docs, tokenizer_path),
    )


def test_empty_corpus_writes_no_token_files(spark, no_docs, tmp_path):
    encoder = Encoder(get_tokenizer_path(queries.FILE_VOCABULARY), 1)
    assert write_token_files(no_docs, encoder, str(tmp_path / "tokens")).isEmpty()
    assert read_token_files(spark, str(tmp_path / "tokens")).isEmpty()


def test_query_matches_reference_tokenizer(spark, small_data):
    docs = spark.read.parquet(f"{small_data}/documents.parquet")
    expected = expected_documents(docs, get_tokenizer_path(queries.FILE_VOCABULARY))
    stored = queries.stored_token_ids(spark, small_data)
    assert_rows(stored, [(*row[:3], zlib.crc32(row[3])) for row in expected])


def test_large_document_round_trips_without_truncation(spark, tmp_path):
    tokenizer_path = get_tokenizer_path(queries.FILE_VOCABULARY)
    texts = ["a", generate_text(1, 200_000), "z"]
    encoder = encoder_at(tokenizer_path, queries.END_ID)
    output_path = f"{tmp_path}/tokens"
    write_token_files(documents(spark, list(enumerate(texts))), encoder, output_path)
    stored = read_token_files(spark, output_path).orderBy("doc_id").collect()
    actual_ids = [np.frombuffer(row.ids, ID_TYPE).tolist() for row in stored]
    assert actual_ids == [reference_token_ids(text, tokenizer_path) for text in texts]
