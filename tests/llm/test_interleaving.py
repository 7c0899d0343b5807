import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import pyarrow.parquet as pq
import pytest

from rxweave.llm import queries
from rxweave.llm.interleaving import assign_shards, write_shards
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.samples import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
)


def assert_even_and_gapless(rows: list, num_shards: int) -> None:
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert sum(map(len, slots_by_shard)) == len(rows)
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1


def test_shards_preserve_source_proportions_regardless_of_partitioning(spark, tmp_path):
    source_sizes = {"hot": 600, "warm": 300, None: 96, "rare": 7}
    sources = list(Counter(source_sizes).elements())
    docs = spark.createDataFrame(
        list(enumerate(sources)), "doc_id BIGINT, source STRING"
    )
    sharded = assign_shards(docs, 7, identity=["doc_id"])
    rows = sharded.collect()
    assert_even_and_gapless(rows, 7)
    counts = Counter((row.shard, row.source) for row in rows)
    assert all(
        abs(counts[shard, source] - source_sizes[source] / 7) < 2
        for shard in range(7)
        for source in source_sizes
    )

    assert collect_sorted_rows(
        assign_shards(docs.repartition(3), 7, identity=["doc_id"])
    ) == collect_sorted_rows(sharded)
    assert collect_sorted_rows(
        assign_shards(docs, 7, identity=["doc_id"], seed=1)
    ) != collect_sorted_rows(sharded)

    write_shards(sharded, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=0").glob("*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == [*range(144)]


@pytest.mark.parametrize("shards", [1, 7, 16])
def test_assignments_match_global_sort_by_exact_fractional_rank(spark, shards):
    sources = list(
        Counter({"hot": 300, "tied": 100, "twin": 100, "": 33, "one": 1}).elements()
    )
    docs = spark.createDataFrame(
        list(enumerate(sources)), "doc_id BIGINT, source STRING"
    )
    doc_ids_by_source = defaultdict(list)
    for _, doc_id, source in collect_sorted_rows(
        docs.selectExpr("xxhash64(5, doc_id)", "*")
    ):
        doc_ids_by_source[source].append(doc_id)
    interleaved = sorted(
        (Fraction(2 * rank + 1, 2 * len(doc_ids)), source, doc_id)
        for source, doc_ids in doc_ids_by_source.items()
        for rank, doc_id in enumerate(doc_ids)
    )
    expected, shard_sizes = [], Counter()
    for position, (_, source, doc_id) in enumerate(interleaved):
        shard = position * shards // len(sources)
        expected.append((doc_id, source, shard, shard_sizes[shard]))
        shard_sizes[shard] += 1
    assert_rows(assign_shards(docs, shards, identity=["doc_id"], seed=5), expected)


def test_writes_multi_megabyte_texts_intact(spark, tmp_path):
    rows = [(doc_id, generate_text(doc_id, 1000) * 300) for doc_id in range(4)]
    docs = documents(spark, rows).selectExpr("*", "doc_id % 2 AS source")
    write_shards(assign_shards(docs, 2), f"{tmp_path}/shards")
    assert (
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/shards"), "doc_id", "text")
        == rows
    )


def test_assigns_slot_to_every_edge_case_row(odd_docs, no_docs):
    sharded = assign_shards(
        odd_docs.selectExpr("*", "doc_id % 2 AS source", "'x' AS slot"), 30
    )
    rows = sharded.collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        make_edge_case_rows()
    )
    assert_even_and_gapless(rows, 30)
    assert_columns_preserved(sharded)
    assert assign_shards(no_docs, 4, source="key").isEmpty()


def test_query_reports_size_and_checksum_for_every_document(spark, small_data):
    rows = queries.mixture_shards(spark, small_data).collect()
    assert_even_and_gapless(rows, queries.SHARDS)
    input_rows = pq.read_table(f"{small_data}/documents.parquet").to_pylist()
    encoded_texts = {row["doc_id"]: row["text"].encode() for row in input_rows}
    expected = {
        doc_id: (len(text) + 1, zlib.crc32(text))
        for doc_id, text in encoded_texts.items()
    }
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == expected
