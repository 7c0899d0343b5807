import pytest

import corpus_pipeline
from rxweave.llm.packing import assemble_sequences
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.samples import (
    assert_columns_preserved,
    documents,
    apply_random_edits,
    generate_text,
)
from tests.llm.test_packing import assert_tokens_packed_once


def test_pipeline_applies_every_stage(spark, tmp_path):
    benchmark_text = generate_text(1, 20)
    original = generate_text(2, 200)
    texts = [
        original,
        "too short",
        generate_text(3, 80).replace(" ", " ### "),
        original,
        apply_random_edits(original, 1, 2),
        f"{generate_text(4, 100)} {benchmark_text}",
        # The email address is synthetic.
        f"{generate_text(5, 60)} ann@example.org",
        f"{generate_text(6, 900)} {benchmark_text}",
    ]
    docs = documents(spark, list(enumerate(texts))).selectExpr(
        "*", "length(text) AS n_chars"
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    benchmark = spark.createDataFrame(
        [(1, benchmark_text)], "item_id BIGINT, text STRING"
    )
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")

    packed_rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    expected_docs = [
        (0, original),
        (6, f"{generate_text(5, 60)} [EMAIL]"),
        (7, texts[7]),
    ]
    assert_tokens_packed_once(packed_rows, documents(spark, expected_docs))
    redacted = corpus_pipeline.redact(spark, docs, str(tmp_path)).filter("doc_id = 6")
    assert_rows(redacted, [(*expected_docs[1], len(expected_docs[1][1]))])


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, odd_docs, no_docs, small_data, name, stage
):
    result = stage(spark, odd_docs, small_data)
    if name == "packing":
        assert_tokens_packed_once(result.collect(), odd_docs)
    else:
        assert result.dtypes == odd_docs.dtypes
        assert_columns_preserved(result)
    empty_result = stage(spark, no_docs, small_data)
    assert empty_result.dtypes == result.dtypes and empty_result.isEmpty()


def test_stored_sequences_are_independent_of_broadcast_and_partition_settings(
    spark, small_data, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    stored = corpus_pipeline.write_sequences(
        session, small_data, str(tmp_path / "sequences")
    )
    expected = collect_sorted_rows(
        assemble_sequences(corpus_pipeline.run(spark, small_data))
    )
    assert expected and collect_sorted_rows(stored) == expected
