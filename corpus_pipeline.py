"""Pipeline that converts raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATASET OUTPUT

Every stage takes (spark, docs, sf_dir) and is materialized before the next one runs, so losing an
executor recomputes at most part of one stage. All stages except the last preserve their input
columns, regardless of name, and every stage returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, crc32

from rxweave.llm.contamination import drop_contaminated
from rxweave.llm.near_duplicates import drop_near_duplicates
from rxweave.llm.packing import assemble_sequences, assign_steps, pack_documents
from rxweave.llm.pii import redact_personal_data
from rxweave.llm.quality import drop_low_quality
from rxweave.llm.queries import END_ID, PACKING_VOCABULARY
from rxweave.llm.tokens import Encoder, get_tokenizer_path
from rxweave.runtime import build_session, materialize, scratch_scope
from rxweave.sources.tables import read_repartitioned, read_table, write_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the default quality policy, including null and empty texts."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated rows and exact or near-duplicate texts, keeping the lowest ID per group.

    Null and blank texts form one group, null IDs sort last, and long texts are compared in full.
    """
    return drop_near_duplicates(docs, 0.8, shingle_words=5)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows where at least 5% of the text overlaps the dataset's benchmark.

    Null and empty texts are kept, long texts are scanned in full, and duplicate rows get the
    same result.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=13)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and update `n_chars` if present. No rows are dropped.

    Null and empty texts are unchanged, and long texts are scanned in full.
    """
    redacted = redact_personal_data(docs)
    if "n_chars" not in docs.columns:
        return redacted
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return redacted.withColumn("n_chars", coalesce(length, "n_chars"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into chunks and assign them to sequences and balanced training steps.

    A null or empty text yields only the end token ID, a long text spans several sequences, and
    duplicate rows are each packed.
    """
    chunks = pack_documents(
        docs, Encoder(get_tokenizer_path(PACKING_VOCABULARY), END_ID)
    )
    return assign_steps(chunks.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table in a dataset directory."""
    docs = read_repartitioned(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def write_sequences(
    spark: SparkSession, sf_dir: str, output: str, pad_id: int = 0
) -> DataFrame:
    """Write padded sequences from `run`, sorted by step and rank, then drop intermediate tables."""
    sort_columns = ["step", "rank", "sequence_id"]
    with scratch_scope(spark):
        partitioned_df = run(spark, sf_dir).repartitionByRange("step")
        return write_table(
            assemble_sequences(partitioned_df, pad_id).sortWithinPartitions(
                sort_columns
            ),
            output,
        )


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "dataset", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="where to write the table of sequences")
    parser.add_argument(
        "--pad-id", type=int, default=0, help="the id that fills a short sequence"
    )
    args = parser.parse_args()
    with build_session() as spark:
        write_sequences(spark, args.dataset, args.output, args.pad_id)


if __name__ == "__main__":
    main()
