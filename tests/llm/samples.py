"""Small synthetic corpora, including edge-case rows that every operator must handle."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, lit

from rxweave.llm.corpus import select_keyed_texts

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "bucket class copies count docs draw end id key number part pool results row size text_hash a.b"
).split()


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    syllables = ["ka", "ro", "mí", "tu", "ße", "lo", "ni", "pa", "語", "de"]
    word_ids = (rng.randrange(10, 10 + vocab_size) for _ in range(num_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(n)) for n in word_ids
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    """Randomly replace, delete or insert words in the text."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        replacement = generate_text(rng.random(), rng.randint(0, 1), 9)
        words[position : position + rng.randint(0, 1)] = replacement.split()
    return " ".join(words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    passage = generate_text(1, 90)
    original = generate_text(2, 300)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\r\v\f "),
        (4, "one"),
        (5, original),
        (6, original),
        (7, apply_random_edits(original, 3, 2)),
        (8, original.replace(" ", " \n\t")),
        (9, f"{generate_text(4, 70)} {passage}\n{generate_text(5, 33)}"),
        (-10, f"{passage} {generate_text(6, 61)} {passage}"),
        (11, "la " * 700),
        (12, generate_text(7, 30_000)),
        (13, "x" * 5000),
        (14, f"😀 é\u00a0a\u2003b \0 {generate_text(8, 60)}\n\n"),
        (15, generate_text(9, 80)),
        (15, generate_text(9, 80)),
        (16, generate_text(10, 80)),
        (16, f"{generate_text(11, 55)} {generate_text(10, 80)}"),
        (None, generate_text(12, 80)),
        (None, f"{generate_text(13, 64)} {passage}"),
        (None, None),
        (2**63 - 1, generate_text(12, 80)),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id BIGINT, text STRING").coalesce(2)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*",
        *(lit("mine").alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)),
    )


def assert_columns_preserved(df: DataFrame, *extra_columns: str) -> None:
    distinct_rows = (
        df.select(*(f"`{name}`" for name in (*CONFLICTING_COLUMNS, *extra_columns)))
        .distinct()
        .collect()
    )
    assert [set(row) for row in distinct_rows] == [{"mine"}]


def collect_in_corpus_order(docs: DataFrame) -> list[tuple[int | None, str]]:
    """Collect (doc_id, text) pairs in the document order used by the operators."""
    sorted_df = select_keyed_texts(docs).orderBy(asc_nulls_last("doc_id"), "text_hash")
    return [(row.doc_id, row.text) for row in sorted_df.collect()]
