"""Group the spelling variants in a corpus under their most frequent forms.

A rare word at edit distance 1 from a much more frequent word is treated as a variant of it. These
links form a forest, and words that share a root belong to the same group.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    translate,
    when,
)

from rxweave.llm.corpus import self_cleaning, text_or_empty
from rxweave.llm.near_words import BROADCAST_BYTES, find_single_edit_pairs
from rxweave.operators.groups import repartition_by_group
from rxweave.runtime import materialize

LATIN_WORD_PATTERN = r"[A-Za-z\xC0-\xFF]+"


def extract_word_occurrences(
    docs: DataFrame, pattern: str = LATIN_WORD_PATTERN
) -> DataFrame:
    """Return the `doc_id` and `word` of every match of `pattern`, with ASCII letters lowercased.

    Null text produces no words, and rows are not deduplicated. Other columns are ignored.
    """
    words = regexp_extract_all(text_or_empty(), lit(pattern), 0)
    occurrences = docs.select("doc_id", explode(words).alias("word"))
    return occurrences.withColumn("word", _lower_ascii(col("word")))


def count_words(
    occurrences: DataFrame, min_length: int = 5, min_count: int = 3
) -> DataFrame:
    """Count each `word` of at least `min_length` code points, keeping counts `n` >= `min_count`."""
    long_words = occurrences.filter(length("word") >= min_length)
    return (
        long_words.groupBy("word")
        .agg(count("*").alias("n"))
        .filter(col("n") >= min_count)
    )


@self_cleaning
def group_variants(
    vocabulary: DataFrame,
    min_ratio: float = 2,
    *,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Map every `word` in a vocabulary (`word`, `n`) to its preferred `form` and its `root`.

    `n_near` counts a word's neighbors: words that differ by one inserted, deleted or substituted
    code point. `form` is the most frequent neighbor, with ties broken by ascending code-point
    order. Its count `form_n` must be at least `min_ratio` times the word's; otherwise both are
    null. `root` is the end of the chain of `form` links, or the word itself if it has no form.

    Counts of duplicate words are summed. Rows with a null or empty word or without a positive count
    are ignored, as are other columns. Words may have any length and any characters. An empty
    vocabulary produces an empty result.
    """
    if min_ratio <= 1:
        raise ValueError(
            "a form must be commoner than its variants, so the ratio must exceed 1"
        )
    valid_words = vocabulary.filter("word <> '' AND n > 0")
    word_counts = valid_words.groupBy("word").agg(F.sum("n").cast("long").alias("n"))
    words = materialize(repartition_by_group(word_counts, ["word"]))
    symmetric_pairs_expr = (
        "stack(2, word, other, other_n, other, word, n) AS (word, near, near_n)"
    )
    # Add a null-neighbor row per word to retain words with no neighbors without an extra join.
    base_rows = words.selectExpr("word", "string(NULL) AS near", "0L AS near_n", "n")
    neighbors = find_single_edit_pairs(
        words, broadcast_bytes=broadcast_bytes
    ).selectExpr(symmetric_pairs_expr, "0L AS n")
    word_forms = materialize(
        neighbors.union(base_rows)
        .groupBy("word")
        .agg(
            expr("max(n) AS n"),
            expr("count(near) AS n_near"),
            expr("min(struct(-near_n AS rarity, near)) AS best"),
        )
        .withColumn(
            "best", when(-col("best.rarity") >= min_ratio * col("n"), col("best"))
        )
        .selectExpr(
            "word", "best.near AS form", "n", "n_near", "-best.rarity AS form_n"
        )
    )
    return word_forms.join(_resolve_roots(word_forms), "form", "left").selectExpr(
        "word", "form", "coalesce(root, form, word) AS root", "n", "n_near", "form_n"
    )


def _resolve_roots(word_forms: DataFrame) -> DataFrame:
    """Return the `root` of each `form` that is itself a variant of another word.

    Roots propagate top-down from form to variant, so the rows per join key are bounded by a word's
    neighbor count. Pointer jumping would skew the join by putting a whole group on its root's key.
    Counts grow by at least the ratio at each hop, so the depth is logarithmic in the maximum count.
    """
    edges = word_forms.filter("form IS NOT NULL").select("word", "form")
    internal_edges = materialize(
        edges.join(edges.selectExpr("form AS word"), "word", "left_semi")
    )
    root_edges = internal_edges.join(
        internal_edges.selectExpr("word AS form"), "form", "left_anti"
    )
    frontier = root_edges.selectExpr("word AS form", "form AS root")
    resolved = frontier.limit(0)
    while not (frontier := materialize(frontier)).isEmpty():
        resolved = resolved.union(frontier)
        frontier = internal_edges.join(frontier, "form").selectExpr(
            "word AS form", "root"
        )
    return resolved


def _lower_ascii(word: Column) -> Column:
    """Lowercase only ASCII letters. `translate` is slow, so pure ASCII words use `lower`."""
    is_ascii = length(word) == octet_length(word)
    translated = translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii, lower(word)).otherwise(translated)
