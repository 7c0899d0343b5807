"""Rule-based quality filtering using per-document metrics and a bitmask of failed rules.

Texts are scanned once to compute the metrics. A policy is a mask over the stored failure bits, so
evaluating another policy or running rule ablations never rereads the text. Everything uses Spark
built-in functions, and computing the metrics requires no shuffle.
"""

import string
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    btrim,
    col,
    concat_ws,
    expr,
    flatten,
    get,
    inline,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    right,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from rxweave.llm.corpus import let, text_or_empty
from rxweave.llm.words import WORD_PATTERN

# Failure predicates over a document's metrics. A rule's position determines its bit, which stored
# bitmasks depend on, so always append new or changed rules at the end.
RULES = {
    "too_few_words": lambda m: m.n_words < 50,
    "repeated_phrases": lambda m: 100 * m.n_repeat_words > 50 * m.n_words,
    "repeated_lines": lambda m: 100 * m.n_dup_lines > 50 * m.n_lines,
    "many_symbols": lambda m: 100 * m.n_symbols > 10 * m.n_words,
    "odd_word_length": lambda m: ~m.word_chars.between(3 * m.n_words, 12 * m.n_words),
    "few_letter_words": lambda m: 100 * m.n_letter_words < 70 * m.n_words,
    "mostly_capitals": lambda m: 100 * m.n_capitals > 50 * m.word_chars,
    "mostly_bullets": lambda m: 100 * m.n_bullet_lines > 90 * m.n_lines,
    "many_ellipses": lambda m: 100 * m.n_ellipsis_lines > 30 * m.n_lines,
    "few_sentence_ends": lambda m: 100 * m.n_sentence_lines < 12 * m.n_lines,
    "too_many_words": lambda m: m.n_words > 100_000,
}
RULE_BITS = {name: 1 << index for index, name in enumerate(RULES)}

_PHRASE_WORDS = 3
_SYMBOLS = "#*$%&|<>"


class QualityPolicy(NamedTuple):
    """A versioned set of rules. A document is kept if it passes all of them."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(RULE_BITS[name] for name in set(self.rules))

    def keeps(self, failures: Column) -> Column:
        return failures.bitwiseAND(self.mask) == 0


BASE = QualityPolicy(1, ("too_few_words", "repeated_phrases"))
STANDARD = QualityPolicy(
    2,
    (
        *BASE.rules,
        "repeated_lines",
        "many_symbols",
        "odd_word_length",
        "few_letter_words",
        "mostly_capitals",
        "mostly_bullets",
        "many_ellipses",
    ),
)
STRICT = QualityPolicy(3, (*STANDARD.rules, "few_sentence_ends", "too_many_words"))


def with_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add quality metrics and a `failures` bitmask computed from each row's full text.

    Rows are evaluated independently, regardless of ids or duplicates. Null or blank text has
    all-zero metrics and fails only `too_few_words`. A metric exactly at a rule's threshold passes.
    Existing columns with the same names are replaced.
    """
    metrics = let(
        _compute_metrics(), lambda m: m.withField("failures", _build_failure_mask(m))
    )
    # Expand the struct with a generator to avoid re-evaluating it for each output column.
    columns = inline(array(metrics))
    return docs.drop(*docs.select(columns).columns).select("*", columns)


def apply_policy(metrics_df: DataFrame, policy: QualityPolicy = STANDARD) -> DataFrame:
    """Add a `kept` flag for rows that pass the policy, along with the `policy_version`."""
    passes_policy = policy.keeps(col("failures"))
    return metrics_df.withColumns(
        {"kept": passes_policy, "policy_version": lit(policy.version)}
    )


def drop_low_quality(docs: DataFrame, policy: QualityPolicy = STANDARD) -> DataFrame:
    """Return the rows that pass the policy, with their columns unchanged."""
    metrics_df = with_quality_metrics(docs.select(struct("*").alias("row"), "text"))
    return apply_policy(metrics_df, policy).filter("kept").select("row.*")


def compute_rule_ablations(
    metrics_df: DataFrame, policies: Sequence[QualityPolicy] = (STANDARD,)
) -> DataFrame:
    """Compute each rule's impact on each policy from the stored failure bitmasks.

    `n_failed` counts documents that fail the rule. Of these, `n_decided` documents, totalling
    `words_decided` words, pass every other rule in the policy: they would be kept if an `enforced`
    rule were removed, or dropped if an unenforced rule were added. `implied` is the bitmask of
    other rules failed by every document that fails this one, or null if no document fails it.
    Empty input returns no rows.
    """
    policy_rules = [
        struct(
            lit(policy.version).alias("policy_version"),
            lit(name).alias("rule"),
            lit(name in policy.rules).alias("enforced"),
            lit(bit).cast("long").alias("bit"),
            lit(policy.mask & ~bit).cast("long").alias("others"),
        )
        for policy in policies
        for name, bit in RULE_BITS.items()
    ]
    counts_by_mask = metrics_df.groupBy("failures").agg(
        F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )
    fails_rule = "failures & bit <> 0"
    is_sole_failure = f"{fails_rule} AND failures & others = 0"
    return (
        counts_by_mask.select("*", inline(array(*policy_rules)))
        .groupBy("policy_version", "rule", "enforced")
        .agg(
            expr(f"sum(if({fails_rule}, n_docs, 0)) AS n_failed"),
            expr(f"sum(if({is_sole_failure}, n_docs, 0)) AS n_decided"),
            expr(f"sum(if({is_sole_failure}, n_words, 0)) AS words_decided"),
            expr(f"bit_and(failures ^ bit) FILTER (WHERE {fails_rule}) AS implied"),
        )
    )


def _build_failure_mask(metrics: Column) -> Column:
    bits = (
        predicate(metrics).cast("long") * RULE_BITS[name]
        for name, predicate in RULES.items()
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


def _compute_metrics() -> Column:
    text = text_or_empty()

    def build_metrics_struct(parts: Column) -> Column:
        words = parts.words
        lines = parts.lines
        symbols_and_capitals = parts.marks

        def count_matching_lines(
            substring_fn: Callable[[Column, Column], Column], pattern: str
        ) -> Column:
            def matches_pattern(line: Column) -> Column:
                return substring_fn(btrim(line, lit(string.whitespace)), lit(3)).rlike(
                    pattern
                )

            return size(F.filter(lines, matches_pattern))

        def lacks_letters(word: Column) -> Column:
            # Most words start with a lowercase letter, so a cheap range check skips the regex.
            return ~word.between("a", "z") & ~word.rlike(r"\p{L}")

        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(symbols_and_capitals, lit(f"[{_SYMBOLS}]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_letter_words": size(words) - size(F.filter(words, lacks_letters)),
            "n_capitals": regexp_count(symbols_and_capitals, lit(r"\p{Lu}")),
            "n_lines": size(lines),
            "n_bullet_lines": count_matching_lines(left, "^[-*•]"),
            "n_ellipsis_lines": count_matching_lines(right, r"\.\.\.|…$"),
            "n_sentence_lines": count_matching_lines(right, '[.!?"”。]$'),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    parts = struct(
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        regexp_replace(text, rf"[^{_SYMBOLS}\p{{Lu}}]+", "").alias("marks"),
    )
    return let(parts, build_metrics_struct)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Sorting makes duplicate n-grams adjacent. Integers sort much faster than strings, so each
    n-gram is first packed into a long, with its hash in the high bits and its start in the low
    bits. Only n-grams that share a hash are then sorted by text, to rule out collisions.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_PHRASE_WORDS)]

    def find_duplicates(entries: Column, key: Callable[[Column], Column]) -> Column:
        def keep_adjacent_duplicates(sorted_entries: Column) -> Column:
            def has_duplicate(entry: Column, index: Column) -> Column:
                prev_key, next_key = (
                    key(get(sorted_entries, index + offset)) for offset in (-1, 1)
                )
                return (key(entry) == prev_key) | (key(entry) == next_key)

            return F.filter(sorted_entries, has_duplicate)

        return let(sort_array(entries), keep_adjacent_duplicates)

    def pack_ngram(start: Column) -> Column:
        return shiftleft(xxhash64(*get_ngram(start)), 32).bitwiseOR(start)

    def unpack_ngram(entry: Column) -> Column:
        start = entry.bitwiseAND(2**31 - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    last_start = size(words) - _PHRASE_WORDS
    packed_ngrams = transform(sequence(lit(0), last_start), pack_ngram)
    candidates = find_duplicates(packed_ngrams, lambda entry: shiftright(entry, 32))
    starts = find_duplicates(
        transform(candidates, unpack_ngram), lambda entry: entry.words
    ).start
    positions = transform(
        starts, lambda start: sequence(start, start + _PHRASE_WORDS - 1)
    )
    return when(last_start >= 0, size(array_distinct(flatten(positions)))).otherwise(0)
