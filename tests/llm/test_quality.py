import re
from collections import Counter

from rxweave.llm import quality, queries
from rxweave.llm.quality import (
    RULE_BITS,
    apply_policy,
    with_quality_metrics,
    compute_rule_ablations,
)
from rxweave.llm.words import WORD_PATTERN
from tests.compare import (
    assert_matches_sql,
    assert_rows,
    get_physical_plan,
    collect_sorted_rows,
)
from tests.llm.samples import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def compute_quality_metrics(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark):
    texts = ["a b", "a a a", "a a a a", "ab c d a bc d"]
    texts += ["a b c\na b c\n \n \na b c\r", "<#> 50% a|b"]
    input_rows = [*make_edge_case_rows(), *enumerate(texts, 100)]
    metrics = with_quality_metrics(
        with_conflicting_columns(documents(spark, input_rows), "n_words", "failures")
    )
    assert_rows(
        metrics.select(BASE_COLUMNS),
        [(n, *compute_quality_metrics(text)) for n, text in input_rows],
    )
    assert_columns_preserved(metrics)


def test_each_rule_sets_its_own_failure_bit(spark):
    lines = [generate_text(n, 12) for n in range(10)]
    clean_text = ".\n".join(lines) + "."
    texts_by_rule = {
        "too_few_words": generate_text(1, 49) + ".",
        "repeated_phrases": f"{clean_text} {clean_text.replace(chr(10), ' ')}",
        "repeated_lines": clean_text + "\nMenu." * 13,
        "many_symbols": "#" * 13 + clean_text,
        "odd_word_length": clean_text.replace(" ", "oooooooo "),
        "few_letter_words": " ".join(map(str, range(1000, 1060))) + " " + clean_text,
        "mostly_capitals": clean_text.upper(),
        "mostly_bullets": "\n".join(f"- {line}." for line in lines),
        "many_ellipses": "...\n".join(lines),
        "few_sentence_ends": "\n".join(lines),
        "too_many_words": generate_text(2, 100_001) + ".",
    }
    assert list(texts_by_rule) == list(RULE_BITS)
    cases = [(0, clean_text), (0, generate_text(1, 50) + "."), (1, None), (1, "")]
    cases += [(RULE_BITS[name], text) for name, text in texts_by_rule.items()]
    metrics = with_quality_metrics(documents(spark, cases))
    assert_rows(metrics.select("doc_id", "failures"), [(bit, bit) for bit, _ in cases])


def test_policies_and_ablations_use_failure_bitmask_without_text(spark):
    few_words_bit = RULE_BITS["too_few_words"]
    symbols_bit = RULE_BITS["many_symbols"]
    few_ends_bit = RULE_BITS["few_sentence_ends"]
    rows = [
        (0, 100),
        (few_words_bit, 10),
        (few_words_bit | symbols_bit, 20),
        (symbols_bit, 70),
        (few_ends_bit | symbols_bit, 80),
    ]
    metrics = spark.createDataFrame(rows, "failures BIGINT, n_words BIGINT")
    filtered = apply_policy(metrics, quality.BASE).filter("kept")
    assert collect_sorted_rows(filtered, "n_words", "policy_version") == [
        (70, 1),
        (80, 1),
        (100, 1),
    ]
    ablations = compute_rule_ablations(metrics, [quality.BASE, quality.STANDARD])
    assert ablations.count() == 2 * len(RULE_BITS)
    expected = [
        (1, "too_few_words", True, 2, 2, 30, 0),
        (1, "many_symbols", False, 3, 2, 150, 0),
        (1, "few_sentence_ends", False, 1, 1, 80, symbols_bit),
        (2, "too_few_words", True, 2, 1, 10, 0),
        (2, "many_symbols", True, 3, 2, 150, 0),
        (2, "few_sentence_ends", False, 1, 0, 0, symbols_bit),
    ]
    assert_rows(ablations.filter("n_failed > 0"), expected)


def test_filter_matches_policy_without_python_udfs_or_shuffle(odd_docs, no_docs):
    filtered = quality.drop_low_quality(odd_docs.withColumnRenamed("key", "kept"))
    assert collect_sorted_rows(filtered) == collect_sorted_rows(
        apply_policy(with_quality_metrics(odd_docs)).filter("kept"), odd_docs["*"]
    )
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(filtered))
    assert quality.drop_low_quality(no_docs).isEmpty()
    assert compute_rule_ablations(with_quality_metrics(no_docs)).isEmpty()


def test_query_matches_reference_sql_and_labels(spark, medium_data):
    verdicts = queries.quality_verdicts(spark, medium_data)
    base_metrics = verdicts.select(*BASE_COLUMNS, "base_failed")
    assert_matches_sql(base_metrics, queries.QUALITY_MEASUREMENTS_SQL, medium_data)
    labelled = verdicts.join(
        spark.read.parquet(f"{medium_data}/labels.parquet"), "doc_id"
    )
    assert labelled.filter("NOT base_failed AND kept <> (quality = 1)").isEmpty()
