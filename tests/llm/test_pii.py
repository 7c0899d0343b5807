"""All names, addresses, numbers and credentials in these tests are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rxweave.llm import queries
from rxweave.llm.pii import find_personal_data, fit_span_model, redact_personal_data
from rxweave.llm.pii_labelers import KINDS, find_candidates
from rxweave.llm.weak_labels import estimate_accuracies
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.samples import documents, collect_in_corpus_order, generate_text

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_well_formed(kind: str, span: str) -> bool:
    digits = [int(char) for char in reversed(span) if char.isdigit()]
    if kind == "ip":
        return max(map(int, span.split("."))) <= 255
    if kind == "card":
        luhn_sum = sum(digits[::2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in digits[1::2]
        )
        return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def find_well_formed_spans(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_well_formed(kind, match[0])
    ]


@settings(max_examples=1500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*"a@.-+ (é0", "a@b.c", "1.2.", "255", "256", "0000", "4242"])
    )
)
def test_certain_spans_match_reference_patterns(fragments):
    line = "".join(fragments) * 3
    certain_spans = sorted(
        candidate[:3] for candidate in find_candidates(line) if candidate.certain
    )
    assert [
        (KINDS[kind].name, *span) for kind, *span in certain_spans
    ] == find_well_formed_spans(line)


def test_estimates_labeler_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.8, 0.7, 0.55])
    true_labels = rng.choice([-1, 1], (40_000, 1))
    votes = np.where(rng.random((40_000, 4)) < accuracies, true_labels, -true_labels)
    votes, counts = np.unique(
        votes * (rng.random(votes.shape) < 0.7), axis=0, return_counts=True
    )
    estimated, _ = estimate_accuracies(votes, counts, np.zeros(len(counts), bool))
    assert estimated == pytest.approx(accuracies, abs=0.02)


def make_labelled_texts(seed: int, count: int) -> list[tuple[str, list[str]]]:
    """Return (sentence, PII spans) pairs, each sentence containing one ambiguous candidate span."""
    rng = random.Random(seed)

    def random_digits(length: int) -> str:
        return "".join(rng.choices("2345679", k=length))

    def sample_example() -> tuple[str, str, bool]:
        hex_string = "".join(rng.choices("0123456789abcdef", k=40))
        return rng.choice(
            [
                (
                    "call {}",
                    f"({random_digits(3)}) {random_digits(3)}-{random_digits(4)}",
                    True,
                ),
                (
                    "phone: {}",
                    f"{random_digits(3)}-{random_digits(3)}-{random_digits(4)}",
                    True,
                ),
                (
                    "order {}",
                    f"1{random_digits(2)}-{random_digits(3)}-{random_digits(4)}",
                    False,
                ),
                (
                    "SSN {}",
                    f"2{random_digits(2)}-{random_digits(2)}-{random_digits(4)}",
                    True,
                ),
                (
                    "serial {}",
                    f"9{random_digits(2)}-{random_digits(2)}-{random_digits(4)}",
                    False,
                ),
                ('token = "{}"', hex_string, True),
                ('auth = "{}"', hex_string, True),
                ("in commit {}", hex_string, False),
                ("fixed by {}", hex_string, False),
                ("ask Dr {}", "Olivia Marsh", True),
                ("near {}", "New Holt", False),
            ]
        )

    return [
        (
            f"{generate_text(n, 5)} {template.format(span)} {generate_text(-n, 5)}",
            [span] if is_pii else [],
        )
        for n, (template, span, is_pii) in enumerate(
            sample_example() for _ in range(count)
        )
    ]


def test_classifier_labels_held_out_spans_even_when_all_labelers_abstain(spark):
    training = make_labelled_texts(1, 1500)
    held_out = make_labelled_texts(2, 300)
    model = fit_span_model(documents(spark, [(0, text) for text, _ in training]))
    docs = documents(spark, [(n, text) for n, (text, _) in enumerate(held_out)])
    is_correct = [
        [row.text[span.start : span.end] for span in row.pii_spans]
        == held_out[row.doc_id][1]
        for row in find_personal_data(docs, model).collect()
    ]
    assert np.mean(is_correct) > 0.98


def test_custom_gazetteer_detects_unseen_names_in_unseen_sentences(spark):
    seen_names = ["Amara", "Bao", "Chidi", "Dalia"]
    unseen_names = ["Kwame", "Leilani", "Ngozi", "Oren"]

    def make_examples(
        names: list[str], templates: list[str], negatives: list[str]
    ) -> dict[str, list[str]]:
        full_names = [
            f"{name} {surname}"
            for name in names
            for surname in ("Mensah", "Okafor", "Tran")
        ]
        pairs = [
            (template, span)
            for template in templates
            for span in full_names + negatives
        ]
        return {
            template.format(span): [span] * (span in full_names)
            for template, span in pairs
        }

    places = [f"{prefix} Holt" for prefix in ("New", "North", "The")] + [
        "Holt Street",
        "Holt Bank",
    ]
    training = make_examples(
        seen_names, ["ask {} today", "{} came", "signed {}", "to: {}"], places
    )
    held_out = make_examples(
        unseen_names,
        ["we met {}", "({}) was there", "a visit by {}, at noon", "{} and others"],
        ["East Marsh", "Marsh River", "United Mills", "Marsh Hospital"],
    )
    model = fit_span_model(
        documents(spark, list(enumerate(training))), seen_names + unseen_names
    )
    rows = find_personal_data(
        documents(spark, list(enumerate(held_out))), model
    ).collect()
    spans = {
        row.text: [row.text[span.start : span.end] for span in row.pii_spans]
        for row in rows
    }
    assert spans == held_out


def test_redaction_uses_code_point_offsets_and_merges_overlapping_spans(spark):
    long_runs = f"{'a' * 200_000} {'7' * 200_000}.1.1.1 @"
    cases = [
        ("😀é\n語 ann@example.org, 192.0.2.1", "😀é\n語 [EMAIL], [IP]"),
        ("+1 (202) 555-0100 or 4242 4242 4242 4242", "[PHONE] or [CARD]"),
        ("root@192.0.2.1 wrote", "[EMAIL] wrote"),
        ("IBAN GB82 WEST 1234 5698 7654 32.", "IBAN [IBAN]."),
        ("300.1.1.1 and 1234567890123", "300.1.1.1 and 1234567890123"),
        (f"{long_runs} z@example.org", f"{long_runs} [EMAIL]"),
    ]
    docs = documents(spark, [(n, text) for n, (text, _) in enumerate(cases)])
    assert_rows(
        redact_personal_data(docs), [(n, text) for n, (_, text) in enumerate(cases)]
    )


def test_edge_case_rows_without_pii_are_unchanged(odd_docs, no_docs):
    assert collect_sorted_rows(redact_personal_data(odd_docs)) == collect_sorted_rows(
        odd_docs
    )
    result = find_personal_data(odd_docs.selectExpr("*", "1 AS pii_spans"))
    assert collect_sorted_rows(result, "pii_spans") == [([],)] * odd_docs.count()
    assert find_personal_data(no_docs).isEmpty()


def test_query_returns_all_well_formed_spans(spark, medium_data):
    rows_by_id = {
        row.doc_id: row
        for row in queries.personal_data_spans(spark, medium_data).collect()
    }
    input_rows = collect_in_corpus_order(
        spark.read.parquet(f"{medium_data}/documents.parquet")
    )
    assert len(rows_by_id) == len(input_rows)
    for doc_id, text in input_rows:
        row, spans = rows_by_id[doc_id], [
            ":".join(map(str, span)) for span in find_well_formed_spans(text)
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        for kind in REFERENCE_PATTERNS:
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in spans)
        secret_matches = re.finditer('(?i)token = "([0-9a-f]{40})', text)
        secret_spans = [
            f"secret:{match.start(1)}:{match.end(1)}" for match in secret_matches
        ]
        assert row.spans == ",".join(spans + secret_spans)
