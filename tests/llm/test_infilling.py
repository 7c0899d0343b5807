import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rxweave.llm import queries
from rxweave.llm.arrays import get_bytes_and_offsets
from rxweave.llm.infilling import Sentinels, fill_in_middle, restore_text
from rxweave.llm.swar import UNITS, UnitIndex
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
)

UNIT_PATTERNS = {
    "char": r"(?s).",
    "word": r"(?a)\s*\S+|\s+",
    "line": r"[^\n]*\n|[^\n]+",
}


def example(doc_id: int | None, text: str | None, unit: str, seed: int) -> tuple:
    doc_key = sha256((text or "").encode()).hexdigest() if doc_id is None else doc_id
    digest = sha256(f"{seed}:{doc_key}".encode()).hexdigest()
    first_cut_hash, second_cut_hash, sample_hash, form_hash = (
        int(digest[i : i + 8], 16) for i in range(0, 32, 8)
    )
    units = re.findall(UNIT_PATTERNS[unit], text or "")
    if not text or re.search("<[PSM]>", text) or sample_hash % 100 >= 90:
        return doc_id, text, "plain", len(units), None, None
    start, end = sorted(
        cut_hash % (len(units) + 1) for cut_hash in (first_cut_hash, second_cut_hash)
    )
    prefix = "".join(["<P>", *units[:start]])
    suffix = "".join(["<S>", *units[end:]])
    form, context = (
        ("spm", suffix + prefix) if form_hash % 100 < 20 else ("psm", prefix + suffix)
    )
    return (
        doc_id,
        "".join([context, "<M>", *units[start:end]]),
        form,
        len(units),
        start,
        end - start,
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.text("ab \t\n\r\x08\x0e\0\x7f\x80\x8a\xa0é語😀", max_size=30), min_size=1
    ),
    st.sampled_from(list(UNITS)),
)
def test_unit_offsets_match_regex_on_decoded_text(texts, unit):
    data, text_offsets = get_bytes_and_offsets(pa.array(texts))
    index = UnitIndex(data, text_offsets, unit)
    units_per_text = [re.findall(UNIT_PATTERNS[unit], text) for text in texts]
    assert index.counts.tolist() == list(map(len, units_per_text))
    for count in range(index.counts.max() + 1):
        actual = index.offsets(np.minimum(index.counts, count)) - text_offsets[:-1]
        assert actual.tolist() == [
            len("".join(units[:count]).encode()) for units in units_per_text
        ]


@pytest.mark.parametrize("unit", UNITS)
def test_examples_match_reference_and_are_reversible(spark, unit):
    sentinel_cases = ["a<P>b", "<M>", "<P", "S><", "<<S<M", "x"]
    rows = make_edge_case_rows() + [(100 + n, sentinel_cases[n % 6]) for n in range(60)]
    rows += [(200 + n, generate_text(n, n).replace("ka ", "😀\n")) for n in range(150)]
    rows.append((999, generate_text(1, 400_000).replace("ro ", "\n")))
    examples = fill_in_middle(documents(spark, rows), unit=unit, seed=7)
    assert_rows(examples, [example(*row, unit, 7) for row in rows])
    assert_rows(examples.select("doc_id", restore_text()), rows)


def test_forms_match_configured_rates_with_custom_sentinels(spark):
    sentinels = Sentinels("<|prefix|>", "<|suffix|>", "<|中|>")
    docs = spark.range(20_000).selectExpr("id AS doc_id", "'some <P> text' AS text")
    examples = fill_in_middle(docs, 50, 40, sentinels=sentinels)
    form_counts = examples.groupBy("form", restore_text(sentinels=sentinels)).count()
    assert {
        form: (text, count / 20_000)
        for form, text, count in collect_sorted_rows(form_counts)
    } == {
        form: ("some <P> text", pytest.approx(rate, abs=0.015))
        for form, rate in (("plain", 0.5), ("psm", 0.3), ("spm", 0.2))
    }


@pytest.mark.parametrize(
    "markers", [("<>", "<>", "m"), ("aba", "s", "m"), ("", "s", "m")]
)
def test_rejects_ambiguous_sentinels(no_docs, markers):
    with pytest.raises(ValueError, match="overlap"):
        fill_in_middle(no_docs, sentinels=Sentinels(*markers))


def test_preserves_extra_columns_and_handles_empty_input(odd_docs, no_docs):
    examples = fill_in_middle(
        odd_docs.selectExpr("*", "'mine' AS form", "'mine' AS first_cut")
    )
    assert_columns_preserved(examples, "first_cut")
    assert {form for (form,) in collect_sorted_rows(examples, "form")} <= {
        "plain",
        "psm",
        "spm",
    }
    assert "Exchange" not in get_physical_plan(examples)
    assert fill_in_middle(no_docs).isEmpty()


def test_query_matches_reference_sql(spark, medium_data):
    examples = queries.infilling_examples(spark, medium_data)
    assert_matches_sql(examples, queries.INFILLING_EXAMPLES_SQL, medium_data)
