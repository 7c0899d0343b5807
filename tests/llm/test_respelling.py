"""All misspellings in these tests are synthetic."""

import random
import string

import pytest

from rxweave.llm import cli
from rxweave.llm.respelling import respell
from tests.compare import assert_rows, collect_sorted_rows
from tests.helpers import create_df
from tests.llm.samples import (
    assert_columns_preserved,
    documents,
    with_conflicting_columns,
)

VARIANTS_SCHEMA = "word STRING, root STRING, n BIGINT"


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_replaces_only_whole_words_and_preserves_case(spark, broadcast_limit):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    variants = [
        ("hose", "house", 10**6),
        ("house", "house", 9),
        ("élve", "élève", 1),
        (None,) * 3,
    ]
    cases = [
        (
            1,
            "hose, Hose;\n HOSE 😀hose1 hoses house",
            "house, House;\n HOUSE 😀house1 hoses house",
            4,
        ),
        (1, "élve", "élève", 1),
        *[(None, "a hose", "a house", 1)] * 2,
        (2, None, None, 0),
        (3, "", "", 0),
        (4, "nothing to do", "nothing to do", 0),
        (5, "hose " * 300_000, "house " * 300_000, 300_000),
    ]
    docs = documents(session, [case[:2] for case in cases])
    docs = with_conflicting_columns(docs, "word", "root", "roots", "n_respelled")
    corrected = respell(docs, create_df(session, variants, VARIANTS_SCHEMA))
    expected = [(doc_id, *result) for doc_id, _, *result in cases]
    assert_rows(corrected.select("doc_id", "text", "n_respelled"), expected)
    assert_columns_preserved(corrected, "word", "root", "roots")


def test_handles_empty_inputs(spark, no_docs):
    variants = create_df(spark, [("hose", "house", 1)], VARIANTS_SCHEMA)
    assert respell(no_docs, variants).isEmpty()
    unchanged = respell(documents(spark, [(1, "hose")]), variants.limit(0))
    assert collect_sorted_rows(unchanged, "text", "n_respelled") == [("hose", 0)]


def test_group_and_correct_commands_fix_rare_typos(spark, tmp_path):
    rng = random.Random(0)
    vocabulary = ["".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(20)]

    def maybe_add_typo(word: str) -> str:
        pos = rng.randrange(len(word))
        replacement = (
            rng.choice(["", "é", word[pos] * 2]) if rng.random() < 0.02 else word[pos]
        )
        return word[:pos] + replacement + word[pos + 1 :]

    clean_words = [rng.choices(vocabulary, k=50) for _ in range(200)]
    noisy_rows = [
        (doc_id, " ".join(map(maybe_add_typo, words)))
        for doc_id, words in enumerate(clean_words)
    ]
    documents(spark, noisy_rows).write.parquet(input_path := f"{tmp_path}/docs")
    for command in (
        f"group-spellings {input_path} {tmp_path}/groups --min-count 1 --ratio 20",
        f"correct-spellings {input_path} {tmp_path}/corrected --variants {tmp_path}/groups",
    ):
        cli.run(spark, cli.parse_arguments(command.split()))
    corrected = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/corrected"), "doc_id", "text"
    )
    assert corrected == list(enumerate(map(" ".join, clean_words))) != noisy_rows
