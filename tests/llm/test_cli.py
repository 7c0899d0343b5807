import pytest
from tokenizers import Tokenizer

from rxweave.llm import cli
from rxweave.llm.infilling import restore_text
from rxweave.llm.token_files import read_token_files
from rxweave.llm.tokens import get_tokenizer_path
from tests.compare import assert_rows, collect_sorted_rows
from tests.helpers import create_df
from tests.llm.samples import generate_text

ITEM = generate_text(1, 20)
ORIGINAL = generate_text(2, 100)
# The email address is synthetic test data.
TEXTS = [
    ORIGINAL,
    ORIGINAL,
    f"{generate_text(3, 60)} {ITEM}",
    "write to ann@example.org",
    None,
]
VOCABULARY = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("tables")
    urls = [
        "http://a.org/",
        "http://me@Example.com:80/x",
        "http://example.com/",
        "?",
        None,
    ]
    docs = [
        (n, text, "web", url)
        for n, (text, url) in enumerate(zip(TEXTS, urls, strict=True))
    ]
    pages = [
        (f"http://example.com/{n}", f"<div>Shop now</div><p>{generate_text(n, 30)}")
        for n in range(5)
    ]
    for name, rows, schema in [
        ("docs", docs, "doc_id BIGINT, text STRING, source STRING, url STRING"),
        ("pages", pages, "url STRING, html STRING"),
        ("typos", [(1, "Colour colour color")], "doc_id BIGINT, text STRING"),
        ("items", [(9, ITEM)], "item_id BIGINT, text STRING"),
        (
            "rules",
            [("example.com", "/", "block")],
            "host STRING, path STRING, verdict STRING",
        ),
    ]:
        create_df(spark, rows, schema).coalesce(1).write.parquet(f"{tables_dir}/{name}")
    return tables_dir


@pytest.fixture
def run(spark, tables, tmp_path):
    def run_command(
        command: str, *options, output_table: str = "", input_table: str = "docs"
    ):
        arguments = [command, tables / input_table, tmp_path / "out", *options]
        cli.run(spark, cli.parse_arguments([*map(str, arguments)]))
        return spark.read.parquet(f"{tmp_path}/out/{output_table}")

    return run_command


@pytest.mark.parametrize(
    ("command", "kept"),
    [
        ("filter-urls --rules {}/rules", [0, 3, 4]),
        ("filter-quality", [0, 1, 2]),
        ("dedup-documents", [0, 2, 3, 4]),
        ("decontaminate --benchmark {}/items", [0, 1, 3, 4]),
    ],
)
def test_filter_commands_keep_expected_documents_unchanged(run, tables, command, kept):
    actual = run(*(arg.format(tables) for arg in command.split()))
    assert_rows(actual.select("doc_id", "text"), [(n, TEXTS[n]) for n in kept])


@pytest.mark.parametrize(
    ("command", "changed"),
    [
        ("dedup-words", {1: ""}),
        ("dedup-bytes", {0: "", 1: ""}),
        ("redact", {3: "write to [EMAIL]"}),
    ],
)
def test_transform_commands_keep_all_rows(run, command, changed):
    assert_rows(
        run(command).select("doc_id", "text"),
        (dict(enumerate(TEXTS)) | changed).items(),
    )


def test_audit_quality_covers_every_policy(run):
    ablations = run("audit-quality", output_table="ablations").filter(
        "rule = 'too_few_words'"
    )
    # The short text has no full stop, so the strict policy would reject it regardless of length.
    assert collect_sorted_rows(ablations, "policy_version", "n_decided") == [
        (1, 2),
        (2, 2),
        (3, 1),
    ]


def test_audit_benchmark_reports_match_location(run, tables):
    assert_rows(
        run("audit-benchmark", "--benchmark", tables / "items"), [(9, 20, 0, 2, 60)]
    )


def test_shard_sizes_are_balanced(run):
    assert collect_sorted_rows(
        run("shard", "--shards", 2).groupBy("shard").count()
    ) == [(0, 3), (1, 2)]


def expected_token_counts() -> list[int]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(VOCABULARY))
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) + 1
        for text in TEXTS
    ]


def test_pack_pads_sequences_to_tier_length(run):
    packed = run(
        "pack",
        "--vocabulary",
        get_tokenizer_path(VOCABULARY),
        "--end-id",
        7,
        "--tiers",
        64,
    )
    sequences = packed.collect()
    assert {len(sequence.ids) for sequence in sequences} == {4 * 64}
    assert sum(sequence.n_tokens for sequence in sequences) == sum(
        expected_token_counts()
    )


def test_tokenize_writes_every_document(spark, run, tmp_path):
    run(
        "tokenize",
        "--vocabulary",
        get_tokenizer_path(VOCABULARY),
        "--end-id",
        7,
        output_table="manifest",
    )
    tokenized = read_token_files(spark, f"{tmp_path}/out")
    assert_rows(
        tokenized.select("doc_id", "n_tokens"), enumerate(expected_token_counts())
    )


def test_raises_if_output_exists(run, tmp_path):
    (tmp_path / "out").mkdir()
    (tmp_path / "out" / "mine").write_text("kept")
    with pytest.raises(FileExistsError):
        run("redact")
    assert (tmp_path / "out" / "mine").read_text() == "kept"


def test_extract_text_removes_boilerplate(run):
    extracted = run("extract-text", output_table="pages", input_table="pages")
    assert_rows(extracted.select("text"), [(generate_text(n, 30),) for n in range(5)])


def test_groups_spelling_variants(run):
    grouped = run("group-spellings", "--min-count", 1, input_table="typos")
    assert collect_sorted_rows(grouped, "word", "root") == [
        ("color", "colour"),
        ("colour", "colour"),
    ]


def test_infill_is_reversible(run):
    examples = run("infill", "--rate", 100, "--unit", "word")
    assert examples.filter("form <> 'plain'").count() == 4
    assert_rows(examples.select("doc_id", restore_text()), enumerate(TEXTS))
