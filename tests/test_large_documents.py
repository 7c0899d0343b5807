"""Tests for reading and writing large documents in splits. The malformed documents are synthetic."""

import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rxweave.sources import json_splits, large_files
from rxweave.sources.documents import document_edges, document_nodes, parse_documents
from rxweave.sources.large_documents import read_large_documents
from rxweave.sources.large_files import write_large_files
from rxweave.sources.tables import read_table
from rxweave.sources.textfiles import read_folder
from rxweave.workflows.archive import export_networks
from tests.compare import assert_rows, collect_sorted_rows
from tests.helpers import create_df

_TEXT_STRATEGY = st.text('[]{}",\\ a藥\n', max_size=8)
_JSON_VALUE_STRATEGY = st.recursive(
    _TEXT_STRATEGY | st.integers(0, 9),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(_TEXT_STRATEGY, children, max_size=3),
    max_leaves=6,
)
EDGE_CASE_STRINGS = ['say "}]"', "back\\", '\\"', "藥𠀀", "two\nlines", "", None]


@settings(deadline=None, max_examples=150)
@given(
    st.lists(_JSON_VALUE_STRATEGY, max_size=5),
    _TEXT_STRATEGY,
    st.sampled_from([None, 1]),
    st.integers(1, 40),
)
def test_scan_finds_same_entries_for_any_split_size(entries, name, indent, split_bytes):
    document = {"data": name, "elements": {"nodes": entries}}
    payload = json.dumps(document, indent=indent, ensure_ascii=False).encode()
    source = pa.BufferReader(payload)
    in_string = False
    depth = 0
    rebuilt = b""
    parsed_entries = []
    for start in range(0, len(payload), split_bytes):
        buffer, outline = json_splits.scan_split(
            source, start, split_bytes, in_string, depth
        )
        for segment in outline:
            if isinstance(segment, json_splits.EntryRun):
                parsed_entries += [
                    json.loads(buffer[a:b]) for a, b in zip(*segment, strict=True)
                ]
                segment = buffer[segment.starts[0] : segment.ends[-1]]
            rebuilt += segment
        summary = json_splits.summarize_split(source, start, split_bytes)
        depth += summary.rise_inside if in_string else summary.rise_outside
        in_string ^= summary.quotes % 2 == 1
    assert rebuilt == payload
    assert parsed_entries == [
        entry for entry in entries if isinstance(entry, list | dict)
    ]


@pytest.mark.parametrize("mounted", [True, False])
def test_write_large_files_concatenates_fragments_across_tasks(
    spark, tmp_path, monkeypatch, mounted
):
    monkeypatch.setattr(large_files, "is_mounted", lambda uri: mounted)
    (tmp_path / "long").write_text("an earlier and longer file" * 10_000)
    (tmp_path / "other").write_text("stays")
    fragments = spark.range(5000).selectExpr(
        "IF(id < 2, '_a/b', 'long') AS file_name",
        "id % 2 AS section",
        "-id AS place",
        "'藥' || id AS text",
    )
    sizes = write_large_files(fragments, str(tmp_path), "; ")
    expected_text = "".join(
        "; ".join(f"藥{n}" for n in range(max_id, 1, -2)) for max_id in (4998, 4999)
    )
    contents = {path.name: path.read_text("utf-8") for path in tmp_path.iterdir()}
    assert contents == {"long": expected_text, "%5Fa%2Fb": "藥0藥1", "other": "stays"}
    assert collect_sorted_rows(sizes) == [
        ("_a/b", 8),
        ("long", len(expected_text.encode())),
    ]


@pytest.mark.parametrize("split_bytes", [37, 1 << 20])
def test_split_read_matches_whole_file_read(spark, tmp_path, split_bytes):
    nodes = [
        {"data": {"id": n, "nodeLabel": label, "qiHOT": "1"}}
        for n, label in enumerate(EDGE_CASE_STRINGS)
    ]
    edges = [{"data": {"source": n, "itemsetSupportPecent": n / 7}} for n in range(400)]
    elements = {
        "edges": edges,
        "other": [{"data": {"id": 99}}],
        "nodes": [*nodes, None, *nodes],
    }
    document = {
        "style": [[[{"nodes": 1}]]],
        "elements": elements,
        "data": {"name": '"]{'},
    }
    valid_json = json.dumps(document, ensure_ascii=False)
    contents = [
        valid_json,
        json.dumps(document, indent=2).replace("\n", "\r\n"),
        "{}",
        "",
        "[]",
        "null",
    ]
    contents += [
        valid_json[:-1],
        valid_json[:5000],
        valid_json + "{}",
        valid_json + "]",
        valid_json + '"',
        f"[{valid_json}]",
    ]
    corruptions = [
        ('"source": 300', '"source" 300'),
        ("}}, {", "}} {"),
        ("}}, {", "}},, {"),
    ]
    corruptions += [('"id": 99', '"id": NaN'), ("}}]", "}},]"), ("}}, {", "}], {")]
    contents += [valid_json.replace(old, new, 1) for old, new in corruptions]
    for i, text in enumerate(contents):
        (tmp_path / f"{i}.json").write_bytes(text.encode())

    actual = read_large_documents(spark, str(tmp_path), split_bytes=split_bytes)
    expected = parse_documents(read_folder(spark, str(tmp_path)))
    metadata_cols = ["file_path", "readable", "run_tag", "collection"]
    assert_rows(
        actual.documents.select(metadata_cols),
        collect_sorted_rows(expected, *metadata_cols),
    )
    assert_rows(actual.nodes, collect_sorted_rows(document_nodes(expected)))
    assert_rows(actual.edges, collect_sorted_rows(document_edges(expected)))
    assert (
        actual.documents.filter("readable").count() == 3 and actual.edges.count() == 800
    )


def test_export_contains_exactly_the_cleaned_networks(spark, tmp_path):
    max_long, nan = 2**63 - 1, float("nan")
    archive = [
        (1, max_long, -5, '𠀀"', None, 3, 0.1, nan),
        (1, max_long, -5, "Ａ", None, 7, float("inf"), None),
        (1, -5, max_long, None, None, None, None, 2.5),
        (2, 4, 4, "a", "a", 1, 1.0, 1.0),
        (2, 4, None, "a", "b", 1, 1.0, 1.0),
    ]
    for edges in ([(2, 8, 9, "x", "y", 1, 1.0, 1.0)], archive * 2):
        export_networks(create_df(spark, edges, "network_edges"), str(tmp_path))
    contents = {path.name: path.read_text("utf-8") for path in tmp_path.iterdir()}
    assert contents.keys() == {"1.json", "2.json"} and "Ａ" in contents["1.json"]
    empty_network = {"data": {"name": 2}, "elements": {"nodes": [], "edges": []}}
    assert json.loads(contents["2.json"]) == empty_network
    elements = json.loads(contents["1.json"])["elements"]
    assert elements["nodes"] == [
        {"data": {"id": -5, "name": -5, "nodeLabel": None}},
        {"data": {"id": max_long, "name": max_long, "nodeLabel": "Ａ"}},
    ]
    assert [tuple(edge["data"].values()) for edge in elements["edges"]] == [
        (-5, max_long, None, "Ａ", None, None, 2.5),
        (max_long, -5, "Ａ", None, 7, 0.1, None),
    ]


def test_largest_network_round_trips_as_single_document(spark, datasets, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    archive = read_table(session, f"{datasets}/sf0.1", "network_edges").filter(
        "network_id = 1"
    )
    files = export_networks(archive, str(tmp_path))
    exported_edges = json.loads((tmp_path / "1.json").read_bytes())["elements"]["edges"]
    pairs = [
        (edge["data"]["source"], edge["data"]["target"]) for edge in exported_edges
    ]
    valid_edges = archive.filter("source_id <> target_id").select(
        "source_id", "target_id"
    )
    assert pairs == collect_sorted_rows(valid_edges.distinct())

    assert files.first().size > 30 * 100_000
    edges = read_large_documents(
        session, str(tmp_path), files, split_bytes=100_000
    ).edges
    expected = [
        (position, *edge["data"].values())
        for position, edge in enumerate(exported_edges)
    ]
    assert_rows(edges.drop("file_path"), expected)
