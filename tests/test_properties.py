"""Test property files with varying feature counts, from parsing to node enrichment."""

import json

import pytest

from rxweave.functions.herbal import get_feature_width
from rxweave.operators.enrich import (
    Metadata,
    attach_features,
    summarize_features,
    parse_item_features,
)
from rxweave.operators.rules import Thresholds
from rxweave.sources.documents import document_nodes, parse_documents
from rxweave.sources.metadata import read_item_features
from rxweave.sources.textfiles import read_folder
from rxweave.workflows.claim_files import analyze_claim_files
from rxweave.workflows.metadata import load_drug_features
from tests.compare import assert_rows, collect_sorted_rows
from tests.helpers import create_df, make_sample_metadata


def write_property_file(tmp_path, text: str) -> str:
    (path := tmp_path / f"properties{len(text)}.csv").write_bytes(text.encode())
    return str(path)


def build_numbered_csv_line(name: str, width: int) -> str:
    return ",".join([name, *map(str, range(1, width + 1))])


@pytest.mark.parametrize("width", [0, 3, 22, 25, 300])
def test_unknown_drug_default_features_match_file_width(spark, tmp_path, width):
    path = write_property_file(tmp_path, build_numbered_csv_line("a", width))
    features = parse_item_features(read_item_features(spark, path))
    nodes = create_df(spark, [("a",), ("b",), (None,)], "label STRING")
    unmatched_rows = [(label, False, [-1] * width) for label in ("b", None)]
    assert_rows(
        attach_features(nodes, features),
        [("a", True, [*range(1, width + 1)]), *unmatched_rows],
    )
    assert_rows(
        summarize_features(nodes.toDF("item"), features, []), [(3, 1, [1] * width)]
    )


def test_feature_rows_are_not_truncated_or_padded(spark, tmp_path):
    text = "\ufeffDrugName,p,q,r,s,t,u\r\na,1,2,3,,\n\n,1,2,3,4,5,6\n"
    text += '"b,""x""\nc","0.5",NA,\r5" c\na,-1'
    features = parse_item_features(
        read_item_features(spark, write_property_file(tmp_path, text))
    )
    expected = [("a", [-1]), ('b,"x"\nc', [0.5, None, None]), ('5" c', [])]
    assert_rows(features.select("item", "features"), expected)
    assert get_feature_width(features) == 5


@pytest.mark.parametrize(("width", "last"), [(3, "qiFAIR"), (25, "feature25")])
def test_all_features_are_written_to_node_file_and_json_document(
    spark, tmp_path, width, last
):
    (tmp_path / "claims").write_text("1 a\n1 b\n2 a\n2 b\n3 c\n")
    lines = read_item_features(
        spark, write_property_file(tmp_path, build_numbered_csv_line("a", width))
    )
    metadata = Metadata(parse_item_features(lines), make_sample_metadata(spark).names)
    output = tmp_path / "out"
    analyze_claim_files(
        spark, f"{tmp_path}/claims", str(output), metadata, 1, Thresholds(0.5)
    )
    expected = [[float(n) for n in range(1, width + 1)], [-1.0] * width]

    header, *nodes = (
        line.split("\t") for line in next(output.glob("*.snanode")).open()
    )
    assert header[4 + width : 6 + width] == [last, "latin"]
    assert [list(map(float, node[5:-5])) for node in nodes] == expected
    document = json.loads(next(output.glob("*.json")).read_bytes())
    assert [node["data"][last] for node in document["elements"]["nodes"]] == [width, -1]
    parsed = document_nodes(
        parse_documents(read_folder(spark, str(output)), width=width)
    )
    assert collect_sorted_rows(parsed, "label", "features") == list(
        zip("ab", expected, strict=True)
    )


def test_schema_evolution_adds_and_retains_feature_columns(spark, tmp_path):
    for name, width in (("a", 3), ("b", 25), ("c", 2)):
        path = write_property_file(tmp_path, build_numbered_csv_line(name, width))
        stored = load_drug_features(spark, path, f"{tmp_path}/table")
    expected = [("a", 3, None), ("b", 3, 25), ("c", None, None)]
    assert collect_sorted_rows(stored, "drug", "qi_fair", "feature_25") == expected
