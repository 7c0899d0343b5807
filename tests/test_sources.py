"""Test reading and writing files on disk. The malformed lines and documents are synthetic."""

import csv
import gzip
from datetime import date

import pytest
from pyspark.errors import PySparkException

from rxweave.sources.claims import read_transactions_csv, read_transactions_text
from rxweave.sources.documents import document_nodes, list_result_files, parse_documents
from rxweave.sources.matrices import compute_matrix_totals, write_matrices
from rxweave.sources.results import EDGE_FIELDS, EDGE_FILE_FORMAT, read_edge_list
from rxweave.sources.textfiles import read_folder, read_lines, write_files
from rxweave.workflows import metadata
from rxweave.workflows.claim_files import load_claims
from rxweave.workflows.outputs import store_as
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.helpers import write_sample_files, create_df, make_transactions_df

LINE_SCHEMA = "file_name STRING, line_no INT, line_text STRING"


def test_read_lines_preserves_order_across_file_splits(spark, tmp_path):
    expected = [f"藥 {number * 7 % 500}" for number in range(500)]
    (tmp_path / "a b+%41.csv").write_bytes("\r\n".join(expected).encode("utf-8-sig"))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    lines = read_lines(session, str(tmp_path)).orderBy("line_id").collect()
    assert [line.line_text for line in lines] == expected
    assert {line.file_name for line in lines} == {"a b+%41.csv"}


def test_read_transactions_text_options(spark, tmp_path):
    (tmp_path / "one").write_text("TID,Drug,Dose\n1  a\t2\n2, b\nshort\n")
    (tmp_path / "two").write_text("ID Drug\n3,c\n")

    def read(**options):
        return collect_sorted_rows(
            read_transactions_text(spark, str(tmp_path), **options), "tid", "item"
        )

    assert read() == [
        ("1", "a"),
        ("2", ""),
        ("3", "c"),
        ("ID", "Drug"),
        ("TID", "Drug"),
    ]
    assert read(header=True) == [("1", "a"), ("2", ""), ("3", "c")]
    assert read(header=True, item_index=2) == [("1", "2"), ("2", "b")]
    with pytest.raises(PySparkException, match="short line in one: short"):
        read(strict=True)


def test_csv_columns_resolve_by_header_and_strict_mode_rejects_short_lines(
    spark, tmp_path
):
    valid_csv = (
        '# note\n"Drug",Id,Drug\n"a,""b""",1,x\n# note\n"Drug",Id,Drug\n c ,2,\n'
    )
    (tmp_path / "good.csv").write_text(valid_csv)
    (tmp_path / "short.csv").write_text("Id,Drug\n3\n4,d\n")
    (tmp_path / "other.csv").write_text("Id,drug\n5,e\n")
    parsed = read_transactions_csv(spark, str(tmp_path), "Id", "Drug")
    expected = [("1", 'a,"b"'), ("2", "c"), ("4", "d")]
    assert (
        collect_sorted_rows(parsed.filter("verdict = 'ok'"), "tid", "item") == expected
    )
    invalid = parsed.filter("verdict IN ('malformed', 'no_column')")
    assert collect_sorted_rows(invalid, "line_text", "verdict") == [
        ("3", "malformed"),
        ("5,e", "no_column"),
    ]
    with pytest.raises(PySparkException, match="short.csv: 3"):
        read_transactions_csv(
            spark, f"{tmp_path}/short.csv", "Id", "Drug", strict=True
        ).collect()


def test_malformed_claims_are_quarantined_or_raise_in_strict_mode(spark, tmp_path):
    source = tmp_path / "claims.csv"
    source.write_text(
        'TID,header\n# note\n1,2,3,,"open,1,7\n 4 ,x,,2021-05-06," a,b",1.5,7\n'
    )
    claims = load_claims(spark, str(source), f"{tmp_path}/out")
    assert collect_sorted_rows(claims) == [
        ("claims.csv", 4, None, None, date(2021, 5, 6), " a,b", 1.5, 7)
    ]
    quarantine = spark.read.parquet(f"{tmp_path}/out/quarantine")
    assert collect_sorted_rows(quarantine) == [
        ("claims.csv", '1,2,3,,"open,1,7', "malformed")
    ]
    with pytest.raises(PySparkException, match="malformed line in claims.csv"):
        load_claims(spark, str(source), f"{tmp_path}/out", strict=True)
    assert spark.read.parquet(f"{tmp_path}/out/claims").count() == 1


def test_overwriting_a_file_preserves_other_files(spark, tmp_path):
    initial_lines = [
        ("a.txt", 2, "second"),
        ("a.txt", 1, "first"),
        ("b.txt", 0, "old"),
        ("../c", 0, ""),
    ]
    write_files(create_df(spark, initial_lines, LINE_SCHEMA), str(tmp_path))
    write_files(create_df(spark, [("b.txt", 0, "new")], LINE_SCHEMA), str(tmp_path))
    assert {path.name: path.read_text() for path in tmp_path.glob("[!.]*")} == {
        "a.txt": "first\nsecond\n",
        "b.txt": "new\n",
        "%2E.%2Fc": "\n",
    }


def test_labels_round_trip_through_result_file(spark, tmp_path):
    labels = ["", " ", 'a "b" c', "#x", "\\", "a\tb", "a\r\nb", "𠮷", "null", '""']
    edges = [
        (0, i, -i, label, label, 2**40, 1e-9, 1 / 3) for i, label in enumerate(labels)
    ]
    schema = ", ".join(f"{field.column} {field.type}" for field in EDGE_FIELDS)
    runs = create_df(spark, [(0, "_a/b%41")], "run INT, stem STRING")
    edges_df = create_df(spark, edges, f"run INT, {schema}")
    stored = store_as(EDGE_FILE_FORMAT, edges_df, runs, ["run"], str(tmp_path))
    assert collect_sorted_rows(stored) == edges


def test_read_edge_list_accepts_custom_column_indexes(spark, tmp_path):
    (tmp_path / "x.snaedge").write_bytes(b"a b c\r\n1 x 2\r\n3 4\n-5 x 6")
    edges = read_edge_list(read_lines(spark, str(tmp_path)), source=2, target=0)
    assert collect_sorted_rows(edges.drop("line_id")) == [("x.snaedge", 2, 1)]


def test_read_folder_reads_all_files_non_recursively(spark, tmp_path):
    files = write_sample_files(tmp_path)
    assert collect_sorted_rows(read_folder(spark, f"{tmp_path}/")) == sorted(files[:-1])
    (tmp_path / "none").mkdir()
    assert read_folder(spark, f"{tmp_path}/none").isEmpty()


def test_folder_listing_matches_table_listing_and_prunes_content_column(
    spark, tmp_path
):
    columns = ["file_name", "collection", "support_pct", "confidence_pct"]
    table_listing = list_result_files(
        create_df(spark, write_sample_files(tmp_path), "result_files"), str(tmp_path)
    )
    folder_listing = list_result_files(
        read_folder(spark, str(tmp_path)), str(tmp_path)
    ).select(columns)
    assert collect_sorted_rows(folder_listing) == collect_sorted_rows(
        table_listing, *columns
    )
    assert collect_sorted_rows(folder_listing)[-1] == (
        "tid.x.csvS0075p_C20p.JSON",
        "tid.x.csv",
        0.75,
        20,
    )
    assert "content" not in get_physical_plan(folder_listing)


def test_integer_fields_accept_integral_floats(spark):
    nodes = '[{"data": {"id": 1.0, "nodeSupport": 1.2e1}}, {"data": {"id": 1.5, "nodeSupport": 3}}]'
    text = f'{{"elements": {{"nodes": {nodes}}}}}'
    files = create_df(spark, [("a.json", None, text)], "result_files")
    assert collect_sorted_rows(
        document_nodes(parse_documents(files)), "id", "freq"
    ) == [(None, 3), (1, 12)]


def test_parse_documents_tolerates_type_mismatches(spark):
    nodes = '[{"data": {"id": "7", "nodeSupport": "many"}}, null, {"data": 5}, {"data": {"id": 8}}]'
    text = f'{{"data": [1], "elements": {{"nodes": {nodes}, "edges": "none"}}}}'
    documents = parse_documents(
        create_df(spark, [("a.json", None, text)], "result_files")
    )
    assert documents.first().readable
    assert collect_sorted_rows(document_nodes(documents), "node_pos", "id", "freq") == [
        (0, 7, None),
        (1, None, None),
        (2, None, None),
        (3, 8, None),
    ]


def test_matrices_are_plain_csv_with_exact_drug_names(spark, tmp_path):
    tx = make_transactions_df(spark, x=[["a", "A"], ['b+"c",.'], ["a"]], y=["z"])
    write_matrices(tx, str(tmp_path), "cohort")
    actual = []
    for part in tmp_path.glob("cohort=x/*.gz"):
        with gzip.open(part, "rt", newline="") as csv_file:
            header, *lines = csv.reader(csv_file)
        assert header == ["tid", "A", "a", 'b+"c",.']
        actual += map("".join, lines)
    assert sorted(actual) == ["0110", "1001", "2010"]
    with pytest.raises(PySparkException, match="clash"):
        write_matrices(tx, str(tmp_path), "cohort", key="z")
    with pytest.raises(PySparkException, match="clash"):
        write_matrices(tx, str(tmp_path), "cohort", rename=("(?i)a", "a"))


def test_matrix_part_files_respect_line_limit_and_totals_include_all_parts(
    spark, tmp_path
):
    folder = tmp_path / "a b%41"
    tx = make_transactions_df(spark, **{"x/y": [["a+present", "a"], ["a"]] * 1000})
    write_matrices(tx, str(folder), "cohort", part_lines=100)
    line_counts = [
        len(gzip.decompress(part.read_bytes()).split())
        for part in folder.glob("*/*.gz")
    ]
    assert max(line_counts) <= 100
    assert collect_sorted_rows(compute_matrix_totals(spark, str(folder), "cohort")) == [
        ("x/y", "a", 2000, 0, 0, 1999),
        ("x/y", "a+present", 1000, 1000, 0, 1998),
    ]


def test_load_drug_features_upserts_by_drug(spark, tmp_path):
    source = tmp_path / "features.csv"
    table = tmp_path / "table"

    def load(text):
        source.write_text(text)
        stored = metadata.load_drug_features(spark, str(source), str(table))
        return collect_sorted_rows(stored, "drug", "qi_hot", "qi_warmth")

    initial_csv = "DrugName,hot,warm\na,1,1\nb,1,1\na,NA,0.5\n"
    assert load(initial_csv) == [("a", None, 0.5), ("b", 1, 1)]
    files = set(table.rglob("*"))
    assert load(initial_csv) == [("a", None, 0.5), ("b", 1, 1)]
    assert set(table.rglob("*")) == files
    assert load("b,0,0\nc,2,2\n") == [("a", None, 0.5), ("b", 0, 0), ("c", 2, 2)]


def test_loading_names_and_keywords(spark, tmp_path):
    translations = "type\tname\nherb\t甘 \told\told\told\n\t甘\t Sweet root\t\tkan\n"
    (tmp_path / "names").write_text(translations)
    phrases = 'cohort\tkeyword\nx\t"Mast-Cell\nx\tmast cell\n\titch\nx\t-\n'
    (tmp_path / "keywords").write_text(phrases)
    names = metadata.load_drug_names(spark, f"{tmp_path}/names", f"{tmp_path}/table")
    assert collect_sorted_rows(names) == [
        ("甘", "", "Sweet-root", "", "kan", '"Sweet-root" OR "kan"', "甘")
    ]
    keywords = metadata.load_mechanism_keywords(spark, f"{tmp_path}/keywords")
    assert collect_sorted_rows(keywords) == [("x", "mast cell", 2, 2)]
