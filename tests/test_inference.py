"""Tests for schema inference over entire CSV files. The malformed lines are synthetic."""

import pytest
from pyspark.sql.functions import col

from rxweave.sources.inference import (
    TYPES,
    infer_column_types,
    find_headers,
    merge_profiles,
    infer_narrowest_type,
    profile_columns,
    split_records,
)
from rxweave.sources.textfiles import read_numbered_lines
from rxweave.workflows.typed_files import (
    load_typed_files,
    read_typed_file,
    make_unique_column_names,
)
from tests.compare import assert_rows, collect_sorted_rows
from tests.helpers import create_df

VALUES_BY_TYPE = {
    "int": ["0", "-0", "007", "2147483647", "-2147483648", "0" * 40 + "1"],
    "bigint": ["2147483648", "-2147483649", str(2**63 - 1), str(-(2**63))],
    "double": [str(2**63), str(-(2**63) - 1), "1.0", "-0.5", "1e3", "1.5E-3", "2e+999"],
    "string": [
        "+1",
        "1.",
        ".5",
        "1e",
        "-",
        "NaN",
        "Infinity",
        "0x1F",
        "１",
        "1 2",
        "1\t",
        "1d",
    ],
}
PROFILE_COLUMNS = [
    "column_name",
    "column_type",
    "n_records",
    "n_missing",
    "deciding_line_id",
]


def create_claim_lines_df(spark, **files: list[str]):
    lines = [
        (line_id, name, text)
        for name, texts in files.items()
        for line_id, text in enumerate(texts, 1)
    ]
    return create_df(spark, lines[::-1], "claim_file_lines")


def test_infers_narrowest_type_for_each_value(spark):
    expected = [
        (value, TYPES.index(dtype))
        for dtype, values in VALUES_BY_TYPE.items()
        for value in values
    ]
    df = create_df(spark, [*expected, (None, None)], "value STRING, expected INT")
    assert_rows(
        df.select("value", infer_narrowest_type(col("value"))), collect_sorted_rows(df)
    )


def test_last_line_of_multi_partition_file_widens_column_types(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    body = "".join(f"{n},{n},{n},{n}\r\n" for n in range(5000))
    (tmp_path / "a.csv").write_text(f"a,b,c,d\r\n{body}1,3000000000,0.5,x", newline="")
    report = load_typed_files(
        read_numbered_lines(session, f"{tmp_path}/a.csv"), f"{tmp_path}/out"
    )
    assert_rows(
        report.select(*PROFILE_COLUMNS, "n_deciding"),
        [("a", "int", 5001, 0, 2, 5001)]
        + [
            (name, dtype, 5001, 0, 5002, 1)
            for name, dtype in zip("bcd", TYPES[1:], strict=True)
        ],
    )
    table = read_typed_file(spark, f"{tmp_path}/out", "a.csv")
    assert table.dtypes == list(zip("abcd", TYPES, strict=True))
    assert collect_sorted_rows(table.filter("d = 'x'")) == [
        (1, 3_000_000_000, 0.5, "x")
    ]


def test_loads_files_with_different_schemas_together(spark, tmp_path):
    doses = [
        "# note",
        '"unclosed',
        '藥 ,"a,""b"""',
        ' x ," 2 "',
        " \t",
        '藥 ,"a,""b"""',
        '"",',
        "x",
    ]
    files = {
        "doses.csv": doses,
        "2021": ["n,file,N,,a.`b", "1,2,3,,4.5", "1,2,3,,4.5", "1,2,3,4,5,6"],
        "a/b=c%": ["n,file,N,,a.`b", "7,8,9, ,1e1"],
        "header only": ["p,q"],
        "no header": ["#", 'a"b'],
    }
    output = str(tmp_path)
    report = load_typed_files(create_claim_lines_df(spark, **files), output)
    assert collect_sorted_rows(report.select("file_name").distinct()) == [
        (n,) for n in sorted(list(files)[:4])
    ]
    assert_rows(
        report.filter("file_name IN ('doses.csv', 'header only')").select(
            PROFILE_COLUMNS
        ),
        [("藥 ", "string", 2, 1, 4), ('a,"b"', "int", 2, 1, 4)]
        + [(name, "string", 0, 0, None) for name in "pq"],
    )
    assert collect_sorted_rows(read_typed_file(spark, output, "doses.csv")) == [
        (None, None),
        ("x", 2),
    ]
    assert (
        collect_sorted_rows(read_typed_file(spark, output, "2021"))
        == [(1, 2, 3, None, 4.5)] * 2
    )
    assert read_typed_file(spark, output, "a/b=c%").columns == [
        "n",
        "file_1",
        "N_2",
        "_3",
        "a.`b",
    ]
    assert read_typed_file(spark, output, "header only").dtypes == [
        (n, "string") for n in "pq"
    ]
    assert len(list((tmp_path / "tables").iterdir())) == 3
    assert_rows(
        spark.read.parquet(f"{output}/quarantine").select(
            "file_name", "line_id", "fault"
        ),
        [("doses.csv", 2, "quoting"), ("doses.csv", 8, "width")]
        + [("2021", 4, "width"), ("no header", 2, "quoting")],
    )


def test_rerun_overwrites_tables_and_empty_input_returns_empty_report(spark, tmp_path):
    for value in (1, 2, "three"):
        load_typed_files(
            create_claim_lines_df(spark, a=["n", str(value)]), str(tmp_path)
        )
        assert collect_sorted_rows(read_typed_file(spark, str(tmp_path), "a")) == [
            (value,)
        ]
    assert load_typed_files(create_claim_lines_df(spark), str(tmp_path)).isEmpty()
    with pytest.raises(FileNotFoundError):
        read_typed_file(spark, str(tmp_path), "a")


def test_merged_partial_profiles_match_full_profile(spark):
    lines = create_claim_lines_df(spark, a=["n,m", "1,", "2.5,", "3,x", "4.5,", "5,y"])
    headers = find_headers(lines)
    records = split_records(lines, headers)
    partial_profiles = [
        profile_columns(records.filter(f"line_id % 3 = {bucket}"))
        for bucket in range(3)
    ]
    assert_rows(
        infer_column_types(headers, merge_profiles(*partial_profiles)),
        [("a", 0, "n", "double", 3, 2, 5), ("a", 1, "m", "string", 4, 2, 5)],
    )


def test_make_unique_column_names_resolves_collisions():
    assert make_unique_column_names(["a", "a_2", "A", "", ""]) == [
        "a",
        "a_2",
        "A_2_2",
        "_3",
        "_4",
    ]
