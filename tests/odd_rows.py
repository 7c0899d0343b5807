"""Edge-case rows for the input tables. All data, including the corrupt text, is synthetic."""

import json
from datetime import date, datetime
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_COHORT = "_odd/co=hort 100%41+*"
NOON = datetime(2022, 3, 1, 12)
FIRST_NEW_KEY = 10**15

# ASTRAL sorts after FULL_WIDTH by code point, but before it in UTF-16.
ASTRAL, FULL_WIDTH = "𠮷草", "Ａ草"
EDGE_CASE_DRUGS = [
    [ASTRAL, FULL_WIDTH, "a草", "A草"],
    ['q"uo,te', "back\\slash", "#hash"],
    ["tab\tbed", "new\nline", "cr\r\nlf"],
    ["null", "　", "`tick.s`"],
]


def _edge_case_prescription_lines() -> list[tuple]:
    doses = [1.5, nan, inf, None, -2.0, 3.0, 0.0]
    lines = [
        (
            tid,
            tid % 4,
            -1,
            date(2021 + tid % 2, 1, 1 + tid % 28),
            drug,
            doses[(tid + i) % 7],
            7,
        )
        for tid in range(-20, 20)
        for i, drug in enumerate(EDGE_CASE_DRUGS[tid % 7 % 4][: 2 + tid % 3])
    ]
    undated_lines = [
        (50, None, None, None, drug, None, None) for drug in EDGE_CASE_DRUGS[0]
    ]
    resubmitted_lines = [
        (-20, 0, -2, date(2020, 12, 31), " a 草", dose, None)
        for dose in (nan, 9.0, None)
    ]
    # In this cohort x -> y has a confidence of exactly 0.4, and v -> w a support of exactly 1%.
    boundary_baskets = [["x", "y"]] * 4 + [["x"]] * 6 + [["v", "w"]] * 3 + [["z"]] * 287
    return [
        *(
            (*line, EDGE_CASE_COHORT, NOON)
            for line in lines + undated_lines + resubmitted_lines
        ),
        *(
            (tid, 1, 1, date(2022, 1, 30), drug, 1.0, 1, "ties", NOON)
            for tid, drugs in enumerate(boundary_baskets)
            for drug in drugs
        ),
        (7, 1, 1, date(2022, 1, 29), "alone", 1.0, 1, "007", NOON),
        *((8, 1, 1, date(2022, 1, 29), drug, 1.0, 1, "", NOON) for drug in "pq"),
        (None, 1, 1, None, "no id", 1.0, 1, "unusable", NOON),
        (1, 1, 1, None, "  ", 1.0, 1, "unusable", datetime(1999, 1, 1)),
    ]


def _edge_case_claim_file_lines() -> list[tuple]:
    csv_lines = [
        '1,2,3,2021-02-29,"a ""b"", c",1.,7',
        '"1"," 2 ",3, 2020-02-29 ,"",-0.5,1234567890',
        '1,2,3,2021-1-1,a"b,1,7',
        '1,2,3,2021-01-01,"a"b,1,7',
        '1,2,3,2021-01-01,"open,1,7',
        "1234567890123456789,１,+3,0999-01-01,　,1e3,007",
        ",,,,,,",
        ",,,,x,,",
        "2,,,,,,",
        "2,,,,x,,",
        "2,,,,x,,",
        "2,,,,\\,,,",
        " \t",
        " # not a comment,,,,y,,",
        "tid,,,,y,,",
    ]
    file_lines = [
        *(("_odd name%41+.csv", line) for line in csv_lines),
        *(("007", line) for line in csv_lines[6:]),
        ("short.csv", "1,2"),
        ("short.csv", ""),
    ]
    return [(key, *line) for key, line in enumerate(file_lines, FIRST_NEW_KEY)]


def _edge_case_abstracts() -> list[tuple]:
    later_timestamp = datetime(2023, 1, 1)
    return [
        (-1, None, "ODD root—calm\nmind", NOON),
        (-1, 2001, "odd root, and nothing else", later_timestamp),
        (-2, 1999, "odd root", NOON),
        (-2, 1999, "calm mind", NOON),
        (-3, 2005, "calm mind: odd root bark", NOON),
        (-3, 2005, None, NOON),
        (-4, 2010, "an odd rooted calm mind; ödd root; odd", later_timestamp),
        (-5, None, "filler " * 20_000 + "odd twig calm mind odd root", NOON),
    ]


def _edge_case_result_files() -> list[tuple]:
    def build_network_json(collection, nodes, edges) -> str:
        elements = {
            "nodes": [{"data": n} for n in nodes],
            "edges": [{"data": e} for e in edges],
        }
        return json.dumps(
            {"data": {"collection": collection}, "elements": elements}, indent=1
        )

    nodes = [
        {"id": 1, "nodeLabel": ASTRAL, "nodeSupportPercent": 2, "meridianKINDEY": "2"},
        {"id": 1, "myGroup": "G1", "meridianKIDNEY": 1, "meridianKINDEY": 3},
        {"id": 2, "nodeLabel": ASTRAL, "myGroup": "G21", "nodeSupportPercent": 2.0},
        {"id": 3, "myGroup": "G01"},
        {"id": 4},
        {"nodeLabel": "", "myGroup": "G20"},
    ]
    edges = [
        {"source": 1, "target": 2, "sourceLabel": ASTRAL, "targetLabel": FULL_WIDTH},
        {
            "source": 4,
            "target": 1,
            "itemsetSupportPercent": 1,
            "itemsetSupportPecent": 2,
        },
        {"source": 1, "target": 9, "sourceLabel": "a", "targetLabel": "a"},
        {"source": 2, "target": 2},
        {},
    ]
    contents_by_path = {
        "incoming/gaps.JsOn": build_network_json("tid.ties.x", nodes, edges),
        "incoming/no cohortS0057p_C29p.json": build_network_json("plain", nodes, edges),
        "incoming/bare.json": " {} \n",
        "incoming/.json": '{"data": {"name": "n"}, "elements": {"nodes": null}}',
        "incoming/array.json": "[{}]",
        "incoming/null.json": "null",
        "incoming/text.json": '"{}"',
        "incoming/two.json": "{} {}",
        "incoming/listed.json": "{}, {}",
        "incoming/closed twice.json": "{}}",
        "incoming/reopened.json": '{}],"x":[1',
        "incoming/continued.json": "{}],[{}",
        "incoming/unclosed.json": '{},{"a":[{}',
        "incoming/single quotes.json": "{'data': {}}",
        "Incoming/bare.json": "{}",
        "bare.json": "{}",
        "x/odd=1%41.snaedge": (
            '1 2 "b b" "" 1 1 1\r\n2 1 z a 1 1 1\n-3 1 c a 1 1 1\n4 5\n6 6 a a 1 1 1'
        ),
        "x/header only.snaedge": "source target\n",
        "x/null.snaedge": None,
    }
    return [(path, NOON, text) for path, text in contents_by_path.items()]


def _edge_case_network_edges() -> list[tuple]:
    edges = [
        (-5, 2**62, nan),
        (2**62, -5, 2.0),
        (-5, 0, inf),
        (0, 2**62, None),
        (7, 7, 1.0),
    ]
    return [
        *((-1, src, dst, None, None, None, None, lift) for src, dst, lift in edges),
        (-2, 1, 1, "a", "a", 1, 1.0, 1.0),
        (-2, 1, None, "a", None, 1, 1.0, 1.0),
        (-3, 1, 2, "a", "b", 1, 1.0, -inf),
    ]


def _metadata() -> dict[str, list[tuple]]:
    feature_values = ["1", "-1", ".5", "1.", " 1", "1e1", "0.0", "2.50"] + [None] * 14
    tables = {
        "drug_features": [
            (ASTRAL, *["1"] * 22),
            (ASTRAL, *feature_values),
            ("", *feature_values),
            ("a\nb", *feature_values),
        ],
        "drug_names": [
            (None, f"\t{ASTRAL} ", " Odd  Root\t", None, '"'),
            ("herb", FULL_WIDTH, "odd-root bark", "odd twig", "odd twig"),
            ("Type", "a草", "odd root", "", ""),
            ("", "A草", "", "", ""),
        ],
        "mechanism_keywords": [
            ("ties", "Calm\tMind"),
            (EDGE_CASE_COHORT, '"calm" mind'),
            ("mute", "-"),
        ],
    }
    return {
        name: [(key, *row) for key, row in enumerate(rows, FIRST_NEW_KEY)]
        for name, rows in tables.items()
    }


def build_edge_case_rows() -> dict[str, list[tuple]]:
    return {
        "prescription_lines": _edge_case_prescription_lines(),
        "claim_file_lines": _edge_case_claim_file_lines(),
        "abstracts": _edge_case_abstracts(),
        "result_files": _edge_case_result_files(),
        "network_edges": _edge_case_network_edges(),
        "studies": [
            (
                EDGE_CASE_COHORT,
                "%s",
                "<b>",
                "--",
                "_odd name%41+.csv",
                [1.005, 1.006, nan],
                [28.5, 100],
            ),
            (
                "ties",
                "T",
                "",
                "Root",
                "_odd name%41+.csv",
                [1.0, 1.005, 100.0],
                [28.5, 40.0],
            ),
            ("short", "S", None, None, "short.csv", [1.0], [50.0]),
            ("no runs", "N", None, None, "007", [], [50.0]),
        ],
        **_metadata(),
    }


def write_edge_case_dataset(source_dir: str, target_dir: Path) -> None:
    """Copy a dataset, appending the edge-case rows to its tables."""
    edge_case_rows = build_edge_case_rows()
    for name in [*edge_case_rows, "lineitem", "part"]:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = [
            dict(zip(table.column_names, row, strict=True))
            for row in edge_case_rows.get(name, [])
        ]
        edge_case_table = pa.Table.from_pylist(rows, table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_case_table]), target_dir / f"{name}.parquet"
        )
