"""End-to-end workflow tests covering output files, cache reuse and failure recovery."""

import csv
import json
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import expr

from rxweave.cli import main, parse_arguments
from rxweave.operators.enrich import Metadata
from rxweave.operators.rules import Thresholds
from rxweave.sources.store import StoredTable
from rxweave.sources.textfiles import read_folder
from rxweave.workflows import claim_files, cohorts, file_sweep, result_files
from rxweave.workflows.deliveries import ClaimStore
from rxweave.workflows.publishing import publish_networks
from rxweave.workflows.studies import analyze_study_files
from tests.compare import assert_rows, collect_sorted_rows, stored_steps
from tests.helpers import (
    TEN_BASKETS,
    make_baskets_df,
    write_sample_files,
    create_df,
    make_sample_literature,
    make_sample_metadata,
    make_transactions_df,
)

THRESHOLDS = Thresholds(0.2, 0.4)
TEN_BASKET_LINES = [
    f"{tid},{drug}" for tid, basket in enumerate(TEN_BASKETS) for drug in basket
]


def records(path: Path, delimiter: str = "\t") -> list[dict]:
    with path.open(newline="", encoding="utf-8") as file:
        return list(csv.DictReader(file, delimiter=delimiter))


def run_command(spark, *argv) -> None:
    args = parse_arguments(list(map(str, argv)))
    args.command(spark, args)


def prescription_lines(spark, **baskets):
    return make_transactions_df(spark, **baskets).toDF(
        "cohort", "prescription_id", "drug_name"
    )


@pytest.fixture(scope="module")
def analysed(spark, tmp_path_factory):
    """Run the `analyze` command on the ten sample baskets and return its output directory."""
    input_dir = tmp_path_factory.mktemp("inputs")
    output_dir = tmp_path_factory.mktemp("results")
    (input_dir / "tid.x.csv").write_text("\n".join([*TEN_BASKET_LINES, "short"]))
    (input_dir / "features").write_text("DRUGNAME\na,1" + ",0" * 21)
    (input_dir / "names").write_text("TYPE\nherb\ta\tAlpha root\tjiǎ\t\n")
    metadata_args = [
        "--features",
        input_dir / "features",
        "--names",
        input_dir / "names",
    ]
    threshold_args = ["--support", 0.2, "--confidence", 0.4]
    run_command(
        spark,
        "analyze",
        input_dir / "tid.x.csv",
        output_dir,
        *metadata_args,
        *threshold_args,
    )
    return output_dir


def test_file_analysis_writes_four_files_and_a_report(spark, analysed):
    rules = records(analysed / "tid.x.csvS2000p_C40p.rul")
    assert (len(rules), len(rules[0])) == (6, 12)
    assert (rules[1]["LHS"], rules[1]["Confidence"], rules[1]["Conviction"]) == (
        "b",
        "1.0",
        "",
    )

    edge = records(analysed / "tid.x.csvS2000p_C40p.snaedge", " ")[0]
    assert list(edge.values()) == ["0", "1", "a", "b", "3", "30.0", "2.0"]

    matched_node, unmatched_node, *_ = records(
        analysed / "tid.x.csvS2000p_C40p.snanode"
    )
    assert len(matched_node) == 32
    assert (matched_node["qiHOT"], matched_node["theSearchTerm1"]) == (
        "1.0",
        '"Alpha-root" OR "jiǎ"',
    )
    assert (unmatched_node["meridianKIDNEY"], unmatched_node["theSearchTerm2"]) == (
        "-1.0",
        "",
    )

    text = (analysed / "tid.x.csvS2000p_C40p.json").read_text(encoding="utf-8")
    document = json.loads(text)
    assert "jiǎ" in text
    assert document["data"] == {"name": "S2000p_C40p", "collection": "tid.x.csv"}
    last_node = document["elements"]["nodes"][-1]["data"]
    assert last_node.keys() == {"name", *matched_node}
    assert (last_node["id"], last_node["name"], last_node["myGroup"]) == (5, 5, "G1")
    assert document["elements"]["edges"][0]["data"].keys() == edge.keys()

    report_df = spark.read.parquet(f"{analysed}/report")
    metric_columns = [
        "n_lines",
        "n_skipped",
        "n_baskets",
        "n_nodes",
        "n_edges",
        "modularity",
    ]
    assert collect_sorted_rows(report_df, *metric_columns) == [(22, 1, 10, 6, 4, 0.5)]


def test_clustering_exported_edges_reproduces_communities(spark, analysed, tmp_path):
    files_df = read_folder(spark, str(analysed))
    result_files.cluster_edge_files(
        files_df, str(tmp_path), make_sample_metadata(spark)
    )
    (node_file,) = tmp_path.glob("*tid.x.csvS2000p_C40p.snanode")
    original_nodes = records(analysed / "tid.x.csvS2000p_C40p.snanode")
    for column in ("id", "nodeLabel", "myGroup", "qiHOT", "latin"):
        assert [node[column] for node in records(node_file)] == [
            node[column] for node in original_nodes
        ]


def test_collected_documents_are_enriched_with_mechanisms(spark, analysed, tmp_path):
    # Add a synthetic truncated document.
    malformed_df = create_df(
        spark, [(f"{analysed}/cut.json", None, '{"data":')], "result_files"
    )
    files_df = read_folder(spark, str(analysed)).union(malformed_df)
    literature = make_sample_literature(spark, "beta, itch")
    tables = result_files.collect_network_results(
        files_df, str(analysed), literature, str(tmp_path)
    )
    nodes = collect_sorted_rows(tables["nodes"], "iteration", "label", "mechanisms")
    assert nodes[:2] == [(0, "a", []), (0, "b", ["itch"])]
    assert collect_sorted_rows(tables["edges"], "iteration") == [(0,)] * 6
    assert collect_sorted_rows(tables["quarantine"]) == collect_sorted_rows(
        malformed_df, "file_path", "file_text"
    )


def test_rerun_without_rules_writes_header_only(spark, tmp_path):
    input_path = tmp_path / "in.csv"
    output_dir = tmp_path / "out"
    for lines, expected_count in [(TEN_BASKET_LINES, 6), (["1,a", "short"], 0)]:
        input_path.write_text("\n".join(lines))
        rules_df = claim_files.mine_rule_files(
            spark, str(input_path), str(output_dir), 1, THRESHOLDS
        )
        assert rules_df.count() == expected_count
    (header,) = (output_dir / "in.csvS2000p_C40p.rul").read_text().splitlines()
    assert header.startswith("LHS\tRHS\t")
    assert collect_sorted_rows(spark.read.parquet(f"{output_dir}/quarantine")) == [
        ("in.csv", "short")
    ]


def test_basket_cache_is_reused_until_refreshed(spark, tmp_path):
    def prepare_cache(file_name, **options):
        tables = claim_files.prepare_basket_cache(
            spark, f"{tmp_path}/{file_name}", f"{tmp_path}/cache", **options
        )
        return collect_sorted_rows(tables[0], "tid", "bits"), collect_sorted_rows(
            tables[1], "item", "item_id"
        )

    (tmp_path / "first").write_text("1,,,,b,,\n1,,,, a,,\n2,,,,b,,\n3,,,,,,\nshort\n")
    (tmp_path / "second").write_text("9,,,,z,,\n")
    expected = ([("1", [3]), ("2", [2])], [("a", 0), ("b", 1)])
    assert prepare_cache("first") == expected
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/cache/quarantine"), "line_text"
    ) == [("short",)]
    assert prepare_cache("no such file") == expected
    assert prepare_cache("second", refresh=True) == ([("9", [1])], [("z", 0)])


def test_validation_quarantines_only_invalid_lines(spark, tmp_path):
    texts = ["", "#", "TID,", "1,2", ",,,,a,,", "1,,,, ,,", "1,,,,a,,", "1,,,,a,,"]
    lines_df = create_df(
        spark, [(i, "f", text) for i, text in enumerate(texts)], "claim_file_lines"
    )
    verdicts = collect_sorted_rows(
        claim_files.validate_claims(lines_df, str(tmp_path)), "first_line_id", "verdict"
    )
    expected = "blank comment header malformed no_id no_drug ok repeat".split()
    assert verdicts == list(enumerate(expected))
    assert (
        collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/quarantine"), "line_id", "verdict"
        )
        == verdicts[3:6]
    )


def test_cohort_analysis_partitions_output_by_cohort(spark, tmp_path):
    lines_df = prescription_lines(spark, x=TEN_BASKETS, y=["a"])
    base_metadata = make_sample_metadata(spark)
    mechanisms_df = make_sample_literature(spark, "jiǎ itch").mechanisms()
    metadata = Metadata(base_metadata.features, base_metadata.names, mechanisms_df)
    cohorts.analyze_cohorts(
        lines_df, str(tmp_path), thresholds=THRESHOLDS, metadata=metadata
    )
    node = (
        spark.read.parquet(f"{tmp_path}/nodes/cohort=x").filter("label = 'a'").first()
    )
    assert (node.community, node.features[0], node.latin) == ("G0", 1, "Alpha-root")
    assert node.mechanisms == ["itch"]
    for table in ("rules", "edges"):
        assert spark.read.parquet(f"{tmp_path}/{table}/cohort=x").count() == 6
    summary = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/summary"), "cohort", "n_edges", "modularity"
    )
    assert summary == [("x", 4, 0.5), ("y", 0, None)]


def test_combination_rules_export_comma_separated_consequents(spark, tmp_path):
    baskets_df = make_baskets_df(spark, x=["abc", "d"])
    cohorts.export_combination_rules(baskets_df, str(tmp_path), THRESHOLDS)
    rules = records(tmp_path / "tid.x.csvS2000p_C40p.rul")
    consequent_sizes = {
        rule["RHS"]: rule["n_RHS"] for rule in rules if rule["LHS"] == "a"
    }
    assert consequent_sizes == {"b": "1", "c": "1", "b,c": "2"}


def test_cohort_sweep_reuses_cached_baskets_and_evidence(spark, tmp_path):
    def run_sweep(lines_df, article_text, **options):
        literature = make_sample_literature(spark, article_text)
        grid = [0.2, 0.9], [0.4]
        summary_df = cohorts.sweep_cohorts(
            lines_df, literature, str(tmp_path), *grid, **options
        )
        return collect_sorted_rows(summary_df, "cohort", "iteration", "n_rules")

    initial_df = prescription_lines(spark, x=TEN_BASKETS, y=["ab", "c"])
    updated_df = prescription_lines(spark, x=["ab", "c"])
    assert run_sweep(initial_df, "beta itch", cohorts=["y"]) == [
        ("y", 0, 2),
        ("y", 1, 0),
    ]
    assert run_sweep(updated_df, "", cohorts=["x"]) == [("x", 0, 10), ("x", 1, 0)]
    assert run_sweep(updated_df, "", refresh_baskets=True) == [("x", 0, 2), ("x", 1, 0)]
    nodes = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/nodes"), "iteration", "label", "mechanisms"
    )
    assert nodes == [(0, "a", []), (0, "b", ["itch"])]


def test_sweep_rerun_does_not_shuffle_cached_baskets(spark, tmp_path):
    def run_sweep(session):
        # Use enough baskets that Spark broadcasts the frequent drugs rather than the baskets.
        lines_df = prescription_lines(session, x=TEN_BASKETS * 200, y=["ab", "c"])
        literature = make_sample_literature(session, "beta itch")
        return collect_sorted_rows(
            cohorts.sweep_cohorts(lines_df, literature, str(tmp_path), [0.2], [0.4])
        )

    first_result = run_sweep(spark)
    with stored_steps() as steps:
        assert run_sweep(spark.newSession()) == first_result
    assert steps and not any(
        "tid" in exchange for step in steps for exchange in step.exchanges
    )


def create_file_sweep_inputs(spark, *file_names):
    studies = [
        (name, name, None, None, name, [20.0], [40.0])
        for name in (*file_names, "missing")
    ]
    lines = [(0, name, text) for name in file_names for text in TEN_BASKET_LINES]
    return create_df(spark, studies, "studies"), create_df(
        spark, lines, "claim_file_lines"
    )


def test_interrupted_file_sweep_retries_only_unfinished_runs(
    spark, tmp_path, monkeypatch
):
    sweep_args = (
        *create_file_sweep_inputs(spark, "a", "b"),
        str(tmp_path),
        make_sample_metadata(spark),
    )
    original_write = file_sweep.write_run_files

    def interrupt_after_writing_b(analysis, runs, folder):
        original_write(analysis, runs, folder)
        if (tmp_path / "bS2000p_C40p.rul").exists():
            raise SystemExit

    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(file_sweep, "write_run_files", interrupt_after_writing_b)
        file_sweep.sweep_claim_files(*sweep_args, files_per_commit=1)
    mtimes_before = {
        path.name: path.stat().st_mtime_ns for path in tmp_path.glob("?S2000p_C40p.*")
    }
    assert len(mtimes_before) == 8

    states = collect_sorted_rows(
        file_sweep.sweep_claim_files(*sweep_args), "cohort", "status", "n_rules"
    )
    assert states == [("a", "done", 6), ("b", "done", 6), ("missing", "failed", None)]
    reprocessed = {
        name[0]
        for name, mtime in mtimes_before.items()
        if (tmp_path / name).stat().st_mtime_ns > mtime
    }
    assert reprocessed == {"b"}


def test_file_sweep_reruns_when_item_index_changes(spark, tmp_path):
    sweep_args = (
        *create_file_sweep_inputs(spark, "a"),
        str(tmp_path),
        make_sample_metadata(spark),
    )
    for item_index, n_rules in [(0, 0), (1, 6)]:
        states_df = file_sweep.sweep_claim_files(*sweep_args, item_index=item_index)
        assert collect_sorted_rows(states_df.filter("status = 'done'"), "n_rules") == [
            (n_rules,)
        ]


def test_unreadable_file_fails_only_its_own_runs(spark, tmp_path):
    studies_df, lines_df = create_file_sweep_inputs(spark, "bad", "good")
    failing_expr = expr("IF(file_name = 'bad', raise_error('disk fault'), line_text)")
    lines_df = lines_df.repartition(2).withColumn("line_text", failing_expr)
    states_df = file_sweep.sweep_claim_files(
        studies_df.filter("cohort <> 'missing'"),
        lines_df,
        str(tmp_path),
        make_sample_metadata(spark),
    )
    bad, good = states_df.orderBy("cohort").collect()
    assert (bad.status, bad.n_rules, good.status, good.n_rules) == (
        "failed",
        None,
        "done",
        6,
    )
    assert "disk fault" in bad.error


def test_deliveries_merge_in_any_order_and_resume_after_interruption(
    spark, tmp_path, monkeypatch
):
    def create_delivery_df(*entries):
        rows = [
            (1, 0, 0, None, drug, dose, 7, "x", datetime(2022, month, 1))
            for drug, dose, month in entries
        ]
        return create_df(spark, rows, "prescription_lines")

    store = ClaimStore(spark, str(tmp_path))
    original_mark = StoredTable._mark
    q2_rows = [("a", 1.0, 4), ("b", 1.0, 4), (" ", 1.0, 4)]
    q4_rows = [("a ", None, 10)]

    def interrupt_before_q4_commit(table, commit):
        if commit.change.startswith("2022Q4"):
            raise SystemExit
        original_mark(table, commit)

    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(StoredTable, "_mark", interrupt_before_q4_commit)
        store.merge(create_delivery_df(*q2_rows, *q4_rows))
    assert collect_sorted_rows(store.current.read(), "drug", "dose_grams") == [
        ("a", 1),
        ("b", 1),
    ]

    store.merge(create_delivery_df(*q2_rows, *q4_rows))
    store.merge(create_delivery_df(*q2_rows))
    assert collect_sorted_rows(store.current.read(), "drug", "dose_grams") == [
        ("a", None),
        ("b", 1),
    ]
    assert store.current.version() == 2

    store.merge(
        create_delivery_df(*q2_rows, ("b", 2.0, 5), ("a", 2.0, 5), (None, 1.0, 5))
    )
    assert collect_sorted_rows(store.current.read(), "drug", "dose_grams") == [
        ("a", None),
        ("b", 2),
    ]
    assert collect_sorted_rows(store.quarantine.read(), "drug_name") == [
        (None,),
        (" ",),
    ]


@pytest.mark.parametrize("order", [(0, 1, 0), (1, 1, 0)])
def test_file_store_keeps_latest_version_of_each_file(spark, tmp_path, order):
    older_ts = datetime(2022, 1, 1)
    newer_ts = datetime(2022, 1, 1, 0, 0, 0, 1)
    deliveries = [
        [
            ("p/a", older_ts, "old"),
            ("q/b", newer_ts, "tie lost"),
            ("p/A", older_ts, None),
        ],
        [
            ("q/a", newer_ts, "new"),
            ("p/b", newer_ts, "tie won"),
            ("o/a", None, "undated"),
        ],
    ]
    store = result_files.FileStore(spark, str(tmp_path))
    for delivery_index in order:
        store.deliver(create_df(spark, deliveries[delivery_index], "result_files"))
    stored_files = dict(collect_sorted_rows(store.read(), "file_name", "file_text"))
    assert stored_files == {"A": None, "a": "new", "b": "tie won"}
    assert store.read().count() == len(stored_files)


def test_newer_empty_file_overwrites_older_nonempty_file(spark, tmp_path):
    *new_files, _ = write_sample_files(tmp_path / "new")
    old_files = [
        (f"old/{Path(path).name}", datetime(2001, 1, 1), "old")
        for path, _, _ in new_files
    ]
    store = result_files.FileStore(spark, f"{tmp_path}/store")
    store.deliver(create_df(spark, old_files, "result_files"))
    run_command(spark, "stage", tmp_path / "new", tmp_path / "store")
    assert collect_sorted_rows(store.read().drop("file_name")) == sorted(new_files)


def test_gather_unions_runs_and_rejects_schema_mismatch(spark, tmp_path):
    tables = {
        "a": spark.range(1),
        "empty": spark.range(0).toDF("n"),
        "b": spark.range(2).toDF("n"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}")
    run_command(spark, "gather", tmp_path / "empty", tmp_path / "a", tmp_path / "all")
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/all")) == [(0, 1)]
    with pytest.raises(ValueError, match="run 1 has the schema"):
        run_command(spark, "gather", tmp_path / "a", tmp_path / "b", tmp_path / "all")


def test_csv_with_custom_columns_is_cached_and_published_as_styled_networks(
    spark, tmp_path
):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    lines = [
        f"{line[2:].replace('f', 'f+present')},,{line[0]}" for line in TEN_BASKET_LINES
    ]
    (input_dir / "x.csv").write_text("\n".join(["Herb,Note,Rx", *lines, "short"]))
    (input_dir / "y.csv").write_text("TID,DrugName\n1,a")
    studies = [
        (name, "X", None, None, f"{name}.csv", [50.0], [40.0, 60.0]) for name in "xyz"
    ]
    studies, features = (
        create_df(spark, studies, "studies"),
        make_sample_metadata(spark).features,
    )

    def run_analysis(source_dir, article_text):
        reference_data = features, make_sample_literature(spark, article_text)
        rules_df = analyze_study_files(
            str(source_dir), studies, str(output_dir), *reference_data, ("Rx", "Herb")
        )
        return collect_sorted_rows(rules_df, "confidence_pct", "lhs", "rhs")

    high_confidence_rules = [
        (confidence, *pair) for confidence in (40, 60) for pair in ("ab", "de")
    ]
    expected = sorted([*high_confidence_rules, (40, "a", "c"), (40, "d", "f+present")])
    assert run_analysis(input_dir, "jiǎ itch") == expected
    assert run_analysis(tmp_path / "gone", "") == expected
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/cache/quarantine"), "line_text"
    ) == [("short",)]
    errors = dict(
        collect_sorted_rows(
            spark.read.parquet(f"{output_dir}/report"), "cohort", "error"
        )
    )
    assert (
        errors["x"] is None
        and "header lacks" in errors["y"]
        and "no lines" in errors["z"]
    )

    first_entry = json.loads(
        (output_dir / "networks/index.jsonl").read_text().splitlines()[0]
    )
    document = json.loads(
        (output_dir / "networks" / first_entry["document_file"]).read_bytes()
    )
    assert document["elements"]["nodes"][0]["data"]["popup"].endswith("作用(itch)")
    assert (output_dir / "networks" / first_entry["style_file"]).exists()

    rename_args = ["--rename", r"\+", "_"]
    run_command(
        spark,
        "export-matrix",
        output_dir / "cache",
        "x.csv",
        tmp_path / "wide",
        *rename_args,
    )
    wide_df = spark.read.parquet(f"{tmp_path}/wide")
    assert wide_df.columns == ["tid", *"abcde", "f_present", "g"]
    assert collect_sorted_rows(wide_df)[0] == ("0", 1, 1, 1, 0, 0, 0, 0)


def test_collected_documents_are_published_without_mining_again(
    spark, analysed, tmp_path
):
    file_name = "tid.x.csvS2000p_C40p.json"
    text = (analysed / file_name).read_text(encoding="utf-8")
    studies_df = create_df(spark, [("x", "X", "圖譜", None, "f", [], [])], "studies")

    def publish(file_texts: dict, article_text: str):
        files_df = create_df(
            spark,
            [(f"in/{key}", None, file_texts[key]) for key in file_texts],
            "result_files",
        )
        reference_data = studies_df, make_sample_literature(spark, article_text)
        index_df = result_files.publish_collected_networks(
            files_df, "in", *reference_data, str(tmp_path)
        )
        return collect_sorted_rows(
            index_df, "file_path", "n_nodes", "n_edges", "n_communities"
        )

    # Add synthetic invalid documents.
    invalid_files = {
        "a.json": "{",
        "b.json": text.replace("tid.x", "tid.y"),
        "c.json": text.lower(),
    }
    assert (
        len(publish({file_name: text, "z.json": text, **invalid_files}, "beta itch"))
        == 2
    )
    reasons = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/quarantine"), "file_path", "reason"
    )
    assert [reason for _, reason in reasons] == ["unreadable", "no_study", "no_run_tag"]

    null_id_text = text.replace('"id":5', '"id":null')
    assert publish({file_name: null_id_text}, "") == [
        (f"in/{file_name}", 5, 3, 2),
        ("in/z.json", 6, 4, 2),
    ]
    document = json.loads((tmp_path / "networks" / f"{file_name}.json").read_bytes())
    assert document["data"]["name"] == "X_(Support=20.0%, Confidence=40.0% (cc))cc"
    nodes = [node["data"] for node in document["elements"]["nodes"]]
    assert [node["popup"] for node in nodes[:2]] == ["  氣(熱)", "  作用(itch)"]
    assert [node["size"] for node in nodes[::2]] == pytest.approx([80, 40, 40 + 40 / 3])


def test_published_networks_include_titles_popups_and_styles(spark, tmp_path):
    studies_df = create_df(
        spark, [("x", "X", "圖譜", None, "f", [20.0, 90.0], [40.0])], "studies"
    )
    metadata = Metadata(
        make_sample_metadata(spark).features,
        mechanisms=make_sample_literature(spark, "jiǎ itch").mechanisms(),
    )
    index_df, _ = publish_networks(
        make_baskets_df(spark, x=TEN_BASKETS), studies_df, str(tmp_path), metadata
    )
    assert_rows(
        index_df.select("iteration", "n_nodes", "n_edges"), [(0, 6, 4), (1, 0, 0)]
    )

    def read_json(file_name):
        return json.loads((tmp_path / file_name).read_text(encoding="utf-8"))

    populated_entry, empty_entry = map(
        json.loads, (tmp_path / "index.jsonl").read_text().splitlines()
    )
    document = read_json(populated_entry["document_file"])
    assert document["data"]["name"] == "X_(Support=20.0%, Confidence=40.0%)"
    assert document["data"]["tags"] == ["X", "圖譜"]
    node = document["elements"]["nodes"][0]["data"]
    assert (node["popup"], node["size"]) == ("  氣(熱) 經絡(三焦) 作用(itch)", 80)
    edge_names = [edge["data"]["name"] for edge in document["elements"]["edges"]]
    assert edge_names == ["0-1", "0-2", "3-4", "3-5"]

    style = {
        rule["selector"]: rule["css"]
        for rule in read_json(populated_entry["style_file"])["style"]
    }
    assert style["node"]["width"] == "mapData(nodeSupportPercent,20.0,50.0,40,80)"
    assert style["edge"]["width"] == "1"
    assert style["node[myGroup = 'G1']"] == {"background-color": "rgb(215,59,58)"}
    assert read_json(empty_entry["document_file"])["elements"] == {
        "nodes": [],
        "edges": [],
    }
    assert len(read_json(empty_entry["style_file"])["style"]) == 2


def test_cli_lists_and_runs_analyses(spark, odd_data, tmp_path, capsys):
    main(["list"])
    assert "run_catalog: Each study's" in capsys.readouterr().out
    run_command(spark, "run", "run_catalog", odd_data, tmp_path)
    assert "run_tag" in spark.read.parquet(f"{tmp_path}/result").columns
    assert not spark.read.parquet(f"{tmp_path}/files/report").isEmpty()


def test_cli_indexes_and_searches_articles(spark, odd_data, tmp_path):
    run_command(spark, "index", odd_data, tmp_path / "index")
    run_command(spark, "evidence", tmp_path / "index", odd_data, tmp_path / "evidence")
    keyword = spark.read.parquet(f"{tmp_path}/evidence").first().keyword
    run_command(
        spark,
        "search",
        tmp_path / "index",
        tmp_path / "found",
        f'"{keyword}"',
        '"qqqq"',
    )
    matches_df = spark.read.parquet(f"{tmp_path}/found")
    assert collect_sorted_rows(matches_df.select("phrases").distinct()) == [
        ([keyword],)
    ]


def test_cli_exports_imports_and_enriches_documents(spark, odd_data, tmp_path):
    documents_dir = tmp_path / "documents"
    properties_path = tmp_path / "properties.csv"
    properties_path.write_text("DRUGNAME,first,second\nunused,1,2.5\n")
    run_command(spark, "export-documents", odd_data, documents_dir)
    run_command(spark, "import-documents", documents_dir, tmp_path / "imported")
    run_command(
        spark,
        "attach",
        documents_dir,
        tmp_path / "attached",
        "--features",
        properties_path,
    )
    run_command(spark, "load-csv", properties_path, tmp_path / "typed")
    imported_nodes = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/imported/nodes"), "file_path", "node_pos", "id"
    )
    enriched_df = spark.read.parquet(f"{tmp_path}/attached/nodes/properties")
    assert (
        imported_nodes
        and collect_sorted_rows(enriched_df, "file_path", "node_pos", "id")
        == imported_nodes
    )
    assert collect_sorted_rows(enriched_df.select("features").distinct()) == [
        ([-1, -1],)
    ]
    report_df = spark.read.parquet(f"{tmp_path}/typed/report")
    assert collect_sorted_rows(report_df, "column_pos", "column_type") == [
        (0, "string"),
        (1, "int"),
        (2, "double"),
    ]
