"""Test analyses on small synthetic datasets against hand-calculated results."""

import json
from collections.abc import Iterable
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rxweave.plans.registry import analyses
from rxweave.sources.tables import SCHEMAS
from tests.compare import assert_rows
from tests.helpers import TEN_BASKETS

DRUG_FEATURE_ROWS = [
    {"line_no": 1, "drug_name": "a", "qi_hot": "0"},
    {"line_no": 2, "drug_name": "a", "qi_hot": "0.5", "qi_warmth": "NA"},
    {"line_no": 3, "drug_name": "b", "qi_hot": "1", "qi_warmth": "2"},
    {"line_no": 4, "drug_name": "c "},
]
DRUG_NAME_ROWS = [
    {"line_no": 1, "drug_name": "a", "latin": "Alpha root"},
    {"line_no": 2, "drug_name": " c\t", "kampo": "root bark"},
]


def date_from_offset(days: int) -> date:
    return date(2022, 1, 1) + timedelta(days)


def line(tid: int | None, drug: str | None, cohort: str = "x", **overrides) -> dict:
    fields = {"prescription_id": tid, "drug_name": drug, "cohort": cohort}
    return fields | {"received_at": datetime(2024, 1, 1)} | overrides


def baskets(**cohorts: Iterable[Iterable[str]]) -> list[dict]:
    return [
        line(tid, drug, cohort)
        for cohort, cohort_baskets in cohorts.items()
        for tid, basket in enumerate(cohort_baskets)
        for drug in basket
    ]


def build_visit_lines(*visits: tuple) -> list[dict]:
    """Build prescription lines from (patient_id, day_offset, drugs[, supply_days]) tuples."""
    return [
        line(
            None,
            drug,
            patient_id=patient_id,
            visit_date=date_from_offset(day_offset),
            supply_days=(*supply, None)[0],
        )
        for patient_id, day_offset, drugs, *supply in visits
        for drug in drugs
    ]


def document(
    name: str, collection: str, nodes: Iterable = (), edges: Iterable = ()
) -> dict:
    def build_elements(keys: tuple, rows: Iterable) -> list[dict]:
        return [{"data": dict(zip(keys, values, strict=True))} for values in rows]

    elements = {
        "nodes": build_elements(("nodeLabel", "myGroup"), nodes),
        "edges": build_elements(("sourceLabel", "targetLabel", "itemsetLift"), edges),
    }
    text = json.dumps({"data": {"collection": collection}, "elements": elements})
    return {"file_path": f"incoming/{name}.json", "file_text": text}


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs an analysis on the given rows, leaving other tables empty."""

    def run_analysis(name: str, lines: Iterable[dict] = (), **tables: list[dict]):
        tables["prescription_lines"] = list(lines)
        for table_name, ddl in SCHEMAS.items():
            schema = to_arrow_schema(StructType.fromDDL(ddl))
            arrow_table = pa.Table.from_pylist(tables.get(table_name, []), schema)
            pq.write_table(arrow_table, tmp_path / f"{table_name}.parquet")
        return analyses()[name](spark, str(tmp_path))

    return run_analysis


def test_next_visit_window_includes_day_28_and_excludes_day_29(run):
    lines = build_visit_lines(
        (1, 0, "a"), (1, 28, "ab"), (2, 0, "a"), (2, 29, "c"), (3, 0, "a"), (3, 1, "a")
    )
    assert_rows(run("next_visit_rules", lines), [("x", "a", "b", 1, 0.5, 0.5)])


def test_episode_allows_14_day_gap_after_supply_ends(run):
    lines = build_visit_lines(
        (1, 0, "abc", 10), (1, 2, "ab", 3), (1, 23, "bad", -1), (1, 38, "e")
    )
    expected = [
        ("x", 1, 1, date_from_offset(0), date_from_offset(23), 3, 11, 4, ["a", "b"]),
        ("x", 1, 2, date_from_offset(38), date_from_offset(38), 1, 1, 1, ["e"]),
    ]
    assert_rows(run("treatment_episodes", lines * 2), expected)


def test_rule_contrast_includes_cohorts_missing_rule_drugs(run):
    expected = [
        ("a", "b", "x", 1, 0.5, 1, 2, True, 1),
        ("a", "b", "y", 0, 0, 0, None, False, 1),
        ("b", "a", "x", 1, 0.5, 1, 2, True, 1),
        ("b", "a", "y", 0, 0, None, None, False, 1),
    ]
    assert_rows(
        run("cohort_rule_contrast", baskets(x=["ab", "c"], y=["a", "c"])), expected
    )


def test_yearly_trends_use_earliest_visit_year_and_exclude_undated_baskets(run):
    dated_rows = [(0, "a", 2021), (0, "b", 2022), (1, "a", 2022), (2, "c", 2023)]
    lines = [
        line(tid, drug, visit_date=date(year, 6, 1)) for tid, drug, year in dated_rows
    ]
    trends_df = run("yearly_rule_trends", [*lines, line(3, "c")]).where("lhs = 'a'")
    expected = [(2021, 1, 1, 1, 1, 1), (2022, 1, 1, 0, 0, 0), (2023, 1, 0, 0, 0, None)]
    assert_rows(trends_df.drop("cohort", "lhs", "rhs"), expected)


def test_significance_handles_zero_cooccurrence_and_drugs_in_every_basket(run):
    expected = [
        ("a", "b", 1, 1, 0, 1, 0),
        ("a", "c", 0, 0.5, 4 / 3, 0, -1),
        ("b", "c", 0, 0.5, 4 / 3, 0, -1),
        ("a", "z", 2, 2, None, None, 0),
        ("b", "z", 2, 2, None, None, 0),
        ("c", "z", 1, 1, None, None, 0),
    ]
    significance_df = run("pair_significance", baskets(x=["abz", "az", "bz", "cz"]))
    assert_rows(significance_df.drop("cohort"), expected)


def test_suggestions_break_ties_by_drug_and_by_antecedent(run):
    suggestions_df = run(
        "rule_suggestions", baskets(x=["abcde", "ab", "b", "a", *"z" * 6])
    )
    expected = [
        *[(1, 1, "c", "a", 1 / 3), (1, 2, "d", "a", 1 / 3), (1, 3, "e", "a", 1 / 3)],
        *[(2, 1, "a", "b", 2 / 3), (2, 2, "c", "b", 1 / 3), (2, 3, "d", "b", 1 / 3)],
        *[(3, 1, "b", "a", 2 / 3), (3, 2, "c", "a", 1 / 3), (3, 3, "d", "a", 1 / 3)],
    ]
    assert_rows(suggestions_df.drop("cohort"), expected)


def test_support_definition_gap_reports_each_reason(run):
    input_baskets = ["ab", "a", "cd", "c", "d", "ef", "ef", *"eee", *"z" * 190]
    expected = [
        ("x", "a", "b", 0.005, 0.5, "rare_consequent"),
        ("x", "c", "d", 0.005, 0.5, "rare_pair"),
        ("x", "d", "c", 0.005, 0.5, "rare_pair"),
        ("x", "e", "f", 0.01, 0.4, "confidence_tie"),
        ("x", "f", "e", 0.01, 1, "both"),
    ]
    assert_rows(run("support_definition_gap", baskets(x=input_baskets)), expected)


def test_provenance_counts_non_null_patients_and_clinics(run):
    patient_clinic_pairs = enumerate([(1, 7), (1, 7), (2, 7), (None, 8), (2, None)])
    lines = [
        line(tid, drug, patient_id=p, clinic_id=c)
        for tid, (p, c) in patient_clinic_pairs
        for drug in "ab"
    ]
    assert_rows(
        run("rule_provenance", [*lines, line(9, "z")]), [("x", "a", "b", 2, 2, 0.75)]
    )


def test_dose_ratio_uses_max_valid_doses_and_lower_median(run):
    doses = [
        (0, "a", 1),
        (0, "a", 6),
        (0, "b", 3),
        (1, "a", 1),
        (1, "b", 2),
        (2, "a", -1),
    ]
    doses += [(2, "b", 1), (3, "z", 1)]
    lines = [line(tid, drug, dose_grams=dose) for tid, drug, dose in doses]
    assert_rows(run("pair_dose_ratios", lines), [("x", "a", "b", 2, 0.5)])


def test_finds_closed_and_maximal_itemsets(run):
    itemsets_df = run("closed_itemsets", baskets(x=["abc", "ab", "a", "d"])).drop(
        "cohort"
    )
    expected = [("a", 3, False), ("ab", 2, False), ("abc", 1, True), ("d", 1, True)]
    assert_rows(itemsets_df, [(list(drugs), *rest) for drugs, *rest in expected])


def test_many_to_one_rule_must_improve_on_each_single_antecedent(run):
    rules_df = run("many_to_one_rules", baskets(x=["abc", "a", "b", "z"]))
    assert_rows(rules_df, [("x", ["a", "b"], "c", 1, 1, 4, 0.5)])


def test_core_drug_ties_are_broken_by_frequency_then_name(run):
    expected = [
        ("x", "G0", ["a", "b", "c"], 3, 0, "a"),
        ("x", "G1", ["d", "e", "f"], 3, 0, "d"),
        ("y", "G0", ["p", "q"], 1, 0, "p"),
        ("y", "G1", ["r", "s"], 1, 0, "s"),
    ]
    assert_rows(
        run("community_core_drugs", baskets(x=TEN_BASKETS, y=["pq", "rs", "s"])),
        expected,
    )


def test_only_bridge_endpoints_participate_in_two_communities(run):
    internal_nodes = [(drug, f"G{int(drug > 'c')}", 2, 1, 0) for drug in "abef"]
    result_df = run("bridging_drugs", baskets(x=["abc", "def", "cd", *"z" * 7])).drop(
        "cohort"
    )
    assert_rows(
        result_df, [*internal_nodes, ("c", "G0", 3, 2, 4 / 9), ("d", "G1", 3, 2, 4 / 9)]
    )


def test_community_assignment_breaks_ties_by_numeric_id(run):
    pairs = [[f"{i:02d}x", f"{i:02d}y"] for i in range(11)]
    input_baskets = [["02x", "10x"], ["03x", "09x", "09y"], ["z"], *pairs * 4]
    assignments_df = run("prescription_communities", baskets(x=input_baskets)).where(
        "prescription_id < 3"
    )
    assert_rows(
        assignments_df.drop("cohort"),
        [(0, "G2", 1, 2), (1, "G9", 2, 2), (2, None, 0, 0)],
    )


def test_stability_counts_shared_community_without_direct_edge(run):
    stability_df = run(
        "community_stability", baskets(x=["abc", "ac", "ac", "bc", "bc", *"z" * 10])
    )
    expected = [("a", "b", 9, 6, 9), ("a", "c", 9, 9, 9), ("b", "c", 9, 9, 9)]
    assert_rows(stability_df.drop("cohort"), expected)


def test_evidence_counts_overlapping_mentions_and_is_zero_for_unnamed_drugs(run):
    texts = [
        (1, "alpha root bark"),
        (1, "alpha root bark"),
        (2, "Alpha-root"),
        (3, "alpha rooted"),
    ]
    articles = [{"doc_id": doc_id, "doc_text": text} for doc_id, text in texts]
    lines = baskets(x=["ab", "ac", "z", "z"])
    evidence_df = run(
        "pair_literature_evidence", lines, abstracts=articles, drug_names=DRUG_NAME_ROWS
    )
    assert_rows(evidence_df, [("x", "a", "b", 2, 0, 0), ("x", "a", "c", 2, 1, 1)])


def test_consensus_denominator_includes_all_cohort_sites(run):
    files = [
        document("1", "tid.x.p", edges=[("a", "b", 2), ("b", "a", 5), ("a", "a", 9)]),
        document(
            "2", "tid.x.p", edges=[("a", "b", 3), ("c", "b", None), ("a", None, 9)]
        ),
        document("3", "tid.x.q"),
        document("4", "no cohort", edges=[("a", "b", 9)]),
    ]
    expected = [
        ("x", "a", "b", 2, 1, 0.5, 2, 5),
        ("x", "b", "c", 1, 1, 0.5, None, None),
    ]
    assert_rows(run("cross_site_edge_consensus", result_files=files), expected)


def test_mechanisms_include_every_community_keyword_pair(run):
    nodes = [("a", "G0"), ("a", "G0"), ("b", "G0"), (None, "G1"), ("c", None)]
    mechanisms_df = run(
        "community_mechanisms",
        result_files=[document("1", "tid.x.p", nodes)],
        abstracts=[{"doc_id": 1, "doc_text": "Alpha root bark calms the mast-cell."}],
        drug_names=DRUG_NAME_ROWS,
        mechanism_keywords=[
            {"cohort": "x", "keyword": keyword} for keyword in ("Mast cell", "itch")
        ],
    )
    expected = [("G0", "itch", 2, 0), ("G0", "mast cell", 2, 1)]
    expected += [("G1", "itch", 0, 0), ("G1", "mast cell", 0, 0)]
    assert_rows(mechanisms_df.drop("file_path"), expected)


def test_join_keys_are_trimmed_for_drug_names_but_not_features(run):
    lines = baskets(x=["abc", "bd"], y=["b"])
    gaps_df = run(
        "metadata_gaps",
        lines,
        drug_features=DRUG_FEATURE_ROWS,
        drug_names=DRUG_NAME_ROWS,
    )
    expected = [
        ("b", True, False, 3, 2),
        ("c", False, True, 1, 1),
        ("d", False, False, 1, 1),
    ]
    assert_rows(gaps_df, expected)


def test_input_counts_include_ignored_lines_and_cohorts_without_baskets(run):
    lines = [*baskets(x=["aab", "a"], y=[" "]), line(None, "c"), line(5, None)]
    expected = [("x", 6, 2, 2, 2, 1.5, 2), ("y", 1, 1, 0, 0, None, None)]
    assert_rows(run("cohort_input_counts", lines), expected)


def test_totals_are_consistent_across_aggregation_levels(run):
    expected = [
        ("prescription", 0, None, 2),
        ("prescription", 1, None, 1),
        ("all", None, None, 3),
    ]
    expected += [("drug", None, "a", 2), ("drug", None, "b", 1)]
    assert_rows(
        run("prescription_drug_totals", baskets(x=["aab", "a"])).drop("cohort"),
        expected,
    )


def test_prescription_sizes_include_cumulative_shares(run):
    sizes_df = run("prescription_sizes", baskets(x=["a", "aa", "b", "abc"]))
    assert_rows(sizes_df, [("x", 1, 3, 0.75, 0.75), ("x", 3, 1, 0.25, 1)])


def test_prescription_profile_is_zero_for_unknown_drugs(run):
    profile_df = run(
        "prescription_property_profile",
        baskets(x=["abc", "c"]),
        drug_features=DRUG_FEATURE_ROWS,
    )
    assert_rows(
        profile_df, [("x", 0, 3, 2, [2, 1] + [0] * 20), ("x", 1, 1, 0, [0] * 22)]
    )


def test_community_profile_counts_drugs_with_known_features(run):
    profile_df = run(
        "community_property_profile",
        baskets(x=TEN_BASKETS),
        drug_features=DRUG_FEATURE_ROWS,
    )
    assert_rows(
        profile_df, [("x", "G0", 3, 2, [2, 1] + [0] * 20), ("x", "G1", 3, 0, [0] * 22)]
    )
