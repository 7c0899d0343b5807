"""Batch jobs that analyze a prescription table by cohort."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rxweave.functions.runs import format_cohort_file_name
from rxweave.operators.analysis import Analysis, analyze
from rxweave.operators.baskets import build_baskets, get_valid_transactions
from rxweave.operators.enrich import NO_METADATA, Metadata
from rxweave.operators.itemsets import frequent_itemsets, derive_one_to_many_rules
from rxweave.operators.network import build_rule_edges
from rxweave.operators.rules import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    count_pairs,
    filter_rules,
)
from rxweave.operators.sweep import param_grid
from rxweave.runtime import cached, materialize, run_concurrently
from rxweave.sources.documents import build_network_documents
from rxweave.sources.results import EDGE_FILE_FORMAT, RULE_FILE_FORMAT, flatten_rules
from rxweave.sources.store import get_or_build_table
from rxweave.sources.tables import write_table
from rxweave.sources.textfiles import write_files
from rxweave.workflows.literature import Literature
from rxweave.workflows.outputs import (
    read_run_tables,
    add_run_names,
    build_single_runs,
    store_as,
    write_tables,
)

BY_COHORT = ["cohort"]


def analyze_cohorts(
    lines: DataFrame,
    output: str,
    by: Sequence[str] = ("cohort",),
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    metadata: Metadata = NO_METADATA,
) -> Analysis:
    """Analyze each group of prescription lines; write `rules`, `nodes`, `edges` and `summary`."""
    analysis = analyze(
        build_baskets(get_valid_transactions(lines, by), by),
        thresholds,
        by,
        metadata=metadata,
    )
    write_tables(
        output,
        by,
        rules=analysis.rules,
        nodes=analysis.nodes,
        edges=analysis.edges,
        summary=analysis.summary,
    )
    return analysis


def get_or_build_baskets(
    lines: DataFrame, path: str, refresh: bool = False
) -> DataFrame:
    """Load all cohorts' baskets from `path`, building them from `lines` if missing or on `refresh`.

    The table is bucketed to preserve the partitioning from the aggregation, so downstream jobs,
    in this application or another, do not need to shuffle by prescription again.
    """

    def build() -> DataFrame:
        return build_baskets(get_valid_transactions(lines, BY_COHORT), BY_COHORT)

    return get_or_build_table(
        lines.sparkSession, path, build, refresh, bucket_by=["tid", *BY_COHORT]
    )


def sweep_cohorts(
    lines: DataFrame,
    literature: Literature,
    output: str,
    supports: Iterable[float],
    confidences: Iterable[float],
    cohorts: Sequence[str] | None = None,
    support_on: str = "antecedent",
    refresh_baskets: bool = False,
    refresh_evidence: bool = False,
) -> DataFrame:
    """Build each cohort's network at every pair of thresholds; return one summary row per run.

    The `baskets` of all cohorts and the `evidence` are stored once and reused by later sweeps.
    `nodes`, `edges` and `runs` are partitioned by `iteration`; `summary` consolidates `runs`.
    """
    spark = lines.sparkSession
    grid = param_grid(supports, confidences)
    baskets, mechanisms = run_concurrently(
        spark,
        lambda: get_or_build_baskets(lines, f"{output}/baskets", refresh_baskets),
        lambda: literature.stored_mechanisms(f"{output}/evidence", refresh_evidence),
    )
    if cohorts is not None:
        baskets = baskets.filter(col("cohort").isin(list(cohorts)))
    analysis = analyze(
        baskets,
        Thresholds(support_on=support_on),
        BY_COHORT,
        grid,
        Metadata(mechanisms=mechanisms),
    )

    def write_summary() -> DataFrame:
        stored_runs = write_table(analysis.summary, f"{output}/runs", ["iteration"])
        run_paths = [
            f"{output}/runs/iteration={iteration}" for iteration in range(len(grid))
        ]
        all_runs = (
            read_run_tables(spark, run_paths)
            if stored_runs.inputFiles()
            else stored_runs
        )
        return write_table(all_runs.coalesce(1), f"{output}/summary")

    summary, _ = run_concurrently(
        spark,
        write_summary,
        lambda: write_tables(
            output, ["iteration"], nodes=analysis.nodes, edges=analysis.edges
        ),
    )
    return summary


def export_edge_files(
    baskets: DataFrame, output: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Write each cohort's rules as an edge file and return the stored edges."""
    counts = count_pairs(
        baskets, thresholds.pair_support, BY_COHORT, thresholds.min_count
    )
    edges = build_rule_edges(filter_rules(counts.pairs, thresholds), BY_COHORT)
    runs = build_single_runs(
        counts.totals, format_cohort_file_name("cohort"), thresholds
    )
    return store_as(EDGE_FILE_FORMAT, edges, runs, BY_COHORT, output)


def export_combination_rules(
    baskets: DataFrame, output: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Write each cohort's one-to-many rules as a rule file and return the rules."""
    with cached(baskets):
        itemsets = frequent_itemsets(baskets, thresholds.pair_support, BY_COHORT)
        cohorts = materialize(baskets.select("cohort").distinct())
    rules = derive_one_to_many_rules(itemsets, thresholds, BY_COHORT)
    runs = build_single_runs(cohorts, format_cohort_file_name("cohort"), thresholds)
    RULE_FILE_FORMAT.write(flatten_rules(rules), runs, BY_COHORT, output)
    return rules


def export_network_documents(
    baskets: DataFrame,
    output: str,
    metadata: Metadata,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Write each cohort's network as `<stem>.json` and return the runs with their `stem`."""
    analysis = analyze(baskets, thresholds, BY_COHORT, metadata=metadata)
    runs = add_run_names(analysis.runs, format_cohort_file_name("cohort"))
    write_files(
        build_network_documents(runs, analysis.nodes, analysis.edges, analysis.keys),
        output,
    )
    return runs
