"""Batch jobs for raw prescription files. An input path may be a file, a glob or a folder."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from rxweave.operators.analysis import analyze
from rxweave.operators.baskets import build_baskets
from rxweave.operators.enrich import Metadata
from rxweave.operators.rules import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    count_pairs,
    filter_rules,
)
from rxweave.operators.vectors import (
    pack_bit_vectors,
    build_incidence_matrix,
    assign_item_columns,
    rename_columns_regex,
)
from rxweave.runtime import cached, iter_distinct_values, materialize, run_concurrently
from rxweave.sources.claims import (
    INVALID_CONDITION,
    UNPARSABLE_CONDITION,
    validate_claim_lines,
    count_duplicate_lines,
    read_transactions_csv,
    split_delimited_lines,
    cast_claims,
)
from rxweave.sources.results import RULE_FILE_FORMAT, flatten_rules
from rxweave.sources.store import get_or_build_tables
from rxweave.sources.tables import write_report, write_table
from rxweave.sources.textfiles import read_lines
from rxweave.workflows.outputs import (
    build_single_runs,
    store_as,
    write_run_files,
    write_tables,
)

BY_FILE = ["file_name"]


class BasketCache(NamedTuple):
    """Per-prescription bit vectors, the drug-to-bit mapping and a summary of the input files."""

    vectors: DataFrame
    numbering: DataFrame
    files: DataFrame


def analyze_claim_files(
    spark: SparkSession,
    input_path: str,
    output: str,
    metadata: Metadata,
    item_index: int = 1,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Write rule, edge and node files and a network document for each input file.

    Outputs are named `<file><run tag>.<extension>` and overwrite those of an earlier run with the
    same thresholds. `metadata` must include features and names. Returns a report with one row per
    file, which is also written to `report`.
    """
    parsed = split_delimited_lines(read_lines(spark, input_path), item_index)
    baskets = parsed.groupBy("tid", *BY_FILE).agg(
        expr("sort_array(collect_set(item)) AS items"),
        expr("count(*) AS n_lines"),
        expr("count_if(item IS NULL) AS n_skipped"),
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("n_lines", "n_skipped")]
    non_empty_baskets = baskets.filter("size(items) > 0").select(
        "tid", *BY_FILE, "items"
    )
    with cached(baskets):
        files, analysis = run_concurrently(
            spark,
            lambda: materialize(baskets.groupBy(BY_FILE).agg(*sum_exprs)),
            lambda: analyze(non_empty_baskets, thresholds, BY_FILE, metadata=metadata),
        )
    runs = build_single_runs(files, col("file_name"), thresholds)
    basket_counts = analysis.runs.selectExpr(
        "file_name", "num_transactions AS n_baskets"
    )
    runs_with_counts = runs.join(basket_counts, BY_FILE, "left").fillna(
        0, ["n_baskets"]
    )
    report, _ = run_concurrently(
        spark,
        lambda: materialize(analysis.describe(runs_with_counts)),
        lambda: write_run_files(analysis, runs, output),
    )
    return write_report(report.drop("iteration", "collection"), output)


def mine_rule_files(
    spark: SparkSession,
    input_path: str,
    output: str,
    item_index: int = 1,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Write one rule file per input, quarantine lines with no item and return the stored rules."""
    parsed = split_delimited_lines(read_lines(spark, input_path), item_index)
    rejected = parsed.filter("item IS NULL").select("file_name", "line_text")
    baskets = build_baskets(parsed, BY_FILE)
    counts, quarantine = run_concurrently(
        spark,
        lambda: count_pairs(
            baskets, thresholds.pair_support, BY_FILE, thresholds.min_count
        ),
        lambda: write_table(rejected, f"{output}/quarantine"),
    )
    files = counts.totals.select(BY_FILE).union(quarantine.select(BY_FILE)).distinct()
    runs = build_single_runs(files, col("file_name"), thresholds)
    rules = flatten_rules(filter_rules(counts.pairs, thresholds))
    return store_as(RULE_FILE_FORMAT, rules, runs, BY_FILE, output)


def load_claims(
    spark: SparkSession, input_path: str, output: str, strict: bool = False
) -> DataFrame:
    """Load CSV files into the typed `claims` table and write unparsable lines to `quarantine`."""
    validated = validate_claim_lines(read_lines(spark, input_path))
    rejected = validated.filter(UNPARSABLE_CONDITION).select(
        "file_name", "line_text", "verdict"
    )
    return write_tables(
        output, claims=cast_claims(validated, strict), quarantine=rejected
    )["claims"]


def validate_claims(lines: DataFrame, output: str) -> DataFrame:
    """Count all lines by file and verdict, and write invalid lines to `quarantine`."""
    validated = validate_claim_lines(lines)
    rejected = validated.filter(INVALID_CONDITION).select(
        "file_name", "line_id", "line_text", "verdict"
    )
    write_table(rejected, f"{output}/quarantine")
    agg_exprs = expr("count(*) AS n_lines"), expr("min(line_id) AS first_line_id")
    duplicate_counts = materialize(count_duplicate_lines(lines))
    return (
        validated.groupBy("file_name", "verdict")
        .agg(*agg_exprs)
        .join(
            duplicate_counts.selectExpr("file_name", "n_lines AS n_repeats"),
            BY_FILE,
            "left",
        )
        .withColumn(
            "n_lines", expr("n_lines - IF(verdict = 'ok', nvl(n_repeats, 0), 0)")
        )
        .drop("n_repeats")
        .unionByName(duplicate_counts.withColumn("verdict", lit("repeat")))
    )


def prepare_basket_cache(
    spark: SparkSession,
    input_path: str,
    output: str,
    refresh: bool = False,
    columns: tuple[str, str] | None = None,
) -> BasketCache:
    """Load or build the stored `BasketCache` tables for CSV files.

    `columns` names the prescription and drug header columns in files of any layout; without it,
    the files must contain claim lines. The input is read only if `refresh` is set, the columns
    have changed or the tables are incomplete. Unparsable lines are then written to `quarantine`.
    """

    def build() -> list[DataFrame]:
        if columns:
            lines = read_transactions_csv(spark, input_path, *columns)
        else:
            lines = validate_claim_lines(read_lines(spark, input_path))
        rejected_text = f"IF({UNPARSABLE_CONDITION}, line_text, NULL) AS line_text"
        validated = materialize(
            lines.selectExpr(*BY_FILE, "tid", "item", "verdict", rejected_text)
        )
        rejected = validated.filter(UNPARSABLE_CONDITION).select(
            "file_name", "line_text", "verdict"
        )
        tx = validated.filter("verdict = 'ok'")
        error = when(
            expr("any(verdict = 'no_column')"), f"the header lacks one of {columns}"
        )
        files = validated.groupBy(BY_FILE).agg(
            count("*").alias("n_lines"), error.alias("error")
        )
        item_mapping, _ = run_concurrently(
            spark,
            lambda: materialize(
                assign_item_columns(tx.select("file_name", "item").distinct(), BY_FILE)
            ),
            lambda: write_table(rejected, f"{output}/quarantine"),
        )
        return [pack_bit_vectors(tx, item_mapping, BY_FILE), item_mapping, files]

    paths = [f"{output}/{table}" for table in BasketCache._fields]
    return BasketCache(
        *get_or_build_tables(spark, paths, build, refresh, list(columns or ()))
    )


def export_matrix(
    spark: SparkSession,
    cache_path: str,
    file_name: str,
    output: str,
    rename: tuple[str, str] = ("", ""),
) -> DataFrame:
    """Export one file from the basket cache as a Parquet table with a 0/1 column per drug.

    `rename` is a regex and its replacement, for tools that reject some drug names as column names.
    """
    vectors, item_mapping = (
        spark.read.parquet(f"{cache_path}/{table}").filter(
            col("file_name") == file_name
        )
        for table in ("vectors", "numbering")
    )
    matrix = build_incidence_matrix(
        vectors, list(iter_distinct_values(item_mapping, "item"))
    )
    return write_table(rename_columns_regex(matrix, *rename), output)
