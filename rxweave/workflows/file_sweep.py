"""Resumable parameter sweep over claim files, for every study and threshold pair."""

import logging
from itertools import batched

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lit, row_number

from rxweave.operators.analysis import analyze
from rxweave.operators.baskets import build_baskets
from rxweave.operators.enrich import Metadata
from rxweave.operators.sweep import study_runs
from rxweave.runtime import iter_distinct_values, materialize, run_concurrently
from rxweave.sources.claims import split_delimited_lines
from rxweave.sources.store import StoredTable, keep_latest
from rxweave.workflows.claim_files import BY_FILE
from rxweave.workflows.outputs import write_run_files

log = logging.getLogger(__name__)

# Runs are keyed by file and thresholds, so completed runs still match after a study's lists change.
_RUN = ["file_name", "support_pct", "confidence_pct"]
_STATE_SCHEMA = """file_name STRING, support_pct DOUBLE, confidence_pct DOUBLE, attempt BIGINT,
    item_index INT, status STRING, error STRING, n_baskets BIGINT, n_rules BIGINT, n_nodes BIGINT,
    n_edges BIGINT"""
_COUNTS = ["n_baskets", "n_rules", "n_nodes", "n_edges"]


def sweep_claim_files(
    studies: DataFrame,
    lines: DataFrame,
    output: str,
    metadata: Metadata,
    item_index: int = 1,
    files_per_commit: int = 16,
) -> DataFrame:
    """Execute every run not marked done in `<output>/run_states` and return all run states.

    Each batch of up to `files_per_commit` files is processed in one pass, and its run states are
    committed only after all its output files are written. A failed batch is retried file by file,
    so a bad file fails only its own runs. Runs last completed with a different drug field
    (`item_index`) are recomputed.
    """
    spark = studies.sparkSession
    state_table = StoredTable(
        spark, f"{output}/run_states", _STATE_SCHEMA, keep_latest(_RUN, ["attempt"])
    )
    catalog = study_runs(studies)
    completed = state_table.read().filter(
        f"status = 'done' AND item_index = {item_index}"
    )
    pending = materialize(
        _get_distinct_runs(catalog).join(completed, _RUN, "left_anti")
    )

    def process_batch(files: list[str]) -> None:
        in_batch = col("file_name").isin(files)
        runs = pending.filter(in_batch)
        try:
            states = _execute_runs(
                runs, lines.filter(in_batch), output, metadata, item_index
            )
        except (PySparkException, Py4JJavaError) as error:
            log.warning("the analysis of %s failed: %s", files, error)
            if len(files) > 1:
                for file in files:
                    process_batch([file])
                return
            states = _mark_failed(runs, str(error))
        version = state_table.version()
        updates = states.selectExpr(
            "*", f"{version} AS attempt", f"{item_index} AS item_index"
        )
        state_table.upsert(updates, f"attempt-{version}")

    for files in batched(iter_distinct_values(pending, "file_name"), files_per_commit):
        process_batch(list(files))
    return catalog.select("cohort", "iteration", *_RUN).join(state_table.read(), _RUN)


def _get_distinct_runs(catalog: DataFrame) -> DataFrame:
    """Deduplicate runs and number them per file.

    When close thresholds produce the same tag, later stems get the suffix _2, _3, etc.
    """
    order = ["support_pct", "confidence_pct"]
    iteration = row_number().over(Window.partitionBy("file_name").orderBy(*order)) - 1
    tag_rank = row_number().over(
        Window.partitionBy("file_name", "run_tag").orderBy(*order)
    )
    return (
        catalog.select(*_RUN, "min_support", "min_confidence", "run_tag")
        .distinct()
        .withColumns({"iteration": iteration, "namesake": tag_rank})
        .selectExpr(
            "* EXCEPT (namesake)",
            "file_name AS collection",
            "file_name || run_tag || IF(namesake > 1, '_' || namesake, '') AS stem",
        )
    )


def _execute_runs(
    runs: DataFrame, lines: DataFrame, output: str, metadata: Metadata, item_index: int
) -> DataFrame:
    """Analyse the runs, write their output files and return their states."""
    spark = runs.sparkSession
    baskets = build_baskets(split_delimited_lines(lines, item_index), BY_FILE)
    nonempty_files, analysis = run_concurrently(
        spark,
        lambda: materialize(lines.select("file_name").distinct()),
        lambda: analyze(baskets, by=BY_FILE, grid=runs, metadata=metadata),
    )
    valid_runs = runs.join(nonempty_files, BY_FILE, "left_semi")
    basket_counts = analysis.runs.selectExpr(
        *analysis.keys, "num_transactions AS n_baskets"
    )
    with_counts = valid_runs.join(basket_counts, analysis.keys, "left").fillna(
        0, ["n_baskets"]
    )
    completed = analysis.describe(with_counts).selectExpr(
        *_RUN, "'done' AS status", "string(NULL) AS error", *_COUNTS
    )
    failed = _mark_failed(
        runs.join(nonempty_files, BY_FILE, "left_anti"), "the input file has no lines"
    )
    states, _ = run_concurrently(
        spark,
        lambda: materialize(completed.unionByName(failed)),
        lambda: write_run_files(analysis, valid_runs, output),
    )
    return states


def _mark_failed(runs: DataFrame, error: str) -> DataFrame:
    null_counts = (f"bigint(NULL) AS {name}" for name in _COUNTS)
    failed = runs.selectExpr(*_RUN, "'failed' AS status", *null_counts)
    return failed.withColumn("error", lit(error))
