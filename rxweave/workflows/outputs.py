"""Name and write the output files and tables of analysis runs."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat

from rxweave.functions.runs import run_tag
from rxweave.operators.analysis import Analysis
from rxweave.operators.rules import Thresholds
from rxweave.operators.sweep import concat_runs, replicate_per_run
from rxweave.runtime import run_concurrently
from rxweave.sources.documents import build_network_documents
from rxweave.sources.results import (
    EDGE_FILE_FORMAT,
    RULE_FILE_FORMAT,
    FileFormat,
    flatten_rules,
    format_node_file_lines,
)
from rxweave.sources.tables import write_table
from rxweave.sources.textfiles import write_files


def add_run_names(runs: DataFrame, collection: Column) -> DataFrame:
    """Add `collection`, `run_tag` and their concatenation, the `stem` of the run's file names."""
    tag = run_tag(col("min_support"), col("min_confidence"))
    return runs.withColumns(
        {"collection": collection, "run_tag": tag, "stem": concat(collection, tag)}
    )


def build_single_runs(
    groups: DataFrame, collection: Column, thresholds: Thresholds
) -> DataFrame:
    """Build one named run per group with the given thresholds."""
    grid = [(thresholds.min_support, thresholds.min_confidence)]
    return add_run_names(replicate_per_run(groups, grid), collection)


def store_as(
    file_format: FileFormat,
    df: DataFrame,
    runs: DataFrame,
    by: Sequence[str],
    folder: str,
) -> DataFrame:
    """Write one file per run and return the rows read back from those files."""
    file_format.write(df, runs, by, folder)
    stored = file_format.read(df.sparkSession, folder)
    return runs.select(*by, "stem").join(stored, "stem").drop("stem")


def write_run_files(analysis: Analysis, runs: DataFrame, folder: str) -> None:
    """Write the rule, edge, node and document files of every named run in a single job."""
    keys = analysis.keys
    files = [
        RULE_FILE_FORMAT.lines(flatten_rules(analysis.rules), runs, keys),
        EDGE_FILE_FORMAT.lines(analysis.edges, runs, keys),
        format_node_file_lines(analysis.nodes, runs, keys),
        build_network_documents(runs, analysis.nodes, analysis.edges, keys),
    ]
    write_files(reduce(DataFrame.unionByName, files), folder)


def write_tables(
    folder: str, partition_by: Sequence[str] = (), **tables: DataFrame
) -> dict[str, DataFrame]:
    """Write the tables concurrently, each to `<folder>/<name>`, and return them by name."""
    spark = next(iter(tables.values())).sparkSession
    writes = [
        partial(write_table, df, f"{folder}/{name}", partition_by)
        for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, *writes), strict=True))


def read_run_tables(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read each run table with its own schema and combine them with `concat_runs`."""
    return concat_runs(
        run_concurrently(spark, *(partial(spark.read.parquet, path) for path in paths))
    )
