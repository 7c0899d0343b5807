"""Export and import networks between an edge archive and graph viewer documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit

from rxweave.functions.fields import finite_or_null
from rxweave.operators.groups import salted_join
from rxweave.runtime import materialize, run_concurrently
from rxweave.sources.large_documents import read_large_documents, write_large_documents
from rxweave.sources.results import EDGE_FIELDS
from rxweave.workflows.outputs import write_tables

_FILE_NAME_EXPR = "network_id || '.json' AS file_name"


def export_networks(archive: DataFrame, output: str) -> DataFrame:
    """Write each archived network to `<network_id>.json`; return each `file_path` and `size`.

    Self-loops and rows with a null endpoint are dropped, so a network may have no nodes or edges.
    Edges are deduplicated by (source, target), keeping the maximum finite count, support and lift.
    Each node takes its lexicographically smallest label, which is also used on its edges.
    """
    valid_edges = archive.filter("source_id <> target_id")
    endpoints = (
        "stack(2, source_id, source_label, target_id, target_label) AS (id, label)"
    )
    # Pre-aggregate to shrink the input to the string aggregate, which requires a sort in Spark.
    label_counts = (
        valid_edges.selectExpr("network_id", endpoints)
        .groupBy("network_id", "id", "label")
        .count()
    )
    agg_exprs = F.min("label").alias("label"), F.sum("count").alias("n_ends")
    nodes, networks = run_concurrently(
        archive.sparkSession,
        lambda: materialize(label_counts.groupBy("network_id", "id").agg(*agg_exprs)),
        lambda: materialize(archive.select("network_id").dropna().distinct()),
    )
    max_exprs = [
        F.max(finite_or_null(name)).alias(name) for name in ("support_pct", "lift")
    ]
    edges = valid_edges.groupBy("network_id", "source_id", "target_id")
    edges = edges.agg(F.max("freq").alias("freq"), *max_exprs)
    for endpoint, other_endpoint in (("source", "target"), ("target", "source")):
        labels = nodes.toDF(
            "network_id", f"{endpoint}_id", f"{endpoint}_label", "n_ends"
        )
        join_keys = ["network_id", f"{endpoint}_id"]
        edges = salted_join(
            edges, labels, join_keys, "n_ends", col(f"{other_endpoint}_id")
        )

    edge_data = ", ".join(f"{field.column} AS {field.stored}" for field in EDGE_FIELDS)
    node_data = "id, id AS name, label AS nodeLabel"
    files = write_large_documents(
        networks.selectExpr(_FILE_NAME_EXPR, "struct(network_id AS name) AS data"),
        nodes.selectExpr(
            _FILE_NAME_EXPR, "array(id) AS place", f"struct({node_data}) AS data"
        ),
        edges.selectExpr(
            _FILE_NAME_EXPR,
            "array(source_id, target_id) AS place",
            f"struct({edge_data}) AS data",
        ),
        output,
    )
    path = concat(lit(f"{output.rstrip('/')}/"), "file_name")
    return files.select(path.alias("file_path"), "size")


def import_networks(
    spark: SparkSession, folder: str, output: str
) -> dict[str, DataFrame]:
    """Load a folder's network documents, of any size, into `documents`, `nodes` and `edges`."""
    return write_tables(output, **read_large_documents(spark, folder)._asdict())
