"""Publish styled networks for a graph viewer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws

from rxweave.functions.display import format_node_popup
from rxweave.operators.analysis import Analysis, analyze
from rxweave.operators.enrich import Metadata
from rxweave.operators.network import to_undirected_edges
from rxweave.operators.rules import Thresholds
from rxweave.operators.styling import style_edges, style_nodes, add_style_sheets
from rxweave.operators.sweep import Baskets, study_runs
from rxweave.runtime import materialize, run_concurrently
from rxweave.sources.documents import assemble_documents
from rxweave.sources.textfiles import write_files

INDEX_FILE = "index.jsonl"

_NODE_DATA_EXPR = """struct(
    id, id AS name, label, support_pct AS nodeSupportPercent, community AS myGroup, popup,
    node_size AS size, font_size AS fontSize, color) AS data"""
_EDGE_DATA_EXPR = """struct(
    low_id AS source, high_id AS target, name, lift AS Lift, false AS is_directed, width) AS data"""


def write_styled_networks(
    networks: DataFrame,
    nodes: DataFrame,
    edges: DataFrame,
    keys: Sequence[str],
    output: str,
) -> DataFrame:
    """Write a document and a style sheet per network (`stem`, `name`, `tags`, `description`).

    `nodes` need features and mechanisms for their popups; `edges` come from `to_undirected_edges`.
    Returns each network's name, file names, and prevalence and lift ranges.
    """
    manifest = networks.selectExpr(
        *keys,
        "name",
        "stem || '.json' AS document_file",
        "stem || '.style.json' AS style_file",
    )
    styled_nodes, styled_edges, with_styles = run_concurrently(
        networks.sparkSession,
        lambda: style_nodes(nodes, keys),
        lambda: style_edges(edges, keys),
        lambda: materialize(add_style_sheets(manifest, nodes, edges, keys)),
    )
    with_popups = styled_nodes.withColumn(
        "popup", format_node_popup("features", "mechanisms")
    )
    documents = assemble_documents(
        networks.selectExpr(*keys, "stem", "struct(name, tags, description) AS data"),
        with_popups.selectExpr(*keys, _NODE_DATA_EXPR),
        styled_edges.selectExpr(*keys, _EDGE_DATA_EXPR),
        keys,
    )
    sheets = with_styles.selectExpr(
        "style_file AS file_name", "0 AS line_no", "style AS line_text"
    )
    write_files(documents.unionByName(sheets), output)
    return with_styles.drop("style")


def publish_networks(
    baskets: Baskets,
    studies: DataFrame,
    output: str,
    metadata: Metadata,
    support_on: str = "pair",
) -> tuple[DataFrame, Analysis]:
    """Mine and publish every run of every study; return the run index and the analysis.

    `metadata` must include features and mechanisms, which are shown in the node popups. A run
    without rules gets an empty network. The index, one JSON line per run, is written last so that
    it never references a missing file.
    """
    runs = materialize(
        study_runs(studies).withColumn(
            "stem", concat_ws(".", "cohort", "iteration", "run_tag")
        )
    )
    analysis = analyze(
        baskets, Thresholds(support_on=support_on), ["cohort"], runs, metadata
    )
    keys = analysis.keys
    edges = to_undirected_edges(analysis.edges, keys)
    manifest = write_styled_networks(runs, analysis.nodes, edges, keys, output)
    file_columns = ["name", "document_file", "style_file"]
    published_runs = runs.select(*keys, "support_pct", "confidence_pct").join(
        manifest, keys
    )
    range_columns = manifest.drop(*keys, *file_columns).columns
    summary = analysis.describe(published_runs)
    index = materialize(
        summary.select(*summary.drop(*range_columns).columns, *range_columns)
    )
    write_files(
        index.selectExpr(
            f"'{INDEX_FILE}' AS file_name",
            "struct(cohort, iteration) AS line_no",
            "to_json(struct(*)) AS line_text",
        ),
        output,
    )
    return index, analysis
