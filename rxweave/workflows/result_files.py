"""Jobs that process result files written to a shared folder by other sites and earlier runs."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from rxweave.functions.runs import (
    COLLECTED_NAME_FORMAT,
    base_name,
    extract_cohort,
    network_metadata,
    parse_tag_thresholds,
)
from rxweave.operators.communities import modularity
from rxweave.operators.enrich import (
    Metadata,
    attach_features,
    attach_mechanisms,
    parse_item_features,
)
from rxweave.operators.graphs import (
    hint_shuffle_join,
    to_undirected_links,
    with_endpoint_values,
)
from rxweave.operators.groups import add_row_index, get_top_n_per_group
from rxweave.operators.network import detect_drug_communities, to_undirected_edges
from rxweave.runtime import materialize, run_concurrently, small_tasks
from rxweave.sources.documents import (
    document_edges,
    document_nodes,
    list_result_files,
    parse_documents,
    unreadable,
)
from rxweave.sources.metadata import read_item_features
from rxweave.sources.results import (
    EDGE_FILE_FORMAT,
    format_node_file_lines,
    read_labelled_edges,
)
from rxweave.sources.store import StoredTable, keep_latest
from rxweave.sources.tables import SCHEMAS, write_table
from rxweave.sources.textfiles import write_files
from rxweave.workflows.literature import Literature
from rxweave.workflows.outputs import write_tables
from rxweave.workflows.publishing import write_styled_networks

_INDEX_SCHEMA = """file_path STRING, cohort STRING, name STRING, n_nodes BIGINT, n_edges BIGINT,
    n_communities BIGINT, min_support_pct DOUBLE, max_support_pct DOUBLE, min_lift DOUBLE,
    max_lift DOUBLE, document_file STRING, style_file STRING, edition BIGINT"""


def load_documents(
    files: DataFrame, folder: str, output: str, **columns: list[str]
) -> DataFrame:
    """Load the documents directly in `folder`; unreadable ones go to `<output>/quarantine`."""
    documents = materialize(
        parse_documents(list_result_files(files, folder), **columns)
    )
    write_table(unreadable(documents), f"{output}/quarantine")
    return documents.filter("readable")


def attach_property_files(
    files: DataFrame, folder: str, property_files: Mapping[str, str], output: str
) -> dict[str, DataFrame]:
    """Enrich the nodes of a folder's documents from property files with any number of columns.

    `property_files` maps a name to a path. The documents are parsed once, and each name gets the
    table `nodes/<name>`, with the columns of `attach_features`. Returns those tables by name.
    """
    documents = load_documents(
        files, folder, output, node_columns=["id", "label"], edge_columns=[]
    )
    nodes = document_nodes(documents)
    spark = files.sparkSession

    def write_nodes(name: str, path: str) -> DataFrame:
        features = parse_item_features(read_item_features(spark, path))
        return write_table(attach_features(nodes, features), f"{output}/nodes/{name}")

    tables = run_concurrently(
        spark, *(partial(write_nodes, *file) for file in property_files.items())
    )
    return dict(zip(property_files, tables, strict=True))


def _load_documents_and_evidence(
    files: DataFrame, folder: str, literature: Literature, output: str, refresh: bool
) -> list[DataFrame]:
    """Concurrently parse a folder's documents and load mechanisms from the stored `evidence`."""
    return run_concurrently(
        files.sparkSession,
        lambda: materialize(parse_documents(list_result_files(files, folder))),
        lambda: literature.stored_mechanisms(f"{output}/evidence", refresh),
    )


def collect_network_results(
    files: DataFrame,
    folder: str,
    literature: Literature,
    output: str,
    refresh_evidence: bool = False,
) -> dict[str, DataFrame]:
    """Combine a folder's documents into the tables `nodes` (with mechanisms) and `edges`.

    `iteration` numbers the readable documents by path. The literature `evidence` is reused.
    """
    documents, mechanisms = _load_documents_and_evidence(
        files, folder, literature, output, refresh_evidence
    )
    runs = add_row_index(
        documents.filter("readable").select("file_path"), ["file_path"], "iteration"
    )
    with_iteration = documents.join(materialize(runs), "file_path")
    with_cohort = with_iteration.withColumn("cohort", extract_cohort("collection"))
    return write_tables(
        output,
        nodes=attach_mechanisms(
            document_nodes(with_cohort, ["iteration", "cohort"]), mechanisms
        ),
        edges=document_edges(with_cohort, ["iteration", "cohort"]),
        quarantine=unreadable(documents),
    )


def publish_collected_networks(
    files: DataFrame,
    folder: str,
    studies: DataFrame,
    literature: Literature,
    output: str,
    refresh_evidence: bool = False,
) -> DataFrame:
    """Publish a folder's documents as titled, styled `networks`, without mining again.

    Nodes keep the ids, communities and properties from their source site. Documents that are
    unreadable, match no study or lack a run tag go to `quarantine`. Returns the cumulative `index`
    of everything published to `output`. Republishing a document replaces its index row and files.
    """
    spark, by = files.sparkSession, ["file_path"]
    documents, mechanisms = _load_documents_and_evidence(
        files, folder, literature, output, refresh_evidence
    )
    reject_reason = """CASE WHEN NOT readable THEN 'unreadable'
        WHEN collection_name IS NULL THEN 'no_study'
        WHEN support_pct IS NULL THEN 'no_run_tag' END"""
    validated = (
        documents.withColumns(
            {"cohort": extract_cohort("collection"), **parse_tag_thresholds("run_tag")}
        )
        .join(studies.select("cohort", "collection_name", "title"), "cohort", "left")
        .withColumn("reason", expr(reject_reason))
    )
    accepted = validated.filter("reason IS NULL")
    rejected = validated.filter("reason IS NOT NULL").select(
        "file_path", "reason", "file_text"
    )

    raw_nodes = document_nodes(accepted, ["cohort"]).filter("id IS NOT NULL")
    deduped_nodes = get_top_n_per_group(raw_nodes, ["id", *by], ["node_pos"], 1)
    node_pairs = to_undirected_edges(document_edges(accepted), by)
    metadata_columns = network_metadata(
        "collection_name",
        "title",
        "support_pct",
        "confidence_pct",
        COLLECTED_NAME_FORMAT,
    )
    networks = accepted.withColumns(
        {"stem": base_name("file_path"), **metadata_columns}
    )
    # Use small tasks: the path repeated on every node and edge compresses well but expands on read.
    with small_tasks(spark):
        nodes, _ = run_concurrently(
            spark,
            lambda: materialize(attach_mechanisms(deduped_nodes, mechanisms)),
            lambda: write_table(rejected, f"{output}/quarantine"),
        )
        edges = materialize(
            with_endpoint_values(node_pairs, hint_shuffle_join(nodes), "node_pos", by)
        )
        manifest = write_styled_networks(
            networks, nodes, edges, by, f"{output}/networks"
        )
    node_counts = expr("count(*) AS n_nodes"), expr(
        "count(DISTINCT community) n_communities"
    )
    summary = (
        manifest.join(accepted.select(*by, "cohort"), by)
        .join(nodes.groupBy(by).agg(*node_counts), by, "left")
        .join(edges.groupBy(by).agg(expr("count(*) AS n_edges")), by, "left")
        .fillna(0, ["n_nodes", "n_edges", "n_communities"])
    )
    index = StoredTable(
        spark, f"{output}/index", _INDEX_SCHEMA, keep_latest(by, ["edition"])
    )
    version = index.version()
    index.upsert(summary.withColumn("edition", lit(version)), f"edition-{version}")
    return index.read().drop("edition")


def cluster_edge_files(
    files: DataFrame, output: str, metadata: Metadata, method: str = "exact"
) -> DataFrame:
    """Complete runs that stopped after the edge file: detect communities and write node files.

    Returns the nodes with their file's `modularity`. Edge files do not include drug prevalence,
    so it is left null. `method` is one of the `COMMUNITY_METHODS`.
    """
    by = ["file_path"]
    edges = materialize(read_labelled_edges(files))
    endpoints_expr = (
        "stack(2, source_id, source_label, target_id, target_label) AS (id, label)"
    )
    labelled_nodes = (
        edges.selectExpr(*by, endpoints_expr)
        .groupBy("id", *by)
        .agg(expr("min(label) AS label"))
        .selectExpr("*", "bigint(NULL) AS freq", "double(NULL) AS support_pct")
    )
    clustered_nodes = labelled_nodes.join(
        detect_drug_communities(edges, by, method), [*by, "id"]
    )
    nodes = materialize(metadata.enrich(clustered_nodes))
    runs = files.filter(
        col("file_path").endswith(EDGE_FILE_FORMAT.extension)
    ).selectExpr(
        *by,
        f"left(file_path, length(file_path) - {len(EDGE_FILE_FORMAT.extension)}) AS stem",
    )
    write_files(format_node_file_lines(nodes, runs, by), output)
    return nodes.join(modularity(to_undirected_links(edges, by), nodes, by), by)


class FileStore:
    """A flat store, keyed by file name, that keeps the latest version of each file."""

    # Ascending sort key: non-null timestamps first, then most recent, with ties broken by path.
    _PRECEDENCE = """struct(
        modified_at IS NULL AS undated, TIMESTAMP_NTZ '1970-01-01' - modified_at AS age, file_path
    )"""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"file_name STRING, {SCHEMAS['result_files']}"
        self._table = StoredTable(spark, path, schema, self._newest)

    @classmethod
    def _newest(cls, files: DataFrame) -> DataFrame:
        latest = f"min_by(struct(file_path, modified_at, file_text), {cls._PRECEDENCE}) AS best"
        return (
            files.groupBy("file_name").agg(expr(latest)).select("file_name", "best.*")
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def deliver(self, files: DataFrame) -> None:
        """Upsert files that are new or newer than the stored copy, breaking ties by smallest path.

        Nothing else is written, so deliveries are idempotent and may arrive in any order.
        """
        min_precedence = expr(f"min({self._PRECEDENCE}) AS held")
        stored = self._table.unmerged().groupBy("file_name").agg(min_precedence)
        updates = (
            files.withColumn("file_name", base_name("file_path"))
            .join(stored, "file_name", "left")
            .filter(f"held IS NULL OR {self._PRECEDENCE} < held")
        )
        self._table.upsert(updates.drop("held"), f"delivery-{self._table.version()}")
