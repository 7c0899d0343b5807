"""Graph metrics for archived networks. Sizes are skewed: most are tiny and some are huge."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array

from rxweave.functions.fields import finite_or_null
from rxweave.operators import centrality, components, network
from rxweave.operators.cliques import find_maximal_cliques
from rxweave.operators.communities import modularity
from rxweave.operators.graphs import (
    with_ordered_endpoints,
    hint_shuffle_join,
    to_undirected_links,
)
from rxweave.operators.groups import salted_join, with_aggregates
from rxweave.operators.matching import matched_communities
from rxweave.operators.multilevel import multilevel_communities
from rxweave.operators.paths import path_centrality
from rxweave.operators.styling import style_edges
from rxweave.runtime import materialize, new_scratch_path
from rxweave.sources.large_documents import read_large_documents
from rxweave.sources.tables import read_table, write_report
from rxweave.workflows.archive import export_networks

NETWORK_KEY = ["network_id"]

_GRAPH_CTES = """
links AS (
    SELECT network_id, least(source_id, target_id) AS low_id,
           greatest(source_id, target_id) AS high_id, max(lift) FILTER (isfinite(lift)) AS lift,
           count(DISTINCT source_id) = 2 AS mutual
    FROM network_edges WHERE source_id <> target_id GROUP BY ALL),
arcs AS (
    SELECT network_id, low_id AS node_id, high_id AS other FROM links
    UNION ALL SELECT network_id, high_id, low_id FROM links),
degrees AS (SELECT network_id, node_id, count(*) AS degree FROM arcs GROUP BY ALL)"""


def _read_edges(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "network_edges")


def _read_links(spark: SparkSession, folder: str) -> DataFrame:
    return with_ordered_endpoints(_read_edges(spark, folder))


def undirected_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return one named edge per adjacent node pair in each network, with its maximum lift."""
    return network.to_undirected_edges(_read_edges(spark, folder), NETWORK_KEY)


UNDIRECTED_EDGES_SQL = f"""WITH {_GRAPH_CTES}
SELECT network_id, low_id, high_id, low_id || '-' || high_id AS name, lift, mutual FROM links"""


def edge_widths(spark: SparkSession, folder: str) -> DataFrame:
    """Return each edge's display width, scaled by lift within its network."""
    styled_edges = style_edges(undirected_edges(spark, folder), NETWORK_KEY)
    return styled_edges.select("network_id", "low_id", "high_id", "lift", "width")


EDGE_WIDTHS_SQL = f"""WITH {_GRAPH_CTES}
SELECT network_id, low_id, high_id, lift,
       1 + 11 * (lift - min(lift) OVER network)
           / coalesce(nullif(max(lift) OVER network - min(lift) OVER network, 0), 1) AS width
FROM links WINDOW network AS (PARTITION BY network_id)"""


def connected_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each node's connected component, identified by its minimum node id, and its size."""
    nodes = materialize(
        components.connected_components(_read_links(spark, folder), NETWORK_KEY)
    )
    with_sizes = with_aggregates(
        nodes, ["network_id", "component"], component_size="count(*)"
    )
    return with_sizes.selectExpr(
        "network_id", "id AS node_id", "component", "component_size"
    )


CONNECTED_COMPONENTS_SQL = f"""WITH RECURSIVE {_GRAPH_CTES},
reach(network_id, node_id, origin) AS (
    SELECT network_id, node_id, node_id FROM degrees
    UNION
    SELECT network_id, other, origin
    FROM reach JOIN arcs USING (network_id, node_id) WHERE origin < other)
SELECT network_id, node_id, min(origin) AS component,
       count(*) OVER (PARTITION BY network_id, component) AS component_size
FROM reach GROUP BY network_id, node_id"""


def node_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Return each drug's PageRank in its network's directed rule graph after 20 iterations."""
    return centrality.page_rank(_read_edges(spark, folder), NETWORK_KEY).selectExpr(
        "network_id", "id AS node_id", "score", "in_degree", "out_degree"
    )


NODE_INFLUENCE_SQL = """WITH RECURSIVE
edges AS (
    SELECT DISTINCT network_id, source_id, target_id
    FROM network_edges WHERE source_id <> target_id),
nodes AS (
    SELECT network_id, node_id, count(*) FILTER (node_id = target_id) AS in_degree,
           count(*) FILTER (node_id = source_id) AS out_degree,
           count(*) OVER (PARTITION BY network_id) AS n
    FROM edges, unnest([source_id, target_id]) t(node_id) GROUP BY network_id, node_id),
steps AS (
    SELECT *, 1 / n AS score, 0 AS step FROM nodes
    UNION ALL
    SELECT network_id, node_id, in_degree, out_degree, n,
           0.15 / n + 0.85 * (coalesce(inflow, 0)
               + sum(score * (out_degree = 0)::INT) OVER (PARTITION BY network_id) / n),
           step + 1
    FROM steps LEFT JOIN (
        SELECT e.network_id, target_id AS node_id, sum(score / out_degree) AS inflow
        FROM edges e JOIN steps s ON s.network_id = e.network_id AND s.node_id = source_id
        GROUP BY ALL) USING (network_id, node_id)
    WHERE step < 20)
SELECT network_id, node_id, score, in_degree, out_degree FROM steps WHERE step = 20"""


def core_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each drug's degree and k-core number within its network."""
    cores = centrality.core_numbers(_read_links(spark, folder), NETWORK_KEY)
    return cores.selectExpr("network_id", "id AS node_id", "degree", "core_number")


CORE_NUMBERS_SQL = f"""WITH RECURSIVE {_GRAPH_CTES},
remaining(network_id, node_id, k) AS (
    SELECT network_id, node_id, 0::BIGINT FROM degrees
    UNION ALL
    SELECT network_id, node_id, greatest(k, min(degree) OVER (PARTITION BY network_id))
    FROM (SELECT e.network_id, e.node_id, x.k, count(*) AS degree
          FROM arcs e
          JOIN remaining x USING (network_id, node_id)
          JOIN remaining y ON y.network_id = e.network_id AND y.node_id = other
          GROUP BY ALL)
    QUALIFY degree > k)
SELECT network_id, node_id, degree, max(k) AS core_number
FROM degrees JOIN remaining USING (network_id, node_id) GROUP BY ALL"""


def node_triangles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each drug's triangle count and local clustering coefficient.

    These distinguish hubs from members of a drug combination.
    """
    triangles = centrality.count_triangles(
        to_undirected_links(_read_edges(spark, folder), NETWORK_KEY), NETWORK_KEY
    )
    return triangles.withColumnRenamed("id", "node_id")


NODE_TRIANGLES_SQL = f"""WITH {_GRAPH_CTES},
closed AS (
    SELECT x.network_id, x.node_id, count(*) AS t
    FROM arcs x
    JOIN arcs y USING (network_id, node_id)
    JOIN links k ON k.network_id = x.network_id AND low_id = x.other AND high_id = y.other
    GROUP BY ALL)
SELECT network_id, node_id, degree, coalesce(t, 0) AS triangles,
       2 * triangles / nullif(degree * (degree - 1), 0) AS clustering
FROM degrees LEFT JOIN closed USING (network_id, node_id)"""


def network_cliques(spark: SparkSession, folder: str) -> DataFrame:
    """Return maximal cliques of three or more drugs as candidates for fixed combinations."""
    links = _read_links(spark, folder).withColumn("lift", finite_or_null("lift"))
    return find_maximal_cliques(links, NETWORK_KEY, "lift").selectExpr(
        "network_id", "members", "size(members) AS n_members", "min_weight AS min_lift"
    )


NETWORK_CLIQUES_SQL = f"""WITH RECURSIVE {_GRAPH_CTES},
around AS (SELECT network_id, node_id, list(other) AS neighbours FROM arcs GROUP BY ALL),
cliques AS (
    SELECT network_id, [node_id] AS members, neighbours AS common FROM around
    UNION ALL
    SELECT network_id, list_append(members, node_id), list_intersect(common, neighbours)
    FROM (SELECT *, unnest(common) AS node_id FROM cliques) JOIN around USING (network_id, node_id)
    WHERE node_id > members[-1])
SELECT network_id, members, len(members)::INT AS n_members, min(lift) AS min_lift
FROM (FROM cliques, unnest(members) a(low_id), unnest(members) b(high_id)
      WHERE len(members) > 2 AND len(common) = 0)
JOIN links USING (network_id, low_id, high_id) GROUP BY network_id, members"""


def export_archived_networks(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write each network as one document, regardless of size, and read back its nodes and edges."""
    output = output or new_scratch_path(spark, "documents")
    files = export_networks(_read_edges(spark, folder), output)
    exported = read_large_documents(spark, output, files, node_columns=["id", "label"])
    edges = exported.edges.drop("edge_pos").selectExpr("'edge' AS element", "*")
    nodes = exported.nodes.selectExpr(
        "'node' AS element", "file_path", "id AS source_id", "label AS source_label"
    )
    network_lookup = exported.documents.selectExpr(
        "file_path", "bigint(run_tag) AS network_id", "size"
    )
    elements = edges.unionByName(nodes, allowMissingColumns=True)
    joined = salted_join(
        elements, network_lookup, ["file_path"], "size", array("source_id", "target_id")
    )
    return joined.select("network_id", *elements.drop("file_path").columns)


EXPORT_ARCHIVED_NETWORKS_SQL = """WITH
kept AS (FROM network_edges WHERE source_id <> target_id),
nodes AS (
    SELECT network_id, id, min(label) AS label
    FROM (SELECT network_id, unnest([source_id, target_id]) AS id,
                 unnest([source_label, target_label]) AS label FROM kept)
    GROUP BY ALL)
SELECT k.network_id, 'edge' AS element, source_id, target_id, s.label AS source_label,
       t.label AS target_label, max(freq) AS freq,
       max(support_pct) FILTER (isfinite(support_pct)) AS support_pct,
       max(lift) FILTER (isfinite(lift)) AS lift
FROM kept k
JOIN nodes s ON s.network_id = k.network_id AND s.id = source_id
JOIN nodes t ON t.network_id = k.network_id AND t.id = target_id
GROUP BY ALL
UNION ALL SELECT network_id, 'node', id, NULL, label, NULL, NULL, NULL, NULL FROM nodes"""


def node_path_centrality(spark: SparkSession, folder: str) -> DataFrame:
    """Return shortest-path centrality metrics (betweenness and closeness) for each drug."""
    return path_centrality(_read_links(spark, folder), NETWORK_KEY).withColumnRenamed(
        "id", "node_id"
    )


def large_network_communities(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Detect communities in networks of any size, writing each network's modularity to `output`."""
    output = output or new_scratch_path(spark, "communities")
    nodes = materialize(multilevel_communities(_read_links(spark, folder), NETWORK_KEY))
    links = to_undirected_links(_read_edges(spark, folder), NETWORK_KEY)
    write_report(modularity(links, hint_shuffle_join(nodes), NETWORK_KEY), output)
    return nodes.selectExpr("network_id", "id AS node_id", "community")


def community_merge_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Return each network's pairwise community merge tree, with each merge's target and round."""
    return matched_communities(
        _read_links(spark, folder), NETWORK_KEY
    ).withColumnRenamed("id", "node_id")
