"""Analyses of the result files that other sites deliver to the shared folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from rxweave.functions.display import DEFAULT_COLOR, PALETTE
from rxweave.functions.runs import RUN_TAG_PATTERN, extract_cohort
from rxweave.operators.communities import communities, modularity, compute_adjusted_rand
from rxweave.operators.enrich import NAME_COLUMNS
from rxweave.operators.graphs import to_undirected_links, with_endpoint_values
from rxweave.operators.network import summarize_networks
from rxweave.operators.styling import style_nodes
from rxweave.plans.dataset import RESULT_FOLDER, Dataset
from rxweave.plans.shared_sql import (
    COMMUNITIES_CTE,
    DOCUMENTS_CTE,
    DRUG_FEATURES_CTE,
    hits_sql,
)
from rxweave.runtime import materialize, new_scratch_path
from rxweave.sources.documents import document_edges, document_nodes, list_result_files
from rxweave.sources.results import (
    FEATURE_FIELDS,
    extract_edge_file_lines,
    read_edge_list,
)
from rxweave.workflows import result_files

FILE_KEY = ["file_path"]

_EDGE_LINES_CTE = r"""
edge_lines AS (
    SELECT file_path, unnest(regexp_split_to_array(file_text, '\r?\n')) AS line
    FROM result_files WHERE ends_with(file_path, '.snaedge'))"""


def list_network_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the result folder's network documents, with run parameters parsed from file names."""
    files = list_result_files(
        Dataset(spark, folder).table("result_files"), RESULT_FOLDER
    )
    return files.select(
        "file_path", "file_name", "collection", "support_pct", "confidence_pct"
    )


LIST_NETWORK_FILES_SQL = f"""WITH {DOCUMENTS_CTE},
tagged AS (
    SELECT file_path, file_path[10:] AS file_name,
           regexp_extract(
               file_name[:-6], '^(.+)S([0-9]{{4}})p_C([0-9]{{2}})p$', ['a', 's', 'c']) AS tag
    FROM listed)
SELECT file_path, file_name, nullif(tag.a, '') AS collection,
       try_cast(tag.s AS DOUBLE) / 100 AS support_pct, try_cast(tag.c AS DOUBLE) AS confidence_pct
FROM tagged"""


def read_network_nodes(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Parse document nodes into a typed table, quarantining unreadable documents."""
    output = output or new_scratch_path(spark, "documents")
    files = Dataset(spark, folder).result_files()
    documents = result_files.load_documents(
        files, RESULT_FOLDER, output, edge_columns=[]
    )
    node_cols = ["id", "label", "freq", "support_pct", "community", "features"]
    return document_nodes(documents).select(
        "file_path", "node_pos", *node_cols, *NAME_COLUMNS
    )


READ_NETWORK_NODES_SQL = f"""WITH {DOCUMENTS_CTE}
SELECT file_path, node_pos, (data ->> 'id')::BIGINT AS id, data ->> 'nodeLabel' AS label,
       (data ->> 'nodeSupport')::BIGINT AS freq,
       (data ->> 'nodeSupportPercent')::DOUBLE AS support_pct, data ->> 'myGroup' AS community,
       [try_cast(coalesce(json_extract_string(data, key),
                          json_extract_string(data, replace(key, 'KIDNEY', 'KINDEY'))) AS DOUBLE)
        FOR key IN {[field.stored for field in FEATURE_FIELDS]}] AS features,
       data ->> 'latin' AS latin, data ->> 'pinyin' AS pinyin, data ->> 'kampo' AS kampo,
       data ->> 'theSearchTerm1' AS search_term1, data ->> 'theSearchTerm2' AS search_term2
FROM node_entries"""


def read_network_edges(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Parse document edges into a typed table, quarantining unreadable documents."""
    output = output or new_scratch_path(spark, "documents")
    files = Dataset(spark, folder).result_files()
    documents = result_files.load_documents(
        files, RESULT_FOLDER, output, node_columns=[]
    )
    return document_edges(documents)


READ_NETWORK_EDGES_SQL = f"""WITH {DOCUMENTS_CTE}
SELECT file_path, edge_pos, (data ->> 'source')::BIGINT AS source_id,
       (data ->> 'target')::BIGINT AS target_id, data ->> 'sourceLabel' AS source_label,
       data ->> 'targetLabel' AS target_label, (data ->> 'itemsetSupport')::BIGINT AS freq,
       coalesce(data ->> 'itemsetSupportPercent', data ->> 'itemsetSupportPecent')::DOUBLE
           AS support_pct,
       (data ->> 'itemsetLift')::DOUBLE AS lift
FROM edge_entries"""


def read_edge_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read source and target ids from all edge files, skipping headers and malformed lines."""
    return read_edge_list(
        extract_edge_file_lines(Dataset(spark, folder).table("result_files"))
    )


READ_EDGE_FILES_SQL = f"""WITH {_EDGE_LINES_CTE}
SELECT file_path, split_part(line, ' ', 1)::BIGINT AS source_id,
       split_part(line, ' ', 2)::BIGINT AS target_id
FROM edge_lines WHERE regexp_matches(line, '^[0-9]{{1,18}} [0-9]{{1,18}}( |$)')"""


def cluster_edge_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Detect communities and write node files for runs that produced only an edge file."""
    output = output or new_scratch_path(spark, "nodes")
    dataset = Dataset(spark, folder)
    nodes = result_files.cluster_edge_files(
        dataset.result_files(), output, dataset.metadata()
    )
    return nodes.select(
        "file_path", "id", "label", "community", "has_features", "modularity"
    )


CLUSTER_EDGE_FILES_SQL = f"""WITH RECURSIVE {_EDGE_LINES_CTE}, {DRUG_FEATURES_CTE},
split AS (
    SELECT file_path AS grp,
           [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line || ' ', '("(?:[^"]|"")*"|[^" ]*) ', 1)] AS fields
    FROM edge_lines WHERE regexp_full_match(line || ' ', '(?:(?:"(?:[^"]|"")*"|[^" ]*) ){{7}}')),
edges AS (
    SELECT *, try_cast(fields[1] AS BIGINT) AS source, try_cast(fields[2] AS BIGINT) AS target
    FROM split
    WHERE regexp_full_match(fields[1] || ' ' || fields[2], '-?[0-9]+ -?[0-9]+')
      AND source <> target),
links AS (
    SELECT DISTINCT grp, least(source, target) AS a, greatest(source, target) AS b FROM edges),
{COMMUNITIES_CTE},
labels AS (
    SELECT grp, node, min(name) AS label
    FROM (SELECT grp, unnest([source, target]) AS node, unnest(fields[3:4]) AS name FROM edges)
    GROUP BY ALL)
SELECT grp AS file_path, node AS id, label, community,
       label IN (SELECT item FROM known_features) AS has_features, modularity
FROM labels JOIN membership USING (grp, node) JOIN scores USING (grp)"""


def collect_network_results(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Consolidate all documents into numbered runs and enrich nodes with literature mechanisms."""
    output = output or new_scratch_path(spark, "gathered")
    dataset = Dataset(spark, folder)
    tables = result_files.collect_network_results(
        dataset.result_files(), RESULT_FOLDER, dataset.literature(), output
    )
    return tables["nodes"].select(
        "file_path", "node_pos", "iteration", "label", "mechanisms"
    )


COLLECT_NETWORK_RESULTS_SQL = f"""WITH {DOCUMENTS_CTE}, {hits_sql()},
numbered AS (SELECT file_path, rank() OVER (ORDER BY file_path) - 1 AS iteration FROM documents)
SELECT file_path, node_pos, iteration, item AS label, coalesce(mechanisms, []) AS mechanisms
FROM (SELECT *, data ->> 'nodeLabel' AS item FROM node_entries)
JOIN numbered USING (file_path) LEFT JOIN supported USING (cohort, item)"""


def publish_collected_networks(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish every study's stored documents as titled, styled networks; return their index."""
    output = output or new_scratch_path(spark, "published")
    dataset = Dataset(spark, folder)
    index = result_files.publish_collected_networks(
        dataset.result_files(),
        RESULT_FOLDER,
        dataset.table("studies"),
        dataset.literature(),
        output,
    )
    return index.drop("document_file", "style_file").withColumnsRenamed(
        {"min_support_pct": "min_pct", "max_support_pct": "max_pct"}
    )


PUBLISH_COLLECTED_NETWORKS_SQL = f"""WITH {DOCUMENTS_CTE},
nodes AS (
    SELECT file_path, (data ->> 'id')::BIGINT AS id, data ->> 'myGroup' AS community,
           (data ->> 'nodeSupportPercent')::DOUBLE AS pct
    FROM node_entries WHERE id IS NOT NULL
    QUALIFY node_pos = min(node_pos) OVER (PARTITION BY file_path, id)),
links AS (
    SELECT e.file_path, max((data ->> 'itemsetLift')::DOUBLE) AS lift
    FROM edge_entries e
    JOIN nodes x ON x.file_path = e.file_path AND x.id = (data ->> 'source')::BIGINT
    JOIN nodes y ON y.file_path = e.file_path AND y.id = (data ->> 'target')::BIGINT
    WHERE x.id <> y.id GROUP BY e.file_path, least(x.id, y.id), greatest(x.id, y.id)),
tagged AS (SELECT file_path, cohort, doc ->> '$.data.name' AS tag FROM documents)
SELECT file_path, cohort,
       collection_name || '_(Support=' || tag[2:5]::INT / 100 || '%, Confidence='
           || tag[9:10]::DOUBLE || '% (cc))cc' AS name,
       coalesce(n_nodes, 0) AS n_nodes, coalesce(n_edges, 0) AS n_edges,
       coalesce(n_communities, 0) AS n_communities, min_pct, max_pct, min_lift, max_lift
FROM tagged JOIN studies USING (cohort)
LEFT JOIN (
    SELECT file_path, count(*) AS n_nodes, count(DISTINCT community) AS n_communities,
           min(pct) AS min_pct, max(pct) AS max_pct
    FROM nodes GROUP BY ALL) USING (file_path)
LEFT JOIN (
    SELECT file_path, count(*) AS n_edges, min(lift) AS min_lift, max(lift) AS max_lift
    FROM links GROUP BY ALL) USING (file_path)
WHERE regexp_full_match(tag, '{RUN_TAG_PATTERN}')"""


def stage_newer_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert files from the result folder, then all others, keeping the latest file per name."""
    output = output or new_scratch_path(spark, "files")
    files = Dataset(spark, folder).table("result_files")
    store = result_files.FileStore(spark, output)
    in_result_folder = col("file_path").rlike(rf"^{RESULT_FOLDER}/[^/]*\z")
    store.deliver(files.filter(in_result_folder))
    store.deliver(files.filter(~in_result_folder))
    return store.read().selectExpr(
        "file_name",
        "file_path",
        "modified_at",
        "bigint(octet_length(file_text)) AS n_bytes",
    )


STAGE_NEWER_FILES_SQL = """
SELECT string_split(file_path, '/')[-1] AS file_name, file_path, modified_at,
       strlen(file_text) AS n_bytes
FROM result_files
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY modified_at DESC, file_path) = 1"""


def _read_stored_networks(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return document paths, deduplicated nodes (keeping the first entry's community) and edges."""
    dataset = Dataset(spark, folder)
    documents = materialize(
        dataset.documents(["id", "community"], ["source_id", "target_id"])
    )
    nodes = (
        document_nodes(documents)
        .filter("id IS NOT NULL")
        .groupBy("id", *FILE_KEY)
        .agg(expr("min_by(community, node_pos) AS community"))
    )
    return documents.select(FILE_KEY), nodes, document_edges(documents)


_STORED_NETWORK_CTES = f"""{DOCUMENTS_CTE},
nodes AS (
    SELECT file_path, (data ->> 'id')::BIGINT AS id,
           first(coalesce('=' || (data ->> 'myGroup'), '') ORDER BY node_pos) AS community
    FROM node_entries WHERE id IS NOT NULL GROUP BY ALL),
links AS (
    SELECT DISTINCT e.file_path, e.file_path AS grp, x.id AS a, y.id AS b,
           x.community AS p, y.community AS q
    FROM (SELECT file_path, (data ->> 'source')::BIGINT AS s, (data ->> 'target')::BIGINT AS t
          FROM edge_entries WHERE s <> t) e
    JOIN nodes x ON x.file_path = e.file_path AND x.id = least(s, t)
    JOIN nodes y ON y.file_path = e.file_path AND y.id = greatest(s, t))"""


def stored_partition_modularity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's network size and the modularity of its stored communities."""
    return summarize_networks(*_read_stored_networks(spark, folder), FILE_KEY)


STORED_PARTITION_MODULARITY_SQL = f"""WITH {_STORED_NETWORK_CTES},
parts AS (
    SELECT file_path, count(*) AS d, count(*) FILTER (p = q) AS e
    FROM links, unnest([p, q]) t(community) GROUP BY file_path, community)
SELECT file_path,
       (SELECT count(*) FROM edge_entries WHERE file_path = f.file_path) AS n_rules,
       (SELECT count(*) FROM nodes WHERE file_path = f.file_path) AS n_nodes,
       (SELECT count(*) FROM links WHERE file_path = f.file_path) AS n_edges,
       (SELECT count(DISTINCT community) FROM nodes WHERE file_path = f.file_path) AS n_communities,
       (SELECT sum(e) / sum(d) - sum(d * d) / sum(d) ^ 2 FROM parts WHERE file_path = f.file_path)
           AS modularity
FROM documents f"""


def stored_partition_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Recluster each network and compute the adjusted Rand index against its stored communities.

    Sites use different tools, so their communities can only be pooled where agreement is high.
    """
    _, nodes, edges = _read_stored_networks(spark, folder)
    matched_links = with_endpoint_values(
        to_undirected_links(edges, FILE_KEY), nodes, "community", FILE_KEY
    )
    links = materialize(matched_links.select(*FILE_KEY, "low_id", "high_id"))
    stored_assignments = nodes.withColumnRenamed("community", "recorded")
    assignments = materialize(
        communities(links, FILE_KEY).join(stored_assignments, [*FILE_KEY, "id"])
    )
    agreement = compute_adjusted_rand(assignments, "community", "recorded", FILE_KEY)
    return modularity(links, assignments, FILE_KEY).join(agreement, FILE_KEY)


STORED_PARTITION_AGREEMENT_SQL = f"""WITH RECURSIVE {_STORED_NETWORK_CTES}, {COMMUNITIES_CTE},
grouped AS (
    SELECT grp, node, part, k.community AS recorded
    FROM membership JOIN nodes k ON file_path = grp AND id = node),
together AS (
    SELECT grp, avg((x.part = y.part)::INT) AS fresh, avg((x.recorded = y.recorded)::INT) AS site,
           avg((x.part = y.part AND x.recorded = y.recorded)::INT) AS shared
    FROM grouped x JOIN grouped y USING (grp) WHERE x.node < y.node GROUP BY ALL)
SELECT grp AS file_path, (SELECT count(*) FROM links WHERE links.grp = scores.grp) AS n_edges,
       n_communities, modularity,
       coalesce((shared - fresh * site) / nullif((fresh + site) / 2 - fresh * site, 0), 1)
           AS adjusted_rand
FROM scores JOIN together USING (grp)"""


def node_styles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each stored node's colour, size and font size, scaling by support per document."""
    documents = Dataset(spark, folder).documents(["support_pct", "community"], [])
    styled_nodes = style_nodes(materialize(document_nodes(documents)), FILE_KEY)
    return styled_nodes.select(
        "file_path", "node_pos", "node_size", "font_size", "color"
    )


NODE_STYLES_SQL = f"""WITH {DOCUMENTS_CTE},
scaled AS (
    SELECT *, (p - min(p) OVER file)
                  / coalesce(nullif(max(p) OVER file - min(p) OVER file, 0), 1) AS t
    FROM (SELECT *, (data ->> 'nodeSupportPercent')::DOUBLE AS p FROM node_entries)
    WINDOW file AS (PARTITION BY file_path))
SELECT file_path, node_pos, 40 + 40 * t AS node_size, 12 + 8 * t AS font_size,
       coalesce(MAP {PALETTE}[data ->> 'myGroup'], '{DEFAULT_COLOR}') AS color
FROM scaled"""


def cross_site_edge_consensus(spark: SparkSession, folder: str) -> DataFrame:
    """Count the documents and sites linking each drug pair per cohort, with min and max lift."""
    parsed = Dataset(spark, folder).documents(
        [], ["source_label", "target_label", "lift"]
    )
    with_cohort = materialize(
        parsed.drop("nodes").withColumn("cohort", extract_cohort("collection"))
    )
    documents = with_cohort.filter("cohort IS NOT NULL")
    site_counts = documents.groupBy("cohort").agg(
        expr("count(DISTINCT collection) AS n_sites")
    )
    pair_key = ["cohort", "drug_a", "drug_b"]
    lift_aggs = [expr("min(min_lift) AS min_lift"), expr("max(max_lift) AS max_lift")]
    return (
        document_edges(documents, ["cohort", "collection"])
        .filter("source_label <> target_label")
        .selectExpr(
            "*",
            "least(source_label, target_label) AS drug_a",
            "greatest(source_label, target_label) AS drug_b",
            "lift AS min_lift",
            "lift AS max_lift",
        )
        .groupBy(*pair_key, "collection")
        .agg(expr("count(DISTINCT file_path) AS n_documents"), *lift_aggs)
        .groupBy(*pair_key)
        .agg(
            expr("sum(n_documents) n_documents"),
            expr("count(*) n_collections"),
            *lift_aggs,
        )
        .join(site_counts, "cohort")
        .withColumn("share", expr("n_collections / n_sites"))
        .select(
            *pair_key, "n_documents", "n_collections", "share", "min_lift", "max_lift"
        )
    )


CROSS_SITE_EDGE_CONSENSUS_SQL = f"""WITH {DOCUMENTS_CTE},
edges AS (
    SELECT *, data ->> 'sourceLabel' AS a, data ->> 'targetLabel' AS b,
           (data ->> 'itemsetLift')::DOUBLE AS lift
    FROM edge_entries),
sites AS (SELECT cohort, count(DISTINCT collection) AS n_sites FROM documents GROUP BY ALL)
SELECT cohort, least(a, b) AS drug_a, greatest(a, b) AS drug_b,
       count(DISTINCT file_path) AS n_documents, count(DISTINCT collection) AS n_collections,
       n_collections / n_sites AS share, min(lift) AS min_lift, max(lift) AS max_lift
FROM edges JOIN sites USING (cohort) WHERE a <> b GROUP BY cohort, drug_a, drug_b, n_sites"""


def community_mechanisms(spark: SparkSession, folder: str) -> DataFrame:
    """Count the members with literature evidence for each stored community and cohort keyword."""
    dataset = Dataset(spark, folder)
    documents = dataset.documents(["label", "community"], [])
    nodes = document_nodes(
        documents.withColumn("cohort", extract_cohort("collection")), ["cohort"]
    )
    community_key = ["file_path", "cohort", "community"]
    members = materialize(
        nodes.filter("community IS NOT NULL")
        .selectExpr(*community_key, "label AS item")
        .distinct()
    )
    evidence = (
        dataset.literature().links().select("cohort", "item", "keyword").distinct()
    )
    supported_counts = (
        members.join(materialize(evidence), ["cohort", "item"])
        .groupBy(*community_key, "keyword")
        .agg(expr("count(*) AS n_supported"))
    )
    return (
        members.groupBy(*community_key)
        .agg(expr("count(item) AS n_members"))
        .join(dataset.keywords(), "cohort")
        .join(supported_counts, [*community_key, "keyword"], "left")
        .fillna(0, ["n_supported"])
        .select("file_path", "community", "keyword", "n_members", "n_supported")
    )


COMMUNITY_MECHANISMS_SQL = f"""WITH {DOCUMENTS_CTE}, {hits_sql()},
members AS (
    SELECT DISTINCT file_path, cohort, data ->> 'myGroup' AS community, data ->> 'nodeLabel' AS item
    FROM node_entries WHERE community IS NOT NULL)
SELECT file_path, community, keyword, count(item) AS n_members,
       count(*) FILTER (list_contains(mechanisms, keyword)) AS n_supported
FROM members JOIN keywords USING (cohort) LEFT JOIN supported USING (cohort, item) GROUP BY ALL"""
