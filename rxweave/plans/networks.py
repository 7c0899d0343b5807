"""Build, enrich and publish each cohort's co-prescription network."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from rxweave.operators.analysis import analyze
from rxweave.operators.enrich import Metadata, attach_features, attach_names
from rxweave.operators.network import build_rule_nodes
from rxweave.operators.rules import mine_rules
from rxweave.plans.dataset import (
    BROAD_THRESHOLDS,
    COHORT_KEY,
    CONFIDENCES,
    STRONG_THRESHOLDS,
    SUPPORTS,
    Dataset,
)
from rxweave.plans.shared_sql import (
    BROAD_RULES_CTE,
    COHORT_COUNTS_CTE,
    COMMUNITIES_CTE,
    DRUG_FEATURES_CTE,
    DRUG_NAMES_CTE,
    STRONG_RULES_CTE,
    STUDY_RUNS_CTE,
    DEFAULT_RUNS_CTE,
    hits_sql,
)
from rxweave.runtime import new_scratch_path
from rxweave.sources.documents import parse_documents
from rxweave.sources.textfiles import read_folder
from rxweave.workflows import cohorts
from rxweave.workflows.publishing import publish_networks


def rule_edges(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write each cohort's rules as an edge file and return the exported edges."""
    output = output or new_scratch_path(spark, "edges")
    baskets = Dataset(spark, folder).baskets()
    return cohorts.export_edge_files(baskets, output, BROAD_THRESHOLDS)


RULE_EDGES_SQL = f"""WITH {BROAD_RULES_CTE}
SELECT u.grp AS cohort, a.id AS source_id, b.id AS target_id, lhs AS source_label,
       rhs AS target_label, f AS freq, 100 * f / u.n AS support_pct, lift
FROM rules u
JOIN ranked a ON a.grp = u.grp AND a.item = lhs
JOIN ranked b ON b.grp = u.grp AND b.item = rhs"""


def _build_strong_rule_nodes(dataset: Dataset) -> DataFrame:
    return build_rule_nodes(
        mine_rules(dataset.baskets(), STRONG_THRESHOLDS, COHORT_KEY), COHORT_KEY
    )


def node_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the drugs in each cohort's strong rules, with support, qi, flavours and meridians."""
    dataset = Dataset(spark, folder)
    nodes = attach_features(_build_strong_rule_nodes(dataset), dataset.features())
    return nodes.select("cohort", "label", "id", "freq", "support_pct", "features")


NODE_FEATURES_SQL = f"""WITH {STRONG_RULES_CTE}, {DRUG_FEATURES_CTE}
SELECT grp AS cohort, item AS label, id, freq, support_pct,
       coalesce(features, [-1::DOUBLE FOR i IN range(22)]) AS features
FROM nodes LEFT JOIN known_features USING (item)"""


def node_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return the drugs in each cohort's strong rules, with translations and search terms."""
    dataset = Dataset(spark, folder)
    return attach_names(_build_strong_rule_nodes(dataset), dataset.names()).select(
        "cohort", "label", "latin", "pinyin", "kampo", "search_term1", "search_term2"
    )


NODE_NAMES_SQL = f"""WITH {STRONG_RULES_CTE}, {DRUG_NAMES_CTE}
SELECT grp AS cohort, nodes.item AS label, coalesce(hyphenated[1], '') AS latin,
       coalesce(hyphenated[2], '') AS pinyin, coalesce(hyphenated[3], '') AS kampo,
       coalesce(search_term, '') AS search_term1, coalesce(k.item, '') AS search_term2
FROM nodes LEFT JOIN known_names k ON k.item = nodes.item"""


def network_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cohort's strong-rule network nodes, with their community and known mechanisms."""
    dataset = Dataset(spark, folder)
    metadata = Metadata(mechanisms=dataset.literature().mechanisms())
    nodes = analyze(
        dataset.baskets(), STRONG_THRESHOLDS, COHORT_KEY, metadata=metadata
    ).nodes
    return nodes.select(
        "cohort", "id", "label", "freq", "support_pct", "community", "mechanisms"
    )


NETWORK_NODES_SQL = f"""WITH RECURSIVE {STRONG_RULES_CTE}, {COMMUNITIES_CTE}, {hits_sql()}
SELECT k.grp AS cohort, id, k.item AS label, freq, support_pct, community,
       coalesce(mechanisms, []) AS mechanisms
FROM ranked k
JOIN membership m ON m.grp = k.grp AND node = k.item
LEFT JOIN supported s ON s.cohort = k.grp AND s.item = k.item"""


def analyze_cohorts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write each cohort's rules and enriched network; return its linked pairs and communities."""
    output = output or new_scratch_path(spark, "analysis")
    dataset = Dataset(spark, folder)
    metadata = dataset.metadata(dataset.literature().mechanisms())
    analysis = cohorts.analyze_cohorts(
        dataset.lines(), output, COHORT_KEY, BROAD_THRESHOLDS, metadata
    )
    pairs = analysis.rules.groupBy(
        "cohort",
        expr("least(lhs, rhs) AS drug_a"),
        expr("greatest(lhs, rhs) AS drug_b"),
    ).agg(
        expr("max(num_both) AS freq"),
        expr("max(lift) AS lift"),
        expr("count(*) n_rules"),
    )
    enriched_pairs = pairs
    for side in ("a", "b"):
        nodes = analysis.nodes.selectExpr(
            "cohort", f"label AS drug_{side}", f"community AS community_{side}"
        )
        enriched_pairs = enriched_pairs.join(nodes, ["cohort", f"drug_{side}"])
    return enriched_pairs.select(*pairs.columns, "community_a", "community_b")


ANALYZE_COHORTS_SQL = f"""WITH RECURSIVE {BROAD_RULES_CTE}, {COMMUNITIES_CTE}
SELECT u.grp AS cohort, x.node AS drug_a, y.node AS drug_b, f AS freq, lift, count(*) AS n_rules,
       x.community AS community_a, y.community AS community_b
FROM rules u
JOIN membership x ON x.grp = u.grp AND x.node = least(lhs, rhs)
JOIN membership y ON y.grp = u.grp AND y.node = greatest(lhs, rhs)
GROUP BY ALL"""


def antecedent_network_sweep(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build each cohort's network at the nine default threshold pairs, using antecedent support."""
    output = output or new_scratch_path(spark, "sweep")
    dataset = Dataset(spark, folder)
    summary = cohorts.sweep_cohorts(
        dataset.lines(), dataset.literature(), output, SUPPORTS, CONFIDENCES
    )
    metric_cols = ["n_rules", "n_nodes", "n_edges", "n_communities", "modularity"]
    return summary.select(
        "cohort", "iteration", "min_support", "min_confidence", *metric_cols
    )


ANTECEDENT_NETWORK_SWEEP_SQL = f"""WITH RECURSIVE {COHORT_COUNTS_CTE}, {DEFAULT_RUNS_CTE},
rules AS (
    SELECT iteration || grp AS grp, lhs, rhs
    FROM pairs JOIN runs ON l >= s * n AND f >= c * l AND n * f > l * r),
links AS (SELECT DISTINCT grp, least(lhs, rhs) AS a, greatest(lhs, rhs) AS b FROM rules),
{COMMUNITIES_CTE}
SELECT cohort, iteration, s::DOUBLE AS min_support, c::DOUBLE AS min_confidence,
       (SELECT count(*) FROM rules WHERE grp = run) AS n_rules,
       (SELECT count(*) FROM membership WHERE grp = run) AS n_nodes,
       (SELECT count(*) FROM links WHERE grp = run) AS n_edges,
       coalesce(n_communities, 0) AS n_communities, modularity
FROM (SELECT grp AS cohort, runs.*, iteration || grp AS run FROM totals, runs)
LEFT JOIN scores ON scores.grp = run"""


def export_network_documents(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write each cohort's strong-rule network as JSON and return a summary of the exported files."""
    output = output or new_scratch_path(spark, "documents")
    dataset = Dataset(spark, folder)
    runs = cohorts.export_network_documents(
        dataset.baskets(), output, dataset.metadata(), STRONG_THRESHOLDS
    )
    documents = parse_documents(read_folder(spark, output), ["id", "label"], ["freq"])
    sorted_nodes_expr = "sort_array(transform(nodes.data, n -> (n.nodeLabel AS label, bigint(n.id) AS id)))"
    return (
        documents.join(runs.select("cohort", "collection"), "collection")
        .withColumn("listed", expr(sorted_nodes_expr))
        .selectExpr(
            "cohort",
            "run_tag AS name",
            "collection",
            "bigint(size(nodes)) AS n_nodes",
            "bigint(size(edges)) AS n_edges",
            "listed.label AS labels",
            "listed.id AS ids",
            "aggregate(edges.data.itemsetSupport, 0L, (sum, f) -> sum + bigint(f)) AS total_freq",
        )
    )


EXPORT_NETWORK_DOCUMENTS_SQL = f"""WITH {STRONG_RULES_CTE}
SELECT grp AS cohort, 'S0100p_C40p' AS name, 'tid.' || grp || '.csv' AS collection,
       (SELECT count(*) FROM nodes WHERE grp = t.grp) AS n_nodes,
       (SELECT count(*) FROM rules WHERE grp = t.grp) AS n_edges,
       (SELECT coalesce(list(item ORDER BY item), []) FROM nodes WHERE grp = t.grp) AS labels,
       (SELECT coalesce(list(id ORDER BY item), []) FROM nodes WHERE grp = t.grp) AS ids,
       (SELECT coalesce(sum(f), 0)::BIGINT FROM rules WHERE grp = t.grp) AS total_freq
FROM totals t"""


def publish_styled_networks(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write a styled network with a title and popups for each study run and return their index."""
    output = output or new_scratch_path(spark, "networks")
    dataset = Dataset(spark, folder)
    metadata = dataset.metadata(dataset.literature().mechanisms())
    index, _ = publish_networks(
        dataset.baskets(), dataset.table("studies"), output, metadata
    )
    return index


PUBLISH_STYLED_NETWORKS_SQL = f"""WITH RECURSIVE {COHORT_COUNTS_CTE}, {STUDY_RUNS_CTE},
runs AS (SELECT *, concat_ws('.', cohort, iteration, run_tag) AS stem FROM study_runs),
rules AS (
    SELECT stem AS grp, lhs, rhs, lift,
           100 * least(l, r) / n AS low, 100 * greatest(l, r) / n AS high
    FROM runs JOIN pairs ON pairs.grp = cohort
    WHERE 100 * f >= exact_s * n AND 100 * f > exact_c * l AND n * f > l * r),
links AS (SELECT DISTINCT grp, least(lhs, rhs) AS a, greatest(lhs, rhs) AS b FROM rules),
{COMMUNITIES_CTE}
SELECT cohort, iteration, s AS support_pct, c AS confidence_pct, name,
       stem || '.json' AS document_file, stem || '.style.json' AS style_file,
       (SELECT count(*) FROM rules WHERE grp = stem) AS n_rules,
       (SELECT count(*) FROM membership WHERE grp = stem) AS n_nodes,
       (SELECT count(*) FROM links WHERE grp = stem) AS n_edges,
       coalesce(n_communities, 0) AS n_communities, modularity, ranges.*
FROM runs LEFT JOIN scores ON scores.grp = stem,
     LATERAL (SELECT min(low) AS min_support_pct, max(high) AS max_support_pct,
                     min(lift) AS min_lift, max(lift) AS max_lift
              FROM rules WHERE rules.grp = stem) ranges"""
