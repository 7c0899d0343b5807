"""Treatment pattern analyses: rule network communities and their matching prescriptions."""

from pyspark.sql import DataFrame, SparkSession

from rxweave.operators import network
from rxweave.operators.enrich import summarize_features
from rxweave.operators.graphs import compute_degrees, to_undirected_links
from rxweave.operators.rules import mine_rules
from rxweave.operators.sweep import threshold_sweep
from rxweave.plans.dataset import (
    BROAD_THRESHOLDS,
    COHORT_KEY,
    CLINIC_THRESHOLDS,
    STRONG_THRESHOLDS,
    DEFAULT_GRID,
    Dataset,
)
from rxweave.plans.shared_sql import (
    BROAD_RULES_CTE,
    CLINIC_COUNTS_CTE,
    COHORT_COUNTS_CTE,
    COMMUNITIES_CTE,
    DRUG_FEATURES_CTE,
    FEATURE_COUNTS_EXPR,
    STRONG_RULES_CTE,
    DEFAULT_RUNS_CTE,
    rules_sql,
)
from rxweave.runtime import cached, materialize


def community_core_drugs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cohort's drug communities with their members, edge counts and core drug."""
    rules = mine_rules(Dataset(spark, folder).baskets(), STRONG_THRESHOLDS, COHORT_KEY)
    nodes = materialize(network.build_clustered_nodes(rules, COHORT_KEY))
    summary = network.summarize_communities(
        nodes, to_undirected_links(rules, COHORT_KEY), COHORT_KEY
    )
    return summary.withColumnRenamed("core_item", "core_drug")


COMMUNITY_CORE_DRUGS_SQL = f"""WITH RECURSIVE {STRONG_RULES_CTE}, {COMMUNITIES_CTE},
placed_nodes AS (
    SELECT grp, community, node AS item, count(*) FILTER (inside) AS within,
           count(*) FILTER (NOT inside) AS beyond
    FROM placed_arcs GROUP BY ALL)
SELECT grp AS cohort, community, list(item ORDER BY item) AS members,
       (sum(within) // 2)::BIGINT AS n_inner, sum(beyond)::BIGINT AS n_outer,
       first(item ORDER BY within DESC, freq DESC, item) AS core_drug
FROM placed_nodes JOIN singles USING (grp, item) GROUP BY ALL"""


def bridging_drugs(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each drug's participation coefficient in its cohort's broad-threshold network.

    The coefficient measures how evenly a drug's neighbours are distributed across communities.
    A high value indicates a drug used across many treatment patterns rather than specific to one.
    """
    rules = mine_rules(Dataset(spark, folder).baskets(), BROAD_THRESHOLDS, COHORT_KEY)
    nodes = materialize(network.build_clustered_nodes(rules, COHORT_KEY))
    return network.participation(
        nodes, to_undirected_links(rules, COHORT_KEY), COHORT_KEY
    ).selectExpr(
        "cohort",
        "label AS drug",
        "community",
        "degree",
        "n_communities",
        "participation",
    )


BRIDGING_DRUGS_SQL = f"""WITH RECURSIVE {BROAD_RULES_CTE}, {COMMUNITIES_CTE},
partners AS (SELECT grp, other AS node, community AS theirs FROM placed_arcs)
SELECT grp AS cohort, node AS drug, community, sqrt(count(*))::BIGINT AS degree,
       count(DISTINCT x.theirs) AS n_communities, avg((x.theirs <> y.theirs)::INT) AS participation
FROM membership JOIN partners x USING (grp, node) JOIN partners y USING (grp, node) GROUP BY ALL"""


def community_property_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count the members of each community by qi, flavour and meridian."""
    dataset = Dataset(spark, folder)
    nodes = network.build_clustered_nodes(
        mine_rules(dataset.baskets(), STRONG_THRESHOLDS, COHORT_KEY), COHORT_KEY
    )
    members = nodes.withColumnRenamed("label", "item")
    profile = summarize_features(members, dataset.features(), ["cohort", "community"])
    return profile.withColumnRenamed("n_items", "n_members")


COMMUNITY_PROPERTY_PROFILE_SQL = f"""WITH RECURSIVE {STRONG_RULES_CTE}, {COMMUNITIES_CTE}, {DRUG_FEATURES_CTE}
SELECT grp AS cohort, community, count(*) AS n_members, count(features) AS n_known,
       {FEATURE_COUNTS_EXPR} AS counts
FROM membership LEFT JOIN known_features ON item = node GROUP BY ALL"""


def prescription_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each prescription to the best-matching community in its cohort."""
    with cached(Dataset(spark, folder).baskets()) as baskets:
        nodes = materialize(
            network.build_clustered_nodes(
                mine_rules(baskets, STRONG_THRESHOLDS, COHORT_KEY), COHORT_KEY
            )
        )
        assignments = materialize(
            network.assign_communities(baskets, nodes, COHORT_KEY)
        )
    return assignments.selectExpr(
        "cohort", "tid AS prescription_id", "community", "n_matched", "n_communities"
    )


PRESCRIPTION_COMMUNITIES_SQL = f"""WITH RECURSIVE {STRONG_RULES_CTE}, {COMMUNITIES_CTE},
matches AS (
    SELECT h.grp, tid, community, number, count(*) AS matched
    FROM held h JOIN membership m ON m.grp = h.grp AND node = item GROUP BY ALL)
SELECT grp AS cohort, tid AS prescription_id,
       first(community ORDER BY matched DESC, number) AS community,
       coalesce(max(matched), 0) AS n_matched, count(number) AS n_communities
FROM baskets LEFT JOIN matches USING (grp, tid) GROUP BY grp, tid"""


def community_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Count how often each drug pair shares a community across the nine default thresholds."""
    rules = threshold_sweep(Dataset(spark, folder).baskets(), DEFAULT_GRID, COHORT_KEY)
    nodes = materialize(network.build_clustered_nodes(rules, ["cohort", "iteration"]))
    stability = network.community_stability(nodes, rules, COHORT_KEY)
    return stability.withColumnsRenamed({"item_a": "drug_a", "item_b": "drug_b"})


COMMUNITY_STABILITY_SQL = f"""WITH RECURSIVE {COHORT_COUNTS_CTE}, {DEFAULT_RUNS_CTE},
links AS (
    SELECT DISTINCT iteration || grp AS grp, least(lhs, rhs) AS a, greatest(lhs, rhs) AS b
    FROM pairs JOIN runs ON f >= s * n AND f > c * l AND n * f > l * r),
{COMMUNITIES_CTE}
SELECT x.grp[2:] AS cohort, x.node AS drug_a, y.node AS drug_b, count(*) AS n_present,
       count(k.a) AS n_linked, count(*) FILTER (x.part = y.part) AS n_together
FROM membership x
JOIN membership y ON y.grp = x.grp AND x.node < y.node
LEFT JOIN links k ON k.grp = x.grp AND k.a = x.node AND k.b = y.node
GROUP BY ALL HAVING n_together > 0"""


def clinic_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Return the community and degree of every drug in each clinic's rule network."""
    group_cols = ["clinic_id"]
    rules = mine_rules(
        Dataset(spark, folder).baskets("clinic_id"), CLINIC_THRESHOLDS, group_cols
    )
    degrees = compute_degrees(to_undirected_links(rules, group_cols), group_cols)
    nodes = network.build_clustered_nodes(rules, group_cols).join(
        degrees, [*group_cols, "id"]
    )
    return nodes.selectExpr("clinic_id", "label AS drug", "community", "degree")


CLINIC_COMMUNITIES_SQL = f"""WITH RECURSIVE
{CLINIC_COUNTS_CTE}, {rules_sql(0.01, 0.4, min_count=5)}, {COMMUNITIES_CTE}
SELECT grp AS clinic_id, node AS drug, community, count(*) AS degree
FROM placed_arcs GROUP BY ALL"""
