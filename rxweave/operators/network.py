"""Network construction from association rules, and community statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from rxweave.functions.fields import finite_or_null
from rxweave.functions.measures import percent
from rxweave.operators.baskets import members
from rxweave.operators.communities import (
    communities,
    label_communities,
    compute_internal_degrees,
    modularity,
)
from rxweave.operators.graphs import arcs, with_ordered_endpoints, to_undirected_links
from rxweave.operators.matching import matched_communities
from rxweave.operators.multilevel import multilevel_communities

COMMUNITY_METHODS = {
    "exact": communities,
    "rounds": matched_communities,
    "multilevel": multilevel_communities,
}


def attach_item_ids(
    rules: DataFrame, dictionary: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Look up each rule's `source_id` and `target_id` in `dictionary`, replacing existing ids."""
    sources = dictionary.selectExpr(*by, "item AS lhs", "item_id AS source_id")
    targets = dictionary.selectExpr(*by, "item AS rhs", "item_id AS target_id")
    rules_without_ids = rules.drop("source_id", "target_id")
    return rules_without_ids.join(sources, [*by, "lhs"]).join(targets, [*by, "rhs"])


def build_rule_edges(rules: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build one directed edge per rule."""
    return rules.withColumn("support_pct", percent("num_both")).selectExpr(
        *by,
        "source_id",
        "target_id",
        "lhs AS source_label",
        "rhs AS target_label",
        "num_both AS freq",
        "support_pct",
        "lift",
    )


def get_linked_pairs(rules: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return distinct pairs with a rule in either direction, `lhs` before `rhs` by code point."""
    return rules.selectExpr(
        *by, "least(lhs, rhs) AS lhs", "greatest(lhs, rhs) AS rhs"
    ).distinct()


def build_rule_nodes(rules: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build one node (`id`, `label`, `freq`, `support_pct`) per item on either side of a rule."""
    unpivot_expr = "stack(2, source_id, lhs, num_lhs, target_id, rhs, num_rhs) AS (id, label, freq)"
    return (
        rules.selectExpr(*by, unpivot_expr, "num_transactions")
        .distinct()
        .withColumn("support_pct", percent("freq"))
        .drop("num_transactions")
    )


def detect_drug_communities(
    edges: DataFrame, by: Sequence[str] = (), method: str = "exact"
) -> DataFrame:
    """Detect communities, labelled G0, G1, ..., treating `edges` as undirected and unweighted."""
    return label_communities(
        COMMUNITY_METHODS[method](with_ordered_endpoints(edges), by), by
    )


def build_clustered_nodes(rules: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build the nodes of the rule network with their `community` assignments."""
    return build_rule_nodes(rules, by).join(
        detect_drug_communities(rules, by), [*by, "id"]
    )


def to_undirected_edges(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Collapse edges to one per pair, with a `name`, maximum finite `lift` and `mutual` flag."""
    return (
        with_ordered_endpoints(edges)
        .groupBy(*by, "low_id", "high_id")
        .agg(
            expr("concat(low_id, '-', high_id) AS name"),
            F.max(finite_or_null("lift")).alias("lift"),
            expr("min(source_id) <> max(source_id) AS mutual"),
        )
    )


def summarize_networks(
    networks: DataFrame, nodes: DataFrame, edges: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add rule, node, edge and community counts and the modularity to a table of networks.

    A network without edges has zero counts and null modularity.
    """
    rule_counts = edges.groupBy(*by).agg(expr("count(*) AS n_rules"))
    node_counts = (
        nodes.groupBy(*by, "community")
        .count()
        .groupBy(*by)
        .agg(expr("sum(count) AS n_nodes"), expr("count(*) AS n_communities"))
    )
    scores = modularity(to_undirected_links(edges, by), nodes, by).drop("n_communities")
    count_cols = ["n_rules", "n_nodes", "n_edges", "n_communities"]
    return (
        networks.join(rule_counts, list(by), "left")
        .join(node_counts, list(by), "left")
        .join(scores, list(by), "left")
        .fillna(0, count_cols)
        .select(*networks.columns, *count_cols, "modularity")
    )


def summarize_communities(
    nodes: DataFrame, links: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return each community's `members`, internal and external edge counts, and `core_item`.

    The core item has the highest internal degree. Ties are broken by higher frequency, then by
    lower id.
    """
    return (
        compute_internal_degrees(links, nodes, by)
        .join(nodes.select(*by, "id", "label", "freq"), [*by, "id"])
        .groupBy(*by, "community")
        .agg(
            expr("sort_array(collect_list(label)) AS members"),
            expr("sum(inner_degree) DIV 2 AS n_inner"),
            expr("sum(degree - inner_degree) AS n_outer"),
            expr("max_by(label, struct(inner_degree, freq, -id)) AS core_item"),
        )
    )


def participation(
    nodes: DataFrame, links: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add each node's `degree`, neighbouring community count `n_communities` and `participation`.

    The participation coefficient is the probability that two randomly drawn neighbours belong to
    different communities (Guimerà and Amaral, 2005). It is 0 when all neighbours share one
    community and approaches 1 when they are spread across many.
    """
    neighbour_stats = (
        arcs(links, by)
        .join(nodes.selectExpr(*by, "id AS other", "community"), [*by, "other"])
        .groupBy(*by, "id", "community")
        .count()
        .groupBy(*by, "id")
        .agg(
            expr("sum(count) AS degree"),
            expr("count(*) AS n_communities"),
            expr("1 - sum(pow(count, 2)) / pow(sum(count), 2) AS participation"),
        )
    )
    return nodes.join(neighbour_stats, [*by, "id"])


def assign_communities(
    baskets: DataFrame, nodes: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Assign each basket to the `community` containing the most of its items.

    Ties are broken by the lowest community number.
    """
    item_communities = nodes.selectExpr(*by, "label AS item", "community_no")
    return (
        members(baskets)
        .join(item_communities, [*by, "item"], "left")
        .groupBy("tid", *by, "community_no")
        .agg(expr("count(community_no) AS matched"))
        .groupBy("tid", *by)
        .agg(
            expr(
                "'G' || max_by(community_no, struct(matched, -community_no)) AS community"
            ),
            expr("max(matched) AS n_matched"),
            expr("count(community_no) AS n_communities"),
        )
    )


def community_stability(
    nodes: DataFrame, rules: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count co-assignments across runs for item pairs that share a community in any `iteration`.

    `n_present`, `n_linked` and `n_together` count the runs in which both items are nodes, are
    adjacent and share a community, respectively. Nodes are frequent items, so the support
    threshold bounds their number.
    """
    community_keys = [*by, "iteration", "community"]
    pair_keys = [*by, "item_a", "item_b"]
    coassignment_counts = (
        nodes.selectExpr(*community_keys, "label AS item_a")
        .join(nodes.selectExpr(*community_keys, "label AS item_b"), community_keys)
        .filter("item_a < item_b")
        .groupBy(*pair_keys)
        .agg(expr("count(*) AS n_together"))
    )
    link_counts = (
        rules.selectExpr(
            *by, "iteration", "least(lhs, rhs) item_a", "greatest(lhs, rhs) item_b"
        )
        .groupBy(*pair_keys)
        .agg(expr("count(DISTINCT iteration) AS n_linked"))
    )
    item_runs = nodes.groupBy(*by, "label").agg(expr("collect_set(iteration) AS runs"))
    return (
        coassignment_counts.join(
            item_runs.toDF(*by, "item_a", "runs_a"), [*by, "item_a"]
        )
        .join(item_runs.toDF(*by, "item_b", "runs_b"), [*by, "item_b"])
        .join(link_counts, pair_keys, "left")
        .selectExpr(
            *pair_keys,
            "bigint(size(array_intersect(runs_a, runs_b))) AS n_present",
            "nvl(n_linked, 0) AS n_linked",
            "n_together",
        )
    )
