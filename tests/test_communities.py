"""Test community detection against known results, brute force and graphs too large for one task."""

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rxweave.operators.communities import communities, modularity, compute_adjusted_rand
from rxweave.operators.components import connected_components
from rxweave.operators.graphs import to_undirected_links
from rxweave.operators.matching import matched_communities
from rxweave.operators.multilevel import multilevel_communities
from rxweave.plans.archive import (
    NETWORK_KEY,
    community_merge_tree,
    large_network_communities,
)
from rxweave.sources.tables import read_table
from tests.compare import assert_rows, collect_sorted_rows
from tests.helpers import create_df

EDGE_SCHEMA = "graph STRING, low_id BIGINT, high_id BIGINT"

# Co-prescription networks for skin diseases: (edges, expected communities, expected modularity).
KNOWN_NETWORKS = {
    "atopic dermatitis": (
        "14-36 14-61 16-66 36-39 36-61 36-74 36-83 45-53 45-94 47-98 59-66 62-98 76-102 98-100",
        "45 53 94, 14 36 39 61 74 83, 76 102, 16 59 66, 47 62 98 100",
        0.724490,
    ),
    "urticaria, pair support": (
        """10-35 11-35 11-57 12-35 12-42 14-61 20-105 25-35 27-106 33-82 34-57 35-37 35-57 35-66
        35-76 35-78 35-81 35-82 35-93 35-111 35-112 42-48 42-87 53-61 69-95 90-93""",
        """69 95, 10 25 35 37 66 76 78 81 111 112, 11 34 57, 27 106, 33 82, 12 42 48 87, 20 105,
        90 93, 14 53 61""",
        0.563609,
    ),
    "acne": (
        "0-1 2-3 4-5 6-7 6-9 6-10 7-8 7-9 7-10 11-12 13-14 15-16 15-19 15-22 17-18 20-21",
        "0 1, 2 3, 4 5, 6 7 8 9 10, 11 12, 13 14, 15 16 19 22, 17 18, 20 21",
        0.796875,
    ),
    "eczema": (
        "0-1 0-2 0-3 2-3 2-4 3-4 5-6 5-7 5-15 7-8 7-15 9-10 11-12 13-14 13-16",
        "0 1 2 3 4, 5 6 7 8 15, 9 10, 11 12, 13 14 16",
        0.702222,
    ),
    "urticaria, antecedent support": (
        """0-1 1-2 2-3 2-4 2-5 2-6 2-7 2-8 2-19 2-22 2-23 2-24 2-27 2-28 2-31 2-32 2-34 2-35 2-37
        2-38 2-42 2-43 2-44 8-9 8-44 10-11 10-12 10-14 11-12 11-13 11-14 15-16 17-18 17-43 18-19
        19-33 20-21 25-26 25-31 25-36 25-41 29-30 39-40""",
        """0 1, 2 3 4 5 6 7 22 23 24 27 28 32 34 35 37 38 42, 8 9 44, 10 11 12 13 14, 15 16,
        17 18 19 33 43, 20 21, 25 26 31 36 41, 29 30, 39 40""",
        0.613034,
    ),
}


def compute_modularity_gains(edges: list[tuple], labels: dict) -> dict:
    """Return the modularity gain, times 2m², of merging each pair of adjacent communities."""
    volume = Counter(labels[node] for edge in edges for node in edge)
    cut_sizes = Counter(
        tuple(sorted((labels[a], labels[b])))
        for a, b in edges
        if labels[a] != labels[b]
    )
    return {
        (p, q): 2 * len(edges) * n - volume[p] * volume[q]
        for (p, q), n in cut_sizes.items()
    }


def detect_communities_brute_force(edges: list[tuple]) -> dict:
    labels = {node: node for edge in edges for node in edge}
    while candidates := [
        (-gain, pair)
        for pair, gain in compute_modularity_gains(edges, labels).items()
        if gain > 0
    ]:
        target, source = min(candidates)[1]
        labels = {
            node: target if label == source else label for node, label in labels.items()
        }
    return labels


def test_known_networks_match_expected_communities(spark):
    edges = [
        (name, *map(int, edge.split("-")))
        for name, (edge_list, _, _) in KNOWN_NETWORKS.items()
        for edge in edge_list.split()
    ]
    edges_df = create_df(spark, edges, EDGE_SCHEMA)
    communities_df = communities(edges_df, ["graph"])
    assert collect_sorted_rows(communities_df) == sorted(
        (name, int(node), int(group.split()[0]))
        for name, (_, groups, _) in KNOWN_NETWORKS.items()
        for group in groups.split(",")
        for node in group.split()
    )
    scores = dict(
        collect_sorted_rows(
            modularity(edges_df, communities_df, ["graph"]), "graph", "modularity"
        )
    )
    expected_scores = {name: score for name, (_, _, score) in KNOWN_NETWORKS.items()}
    assert scores == pytest.approx(expected_scores, abs=1e-6)


_EDGE_STRATEGY = (
    st.frozensets(st.integers(-5, 20), min_size=2, max_size=2).map(sorted).map(tuple)
)


@settings(max_examples=6, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(_EDGE_STRATEGY, min_size=1, max_size=40, unique=True),
        min_size=5,
        max_size=20,
    )
)
def test_small_graphs_match_brute_force(spark, graphs):
    edges_df = create_df(
        spark,
        [(str(i), *edge) for i, g in enumerate(graphs) for edge in g],
        EDGE_SCHEMA,
    )
    expected = [
        (str(i), *assignment)
        for i, graph in enumerate(graphs)
        for assignment in detect_communities_brute_force(graph).items()
    ]
    assert collect_sorted_rows(communities(edges_df, ["graph"])) == sorted(expected)


def load_archived_graphs(spark, data_dir: str) -> tuple:
    edges_df = to_undirected_links(
        read_table(spark, data_dir, "network_edges"), NETWORK_KEY
    )
    graphs = {}
    for network, *edge in edges_df.collect():
        graphs.setdefault(network, []).append(edge)
    return edges_df, graphs


def test_archived_networks_match_brute_force(spark, medium_data):
    edges_df, graphs = load_archived_graphs(spark, medium_data)
    expected = {
        network: detect_communities_brute_force(edges)
        for network, edges in graphs.items()
    }
    assert_rows(
        communities(edges_df, NETWORK_KEY),
        [
            (network, *assignment)
            for network, labels in expected.items()
            for assignment in labels.items()
        ],
    )


def test_multilevel_modularity_is_comparable_to_greedy_on_archived_networks(
    spark, datasets, tmp_path
):
    edges_df, graphs = load_archived_graphs(spark, f"{datasets}/sf0.1")
    communities_df = large_network_communities(
        spark, f"{datasets}/sf0.1", str(tmp_path)
    )
    labels_by_network = {}
    for network, node, community in communities_df.collect():
        labels_by_network.setdefault(network, {})[node] = community
    components = {
        row[:2]: row[2] for row in connected_components(edges_df, NETWORK_KEY).collect()
    }
    assert components.keys() == {
        (network, node)
        for network in labels_by_network
        for node in labels_by_network[network]
    }
    greedy_scores = modularity(
        edges_df, communities(edges_df, NETWORK_KEY), NETWORK_KEY
    )
    greedy_scores = dict(collect_sorted_rows(greedy_scores, "network_id", "modularity"))

    report = spark.read.parquet(f"{tmp_path}/report").collect()
    assert len(report) == len(graphs)
    for network, n_edges, n_communities, score in report:
        labels = labels_by_network[network]
        assert n_communities == len(set(labels.values()))
        assert all(
            label <= node and labels[label] == label for node, label in labels.items()
        )
        assert all(
            components[network, node] == components[network, labels[node]]
            for node in labels
        )
        assert (
            max(compute_modularity_gains(graphs[network], labels).values(), default=0)
            <= 0
        )
        assert score >= greedy_scores[network] - (0.05 if n_edges >= 1000 else 0.1)


def test_merge_tree_is_consistent_and_modularity_is_comparable_to_greedy(
    spark, datasets
):
    edges_df, graphs = load_archived_graphs(spark, f"{datasets}/sf0.1")
    merge_tree_df = community_merge_tree(spark, f"{datasets}/sf0.1").withColumnRenamed(
        "node_id", "id"
    )
    trees = {}
    for node in merge_tree_df.collect():
        trees.setdefault(node.network_id, {})[node.id] = node
    greedy_scores = modularity(
        edges_df, communities(edges_df, NETWORK_KEY), NETWORK_KEY
    )
    greedy_scores = dict(collect_sorted_rows(greedy_scores, "network_id", "modularity"))
    scores = dict(
        collect_sorted_rows(
            modularity(edges_df, merge_tree_df, NETWORK_KEY), "network_id", "modularity"
        )
    )
    assert sum(scores.values()) > sum(greedy_scores.values()) - 0.005 * len(graphs)
    for network, edges in graphs.items():
        tree = trees[network]
        labels = {node.id: node.community for node in tree.values()}
        assert max(compute_modularity_gains(edges, labels).values(), default=0) <= 0
        assert scores[network] >= greedy_scores[network] - (
            0.05 if len(edges) >= 100 else 0.1
        )
        roots = [node.community for node in tree.values() if node.merged_into is None]
        assert sorted(roots) == sorted(set(labels.values()))
        for node in tree.values():
            parent = tree.get(node.merged_into, node)
            assert parent.community == node.community <= node.id
            assert parent.merge_round is None or parent.merge_round > node.merge_round


def test_chains_and_hubs_converge_in_few_rounds(spark):
    chain = [("chain", node, node + 1) for node in range(20_000)]
    star = [("star", 0, leaf) for leaf in range(1, 20_000)]
    bipartite = [("twins", hub, leaf) for hub in (0, 1) for leaf in range(2, 20_000)]
    communities_df = matched_communities(
        create_df(spark, chain + star + bipartite, EDGE_SCHEMA), ["graph"]
    )
    assert all(
        max_round < 50
        for _, max_round in collect_sorted_rows(
            communities_df.groupBy("graph").max("merge_round")
        )
    )
    assert collect_sorted_rows(
        communities_df.filter("graph = 'star'").select("community").distinct()
    ) == [(0,)]


@pytest.fixture(scope="module")
def tangled(spark):
    """Build a graph with planted clusters, noise edges, a hub, a long chain and an isolated edge."""
    rng = random.Random(1)
    clusters = [
        (a, a // 20 * 20 + rng.randrange(20)) for a in range(400) for _ in range(3)
    ]
    noise = [(rng.randrange(400), rng.randrange(400)) for _ in range(100)]
    hub = [(0, node) for node in range(1, 500, 3)]
    chain = [(node, node + 1) for node in range(2**62, 2**62 + 100)]
    pairs = {
        tuple(sorted(pair)) for pair in clusters + noise + hub + chain + [(-2, -1)]
    }
    return create_df(
        spark, [(a, b) for a, b in pairs if a != b], "low_id BIGINT, high_id BIGINT"
    )


@pytest.mark.parametrize(
    "method", [communities, matched_communities, multilevel_communities]
)
def test_results_are_independent_of_task_edge_limit(tangled, method):
    assert collect_sorted_rows(
        method(tangled.repartition(3), task_edges=150)
    ) == collect_sorted_rows(method(tangled))


def test_raises_when_component_exceeds_edge_limit(tangled):
    with pytest.raises(ValueError, match="too many edges"):
        communities(tangled, task_edges=150, component_edges=150)


def test_adjusted_rand_is_one_for_relabeled_and_negative_for_orthogonal_clusterings(
    spark,
):
    clusterings = {
        "renamed": ("aabb", "yyxx"),
        "crossed": ("aabb", "xyxy"),
        "single": ("a", "x"),
    }
    nodes = [
        (name, *pair)
        for name, labels in clusterings.items()
        for pair in zip(*labels, strict=True)
    ]
    labels_df = create_df(spark, nodes, "g STRING, p STRING, q STRING")
    adjusted_rand_df = compute_adjusted_rand(labels_df, "p", "q", ["g"])
    assert_rows(adjusted_rand_df, [("renamed", 1), ("crossed", -0.5), ("single", 1)])
