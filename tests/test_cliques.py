"""Test maximal clique enumeration against a brute-force search of node subsets."""

import random
from itertools import combinations, product

import pytest

from rxweave.operators.cliques import find_maximal_cliques
from tests.compare import assert_rows
from tests.helpers import create_df

EDGE_SCHEMA = "graph INT, low_id BIGINT, high_id BIGINT, lift DOUBLE"


def find_maximal_cliques_brute_force(lift_by_edge: dict) -> list[tuple]:
    node_ids = sorted({node for edge in lift_by_edge for node in edge})
    subsets = (
        nodes
        for size in range(3, len(node_ids) + 1)
        for nodes in combinations(node_ids, size)
    )
    cliques = [
        nodes
        for nodes in subsets
        if all(pair in lift_by_edge for pair in combinations(nodes, 2))
    ]
    return [
        (
            nodes,
            min(
                filter(None, map(lift_by_edge.get, combinations(nodes, 2))),
                default=None,
            ),
        )
        for nodes in cliques
        if not any(set(nodes) < set(other) for other in cliques)
    ]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_random_graphs_match_brute_force(spark, broadcast_limit):
    session = spark.newSession()
    rng = random.Random(0)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    graphs = [
        {
            pair: rng.choice([None, 1 + rng.random()])
            for pair in combinations(range(-3, 7), 2)
            if rng.random() < graph_id / 59
        }
        for graph_id in range(60)
    ]
    edges = [
        (n, *pair, lift)
        for n, graph in enumerate(graphs)
        for pair, lift in graph.items()
    ]
    lower_lift_duplicates = [(*edge[:3], edge[3] and edge[3] - 1) for edge in edges]
    cliques_df = find_maximal_cliques(
        create_df(session, edges + lower_lift_duplicates, EDGE_SCHEMA),
        ["graph"],
        "lift",
    )
    assert_rows(
        cliques_df,
        [
            (n, *row)
            for n, graph in enumerate(graphs)
            for row in find_maximal_cliques_brute_force(graph)
        ],
    )


def test_handles_hubs_large_clique_and_exponentially_many_cliques(spark):
    hub_edges = [(-2, -1)] + [
        (hub, node) for hub in (-2, -1) for node in range(1000, 21_000)
    ]
    clique_edges = list(combinations(range(100, 180), 2))
    multipartite_edges = [
        (a, b) for a, b in combinations(range(27), 2) if a // 3 != b // 3
    ]
    edges_df = create_df(
        spark,
        hub_edges + clique_edges + multipartite_edges,
        "low_id BIGINT, high_id BIGINT",
    )
    expected = [(-2, -1, node) for node in range(1000, 21_000)] + [
        tuple(range(100, 180))
    ]
    expected += product(*(range(start, start + 3) for start in range(0, 27, 3)))
    assert_rows(
        find_maximal_cliques(edges_df), [(members, None) for members in expected]
    )


def test_empty_input_returns_no_cliques(spark):
    assert find_maximal_cliques(create_df(spark, [], EDGE_SCHEMA), ["graph"]).isEmpty()
