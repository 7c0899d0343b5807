"""Test betweenness and closeness centrality against a brute-force reference implementation."""

import random
from collections import defaultdict

import numpy as np
import pytest
from rxweave.plans.archive import node_path_centrality
from tests.compare import assert_rows, run_sql

EDGE_SCHEMA = "low_id BIGINT, high_id BIGINT"


def compute_reference_centralities(
    edges: list[tuple[int, int]],
) -> list[tuple[int, float, float]]:
    """Compute each node's betweenness and harmonic closeness from adjacency matrix powers."""
    ids, endpoints = np.unique(edges, return_inverse=True)
    n, (low, high) = len(ids), endpoints.reshape(-1, 2).T
    adjacency = np.zeros((n, n))
    adjacency[low, high] = adjacency[high, low] = 1
    distances = np.full((n, n), np.nan)
    path_counts = np.eye(n)
    walks = np.eye(n)
    hops = 0
    while (walks := np.where(path_counts > 0, 0, walks @ adjacency)).any():
        hops += 1
        distances[walks > 0] = hops
        path_counts += walks
    centralities = []
    for node, (node_distances, node_path_counts) in enumerate(
        zip(distances, path_counts, strict=True)
    ):
        on_shortest_path = np.add.outer(node_distances, node_distances) == distances
        path_fractions = (
            np.outer(node_path_counts, node_path_counts)[on_shortest_path]
            / path_counts[on_shortest_path]
        )
        betweenness = path_fractions.sum() / max((n - 1) * (n - 2), 1)
        centralities.append(
            (
                int(ids[node]),
                float(betweenness),
                float(np.nansum(1 / node_distances) / (n - 1)),
            )
        )
    return centralities


def generate_hub_graph_edges(n_nodes: int, n_extra_edges: int) -> list[tuple[int, int]]:
    """Generate a tree with hub nodes, plus random edges that add alternative shortest paths."""
    rng = random.Random(n_nodes)
    tree = [(int(node * rng.random() ** 3), node) for node in range(1, n_nodes)]
    return tree + [
        tuple(sorted(rng.sample(range(n_nodes), 2))) for _ in range(n_extra_edges)
    ]


def test_centralities_match_reference_for_archived_networks(spark, odd_data):
    sql = "SELECT network_id, source_id, target_id FROM network_edges WHERE source_id <> target_id"
    networks = defaultdict(list)
    for network, *endpoints in run_sql(sql, odd_data)[1]:
        networks[network].append(endpoints)
    expected = [
        (name, *node)
        for name, edges in networks.items()
        for node in compute_reference_centralities(edges)
    ]
    assert_rows(node_path_centrality(spark, odd_data), expected)
