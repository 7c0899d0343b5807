"""Test that join-based graph algorithms match their single-task implementations."""

import random
from itertools import combinations

import pytest

from rxweave.operators.centrality import core_numbers, page_rank, count_triangles
from rxweave.operators.components import connected_components
from rxweave.operators.graphs import to_undirected_links, split_by_size
from rxweave.operators.multilevel import multilevel_communities
from rxweave.runtime import materialize
from tests.compare import (
    assert_rows,
    get_broadcast_join_keys,
    collect_sorted_rows,
    stored_steps,
)
from tests.helpers import create_df

GRAPH_KEYS = ["graph"]
EDGES_PER_TASK = 30


@pytest.fixture(scope="module")
def edges(spark):
    """Build a large graph (clique, hub, long tail and disconnected ring) and a tiny graph."""
    rng = random.Random(1)
    clique = list(combinations(range(6), 2))
    hub = [(leaf, 6) for leaf in range(100, 200)] + [(6, 0)]
    mesh = [(rng.randrange(100, 130), rng.randrange(100, 130)) for _ in range(60)]
    tail = [(0, 1000), *((node, node + 1) for node in range(1000, 1300))]
    ring = [(-1 - i, -1 - (i + 1) % 40) for i in range(40)]
    large_graph = [("large", *edge) for edge in clique + hub + mesh + tail + ring]
    tiny_graph = [("tiny", 0, 1), ("tiny", 1, 0), ("tiny", 2, 2), ("tiny", 3, None)]
    return create_df(
        spark,
        large_graph + tiny_graph,
        "graph STRING, source_id BIGINT, target_id BIGINT",
    )


def test_split_by_size_separates_graphs_over_task_limit(edges):
    small_df, large_df = split_by_size(edges, GRAPH_KEYS, EDGES_PER_TASK)
    assert set(collect_sorted_rows(small_df, "graph")) == {("tiny",)}
    assert set(collect_sorted_rows(large_df, "graph")) == {("large",)}
    assert split_by_size(edges, GRAPH_KEYS, 10_000)[1] is None


def test_distributed_components_match_single_task(edges):
    actual = collect_sorted_rows(
        connected_components(
            to_undirected_links(edges, GRAPH_KEYS),
            GRAPH_KEYS,
            task_edges=EDGES_PER_TASK,
        )
    )
    assert actual == collect_sorted_rows(
        connected_components(to_undirected_links(edges, GRAPH_KEYS), GRAPH_KEYS)
    )
    assert all(component == (-40 if node < 0 else 0) for _, node, component in actual)


def test_distributed_core_numbers_match_single_task(edges):
    undirected_df = to_undirected_links(edges, GRAPH_KEYS)
    columns = ["id", "graph", "degree", "core_number"]
    actual = collect_sorted_rows(
        core_numbers(undirected_df, GRAPH_KEYS, task_edges=EDGES_PER_TASK), *columns
    )
    assert actual == collect_sorted_rows(
        core_numbers(undirected_df, GRAPH_KEYS), *columns
    )
    core_by_node = {
        node: core_number for node, graph, _, core_number in actual if graph == "large"
    }
    assert (core_by_node[0], core_by_node[1000], core_by_node[-1]) == (5, 1, 2)


def test_core_bounds_are_never_broadcast(edges):
    with stored_steps() as steps:
        undirected_df = to_undirected_links(edges, GRAPH_KEYS).filter(
            "high_id BETWEEN 0 AND 6"
        )
        materialize(core_numbers(undirected_df, GRAPH_KEYS, task_edges=10))
    # Only the hub list is broadcast; within a graph, its only join key is `unit`.
    assert set().union(*get_broadcast_join_keys(steps)) <= {"graph", "unit"}


def test_distributed_page_rank_matches_single_task(edges):
    scores_df = page_rank(edges, GRAPH_KEYS, steps=4, task_edges=EDGES_PER_TASK)
    assert_rows(scores_df, page_rank(edges, GRAPH_KEYS, steps=4).collect())
    assert_rows(scores_df.groupBy("graph").sum("score"), [("large", 1), ("tiny", 1)])


def test_page_rank_scores_are_never_broadcast(edges):
    with stored_steps() as steps:
        materialize(page_rank(edges, GRAPH_KEYS, steps=2, task_edges=EDGES_PER_TASK))
    # Only the hub list is broadcast; within a graph, its only join key is `source_id`.
    assert set().union(*get_broadcast_join_keys(steps)) <= {"graph", "source_id"}


def test_community_assignments_are_never_broadcast(edges):
    with stored_steps() as steps:
        ring_df = to_undirected_links(edges, GRAPH_KEYS).filter("high_id < 0")
        multilevel_communities(ring_df, GRAPH_KEYS, task_edges=EDGES_PER_TASK)
    # Only the hub list is broadcast; within a graph, its only join key is the neighbor (`other`).
    assert set().union(*get_broadcast_join_keys(steps)) <= {"graph", "other"}


def test_counts_triangles_in_wheel_graph(spark):
    spokes = [(0, node) for node in range(1, 2001)]
    rim = [(1, 2000), *((node, node + 1) for node in range(1, 2000))]
    triangles_df = count_triangles(
        create_df(spark, spokes + rim, "low_id BIGINT, high_id BIGINT")
    )
    assert set(collect_sorted_rows(triangles_df, "degree", "triangles")) == {
        (2000, 2000),
        (3, 2),
    }
