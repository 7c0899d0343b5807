"""Node centrality measures: PageRank, k-core numbers and triangle counts."""

import heapq
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, least

from rxweave.operators.components import connected_components
from rxweave.operators.graphs import (
    MAX_TASK_EDGES,
    compute_degrees,
    reindex_endpoints,
    one_graph_by_default,
    with_ordered_endpoints,
    apply_per_graph,
    repeated_join,
    hint_shuffle_join,
    split_by_size,
    with_endpoint_values,
)
from rxweave.operators.groups import with_aggregates
from rxweave.runtime import materialize


@one_graph_by_default
def page_rank(
    edges: DataFrame,
    by: Sequence[str],
    *,
    steps: int = 20,
    damping: float = 0.85,
    task_edges: int = MAX_TASK_EDGES,
) -> DataFrame:
    """Return each node's PageRank `score` after `steps` iterations, `in_degree` and `out_degree`.

    Edges run from `source_id` to `target_id`; duplicates and self-loops are ignored. A dangling
    node (no outgoing edges) distributes its score over all nodes, so a graph's scores sum to 1.
    """

    def rank_graph(graph: pa.Table) -> dict:
        ids, source, target = reindex_endpoints(graph, "source_id", "target_id")
        n = len(ids)
        out_degree = np.bincount(source, minlength=n)
        score = np.full(n, 1 / n)
        source_out_degree = out_degree[source]
        is_dangling = out_degree == 0
        for _ in range(steps):
            inflow = np.bincount(target, score[source] / source_out_degree, n)
            score = (1 - damping) / n + damping * (
                inflow + score[is_dangling].sum() / n
            )
        in_degree = np.bincount(target, minlength=n)
        return {
            "id": ids,
            "score": score,
            "in_degree": in_degree,
            "out_degree": out_degree,
        }

    valid_edges = with_ordered_endpoints(edges).select(*by, "source_id", "target_id")
    small_graphs, large_graphs = split_by_size(valid_edges, by, task_edges)
    schema = "id BIGINT, score DOUBLE, in_degree BIGINT, out_degree BIGINT"
    ranks = apply_per_graph(small_graphs, by, rank_graph, schema)
    if large_graphs is None:
        return ranks
    return ranks.unionByName(
        _pagerank_by_joins(large_graphs, by, steps, damping, task_edges)
    )


def _pagerank_by_joins(
    edges: DataFrame, by: list[str], steps: int, damping: float, task_edges: int
) -> DataFrame:
    nodes = (
        edges.selectExpr(
            *by, "stack(2, source_id, true, target_id, false) AS (id, leaving)"
        )
        .groupBy(*by, "id")
        .agg(
            expr("count_if(NOT leaving) AS in_degree"),
            expr("count_if(leaving) AS out_degree"),
        )
    )
    nodes = materialize(with_aggregates(nodes, by, n="count(*)"))
    scores = nodes.selectExpr("*", "1 / n AS score")
    update_expr = (
        f"(1 - {damping}D) / n + {damping}D * (nvl(inflow, 0) + nvl(stranded, 0) / n)"
    )
    with repeated_join(edges, ["source_id", *by], task_edges) as join_edges:
        for _ in range(steps):
            contributions = scores.filter("out_degree > 0").selectExpr(
                *by, "id AS source_id", "score / out_degree AS share"
            )
            # Dangling node scores are summed under a null id, so one table holds the iteration.
            dangling_scores = scores.filter("out_degree = 0").selectExpr(
                *by, "score AS share"
            )
            inflows = materialize(
                join_edges(contributions)
                .unionByName(dangling_scores, allowMissingColumns=True)
                .groupBy(*by, col("target_id").alias("id"))
                .agg(expr("sum(share) AS inflow"))
            )
            dangling_mass = inflows.filter("id IS NULL").selectExpr(
                *by, "inflow AS stranded"
            )
            with_inflows = nodes.join(
                hint_shuffle_join(inflows), ["id", *by], "left"
            ).join(dangling_mass, by, "left")
            scores = with_inflows.selectExpr(*nodes.columns, f"{update_expr} AS score")
    return scores.drop("n")


@one_graph_by_default
def core_numbers(
    links: DataFrame, by: Sequence[str], *, task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """Compute each node's `degree` and `core_number`.

    The core number is the largest k for which the node is in a subgraph of minimum degree k.
    """
    small_graphs, large_graphs = split_by_size(
        links.select(*by, "low_id", "high_id"), by, task_edges
    )
    cores = apply_per_graph(
        small_graphs,
        by,
        _compute_cores_locally,
        "id BIGINT, degree BIGINT, core_number BIGINT",
    )
    return (
        cores
        if large_graphs is None
        else cores.unionByName(_compute_cores_by_joins(large_graphs, by, task_edges))
    )


def _compute_cores_locally(graph: pa.Table) -> dict:
    """Compute core numbers by repeatedly removing the node with the lowest remaining degree."""
    ids, low, high = reindex_endpoints(graph)
    adjacency = [[] for _ in ids]
    for u, v in zip(low.tolist(), high.tolist(), strict=True):
        adjacency[u].append(v)
        adjacency[v].append(u)
    degree = [len(neighbours) for neighbours in adjacency]
    core = degree.copy()
    heap = sorted((node_degree, node) for node, node_degree in enumerate(degree))
    while heap:
        k, node = heapq.heappop(heap)
        if k == core[node]:
            for neighbour in adjacency[node]:
                if core[neighbour] > k:
                    core[neighbour] -= 1
                    heapq.heappush(heap, (core[neighbour], neighbour))
    return {"id": ids, "degree": degree, "core_number": core}


def _compute_cores_by_joins(
    links: DataFrame, by: list[str], task_edges: int
) -> DataFrame:
    """Lower each node's upper bound to the h-index of its neighbours' bounds until convergence.

    This is the method of Montresor, De Pellegrini and Miorandi (2013). An update would propagate
    along a chain one node per iteration, so the nodes of a chain, which have the same core number,
    share a bound. After the first iteration, a node is recomputed only when a neighbour's bound
    has decreased.
    """
    nodes = materialize(compute_degrees(links, by))
    chain_nodes = hint_shuffle_join(nodes.filter("degree <= 2"))
    chain_links = materialize(with_endpoint_values(links, chain_nodes, "degree", by))
    chains = connected_components(chain_links, by, task_edges=task_edges)
    nodes = materialize(
        nodes.join(hint_shuffle_join(chains), [*by, "id"], "left").selectExpr(
            *by, "id", "degree", "coalesce(component, id) AS unit"
        )
    )
    symmetrize_expr = """stack(2, low_id, low_unit, high_unit, high_id, high_unit, low_unit)
        AS (id, unit, other)"""
    unit_links = with_endpoint_values(links, hint_shuffle_join(nodes), "unit", by)
    adjacency = materialize(unit_links.selectExpr(*by, symmetrize_expr))
    cumulative_count = F.sum("count").over(
        Window.partitionBy("id", *by).orderBy(desc("bound"))
    )

    bounds = materialize(nodes.groupBy(*by, "unit").agg(expr("min(degree) AS bound")))
    active_units = bounds
    with repeated_join(adjacency, ["unit", *by], task_edges) as join_neighbours:
        while True:
            candidate_bounds = (
                join_neighbours(active_units.select(*by, "unit"))
                .join(
                    hint_shuffle_join(bounds).selectExpr(*by, "unit AS other", "bound"),
                    ["other", *by],
                )
                .groupBy(*by, "id", "unit", "bound")
                .count()
                .withColumn("reach", least("bound", cumulative_count))
                .groupBy(*by, "id", "unit")
                .agg(expr("max(reach) AS h_index"))
                .unionByName(
                    bounds.select(*by, "unit", "bound"), allowMissingColumns=True
                )
            )
            bounds = materialize(
                candidate_bounds.groupBy(*by, "unit").agg(
                    expr("least(min(h_index), min(bound)) AS bound"),
                    expr("min(h_index) < min(bound) AS fell"),
                )
            )
            if (decreased := bounds.filter("fell")).isEmpty():
                break
            active_units = (
                join_neighbours(decreased).selectExpr(*by, "other AS unit").distinct()
            )
    cores = nodes.join(hint_shuffle_join(bounds), [*by, "unit"])
    return cores.selectExpr(*by, "id", "degree", "bound AS core_number")


def count_triangles(links: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each node's `degree`, `triangles` and `clustering` coefficient (null for degree 1).

    Each edge is oriented towards its higher-degree endpoint. This caps every out-degree at
    sqrt(2m), even for hubs, and each triangle is found once, as a common out-neighbour of an
    edge's endpoints.
    """
    links = materialize(links.select(*by, "low_id", "high_id"))
    nodes = materialize(compute_degrees(links, by))
    adjacency = materialize(
        with_endpoint_values(links, nodes, "degree", by)
        .selectExpr(
            *by,
            "IF(low_degree <= high_degree, low_id, high_id) AS id",
            "IF(low_degree <= high_degree, high_id, low_id) AS other",
        )
        .groupBy("id", *by)
        .agg(expr("collect_list(other) AS partners"))
    )
    second_hop = adjacency.selectExpr(*by, "id AS other", "partners AS onward")
    triangle_counts = (
        adjacency.selectExpr("*", "explode(partners) AS other")
        .join(second_hop, [*by, "other"])
        .selectExpr(
            *by, "id", "other", "explode(array_intersect(partners, onward)) AS third"
        )
        .selectExpr(*by, "stack(3, id, other, third) AS id")
        .groupBy(*by, "id")
        .count()
    )
    return nodes.join(triangle_counts, [*by, "id"], "left").selectExpr(
        *by,
        "id",
        "degree",
        "nvl(count, 0) AS triangles",
        "try_divide(2D * nvl(count, 0), double(degree) * (degree - 1)) AS clustering",
    )
