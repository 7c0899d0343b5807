"""Greedy modularity community detection (Clauset, Newman and Moore, 2004) and quality metrics.

Merges are sequential within a connected component but independent across components. If a
component is too large for one task, use the matching rounds in `rxweave.operators.matching` or the
local node moves in `rxweave.operators.multilevel`. The caller must choose, since these algorithms
produce different communities.
"""

import heapq
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import dense_rank, expr, grouping_id

from rxweave.operators.components import connected_components
from rxweave.operators.graphs import (
    reindex_endpoints,
    one_graph_by_default,
    apply_per_graph,
    split_by_size,
    with_endpoint_values,
)
from rxweave.operators.groups import with_aggregates
from rxweave.runtime import materialize

# Greedy merging is superlinear, so the split threshold is lower than for other algorithms.
MAX_TASK_EDGES = 100_000
# Large enough for a complete graph of 2,000 drugs.
MAX_COMPONENT_EDGES = 2_000_000


@one_graph_by_default
def communities(
    links: DataFrame,
    by: Sequence[str],
    *,
    task_edges: int = MAX_TASK_EDGES,
    component_edges: int = MAX_COMPONENT_EDGES,
) -> DataFrame:
    """Assign each node `id` to a `community`, labelled by its minimum node id.

    The result always matches repeatedly merging the two communities with the highest positive
    modularity gain, breaking ties by lowest id. Graphs with more than `task_edges` edges are
    processed per component, raising `ValueError` if a component exceeds `component_edges` edges.
    """
    schema = "id BIGINT, community BIGINT"
    small_graphs, large_graphs = split_by_size(
        links.select(*by, "low_id", "high_id"), by, task_edges
    )
    membership = apply_per_graph(small_graphs, by, _cluster_graph, schema)
    if large_graphs is not None:
        component_keys = [*by, "component"]
        components = connected_components(large_graphs, by).withColumnRenamed(
            "id", "low_id"
        )
        links_with_totals = with_aggregates(large_graphs, by, graph_edges="count(*)")
        component_links = materialize(
            links_with_totals.join(materialize(components), [*by, "low_id"])
        )
        if (
            oversized := component_links.groupBy(component_keys)
            .count()
            .filter(f"count > {component_edges}")
            .first()
        ):
            raise ValueError(f"too many edges to merge exactly: {oversized.asDict()}")
        membership = membership.unionByName(
            apply_per_graph(
                component_links, component_keys, _cluster_graph, schema
            ).drop("component")
        )
    return membership.select(*by, "id", "community")


def _cluster_graph(graph: pa.Table) -> dict:
    """Cluster a whole graph, or one component of a graph with `graph_edges` total edges."""
    ids, low, high = reindex_endpoints(graph)
    num_edges = (
        graph["graph_edges"][0].as_py()
        if "graph_edges" in graph.column_names
        else len(graph)
    )
    return {"id": ids, "community": ids[_merge_greedily(low, high, 2 * num_edges)]}


def _merge_greedily(low: np.ndarray, high: np.ndarray, total_degree: int) -> list[int]:
    """Return the minimum node index in each node's community, using zero-based indices.

    Gains are scaled to integers so ties are exact. A merge can only lower the gain of edges it
    does not modify, so their stale heap entries are updated lazily when popped.
    """
    volume = np.bincount(np.concatenate([low, high])).tolist()
    min_ids = list(range(len(volume)))
    neighbours = [{} for _ in volume]
    for a, b in zip(low.tolist(), high.tolist(), strict=True):
        neighbours[a][b] = neighbours[b][a] = 1

    def make_heap_entry(a: int, b: int) -> tuple:
        loss = volume[a] * volume[b] - total_degree * neighbours[a][b]
        if min_ids[a] > min_ids[b]:
            a, b = b, a
        return loss, min_ids[a], min_ids[b], a, b

    heap = sorted(map(make_heap_entry, low.tolist(), high.tolist()))
    merges = []
    while heap and heap[0][0] < 0:
        entry = heapq.heappop(heap)
        target, source = entry[3:]
        if source not in neighbours[target]:
            continue
        if (updated_entry := make_heap_entry(target, source)) != entry:
            heapq.heappush(heap, updated_entry)
            continue
        if len(neighbours[target]) < len(neighbours[source]):
            target, source = source, target
        merges.append((target, source))
        volume[target] += volume[source]
        min_ids[target] = entry[1]
        source_neighbours, neighbours[source] = neighbours[source], {}
        for neighbour, edge_count in source_neighbours.items():
            del neighbours[neighbour][source]
            if neighbour != target:
                merged_count = neighbours[target].get(neighbour, 0) + edge_count
                neighbours[target][neighbour] = neighbours[neighbour][target] = (
                    merged_count
                )
                heapq.heappush(heap, make_heap_entry(target, neighbour))
    for target, source in reversed(merges):
        min_ids[source] = min_ids[target]
    return min_ids


def label_communities(membership: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Label drug network communities G0, G1, ... by minimum node id and add `community_no`."""
    community_index = (
        dense_rank().over(Window.partitionBy(*by).orderBy("community")) - 1
    )
    indexed = membership.withColumn("community_no", community_index)
    return indexed.withColumn("community", expr("concat('G', community_no)"))


def compute_internal_degrees(
    links: DataFrame, membership: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return each linked node's `community`, `degree` and intra-community `inner_degree`.

    Edges to nodes missing from `membership` are dropped. A null community is its own group.
    """
    endpoints_expr = (
        "stack(2, low_id, low_community, high_id, high_community) AS (id, community)"
    )
    return (
        with_endpoint_values(links, membership, "community", by)
        .selectExpr(*by, endpoints_expr, "low_community <=> high_community AS inside")
        .groupBy(*by, "id", "community")
        .agg(expr("count(*) AS degree"), expr("count_if(inside) AS inner_degree"))
    )


def modularity(
    links: DataFrame, membership: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each graph's `modularity`, `n_edges` and `n_communities` with an incident edge."""
    modularity_expr = (
        "sum(inner_ends) / sum(ends) - sum(double(ends) * ends) / pow(sum(ends), 2)"
    )
    return (
        with_endpoint_values(links, membership, "community", by)
        .selectExpr(
            *by,
            "stack(2, low_community, high_community) AS community",
            "low_community <=> high_community AS inside",
        )
        .groupBy(*by, "community")
        .agg(expr("count(*) AS ends"), expr("count_if(inside) AS inner_ends"))
        .groupBy(*by)
        .agg(
            expr("sum(ends) DIV 2 AS n_edges"),
            expr("count(*) AS n_communities"),
            expr(f"{modularity_expr} AS modularity"),
        )
    )


def compute_adjusted_rand(
    nodes: DataFrame, first_col: str, second_col: str, by: Sequence[str]
) -> DataFrame:
    """Compute the `adjusted_rand` index of two node clusterings: 1 if identical, 0 at chance level.

    Agreeing node pairs are counted from cluster sizes rather than enumerated.
    """
    expected_expr = "in_first * in_second / in_all"
    ari_expr = f"try_divide(in_both - {expected_expr}, (in_first + in_second) / 2 - {expected_expr})"
    grouping_sets = {
        "in_both": [first_col, second_col],
        "in_first": [first_col],
        "in_second": [second_col],
        "in_all": [],
    }
    return (
        nodes.groupingSets(
            [[*by, *columns] for columns in grouping_sets.values()],
            *by,
            first_col,
            second_col,
        )
        .agg(
            grouping_id().alias("level"), expr("count(*) / 2 * (count(*) - 1) AS pairs")
        )
        .groupBy(*by)
        .pivot("level", list(range(len(grouping_sets))))
        .sum("pairs")
        .toDF(*by, *grouping_sets)
        .selectExpr(*by, f"IF(in_all = 0, 1D, nvl({ari_expr}, 1D)) AS adjusted_rand")
    )
