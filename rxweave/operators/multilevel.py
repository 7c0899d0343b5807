"""Multilevel (Louvain) community detection for graphs of any size (Blondel et al., 2008).

In each sweep, all nodes simultaneously select the neighbouring community with the highest
modularity gain. After a few sweeps, the communities are contracted into the nodes of the next
level. This repeats until no merge increases modularity.

Two rules prevent conflicts between simultaneous moves. First, communities are ordered by hash and
a sweep moves nodes in only one direction along that order, so two nodes never swap communities.
Second, among the nodes that select the same community, the first always moves, and the others move
only if their gain would stay positive if all of them moved.

A sweep runs as a few joins, or as identical steps on arrays once the graph fits in one task, so
the size threshold never affects the result.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from rxweave.operators.graphs import (
    MAX_TASK_EDGES,
    arcs,
    compute_degrees,
    reindex_endpoints,
    remap_merged_parts,
    contract_links,
    relabel_parts_by_min_id,
    one_graph_by_default,
    apply_per_graph,
    repeated_join,
    hint_shuffle_join,
    split_by_size,
    with_endpoint_values,
)
from rxweave.operators.groups import with_aggregates
from rxweave.runtime import materialize

# Each sweep orders communities by (id * multiplier) modulo a prime, breaking ties by id.
# Each multiplier is used for one descending and one ascending sweep.
_PRIME = 2**31 - 1
_SWEEPS = [
    (pow(48271, power, _PRIME), ascending)
    for power in (2, 3, 4)
    for ascending in (False, True)
]

_PART_SCHEMA = "id BIGINT, part BIGINT"


@one_graph_by_default
def multilevel_communities(
    links: DataFrame, by: Sequence[str], *, task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """Return each node `id` with its `community`, labelled by the minimum member id.

    Merging any two final communities cannot increase modularity, which is comparable to that of
    greedy merging. The result depends only on the graph.
    """
    small, large = split_by_size(links.select(*by, "low_id", "high_id"), by, task_edges)
    assignments = apply_per_graph(small, by, _cluster_simple_graph, _PART_SCHEMA)
    if large is not None:
        nodes = materialize(
            with_aggregates(compute_degrees(large, by), by, ends="sum(degree)")
        )
        clustered = _cluster_by_joins(
            large.selectExpr("*", "1L AS weight"), nodes, by, task_edges
        )
        assignments = assignments.unionByName(relabel_parts_by_min_id(clustered, by))
    return assignments.selectExpr(*by, "id", "part AS community")


def _cluster_by_joins(
    links: DataFrame, nodes: DataFrame, by: list[str], task_edges: int
) -> DataFrame:
    """Cluster the nodes of large graphs using joins, then recurse on the contracted graphs.

    `links` must have a `weight`. `nodes` must have a `degree` and `ends`, the original graph's
    total degree (twice its edge count), so gains at every level refer to the original modularity.
    """
    assignments = nodes.withColumn("part", col("id"))
    with repeated_join(
        arcs(links, [*by, "weight"]), ["other", *by], task_edges
    ) as join_neighbours:
        for sweep in _SWEEPS:
            candidates = join_neighbours(
                assignments.selectExpr(*by, "id AS other", "part AS option")
            )
            assignments = materialize(
                _sweep_by_joins(candidates, assignments, by, *sweep)
            )
    coarse_nodes = materialize(
        assignments.groupBy(*by, col("part").alias("id"), "ends").agg(
            expr("sum(degree) AS degree")
        )
    )
    coarse_links = (
        contract_links(links, assignments, by)
        .groupBy(*by, "low_id", "high_id")
        .agg(expr("sum(weight) AS weight"))
    )
    total_degrees = materialize(coarse_nodes.select(*by, "ends").distinct())
    coarse_links = materialize(
        with_endpoint_values(
            coarse_links, hint_shuffle_join(coarse_nodes), "degree", by
        ).join(total_degrees, by)
    )
    positive_gain_links = coarse_links.filter(
        "double(ends) * weight > double(low_degree) * high_degree"
    )
    unconverged = coarse_links.join(
        materialize(positive_gain_links.select(*by).distinct()), by, "left_semi"
    )

    small, large = split_by_size(unconverged, by, task_edges)
    merged = apply_per_graph(small, by, _cluster_coarse_graph, _PART_SCHEMA)
    if large is not None:
        active_nodes = materialize(
            coarse_nodes.join(
                hint_shuffle_join(compute_degrees(large, by)), [*by, "id"], "left_semi"
            )
        )
        merged = merged.unionByName(
            _cluster_by_joins(large, active_nodes, by, task_edges)
        )
    return remap_merged_parts(assignments, materialize(merged), by)


def _sweep_by_joins(
    candidates: DataFrame,
    assignments: DataFrame,
    by: list[str],
    multiplier: int,
    ascending: bool,
) -> DataFrame:
    candidate_weights = (
        candidates.select(*by, "id", "option", "weight")
        .unionByName(
            assignments.selectExpr(*by, "id", "part AS option", "0L AS weight")
        )
        .groupBy(*by, "id", "option")
        .agg(expr("sum(weight) AS weight"))
    )
    volumes = assignments.groupBy(*by, col("part").alias("option")).agg(
        expr("sum(degree) AS volume")
    )
    gain_expr = "double(ends) * weight - double(degree) * (volume - IF(option = part, degree, 0))"

    def hash_column(name: str) -> str:
        return f"pmod({name}, {_PRIME}) * {multiplier}L % {_PRIME}"

    comparison = ">" if ascending else "<"
    is_eligible = f"array({hash_column('choice')}, choice) {comparison} array({hash_column('part')}, part)"
    # With this join order, neither join feeds an aggregation on its own join key, so both can
    # split the skewed partitions caused by hubs.
    best_moves = materialize(
        candidate_weights.join(hint_shuffle_join(assignments), ["id", *by])
        .join(hint_shuffle_join(volumes.hint("rebalance")), ["option", *by])
        .groupBy("id", *by, "degree", "ends", "part")
        .agg(
            expr(
                f"max_by(option, struct({gain_expr}, option = part, option)) AS choice"
            ),
            expr(
                f"max({gain_expr}) - max({gain_expr}) FILTER (WHERE option = part) AS advantage"
            ),
        )
    )
    incoming_stats = (
        best_moves.filter(is_eligible)
        .groupBy(*by, "choice")
        .agg(
            expr("sum(degree) AS crowd"), expr(f"min({hash_column('id')}) AS foremost")
        )
    )
    is_accepted = f"{hash_column('id')} = foremost OR advantage > double(degree) * (crowd - degree)"
    return best_moves.join(
        hint_shuffle_join(incoming_stats.hint("rebalance")), ["choice", *by], "left"
    ).selectExpr(
        *by,
        "id",
        "degree",
        "ends",
        f"IF({is_eligible} AND ({is_accepted}), choice, part) AS part",
    )


def _cluster_simple_graph(graph: pa.Table) -> dict:
    ids, low, high = reindex_endpoints(graph)
    degree = np.bincount(np.concatenate([low, high])).astype(float)
    labels = _cluster_arrays(
        ids, low, high, np.ones(len(low)), degree, 2 * graph.num_rows
    )
    _, first_index, inverse = np.unique(labels, return_index=True, return_inverse=True)
    return {"id": ids, "part": ids[first_index[inverse]]}


def _cluster_coarse_graph(graph: pa.Table) -> dict:
    ids, low, high = reindex_endpoints(graph)
    degree = np.zeros(len(ids))
    degree[low], degree[high] = (
        graph["low_degree"].to_numpy(),
        graph["high_degree"].to_numpy(),
    )
    weight = graph["weight"].to_numpy().astype(float)
    total_degree = graph["ends"][0].as_py()
    return {
        "id": ids,
        "part": ids[_cluster_arrays(ids, low, high, weight, degree, total_degree)],
    }


def _cluster_arrays(
    ids: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    weight: np.ndarray,
    degree: np.ndarray,
    total_degree: int,
) -> np.ndarray:
    """Cluster a single graph in memory. NumPy version of `_cluster_by_joins`.

    Nodes and community labels are indices into the sorted `ids`.
    """
    labels = nodes = np.arange(len(ids))
    if not (total_degree * weight > degree[low] * degree[high]).any():
        return labels
    ids = ids.astype(np.int64)
    src = np.concatenate([low, high, nodes])
    dst = np.concatenate([high, low, nodes])
    arc_weights = np.concatenate([weight, weight, np.zeros(len(ids))])
    for multiplier, ascending in _SWEEPS:
        node, candidate, candidate_weight = _sum_weights_by_pair(
            src, labels[dst], arc_weights
        )
        is_current = candidate == labels[node]
        volume = np.bincount(labels, degree)[candidate] - is_current * degree[node]
        gain = total_degree * candidate_weight - degree[node] * volume
        best = np.lexsort((is_current, gain, node))[np.cumsum(np.bincount(node)) - 1]
        target = candidate[best]
        net_gain = gain[best] - gain[is_current]

        hashes = ids % _PRIME * multiplier % _PRIME
        sort_key = hashes * len(ids) + nodes
        is_eligible = (
            sort_key[target] > sort_key[labels]
            if ascending
            else sort_key[target] < sort_key[labels]
        )
        incoming_volume = np.bincount(target, degree * is_eligible)[target]
        min_hash = np.full(len(ids), _PRIME)
        np.minimum.at(min_hash, target[is_eligible], hashes[is_eligible])
        is_accepted = (hashes == min_hash[target]) | (
            net_gain > degree * (incoming_volume - degree)
        )
        labels = np.where(is_eligible & is_accepted, target, labels)

    unique_labels, coarse_node = np.unique(labels, return_inverse=True)
    is_external = coarse_node[low] != coarse_node[high]
    coarse_links = _sum_weights_by_pair(
        *np.sort(
            [coarse_node[low[is_external]], coarse_node[high[is_external]]], axis=0
        ),
        weight[is_external],
    )
    return unique_labels[
        _cluster_arrays(
            ids[unique_labels],
            *coarse_links,
            np.bincount(coarse_node, degree),
            total_degree,
        )[coarse_node]
    ]


def _sum_weights_by_pair(
    first: np.ndarray, second: np.ndarray, weight: np.ndarray
) -> tuple:
    """Return the sorted distinct pairs and the total weight of each."""
    pair_keys, inverse = np.unique(first << 32 | second, return_inverse=True)
    return *np.divmod(pair_keys, 1 << 32), np.bincount(inverse, weight)
