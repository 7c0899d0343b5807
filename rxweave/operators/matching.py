"""Parallel greedy modularity merging, for components too large to merge sequentially.

In each round, every community selects the neighbour with the highest modularity gain. All mutual
matches are merged simultaneously and the graph is contracted. Ties are broken by an edge hash, so
a long chain is matched along its whole length instead of from one end.

Matching alone would merge only one neighbour into a hub per round. Much lower-volume communities
that select a matched hub therefore join the same merge as followers. They are sampled by hash, at
a rate at which each can expect to retain half of its gain.

A round runs as a few joins, or as identical steps on arrays once the contracted graph fits in one
task, so the size threshold never affects the result.
"""

from collections.abc import Sequence
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, lit

from rxweave.operators.components import connected_components
from rxweave.operators.graphs import (
    MAX_TASK_EDGES,
    compute_degrees,
    reindex_endpoints,
    one_graph_by_default,
    apply_per_graph,
    split_by_size,
)
from rxweave.operators.groups import salted_join, with_aggregates
from rxweave.runtime import materialize

# Minimum ratio of a hub's volume to a follower's volume.
_HUB_RATIO = 8
# Hashes are re-randomized in each round by multiplication modulo a prime.
_PRIME = 2**31 - 1
_GENERATOR = 48271

_MERGE_SCHEMA = "id BIGINT, merged_into BIGINT, merge_round INT"
_ENDPOINT_HASH_EXPRS = [
    f"pmod(xxhash64({end}_id), {_PRIME}) AS {end}_draw" for end in ("low", "high")
]


@one_graph_by_default
def matched_communities(
    links: DataFrame, by: Sequence[str], *, task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """Return each node `id` with its `community` (minimum member id) and merge tree position.

    A node represents its community until it is `merged_into` another node's community in
    `merge_round` (1-based). Both columns are null for the root of each final community. Ignoring
    the merges after a given round yields the finer communities of that round.

    Merging any two final communities cannot increase modularity. The result depends only on the
    graph.
    """
    merges = materialize(
        _compute_merges(links.select(*by, "low_id", "high_id"), by, task_edges)
    )
    merge_tree = merges.selectExpr(
        *by, "least(id, merged_into) AS low_id", "greatest(id, merged_into) AS high_id"
    )
    # A singleton always has a positive gain with some neighbour, so the tree covers every node.
    nodes = connected_components(merge_tree, by).withColumnRenamed(
        "component", "community"
    )
    return nodes.join(merges, [*by, "id"], "left")


def _compute_merges(links: DataFrame, by: list[str], task_edges: int) -> DataFrame:
    small, large = split_by_size(links, by, task_edges)
    results = [
        apply_per_graph(
            small.selectExpr("*", *_ENDPOINT_HASH_EXPRS),
            by,
            partial(_compute_merges_locally, 1),
            _MERGE_SCHEMA,
        )
    ]
    if large is None:
        return results[0]
    nodes = with_aggregates(
        materialize(compute_degrees(large, by)), by, ends="sum(degree)"
    )
    nodes = nodes.withColumnRenamed("degree", "volume")
    links = large.selectExpr("*", "1L weight")
    for round_no in count(1):
        nodes = materialize(nodes)
        enriched = _with_endpoint_columns(
            links, nodes, ["volume", "ends"], by
        ).selectExpr("*", *_ENDPOINT_HASH_EXPRS)
        enriched = materialize(
            enriched.withColumnRenamed("low_ends", "ends").drop("high_ends")
        )
        edge_counts = materialize(enriched.groupBy(by).count())
        if not (small_groups := edge_counts.filter(f"count <= {task_edges}")).isEmpty():
            small = enriched.join(small_groups, by, "left_semi")
            results.append(
                apply_per_graph(
                    small, by, partial(_compute_merges_locally, round_no), _MERGE_SCHEMA
                )
            )
            enriched = materialize(enriched.join(small_groups, by, "left_anti"))
        if (
            enriched.isEmpty()
            or (merges := _match_by_joins(enriched, by, round_no)).isEmpty()
        ):
            return reduce(DataFrame.unionByName, results)
        results.append(merges)
        assignments = nodes.join(merges, [*by, "id"], "left")
        assignments = materialize(
            assignments.selectExpr(*nodes.columns, "nvl(merged_into, id) AS part")
        )
        nodes = assignments.groupBy(*by, col("part").alias("id"), "ends")
        nodes = nodes.agg(F.sum("volume").alias("volume"))
        links = _contract_weighted_links(
            enriched.select(links.columns), assignments, by
        )


def _with_endpoint_columns(
    links: DataFrame, nodes: DataFrame, columns: list[str], by: list[str]
) -> DataFrame:
    """Join `columns` of materialized `nodes` onto both endpoints, salting to handle hub skew."""
    for end, other_end in (("low", "high"), ("high", "low")):
        aliased_cols = (f"{name} AS {end}_{name}" for name in ("id", *columns))
        endpoints = nodes.selectExpr(*by, *aliased_cols, "volume")
        links = salted_join(
            links, endpoints, [*by, f"{end}_id"], "volume", col(f"{other_end}_id")
        )
    return links


def _contract_weighted_links(
    links: DataFrame, nodes: DataFrame, by: list[str]
) -> DataFrame:
    """Contract the graph by each node's `part`, summing the weights of parallel edges."""
    part_cols = "low_part", "high_part"
    return (
        _with_endpoint_columns(links, nodes, ["part"], by)
        .filter("low_part <> high_part")
        .groupBy(
            *by,
            least(*part_cols).alias("low_id"),
            greatest(*part_cols).alias("high_id"),
        )
        .agg(F.sum("weight").alias("weight"))
    )


def _hash_multiplier(round_no: int) -> int:
    return pow(_GENERATOR, round_no + 1, _PRIME)


def _match_by_joins(links: DataFrame, by: list[str], round_no: int) -> DataFrame:
    """Compute one round of merges using distributed joins."""
    gain_expr = "double(ends) * weight - double(low_volume) * high_volume AS gain"
    both_directions = """stack(2, low_id, low_volume, low_draw, high_id, high_volume,
        high_id, high_volume, high_draw, low_id, low_volume) AS (id, volume, draw, pick, target)"""
    best_neighbours = materialize(
        links.selectExpr(*by, gain_expr, "low_draw ^ high_draw AS tie", both_directions)
        .filter("gain > 0")
        .groupBy("id", *by, "volume", "draw")
        .agg(expr("max(struct(gain, tie, pick, target)) AS best"))
        .select("id", *by, "volume", "draw", "best.*")
    )
    pair_cols = least("id", "pick").alias("merged_into"), greatest("id", "pick").alias(
        "id"
    )
    mutual_pairs = (
        best_neighbours.groupBy(*by, *pair_cols)
        .count()
        .filter("count = 2")
        .drop("count")
    )
    follower_candidates = best_neighbours.filter(f"{_HUB_RATIO} * volume <= target")
    hubs = follower_candidates.groupBy(*by, "pick").agg(F.sum("volume").alias("crowd"))
    matched = mutual_pairs.selectExpr(
        *by, "merged_into", "stack(2, id, merged_into) AS pick"
    )
    hubs = materialize(
        hubs.join(matched, [*by, "pick"]).withColumn("weight", col("crowd"))
    )
    sample_expr = f"(draw * {_hash_multiplier(round_no)} % {_PRIME} / {_PRIME})"
    followers = (
        salted_join(follower_candidates, hubs, [*by, "pick"], "weight", col("id"))
        .filter(f"{sample_expr} * crowd * volume * 2 <= gain AND id <> merged_into")
        .select(mutual_pairs.columns)
    )
    return materialize(
        mutual_pairs.union(followers)
        .distinct()
        .withColumn("merge_round", lit(round_no))
    )


def _compute_merges_locally(first_turn: int, graph: pa.Table) -> dict:
    """Compute in memory all merges of a simple graph, or those remaining for a contracted one."""
    ids, low, high = reindex_endpoints(graph)

    def get_node_values(name: str) -> np.ndarray:
        values = np.zeros(len(ids), np.int64)
        values[low], values[high] = graph[f"low_{name}"], graph[f"high_{name}"]
        return values

    if "weight" in graph.column_names:
        weight = graph["weight"].to_numpy()
        volume = get_node_values("volume")
        total_degree = graph["ends"][0].as_py()
    else:
        weight = np.ones(len(low))
        volume = np.bincount(np.r_[low, high])
        total_degree = 2 * len(low)
    hashes = get_node_values("draw")
    volume = volume.astype(float)
    merges = [np.zeros((3, 0), np.int64)]
    for round_no in count(first_turn):
        gain = float(total_degree) * weight - volume[low] * volume[high]
        if not (has_gain := gain > 0).any():
            break
        labels = _match_arrays(
            low[has_gain], high[has_gain], gain[has_gain], volume, hashes, round_no
        )
        merged_nodes = np.flatnonzero(labels != np.arange(len(ids)))
        merges.append(
            [
                ids[merged_nodes],
                ids[labels[merged_nodes]],
                np.full(len(merged_nodes), round_no),
            ]
        )
        volume = np.bincount(labels, volume, len(ids))
        low, high = np.minimum(labels[low], labels[high]), np.maximum(
            labels[low], labels[high]
        )
        is_external = low != high
        edge_keys, inverse = np.unique(
            (low << 32 | high)[is_external], return_inverse=True
        )
        (low, high), weight = np.divmod(edge_keys, 1 << 32), np.bincount(
            inverse, weight[is_external]
        )
    return dict(
        zip(
            ("id", "merged_into", "merge_round"), np.concatenate(merges, 1), strict=True
        )
    )


def _match_arrays(
    low: np.ndarray,
    high: np.ndarray,
    gain: np.ndarray,
    volume: np.ndarray,
    hashes: np.ndarray,
    round_no: int,
) -> np.ndarray:
    """Return each node's merge target, or itself if none. NumPy version of `_match_by_joins`."""
    node = np.r_[low, high]
    neighbour = np.r_[high, low]
    gain = np.r_[gain, gain]
    order = np.lexsort((neighbour, hashes[node] ^ hashes[neighbour], gain, node))
    best = order[np.diff(node[order], append=-1) != 0]
    node = node[best]
    target = neighbour[best]
    gain = gain[best]
    target_of = np.full(len(volume), -1)
    labels = np.arange(len(volume))
    target_of[node] = target
    is_mutual = target_of[target] == node
    labels[node[is_mutual]] = np.minimum(node, target)[is_mutual]

    is_candidate = _HUB_RATIO * volume[node] <= volume[target]
    incoming_volume = np.bincount(target, volume[node] * is_candidate)[target]
    sample = hashes[node] * _hash_multiplier(round_no) % _PRIME / _PRIME
    is_follower = (
        is_candidate
        & (target_of[target_of[target]] == target)
        & (sample * incoming_volume * volume[node] * 2 <= gain)
    )
    labels[node[is_follower]] = labels[target[is_follower]]
    return labels
