"""Maximal clique enumeration for multiple graphs of any size or degree skew.

Each edge is oriented toward its higher-degree endpoint, which bounds the out-degree by sqrt(2m).
A clique is assigned to the member with outgoing edges to all other members. Each node's cliques
are found among its out-neighbours using Bron-Kerbosch with pivoting (Tomita et al., 2006).

A locally maximal clique may still be extendable by an in-neighbour. This happens exactly when it
equals another node's clique with that node removed, so an anti-join filters it out. No task has to
load a hub's full neighbourhood or an entire graph.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, expr

from rxweave.operators.graphs import compute_degrees
from rxweave.operators.groups import (
    repartition_by_group,
    salted_join,
    schema_with_group_keys,
)
from rxweave.runtime import materialize

_CLIQUES_PER_BATCH = 10_000


def find_maximal_cliques(
    links: DataFrame, by: Sequence[str] = (), weight_expr: str = "NULL"
) -> DataFrame:
    """Return each maximal clique of at least three nodes, with `members` sorted ascending.

    `min_weight` is the minimum non-null value of the SQL expression `weight_expr` over the
    clique's edges. Duplicate edges use their maximum weight.
    """
    max_weight = expr(f"max(double({weight_expr})) AS weight")
    links = materialize(links.groupBy(*by, "low_id", "high_id").agg(max_weight))
    neighbourhoods = _build_neighbourhoods(_build_oriented_adjacency(links, by), by)
    schema = schema_with_group_keys(
        links, by, "first BIGINT, members ARRAY<BIGINT>, min_weight DOUBLE"
    )
    local_cliques = materialize(
        neighbourhoods.mapInArrow(partial(_find_cliques_in_batches, by), schema)
    )
    subcliques = local_cliques.filter("size(members) > 3").selectExpr(
        *by, "array_remove(members, first) AS members"
    )
    return local_cliques.join(subcliques, [*by, "members"], "left_anti").drop("first")


def _build_oriented_adjacency(links: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each node's `degree` and `partners`, a map from out-neighbour to edge weight."""
    degrees = materialize(compute_degrees(links, by))
    for endpoint, opposite in (("low", "high"), ("high", "low")):
        endpoint_degrees = degrees.selectExpr(
            *by, f"id AS {endpoint}_id", f"degree AS {endpoint}_degree", "degree"
        )
        links = salted_join(
            links,
            endpoint_degrees,
            [*by, f"{endpoint}_id"],
            "degree",
            col(f"{opposite}_id"),
        )
    return materialize(
        links.selectExpr(
            *by,
            "IF(low_degree <= high_degree, low_id, high_id) AS id",
            "least(low_degree, high_degree) AS degree",
            "struct(IF(low_degree <= high_degree, high_id, low_id), weight) AS partner",
        )
        .groupBy("id", *by, "degree")
        .agg(expr("map_from_entries(collect_list(partner)) AS partners"))
    )


def _build_neighbourhoods(adjacency: DataFrame, by: Sequence[str]) -> DataFrame:
    """Group each node's triangles into `fans`: a second vertex `other` and its `thirds`."""
    neighbour_adjacency = adjacency.selectExpr(
        *by, "id AS other", "partners AS onward", "degree"
    )
    arcs = adjacency.filter("size(partners) > 1").selectExpr(
        *by, "id", "partners", "explode(map_keys(partners)) AS other"
    )
    # Store all edge weights with each triangle to avoid shuffling the adjacency maps again.
    fan_expr = """struct(other, partners[other] AS weight, thirds,
        transform(thirds, third -> partners[third]) AS own_weights,
        transform(thirds, third -> onward[third]) AS other_weights)"""
    fans = (
        salted_join(arcs, neighbour_adjacency, [*by, "other"], "degree", col("id"))
        .withColumn(
            "thirds", expr("array_intersect(map_keys(partners), map_keys(onward))")
        )
        .filter("size(thirds) > 0")
        .selectExpr(*by, "id", f"{fan_expr} AS fan")
    )
    fans_by_node = repartition_by_group(fans, ["id", *by]).groupBy("id", *by)
    return fans_by_node.agg(collect_list("fan").alias("fans"))


def _find_cliques_in_batches(
    by: Sequence[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes = zip(batch["id"].to_pylist(), batch["fans"], strict=True)
        cliques = (
            (
                row_index,
                sorted([node, *neighbours]),
                None if min_weight == math.inf else min_weight,
            )
            for row_index, (node, fans) in enumerate(nodes)
            for neighbours, min_weight in _find_node_cliques(fans.as_py())
        )
        for clique_batch in batched(cliques, _CLIQUES_PER_BATCH):
            row_indices, members, min_weights = zip(*clique_batch, strict=True)
            node_keys = batch.select(["id", *by]).take(pa.array(row_indices))
            columns = [
                pa.array(members, pa.list_(pa.int64())),
                pa.array(min_weights, pa.float64()),
            ]
            names = ["first", "members", "min_weight", *by]
            yield pa.record_batch(
                [node_keys["id"], *columns, *node_keys.columns[1:]], names
            )


def _find_node_cliques(fans: list[dict]) -> Iterator[tuple[list[int], float]]:
    """Yield the maximal cliques among a node's out-neighbours, with their minimum edge weight.

    The minimum includes the edges from the node itself to the clique's members.
    """
    root_weights, edge_weights = {}, {}
    for fan in fans:
        root_weights[fan["other"]] = fan["weight"]
        root_weights.update(zip(fan["thirds"], fan["own_weights"], strict=True))
    ids = list(root_weights)
    bit_index = {node: bit for bit, node in enumerate(ids)}
    adjacency = [0] * len(ids)
    for fan in fans:
        a = bit_index[fan["other"]]
        for b, weight in zip(
            map(bit_index.get, fan["thirds"]), fan["other_weights"], strict=True
        ):
            adjacency[a] |= 1 << b
            adjacency[b] |= 1 << a
            edge_weights[a, b] = edge_weights[b, a] = weight

    # Each entry is (current clique, minimum weight, candidate bitmask, excluded bitmask).
    stack = [([], math.inf, (1 << len(ids)) - 1, 0)]
    while stack:
        clique, min_weight, candidates, excluded = stack.pop()
        if not candidates | excluded:
            yield [ids[member] for member in clique], min_weight
            continue
        pivot = max(
            _bits(candidates | excluded),
            key=lambda node: (adjacency[node] & candidates).bit_count(),
        )
        for vertex in _bits(candidates & ~adjacency[pivot]):
            weights = [
                min_weight,
                root_weights[ids[vertex]],
                *(edge_weights[vertex, member] for member in clique),
            ]
            new_min_weight = min(weight for weight in weights if weight is not None)
            stack.append(
                (
                    [*clique, vertex],
                    new_min_weight,
                    candidates & adjacency[vertex],
                    excluded & adjacency[vertex],
                )
            )
            candidates, excluded = candidates ^ 1 << vertex, excluded | 1 << vertex


def _bits(mask: int) -> Iterator[int]:
    while mask:
        yield (highest_bit := mask.bit_length() - 1)
        mask ^= 1 << highest_bit
