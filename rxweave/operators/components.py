"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rxweave.operators.graphs import (
    MAX_TASK_EDGES,
    arcs,
    reindex_endpoints,
    remap_merged_parts,
    contract_links,
    relabel_parts_by_min_id,
    one_graph_by_default,
    apply_per_graph,
    split_by_size,
)
from rxweave.runtime import materialize


@one_graph_by_default
def connected_components(
    links: DataFrame, by: Sequence[str], *, task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """Assign each node `id` to a `component`, labelled by the minimum reachable node id."""
    components = _find_components(
        links.select(*by, "low_id", "high_id"), by, task_edges
    )
    return components.selectExpr(*by, "id", "part AS component")


def _find_components(links: DataFrame, by: Sequence[str], task_edges: int) -> DataFrame:
    """Find components, recursively contracting large graphs until they fit in one task.

    Each node is labelled with the minimum hash among itself and its neighbours. Every iteration
    removes a constant fraction of the nodes, even on a long path. The hash is a permutation of the
    64-bit integers, so there are no collisions.
    """
    small_graphs, large_graphs = split_by_size(links, by, task_edges)
    local_components = apply_per_graph(
        small_graphs, by, _find_components_locally, "id BIGINT, part BIGINT"
    )
    if large_graphs is None:
        return local_components
    representatives = materialize(
        arcs(large_graphs, by)
        .groupBy(*by, "id")
        .agg(expr("least(xxhash64(id), min(xxhash64(other))) AS part"))
    )
    contracted_links = (
        contract_links(large_graphs, representatives, by)
        .select(*by, "low_id", "high_id")
        .distinct()
    )
    merged_parts = remap_merged_parts(
        representatives,
        _find_components(materialize(contracted_links), by, task_edges),
        by,
    )
    return local_components.unionByName(relabel_parts_by_min_id(merged_parts, by))


def _find_components_locally(graph: pa.Table) -> dict:
    ids, low, high = reindex_endpoints(graph)
    parent = np.arange(len(ids))
    while not np.array_equal(low_roots := parent[low], high_roots := parent[high]):
        np.minimum.at(
            parent, np.maximum(low_roots, high_roots), np.minimum(low_roots, high_roots)
        )
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
    return {"id": ids, "part": ids[parent]}
