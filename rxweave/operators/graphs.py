"""Shared utilities for graph algorithms.

A `links` DataFrame is an edge list of undirected graphs keyed by `by`, with `low_id` < `high_id`.
Algorithms that accept `task_edges` ignore duplicate edges and count each graph's edges first.
Graphs within that limit are processed in parallel, each in a single task. Larger graphs use
distributed joins and aggregations.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest, least, lit

from rxweave.operators.groups import repartition_by_group, per_group, with_aggregates
from rxweave.runtime import cached, materialize

# One task can process a graph of this size in seconds, using a few hundred megabytes of memory.
MAX_TASK_EDGES = 500_000


def one_graph_by_default(
    operator: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Make a graph operator's `by` optional, treating the input as a single graph if omitted."""

    @wraps(operator)
    def wrapper(edges: DataFrame, by: Sequence[str] = (), **options) -> DataFrame:
        if by:
            return operator(edges, list(by), **options)
        single_graph = materialize(edges.withColumn("graph", lit(0)))
        return operator(single_graph, ["graph"], **options).drop("graph")

    return wrapper


def with_ordered_endpoints(edges: DataFrame) -> DataFrame:
    """Add `low_id` and `high_id` to directed edges, dropping self-loops and null endpoints."""
    return edges.filter("source_id <> target_id").selectExpr(
        "*",
        "least(source_id, target_id) AS low_id",
        "greatest(source_id, target_id) AS high_id",
    )


def to_undirected_links(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Convert directed edges to undirected ones, deduplicating repeated and reversed edges."""
    return with_ordered_endpoints(edges).select(*by, "low_id", "high_id").distinct()


def arcs(links: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Expand each undirected edge into two directed (`id`, `other`) rows."""
    return links.selectExpr(
        *keep_cols, "stack(2, low_id, high_id, high_id, low_id) AS (id, other)"
    )


def compute_degrees(links: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return arcs(links, by).groupBy(*by, "id").agg(expr("count(*) AS degree"))


def hint_shuffle_join(nodes: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a node table, regardless of its size on disk.

    Ids and counts compress so well that Spark would broadcast millions of rows. Broadcasts are
    collected on the driver, so an iterative algorithm would send it all nodes on every iteration.
    """
    return nodes.hint("merge")


def with_endpoint_values(
    links: DataFrame, nodes: DataFrame, column: str, by: Sequence[str]
) -> DataFrame:
    """Join a node column to both endpoints of each edge, as `low_<column>` and `high_<column>`."""
    for endpoint in ("low", "high"):
        endpoint_values = nodes.selectExpr(
            *by, f"id AS {endpoint}_id", f"{column} AS {endpoint}_{column}"
        )
        links = links.join(endpoint_values, [*by, f"{endpoint}_id"])
    return links


def contract_links(links: DataFrame, parts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Replace each endpoint with its node's `part`, dropping edges within the same part."""
    endpoint_cols = {
        "low_id": least("low_part", "high_part"),
        "high_id": greatest("low_part", "high_part"),
    }
    links_with_parts = with_endpoint_values(links, hint_shuffle_join(parts), "part", by)
    return links_with_parts.filter("low_part <> high_part").withColumns(endpoint_cols)


def remap_merged_parts(
    parts: DataFrame, merged_parts: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Remap each node's `part` using `merged_parts`, leaving unmatched parts unchanged."""
    part_mapping = merged_parts.selectExpr(*by, "id AS part", "part AS merged")
    return parts.join(
        hint_shuffle_join(part_mapping), [*by, "part"], "left"
    ).selectExpr(*by, "id", "coalesce(merged, part) AS part")


def relabel_parts_by_min_id(parts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Relabel each `part` with its minimum node id."""
    parts_with_min_id = with_aggregates(
        materialize(parts), [*by, "part"], least_id="min(id)"
    )
    return parts_with_min_id.selectExpr(*by, "id", "least_id AS part")


@contextmanager
def repeated_join(
    edges: DataFrame, keys: list[str], task_edges: int
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins node values to `edges`, which are shuffled once and cached.

    A hub's edges are salted into buckets of about `task_edges` rows, and its value is replicated
    to each bucket.
    """
    num_buckets = expr(f"ceil(count(*) / {task_edges}) AS lots")
    hubs = materialize(edges.groupBy(keys).agg(num_buckets).filter("lots > 1"))
    if hubs.isEmpty():
        with cached(
            edges.repartition(*keys).sortWithinPartitions(keys)
        ) as cached_edges:
            yield lambda node_values: cached_edges.join(
                hint_shuffle_join(node_values), keys
            )
        return

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return df.join(hubs, keys, "left").selectExpr(
            *df.columns, f"{salt_expr} AS lot"
        )

    salted_keys = [*keys, "lot"]
    salted_edges = add_salt(
        edges, f"pmod(xxhash64({', '.join(edges.columns)}), nvl(lots, 1))"
    )
    all_salts_expr = "explode(sequence(0, nvl(lots, 1) - 1))"
    with cached(
        salted_edges.repartition(*salted_keys).sortWithinPartitions(salted_keys)
    ) as cached_edges:
        yield lambda node_values: cached_edges.join(
            hint_shuffle_join(add_salt(node_values, all_salts_expr)), salted_keys
        ).drop("lot")


def split_by_size(
    edges: DataFrame, by: Sequence[str], task_edges: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the edges of graphs that fit in one task, and the distinct remaining edges or None.

    An initial row count avoids shuffling the edges and is usually enough. `edges` is read twice.
    """
    if edges.groupBy(*by).count().filter(f"count > {task_edges}").isEmpty():
        return edges, None
    distinct_edges = materialize(edges.distinct())
    flagged_edges = materialize(
        with_aggregates(distinct_edges, by, fits=f"count(*) <= {task_edges}")
    )
    small_graphs = flagged_edges.filter("fits").drop("fits")
    large_graphs = flagged_edges.filter("NOT fits").drop("fits")
    return small_graphs, None if large_graphs.isEmpty() else large_graphs


def apply_per_graph(
    edges: DataFrame, by: Sequence[str], func: Callable[[pa.Table], dict], schema: str
) -> DataFrame:
    """Apply `func` to each graph's distinct edges in one shuffle. Each graph must fit in a task."""
    return per_group(repartition_by_group(edges, by).distinct(), by, func, schema)


def reindex_endpoints(
    graph: pa.Table, source_col: str = "low_id", target_col: str = "high_id"
) -> tuple:
    """Return a graph's sorted node ids and both endpoint columns as indices into those ids."""
    endpoints = np.concatenate(
        [graph[source_col].to_numpy(), graph[target_col].to_numpy()]
    )
    ids, indices = np.unique(endpoints, return_inverse=True)
    return ids, indices[: graph.num_rows], indices[graph.num_rows :]
