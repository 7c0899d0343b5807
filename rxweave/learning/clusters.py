"""Identify treatment patterns by k-means clustering of baskets as binary vectors.

Centroids are stored as a table of (group, cluster, item) means, so all groups are fitted in the
same passes over the baskets, regardless of the number of groups and items.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from rxweave.operators.baskets import item_counts, members
from rxweave.operators.groups import get_top_n_per_group
from rxweave.runtime import cached, materialize

# Means are compared as fixed-point integers, so identical baskets always get the same centroid.
_FIXED_POINT_SCALE = 2**30


def cluster_baskets(
    baskets: DataFrame, group_cols: Sequence[str], k: int, tolerance: float = 0.01
) -> tuple[DataFrame, DataFrame]:
    """Run k-means per group and return the basket assignments and the centroids.

    Each assignment has a `cluster_no` and the squared `distance` to its centroid. A centroid has
    one row per item in the cluster, with the item's `mean` and the cluster's `size`.
    A group converges when an iteration reduces its cost by no more than the fraction `tolerance`,
    so its clusters are the same as if it were fitted separately.
    """
    group_cols = list(group_cols)
    with cached(baskets):
        active_centroids, active_baskets = (
            _compute_centroids(
                _initialize_clusters(baskets, group_cols, k), group_cols
            ),
            baskets,
        )
        converged_centroids = active_centroids.limit(0)
        while True:
            new_centroids = _compute_centroids(
                _assign_clusters(active_baskets, active_centroids, group_cols, k),
                group_cols,
            )
            costs = _compute_costs(active_centroids, group_cols, "before").join(
                _compute_costs(new_centroids, group_cols, "after"), group_cols
            )
            active_groups = materialize(
                costs.filter(f"before - after > {tolerance} * before")
            )
            converged_centroids = converged_centroids.unionByName(
                active_centroids.join(active_groups, group_cols, "left_anti")
            )
            if active_groups.isEmpty():
                break
            active_centroids, active_baskets = (
                df.join(active_groups, group_cols, "left_semi")
                for df in (new_centroids, baskets)
            )
        assignments = _assign_clusters(baskets, converged_centroids, group_cols, k)
        centroids = _compute_centroids(assignments, group_cols)
        return (
            materialize(_with_distances(assignments, centroids, group_cols)),
            centroids,
        )


def _initialize_clusters(
    baskets: DataFrame, group_cols: Sequence[str], k: int
) -> DataFrame:
    """Seed a cluster from each of the k - 1 most frequent items.

    Each basket is assigned to its least frequent seed item, or to cluster 0 if it has none.
    """
    seed_items = get_top_n_per_group(
        item_counts(baskets, group_cols), group_cols, [desc("freq"), "item"], k - 1
    )
    return (
        members(baskets)
        .join(materialize(seed_items), [*group_cols, "item"], "left")
        .groupBy("tid", *group_cols)
        .agg(expr("nvl(max(place), 0) AS cluster_no"))
        .join(baskets, ["tid", *group_cols])
    )


def _compute_centroids(assignments: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    cluster_keys = [*group_cols, "cluster_no"]
    counts = materialize(
        assignments.selectExpr(
            *cluster_keys, "explode(array_append(items, NULL)) AS item"
        )
        .groupBy(*cluster_keys, "item")
        .count()
    )
    sizes = counts.filter("item IS NULL").selectExpr(*cluster_keys, "count AS size")
    cluster_items = counts.filter("item IS NOT NULL").join(sizes, cluster_keys)
    return cluster_items.selectExpr(
        *cluster_keys, "size", "item", "count / size AS mean"
    )


def _compute_costs(
    centroids: DataFrame, group_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Compute each group's sum of squared distances; for binary vectors, the centroids suffice."""
    return centroids.groupBy(*group_cols).agg(
        expr(f"sum(size * mean * (1 - mean)) AS {output_col}")
    )


def _assign_clusters(
    baskets: DataFrame, centroids: DataFrame, group_cols: Sequence[str], k: int
) -> DataFrame:
    """Assign each basket x to the nearest centroid c by minimizing |c|^2 - 2 x.c."""

    def build_cluster_sums(value_col: str, prefix: str) -> list:
        scaled = f"bigint({_FIXED_POINT_SCALE} * {value_col})"
        return [
            expr(f"sum(IF(cluster_no = {c}, {scaled}, NULL)) AS {prefix}{c}")
            for c in range(k)
        ]

    weights = materialize(
        centroids.groupBy(*group_cols, "item").agg(
            *build_cluster_sums("mean", "weight")
        )
    )
    norms = weights.groupBy(*group_cols).agg(
        *(
            expr(f"sum(weight{c} * weight{c} DIV {_FIXED_POINT_SCALE}) AS norm{c}")
            for c in range(k)
        )
    )
    scores = f"array({', '.join(f'norm{c} - 2 * nvl(dot{c}, 0)' for c in range(k))})"
    return (
        members(baskets)
        .join(weights, [*group_cols, "item"])
        .groupBy("tid", *group_cols)
        .agg(*(expr(f"sum(weight{c}) AS dot{c}") for c in range(k)))
        .join(norms, list(group_cols))
        .selectExpr("tid", *group_cols, f"{scores} AS scores")
        .withColumn(
            "cluster_no", expr("int(array_position(scores, array_min(scores)) - 1)")
        )
        .drop("scores")
        .join(baskets, ["tid", *group_cols])
    )


def _with_distances(
    assignments: DataFrame, centroids: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    cluster_keys = [*group_cols, "cluster_no"]
    centroids = materialize(centroids)
    norms = centroids.groupBy(*cluster_keys).agg(expr("sum(mean * mean) AS norm"))
    return (
        members(assignments)
        .join(centroids, [*cluster_keys, "item"])
        .groupBy("tid", *cluster_keys)
        .agg(expr("count(*) AS n_items"), expr("sum(1 - 2 * mean) AS own"))
        .join(norms, cluster_keys)
        .selectExpr(
            *cluster_keys, "tid", "n_items", "greatest(own + norm, 0D) AS distance"
        )
    )
