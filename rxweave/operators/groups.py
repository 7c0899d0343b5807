"""Grouped DataFrame operations that stay parallel under data skew."""

import uuid
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    try_divide,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rxweave.runtime import can_broadcast, materialize, get_parallelism

_BINS_PER_DOUBLING = 4096
_BUCKETS_PER_TASK = 4


def with_group_values(
    df: DataFrame, group_values: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add the columns of `group_values`, which has one row per group (one row if `by` is empty)."""
    if by:
        return df.join(group_values, list(by))
    return df.withColumns(
        {name: group_values.select(name).scalar() for name in group_values.columns}
    )


def with_aggregates(df: DataFrame, by: Sequence[str], **aggregates: str) -> DataFrame:
    """Add per-group SQL aggregates to each row, keeping skewed groups spread across tasks.

    A window would shuffle each group to one task, as would a join with an unmaterialized aggregate.
    A materialized aggregate is broadcast in the initial plan if it is small, and otherwise lets
    adaptive query execution (AQE) split skewed partitions. `df` is read twice.
    """
    agg_exprs = [
        expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()
    ]
    return with_group_values(df, materialize(df.groupBy(*by).agg(*agg_exprs)), by)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    weight_col: str,
    salt_source: Column,
    how: str = "inner",
) -> DataFrame:
    """Join `df` to a materialized `lookup` table, salting hot keys to spread them across tasks.

    `weight_col` estimates how many rows each `lookup` row matches and is dropped from the result.
    Unless `lookup` is small enough to broadcast, keys that exceed one bucket's share of the total
    weight are salted: their rows are bucketed by the hash of `salt_source`, and their lookup rows
    are replicated to each bucket. There are four buckets per shuffle partition and fewer hot keys
    than buckets, so the hot keys are safe to broadcast.
    If `join_keys` is empty, `lookup` must be a single row.
    """
    if not join_keys:
        return with_group_values(df, lookup.drop(weight_col), join_keys)
    if can_broadcast(lookup):
        return df.join(lookup.drop(weight_col), list(join_keys), how)
    key_hash_col, num_buckets_col, salt_col = (
        f"{name}_{uuid.uuid4().hex}" for name in ("key", "lots", "lot")
    )
    key_weights = lookup.groupBy(xxhash64(*join_keys).alias(key_hash_col)).agg(
        F.sum(weight_col).alias("load")
    )
    weight_share = try_divide("load", lookup.agg(F.sum(weight_col)).scalar())
    required_buckets = ceil(
        weight_share * _BUCKETS_PER_TASK * get_parallelism(df.sparkSession)
    ).alias(num_buckets_col)
    hot_keys = broadcast(
        materialize(
            key_weights.select(key_hash_col, required_buckets).where(
                col(num_buckets_col) > 1
            )
        )
    )
    num_buckets = coalesce(num_buckets_col, lit(1))

    def add_salt(input_df: DataFrame, salt_expr: Column) -> DataFrame:
        joined = input_df.join(
            hot_keys, xxhash64(*join_keys) == col(key_hash_col), "left"
        )
        return joined.withColumn(salt_col, salt_expr).drop(
            key_hash_col, num_buckets_col
        )

    replicated_lookup = add_salt(
        lookup.drop(weight_col), explode(sequence(lit(0), num_buckets - 1))
    )
    return (
        add_salt(df, pmod(xxhash64(salt_source), num_buckets))
        .join(replicated_lookup, [*join_keys, salt_col], how)
        .drop(salt_col)
    )


def cross_join_groups(df: DataFrame, groups: DataFrame, by: Sequence[str]) -> DataFrame:
    """Cross join `df` with `groups` so that reports can show missing combinations as zero."""
    indexed_groups = materialize(add_row_index(groups, by, "group_no"))
    exploded = df.selectExpr(
        "*", f"explode(sequence(0L, {indexed_groups.count() - 1})) AS group_no"
    )
    return exploded.join(indexed_groups, "group_no").drop("group_no")


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `order_by` per key; nulls sort lowest and NaN highest."""
    value_cols = [name for name in df.columns if name not in keys]
    latest_row = max_by(struct(*value_cols), struct(*order_by)).alias("winner")
    return (
        df.groupBy(*keys).agg(latest_row).select(*keys, "winner.*").select(df.columns)
    )


def get_top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence, top_n: int
) -> DataFrame:
    """Return the first `top_n` rows of each group, with a one-based rank in `place`.

    Spark applies the limit in every task before the shuffle, so group size does not matter.
    """
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("place", rank).where(f"place <= {top_n}")


def add_row_index(df: DataFrame, keys: Sequence[str], index_col: str) -> DataFrame:
    """Add a zero-based row index ordered by unique `keys`, avoiding a single-partition sort."""
    partitioned = materialize(
        df.repartitionByRange(*keys).withColumn("part", spark_partition_id())
    )
    offsets = (
        partitioned.groupBy("part")
        .count()
        .selectExpr("part", "sum(count) OVER (ORDER BY part) - count AS rows_before")
    )
    local_row_number = row_number().over(Window.partitionBy("part").orderBy(*keys))
    row_index = (col("rows_before") + local_row_number - 1).alias(index_col)
    return partitioned.join(offsets, "part").select(*df.columns, row_index)


def compute_lower_median(histogram: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's exact lower `median` of positive `value`s with frequency `weight`.

    Finds the narrow logarithmic bin containing the median, then searches within that bin, so no
    task sorts all the values of a group.
    """

    def find_median_row(df: DataFrame, order_by: str) -> DataFrame:
        cumulative_weight = F.sum("weight").over(
            Window.partitionBy(*by).orderBy(order_by)
        )
        position = col("position") - cumulative_weight + col("weight")
        return df.withColumn("position", position).where(
            "position BETWEEN 1 AND weight"
        )

    binned_values = histogram.where("value IS NOT NULL").withColumn(
        "band", expr(f"floor(log2(value) * {_BINS_PER_DOUBLING})")
    )
    bin_weights = binned_values.groupBy(*by, "band").agg(
        F.sum("weight").alias("weight")
    )
    median_position = shiftright(F.sum("weight").over(Window.partitionBy(*by)) + 1, 1)
    median_bin = find_median_row(
        bin_weights.withColumn("position", median_position), "band"
    ).drop("weight")
    return find_median_row(
        binned_values.join(median_bin, [*by, "band"]), "value"
    ).selectExpr(*by, "value AS median")


def append_group_keys(
    source: pa.Table, by: Sequence[str], result: pa.Table
) -> pa.Table:
    """Append the group key columns of `source`, which must contain a single group, to `result`."""
    first_row_indices = np.zeros(result.num_rows, dtype=np.int64)
    for name in by:
        result = result.append_column(name, source[name].take(first_row_indices))
    return result


def schema_with_group_keys(df: DataFrame, by: Sequence[str], schema: str) -> StructType:
    """Append the group key fields to `schema`, matching the output of `append_group_keys`."""
    return StructType([*StructType.fromDDL(schema), *(df.schema[name] for name in by)])


def repartition_by_group(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Repartition by group, using an explicit partition count to prevent AQE coalescing."""
    return df.repartition(get_parallelism(df.sparkSession), *by)


def per_group(
    df: DataFrame, by: Sequence[str], func: Callable[[pa.Table], dict], schema: str
) -> DataFrame:
    """Apply `func`, which returns the columns of `schema`, to each group.

    The caller must check that each group fits in a single task.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(table: pa.Table) -> pa.Table:
        return append_group_keys(table, by, pa.table(func(table), schema=arrow_schema))

    return df.groupBy(*by).applyInArrow(apply, schema_with_group_keys(df, by, schema))


def per_cogroup(
    df: DataFrame,
    other_df: DataFrame,
    by: Sequence[str],
    func: Callable[[pa.Table, pa.Table], dict],
    schema: str,
) -> DataFrame:
    """Like `per_group`, but cogrouped with `other_df`, whose groups must all exist in `df`."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(table: pa.Table, other_table: pa.Table) -> pa.Table:
        return append_group_keys(
            table, by, pa.table(func(table, other_table), schema=arrow_schema)
        )

    cogrouped = df.groupBy(*by).cogroup(other_df.groupBy(*by))
    return cogrouped.applyInArrow(apply, schema_with_group_keys(df, by, schema))
