"""Build shards stratified by source using proportional interleaving.

Each source's rows are shuffled and assigned evenly spaced positions between 0 and 1. Sorting by
position interleaves the sources proportionally, so equal-sized ranges form the shards and readers
see the corpus's source distribution from the first batch. Both sorts range-partition narrow rows,
so even a very large source is distributed across tasks. Only built-in Spark functions are used.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from rxweave.operators.groups import add_row_index, with_aggregates
from rxweave.runtime import materialize


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    *,
    source: str = "source",
    identity: Sequence[str] = ("doc_id", "text"),
    seed: int = 0,
) -> DataFrame:
    """Assign each row a zero-based `shard` and `slot` within it. Shard sizes differ by at most one row.

    The result depends only on the seed and the `source` and `identity` columns, any of which may
    be null. Null sources form their own group. Duplicate rows get separate slots, and position ties
    are broken by source. If there are fewer rows than shards, some shards are empty. Existing
    `shard` and `slot` columns are overwritten.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    keyed_docs = materialize(
        docs.drop("shard", "slot").select(
            struct("*").alias("row"),
            # Wrap the source in a struct to make the join key null-safe.
            struct(col(source).cast("string").alias("name")).alias("source"),
            xxhash64(lit(seed), *identity).alias("draw"),
            monotonically_increasing_id().alias("row_id"),
        )
    )
    n_rows = max(keyed_docs.count(), 1)
    shuffled = materialize(
        add_row_index(keyed_docs.drop("row"), ["source", "draw", "row_id"], "number")
    )
    with_source_stats = with_aggregates(
        shuffled, ["source"], first="min(number)", size="count(*)"
    )
    positions = with_source_stats.selectExpr(
        "row_id", "number", "(number - first + 0.5D) / size AS fraction"
    )
    assignments = (
        add_row_index(positions, ["fraction", "number"], "place")
        .selectExpr("row_id", "place", f"place * {n_shards} DIV {n_rows} AS shard")
        .withColumn(
            "slot", expr(f"place - (shard * {n_rows} + {n_shards - 1}) DIV {n_shards}")
        )
    )
    return keyed_docs.join(assignments, "row_id").select(
        "row.*", col("shard").cast("int"), "slot"
    )


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by shard. Reading files in name order yields slot order."""
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)
