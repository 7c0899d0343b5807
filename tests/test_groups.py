"""Tests for group-level operators and basket encodings."""

import random
import statistics

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from rxweave.operators.baskets import build_item_dictionary
from rxweave.operators.groups import (
    cross_join_groups,
    salted_join,
    get_latest_per_key,
    compute_lower_median,
    add_row_index,
    with_aggregates,
)
from rxweave.operators.vectors import (
    pack_bit_vectors,
    build_incidence_matrix,
    rename_columns_regex,
)
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.helpers import create_df, make_transactions_df


def test_get_latest_per_key_preserves_nulls(spark):
    versions = [("a", 1, "old"), ("a", 2, None), ("b", None, "only")]
    df = create_df(spark, versions, "k STRING, n INT, v STRING")
    assert collect_sorted_rows(get_latest_per_key(df, ["k"], ["n"])) == [
        ("a", 2, None),
        ("b", None, "only"),
    ]


def test_salted_join_spreads_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(3000).selectExpr(
        "id AS lot", "greatest(id - 2000, 0) AS key"
    )
    lookup_df = (
        skewed_df.filter("key < 990")
        .groupBy("key")
        .count()
        .selectExpr("*", "-key AS value")
    )
    joined_df = salted_join(skewed_df, lookup_df, ["key"], "count", col("lot"), "left")
    assert joined_df.columns == ["key", "lot", "value"]
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df.drop("count"), "key", "left")
    )
    assert (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 1000
    )


def test_with_aggregates_uses_skew_join_when_broadcast_is_disabled(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = session.range(0, 20_000, 1, 8).selectExpr(
        "id", "IF(id % 10 > 0, -1, id) AS g"
    )
    result_df = with_aggregates(skewed_df, ["g"], n="count(*)")
    assert {(row.g < 0, row.n) for row in result_df.collect()} == {
        (True, 18_000),
        (False, 1),
    }
    assert "SortMergeJoin(skew=true)" in get_physical_plan(result_df)


def test_row_index_is_contiguous_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    keys = session.range(1000).selectExpr("id * 7919 % 1000 * 3 AS key")
    assert collect_sorted_rows(add_row_index(keys, ["key"], "number")) == [
        (3 * n, n) for n in range(1000)
    ]


def test_lower_median_is_exact_for_wide_and_narrow_distributions(spark):
    rng = random.Random(1)
    groups = {
        "spread": {10 ** rng.uniform(-5, 5): rng.randint(1, 9) for _ in range(300)},
        "crowded": {1 + rng.random() / 1e6: rng.randint(1, 9) for _ in range(300)},
        "even": {1.0: 2, 5.0: 2},
    }
    histogram = [
        (name, *entry) for name, values in groups.items() for entry in values.items()
    ]
    medians = compute_lower_median(
        create_df(spark, histogram, "g STRING, value DOUBLE, weight BIGINT"), ["g"]
    )
    assert dict(collect_sorted_rows(medians)) == {
        name: statistics.median_low(
            value for value, n in values.items() for _ in range(n)
        )
        for name, values in groups.items()
    }


def test_cross_join_with_no_groups_is_empty(spark):
    assert cross_join_groups(
        spark.range(3), create_df(spark, [], "g STRING"), ["g"]
    ).isEmpty()


def test_multiword_bit_vectors_unpack_to_incidence_matrix(spark):
    items = [f"drug.{i:03d}+`x`" for i in range(130)]
    transactions = make_transactions_df(
        spark, x=[items, [items[0], items[63], items[63], items[129]]]
    )
    vectors = pack_bit_vectors(
        transactions, build_item_dictionary(transactions.select("item").distinct())
    )
    assert collect_sorted_rows(vectors) == [
        (0, 130, [-1, -1, 3]),
        (1, 3, [1 - 2**63, 0, 2]),
    ]

    matrix = build_incidence_matrix(vectors, items)
    assert matrix.columns == ["tid", *items]
    assert collect_sorted_rows(matrix)[1] == (
        1,
        *(int(i in (0, 63, 129)) for i in range(130)),
    )
    with pytest.raises(ValueError, match="clash"):
        build_incidence_matrix(vectors, ["tid"])


def test_rename_columns_strips_pivot_suffix_and_rejects_collisions(spark):
    pivoted_df = spark.range(1).select(
        "id", lit(1).alias("a+Count"), lit(2).alias("A+Count")
    )
    assert rename_columns_regex(pivoted_df, r"(.+?)\+.+", r"\1").columns == [
        "id",
        "a",
        "A",
    ]
    with pytest.raises(ValueError, match="clash"):
        rename_columns_regex(
            pivoted_df.toDF("id", "a+b+Count", "a+Count"), r"(.+?)\+.+", r"\1"
        )
