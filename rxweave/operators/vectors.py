"""Basket encodings: packed bit vectors and wide 0/1 incidence matrices."""

import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    format_string,
    lit,
    raise_error,
    regexp_replace,
    when,
)

from rxweave.operators.baskets import build_item_dictionary, build_baskets

WORD_BITS = 64

# Matrix columns are named "<item>+present". The regex strips only that suffix, preserving any
# plus signs in the item name.
COLUMN_NAME_FORMAT = "%s+present"
STRIP_PRESENT_SUFFIX = (r"\+present\z", "")


def assign_item_columns(
    items: DataFrame,
    by: Sequence[str],
    rename: tuple[str, str] = STRIP_PRESENT_SUFFIX,
    key: str | None = None,
) -> DataFrame:
    """Assign a matrix column (`item_id` and `column_name`) to each distinct item in a group.

    This is the equivalent of `rename_columns_regex` for matrices too wide for a schema, whose
    columns are stored as table rows. `rename` is a (pattern, replacement) pair. If a name collides
    with another in its group or with the `key` column, the job fails rather than merging them.
    """
    name_expr = regexp_replace(format_string(COLUMN_NAME_FORMAT, "item"), *rename)
    item_columns = build_item_dictionary(items, by).withColumn("column_name", name_expr)
    name_count = F.count("*").over(Window.partitionBy(*by, "column_name"))
    is_unique = (name_count == 1) & ~col("column_name").eqNullSafe(key)
    collision_error = raise_error(
        concat(lit("column names would clash: "), "column_name")
    )
    return item_columns.withColumn(
        "column_name", when(is_unique, col("column_name")).otherwise(collision_error)
    )


def encode_baskets(
    transactions: DataFrame, dictionary: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return each transaction's sorted item `ids`, with its group's maximum id as `last_id`."""
    last_id = F.max("item_id").over(Window.partitionBy(*by)).alias("last_id")
    return (
        transactions.join(
            dictionary.select(*by, "item", "item_id", last_id), [*by, "item"]
        )
        .groupBy("tid", *by, "last_id")
        .agg(expr("sort_array(collect_set(int(item_id))) AS ids"))
    )


def pack_bit_vectors(
    transactions: DataFrame, dictionary: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return `n_items` and `bits` per transaction, where item i is bit i mod 64 of word i div 64.

    All vectors in a group have the same number of words, determined by its dictionary size.
    """
    bits_expr = f"""transform(sequence(0, last_id DIV {WORD_BITS}), word ->
        aggregate(filter(ids, id -> id DIV {WORD_BITS} = word), 0L,
                  (packed, id) -> packed | shiftleft(1L, id % {WORD_BITS})))"""
    return encode_baskets(transactions, dictionary, by).selectExpr(
        *by, "tid", "bigint(size(ids)) AS n_items", f"{bits_expr} AS bits"
    )


def unpack_bit_vectors(
    vectors: DataFrame, dictionary: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Decode the output of `pack_bit_vectors` back into baskets."""
    set_bits_expr = (
        f"filter(sequence(0, {WORD_BITS - 1}), place -> getbit(word, place) = 1)"
    )
    item_ids = (
        vectors.selectExpr(*by, "tid", "posexplode(bits) AS (word_no, word)")
        .filter("word <> 0")
        .selectExpr("*", f"explode({set_bits_expr}) AS place")
        .selectExpr(*by, "tid", f"word_no * {WORD_BITS}L + place AS item_id")
    )
    return build_baskets(item_ids.join(dictionary, [*by, "item_id"]), by)


def _rename_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(f"column names would clash: {duplicates}")
    return df.toDF(*names)


def rename_columns_regex(df: DataFrame, pattern: str, replacement: str) -> DataFrame:
    """Rename columns with a case-sensitive regex, e.g. to strip a pivot's aggregate suffix."""
    return _rename_columns(
        df, [re.sub(pattern, replacement, name) for name in df.columns]
    )


def build_incidence_matrix(
    vectors: DataFrame, items: Sequence[str], key: str = "tid"
) -> DataFrame:
    """Unpack one group's bit vectors into `key` and a 0/1 column per item, given in id order.

    Rows are widened only after the shuffle, whereas a pivot would shuffle every zero.
    """
    indicator_exprs = [
        f"getbit(bits[{i // WORD_BITS}], {i % WORD_BITS}) AS c{i}"
        for i in range(len(items))
    ]
    return _rename_columns(vectors.selectExpr("tid", *indicator_exprs), [key, *items])
