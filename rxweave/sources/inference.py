"""Schema inference for CSV files with arbitrary columns.

The types form a widening order: each can represent the values of those before it. A column's type
is the widest of its values' narrowest types, so profiles of separate subsets of lines can be
merged. Each task therefore shuffles at most five rows per column, regardless of input size.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    expr,
    get,
    isnull,
    lit,
    transform,
    trim,
    when,
)

from rxweave.functions.fields import evaluate_once, split_quoted_fields, unquote
from rxweave.functions.names import trim_blanks
from rxweave.operators.groups import salted_join
from rxweave.runtime import materialize
from rxweave.sources.claims import COMMENT_PREFIX

TYPES = ["int", "bigint", "double", "string"]

_INTEGER_PATTERN = r"^-?[0-9]++\z"
_NUMBER_PATTERN = r"^-?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?\z"
_COLUMN_KEYS = ["file_name", "column_pos"]


def infer_narrowest_type(value: Column) -> Column:
    """Return the index in `TYPES` of the narrowest type that fits `value`, or null for a null."""
    int_rank = when(value.try_cast("int").isNotNull(), 0)
    int_rank = int_rank.when(value.try_cast("bigint").isNotNull(), 1).otherwise(2)
    rank = when(value.rlike(_INTEGER_PATTERN), int_rank).when(
        value.rlike(_NUMBER_PATTERN), 2
    )
    return rank.when(value.isNotNull(), 3)


def _split_fields(lines: DataFrame) -> DataFrame:
    """Drop blank and comment lines and add `fields`, which is null if the quoting is malformed."""
    line = col("line_text")
    content_lines = lines.filter(
        (trim_blanks(line) != "") & ~line.startswith(COMMENT_PREFIX)
    )
    return content_lines.withColumn(
        "fields", evaluate_once(split_quoted_fields(line, ","))
    )


def find_headers(lines: DataFrame) -> DataFrame:
    """Return each file's `header` (first well-formed line), unquoted column `names` and `n_lines`.

    `header` and `names` are null if the file has no well-formed line.
    """
    valid_line_id = when(col("fields").isNotNull(), col("line_id"))
    aggs = F.min(valid_line_id).alias("line_id"), count("*").alias("n_lines")
    file_stats = materialize(_split_fields(lines).groupBy("file_name").agg(*aggs))
    header_lines = lines.join(file_stats, ["file_name", "line_id"], "left_semi")
    column_names = transform(
        split_quoted_fields(col("header"), ","), lambda name: unquote(name)
    )
    headers = file_stats.join(
        header_lines.selectExpr("file_name", "line_text AS header"), "file_name", "left"
    )
    return materialize(
        headers.select("file_name", "header", column_names.alias("names"), "n_lines")
    )


def split_records(
    lines: DataFrame, headers: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Split data lines into `values`, skipping blank lines, comments and all copies of the header.

    Values are unquoted, then trimmed of spaces, and empty strings become null. A rejected line has
    a `fault` instead: `quoting` for malformed quotes, or `width` if its field count differs from
    the header's. The `keep` columns of `headers` are added to every line of the matching file.
    """
    layouts = headers.withColumn("width", array_size("names")).drop("names")
    with_headers = salted_join(lines, layouts, ["file_name"], "n_lines", col("line_id"))
    fault = "CASE WHEN fields IS NULL THEN 'quoting' WHEN size(fields) <> width THEN 'width' END"
    cleaned = transform("fields", lambda field: trim(unquote(field)))
    values = transform(cleaned, lambda value: when(value != "", value))
    return (
        _split_fields(with_headers.filter("line_text IS DISTINCT FROM header"))
        .withColumn("fault", expr(fault))
        .select(
            *lines.columns,
            *keep,
            "fault",
            when(isnull("fault"), values).alias("values"),
        )
    )


def profile_columns(records: DataFrame) -> DataFrame:
    """Compute `n_values` and `first_line_id` for each file, column and `narrowest` type."""
    return (
        records.selectExpr(
            "file_name", "line_id", "posexplode(values) AS (column_pos, value)"
        )
        .groupBy(*_COLUMN_KEYS, infer_narrowest_type(col("value")).alias("narrowest"))
        .agg(count("*").alias("n_values"), F.min("line_id").alias("first_line_id"))
    )


def merge_profiles(*profiles: DataFrame) -> DataFrame:
    """Merge partial profiles, such as those from incremental loads of a file."""
    aggs = F.sum("n_values").alias("n_values"), F.min("first_line_id").alias(
        "first_line_id"
    )
    return (
        reduce(DataFrame.unionByName, profiles)
        .groupBy(*_COLUMN_KEYS, "narrowest")
        .agg(*aggs)
    )


def infer_column_types(headers: DataFrame, profile: DataFrame) -> DataFrame:
    """Return each header field's `column_name` and `column_type` (string if it has no values).

    `deciding_line_id` is the first line that requires that type, and `n_deciding` is the number of
    such lines. A low count suggests that a few outliers widened the column. `n_records` is the
    file's record count.
    """
    widest = "max(IF(narrowest >= 0, struct(narrowest, first_line_id, n_values), NULL)) AS widest"
    stats = profile.groupBy(_COLUMN_KEYS).agg(
        expr(widest), expr("sum(n_values) AS n_records")
    )
    fields = headers.selectExpr(
        "file_name", "posexplode(names) AS (column_pos, column_name)"
    )
    return fields.join(stats, _COLUMN_KEYS, "left").select(
        *fields.columns,
        coalesce(get(lit(TYPES), "widest.narrowest"), lit("string")).alias(
            "column_type"
        ),
        col("widest.first_line_id").alias("deciding_line_id"),
        coalesce("widest.n_values", lit(0)).alias("n_deciding"),
        coalesce("n_records", lit(0)).alias("n_records"),
    )
