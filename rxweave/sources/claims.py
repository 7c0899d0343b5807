"""Parse prescription files as loosely delimited text or strict CSV.

The parsers accept lines (`file_name`, `line_id`, `line_text`) from `read_lines`, a table or a
stream. Each line is parsed independently, so an unclosed quote cannot affect the next line.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    array_size,
    assert_true,
    col,
    expr,
    format_string,
    lit,
    min_by,
    nullif,
    transform,
    trim,
    when,
)

from rxweave.functions.fields import (
    identifier,
    iso_date,
    split_loose_fields,
    evaluate_once,
    plain_decimal,
    split_quoted_fields,
    small_count,
    unquote,
    get_unquoted_field,
)
from rxweave.functions.names import trim_blanks, without_spaces
from rxweave.runtime import materialize
from rxweave.sources.textfiles import read_lines

# Claim fields in file order, mapped to their parsers. The drug name is left unchanged.
CLAIM_SCHEMA = {
    "prescription_id": identifier,
    "patient_id": identifier,
    "clinic_id": identifier,
    "visit_date": iso_date,
    "drug_name": None,
    "dose_grams": plain_decimal,
    "supply_days": small_count,
}
COMMENT_PREFIX = "#"
HEADER_PREFIX = "TID,"
# Default header names of the prescription ID and drug name columns.
DEFAULT_COLUMNS = ("TID", "DrugName")

# SQL predicates on the `verdict` column added by `validate_claim_lines`.
NON_DATA_CONDITION = "verdict IN ('comment', 'header')"
UNPARSABLE_CONDITION = "verdict IN ('blank', 'malformed')"
INVALID_CONDITION = "verdict IN ('malformed', 'no_id', 'no_drug')"


def _get_claim_field(name: str) -> Column:
    return get_unquoted_field("fields", list(CLAIM_SCHEMA).index(name))


def _assert_lines(lines: DataFrame, condition: Column, reason: str) -> DataFrame:
    message = format_string(f"{reason} in %s: %s", "file_name", "line_text")
    return lines.filter(assert_true(condition, message).isNull())


def split_delimited_lines(
    lines: DataFrame, item_index: int = 1, header: bool = False, strict: bool = False
) -> DataFrame:
    """Add `tid` from field 0 and `item` from field `item_index`, both verbatim.

    A line with too few fields gets a null item, or fails the job if `strict` is set. If `header`
    is set, each file's first line is skipped. Otherwise headers and comments are treated as data.
    """
    if item_index < 0:
        raise ValueError("item_index counts fields from 0")
    if header:
        header_ids = lines.groupBy("file_name").agg(expr("min(line_id) AS line_id"))
        lines = lines.join(header_ids, ["file_name", "line_id"], "left_anti")
    parsed = lines.withColumn(
        "fields", evaluate_once(split_loose_fields("line_text", item_index))
    ).selectExpr(
        *lines.columns, "get(fields, 0) AS tid", f"get(fields, {item_index}) AS item"
    )
    return (
        _assert_lines(parsed, col("item").isNotNull(), "short line")
        if strict
        else parsed
    )


def read_transactions_text(
    spark: SparkSession,
    path: str,
    item_index: int = 1,
    header: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Read `file_name`, `tid` and `item` from delimited text files. See `split_delimited_lines`."""
    lines = split_delimited_lines(read_lines(spark, path), item_index, header, strict)
    return lines.filter("item IS NOT NULL").select("file_name", "tid", "item")


def read_transactions_csv(
    spark: SparkSession,
    path: str,
    tid_column: str,
    item_column: str,
    strict: bool = False,
) -> DataFrame:
    """Read CSV files with arbitrary columns into the output schema of `validate_claim_lines`.

    The header is each file's first non-comment line; duplicates of it are also treated as headers.
    `tid_column` and `item_column` select the first columns with those names. If either is missing,
    every data line in the file gets the verdict no_column. If `strict` is set, an unparsable line
    fails the job.
    """
    lines = read_lines(spark, path)
    line = col("line_text")
    column_names = transform(
        split_quoted_fields(col("header"), ","), lambda name: unquote(name)
    )
    headers = materialize(
        lines.filter(~line.startswith(COMMENT_PREFIX))
        .groupBy("file_name")
        .agg(min_by(line, "line_id").alias("header"))
        .withColumn("width", array_size(column_names))
        .withColumn(
            "tid_at", (array_position(column_names, tid_column) - 1).cast("int")
        )
        .withColumn(
            "item_at", (array_position(column_names, item_column) - 1).cast("int")
        )
    )
    format_checks = (
        when(line.startswith(COMMENT_PREFIX), "comment")
        .when(line == col("header"), "header")
        .when(expr("nvl(least(tid_at, item_at), -1) < 0"), "no_column")
        .when(expr("array_size(fields) IS DISTINCT FROM width"), "malformed")
    )
    with_headers = lines.join(headers, "file_name", "left")
    validated = _validate_lines(
        with_headers,
        format_checks,
        get_unquoted_field("fields", "tid_at"),
        get_unquoted_field("fields", "item_at"),
    )
    validated = validated.drop("header", "width", "tid_at", "item_at")
    is_parsable = expr(f"NOT {UNPARSABLE_CONDITION} AND verdict <> 'no_column'")
    return (
        _assert_lines(validated, is_parsable, "unparsable line")
        if strict
        else validated
    )


def _validate_lines(
    lines: DataFrame, format_checks: Column, tid: Column, item: Column
) -> DataFrame:
    """Add `fields`, cleaned `tid` and `item`, and a `verdict` that applies `format_checks` first."""
    verdict = format_checks.when(expr("tid = ''"), "no_id").when(
        expr("item = ''"), "no_drug"
    )
    return (
        lines.withColumn(
            "fields", evaluate_once(split_quoted_fields(col("line_text"), ","))
        )
        .withColumn("tid", without_spaces(tid))
        .withColumn("item", without_spaces(item))
        .withColumn("verdict", verdict.otherwise("ok"))
    )


def validate_claim_lines(lines: DataFrame) -> DataFrame:
    """Parse lines as claim CSV, adding `fields`, the cleaned `tid` and `item`, and a `verdict`.

    The verdict is the first match among: blank, comment, header, malformed, no_id, no_drug, ok.
    """
    line = col("line_text")
    format_checks = (
        when(trim_blanks(line) == "", "blank")
        .when(line.startswith(COMMENT_PREFIX), "comment")
        .when(line.startswith(HEADER_PREFIX), "header")
        .when(
            expr(f"array_size(fields) IS DISTINCT FROM {len(CLAIM_SCHEMA)}"),
            "malformed",
        )
    )
    return _validate_lines(
        lines,
        format_checks,
        _get_claim_field("prescription_id"),
        _get_claim_field("drug_name"),
    )


def count_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Count the valid lines in each file that duplicate an earlier line of that file.

    Returns the count as `n_lines` and the first duplicate as `first_line_id`. Lines are grouped by
    text first, so only duplicated texts are parsed and joined back to the input.
    """
    keys = ["line_text", "file_name"]
    counts = lines.groupBy(keys).agg(
        expr("count(*) AS n"), expr("min(line_id) AS original")
    )
    valid_duplicates = validate_claim_lines(counts.filter("n > 1")).filter(
        "verdict = 'ok'"
    )
    return (
        lines.join(materialize(valid_duplicates.select(*keys, "original")), keys)
        .filter("line_id > original")
        .groupBy("file_name")
        .agg(expr("count(*) AS n_lines"), expr("min(line_id) AS first_line_id"))
    )


def cast_claims(validated: DataFrame, strict: bool = False) -> DataFrame:
    """Cast well-formed lines to typed claim rows. Values that cannot be cast become null.

    If `strict` is set, an unparsable line fails the job.
    """
    rows = validated.filter(f"NOT {NON_DATA_CONDITION}")
    is_parsable = ~expr(UNPARSABLE_CONDITION)
    rows = (
        _assert_lines(rows, is_parsable, "malformed line")
        if strict
        else rows.filter(is_parsable)
    )
    typed_columns = [
        (
            parse(trim(_get_claim_field(name)))
            if parse
            else nullif(_get_claim_field(name), lit(""))
        ).alias(name)
        for name, parse in CLAIM_SCHEMA.items()
    ]
    return rows.select("file_name", *typed_columns)
