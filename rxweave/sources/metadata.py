"""Readers that parse the manually maintained drug and mechanism files into their table schemas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    concat,
    lit,
    posexplode,
    regexp_extract_all,
    struct,
    transform,
    when,
)

from rxweave.functions.fields import csv_options, unquote
from rxweave.functions.herbal import TRANSLATIONS
from rxweave.sources.textfiles import file_position

# A fully quoted field may contain commas and line breaks. Any other field is read verbatim.
_QUOTED_PATTERN = '"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf"(?>{_QUOTED_PATTERN}(?![^,\r\n])|[^,\r\n]*+)"
_RECORD_PATTERN = (
    rf"(?:\A\uFEFF)?((?:{_FIELD_PATTERN},)*+{_FIELD_PATTERN})(?:\r\n?|\n|\z)"
)


def _read_fields(
    spark: SparkSession, path: str, names: Sequence[str], **options: str
) -> DataFrame:
    schema = ", ".join(f"{name} STRING" for name in names)
    df = spark.read.options(**options).schema(schema).csv(path)
    return df.select(file_position().alias("line_no"), *names)


def read_item_features(spark: SparkSession, path: str) -> DataFrame:
    """Read the comma-separated feature file, including header rows, with a sortable `line_no`.

    Each row has a `drug_name` (null if empty) and a `cells` array of exactly the remaining fields.
    Spark's CSV reader needs the field count up front and cannot distinguish empty fields from
    missing ones. Quoted fields may contain line breaks, so each file or part file is parsed by a
    single task. File size scales with the number of drugs, not the number of prescriptions.
    """
    files_df = spark.read.text(path, wholetext=True)
    records = posexplode(regexp_extract_all("value", lit(_RECORD_PATTERN))).alias(
        "row", "record"
    )
    fields = transform(
        regexp_extract_all(concat("record", lit(",")), lit(f"({_FIELD_PATTERN}),")),
        lambda field: when(
            field.rlike(rf"^{_QUOTED_PATTERN}\z"), unquote(field)
        ).otherwise(field),
    )
    return (
        files_df.select("_metadata.file_name", records)
        .filter("record <> ''")
        .select(struct("file_name", "row").alias("line_no"), fields.alias("fields"))
        .selectExpr(
            "line_no",
            "nullif(fields[0], '') AS drug_name",
            "slice(fields, 2, size(fields)) cells",
        )
    )


def read_item_names(spark: SparkSession, path: str) -> DataFrame:
    """Read the tab-separated translation file, including header rows."""
    columns = ["drug_type", "drug_name", *TRANSLATIONS]
    return _read_fields(spark, path, columns, multiLine="true", **csv_options("\t"))


def read_keywords(spark: SparkSession, path: str) -> DataFrame:
    """Read `cohort` and `keyword` rows from an unquoted, tab-separated file, skipping the header."""
    return _read_fields(
        spark, path, ["cohort", "keyword"], sep="\t", quote="", header="true"
    )
