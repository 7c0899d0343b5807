"""Readers and writers for a run's delimited rule, edge and node files."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    expr,
    get,
    lit,
    size,
    split,
    struct,
    to_csv,
)

from rxweave.functions.fields import (
    csv_options,
    identifier,
    evaluate_once,
    split_quoted_fields,
    parse_signed_integer,
    get_unquoted_field,
)
from rxweave.functions.herbal import (
    FEATURES,
    TRANSLATIONS,
    feature_columns,
    feature_names,
    get_feature_width,
)
from rxweave.operators.groups import with_group_values
from rxweave.sources.textfiles import scan_files, unescape_path_name, write_files


class Field(NamedTuple):
    """A field's header name in result files, its DataFrame column name and its SQL type."""

    stored: str
    column: str
    type: str


def _make_feature_field(feature: str) -> Field:
    category, _, value = feature.partition("_")
    return Field(category + value.upper(), feature, "DOUBLE")


# Result file fields, in file order, with the header names that downstream consumers expect.
RULE_FIELDS = [
    Field("LHS", "lhs", "STRING"),
    Field("RHS", "rhs", "STRING"),
    Field("n_LHS", "n_lhs", "INT"),
    Field("n_RHS", "n_rhs", "INT"),
    Field("num_transactions", "num_transactions", "BIGINT"),
    Field("num_LHS", "num_lhs", "BIGINT"),
    Field("num_RHS", "num_rhs", "BIGINT"),
    Field("num_LHSRHS", "num_both", "BIGINT"),
    Field("Support", "support", "DOUBLE"),
    Field("Confidence", "confidence", "DOUBLE"),
    Field("Lift", "lift", "DOUBLE"),
    Field("Conviction", "conviction", "DOUBLE"),
]
EDGE_FIELDS = [
    Field("source", "source_id", "BIGINT"),
    Field("target", "target_id", "BIGINT"),
    Field("sourceLabel", "source_label", "STRING"),
    Field("targetLabel", "target_label", "STRING"),
    Field("itemsetSupport", "freq", "BIGINT"),
    Field("itemsetSupportPercent", "support_pct", "DOUBLE"),
    Field("itemsetLift", "lift", "DOUBLE"),
]
FEATURE_FIELDS = [_make_feature_field(feature) for feature in FEATURES]


def node_fields(num_features: int = len(FEATURES)) -> list[Field]:
    """Return the fields of a node file with `num_features` feature columns."""
    return [
        Field("id", "id", "BIGINT"),
        Field("nodeLabel", "label", "STRING"),
        Field("nodeSupport", "freq", "BIGINT"),
        Field("nodeSupportPercent", "support_pct", "DOUBLE"),
        Field("myGroup", "community", "STRING"),
        *map(_make_feature_field, feature_names(num_features)),
        *(Field(name, name, "STRING") for name in TRANSLATIONS),
        Field("theSearchTerm1", "search_term1", "STRING"),
        Field("theSearchTerm2", "search_term2", "STRING"),
    ]


@dataclass(frozen=True)
class FileFormat:
    """A delimited UTF-8 format with a header. File names are the run's `stem` plus the extension."""

    extension: str
    separator: str
    fields: Sequence[Field]

    def lines(self, df: DataFrame, runs_df: DataFrame, by: Sequence[str]) -> DataFrame:
        """Format each run's file as lines for `write_files`. Empty runs get only a header."""
        file_name = concat("stem", lit(self.extension)).alias("file_name")
        header = lit(self.separator.join(field.stored for field in self.fields))
        record = expr(f"struct({', '.join(field.column for field in self.fields)})")
        body_df = with_group_values(df, runs_df.select(*by, "stem"), by).select(
            file_name, lit(1), to_csv(record, csv_options(self.separator))
        )
        headers_df = runs_df.select(
            file_name, lit(0).alias("line_no"), header.alias("line_text")
        )
        return headers_df.union(body_df)

    def write(
        self, df: DataFrame, runs_df: DataFrame, by: Sequence[str], folder: str
    ) -> None:
        """Write one file per run, overwriting any existing file with the same name."""
        write_files(self.lines(df, runs_df, by), folder)

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read all files of this format in a folder, adding each row's file `stem`."""
        reader = spark.read.format("csv").options(
            header="true",
            multiLine="true",
            lineSep="\n",
            pathGlobFilter=f"*{self.extension}",
            mode="FAILFAST",
            **csv_options(self.separator),
        )
        schema = ", ".join(f"{field.column} {field.type}" for field in self.fields)
        stem = expr(f"left(file_name, length(file_name) - {len(self.extension)})")
        df = scan_files(reader, folder, schema).withColumn(
            "stem", unescape_path_name(stem)
        )
        return df.drop("file_name").fillna("")


def node_file_format(num_features: int = len(FEATURES)) -> FileFormat:
    return FileFormat(".snanode", "\t", node_fields(num_features))


RULE_FILE_FORMAT = FileFormat(".rul", "\t", RULE_FIELDS)
EDGE_FILE_FORMAT = FileFormat(".snaedge", " ", EDGE_FIELDS)
NODE_FILE_FORMAT = node_file_format()


def flatten_rules(rules_df: DataFrame) -> DataFrame:
    """Convert each side of a rule to a comma-separated string and an item count, for rule files."""
    columns = {}
    for side in ("lhs", "rhs"):
        is_array = dict(rules_df.dtypes)[side].startswith("array")
        columns[f"n_{side}"] = size(side) if is_array else lit(1)
        columns[side] = concat_ws(",", side)
    return rules_df.withColumns(columns)


def flatten_nodes(nodes_df: DataFrame) -> DataFrame:
    """Add one column per feature to enriched nodes, matching the node file layout."""
    return nodes_df.selectExpr("*", *feature_columns(get_feature_width(nodes_df)))


def format_node_file_lines(
    nodes_df: DataFrame, runs_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Format each run's node file as lines, with as many columns as the feature file requires."""
    return node_file_format(get_feature_width(nodes_df)).lines(
        flatten_nodes(nodes_df), runs_df, by
    )


def extract_edge_file_lines(files_df: DataFrame) -> DataFrame:
    """Split the text of the edge files in `files_df` into `file_path` and `line_text` rows."""
    edge_files_df = files_df.filter(
        col("file_path").endswith(EDGE_FILE_FORMAT.extension)
    )
    return edge_files_df.selectExpr(
        "file_path", r"explode(split(file_text, '\r?\n')) AS line_text"
    )


def read_edge_list(lines_df: DataFrame, source: int = 0, target: int = 1) -> DataFrame:
    """Replace `line_text` with the parsed source and target ids, dropping lines that lack either.

    The input comes from `extract_edge_file_lines` or, for files of any size, from `read_lines`.
    """
    fields = split("line_text", EDGE_FILE_FORMAT.separator)
    endpoints = struct(
        identifier(get(fields, source)).alias("source_id"),
        identifier(get(fields, target)).alias("target_id"),
    )
    parsed_df = lines_df.withColumn("ends", evaluate_once(endpoints)).select(
        *lines_df.columns, "ends.*"
    )
    return parsed_df.drop("line_text").dropna(subset=["source_id", "target_id"])


def read_labelled_edges(files_df: DataFrame) -> DataFrame:
    """Parse the edge files in `files_df`, dropping malformed lines and self-loops."""
    fields = split_quoted_fields(col("line_text"), EDGE_FILE_FORMAT.separator)
    return (
        extract_edge_file_lines(files_df)
        .withColumn("fields", evaluate_once(fields))
        .filter(f"array_size(fields) = {len(EDGE_FIELDS)}")
        .select(
            "file_path",
            parse_signed_integer(get_unquoted_field("fields", 0)).alias("source_id"),
            parse_signed_integer(get_unquoted_field("fields", 1)).alias("target_id"),
            get_unquoted_field("fields", 2).alias("source_label"),
            get_unquoted_field("fields", 3).alias("target_label"),
        )
        .filter("source_id <> target_id")
    )
