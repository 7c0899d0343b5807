"""Parse drug metadata and enrich nodes with properties, translations and mechanisms."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    transform,
)

from rxweave.functions.fields import plain_decimal
from rxweave.functions.herbal import TRANSLATIONS, alias_as_features, get_feature_width
from rxweave.functions.names import normalize_name, build_search_query, trim_blanks
from rxweave.operators.groups import get_latest_per_key

UNKNOWN_FEATURE = -1.0
NAME_COLUMNS = [*TRANSLATIONS, "search_term1", "search_term2"]


def parse_item_features(lines: DataFrame) -> DataFrame:
    """Parse the property file into a `features` array per `item`, keeping each item's last line.

    `lines` has `line_no`, `drug_name` and either a `cells` array or one column per feature. Header
    lines and lines with a null name are skipped anywhere in the file. Lines are not truncated or
    padded, and values that are not plain decimals become null. `get_feature_width` on the result
    returns the width of the longest line, even if deduplication drops that line.
    """
    data_lines = lines.filter(r"drug_name NOT RLIKE r'(?i)^DRUGNAME\z'")
    feature_cols = lines.drop("line_no", "drug_name").columns
    if feature_cols == ["cells"]:
        raw_features = data_lines.withColumnRenamed("cells", "features")
    else:
        raw_features = data_lines.select(
            "*", alias_as_features(array(*feature_cols), len(feature_cols))
        )
    latest = get_latest_per_key(
        raw_features.drop(*feature_cols), ["drug_name"], ["line_no"]
    )
    features = alias_as_features(
        transform("features", plain_decimal), get_feature_width(raw_features)
    )
    return latest.select(col("drug_name").alias("item"), "line_no", features)


def parse_item_names(lines: DataFrame) -> DataFrame:
    """Return the last translation line per trimmed `item`, leaving its other values unchanged."""
    data_lines = (
        lines.filter(r"nvl(drug_type, '') NOT RLIKE r'(?i)^TYPE\z'")
        .select(
            trim_blanks("drug_name").alias("item"),
            "line_no",
            "drug_type",
            *TRANSLATIONS,
        )
        .filter("item <> ''")
    )
    return get_latest_per_key(data_lines, ["item"], ["line_no"]).drop("line_no")


def with_search_terms(names: DataFrame) -> DataFrame:
    """Hyphenate the translations and add two search terms: any translation, and the item name."""
    normalized = names.withColumns(
        {name: normalize_name(name) for name in TRANSLATIONS}
    )
    return normalized.withColumns(
        {"search_term1": build_search_query(*TRANSLATIONS), "search_term2": col("item")}
    )


def build_item_catalog(
    names: DataFrame, features: DataFrame, how: str = "left"
) -> DataFrame:
    """Join translations to features, keeping items without features by default."""
    return names.join(features.select("item", "features"), "item", how)


def attach_features(nodes: DataFrame, features: DataFrame) -> DataFrame:
    """Add `features` and `has_features` by label; unmatched items get a full-width array of -1."""
    lookup = features.selectExpr("item AS label", "features")
    width = get_feature_width(features)
    default_features = array_repeat(lit(UNKNOWN_FEATURE), width)
    return nodes.join(lookup, "label", "left").select(
        *nodes.columns,
        isnotnull("features").alias("has_features"),
        alias_as_features(coalesce("features", default_features), width),
    )


def attach_names(nodes: DataFrame, names: DataFrame) -> DataFrame:
    """Add translations and search terms by label; unmatched items get empty strings."""
    lookup = with_search_terms(names).selectExpr("item AS label", *NAME_COLUMNS)
    return nodes.join(lookup, "label", "left").fillna("", NAME_COLUMNS)


def attach_mechanisms(nodes: DataFrame, mechanisms: DataFrame) -> DataFrame:
    """Add `mechanisms` by label and cohort, defaulting to an empty array.

    If `nodes` has no `cohort` column, mechanisms are combined across all cohorts.
    """
    join_keys = ["cohort", "label"] if "cohort" in nodes.columns else ["label"]
    lookup = mechanisms.withColumnRenamed("item", "label")
    if "cohort" not in join_keys:
        union_expr = (
            "sort_array(array_distinct(flatten(collect_set(mechanisms)))) AS mechanisms"
        )
        lookup = lookup.groupBy("label").agg(expr(union_expr))
    enriched_nodes = nodes.join(
        lookup.select(*join_keys, "mechanisms"), join_keys, "left"
    )
    return enriched_nodes.withColumn("mechanisms", expr("nvl(mechanisms, array())"))


@dataclass(frozen=True)
class Metadata:
    """Lookup tables from `parse_item_features`, `parse_item_names`, `collect_item_mechanisms`."""

    features: DataFrame | None = None
    names: DataFrame | None = None
    mechanisms: DataFrame | None = None

    def enrich(self, nodes: DataFrame) -> DataFrame:
        if self.features is not None:
            nodes = attach_features(nodes, self.features)
        if self.names is not None:
            nodes = attach_names(nodes, self.names)
        if self.mechanisms is not None:
            nodes = attach_mechanisms(nodes, self.mechanisms)
        return nodes


NO_METADATA = Metadata()


def summarize_features(
    items: DataFrame, features: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return each group's `n_items`, `n_known` and per-feature `counts` of positive values."""
    flags = features.selectExpr(
        "item", "transform(features, value -> value > 0) AS flags"
    )
    count_exprs = ", ".join(
        f"count_if(get(flags, {index}))" for index in range(get_feature_width(features))
    )
    return (
        items.join(flags, "item", "left")
        .groupBy(*by)
        .agg(
            expr("count(*) AS n_items"),
            expr("count(flags) AS n_known"),
            expr(f"array({count_exprs}) AS counts"),
        )
    )


def find_missing_metadata(
    transactions: DataFrame, features: DataFrame, names: DataFrame
) -> DataFrame:
    """Return rows missing item features or translations, with `has_features` and `has_names`."""
    return (
        transactions.join(
            features.selectExpr("item", "true AS has_features"), "item", "left"
        )
        .join(names.selectExpr("item", "true AS has_names"), "item", "left")
        .fillna(False, ["has_features", "has_names"])
        .filter("NOT (has_features AND has_names)")
    )
