"""Load the manually maintained property, translation and keyword files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rxweave.functions.herbal import FEATURES, feature_columns, get_feature_width
from rxweave.operators.enrich import (
    NAME_COLUMNS,
    parse_item_features,
    parse_item_names,
    with_search_terms,
)
from rxweave.operators.literature import parse_cohort_keywords
from rxweave.runtime import materialize
from rxweave.sources.metadata import read_item_features, read_item_names, read_keywords
from rxweave.sources.store import StoredTable, keep_latest


def load_drug_features(
    spark: SparkSession, input_path: str, table_path: str
) -> DataFrame:
    """Upsert the property file, one column per property, and return the stored table.

    The schema always has the standard properties and evolves to fit the widest file loaded.
    """
    features = parse_item_features(read_item_features(spark, input_path))
    stored_columns = set(StoredTable(spark, table_path, "drug STRING").stored_columns())
    width = max(
        len(FEATURES),
        get_feature_width(features),
        len(stored_columns - {"drug", "load_no"}),
    )
    return _upsert_drugs(
        features.selectExpr("item AS drug", *feature_columns(width)), table_path
    )


def load_drug_names(spark: SparkSession, input_path: str, table_path: str) -> DataFrame:
    """Upsert the translation file, with search terms, and return the stored table."""
    names = with_search_terms(parse_item_names(read_item_names(spark, input_path)))
    drugs = names.selectExpr(
        "item AS drug", "nvl(drug_type, '') AS drug_type", *NAME_COLUMNS
    )
    return _upsert_drugs(drugs, table_path)


def load_mechanism_keywords(spark: SparkSession, input_path: str) -> DataFrame:
    """Load each named cohort's keywords, normalized for matching."""
    return parse_cohort_keywords(
        read_keywords(spark, input_path).filter("cohort <> ''")
    )


def _upsert_drugs(drugs: DataFrame, path: str) -> DataFrame:
    """Upsert new and changed rows. Drugs missing from the input are left unchanged."""
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in [*drugs.dtypes, ("load_no", "bigint")]
    )
    table = StoredTable(
        drugs.sparkSession, path, schema, keep_latest(["drug"], ["load_no"])
    )
    changed = materialize(drugs.subtract(table.read().drop("load_no")))
    if not changed.isEmpty():
        load_no = table.version()
        table.upsert(changed.withColumn("load_no", lit(load_no)), f"load-{load_no}")
    return table.read().drop("load_no")
