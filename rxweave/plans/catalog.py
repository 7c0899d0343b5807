"""Drug and study catalogs, and metadata coverage of the prescriptions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from rxweave.operators.baskets import members, get_valid_transactions
from rxweave.operators.enrich import (
    summarize_features,
    build_item_catalog,
    find_missing_metadata,
)
from rxweave.operators.sweep import find_invalid_thresholds, study_runs
from rxweave.plans.dataset import COHORT_KEY, Dataset
from rxweave.plans.shared_sql import (
    COHORT_COUNTS_CTE,
    DRUG_FEATURES_CTE,
    DRUG_NAMES_CTE,
    FEATURE_COUNTS_EXPR,
    STUDY_RUNS_CTE,
)
from rxweave.runtime import new_scratch_path
from rxweave.sources.tables import write_report


def drug_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return every translated drug with its features, which are null if missing."""
    dataset = Dataset(spark, folder)
    return build_item_catalog(dataset.names(), dataset.features()).withColumnRenamed(
        "item", "drug"
    )


DRUG_CATALOG_SQL = f"""WITH {DRUG_NAMES_CTE}, {DRUG_FEATURES_CTE}
SELECT item AS drug, drug_type, latin, pinyin, kampo, features
FROM known_names LEFT JOIN known_features USING (item)"""


def metadata_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return prescribed drugs missing features or translations, with their prescription counts."""
    dataset = Dataset(spark, folder)
    missing_metadata = find_missing_metadata(
        get_valid_transactions(dataset.lines(), COHORT_KEY),
        dataset.features(),
        dataset.names(),
    )
    drug_cols = ["item", "has_features", "has_names"]
    return (
        missing_metadata.groupBy(*drug_cols, "cohort")
        .agg(expr("count(DISTINCT tid) AS n_baskets"))
        .groupBy(*drug_cols)
        .agg(expr("sum(n_baskets) AS n_baskets"), expr("count(*) AS n_cohorts"))
        .withColumnRenamed("item", "drug")
    )


METADATA_GAPS_SQL = f"""WITH {COHORT_COUNTS_CTE}, {DRUG_NAMES_CTE}, {DRUG_FEATURES_CTE},
flagged AS (
    SELECT *, item IN (SELECT item FROM known_features) AS has_features,
           item IN (SELECT item FROM known_names) AS has_names
    FROM singles)
SELECT item AS drug, has_features, has_names, sum(freq)::BIGINT AS n_baskets, count(*) AS n_cohorts
FROM flagged WHERE NOT (has_features AND has_names) GROUP BY ALL"""


def prescription_property_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count the drugs in each prescription by qi, flavour and meridian."""
    dataset = Dataset(spark, folder)
    profile = summarize_features(
        members(dataset.baskets()), dataset.features(), ["tid", "cohort"]
    )
    return profile.selectExpr(
        "cohort", "tid AS prescription_id", "n_items AS n_drugs", "n_known", "counts"
    )


PRESCRIPTION_PROPERTY_PROFILE_SQL = f"""WITH {COHORT_COUNTS_CTE}, {DRUG_FEATURES_CTE}
SELECT grp AS cohort, tid AS prescription_id, count(*) AS n_drugs, count(features) AS n_known,
       {FEATURE_COUNTS_EXPR} AS counts
FROM held LEFT JOIN known_features USING (item) GROUP BY ALL"""


def run_catalog(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return each study's numbered, named runs and write invalid thresholds to a report."""
    output = output or new_scratch_path(spark, "catalog")
    studies = Dataset(spark, folder).table("studies")
    write_report(find_invalid_thresholds(studies), output)
    run_cols = ["cohort", "iteration", "support_pct", "confidence_pct"]
    return study_runs(studies).select(
        *run_cols, "run_tag", "name", "tags", "description"
    )


RUN_CATALOG_SQL = f"""WITH {STUDY_RUNS_CTE}
SELECT cohort, iteration, s AS support_pct, c AS confidence_pct, run_tag, name,
       [tag FOR tag IN [collection_name, title] IF tag IS NOT NULL] AS tags,
       concat('<h1>', title, '</h1><h2>', name, '</h2>') AS description
FROM study_runs"""
