"""Prescription analyses: basket construction and drug usage statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from rxweave.functions.fields import valid_dose_or_null
from rxweave.functions.measures import percent
from rxweave.functions.names import without_spaces
from rxweave.operators.baskets import (
    clean_item_names,
    summarize_input,
    build_item_dictionary,
    get_frequent_items,
    compute_marginal_totals,
    get_valid_transactions,
)
from rxweave.operators.groups import (
    compute_lower_median,
    get_top_n_per_group,
    with_aggregates,
)
from rxweave.plans.dataset import BROAD_THRESHOLDS, COHORT_KEY, Dataset
from rxweave.plans.shared_sql import BROAD_RULES_CTE, COHORT_COUNTS_CTE, DRUG_NAMES_CTE
from rxweave.runtime import cached, materialize, new_scratch_path
from rxweave.sources.matrices import compute_matrix_totals, write_matrices
from rxweave.workflows.deliveries import ClaimStore

TOP_DRUGS = 10


def drug_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw spelling with its normalised drug name and that drug's spelling count."""
    lines = Dataset(spark, folder).lines().filter("drug_name IS NOT NULL")
    spellings = materialize(
        lines.groupBy("drug_name").agg(
            without_spaces("drug_name").alias("drug"), expr("count(*) AS n_lines")
        )
    )
    spelling_counts = with_aggregates(spellings, ["drug"], n_spellings="count(*)")
    return spelling_counts.select("drug_name", "drug", "n_lines", "n_spellings")


DRUG_NAME_VARIANTS_SQL = """
SELECT drug_name, replace(drug_name, ' ', '') AS drug, count(*) AS n_lines,
       count(*) OVER (PARTITION BY drug) AS n_spellings
FROM prescription_lines WHERE drug_name IS NOT NULL GROUP BY drug_name"""


def prescription_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct drugs in each prescription, per cohort."""
    baskets = Dataset(spark, folder).baskets()
    return baskets.selectExpr(
        "cohort",
        "tid AS prescription_id",
        "items AS drugs",
        "bigint(size(items)) AS n_drugs",
    )


PRESCRIPTION_BASKETS_SQL = f"""WITH {COHORT_COUNTS_CTE}
SELECT grp AS cohort, tid AS prescription_id, items AS drugs, len(items) AS n_drugs FROM baskets"""


def cohort_input_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count lines, baskets and drugs per cohort (the denominators for downstream metrics)."""
    counts = summarize_input(
        clean_item_names(Dataset(spark, folder).lines()), COHORT_KEY
    )
    return counts.selectExpr(
        "cohort",
        "n_lines",
        "n_ignored",
        "n_baskets",
        "n_items AS n_drugs",
        "mean_size",
        "max_size",
    )


COHORT_INPUT_COUNTS_SQL = f"""WITH {COHORT_COUNTS_CTE}
SELECT cohort, n_lines,
       n_lines - (SELECT count(*) FROM kept WHERE grp = c.cohort) AS n_ignored,
       (SELECT count(*) FROM baskets WHERE grp = cohort) AS n_baskets,
       (SELECT count(*) FROM singles WHERE grp = cohort) AS n_drugs,
       (SELECT avg(len(items)) FROM baskets WHERE grp = cohort) AS mean_size,
       (SELECT max(len(items)) FROM baskets WHERE grp = cohort) AS max_size
FROM (SELECT cohort, count(*) AS n_lines FROM prescription_lines GROUP BY ALL) c"""


def prescription_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each cohort's distribution of drugs per prescription, with cumulative shares."""
    return (
        Dataset(spark, folder)
        .baskets()
        .groupBy("cohort", expr("size(items) AS n_drugs"))
        .agg(expr("count(*) AS n_baskets"))
        .selectExpr(
            "*", "n_baskets / sum(n_baskets) OVER (PARTITION BY cohort) AS share"
        )
        .selectExpr(
            "*", "sum(share) OVER (PARTITION BY cohort ORDER BY n_drugs) AS share_up_to"
        )
    )


PRESCRIPTION_SIZES_SQL = f"""WITH {COHORT_COUNTS_CTE},
sizes AS (SELECT grp, n, len(items)::INT AS n_drugs FROM baskets JOIN totals USING (grp))
SELECT DISTINCT grp AS cohort, n_drugs, count(*) OVER (PARTITION BY grp, n_drugs) AS n_baskets,
       n_baskets / n AS share, cume_dist() OVER (PARTITION BY grp ORDER BY n_drugs) AS share_up_to
FROM sizes"""


def frequent_drugs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the drugs with at least 0.5% support in each cohort, with their network node ids."""
    with cached(Dataset(spark, folder).baskets()) as baskets:
        frequent_items = materialize(
            get_frequent_items(baskets, BROAD_THRESHOLDS.min_support, COHORT_KEY)
        )
    return build_item_dictionary(frequent_items, COHORT_KEY).selectExpr(
        "cohort", "item AS drug", "freq", "support_pct", "item_id AS drug_id"
    )


FREQUENT_DRUGS_SQL = f"""WITH {BROAD_RULES_CTE}
SELECT grp AS cohort, item AS drug, freq, support_pct, id AS drug_id FROM ranked"""


def prescription_drug_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the marginal totals of each cohort's prescription-by-drug matrix."""
    return compute_marginal_totals(
        Dataset(spark, folder).baskets(), COHORT_KEY
    ).selectExpr(
        "cohort",
        "nvl2(tid, 'prescription', nvl2(item, 'drug', 'all')) AS level",
        "tid AS prescription_id",
        "item AS drug",
        "n",
    )


PRESCRIPTION_DRUG_TOTALS_SQL = f"""WITH {COHORT_COUNTS_CTE}
SELECT grp AS cohort, ['prescription', 'drug', 'all'][grouping(tid, item)] AS level,
       tid AS prescription_id, item AS drug, count(*) AS n
FROM held GROUP BY GROUPING SETS ((grp, tid), (grp, item), (grp))"""


def incidence_matrix(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write a binary prescription-by-drug matrix per cohort and return its column totals."""
    output = output or new_scratch_path(spark, "matrices")
    transactions = get_valid_transactions(Dataset(spark, folder).lines(), COHORT_KEY)
    write_matrices(transactions, output, "cohort", key="prescription_id")
    return compute_matrix_totals(spark, output, "cohort").withColumnRenamed(
        "item", "drug"
    )


INCIDENCE_MATRIX_SQL = f"""WITH {COHORT_COUNTS_CTE}
SELECT grp AS cohort, item AS drug, count(*) AS n_ones, n - count(*) AS n_zeros,
       min(tid) AS first_id, max(tid) AS last_id
FROM held JOIN totals USING (grp) GROUP BY grp, item, n"""


def top_drugs_with_dose(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most frequent drugs per cohort and drug type, with their median daily dose.

    If a prescription lists a drug more than once, the maximum valid dose is used.
    """
    dataset = Dataset(spark, folder)
    transactions = get_valid_transactions(dataset.lines(), COHORT_KEY)
    drug_key = ["cohort", "item"]
    # A null item represents the whole prescription, so baskets are counted in the same pass.
    dose_counts = materialize(
        transactions.withColumn("item", expr("explode(array(item, NULL))"))
        .groupBy("tid", *drug_key)
        .agg(F.max(valid_dose_or_null("dose_grams")).alias("value"))
        .groupBy(*drug_key, "value")
        .agg(expr("count(*) AS weight"))
    )
    counts = dose_counts.groupBy(*drug_key).agg(expr("sum(weight) AS freq"))
    cohort_totals = counts.filter("item IS NULL").selectExpr(
        "cohort", "freq AS num_transactions"
    )
    counts_with_type = (
        counts.filter("item IS NOT NULL")
        .join(dataset.names().select("item", "drug_type"), "item", "left")
        .fillna("unknown", ["drug_type"])
    )
    order_by = [desc("freq"), "item"]
    top_drugs = materialize(
        get_top_n_per_group(
            counts_with_type, ["cohort", "drug_type"], order_by, TOP_DRUGS
        )
    )
    return (
        top_drugs.join(cohort_totals, "cohort")
        .join(
            compute_lower_median(
                dose_counts.join(top_drugs, drug_key, "left_semi"), drug_key
            ),
            drug_key,
            "left",
        )
        .withColumns({"drug": col("item"), "support_pct": percent("freq")})
        .withColumnRenamed("median", "median_dose")
        .select(
            "cohort", "drug_type", "place", "drug", "freq", "support_pct", "median_dose"
        )
    )


TOP_DRUGS_WITH_DOSE_SQL = f"""WITH {COHORT_COUNTS_CTE}, {DRUG_NAMES_CTE},
doses AS (
    SELECT grp, item, max(dose_grams) AS dose
    FROM kept WHERE dose_grams > 0 AND isfinite(dose_grams) GROUP BY grp, item, tid),
medians AS (
    SELECT grp, item, list(dose ORDER BY dose)[(count(*) + 1) // 2] AS median_dose
    FROM doses GROUP BY ALL),
typed AS (
    SELECT singles.*, coalesce(drug_type, 'unknown') AS drug_type
    FROM singles LEFT JOIN known_names USING (item))
SELECT grp AS cohort, drug_type,
       row_number() OVER (PARTITION BY grp, drug_type ORDER BY freq DESC, item)::INT AS place,
       item AS drug, freq, 100 * freq / n AS support_pct, median_dose
FROM typed LEFT JOIN medians USING (grp, item) QUALIFY place <= 10"""


def merge_claim_deliveries(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert the quarterly deliveries into the claims table and return its current rows."""
    output = output or new_scratch_path(spark, "claims")
    store = ClaimStore(spark, output)
    store.merge(Dataset(spark, folder).lines())
    return store.current.read()


MERGE_CLAIM_DELIVERIES_SQL = f"""WITH {COHORT_COUNTS_CTE}
SELECT cohort, prescription_id, item AS drug, received_at, dose_grams, supply_days
FROM kept QUALIFY row_number() OVER (
    PARTITION BY cohort, tid, item
    ORDER BY received_at DESC, dose_grams DESC NULLS LAST, supply_days DESC NULLS LAST) = 1"""
