"""Pairwise drug association rules: mining, threshold sweeps, comparisons and recommendations."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when

from rxweave.functions.fields import valid_dose_or_null
from rxweave.functions.measures import exceeds_threshold, meets_threshold
from rxweave.operators.baskets import build_baskets, get_valid_transactions
from rxweave.operators.comparison import (
    compare_rules_across_groups,
    compute_dose_ratios,
    run_independence_tests,
    summarize_pair_sources,
    evaluate_rules_by_slice,
    recommend_items,
)
from rxweave.operators.network import get_linked_pairs
from rxweave.operators.rules import (
    Thresholds,
    count_pairs,
    mine_rules,
    add_rule_metrics,
)
from rxweave.operators.sweep import threshold_sweep
from rxweave.operators.visits import mine_addition_rules, build_visit_transitions
from rxweave.plans.dataset import (
    BROAD_THRESHOLDS,
    COHORT_KEY,
    CLINIC_THRESHOLDS,
    STRONG_THRESHOLDS,
    DEFAULT_GRID,
    Dataset,
)
from rxweave.plans.shared_sql import (
    BROAD_RULES_CTE,
    CLINIC_COUNTS_CTE,
    COHORT_COUNTS_CTE,
    COUNTS_CTE,
    STRONG_RULES_CTE,
    DEFAULT_RUNS_CTE,
    rules_sql,
)
from rxweave.runtime import cached, materialize

STRONG_ANTECEDENT_THRESHOLDS = replace(STRONG_THRESHOLDS, support_on="antecedent")
BRAND_THRESHOLDS = Thresholds(min_support=0.02, min_confidence=0.15)
FOLLOW_UP_DAYS = 28
NUM_RECOMMENDATIONS = 3

_COUNT_COLUMNS = ["num_transactions", "num_lhs", "num_rhs", "num_both"]
_METRIC_COLUMNS = ["support", "confidence", "lift", "conviction"]


def cohort_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine rules at the broad thresholds, computing metrics within each cohort."""
    rules = mine_rules(Dataset(spark, data_dir).baskets(), BROAD_THRESHOLDS, COHORT_KEY)
    return rules.select("cohort", "lhs", "rhs", *_COUNT_COLUMNS, *_METRIC_COLUMNS)


COHORT_RULES_SQL = f"""WITH {BROAD_RULES_CTE}
SELECT grp AS cohort, lhs, rhs, n AS num_transactions, l AS num_lhs, r AS num_rhs, f AS num_both,
       support, confidence, lift, conviction
FROM rules"""


def pair_rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics and an `is_rule` flag for both directions of each frequent drug pair."""
    pairs = count_pairs(
        Dataset(spark, data_dir).baskets(), BROAD_THRESHOLDS.min_support, COHORT_KEY
    ).pairs
    is_rule = BROAD_THRESHOLDS.accepts().alias("is_rule")
    return add_rule_metrics(pairs).select(
        "cohort", "lhs", "rhs", *_COUNT_COLUMNS, *_METRIC_COLUMNS, is_rule
    )


PAIR_RULE_METRICS_SQL = f"""WITH {COHORT_COUNTS_CTE}
SELECT grp AS cohort, lhs, rhs, n AS num_transactions, l AS num_lhs, r AS num_rhs, f AS num_both,
       support, confidence, lift, conviction, f > 0.2 * l AND n * f > l * r AS is_rule
FROM pairs WHERE f >= 0.005 * n"""


def antecedent_support_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine rules with minimum support on the antecedent only, allowing rarer consequents."""
    rules = mine_rules(
        Dataset(spark, data_dir).baskets(), STRONG_ANTECEDENT_THRESHOLDS, COHORT_KEY
    )
    lhs_support = "num_lhs / num_transactions AS lhs_support"
    return rules.selectExpr(
        "cohort", "lhs", "rhs", *_COUNT_COLUMNS[1:], lhs_support, *_METRIC_COLUMNS[:-1]
    )


ANTECEDENT_SUPPORT_RULES_SQL = f"""WITH {COHORT_COUNTS_CTE}
SELECT grp AS cohort, lhs, rhs, l AS num_lhs, r AS num_rhs, f AS num_both, l / n AS lhs_support,
       support, confidence, lift
FROM pairs WHERE l >= 0.01 * n AND f >= 0.4 * l AND n * f > l * r"""


def support_definition_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each antecedent-support rule with the reason, if any, it fails under pair support."""
    rules = mine_rules(
        Dataset(spark, data_dir).baskets(), STRONG_ANTECEDENT_THRESHOLDS, COHORT_KEY
    )
    verdict = (
        when(
            ~meets_threshold("num_rhs", STRONG_THRESHOLDS.min_support),
            "rare_consequent",
        )
        .when(~meets_threshold("num_both", STRONG_THRESHOLDS.min_support), "rare_pair")
        .when(
            ~exceeds_threshold("num_both", STRONG_THRESHOLDS.min_confidence, "num_lhs"),
            "confidence_tie",
        )
        .otherwise("both")
    )
    return rules.select(
        "cohort", "lhs", "rhs", "support", "confidence", verdict.alias("verdict")
    )


SUPPORT_DEFINITION_GAP_SQL = f"""WITH {COHORT_COUNTS_CTE}
SELECT grp AS cohort, lhs, rhs, support, confidence,
       CASE WHEN r < 0.01 * n THEN 'rare_consequent' WHEN f < 0.01 * n THEN 'rare_pair'
            WHEN f = 0.4 * l THEN 'confidence_tie' ELSE 'both' END AS verdict
FROM pairs WHERE l >= 0.01 * n AND f >= 0.4 * l AND n * f > l * r"""


def threshold_sweep_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine each cohort's rules at the nine default support and confidence combinations."""
    rules = threshold_sweep(
        Dataset(spark, data_dir).baskets(), DEFAULT_GRID, COHORT_KEY
    )
    run_columns = ["cohort", "iteration", "lhs", "rhs", "min_support", "min_confidence"]
    return rules.select(*run_columns, "num_both", "confidence", "lift")


THRESHOLD_SWEEP_RULES_SQL = f"""WITH {COHORT_COUNTS_CTE}, {DEFAULT_RUNS_CTE}
SELECT grp AS cohort, iteration, lhs, rhs, s::DOUBLE AS min_support, c::DOUBLE AS min_confidence,
       f AS num_both, confidence, lift
FROM pairs JOIN runs ON f >= s * n AND f > c * l AND n * f > l * r"""


def clinic_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine strong rules for each clinic, computing metrics from that clinic's prescriptions."""
    rules = mine_rules(
        Dataset(spark, data_dir).baskets("clinic_id"), CLINIC_THRESHOLDS, ["clinic_id"]
    )
    return rules.select(
        "clinic_id", "lhs", "rhs", "num_transactions", "num_both", "confidence", "lift"
    )


CLINIC_RULES_SQL = f"""WITH {CLINIC_COUNTS_CTE}, {rules_sql(0.01, 0.4, min_count=5)}
SELECT grp AS clinic_id, lhs, rhs, n AS num_transactions, f AS num_both, confidence, lift
FROM rules"""


def order_brand_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine retail orders for brands bought together more often than expected by chance."""
    dataset = Dataset(spark, data_dir)
    brands = dataset.table("part").filter("p_brand <> ''")
    line_items = dataset.table("lineitem").join(brands, expr("l_partkey = p_partkey"))
    baskets = build_baskets(
        line_items.selectExpr("l_orderkey AS tid", "p_brand AS item")
    )
    return mine_rules(baskets, BRAND_THRESHOLDS).select(
        "lhs", "rhs", *_COUNT_COLUMNS, *_METRIC_COLUMNS
    )


ORDER_BRAND_RULES_SQL = f"""WITH
held AS (
    SELECT DISTINCT 0 AS grp, l_orderkey AS tid, p_brand AS item
    FROM lineitem JOIN part ON l_partkey = p_partkey WHERE p_brand <> ''),
{COUNTS_CTE}, {rules_sql(0.02, 0.15)}
SELECT lhs, rhs, n AS num_transactions, l AS num_lhs, r AS num_rhs, f AS num_both,
       support, confidence, lift, conviction
FROM rules"""


def next_visit_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine rules linking a drug to drugs added at the patient's next visit, within four weeks."""
    transitions = build_visit_transitions(
        Dataset(spark, data_dir).lines(), FOLLOW_UP_DAYS, COHORT_KEY
    )
    return mine_addition_rules(
        transitions, BROAD_THRESHOLDS.min_support, COHORT_KEY
    ).selectExpr(
        "cohort",
        "lhs AS earlier_drug",
        "rhs AS added_drug",
        "num_both AS n_steps",
        "support",
        "confidence",
    )


NEXT_VISIT_RULES_SQL = """WITH
visits AS (
    SELECT cohort, patient_id, visit_date, list(DISTINCT replace(drug_name, ' ', '')) AS drugs
    FROM prescription_lines
    WHERE patient_id IS NOT NULL AND visit_date IS NOT NULL AND replace(drug_name, ' ', '') <> ''
    GROUP BY ALL),
steps AS (
    SELECT cohort, drugs, lead(drugs) OVER history AS later
    FROM visits WINDOW history AS (PARTITION BY cohort, patient_id ORDER BY visit_date)
    QUALIFY lead(visit_date) OVER history - visit_date <= 28),
starts AS (
    SELECT cohort, n, earlier_drug, drugs, later,
           count(*) OVER (PARTITION BY cohort, earlier_drug) AS l
    FROM (SELECT *, count(*) OVER (PARTITION BY cohort) AS n FROM steps),
         unnest(drugs) t(earlier_drug))
SELECT cohort, earlier_drug, added_drug, count(*) AS n_steps, n_steps / n AS support,
       n_steps / l AS confidence
FROM starts, unnest(later) t(added_drug) WHERE NOT list_contains(drugs, added_drug)
GROUP BY cohort, earlier_drug, added_drug, n, l HAVING n_steps >= 0.005 * n"""


def cohort_rule_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each strong rule in every cohort to separate shared from disease-specific rules."""
    comparison = compare_rules_across_groups(
        Dataset(spark, data_dir).baskets(), STRONG_THRESHOLDS, COHORT_KEY
    )
    return comparison.selectExpr(
        "lhs",
        "rhs",
        "cohort",
        "num_both",
        *_METRIC_COLUMNS[:-1],
        "is_rule",
        "n_groups AS n_cohorts",
    )


COHORT_RULE_CONTRAST_SQL = f"""WITH {STRONG_RULES_CTE},
cells AS (FROM (SELECT lhs, rhs, count(*) AS n_cohorts FROM rules GROUP BY ALL), totals)
SELECT c.lhs, c.rhs, c.grp AS cohort, coalesce(j.f, 0) AS num_both, num_both / c.n AS support,
       num_both / a.freq AS confidence, c.n * num_both / (a.freq * b.freq) AS lift,
       u.f IS NOT NULL AS is_rule, n_cohorts
FROM cells c
LEFT JOIN joint j USING (grp, lhs, rhs)
LEFT JOIN rules u USING (grp, lhs, rhs)
LEFT JOIN singles a ON a.grp = c.grp AND a.item = c.lhs
LEFT JOIN singles b ON b.grp = c.grp AND b.item = c.rhs"""


def yearly_rule_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute strong rules' support and confidence by year of each prescription's earliest date."""
    baskets = Dataset(spark, data_dir).baskets(visit_year=expr("year(min(visit_date))"))
    return evaluate_rules_by_slice(
        baskets, STRONG_THRESHOLDS, COHORT_KEY, "visit_year"
    ).selectExpr(
        "cohort",
        "lhs",
        "rhs",
        "visit_year",
        "num_transactions AS n_baskets",
        "num_lhs",
        "num_both",
        "support",
        "confidence",
    )


YEARLY_RULE_TRENDS_SQL = f"""WITH {STRONG_RULES_CTE},
dated AS (
    SELECT grp, year(min(visit_date))::INT AS visit_year, list(item) AS items
    FROM kept GROUP BY grp, tid HAVING visit_year IS NOT NULL)
SELECT grp AS cohort, lhs, rhs, visit_year, count(*) AS n_baskets,
       count(*) FILTER (list_contains(items, lhs)) AS num_lhs,
       count(*) FILTER (list_has_all(items, [lhs, rhs])) AS num_both,
       num_both / n_baskets AS support, num_both / nullif(num_lhs, 0) AS confidence
FROM dated JOIN rules USING (grp) GROUP BY grp, lhs, rhs, visit_year"""


def pair_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run pairwise independence tests on drugs that each have at least 1% support in a cohort."""
    test_results = run_independence_tests(
        Dataset(spark, data_dir).baskets(), STRONG_THRESHOLDS.min_support, COHORT_KEY
    )
    stat_columns = ["num_both", "expected", "chi_square", "odds_ratio", "direction"]
    return test_results.selectExpr(
        "cohort", "lhs AS drug_a", "rhs AS drug_b", *stat_columns
    )


PAIR_SIGNIFICANCE_SQL = f"""WITH {STRONG_RULES_CTE},
cells AS (
    SELECT a.grp, a.item AS drug_a, b.item AS drug_b, a.n::HUGEINT AS n, a.freq AS l, b.freq AS r,
           coalesce(j.f, 0) AS f
    FROM ranked a
    JOIN ranked b ON b.grp = a.grp AND a.item < b.item
    LEFT JOIN joint j ON j.grp = a.grp AND lhs = a.item AND rhs = b.item)
SELECT grp AS cohort, drug_a, drug_b, f AS num_both, l * r / n AS expected,
       n * (n * f - l * r) ^ 2 / nullif(l * r * (n - l) * (n - r), 0) AS chi_square,
       f * (n - l - r + f) / nullif((l - f) * (r - f), 0) AS odds_ratio,
       sign(n * f - l * r)::INT AS direction
FROM cells"""


def rule_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top three drugs missing from each prescription, with their supporting rules."""
    with cached(Dataset(spark, data_dir).baskets()) as baskets:
        rules = mine_rules(baskets, BROAD_THRESHOLDS, COHORT_KEY)
        recommendations = materialize(
            recommend_items(baskets, rules, NUM_RECOMMENDATIONS, COHORT_KEY)
        )
    return recommendations.selectExpr(
        "cohort", "tid AS prescription_id", "place", "rhs AS drug", "lhs", "confidence"
    )


RULE_SUGGESTIONS_SQL = f"""WITH {BROAD_RULES_CTE},
candidates AS (
    SELECT grp, tid, lhs, rhs, confidence
    FROM baskets JOIN rules USING (grp)
    WHERE list_contains(items, lhs) AND NOT list_contains(items, rhs)
    QUALIFY row_number() OVER (PARTITION BY grp, tid, rhs ORDER BY confidence DESC, lhs) = 1)
SELECT grp AS cohort, tid AS prescription_id,
       row_number() OVER (PARTITION BY grp, tid ORDER BY confidence DESC, rhs)::INT AS place,
       rhs AS drug, lhs, confidence
FROM candidates QUALIFY place <= 3"""


def rule_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct patients and clinics that support each strongly linked pair.

    Support concentrated in one clinic indicates a local prescribing pattern, not a general one. A
    prescription with conflicting IDs across its lines uses the minimum patient ID and clinic ID.
    """
    join_keys = ["cohort", "lhs", "rhs"]
    source_aggs = {"patient_id": F.min("patient_id"), "clinic_id": F.min("clinic_id")}
    with cached(Dataset(spark, data_dir).baskets(**source_aggs)) as baskets:
        pairs = get_linked_pairs(
            mine_rules(baskets, STRONG_THRESHOLDS, COHORT_KEY), COHORT_KEY
        )
        patient_stats = summarize_pair_sources(baskets, pairs, "patient_id", COHORT_KEY)
        clinic_stats = summarize_pair_sources(baskets, pairs, "clinic_id", COHORT_KEY)
        return materialize(
            pairs.join(
                patient_stats.selectExpr(*join_keys, "n_sources AS n_patients"),
                join_keys,
                "left",
            )
            .join(
                clinic_stats.toDF(*join_keys, "n_clinics", "top_clinic_share"),
                join_keys,
                "left",
            )
            .fillna(0, ["n_patients", "n_clinics"])
            .withColumnsRenamed({"lhs": "drug_a", "rhs": "drug_b"})
        )


RULE_PROVENANCE_SQL = f"""WITH {STRONG_RULES_CTE},
owned AS (
    SELECT grp, min(patient_id) AS patient, min(clinic_id) AS clinic, list(item) AS items
    FROM kept GROUP BY grp, tid)
SELECT grp AS cohort, a AS drug_a, b AS drug_b, count(DISTINCT patient) AS n_patients,
       count(DISTINCT clinic) AS n_clinics,
       list_max(map_values(histogram(clinic))) / count(clinic) AS top_clinic_share
FROM links JOIN owned USING (grp) WHERE list_has_all(items, [a, b]) GROUP BY ALL"""


def pair_dose_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median dose ratio for each strongly linked drug pair."""
    dataset = Dataset(spark, data_dir)
    pairs = materialize(
        get_linked_pairs(
            mine_rules(dataset.baskets(), STRONG_THRESHOLDS, COHORT_KEY), COHORT_KEY
        )
    )
    transactions = get_valid_transactions(dataset.lines(), COHORT_KEY).withColumn(
        "dose", valid_dose_or_null("dose_grams")
    )
    ratios = compute_dose_ratios(transactions, pairs, COHORT_KEY)
    return ratios.toDF("cohort", "drug_a", "drug_b", "n_dosed", "median_ratio")


PAIR_DOSE_RATIOS_SQL = f"""WITH {STRONG_RULES_CTE},
doses AS (
    SELECT grp, tid, item, max(dose_grams) AS dose
    FROM kept WHERE dose_grams > 0 AND isfinite(dose_grams) GROUP BY ALL)
SELECT k.grp AS cohort, a AS drug_a, b AS drug_b, count(*) AS n_dosed,
       list_sort(list(x.dose / y.dose))[(count(*) + 1) // 2] AS median_ratio
FROM links k
JOIN doses x ON x.grp = k.grp AND x.item = a
JOIN doses y ON y.grp = k.grp AND y.item = b AND y.tid = x.tid
GROUP BY ALL"""
