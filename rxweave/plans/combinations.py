"""Frequent itemsets and association rules for drug combinations of any size."""

from pyspark.sql import DataFrame, SparkSession

from rxweave.functions.measures import percent, meets_threshold
from rxweave.operators import itemsets
from rxweave.operators.projected import mine_projected_itemsets
from rxweave.plans.dataset import BROAD_THRESHOLDS, COHORT_KEY, Dataset
from rxweave.plans.shared_sql import COHORT_COUNTS_CTE
from rxweave.runtime import new_scratch_path
from rxweave.workflows.cohorts import export_combination_rules

TOP_COMBINATIONS = 10
# One tenth of the lowest default support, and a minimum count high enough to indicate a pattern.
NICHE_SUPPORT, NICHE_COUNT = 0.0005, 5


def itemsets_sql(min_support: float, min_count: int = 1) -> str:
    """Build CTEs for `itemsets`, extended one drug at a time, and their (member, rest) `splits`."""
    return f"""{COHORT_COUNTS_CTE},
growing(grp, tid, n, drugs) AS (
    SELECT grp, tid, n, [item] FROM held JOIN singles USING (grp, item) WHERE freq >= {min_support} * n
    UNION ALL
    SELECT grp, tid, n, list_append(drugs, item)
    FROM growing JOIN held USING (grp, tid) WHERE item > drugs[-1]
    QUALIFY count(*) OVER (PARTITION BY grp, drugs, item) >= greatest({min_support} * n, {min_count})),
itemsets AS (SELECT grp, n, drugs, count(*) AS freq FROM growing GROUP BY ALL),
splits AS (
    SELECT s.grp, s.n, s.freq AS f, member, rest, a.freq AS member_freq, b.freq AS rest_freq
    FROM (SELECT *, [drug FOR drug IN drugs IF drug <> member] AS rest
          FROM itemsets, unnest(drugs) t(member)) s
    JOIN singles a ON a.grp = s.grp AND a.item = member
    JOIN itemsets b ON b.grp = s.grp AND b.drugs = rest)"""


def _mine_cohort_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    return itemsets.frequent_itemsets(
        Dataset(spark, folder).baskets(), BROAD_THRESHOLDS.min_support, COHORT_KEY
    )


def frequent_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the drug itemsets found in at least 0.5% of a cohort's prescriptions."""
    return _mine_cohort_itemsets(spark, folder).selectExpr(
        "cohort",
        "items AS drugs",
        "size(items) AS n_drugs",
        "freq",
        "freq / num_transactions AS support",
    )


FREQUENT_ITEMSETS_SQL = f"""WITH RECURSIVE {itemsets_sql(0.005)}
SELECT grp AS cohort, drugs, len(drugs)::INT AS n_drugs, freq, freq / n AS support FROM itemsets"""


def closed_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the closed frequent itemsets, from which all frequent itemset counts can be derived."""
    closed = itemsets.closed_itemsets(_mine_cohort_itemsets(spark, folder), COHORT_KEY)
    return closed.selectExpr("cohort", "items AS drugs", "freq", "is_maximal")


CLOSED_ITEMSETS_SQL = f"""WITH RECURSIVE {itemsets_sql(0.005)}
SELECT s.grp AS cohort, drugs, freq, count(f) = 0 AS is_maximal
FROM itemsets s LEFT JOIN splits t ON t.grp = s.grp AND rest = drugs
GROUP BY ALL HAVING max(f) IS DISTINCT FROM freq"""


def one_to_many_rules(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export and return association rules from one drug to the rest of a frequent itemset."""
    output = output or new_scratch_path(spark, "rules")
    baskets = Dataset(spark, folder).baskets()
    rules = export_combination_rules(baskets, output, BROAD_THRESHOLDS)
    count_exprs = ["size(rhs) AS n_rhs", "num_lhs", "num_rhs", "num_both"]
    return rules.selectExpr(
        "cohort",
        "lhs",
        "rhs",
        *count_exprs,
        "support",
        "confidence",
        "lift",
        "conviction",
    )


ONE_TO_MANY_RULES_SQL = f"""WITH RECURSIVE {itemsets_sql(0.005)}
SELECT grp AS cohort, member AS lhs, rest AS rhs, len(rest)::INT AS n_rhs, member_freq AS num_lhs,
       rest_freq AS num_rhs, f AS num_both, f / n AS support, f / num_lhs AS confidence,
       n * f / (num_lhs * num_rhs) AS lift,
       (1 - num_rhs / n) / nullif(1 - confidence, 0) AS conviction
FROM splits WHERE f > 0.2 * member_freq AND n * f > member_freq * rest_freq"""


def many_to_one_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return rules whose multi-drug antecedent gives higher confidence than any member alone."""
    rules = itemsets.many_to_one_rules(
        _mine_cohort_itemsets(spark, folder), BROAD_THRESHOLDS, COHORT_KEY
    )
    return rules.select(
        "cohort", "lhs", "rhs", "num_both", "confidence", "lift", "best_single"
    )


MANY_TO_ONE_RULES_SQL = f"""WITH RECURSIVE {itemsets_sql(0.005)}
SELECT s.grp AS cohort, rest AS lhs, member AS rhs, s.f AS num_both, s.f / rest_freq AS confidence,
       s.n * s.f / (rest_freq * member_freq) AS lift, max(p.confidence) AS best_single
FROM splits s JOIN pairs p ON p.grp = s.grp AND p.rhs = member AND list_contains(rest, p.lhs)
WHERE len(rest) > 1 AND s.f > 0.2 * rest_freq AND s.n * s.f > rest_freq * member_freq
GROUP BY s.grp, rest, member, s.f, s.n, rest_freq, member_freq
HAVING s.f / rest_freq > best_single"""


def top_combinations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cohort's ten most frequent pairs and triples, without a support threshold."""
    top_itemsets = itemsets.mine_top_itemsets(
        Dataset(spark, folder).baskets(), (2, 3), TOP_COMBINATIONS, COHORT_KEY
    )
    return top_itemsets.withColumn("support_pct", percent("freq")).selectExpr(
        "cohort", "size AS n_drugs", "place", "items AS drugs", "freq", "support_pct"
    )


TOP_COMBINATIONS_SQL = f"""WITH {COHORT_COUNTS_CTE},
twos AS (
    SELECT grp, tid, [a.item, b.item] AS drugs
    FROM held a JOIN held b USING (grp, tid) WHERE a.item < b.item),
threes AS (
    SELECT grp, tid, list_append(drugs, item)
    FROM twos JOIN held USING (grp, tid) WHERE item > drugs[2]),
counted AS (SELECT grp, drugs, count(*) AS freq FROM (FROM twos UNION ALL FROM threes) GROUP BY ALL)
SELECT grp AS cohort, len(drugs)::INT AS n_drugs,
       row_number() OVER (PARTITION BY grp, n_drugs ORDER BY freq DESC, drugs)::INT AS place,
       drugs, freq, 100 * freq / n AS support_pct
FROM counted JOIN totals USING (grp) QUALIFY place <= 10"""


def recurring_combinations(spark: SparkSession, folder: str) -> DataFrame:
    """Mine recurring drug combinations at very low support and measure their association strength.

    `all_confidence` is the itemset's count divided by that of its most frequent drug, and
    `max_confidence` uses the least frequent. A `niche` itemset is below every default support.
    """
    baskets = Dataset(spark, folder).baskets()
    mined_itemsets = mine_projected_itemsets(
        baskets, NICHE_SUPPORT, COHORT_KEY, min_count=NICHE_COUNT
    )
    flagged_itemsets = mined_itemsets.filter("size(items) > 1").withColumn(
        "niche", ~meets_threshold("freq", BROAD_THRESHOLDS.min_support)
    )
    return flagged_itemsets.selectExpr(
        "cohort",
        "items AS drugs",
        "size(items) AS n_drugs",
        "freq",
        "freq / num_transactions AS support",
        "freq / array_max(item_freqs) AS all_confidence",
        "freq / array_min(item_freqs) AS max_confidence",
        "niche",
    )


RECURRING_COMBINATIONS_SQL = f"""WITH RECURSIVE {itemsets_sql(NICHE_SUPPORT, NICHE_COUNT)}
SELECT grp AS cohort, drugs, len(drugs)::INT AS n_drugs, s.freq, s.freq / s.n AS support,
       s.freq / max(a.freq) AS all_confidence, s.freq / min(a.freq) AS max_confidence,
       s.freq < {BROAD_THRESHOLDS.min_support} * s.n AS niche
FROM (SELECT *, unnest(drugs) AS item FROM itemsets) s JOIN singles a USING (grp, item)
WHERE len(drugs) > 1 GROUP BY grp, drugs, s.freq, s.n"""
