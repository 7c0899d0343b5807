"""Treatment episodes and sequential patterns across patient visits."""

from pyspark.sql import DataFrame, SparkSession

from rxweave.operators.sequences import mine_frequent_sequences
from rxweave.operators.visits import build_episodes, build_patient_histories
from rxweave.plans.dataset import COHORT_KEY, Dataset

EPISODE_GAP_DAYS = 14
MIN_SEQUENCE_SUPPORT = 0.02
MIN_SEQUENCE_PATIENTS = 10


def treatment_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each patient's treatment episodes, with days covered and drugs common to all visits."""
    episodes = build_episodes(
        Dataset(spark, folder).lines(), EPISODE_GAP_DAYS, COHORT_KEY
    )
    return episodes.withColumnsRenamed(
        {"tid": "patient_id", "n_items": "n_drugs", "kept_items": "kept_drugs"}
    )


TREATMENT_EPISODES_SQL = f"""WITH
visits AS (
    SELECT cohort, patient_id, visit_date, list(DISTINCT replace(drug_name, ' ', '')) AS drugs,
           greatest(max(supply_days), 1) AS supply
    FROM prescription_lines
    WHERE patient_id IS NOT NULL AND visit_date IS NOT NULL AND replace(drug_name, ' ', '') <> ''
    GROUP BY ALL),
marked AS (
    SELECT *, NOT EXISTS (
        FROM visits e
        WHERE e.cohort = v.cohort AND e.patient_id = v.patient_id AND e.visit_date < v.visit_date
          AND v.visit_date - e.visit_date < e.supply + {EPISODE_GAP_DAYS}) AS opens
    FROM visits v),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY cohort, patient_id ORDER BY visit_date) AS number,
           [visit_date + day::INT FOR day IN range(supply)] AS days
    FROM marked),
courses AS (
    SELECT cohort, patient_id, number::INT AS episode_no, list(drugs) AS sets,
           list_distinct(flatten(list(days))) AS days
    FROM numbered GROUP BY ALL)
SELECT cohort, patient_id, episode_no, list_min(days) AS start_date, list_max(days) AS end_date,
       len(sets) AS n_visits, len(days) AS covered_days, list_unique(flatten(sets))::BIGINT n_drugs,
       list_sort(list_reduce(sets, lambda a, b: list_intersect(a, b))) AS kept_drugs
FROM courses"""


def frequent_drug_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Mine sequences of two or more drug sets per cohort, requiring 2% support and ten patients."""
    histories = build_patient_histories(Dataset(spark, folder).lines(), COHORT_KEY)
    sequences = mine_frequent_sequences(
        histories, MIN_SEQUENCE_SUPPORT, COHORT_KEY, MIN_SEQUENCE_PATIENTS
    )
    return sequences.filter("size(items) > 1").selectExpr(
        "cohort",
        "items AS drug_sets",
        "size(items) AS n_steps",
        "freq AS n_patients",
        "freq / num_transactions AS support",
    )
