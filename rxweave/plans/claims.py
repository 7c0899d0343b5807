"""Process raw prescription claim files from the table that archives their lines."""

from pyspark.sql import DataFrame, SparkSession

from rxweave.plans.dataset import DRUG_FIELD, Dataset
from rxweave.plans.shared_sql import (
    CLAIM_VALIDATION_CTE,
    FILE_COUNTS_CTE,
    STUDY_RUNS_CTE,
)
from rxweave.runtime import new_scratch_path
from rxweave.workflows.claim_files import validate_claims
from rxweave.workflows.file_sweep import sweep_claim_files
from rxweave.workflows.typed_files import load_typed_files


def validate_claim_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Count each file's lines by validation result and quarantine the invalid ones."""
    output = output or new_scratch_path(spark, "validation")
    lines = Dataset(spark, folder).table("claim_file_lines")
    return validate_claims(lines, output)


VALIDATE_CLAIM_FILES_SQL = f"""WITH {CLAIM_VALIDATION_CTE},
marked AS (
    SELECT file_name, line_id,
           CASE WHEN verdict = 'ok'
                 AND line_id > min(line_id) OVER (PARTITION BY file_name, line_text)
                THEN 'repeat' ELSE verdict END AS verdict
    FROM verdicts)
SELECT file_name, verdict, count(*) AS n_lines, min(line_id) AS first_line_id
FROM marked GROUP BY ALL"""


def infer_csv_types(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Infer each file's schema from all its values, write a typed table and return the types."""
    output = output or new_scratch_path(spark, "typed")
    report = load_typed_files(Dataset(spark, folder).table("claim_file_lines"), output)
    schema_cols = ["file_name", "column_pos", "column_name", "column_type"]
    return report.select(*schema_cols, "n_records", "n_missing", "deciding_line_id")


INFER_CSV_TYPES_SQL = r"""WITH
split AS (
    SELECT *, [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
               FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)]
              AS fields
    FROM claim_file_lines
    WHERE trim(line_text, ' ' || chr(9)) <> '' AND NOT starts_with(line_text, '#')
      AND regexp_full_match(line_text || ',', '(?:(?:"(?:[^"]|"")*"|[^",]*),)*')),
headers AS (FROM split QUALIFY line_id = min(line_id) OVER (PARTITION BY file_name)),
cells AS (
    SELECT file_name, s.line_id, generate_subscripts(s.fields, 1) AS place,
           trim(unnest(s.fields), ' ') AS cell
    FROM split s JOIN headers h USING (file_name)
    WHERE s.line_text <> h.line_text AND len(s.fields) = len(h.fields)),
graded AS (
    SELECT *, CASE WHEN cell = '' THEN NULL
        WHEN NOT regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN 4
        WHEN regexp_matches(cell, '[.eE]') OR try_cast(cell AS BIGINT) IS NULL THEN 3
        WHEN try_cast(cell AS INT) IS NULL THEN 2 ELSE 1 END AS grade
    FROM cells)
SELECT file_name, (place - 1)::INT AS column_pos, column_name,
       ['int', 'bigint', 'double', 'string'][coalesce(max(grade), 4)] AS column_type,
       count(cell) AS n_records, count(cell) - count(grade) AS n_missing,
       first(line_id ORDER BY grade DESC, line_id) FILTER (grade > 0) AS deciding_line_id
FROM (SELECT file_name, generate_subscripts(fields, 1) AS place, unnest(fields) AS column_name
      FROM headers)
LEFT JOIN graded USING (file_name, place) GROUP BY file_name, place, column_name"""


def resumable_file_sweep(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write result files for every study run and return each run's status and counts."""
    output = output or new_scratch_path(spark, "sweep")
    dataset = Dataset(spark, folder)
    studies = dataset.table("studies")
    lines = dataset.table("claim_file_lines")
    run_statuses = sweep_claim_files(
        studies, lines, output, dataset.metadata(), DRUG_FIELD
    )
    run_cols = ["cohort", "iteration", "support_pct", "confidence_pct", "status"]
    return run_statuses.select(*run_cols, "n_baskets", "n_rules", "n_nodes", "n_edges")


RESUMABLE_FILE_SWEEP_SQL = f"""WITH {FILE_COUNTS_CTE}, {STUDY_RUNS_CTE},
sizes AS (
    SELECT cohort, iteration, count(*) AS rules, list_unique(list(lhs) || list(rhs)) AS nodes,
           count(DISTINCT list_sort([lhs, rhs])) AS edges
    FROM study_runs JOIN pairs ON grp = file_name
    WHERE 100 * f >= exact_s * n AND 100 * f > exact_c * l AND n * f > l * r GROUP BY ALL),
present AS (SELECT DISTINCT file_name, 0::BIGINT AS zero FROM claim_file_lines)
SELECT cohort, iteration, s AS support_pct, c AS confidence_pct,
       CASE WHEN zero IS NULL THEN 'failed' ELSE 'done' END AS status,
       coalesce(n, zero) AS n_baskets, coalesce(rules, zero) AS n_rules,
       coalesce(nodes::BIGINT, zero) AS n_nodes, coalesce(edges, zero) AS n_edges
FROM study_runs
LEFT JOIN present USING (file_name)
LEFT JOIN totals ON grp = file_name
LEFT JOIN sizes USING (cohort, iteration)"""
