"""Common table expressions shared by the `_SQL` constants.

These are brute-force reference implementations in DuckDB SQL. `grp` is the grouping key. Pair
counts are n (all baskets), l and r (baskets with each item) and f (baskets with both).
"""

from rxweave.functions.herbal import FEATURES


def basket_items_sql(group_key: str = "cohort") -> str:
    """Build the `kept` (valid prescription lines) and `held` (distinct drugs per basket) CTEs."""
    return f"""
kept AS (
    SELECT *, {group_key} AS grp, prescription_id AS tid, replace(drug_name, ' ', '') AS item
    FROM prescription_lines WHERE grp IS NOT NULL AND tid IS NOT NULL AND item <> ''),
held AS (SELECT DISTINCT grp, tid, item FROM kept)"""


COUNTS_CTE = """
baskets AS (SELECT grp, tid, list(item ORDER BY item) AS items FROM held GROUP BY ALL),
totals AS (SELECT grp, count(DISTINCT tid) AS n FROM held GROUP BY ALL),
singles AS (SELECT grp, item, n, count(*) AS freq FROM held JOIN totals USING (grp) GROUP BY ALL),
joint AS (
    SELECT grp, a.item AS lhs, b.item AS rhs, count(*) AS f
    FROM held a JOIN held b USING (grp, tid) WHERE a.item <> b.item GROUP BY ALL),
pairs AS (
    SELECT j.*, a.n, a.freq AS l, b.freq AS r, f / a.n AS support, f / l AS confidence,
           a.n * f / (l * r) AS lift, (1 - r / a.n) / nullif(1 - f / l, 0) AS conviction
    FROM joint j
    JOIN singles a ON a.grp = j.grp AND a.item = lhs
    JOIN singles b ON b.grp = j.grp AND b.item = rhs)"""

COHORT_COUNTS_CTE = f"{basket_items_sql()}, {COUNTS_CTE}"
CLINIC_COUNTS_CTE = f"{basket_items_sql('clinic_id')}, {COUNTS_CTE}"

FILE_COUNTS_CTE = rf"""
split AS (
    SELECT file_name, regexp_split_to_array(trim(line_text, ' ' || chr(9)), ' +|,|\t') AS fields
    FROM claim_file_lines),
kept AS (
    SELECT file_name AS grp, fields[1] AS tid, fields[5] AS item FROM split WHERE len(fields) >= 5),
held AS (SELECT DISTINCT * FROM kept), {COUNTS_CTE}"""

CLAIM_VALIDATION_CTE = """
claim_fields AS (
    SELECT *, CASE
        WHEN regexp_full_match(line_text || ',', '(?:(?:"(?:[^"]|"")*"|[^",]*),){7}') THEN
        [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
         FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)]
        END AS fields
    FROM claim_file_lines),
verdicts AS (
    SELECT *, replace(fields[1], ' ', '') AS tid, replace(fields[5], ' ', '') AS item, CASE
        WHEN trim(line_text, ' ' || chr(9)) = '' THEN 'blank'
        WHEN starts_with(line_text, '#') THEN 'comment'
        WHEN starts_with(line_text, 'TID,') THEN 'header'
        WHEN fields IS NULL THEN 'malformed'
        WHEN tid = '' THEN 'no_id'
        WHEN item = '' THEN 'no_drug'
        ELSE 'ok' END AS verdict
    FROM claim_fields)"""

DEFAULT_RUNS_CTE = """
runs AS (
    SELECT i::INT AS iteration,
           [0.005, 0.0075, 0.01][i // 3 + 1] AS s, [0.2, 0.3, 0.4][i % 3 + 1] AS c
    FROM range(9) t(i))"""

STUDY_RUNS_CTE = """
study_runs AS (
    SELECT *, s::VARCHAR::DECIMAL(18, 12) AS exact_s, c::VARCHAR::DECIMAL(18, 12) AS exact_c,
           (row_number() OVER (PARTITION BY cohort ORDER BY s, c) - 1)::INT AS iteration,
           printf('S%04dp_C%02dp', round(100 * exact_s)::INT, round(exact_c)::INT) AS run_tag,
           collection_name || '_(Support=' || s || '%, Confidence=' || c || '%)' AS name
    FROM (SELECT DISTINCT cohort, collection_name, title, file_name, s, c
          FROM studies, unnest(supports_pct) x(s), unnest(confidences_pct) y(c)
          WHERE s > 0 AND s <= 100 AND c > 0 AND c <= 100))"""


def rules_sql(min_support: float, min_confidence: float, min_count: int = 1) -> str:
    """Build CTEs for the `rules` in `pairs`, their `nodes` and `links`, and `ranked` frequent items."""
    return f"""
rules AS (
    FROM pairs
    WHERE f >= {min_support} * n AND f >= {min_count} AND f > {min_confidence} * l AND n * f > l * r),
ranked AS (
    SELECT *, 100 * freq / n AS support_pct, rank() OVER (PARTITION BY grp ORDER BY item) - 1 AS id
    FROM singles WHERE freq >= {min_support} * n),
nodes AS (FROM ranked k SEMI JOIN rules u ON u.grp = k.grp AND k.item IN (lhs, rhs)),
links AS (SELECT DISTINCT grp, least(lhs, rhs) AS a, greatest(lhs, rhs) AS b FROM rules)"""


BROAD_RULES_CTE = f"{COHORT_COUNTS_CTE}, {rules_sql(0.005, 0.2)}"
STRONG_RULES_CTE = f"{COHORT_COUNTS_CTE}, {rules_sql(0.01, 0.4)}"

# Greedy modularity clustering of `links`, one merge per graph per step. Requires WITH RECURSIVE.
COMMUNITIES_CTE = """
arcs AS (SELECT grp, a AS node, b AS other FROM links UNION ALL SELECT grp, b, a FROM links),
merging(grp, node, part, step) AS (
    SELECT DISTINCT grp, node, node, 0 FROM arcs
    UNION ALL (
        WITH placed AS (
            SELECT e.grp, x.part AS p, y.part AS q, count(*) AS weight
            FROM arcs e
            JOIN merging x ON x.grp = e.grp AND x.node = e.node
            JOIN merging y ON y.grp = e.grp AND y.node = e.other
            GROUP BY ALL),
        volumes AS (
            SELECT grp, p, sum(weight) AS d, sum(sum(weight)) OVER (PARTITION BY grp) AS ends
            FROM placed GROUP BY grp, p),
        best AS (
            SELECT e.grp, e.p, e.q, x.ends * weight - x.d * y.d AS gain
            FROM placed e
            JOIN volumes x ON x.grp = e.grp AND x.p = e.p
            JOIN volumes y ON y.grp = e.grp AND y.p = e.q
            WHERE e.p < e.q AND gain > 0
            QUALIFY row_number() OVER (PARTITION BY e.grp ORDER BY gain DESC, e.p, e.q) = 1)
        SELECT grp, node, CASE WHEN part = q THEN p ELSE part END, step + 1
        FROM merging JOIN best USING (grp))),
membership AS (
    SELECT *, dense_rank() OVER (PARTITION BY grp ORDER BY part) - 1 AS number,
           'G' || number AS community
    FROM (SELECT grp, node, arg_max(part, step) AS part FROM merging GROUP BY ALL)),
placed_arcs AS (
    SELECT e.*, x.community, x.community = y.community AS inside
    FROM arcs e
    JOIN membership x ON x.grp = e.grp AND x.node = e.node
    JOIN membership y ON y.grp = e.grp AND y.node = e.other),
scores AS (
    SELECT grp, count(*) AS n_communities, sum(e) / sum(d) - sum(d * d) / sum(d) ^ 2 AS modularity
    FROM (SELECT grp, count(*) AS d, sum(inside::INT) AS e FROM placed_arcs GROUP BY grp, community)
    GROUP BY grp)"""

DRUG_FEATURES_CTE = rf"""
known_features AS (
    SELECT drug_name AS item, line_no,
           [CASE WHEN regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?') THEN cell::DOUBLE END
            FOR cell IN [{", ".join(FEATURES)}]] AS features
    FROM drug_features WHERE upper(drug_name) <> 'DRUGNAME'
    QUALIFY line_no = max(line_no) OVER (PARTITION BY drug_name))"""

FEATURE_COUNTS_EXPR = "[{}]".format(
    ", ".join(f"count(*) FILTER (features[{i + 1}] > 0)" for i in range(len(FEATURES)))
)

DRUG_NAMES_CTE = """
latest_names AS (
    SELECT trim(drug_name, ' ' || chr(9)) AS item, drug_type, latin, pinyin, kampo,
           [replace(trim(coalesce(name, ''), ' ' || chr(9)), ' ', '-')
            FOR name IN [latin, pinyin, kampo]] AS hyphenated
    FROM drug_names WHERE upper(drug_type) IS DISTINCT FROM 'TYPE' AND item <> ''
    QUALIFY line_no = max(line_no) OVER (PARTITION BY item)),
known_names AS (
    SELECT *, coalesce(array_to_string(
        ['"' || name || '"' FOR name IN hyphenated IF name <> ''], ' OR '), '') AS search_term
    FROM latest_names)"""


def normalize_phrase_sql(text_expr: str) -> str:
    tokens = rf"regexp_extract_all({text_expr}, '[\pL\pN]+')"
    return f"coalesce(lower(array_to_string({tokens}, ' ')), '')"


def mentions_sql(articles_table: str = "abstracts") -> str:
    """Build the `named` CTE, which joins each article to the drugs it mentions."""
    return f"""{DRUG_NAMES_CTE},
texts AS (SELECT doc_id, pub_year, ' ' || {normalize_phrase_sql("doc_text")} || ' ' AS words FROM {articles_table}),
aliases AS (
    SELECT item, {normalize_phrase_sql("name")} AS phrase
    FROM known_names, unnest([latin, pinyin, kampo]) t(name)),
named AS (
    SELECT DISTINCT texts.*, item
    FROM texts JOIN aliases ON phrase <> '' AND contains(words, ' ' || phrase || ' '))"""


def hits_sql(articles_table: str = "abstracts") -> str:
    """Build the `hits` CTE (`named` joined to matching cohort keywords) and its `supported` summary."""
    return f"""{mentions_sql(articles_table)},
keywords AS (
    FROM (SELECT DISTINCT cohort, {normalize_phrase_sql("keyword")} AS keyword FROM mechanism_keywords)
    WHERE cohort IS NOT NULL AND keyword <> ''),
hits AS (FROM named JOIN keywords ON contains(words, ' ' || keyword || ' ')),
supported AS (
    SELECT cohort, item, list_sort(list(DISTINCT keyword)) AS mechanisms,
           count(DISTINCT doc_id) AS n_docs
    FROM hits GROUP BY ALL)"""


DOCUMENTS_CTE = r"""
listed AS (FROM result_files WHERE regexp_full_match(file_path, 'incoming/[^/]*\.(?i:json)')),
documents AS (
    SELECT file_path, doc, doc ->> '$.data.collection' AS collection,
           string_split(collection, '.')[2] AS cohort
    FROM (SELECT file_path, try_cast(file_text AS JSON) AS doc FROM listed)
    WHERE json_type(doc) = 'OBJECT'),
node_entries AS (
    SELECT file_path, cohort, (generate_subscripts(entries, 1) - 1)::INT AS node_pos,
           unnest(entries) -> 'data' AS data
    FROM (SELECT *, doc -> '$.elements.nodes[*]' AS entries FROM documents)),
edge_entries AS (
    SELECT file_path, cohort, collection, (generate_subscripts(entries, 1) - 1)::INT AS edge_pos,
           unnest(entries) -> 'data' AS data
    FROM (SELECT *, doc -> '$.elements.edges[*]' AS entries FROM documents))"""
