"""Literature evidence for drugs and drug combinations."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from rxweave.functions.display import format_node_popup
from rxweave.operators.enrich import build_item_catalog
from rxweave.operators.groups import cross_join_groups
from rxweave.operators.literature import count_literature_hits, add_pair_mention_counts
from rxweave.operators.network import get_linked_pairs
from rxweave.operators.rules import mine_rules
from rxweave.plans.dataset import COHORT_KEY, STRONG_THRESHOLDS, Dataset
from rxweave.plans.shared_sql import (
    DRUG_FEATURES_CTE,
    DRUG_NAMES_CTE,
    STRONG_RULES_CTE,
    hits_sql,
    mentions_sql,
    normalize_phrase_sql,
)
from rxweave.runtime import new_scratch_path
from rxweave.search.drugs import find_drug_keyword_matches
from rxweave.search.index import index_articles

_ALL_DRUGS_CTE = """
every_drug AS (
    SELECT cohort, item, coalesce(mechanisms, []) AS mechanisms, coalesce(n_docs, 0) AS n_docs
    FROM (SELECT DISTINCT cohort, item
          FROM mechanism_keywords, known_names WHERE cohort IS NOT NULL)
    LEFT JOIN supported USING (cohort, item))"""


def _cross_join_cohorts(drugs: DataFrame, dataset: Dataset) -> DataFrame:
    cohorts = dataset.table("mechanism_keywords").select("cohort").dropna().distinct()
    return cross_join_groups(drugs, cohorts, COHORT_KEY)


def build_literature_cache(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and return article counts per cohort, drug and mechanism keyword."""
    output = output or new_scratch_path(spark, "evidence")
    dataset = Dataset(spark, folder)
    literature = replace(
        dataset.literature(),
        catalog=build_item_catalog(dataset.names(), dataset.features()),
    )
    evidence = literature.stored_evidence(output)
    return evidence.selectExpr("cohort", "item AS drug", "keyword", "n_docs")


BUILD_LITERATURE_CACHE_SQL = f"""WITH {hits_sql()}
SELECT cohort, item AS drug, keyword, count(DISTINCT doc_id) AS n_docs FROM hits GROUP BY ALL"""


def search_article_index(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Index the articles and return drug and keyword co-occurrences with their token positions."""
    dataset = Dataset(spark, folder)
    index = index_articles(
        dataset.table("abstracts"), output or new_scratch_path(spark, "index")
    )
    matches = find_drug_keyword_matches(
        index, dataset.names(), dataset.table("mechanism_keywords")
    )
    return matches.withColumnRenamed("item", "drug")


SEARCH_ARTICLE_INDEX_SQL = f"""WITH {DRUG_NAMES_CTE},
texts AS (SELECT DISTINCT doc_id, fetched_at, {normalize_phrase_sql("doc_text")} AS words FROM abstracts),
wanted AS (
    SELECT item, {normalize_phrase_sql("name")} AS phrase
    FROM known_names, unnest([latin, pinyin, kampo]) t(name)
    UNION SELECT NULL, {normalize_phrase_sql("keyword")} FROM mechanism_keywords),
found AS (
    SELECT *, [p FOR p IN range(len(tokens)) IF tokens[p + 1:p + len(sought)] = sought] AS starts
    FROM (SELECT *, string_split(words, ' ') AS tokens, string_split(phrase, ' ') AS sought
          FROM texts JOIN wanted
          ON phrase <> '' AND contains(' ' || words || ' ', ' ' || phrase || ' ')))
SELECT n.item AS drug, k.phrase AS keyword, doc_id, fetched_at,
       list_sort(list_distinct(flatten(list(n.starts))))::INT[] AS name_positions,
       list_sort(list_distinct(flatten(list(k.starts))))::INT[] AS keyword_positions
FROM found n JOIN found k USING (doc_id, fetched_at, words)
WHERE n.item IS NOT NULL AND k.item IS NULL GROUP BY ALL"""


def drug_mechanisms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mechanisms and supporting article count for every translated drug and cohort."""
    dataset = Dataset(spark, folder)
    links = dataset.literature().links()
    evidence = links.groupBy("cohort", "item").agg(
        expr("sort_array(collect_set(keyword)) AS mechanisms"),
        expr("count(DISTINCT doc_id) AS n_docs"),
    )
    drugs = _cross_join_cohorts(dataset.names(), dataset).join(
        evidence, ["cohort", "item"], "left"
    )
    return drugs.selectExpr(
        "cohort",
        "item AS drug",
        "nvl(mechanisms, array()) mechanisms",
        "nvl(n_docs, 0) n_docs",
    )


DRUG_MECHANISMS_SQL = f"""WITH {hits_sql()}, {_ALL_DRUGS_CTE}
SELECT cohort, item AS drug, mechanisms, n_docs FROM every_drug"""


def disease_literature_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Count articles that mention a drug, a mechanism and the study's disease together."""
    dataset = Dataset(spark, folder)
    links = dataset.literature().links(contexts=dataset.table("studies"))
    return count_literature_hits(links).withColumnRenamed("item", "drug")


DISEASE_LITERATURE_HITS_SQL = f"""WITH {hits_sql()},
contexts AS (SELECT cohort, {normalize_phrase_sql("search_phrase")} AS context FROM studies)
SELECT cohort, item AS drug, keyword, count(DISTINCT doc_id) AS n_docs,
       min(pub_year) AS first_year, max(pub_year) AS last_year
FROM hits JOIN contexts USING (cohort)
WHERE context = '' OR contains(words, ' ' || context || ' ') GROUP BY ALL"""


def pair_literature_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Count articles mentioning each drug, and both, for every pair linked by a strong rule."""
    dataset = Dataset(spark, folder)
    rules = mine_rules(dataset.baskets(), STRONG_THRESHOLDS, COHORT_KEY)
    pairs = get_linked_pairs(rules, COHORT_KEY).toDF("cohort", "item_a", "item_b")
    evidence = add_pair_mention_counts(pairs, dataset.articles(), dataset.names())
    return evidence.withColumnsRenamed({"item_a": "drug_a", "item_b": "drug_b"})


PAIR_LITERATURE_EVIDENCE_SQL = f"""WITH {STRONG_RULES_CTE}, {mentions_sql()}
SELECT grp AS cohort, a AS drug_a, b AS drug_b,
       (SELECT count(DISTINCT doc_id) FROM named WHERE item = a) AS n_docs_a,
       (SELECT count(DISTINCT doc_id) FROM named WHERE item = b) AS n_docs_b,
       (SELECT count(DISTINCT doc_id) FROM named x JOIN named y USING (doc_id, words)
        WHERE x.item = a AND y.item = b) AS n_docs_both
FROM links"""


def node_popups(spark: SparkSession, folder: str) -> DataFrame:
    """Build popup text listing the features and mechanisms of every translated drug per cohort."""
    dataset = Dataset(spark, folder)
    drugs = _cross_join_cohorts(
        build_item_catalog(dataset.names(), dataset.features()), dataset
    )
    enriched_drugs = drugs.join(
        dataset.literature().mechanisms(), ["cohort", "item"], "left"
    )
    popup = format_node_popup("features", "mechanisms").alias("popup")
    return enriched_drugs.select("cohort", col("item").alias("drug"), popup)


NODE_POPUPS_SQL = f"""WITH {hits_sql()}, {DRUG_FEATURES_CTE}, {_ALL_DRUGS_CTE},
sections(place, title, skipped, labels) AS (
    VALUES (1, '氣', 0, '熱,溫,平,涼,寒'), (2, '味', 5, '辛,甘,酸,苦,鹹'),
           (3, '經絡', 10, '肝,心,脾,肺,腎,膽,小腸,大腸,胃,膀胱,心包,三焦'), (4, '作用', NULL, NULL)),
filled AS (
    SELECT *, CASE WHEN labels IS NULL THEN mechanisms ELSE
        [label FOR label, i IN string_split(labels, ',') IF features[skipped + i] > 0]
        END AS entries
    FROM (FROM every_drug LEFT JOIN known_features USING (item)), sections)
SELECT cohort, item AS drug, concat(' ',
    string_agg(' ' || title || '(' || array_to_string(entries, ',') || ')', '' ORDER BY place)
        FILTER (len(entries) > 0)) AS popup
FROM filled GROUP BY ALL"""
