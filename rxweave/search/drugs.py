"""Search queries for the literature job, pairing each drug's search term with each keyword."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    flatten,
    format_string,
    sort_array,
    translate,
)

from rxweave.functions.herbal import TRANSLATIONS
from rxweave.functions.names import as_phrase
from rxweave.operators.enrich import with_search_terms
from rxweave.operators.groups import cross_join_groups
from rxweave.search.evaluation import search_articles
from rxweave.search.index import ArticleIndex


def _replace_quotes(column: str) -> Column:
    """Replace quotes with spaces so they cannot terminate a phrase. Tokenization is unaffected."""
    return translate(column, '"', " ")


def build_drug_searches(drug_names: DataFrame, keywords: DataFrame) -> DataFrame:
    """Build a `("latin" OR "pinyin" OR "kampo") AND "keyword"` search per `item` and `keyword`.

    Keywords are normalized to phrases. Items without a translation and keywords without any
    tokens are skipped.
    """
    unquoted_names = drug_names.select(
        "item", *(_replace_quotes(column).alias(column) for column in TRANSLATIONS)
    )
    terms = (
        with_search_terms(unquoted_names)
        .filter("search_term1 <> ''")
        .select("item", "search_term1")
    )
    normalized_keywords = (
        keywords.select(
            as_phrase("keyword").alias("keyword"),
            _replace_quotes("keyword").alias("text"),
        )
        .filter("keyword <> ''")
        .groupBy("keyword")
        .agg(F.min("text").alias("text"))
    )
    search = format_string('(%s) AND "%s"', "search_term1", "text").alias("search")
    return cross_join_groups(terms, normalized_keywords, ["keyword"]).select(
        "item", "keyword", search
    )


def find_drug_keyword_matches(
    index: ArticleIndex, drug_names: DataFrame, keywords: DataFrame
) -> DataFrame:
    """Return the `item` and `keyword` positions for each article fetch that mentions both."""

    def collect_positions(clause_index: int) -> Column:
        return sort_array(
            array_distinct(flatten(collect_set(col("positions")[clause_index])))
        )

    return (
        search_articles(index, build_drug_searches(drug_names, keywords))
        .groupBy("item", "keyword", "doc_id", "fetched_at")
        .agg(
            collect_positions(0).alias("name_positions"),
            collect_positions(1).alias("keyword_positions"),
        )
    )


def find_links_in_index(
    index: ArticleIndex, drug_names: DataFrame, keywords: DataFrame
) -> DataFrame:
    """Return the same links as `find_literature_links`, using only the article index."""
    matches = search_articles(
        index, build_drug_searches(drug_names, keywords).join(keywords, "keyword")
    )
    return matches.select("cohort", "item", "keyword", "doc_id", "pub_year")
