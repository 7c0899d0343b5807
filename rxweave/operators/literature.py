"""Phrase matching for drugs and mechanisms of action in articles.

A text mentions a phrase if it contains the phrase's tokens consecutively, ignoring case and
separators. Tokens are runs of letters and digits. Mentions may overlap.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, lit, split, xxhash64

from rxweave.functions.herbal import TRANSLATIONS
from rxweave.functions.names import as_phrase
from rxweave.runtime import materialize


def parse_cohort_keywords(lines: DataFrame) -> DataFrame:
    """Normalize and deduplicate the `keyword` phrases of each `cohort`.

    `n_tokens` is the phrase length and `n_lines` is the number of input lines that produced it.
    """
    return (
        lines.select("cohort", as_phrase("keyword").alias("keyword"))
        .filter("cohort IS NOT NULL AND keyword <> ''")
        .groupBy("cohort", "keyword")
        .agg(expr("size(split(keyword, ' ')) AS n_tokens"), expr("count(*) AS n_lines"))
    )


class Lexicon:
    """Lookup table of phrases to match: all item translations, plus optional extra `terms`.

    `terms` must have a single column of phrases normalized with `as_phrase`.
    """

    def __init__(self, names: DataFrame, terms: DataFrame | None = None):
        aliases = names.select("item", explode(array(*TRANSLATIONS)).alias("name"))
        null_term = lit(None).cast("string").alias("term")
        phrases = aliases.select("item", null_term, as_phrase("name").alias("phrase"))
        if terms is not None:
            term_phrases = terms.toDF("term").selectExpr("term", "term AS phrase")
            phrases = phrases.unionByName(term_phrases, allowMissingColumns=True)
        self._phrases = materialize(
            phrases.filter("phrase <> ''").selectExpr(
                "*",
                "split(phrase, ' ')[0] AS word",
                "size(split(phrase, ' ')) AS length",
            )
        )
        self._longest = self._phrases.selectExpr("nvl(max(length), 1)").first()[0]

    def mentions(
        self, articles: DataFrame, passthrough_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Return the matched `items` and `terms` for each distinct text of a `doc_id`.

        Texts without a match are omitted. Each token is joined once to get the lengths of the
        phrases starting with it, and only spans of those lengths are then looked up. The cost is
        linear in the text length and only matches are shuffled.
        """
        text_keys = ["doc_id", "version", *passthrough_cols]
        tokenized = articles.select(
            "doc_id",
            xxhash64("doc_text").alias("version"),
            *passthrough_cols,
            split(as_phrase("doc_text"), " ").alias("words"),
        )
        return (
            tokenized.selectExpr("*", "posexplode_outer(words) AS (position, word)")
            .selectExpr(
                *text_keys,
                "word",
                f"slice(words, position + 1, {self._longest}) AS span",
            )
            .join(self._phrases.select("word", "length").distinct(), "word")
            .selectExpr(*text_keys, "array_join(slice(span, 1, length), ' ') AS phrase")
            .join(self._phrases, "phrase")
            .groupBy(*text_keys)
            .agg(expr("collect_set(item) AS items"), expr("collect_set(term) AS terms"))
        )


def link_items_to_keywords(mentions: DataFrame, keywords: DataFrame) -> DataFrame:
    """Return item-keyword co-occurrences, one row per text, `item`, `keyword` and `cohort`."""
    return (
        mentions.selectExpr("*", "explode(terms) AS keyword")
        .join(keywords, "keyword")
        .selectExpr("*", "explode(items) AS item")
    )


def find_literature_links(
    articles: DataFrame,
    names: DataFrame,
    keywords: DataFrame,
    contexts: DataFrame | None = None,
) -> DataFrame:
    """Find articles (`doc_id`, `pub_year`) that mention both an `item` and a `cohort`'s `keyword`.

    If `contexts` is given, only its cohorts are included, and an article must also mention the
    cohort's `search_phrase` unless that phrase has no tokens.
    """
    if contexts is None:
        keywords = keywords.selectExpr("cohort", "keyword", "'' AS context")
    else:
        context_phrases = contexts.select(
            "cohort", as_phrase("search_phrase").alias("context")
        )
        keywords = materialize(
            keywords.select("cohort", "keyword").join(context_phrases, "cohort")
        )
    lexicon = Lexicon(
        names, keywords.selectExpr("explode(array(keyword, context))").distinct()
    )
    return (
        link_items_to_keywords(lexicon.mentions(articles, ["pub_year"]), keywords)
        .filter("context = '' OR array_contains(terms, context)")
        .select("cohort", "item", "keyword", "doc_id", "pub_year")
    )


def count_literature_hits(links: DataFrame) -> DataFrame:
    """Return the distinct article count (`n_docs`) and year range per cohort, item and keyword."""
    return links.groupBy("cohort", "item", "keyword").agg(
        expr("count(DISTINCT doc_id) AS n_docs"),
        expr("min(pub_year) AS first_year"),
        expr("max(pub_year) AS last_year"),
    )


def collect_item_mechanisms(hits: DataFrame, min_docs: int = 1) -> DataFrame:
    """Collect the sorted `mechanisms` with at least `min_docs` articles per cohort and item."""
    return (
        hits.filter(f"n_docs >= {min_docs}")
        .groupBy("cohort", "item")
        .agg(expr("sort_array(collect_set(keyword)) AS mechanisms"))
    )


def add_pair_mention_counts(
    pairs: DataFrame, articles: DataFrame, names: DataFrame
) -> DataFrame:
    """Add the number of articles mentioning `item_a`, `item_b` and both to each pair.

    Only the given pairs are checked, so articles that mention hundreds of items stay cheap.
    """
    distinct_pairs = pairs.select("item_a", "item_b").distinct()
    pair_items = distinct_pairs.selectExpr("explode(array(item_a, item_b)) AS item")
    mentions = materialize(
        Lexicon(names.join(pair_items, "item", "left_semi")).mentions(articles)
    )
    item_mentions = mentions.selectExpr("doc_id", "items", "explode(items) AS item_a")
    item_doc_counts = item_mentions.groupBy("item_a").agg(
        expr("count(DISTINCT doc_id) AS n_docs_a")
    )
    pair_doc_counts = (
        item_mentions.join(distinct_pairs, "item_a")
        .filter("array_contains(items, item_b)")
        .groupBy("item_a", "item_b")
        .agg(expr("count(DISTINCT doc_id) AS n_docs_both"))
    )
    count_cols = ["n_docs_a", "n_docs_b", "n_docs_both"]
    return (
        pairs.join(item_doc_counts, "item_a", "left")
        .join(item_doc_counts.toDF("item_b", "n_docs_b"), "item_b", "left")
        .join(pair_doc_counts, ["item_a", "item_b"], "left")
        .fillna(0, count_cols)
        .select(*pairs.columns, *count_cols)
    )
