"""Answering any number of searches from an article index, with one shuffle of their postings.

The postings of all the words searched for are gathered by text. A phrase is then tried only in the
texts that hold its rarest word, and a search only in those that hold a phrase of its rarest clause.
A word like "radix" in hundreds of names, or a keyword in thousands of searches, multiplies nothing.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    explode,
    expr,
    map_from_entries,
    monotonically_increasing_id,
    posexplode_outer,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from rxweave.functions.names import as_phrase
from rxweave.operators.groups import salted_join
from rxweave.runtime import materialize
from rxweave.search.index import TEXT, ArticleIndex
from rxweave.search.syntax import ACCEPT, compile_search

_STEPS_SCHEMA = (
    "ARRAY<STRUCT<text: STRING, clause: INT, if_found: INT, if_missing: INT>>"
)


def search_articles(
    index: ArticleIndex, searches: DataFrame | Sequence[str]
) -> DataFrame:
    """One row per search and `TEXT` that satisfies it.

    `searches` are strings as `rxweave.search.syntax` describes them, or a table with such a
    `search` column, whose other columns are kept. `positions` has a list for each outermost
    operand of AND, or a single one: the words at which any of its phrases starts, ascending.
    `phrases` names those that were found. Occurrences may overlap.

    A phrase without words occurs nowhere, a null or blank search finds nothing, and a malformed
    one is an error.
    """
    if not isinstance(searches, DataFrame):
        for search in searches:
            compile_search(search)
        listed = pa.table({"search": pa.array(searches, pa.string())})
        searches = index.postings.sparkSession.createDataFrame(listed)
    searches = materialize(
        searches.withColumn("search_no", monotonically_increasing_id())
    )
    steps = materialize(
        searches.select(
            "search_no",
            posexplode_outer(_compile_searches("search")).alias("no", "step"),
        )
        .select("search_no", "no", "step.*")
        .withColumn("phrase", as_phrase("text"))
    )
    words = steps.selectExpr("phrase", "explode(split(phrase, ' ')) AS term").distinct()
    terms = materialize(index.lexicon.join(words, "term", "left_semi"))
    phrases = _get_candidate_phrases(words.join(terms, "term"))
    postings = _join_with_skew_handling(
        index.lookup(terms), terms.drop("shard"), "term"
    )
    texts = _match_phrases(_collect_matches_by_text(postings, "term"), phrases)
    found = _evaluate_searches(texts, _select_search_anchors(steps, phrases, searches))
    return found.select("wanted.*", *TEXT, "phrases", "positions").drop("search_no")


def _compile_searches(column: str) -> Column:
    steps = DataType.fromDDL(_STEPS_SCHEMA)
    arrow_steps = to_arrow_type(steps)

    @arrow_udf(steps)
    def compile_all(searches: pa.Array) -> pa.Array:
        return pa.array(
            [compile_search(text or "") for text in searches.to_pylist()], arrow_steps
        )

    return compile_all(column)


def _get_candidate_phrases(words: DataFrame) -> DataFrame:
    """The phrases whose words are all indexed, with the rarest `term` and its `n_texts`."""
    return materialize(
        words.groupBy("phrase")
        .agg(expr("min(struct(n_texts, term)) AS rarest"), expr("count(*) AS n_known"))
        .where("n_known = size(array_distinct(split(phrase, ' ')))")
        .select("phrase", "rarest.*")
    )


def _join_with_skew_handling(rows: DataFrame, values: DataFrame, key: str) -> DataFrame:
    """Join by a word or phrase, dealing out the texts of a common one if the join is shuffled."""
    return salted_join(rows, values, [key], "n_texts", struct(*TEXT))


def _collect_matches_by_text(rows: DataFrame, key: str) -> DataFrame:
    """A row per text and `key`, carrying what is `found` in the whole text: a map to positions."""
    found = map_from_entries(collect_list(struct(key, "positions"))).alias("found")
    return (
        rows.groupBy(TEXT)
        .agg(found)
        .selectExpr("*", f"explode(map_keys(found)) AS {key}")
    )


def _match_phrases(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """A phrase starts where all its words agree, once each is moved back by its place in it."""
    moved = """transform(split(phrase, ' '), (word, place) ->
        transform(found[word], position -> position - place))"""
    agreed = "aggregate(moved, moved[0], (common, starts) -> array_intersect(common, starts))"
    starts = (
        _join_with_skew_handling(texts, phrases, "term")
        .selectExpr(*TEXT, "phrase", f"explode(array({moved})) AS moved")
        .selectExpr(*TEXT, "phrase", f"explode(array({agreed})) AS positions")
    )
    return _collect_matches_by_text(starts.where("size(positions) > 0"), "phrase")


def _select_search_anchors(
    steps: DataFrame, phrases: DataFrame, searches: DataFrame
) -> DataFrame:
    """Each search's `program`, once for every `phrase` among its `anchors`.

    The anchors are the phrases of the clause that the fewest texts can satisfy.
    """
    clauses = (
        steps.join(phrases, "phrase", "left")
        .groupBy("search_no", "clause")
        .agg(
            expr("collect_list(struct(no, phrase, if_found, if_missing)) AS steps"),
            expr("sort_array(collect_set(IF(n_texts > 0, phrase, NULL))) AS phrases"),
            expr("nvl(sum(n_texts), 0) AS n_texts"),
        )
    )
    programs = clauses.groupBy("search_no").agg(
        expr("sort_array(flatten(collect_list(steps))) AS program"),
        expr("sort_array(collect_list(struct(clause, phrases))).phrases AS clauses"),
        expr("min(struct(n_texts, phrases)).phrases AS anchors"),
        expr("min(n_texts) AS n_texts"),
    )
    wanted = searches.select("search_no", struct("*").alias("wanted"))
    anchored = programs.join(wanted, "search_no").withColumn(
        "phrase", explode("anchors")
    )
    return materialize(anchored)


def _evaluate_searches(texts: DataFrame, anchored: DataFrame) -> DataFrame:
    """Run each search once in every text that holds an anchor: at the first one that it holds."""
    is_found = "anchor -> map_contains_key(found, anchor)"
    outcome = """aggregate(program, 0, (next, step) -> CASE WHEN step.no <> next THEN next
        WHEN map_contains_key(found, step.phrase) THEN step.if_found ELSE step.if_missing END)"""
    starts = f"flatten(transform(filter(clause, {is_found}), each -> found[each]))"
    return (
        _join_with_skew_handling(texts, anchored, "phrase")
        .where(f"phrase = get(filter(anchors, {is_found}), 0) AND {outcome} = {ACCEPT}")
        .selectExpr(
            "wanted",
            *TEXT,
            f"sort_array(array_distinct(filter(flatten(clauses), {is_found}))) AS phrases",
            f"transform(clauses, clause -> sort_array(array_distinct({starts}))) AS positions",
        )
    )
