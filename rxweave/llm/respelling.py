"""Spelling normalisation: replace each variant with its group's root (canonical spelling).

Distinct words are extracted per document, and only those that pass a Bloom filter are shuffled for
the join to their roots, so the variants table can be of any size.
"""

import re
import string
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    explode,
    isnull,
    lit,
    regexp_extract_all,
    struct,
    translate,
)

from rxweave.llm.corpus import (
    KEY,
    SHARD_BYTES,
    key_columns,
    bloom_prefilter,
    text_or_empty,
    unused_name,
    with_computed_columns,
    join_results,
)
from rxweave.llm.spelling import LATIN_WORD_PATTERN
from rxweave.operators.groups import salted_join
from rxweave.runtime import materialize

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_RESPELLED_SCHEMA = "text STRING, n_respelled BIGINT"


def respell(
    docs: DataFrame, variants: DataFrame, pattern: str = LATIN_WORD_PATTERN
) -> DataFrame:
    """Replace spelling variants in `text` with their roots, counting replacements in `n_respelled`.

    `variants` is the output of `group_variants`; prefer a high ratio, since valid words can also be
    one edit apart. `pattern` must be the regex used to extract those words, and must behave the
    same in Java and Python. Replacements preserve all-caps and initial capitals. Text between words
    and null texts are unchanged, and no rows are dropped. See the package documentation for the
    handling of long texts, duplicate rows, other columns and empty tables.
    """
    roots = materialize(variants.filter("word <> root").select("word", "root", "n"))
    key_cols = (
        column.alias(name) for column, name in zip(key_columns(), KEY, strict=True)
    )
    distinct_words = array_distinct(regexp_extract_all("text", lit(pattern), 0))
    words = (
        docs.select(*key_cols, text_or_empty().alias("text"))
        .select(*KEY, explode(distinct_words).alias("word"))
        .withColumn(
            "word", translate("word", string.ascii_uppercase, string.ascii_lowercase)
        )
    )
    matched_words = salted_join(
        bloom_prefilter(words, roots, ["word"]), roots, ["word"], "n", struct(*KEY)
    )
    roots_col = unused_name("roots")
    doc_roots = materialize(
        matched_words.groupBy(*KEY).agg(
            collect_set(array("word", "root")).alias(roots_col)
        )
    )
    inputs = {
        "text": text_or_empty(),
        "is_null": isnull("text"),
        "roots": col(roots_col),
    }
    rewrite = partial(_respell_chunk, re.compile(pattern))
    rewritten = with_computed_columns(
        join_results(docs, doc_roots), inputs, rewrite, _RESPELLED_SCHEMA, SHARD_BYTES
    )
    return rewritten.drop(roots_col)


def _respell_chunk(word: re.Pattern, chunk: pa.RecordBatch) -> dict:
    texts, counts = [], []
    for text, is_null, roots in zip(*chunk.to_pydict().values(), strict=True):
        text, count = (
            _replace_with_roots(text, word, dict(roots)) if roots else (text, 0)
        )
        texts.append(None if is_null else text)
        counts.append(count)
    return {"text": texts, "n_respelled": counts}


def _replace_with_roots(
    text: str, word: re.Pattern, roots: dict[str, str]
) -> tuple[str, int]:
    parts, cursor = [], 0
    for match in word.finditer(text):
        if root := roots.get(match[0].translate(_ASCII_LOWER_TABLE)):
            parts += [text[cursor : match.start()], _match_case(match[0], root)]
            cursor = match.end()
    return "".join([*parts, text[cursor:]]), len(parts) // 2


def _match_case(original: str, word: str) -> str:
    if original.isupper() and len(original) > 1:
        return word.upper()
    return word[0].upper() + word[1:] if original[0].isupper() else word
