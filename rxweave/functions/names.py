"""Normalize drug names and convert them to search terms and phrases for matching."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    btrim,
    coalesce,
    format_string,
    lit,
    lower,
    regexp_replace,
    replace,
    transform,
    trim,
)


def without_spaces(text: Column | str) -> Column:
    """Remove every ASCII space; other whitespace is part of the name."""
    return replace(text, lit(" "))


def trim_blanks(text: Column | str) -> Column:
    """Trim leading and trailing spaces and tabs."""
    return btrim(text, lit(" \t"))


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def normalize_name(name: Column | str) -> Column:
    """Trim a translated name and replace spaces with hyphens. Null becomes an empty string."""
    return replace(trim_blanks(null_to_empty(name)), lit(" "), lit("-"))


def build_search_query(*names: Column | str) -> Column:
    """Build a literature query matching any of the non-empty names: `"a" OR "b"`."""
    non_empty_names = array_remove(array(*names), "")
    return array_join(
        transform(non_empty_names, lambda name: format_string('"%s"', name)), " OR "
    )


def as_phrase(text: Column | str) -> Column:
    """Normalize text to lowercase alphanumeric tokens separated by single spaces."""
    return lower(trim(regexp_replace(null_to_empty(text), r"[^\p{L}\p{N}]+", " ")))
