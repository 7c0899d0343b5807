"""Literature search. Results are expensive to compute, so they are stored and reused."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from rxweave.operators.literature import (
    collect_item_mechanisms,
    count_literature_hits,
    find_literature_links,
)
from rxweave.search.drugs import find_links_in_index
from rxweave.search.index import ArticleIndex
from rxweave.sources.store import get_or_build_table


@dataclass(frozen=True)
class Literature:
    """Inputs to a literature search: articles, an item catalog and keywords.

    The catalog comes from `parse_item_names` or `build_item_catalog`. With an article `index`,
    evidence for new names or keywords is computed without scanning the articles.
    """

    articles: DataFrame
    catalog: DataFrame
    keywords: DataFrame
    index: ArticleIndex | None = None

    def links(self, contexts: DataFrame | None = None) -> DataFrame:
        if self.index and contexts is None:
            return find_links_in_index(self.index, self.catalog, self.keywords)
        return find_literature_links(
            self.articles, self.catalog, self.keywords, contexts
        )

    def mechanisms(self) -> DataFrame:
        return collect_item_mechanisms(self.links().selectExpr("*", "1 AS n_docs"))

    def stored_evidence(self, path: str, refresh: bool = False) -> DataFrame:
        """Return article counts per cohort, item and keyword, joined with the item catalog.

        The articles are read only if `refresh` is set or there is no complete table at `path`.
        """

        def build_evidence() -> DataFrame:
            return count_literature_hits(self.links()).join(self.catalog, "item")

        return get_or_build_table(
            self.articles.sparkSession, path, build_evidence, refresh
        )

    def stored_mechanisms(self, path: str, refresh: bool = False) -> DataFrame:
        return collect_item_mechanisms(self.stored_evidence(path, refresh))
