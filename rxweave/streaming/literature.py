"""Incremental updates to literature evidence from new and revised articles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from rxweave.operators.literature import Lexicon, link_items_to_keywords
from rxweave.runtime import materialize
from rxweave.sources.store import aggregate_by_key, keep_latest
from rxweave.streaming.job import StreamJob, batch_name


class LiteratureHitsJob(StreamJob):
    """Counts, per cohort, the articles whose latest version links a drug to a keyword.

    Each article is stored with its hits, so a newer version retracts exactly what was counted.
    """

    def __init__(
        self, spark: SparkSession, folder: str, names: DataFrame, keywords: DataFrame
    ):
        super().__init__(spark, folder)
        self._keywords = materialize(keywords.select("cohort", "keyword"))
        self._lexicon = Lexicon(names, self._keywords.select("keyword").distinct())
        self._newest = keep_latest(["doc_id"], ["fetched_at", "doc_text"])
        self.articles = self.table(
            "articles",
            """doc_id BIGINT, fetched_at TIMESTAMP_NTZ, doc_text STRING,
            hits ARRAY<STRUCT<cohort: STRING, drug: STRING, keyword: STRING>>""",
            self._newest,
            sort_by=["doc_id"],
        )
        self.evidence = self.table(
            "evidence",
            "cohort STRING, drug STRING, keyword STRING, n_docs BIGINT",
            aggregate_by_key(["cohort", "drug", "keyword"], n_docs="sum(n_docs)"),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        existing = self.articles.lookup(batch).selectExpr(
            "doc_id", "struct(fetched_at, doc_text) AS held", "hits AS withdrawn"
        )
        new_versions = materialize(
            self._newest(batch.select("doc_id", "fetched_at", "doc_text"))
            .join(existing, "doc_id", "left")
            .filter("held IS NULL OR struct(fetched_at, doc_text) > held")
            .drop("held")
        )
        hits = (
            link_items_to_keywords(self._lexicon.mentions(new_versions), self._keywords)
            .groupBy("doc_id")
            .agg(expr("collect_list(struct(cohort, item AS drug, keyword)) AS hits"))
        )
        changes = materialize(new_versions.join(hits, "doc_id", "left"))
        additions = changes.selectExpr("inline(hits)", "1L AS n_docs")
        retractions = changes.selectExpr("inline(withdrawn)", "-1L AS n_docs")
        # Commit articles last so that retrying a partially applied batch computes the same changes.
        self.evidence.upsert(additions.unionByName(retractions), batch_name(batch_id))
        self.articles.upsert(changes.drop("withdrawn"), batch_name(batch_id))

    def current(self) -> DataFrame:
        return self.evidence.read().filter("n_docs > 0")
