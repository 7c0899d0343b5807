"""Incremental indexing of streamed articles."""

from pyspark.sql import DataFrame, SparkSession

from rxweave.search.index import add_articles, index_articles
from rxweave.sources.tables import SCHEMAS
from rxweave.streaming.job import StreamJob


class ArticleIndexing(StreamJob):
    """Adds each batch to the index at `<folder>/index`, which stays searchable during updates.

    The index deduplicates texts, so replaying a batch or resending an article is a no-op.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.index_path = f"{folder}/index"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        add_articles(batch, self.index_path)

    def current(self) -> DataFrame:
        """Return each indexed `term` with its document frequency, `n_texts`."""
        empty_df = self.spark.createDataFrame([], SCHEMAS["abstracts"])
        return index_articles(empty_df, self.index_path).lexicon.select(
            "term", "n_texts"
        )
