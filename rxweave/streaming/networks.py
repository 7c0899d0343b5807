"""Streaming ingestion of network documents from a result folder."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rxweave.runtime import materialize, run_concurrently
from rxweave.sources.documents import (
    document_edges,
    document_nodes,
    list_result_files,
    parse_documents,
    unreadable,
)
from rxweave.sources.listing import watch_folder
from rxweave.sources.tables import SCHEMAS
from rxweave.sources.textfiles import with_file_text
from rxweave.streaming.job import StreamJob, batch_name


def _build_registry_rows(documents: DataFrame) -> DataFrame:
    return documents.selectExpr(
        "file_path",
        "IF(readable, 'ok', 'unreadable') AS status",
        "collection",
        "run_tag",
        "IF(readable, nvl(array_size(nodes), 0L), NULL) AS n_nodes",
        "IF(readable, nvl(array_size(edges), 0L), NULL) AS n_rules",
    )


_TABLE_EXTRACTORS = {
    "nodes": document_nodes,
    "edges": document_edges,
    "quarantine": unreadable,
    "registry": _build_registry_rows,
}


class NetworkIngestJob(StreamJob):
    """Appends documents from the `watched` folder to `nodes`, `edges` or `quarantine`.

    A document is added to `registry` only after those tables have committed it.
    """

    def __init__(self, spark: SparkSession, folder: str, watched: str):
        super().__init__(spark, folder)
        self.watched = watched
        empty_df = parse_documents(spark.createDataFrame([], SCHEMAS["result_files"]))
        self.tables = {
            name: self.table(name, extract(empty_df).schema.simpleString())
            for name, extract in _TABLE_EXTRACTORS.items()
        }

    def process(self, batch: DataFrame, batch_id: int) -> None:
        documents = materialize(parse_documents(list_result_files(batch, self.watched)))

        def append_to_table(name: str) -> None:
            self.tables[name].upsert(
                _TABLE_EXTRACTORS[name](documents), batch_name(batch_id)
            )

        data_writes = [
            partial(append_to_table, name) for name in self.tables if name != "registry"
        ]
        run_concurrently(self.spark, *data_writes)
        append_to_table("registry")

    def current(self) -> DataFrame:
        return self.tables["registry"].read()


class FolderWatchJob(NetworkIngestJob):
    """A `NetworkIngestJob` that reads a filesystem folder through the `arrivals` stream.

    Spark's file source is not used because it skips empty and hidden files. Each file is read only
    once, so writers should rename it into place when it is complete.
    """

    def __init__(self, spark: SparkSession, folder: str, watched: str):
        super().__init__(spark, folder, watched)
        self._noticed = self.table("noticed", "file_path STRING, batch_id BIGINT")

    def arrivals(self) -> DataFrame:
        return watch_folder(self.spark, self.watched, ".json")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Commit the batch's file list before reading any file, so a replay gets the same files.
        if not self._noticed.has(batch_name(batch_id)):
            listing = list_result_files(batch, self.watched)
            new_files = materialize(
                listing.join(self._noticed.read(), "file_path", "left_anti")
            )
            if new_files.isEmpty():
                return
            self._noticed.upsert(
                new_files.withColumn("batch_id", lit(batch_id)), batch_name(batch_id)
            )
        batch_files = self._noticed.read().filter(col("batch_id") == batch_id)
        super().process(with_file_text(batch_files, self.watched), batch_id)
