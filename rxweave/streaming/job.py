"""Base class and helpers for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rxweave.runtime import scratch_scope, small_tasks
from rxweave.sources.store import MergeFunction, StoredTable


class StreamJob(ABC):
    """Base class for jobs that merge a stream's micro-batches into stored tables.

    All state lives in the tables, so late data is never dropped. The tables share a folder with
    the checkpoint and commit each batch under its ID. When Spark replays the last batch after a
    restart, tables that already committed it skip it, which gives exactly-once results.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def table(
        self,
        name: str,
        schema: str,
        merge: MergeFunction | None = None,
        sort_by: Sequence[str] = (),
    ) -> StoredTable:
        return StoredTable(self.spark, f"{self.folder}/{name}", schema, merge, sort_by)

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one batch into the tables. Must be idempotent, even after a partial failure."""

    @abstractmethod
    def current(self) -> DataFrame:
        """Return the job's result over all batches processed so far."""

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the job; `trigger` is passed to `DataStreamWriter.trigger`."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                self.process(batch, batch_id)

        writer = stream.writeStream.option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.foreachBatch(process_batch).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result.

        A backlog produces large batches, so aggregations are split across many small tasks.
        """
        with small_tasks(self.spark):
            self.start(stream, availableNow=True).awaitTermination()
        return self.current()


def batch_name(batch_id: int) -> str:
    return f"batch-{batch_id}"
