"""Shared streaming job infrastructure: table and checkpoint locations, triggers and exactly-once sinks."""

from collections.abc import Callable
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from pollmood.sources.tables import read_parquet
from pollmood.sources.versioned import VersionedTable

RESULT = "result"
QUARANTINE = "quarantine"


class StreamJob:
    """Manages a job's streaming queries, which resume from their checkpoints when restarted on the same `folder`.

    With an `interval` such as "1 minute", the job runs until stopped. Without one, it processes all available data
    and terminates (`availableNow`), which suits scheduled runs.
    """

    def __init__(self, spark: SparkSession, folder: str, interval: str | None = None):
        self._spark = spark
        self._folder = folder
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )
        self._readers: dict[str, Callable[[], DataFrame]] = {}
        self.runs_until_stopped = bool(interval)
        self.queries: list[StreamingQuery] = []

    def append(self, stream: DataFrame, name: str = RESULT) -> None:
        """Append the stream to a table using Spark's file sink, whose metadata log hides uncommitted files."""
        path = f"{self._folder}/{name}"
        self._readers[name] = lambda: read_parquet(self._spark, path, stream.schema)
        self._start(stream.writeStream.format("parquet").option("path", path), name)

    def keep_current(self, aggregate: DataFrame, name: str = RESULT) -> None:
        """Overwrite a table with the complete aggregate after each batch. Batch retries are idempotent."""
        table = self.table(name, aggregate.schema)
        writer = aggregate.writeStream.outputMode("complete")
        self._start(
            writer.foreachBatch(lambda batch_df, _: table.replace(batch_df)), name
        )

    def for_each_batch(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, int], None],
        name: str = RESULT,
    ) -> None:
        """Call `handler` on each micro-batch. It must use the batch ID as the version of its writes."""
        self._start(stream.writeStream.foreachBatch(handler), name)

    def table(self, name: str, schema: StructType) -> VersionedTable:
        """Register and return a versioned table that batch handlers write to directly."""
        table = VersionedTable(self._spark, f"{self._folder}/{name}", schema)
        self._readers[name] = table.read
        return table

    def view(self, name: str, reader: Callable[[], DataFrame]) -> None:
        """Register a view that is computed from the job's tables at read time."""
        self._readers[name] = reader

    def read(self, name: str = RESULT) -> DataFrame:
        """Read one of the job's tables as of its last committed batch."""
        return self._readers[name]()

    def wait(self) -> Self:
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        try:
            active_queries = self.queries
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            self.stop()
        return self

    def stop(self) -> None:
        for query in self.queries:
            query.stop()

    def _start(self, writer: DataStreamWriter, name: str) -> None:
        checkpointed_writer = writer.option(
            "checkpointLocation", f"{self._folder}/checkpoints/{name}"
        )
        self.queries.append(checkpointed_writer.trigger(**self._trigger).start())
