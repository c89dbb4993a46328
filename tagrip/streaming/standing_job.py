"""Base class for streaming jobs, providing checkpointing, triggers and idempotent batch writes."""

from abc import ABC, abstractmethod
from datetime import timedelta
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tagrip.sources.stored_table import VersionedTable

MAX_DELAY = timedelta(minutes=10)
RUN_INTERVAL = timedelta(minutes=5)


class StreamingJob(ABC):
    """A streaming job with its checkpoint and state in ``folder``. Reusing the folder resumes the job.

    After a restart, Spark replays the unfinished batch. Each table commits the batch ID atomically
    with its rows, so a table that has already committed the batch skips it.

    State is kept in versioned tables rather than a state store. Each micro-batch is then an ordinary
    batch job, where a hot key is spread across tasks instead of being tied to one state partition.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def start(
        self, stream_df: DataFrame, every: timedelta | None = RUN_INTERVAL
    ) -> StreamingQuery:
        """Start the query with trigger interval ``every``. If None, process the available input and stop."""
        trigger = (
            {"availableNow": True}
            if every is None
            else {"processingTime": f"{every.total_seconds()} seconds"}
        )
        writer = self.prepare(stream_df).writeStream.option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return writer.foreachBatch(self.handle).trigger(**trigger).start()

    def catch_up(self, stream_df: DataFrame) -> Self:
        """Process all available input, blocking until done."""
        self.start(stream_df, every=None).awaitTermination()
        return self

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply row-level transformations. Put them here, where Spark can still prune columns and push down filters."""
        return stream_df

    @abstractmethod
    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch of prepared rows."""

    def own_table(self, name: str, schema: StructType | str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/{name}").create(schema)

    def last_batch(self, table: VersionedTable) -> int:
        """Return the ID of the last batch committed to the table, or -1 if there is none."""
        return table.version().notes.get(self._note_name(table), -1)

    def lacks(self, table: VersionedTable, batch_id: int) -> bool:
        """Return True if this batch has not yet been committed to the table."""
        return self.last_batch(table) < batch_id

    def receipt(self, table: VersionedTable, batch_id: int) -> dict[str, int]:
        """Return the commit metadata that must be included when writing this batch to the table."""
        return {self._note_name(table): batch_id}

    def _note_name(self, table: VersionedTable) -> str:
        """Return the metadata key for the batch ID, scoped per job for external tables that may have several writers."""
        return (
            "last batch"
            if table.path.startswith(f"{self.folder}/")
            else f"last batch of {self.folder}"
        )
