"""Base class for streaming jobs, with checkpointing and exactly-once micro-batch processing."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from scorewatch.sources.versioned import KeyedTable, Rewrite, VersionedTable


class StreamingJob(ABC):
    """Writes a stream to versioned tables stored in ``folder`` alongside its checkpoint.

    On restart, Spark replays the unfinished micro-batch with the same batch ID, and versioned
    tables skip IDs they have already committed. Together this gives exactly-once writes.
    """

    output_mode = "append"

    def __init__(self, stream: DataFrame, folder: str) -> None:
        self._stream, self._folder = stream, folder

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Every write must use ``batch_id`` as its version number."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last committed micro-batch."""

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or else ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self._stream.writeStream.outputMode(self.output_mode)
            .foreachBatch(self.process)
            .option("checkpointLocation", f"{self._folder}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start().awaitTermination()
        return self.read()

    def _table(
        self, name: str, schema: StructType, partition_by: str | None = None
    ) -> VersionedTable:
        location = f"{self._folder}/{name}"
        return VersionedTable(self._stream.sparkSession, location, schema, partition_by)

    def _keyed_table(
        self, name: str, schema: StructType, keys: Sequence[str], reduce: Rewrite
    ) -> KeyedTable:
        return KeyedTable(
            self._stream.sparkSession, f"{self._folder}/{name}", schema, keys, reduce
        )
