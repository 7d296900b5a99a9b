"""Base class for Structured Streaming jobs."""

import posixpath
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


class StreamJob(ABC):
    """A streaming job whose checkpoint and state tables are stored under `state_dir`.

    Spark checkpoints each micro-batch's input, and the tables record which batches they have
    committed. Restarting with the same directory therefore gives exactly-once results.
    Jobs use no watermark, because late data must always be counted.
    """

    def __init__(self, stream: DataFrame, state_dir: str) -> None:
        self.spark = stream.sparkSession
        self.stream = stream
        self.state_dir = state_dir

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the query with an interval such as "5 minutes", or `availableNow` if omitted."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.stream.writeStream.foreachBatch(self.apply_batch)
            .option("checkpointLocation", self.folder("progress"))
            .trigger(**trigger)
            .start()
        )

    def drain(self) -> DataFrame:
        """Process all available input and return the result."""
        self.start().awaitTermination()
        return self.result()

    def folder(self, name: str) -> str:
        """Return the path of the named subdirectory of `state_dir`."""
        return posixpath.join(self.state_dir, name)

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the state tables. Must be idempotent, including across restarts."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last committed batch."""
