"""Base class for the streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from advancebook.sources.stored import StoredTable


class StreamJob(ABC):
    """A streaming job that maintains tables stored in the same folder as its checkpoint.

    On restart, Spark replays an interrupted micro-batch with the same batch id. Each table is
    written at most once per batch id, so the replay performs only the missing writes.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(self, source: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the job.

        Args:
            every: Processing-time trigger interval, such as ``"1 minute"``. If omitted, the
                query processes all available data and then stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(source)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.apply_batch)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, source: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(source).awaitTermination()
        return self.result()

    def prepare(self, source: DataFrame) -> DataFrame:
        """Return the stream whose micro-batches are passed to ``apply_batch``."""
        return source

    @abstractmethod
    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def table(self, name: str, **options) -> StoredTable:
        """Return the named table in the job's folder."""
        return StoredTable(self.spark, f"{self.folder}/{name}", **options)
