"""Base classes for checkpointed streaming jobs that write each micro-batch to a table exactly once."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from loamflow.sources.store import AppendTable


class StreamingJob(ABC):
    """A job that writes each micro-batch to tables under ``output_dir``, with ``table`` as its primary output."""

    output_mode = "append"

    def __init__(self, output_dir: str, table: AppendTable):
        self.folder = output_dir
        self.table = table

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to ``store``."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch. It may be redelivered after a restart; tables that already committed it skip it."""

    def read(self) -> DataFrame:
        """Return the job's current result."""
        return self.table.read()

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query, triggering at interval ``every`` (e.g. ``"5 minutes"``) or else until caught up."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self.store)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start(stream_df).awaitTermination()
        return self.read()


class StreamingAggregationJob(StreamingJob):
    """A job whose ``transform`` is a streaming aggregation, and which upserts the updated groups."""

    output_mode = "update"

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in self.table.batch_ids():
            # Already committed before a restart, but Spark commits its state store only if the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.table.write(batch_id, batch_df)
