"""Write a stream to a sink, resuming from the previous run's checkpoint."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tableferry.frames import Schema

# Takes a micro-batch and an idempotency key that repeats only when the same batch is replayed.
Sink = Callable[[DataFrame, str], object]


def read_deliveries(
    spark: SparkSession, path: str, schema: Schema, *, max_files: int | None = None
) -> DataFrame:
    """Read the Parquet files arriving in a directory as a stream with an explicit schema.

    ``max_files`` limits the files per micro-batch; remaining files are read in later batches.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


@dataclass(frozen=True)
class StreamingLoad:
    """A streaming DataFrame and the sink that writes its micro-batches.

    Apply filters and projections to ``stream`` so Spark can push them down to the source.
    They cannot be pushed down from the sink.
    """

    stream: DataFrame
    sink: Sink

    def start(self, checkpoint_location: str, **trigger: Any) -> StreamingQuery:
        """Start the query in the background. ``checkpoint_location`` must be on shared storage.

        On restart, Spark replays the uncommitted micro-batch with the same rows and idempotency
        key. ``trigger`` takes the arguments of ``DataStreamWriter.trigger``.
        """
        writer = self.stream.writeStream.foreachBatch(self._deliver)
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.start(checkpointLocation=checkpoint_location)

    def drain(self, checkpoint_location: str) -> None:
        """Process all currently available data, then stop."""
        self.start(checkpoint_location, availableNow=True).awaitTermination()

    def _deliver(self, batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        self.sink(batch_df, f"{query_id}/{batch_id}")
