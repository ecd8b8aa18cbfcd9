"""Base classes for streaming jobs, covering table and checkpoint locations and the query lifecycle."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from downdraft.plans.staging import scratch_scope


def read_landing_stream(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the Parquet files that land anywhere under ``path`` as a stream with the given schema."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", "true")
        .parquet(path)
    )


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoints under ``path`` and resumes from them on restart."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @abstractmethod
    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has published so far."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start the queries, triggering every ``interval`` (e.g. "1 minute") or with ``availableNow`` if omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return [
            writer.option("checkpointLocation", f"{self.path}/checkpoints/{name}")
            .trigger(**trigger)
            .start()
            for name, writer in self.writers(stream_df).items()
        ]

    def run(self, stream_df: DataFrame, interval: str | None = None) -> None:
        """Start the job and await termination. If one query fails, the others are stopped."""
        queries = self.start(stream_df, interval)
        try:
            while not all([query.awaitTermination(timeout=1) for query in queries]):
                continue
        finally:
            for query in queries:
                query.stop()


class MicroBatchJob(StreamJob):
    """A job that merges each micro-batch into stored tables.

    Spark replays a batch with the same ID if the job stopped before the batch was committed, so
    ``apply_batch`` must be idempotent, even after a partial failure.
    """

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Aggregations emit only the groups that changed."""
        return stream_df

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one batch of prepared rows into the job's tables."""

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                self.apply_batch(batch_df, batch_id)

        return {
            "batches": self.prepare(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
        }
