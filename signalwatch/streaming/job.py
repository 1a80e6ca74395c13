"""Base class for streaming jobs that read Parquet files from a landing folder and write tables.

Lines can arrive days late and must not be dropped, so a watermark could never evict state. Jobs
keep their state in tables instead of a state store. Each batch is committed to each table at most
once, which together with Spark's source checkpoint gives exactly-once results across restarts.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from signalwatch.sources.logs import LOG_SCHEMA


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``folder``."""

    input_schema: ClassVar[str] = LOG_SCHEMA
    arrival_order: ClassVar[tuple[str, ...]] = ("received_at", "row_id")

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into the tables. Must be idempotent when the latest batch is replayed."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the latest batch."""

    def start(
        self,
        landing_path: str,
        files_per_batch: int = 1000,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start or resume the query. Without a trigger ``interval``, it stops once it has caught up."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.spark.readStream.schema(self.input_schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing_path)
            .writeStream.foreachBatch(self.apply)
            .option("checkpointLocation", f"{self.folder}/_checkpoint")
            .trigger(**trigger)
            .start()
        )

    def backfill(self, source_df: DataFrame, num_batches: int = 3) -> DataFrame:
        """Stream a stored table's rows, unchanged, through the job and return its result."""
        landing_path = f"{self.folder}/_backfill"
        files_per_batch = max(1, -(-source_df.rdd.getNumPartitions() // num_batches))
        partitioned_df = source_df.repartitionByRange(
            num_batches * files_per_batch, *self.arrival_order
        )
        partitioned_df.write.parquet(landing_path, mode="append")
        self.start(landing_path, files_per_batch).awaitTermination()
        return self.read()
