"""Source, trigger and checkpoint configuration for file streams."""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from reelmart.schemas import INGESTION_TIME
from reelmart.sources.paths import StoragePath


@dataclass(frozen=True)
class FileStream:
    """A streaming source directory and the checkpoint that tracks its processed files.

    Without a trigger ``interval`` such as ``"5 minutes"``, it processes available files and stops.
    """

    source: str
    checkpoint: str
    files_per_batch: int | None = None
    interval: str | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        # By default, Spark ignores files more than a week older than the newest file it has seen.
        reader = spark.readStream.option("maxFileAge", "36500d")
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader

    def parquet(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Stream Parquet files. The ingestion timestamp may be a data or partition column."""
        # Spark puts partition columns last and may not discover a partition until after startup.
        read_schema = StructType(
            sorted(schema, key=lambda field: field.name == INGESTION_TIME)
        )
        return (
            self.reader(spark)
            .schema(read_schema)
            .parquet(self.source)
            .select(*schema.names)
        )

    def identity(self, spark: SparkSession) -> str:
        """Return a started stream's query ID. Like batch IDs, it lasts as long as the checkpoint."""
        return json.loads(
            (StoragePath(spark, self.checkpoint) / "metadata").read_text()
        )["id"]

    def start(
        self,
        df: DataFrame,
        process_batch: Callable[[DataFrame, int], object],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start the query, calling ``process_batch`` with each micro-batch and its ID."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            df.writeStream.outputMode(mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        return writer.start(checkpointLocation=self.checkpoint)
