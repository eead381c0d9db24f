"""Incremental staging of newly arriving cleaned match files.

New files in a landing folder are read as a Structured Streaming file source
with a declared schema, turned into fact staging rows (a winner row and a
loser row per match, a stateless per-row step) and appended to a Parquet
table by the file sink. The sink's commit log and the query's checkpoint make
every file count exactly once: after a stop, a restart with the same
checkpoint resumes where the last committed micro-batch ended, so no row is
lost or written twice whatever the number of stops.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starforge.plans.star import wide_staging_rows
from starforge.sources.schemas import MATCH_BATCH, STAGING_ROWS


@dataclass
class StagingStream:
    """Where a staging stream reads, writes and keeps its progress."""

    source: str
    sink: str
    checkpoint: str
    base_path: str | None = None
    max_files_per_trigger: int | None = None

    def reader(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(MATCH_BATCH)
        if self.base_path:
            reader = reader.option("basePath", self.base_path)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        return reader.parquet(self.source)

    def start(self, spark: SparkSession, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
        """Start the query; ``available_now`` processes what has arrived and stops."""
        staged = wide_staging_rows(self.reader(spark))
        writer = (
            staged.writeStream.format("parquet")
            .option("checkpointLocation", self.checkpoint)
            .outputMode("append")
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        return writer.start(self.sink)

    def run_available(self, spark: SparkSession) -> None:
        """Stage everything that has arrived, then return."""
        query = self.start(spark, available_now=True)
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()

    def staged(self, spark: SparkSession) -> DataFrame:
        """The committed staging rows so far."""
        return spark.read.schema(STAGING_ROWS).parquet(self.sink)
