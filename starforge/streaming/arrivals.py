"""Matches that arrived after their week had been loaded, from a stream of arriving files.

A week is one tournament date. It is loaded on the day its first rows arrive; whatever comes on a later day
changes it after the fact. A stream cannot know this day for sure, as a file may be read after one that
arrived later. So two streaming queries read the files. One stages every match under its arrival. The other
keeps each week's earliest day as streaming state and notes it whenever it changes. The smallest day noted for a week
counts, so a later correction also reaches rows that were staged long before, and a day that is noted
twice after a restart changes nothing.

Both queries have a checkpoint and go on where they stopped. They may stop at different points; once both have read
all files, the result no longer depends on stops or on the order of the files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starforge.plans.star import wide_staging_rows
from starforge.sources.schemas import MATCH_ARRIVALS, STAGED_ARRIVALS

_DAYS = "week string, loaded_on date"


@dataclass
class ArrivalStream:
    """Where the arriving files lie, and the folder that keeps what has been read of them."""

    source: str
    folder: str
    base_path: str | None = None
    max_files_per_trigger: int | None = None

    def _arrivals(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(MATCH_ARRIVALS)
        if self.base_path:
            reader = reader.option("basePath", self.base_path)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        return reader.parquet(self.source)

    def stage(self, spark: SparkSession) -> StreamingQuery:
        """Start staging what has arrived, a folder for each arrival."""
        rows = wide_staging_rows(self._arrivals(spark), carry={"arrival_id": "arrival_id", "arrived_on": "arrived_on", "week": "tourney_date"})
        writer = rows.writeStream.format("parquet").partitionBy("arrival_id").option("checkpointLocation", f"{self.folder}/staged-progress")
        return writer.trigger(availableNow=True).start(f"{self.folder}/staged")

    def note_load_days(self, spark: SparkSession) -> StreamingQuery:
        """Start noting the day on which each week was loaded."""
        days = self._arrivals(spark).groupBy(F.col("tourney_date").alias("week")).agg(F.min("arrived_on").alias("loaded_on"))

        def note(changed: DataFrame, _: int) -> None:
            changed.write.mode("append").parquet(f"{self.folder}/load-days")

        writer = days.writeStream.outputMode("update").option("checkpointLocation", f"{self.folder}/load-days-progress")
        return writer.foreachBatch(note).trigger(availableNow=True).start()

    def run_available(self, spark: SparkSession) -> None:
        """Read everything that has arrived with both queries, then return."""
        for query in (self.stage(spark), self.note_load_days(spark)):
            query.awaitTermination()

    def late_rows(self, spark: SparkSession) -> DataFrame:
        """The staged rows that arrived after the day on which their week was loaded."""
        days = spark.read.schema(_DAYS).parquet(f"{self.folder}/load-days").groupBy("week").agg(F.min("loaded_on").alias("loaded_on"))
        rows = spark.read.schema(STAGED_ARRIVALS).parquet(f"{self.folder}/staged")
        late = rows.join(days, "week").where("arrived_on > loaded_on")
        return late.select("arrival_id", *[c for c in STAGED_ARRIVALS.fieldNames() if c not in ("arrival_id", "week")])
