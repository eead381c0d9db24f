"""Tables that grow by whole loads.

A load writes new rows for several tables, each to a folder of its own. They count only when the log of loads
names them, and the log gets one file for a load: so either all rows of a load are there or none, wherever
it stops. Rows that are stored stay as they are. The log lies beside the tables, so they outlive the session.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOG = "load long, source string, folders map<string,string>"


def fingerprint(df: DataFrame) -> str:
    """The same text for the same rows in any order, repeated ones counted."""
    columns = [F.col(c) for c in sorted(df.columns)]
    sums = [F.coalesce(F.sum(F.xxhash64(F.lit(seed), *columns).cast("decimal(38,0)")), F.lit(0)).cast("string") for seed in (1, 2)]
    return df.agg(F.concat_ws("/", F.count(F.lit(1)).cast("string"), *sums)).first()[0]


@dataclass
class Load:
    """A load that is being written. Nothing of it counts before it is committed."""

    tables: "GrowingTables"
    source: str
    number: int
    folders: dict[str, str] = field(default_factory=dict)

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Store the new rows of a table and read them back."""
        self.folders[name] = f"{self.tables.location}/{name}/{self.number:08d}-{uuid.uuid4().hex[:12]}"
        rows.write.mode("errorifexists").parquet(self.folders[name])
        return rows.sparkSession.read.parquet(self.folders[name])

    def commit(self) -> None:
        """Make all rows of this load count. Fails if another load has been committed since this one began."""
        line = self.tables.spark.createDataFrame([(self.number, self.source, self.folders)], _LOG)
        line.coalesce(1).write.mode("errorifexists").json(f"{self.tables.location}/_loads/load={self.number:08d}")


class GrowingTables:
    """The tables under ``location``, with the rows of all committed loads. One load runs at a time."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location.rstrip("/")

    def loads(self) -> list:
        """The committed loads in their order: one row for each, however large it is."""
        try:
            return self.spark.read.schema(_LOG).json(f"{self.location}/_loads/load=*").orderBy("load").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []

    def holds(self, source: str) -> bool:
        return any(load.source == source for load in self.loads())

    def begin(self, source: str) -> Load:
        """A new load of what ``source`` names."""
        return Load(self, source, len(self.loads()) + 1)

    def read(self, name: str) -> DataFrame:
        """All rows of a table that count."""
        return self.spark.read.parquet(*[load.folders[name] for load in self.loads() if name in load.folders])
