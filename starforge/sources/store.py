"""Staging and publishing of tables.

``materialize`` cuts a plan's lineage by writing it as Parquet under the
shared checkpoint folder, so later jobs read stored rows instead of
re-running (and possibly re-deciding) the plan that made them.

``TableStore`` keeps a set of named tables in one Spark SQL database whose
files live under a folder the caller chooses. It offers the relational
life-cycle a warehouse load needs: drop, create empty, list, append and
overwrite, all through Spark SQL.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from starforge.session import checkpoint_root


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` to a new Parquet folder under the checkpoint root and read it back."""
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/starforge/stage/{label}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


class ScratchTables:
    """Steps of one job that are stored like those of :func:`materialize`, but dropped when the job no longer needs them.

    While the block runs, Spark also removes the shuffle files of each step when the step ends, and hands
    Python workers a few MB at a time, as long texts would fill the memory of an executor otherwise.
    """

    _SETTINGS = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    }

    def __init__(self, spark: SparkSession):
        self.spark = spark
        spark.sql(f"CREATE DATABASE IF NOT EXISTS starforge_scratch LOCATION '{checkpoint_root(spark)}/starforge/scratch'")
        self._names: dict[int, str] = {}

    def __enter__(self) -> "ScratchTables":
        self._before = {name: self.spark.conf.get(name, None) for name in self._SETTINGS}
        for name, value in self._SETTINGS.items():
            self.spark.conf.set(name, value)
        return self

    def __exit__(self, *_) -> None:
        for name, value in self._before.items():
            if value is None:
                self.spark.conf.unset(name)
            else:
                self.spark.conf.set(name, value)

    def keep(self, df: DataFrame, label: str) -> DataFrame:
        """Store ``df`` and read it back."""
        name = f"starforge_scratch.{_check_name(label)}_{uuid.uuid4().hex}"
        df.write.saveAsTable(name)
        stored = self.spark.table(name)
        self._names[id(stored)] = name
        return stored

    def drop(self, *stored: DataFrame) -> None:
        """Delete what ``keep`` returned. Nothing that is still to run may read it."""
        for df in stored:
            self.spark.sql(f"DROP TABLE {self._names.pop(id(df))}")


_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _check_name(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain table or database name: {name!r}")
    return name


class TableStore:
    """Named Parquet tables in one Spark SQL database at a given location."""

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark = spark
        self.database = _check_name(database)
        self.location = location.rstrip("/")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.location}'")

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{_check_name(name)}`"

    def drop(self, *names: str) -> None:
        """Drop tables in the given order (children before parents)."""
        for name in names:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")

    def create_empty(self, name: str, schema) -> None:
        """Create an empty Parquet table with the given ``StructType``, in a folder of its own."""
        self.register(name, self.stage(name, self.spark.createDataFrame([], schema)))

    def list_tables(self) -> list[str]:
        rows = self.spark.sql(f"SHOW TABLES IN `{self.database}`").collect()
        return sorted(r.tableName for r in rows)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows, aligning columns by name to the table's schema."""
        target = self.spark.table(self.qualified(name))
        df.select(*target.columns).write.insertInto(self.qualified(name), overwrite=False)

    def insert_select(self, name: str, df: DataFrame) -> int:
        """Append the rows of a query to a table and return how many were written.

        The count is observed while the rows are written, so the query runs once.
        """
        from pyspark.sql import Observation
        from pyspark.sql import functions as F

        observation = Observation(f"insert_{name}")
        self.append(name, df.observe(observation, F.count(F.lit(1)).alias("rows")))
        return int(observation.get["rows"])

    def overwrite(self, name: str, df: DataFrame) -> None:
        """Replace a table's contents (creating it when absent)."""
        self.register(name, self.stage(name, df))

    def stage(self, name: str, df: DataFrame) -> str:
        """Write ``df`` to a new folder of this store without publishing it."""
        path = f"{self.location}/_staged/{_check_name(name)}-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def register(self, name: str, path: str) -> None:
        """Publish staged files under ``name``, replacing the table it held.

        Publishing changes catalog entries only; no data is copied.
        """
        self.drop(name)
        self.spark.sql(f"CREATE TABLE {self.qualified(name)} USING parquet LOCATION '{path}'")

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def row_counts(self, names: list[str]) -> DataFrame:
        """One row per table: ``table_name`` and ``rows``, counted from storage."""
        from functools import reduce

        from pyspark.sql import functions as F

        parts = [
            self.read(name).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table_name"), "rows"
            )
            for name in names
        ]
        return reduce(DataFrame.unionByName, parts)


def open_store(spark: SparkSession, database: str) -> TableStore:
    """The store of ``database``, whose files lie under the checkpoint root.

    A load replaces the tables of the one before it. Each load writes new files, so a
    DataFrame read from an earlier load stays readable.
    """
    return TableStore(spark, database, f"{checkpoint_root(spark)}/starforge/warehouse/{database}")
