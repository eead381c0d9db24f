"""Readers for the project's input tables, each with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.sources.schemas import INPUT_TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored input table by name with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    """Lazily open several input tables; nothing is read until an action runs."""
    return {name: read_table(spark, data_dir, name) for name in names}


def read_database(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The five database tables under their relational names."""
    from starforge.sources.schemas import DATABASE_TABLES

    return {rel: read_table(spark, data_dir, stored) for rel, stored in DATABASE_TABLES.items()}
