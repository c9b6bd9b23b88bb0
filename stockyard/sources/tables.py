"""Stored tables, read from one folder with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockyard.schemas import TABLE_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its declared schema."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def arriving_path(base_dir: str, name: str) -> str:
    """Where a stream finds the files of a table, be it one file or a folder of them.

    Spark takes a single file as the source of a stream only if a pattern names it."""
    return table_path(base_dir, name)[:-1] + "[t]"


class Tables:
    """Lazy accessors for the tables stored in one folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)
