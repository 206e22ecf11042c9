"""A folder of Parquet tables, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark import schemas


class TableFolder:
    """Read the named tables of a folder; each read is lazy and prunes columns and filters."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """A table; the engine's own tables are read with their declared schema (no inference job)."""
        reader = self.spark.read
        if name in schemas.TABLES:
            reader = reader.schema(schemas.TABLES[name])
        return reader.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.read(name)
