"""Intermediate tables in the shared checkpoint folder.

A written table cuts the lineage: executors lost later cost a re-read, not
a recomputation of everything before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.session import new_work_folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and read it back."""
    spark = df.sparkSession
    path = new_work_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
