"""Small feed tables built inside tests."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tidemark import schemas


def feed(spark: SparkSession, rows):
    """Rows of (pipeline, page_no, pos, event_id, occurred_at, payload)."""
    return spark.createDataFrame(rows, schemas.FEED)


def processed(spark: SparkSession, pairs):
    from datetime import datetime

    return spark.createDataFrame([(p, e, datetime(2026, 7, 1)) for p, e in pairs], schemas.PROCESSED_IDS)


def value(v) -> str:
    return '{"value": %s}' % v
