"""What the source sends now against what has landed: payload fields and corrected values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tidemark.functions import payload_value, utc_date, value_decimal
from tidemark.functions.payload import payload_fields


def payload_schema_drift(feed: DataFrame, bronze: DataFrame) -> DataFrame:
    """One row per payload field and JSON type, with the feed and bronze rows that hold it.

    ``status`` is ``new`` for what bronze lacks, ``gone`` for what the feed lacks, else ``known``.
    Payloads that are no objects count under a null field.
    """

    def fields(rows: DataFrame, pipeline: Column, fed: bool) -> DataFrame:
        found = rows.select(pipeline.cast("string").alias("pipeline_name"), F.explode(payload_fields(F.col("payload"))).alias("_f"))
        return found.groupBy("_f.field", "_f.json_type", "pipeline_name").agg(F.count(F.lit(1)).alias("n")).withColumn("fed", F.lit(fed))

    both = fields(feed, F.col("pipeline_name"), True).unionByName(fields(bronze, F.lit(None), False))
    rows = lambda side: F.coalesce(F.sum(F.when(side, F.col("n"))), F.lit(0)).cast("long")
    counts = both.groupBy("field", "json_type").agg(
        rows(F.col("fed")).alias("feed_rows"), rows(~F.col("fed")).alias("landed_rows"),
        F.count_if(F.col("fed") & F.col("pipeline_name").isNotNull()).alias("feed_pipelines"))
    status = F.when(F.col("landed_rows") == 0, "new").when(F.col("feed_rows") == 0, "gone").otherwise("known")
    return counts.withColumn("status", status)


def outdated_event_values(stored: DataFrame, feed: DataFrame, pages: DataFrame) -> DataFrame:
    """Stored events whose last sent copy has another value.

    First-write-wins landing ignores such corrections.  Of an ID stored more than once the earliest row
    counts; the last copy is the one on the page fetched last.  Copies without a numeric value don't count.
    """
    first = stored.groupBy("event_id").agg(F.min(F.struct("ingested_at", "occurred_at", "payload")).alias("_s"))
    kept = first.select(
        "event_id", utc_date(F.col("_s.occurred_at")).alias("event_date"),
        value_decimal(F.col("_s.payload"), payload_value(F.col("_s.payload"))).alias("stored_value"))

    fetched = pages.groupBy("pipeline_name", "page_no").agg(F.max("fetched_at").alias("fetched_at"))
    value = value_decimal(F.col("payload"), payload_value(F.col("payload")))
    sent = feed.select("pipeline_name", "page_no", "pos", "event_id", value.alias("value")).where("value is not null")
    last = sent.join(fetched, ["pipeline_name", "page_no"], "left").groupBy("event_id").agg(
        F.max(F.struct("fetched_at", "pipeline_name", "page_no", "pos", "value")).alias("_l"), F.count(F.lit(1)).alias("n_copies"))
    return kept.join(last, "event_id").where(~F.col("stored_value").eqNullSafe(F.col("_l.value"))).select(
        "event_id", "event_date", "stored_value", F.col("_l.value").alias("last_value"),
        F.col("_l.pipeline_name").alias("pipeline_name"), "n_copies")
