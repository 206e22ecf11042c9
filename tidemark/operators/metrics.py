"""Quarantine reports, bronze volume per run, processed-ID growth and feed lateness.

Recency of a quarantine row is ``(quarantined_at, page_no, pos)`` with
nulls lowest; ties between rows break by pipeline, event ID and run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tidemark.functions import is_blank, parse_iso_utc, utc_date
from tidemark.functions.ordering import global_rank

UNKNOWN = "unknown"


def _filtered(q: DataFrame, pipeline_name: str | None) -> DataFrame:
    return q if pipeline_name is None else q.where(F.col("pipeline_name") == F.lit(pipeline_name))


def _count_rank(df: DataFrame, key: str) -> DataFrame:
    """Rows per key, ranked by count descending then key ascending (few keys: one small sort)."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy(F.desc("n"), F.asc(key))
    return counts.withColumn("rank", F.row_number().over(w).cast("long"))


def quarantine_count(q: DataFrame, pipeline_name: str | None = None) -> DataFrame:
    """Total quarantine rows, optionally of one pipeline."""
    return _filtered(q, pipeline_name).agg(F.count(F.lit(1)).alias("n"))


def quarantine_by_rule(q: DataFrame, pipeline_name: str | None = None) -> DataFrame:
    return _count_rank(_filtered(q, pipeline_name), "failed_rule").select("failed_rule", "n", "rank")


def _pipeline_rank(q: DataFrame) -> DataFrame:
    """Rows per pipeline ranked by count; pipelines grow with the data, so the rank is distributed."""
    counts = q.groupBy("pipeline_name").agg(F.count(F.lit(1)).alias("n"))
    return global_rank(counts, [F.desc("n"), F.asc("pipeline_name")])


def quarantine_by_feed(q: DataFrame) -> DataFrame:
    return _pipeline_rank(q).select("pipeline_name", "n", "rank")


def _recency(prefix: str = "") -> Column:
    return F.struct(F.col(prefix + "quarantined_at").alias("t"), F.col(prefix + "page_no").alias("p"),
                    F.col(prefix + "pos").alias("s"))


def recent_run_ids(q: DataFrame, k: int = 5, pipeline_name: str | None = None) -> DataFrame:
    """The ``k`` runs whose most recent row is newest, newest first; equal recency by run_id."""
    runs = _filtered(q, pipeline_name).groupBy("run_id").agg(F.max(_recency()).alias("_r"))
    top = runs.orderBy(F.desc("_r"), F.asc("run_id")).limit(k)
    w = Window.orderBy(F.desc("_r"), F.asc("run_id"))
    return top.select("run_id", F.row_number().over(w).cast("long").alias("rank"))


def recent_row_run_ids(q: DataFrame, k: int = 5, pipeline_name: str | None = None) -> DataFrame:
    """The distinct runs among the ``k`` newest rows, ranked by their newest taken row."""
    order = [F.desc("_r"), F.asc("pipeline_name"), F.asc("event_id"), F.asc("run_id")]
    rows = _filtered(q, pipeline_name).select("pipeline_name", "event_id", "run_id", _recency().alias("_r"))
    top = rows.orderBy(*order).limit(k).withColumn("_i", F.row_number().over(Window.orderBy(*order)))
    runs = top.groupBy("run_id").agg(F.min("_i").alias("_i"))
    return runs.select("run_id", F.row_number().over(Window.orderBy("_i")).cast("long").alias("rank"))


def quarantine_triage(q: DataFrame, pipeline_name: str) -> DataFrame:
    """One pipeline's rejects, newest first, numbered across the whole table."""
    rows = q.where(F.col("pipeline_name") == F.lit(pipeline_name))
    order = [F.desc_nulls_last("quarantined_at"), F.desc_nulls_last("page_no"), F.desc_nulls_last("pos"),
             F.asc("event_id"), F.asc("run_id"), F.asc("payload")]
    ranked = global_rank(rows.select("event_id", "failed_rule", "failure_message", "run_id", "quarantined_at",
                                     "payload", "page_no", "pos"), order)
    return ranked.select("rank", "event_id", "failed_rule", "failure_message", "run_id", "quarantined_at", "payload")


def quarantine_summary(q: DataFrame, pipeline_name: str | None = None, recent_limit: int = 5) -> DataFrame:
    """Long-form report: total, rows per rule, rows per pipeline (unfiltered) and recent runs."""
    f = _filtered(q, pipeline_name)
    total = f.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("total").alias("dimension"), F.lit(None).cast("string").alias("key"), "n", F.lit(1).cast("long").alias("rank"))
    rule = _count_rank(f, "failed_rule").select(F.lit("rule").alias("dimension"), F.col("failed_rule").alias("key"), "n", "rank")
    pipe = _pipeline_rank(q).select(
        F.lit("pipeline").alias("dimension"), F.col("pipeline_name").alias("key"), "n", "rank")
    recent = recent_run_ids(q, recent_limit, pipeline_name)
    per_run = f.groupBy("run_id").agg(F.count(F.lit(1)).alias("n"))
    runs = recent.join(per_run, "run_id").select(F.lit("recent_run").alias("dimension"), F.col("run_id").alias("key"), "n", "rank")
    return total.unionByName(rule).unionByName(pipe).unionByName(runs)


def quarantine_daily_volume(q: DataFrame) -> DataFrame:
    """Rows and distinct IDs per UTC day of quarantine, pipeline and rule."""
    return q.groupBy(utc_date(F.col("quarantined_at")).alias("day"), "pipeline_name", "failed_rule").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("event_id").alias("n_events"))


def ingestion_volume_per_run(bronze: DataFrame, runs: DataFrame) -> DataFrame:
    """Bronze rows per ingest time, named by the one succeeded run that finished at that time."""
    per_time = bronze.groupBy("ingested_at").agg(F.count(F.lit(1)).alias("n"))
    finished = runs.where(F.col("status") == "succeeded").select("run_id", "pipeline_name", "finished_at").distinct() \
        .groupBy(F.col("finished_at").alias("ingested_at")).agg(
            F.count(F.lit(1)).alias("_m"), F.first("pipeline_name").alias("_p"), F.first("run_id").alias("_r"))
    out = per_time.join(finished, "ingested_at", "left")
    one = F.col("_m") == 1
    return out.select("ingested_at", "n", F.when(one, F.col("_p")).alias("pipeline_name"),
                      F.when(one, F.col("_r")).alias("run_id"))


def processed_ids_growth(processed: DataFrame) -> DataFrame:
    """New (pipeline, ID) pairs per UTC day of first processing, and the running total."""
    firsts = processed.groupBy("pipeline_name", "event_id").agg(F.min("processed_at").alias("_t"))
    per_day = firsts.groupBy("pipeline_name", utc_date(F.col("_t")).alias("day")).agg(F.count(F.lit(1)).alias("new_ids"))
    w = Window.partitionBy("pipeline_name").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.withColumn("total_ids", F.sum("new_ids").over(w).cast("long"))


def feed_lateness_quantiles(feed: DataFrame, pages: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per pipeline: rows with a valid event time and approximate lateness quantiles in seconds."""
    p = pages.select("pipeline_name", "page_no", "fetched_at").dropDuplicates(["pipeline_name", "page_no"])
    rows = feed.select("pipeline_name", "page_no", parse_iso_utc(F.col("occurred_at")).alias("_ts")) \
        .where(F.col("_ts").isNotNull()).join(p, ["pipeline_name", "page_no"])
    late = (F.unix_micros("fetched_at") - F.unix_micros("_ts")) / F.lit(1_000_000.0)
    rows = rows.select("pipeline_name", late.alias("_late"))
    q = F.percentile_approx("_late", [0.5, 0.9, 0.99], accuracy)
    out = rows.groupBy("pipeline_name").agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q"), F.max("_late").alias("max_seconds"))
    return out.select("pipeline_name", "n_rows", F.col("_q")[0].alias("p50_seconds"), F.col("_q")[1].alias("p90_seconds"),
                      F.col("_q")[2].alias("p99_seconds"), "max_seconds")
