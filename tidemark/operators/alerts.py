"""Alert rows and health figures from run history and checkpoints.

Run history may hold exact repeated rows; each run counts once.  Alert rows
share the columns ``event_type, pipeline_name, run_id, message``.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window, functions as F

from tidemark.functions import utc_date
from tidemark.operators.rules import DEFAULT_NOW
from tidemark.sources.feed import latest_checkpoints

ALERT_COLUMNS = ["event_type", "pipeline_name", "run_id", "message"]


def distinct_runs(runs: DataFrame) -> DataFrame:
    return runs.dropDuplicates()


def _succeeded(runs: DataFrame) -> DataFrame:
    return distinct_runs(runs).where(F.col("status") == "succeeded")


def alert_zero_records(runs: DataFrame) -> DataFrame:
    """A succeeded run that ingested nothing, reruns included."""
    return _succeeded(runs).where(F.col("records_ingested") == 0).select(
        F.lit("zero_record_ingestion").alias("event_type"), "pipeline_name", "run_id",
        F.lit("Ingestion completed with zero new records").alias("message"))


def alert_quarantine(runs: DataFrame) -> DataFrame:
    """A run that quarantined at least one record."""
    return distinct_runs(runs).where(F.col("records_quarantined") > 0).select(
        F.lit("ingestion_quarantine").alias("event_type"), "pipeline_name", "run_id",
        F.format_string("Ingestion quarantined %d record(s) after validation failures",
                        F.col("records_quarantined")).alias("message"))


def alert_consecutive_empty_runs(runs: DataFrame, streak: int = 3) -> DataFrame:
    """A zero-record run whose previous ``streak - 1`` succeeded runs were also empty."""
    w = Window.partitionBy("pipeline_name").orderBy("run_seq").rowsBetween(-(streak - 1), 0)
    s = _succeeded(runs).select(
        "pipeline_name", "run_id", "records_ingested",
        F.count_if(F.col("records_ingested") == 0).over(w).alias("_zeros"))
    return s.where((F.col("records_ingested") == 0) & (F.col("_zeros") == streak)).select(
        F.lit("consecutive_empty_runs").alias("event_type"), "pipeline_name", "run_id",
        F.lit(f"{streak} consecutive runs with zero records").alias("message"))


def alert_quarantine_spike(runs: DataFrame, factor: float = 3.0, look_back: int = 7, floor: int = 10) -> DataFrame:
    """A run quarantining at least ``floor`` rows and more than ``factor`` times its recent mean."""
    ordered = Window.partitionBy("pipeline_name").orderBy("run_seq")
    recent = ordered.rowsBetween(-look_back, -1)
    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
    s = _succeeded(runs).select(
        "pipeline_name", "run_id", "records_quarantined",
        F.avg("records_quarantined").over(recent).alias("_mean"),
        F.count(F.lit(1)).over(earlier).alias("_earlier"))
    n = F.col("records_quarantined")
    spike = (F.col("_earlier") >= 3) & (n >= floor) & (n > F.lit(factor) * F.coalesce(F.col("_mean"), F.lit(0.0)))
    ratio = F.when(F.col("_mean") == 0, F.lit("inf")).otherwise(F.format_string("%.1f", n / F.col("_mean")))
    return s.where(spike).select(
        F.lit("quarantine_spike").alias("event_type"), "pipeline_name", "run_id",
        F.format_string("Quarantined %d record(s), %s times the recent mean", n, ratio).alias("message"))


def alert_stale_checkpoint(checkpoints: DataFrame, now: datetime = DEFAULT_NOW, limit: timedelta = timedelta(hours=24)) -> DataFrame:
    """A pipeline whose newest checkpoint is older than ``limit``."""
    now_us = int(now.timestamp() * 1_000_000)
    newest = checkpoints.groupBy("pipeline_name").agg(F.max("updated_at").alias("_t"))
    age_us = F.lit(now_us) - F.unix_micros(F.col("_t"))
    hours = F.floor(age_us / F.lit(3_600_000_000)).cast("long")
    return newest.where(age_us > F.lit(int(limit.total_seconds() * 1_000_000))).select(
        F.lit("stale_checkpoint").alias("event_type"), "pipeline_name", F.lit(None).cast("string").alias("run_id"),
        F.format_string("No checkpoint update for %d hours", hours).alias("message"))


def monitoring_alerts(runs: DataFrame, checkpoints: DataFrame, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Every run and checkpoint alert in one table."""
    parts = [alert_zero_records(runs), alert_quarantine(runs), alert_consecutive_empty_runs(runs),
             alert_quarantine_spike(runs), alert_stale_checkpoint(checkpoints, now)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quarantine_ratio_gate(runs: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Per succeeded run: quarantined share of routed records and whether it stays below the threshold."""
    q, i = F.col("records_quarantined"), F.col("records_ingested")
    ratio = F.when((q + i) != 0, q.cast("double") / (q + i).cast("double"))
    return _succeeded(runs).select(
        "pipeline_name", "run_id", ratio.alias("ratio"),
        F.coalesce(ratio < F.lit(threshold), F.lit(True)).alias("passed"))


def run_health(runs: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Per pipeline: runs, failures, empty runs, ingest and quarantine totals, last success and cursor."""
    r = distinct_runs(runs)
    ok = F.col("status") == "succeeded"
    agg = r.groupBy("pipeline_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "failed").alias("failed_runs"),
        F.count_if(ok & (F.col("records_ingested") == 0)).alias("empty_runs"),
        F.coalesce(F.sum(F.when(ok, F.col("records_ingested"))), F.lit(0)).cast("long").alias("records_ingested"),
        F.coalesce(F.sum(F.when(ok, F.col("records_quarantined"))), F.lit(0)).cast("long").alias("records_quarantined"),
        F.max(F.when(ok, F.col("finished_at"))).alias("last_success_at"),
    )
    q, i = F.col("records_quarantined"), F.col("records_ingested")
    cur = latest_checkpoints(checkpoints).select("pipeline_name", F.col("cursor").alias("current_cursor"))
    return agg.join(cur, "pipeline_name", "left").select(
        "pipeline_name", F.col("runs").cast("long"), F.col("failed_runs").cast("long"), F.col("empty_runs").cast("long"),
        "records_ingested", "records_quarantined",
        F.when((q + i) != 0, q.cast("double") / (q + i).cast("double")).alias("quarantine_share"),
        "last_success_at", F.coalesce(F.col("current_cursor"), F.lit("")).alias("current_cursor"))


def alert_failed_stage(runs: DataFrame, refresh_report: DataFrame | Exception, contract_report: DataFrame | Exception) -> DataFrame:
    """One task-failure alert per failed run, failed table test and failed contract check.

    A report passed as an exception could not be built and gives one alert
    for its stage with the error text.
    """
    spark = runs.sparkSession
    ingest = distinct_runs(runs).where(F.col("status") == "failed").select(
        F.lit("task_failure").alias("event_type"), F.lit("ingest").alias("stage"), "pipeline_name", "run_id",
        F.col("error_message").alias("message"))

    def stage_error(stage: str, err: Exception) -> DataFrame:
        return spark.createDataFrame([("task_failure", stage, None, None, str(err))],
                                     "event_type string, stage string, pipeline_name string, run_id string, message string")

    if isinstance(refresh_report, Exception):
        refresh = stage_error("refresh", refresh_report)
    else:
        refresh = refresh_report.where(~F.col("passed")).select(
            F.lit("task_failure").alias("event_type"), F.lit("refresh").alias("stage"),
            F.lit(None).cast("string").alias("pipeline_name"), F.lit(None).cast("string").alias("run_id"),
            F.format_string("%s failed on %s.%s: %d row(s)", "test", "table_name", "column_name", "failures").alias("message"))
    if isinstance(contract_report, Exception):
        contracts = stage_error("contracts", contract_report)
    else:
        contracts = contract_report.where(~F.col("passed")).select(
            F.lit("task_failure").alias("event_type"), F.lit("contracts").alias("stage"),
            F.lit(None).cast("string").alias("pipeline_name"), F.lit(None).cast("string").alias("run_id"),
            F.concat_ws(" ", "dataset", "check_name", F.lit("failed")).alias("message"))
    return ingest.unionByName(refresh).unionByName(contracts)


def daily_sla_misses(runs: DataFrame, now: datetime = DEFAULT_NOW, deadline: timedelta = timedelta(hours=9)) -> DataFrame:
    """Days on which a pipeline had no successful run finished before the deadline, and why.

    Every pipeline is due once per UTC day from its first run to the last day whose deadline has passed.
    """
    day_end = F.timestamp_micros((F.unix_date("day").cast("long") * 86_400 + int(deadline.total_seconds())) * 1_000_000)
    succeeded = F.col("status") == "succeeded"
    days = runs.withColumn("day", utc_date(F.col("started_at"))).groupBy("pipeline_name", "day").agg(
        F.max(succeeded).alias("_succeeded"), F.max(succeeded & (F.col("finished_at") < day_end)).alias("_met"))
    last = F.lit((now - deadline).date())
    due = days.groupBy("pipeline_name").agg(F.min("day").alias("_first")).where(F.col("_first") <= last).select(
        "pipeline_name", F.explode(F.sequence("_first", last)).alias("day"))
    before = Window.partitionBy("pipeline_name").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    met = F.coalesce(F.col("_met"), F.lit(False))
    seen = due.join(days, ["pipeline_name", "day"], "left").withColumn(
        "_last_met", F.max(F.when(met, F.col("day"))).over(before))
    reason = F.when(F.col("_succeeded"), "late").when(F.col("_succeeded").isNotNull(), "failed").otherwise("missing")
    return seen.where(~met).select(
        "pipeline_name", "day", reason.alias("reason"), F.date_diff("day", "_last_met").cast("long").alias("days_since_met"))
