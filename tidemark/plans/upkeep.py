"""Upkeep of the quarantine and of the processed-ID set.

* ``quarantine_file_import`` loads quarantine files into the quarantine table.
* ``quarantine_rule_replay`` judges the whole quarantine again under a longer freshness window.
* ``processed_ids_retention`` archives old processed IDs and shows what that would let in again.

Each job stages its rows under the run's ID, so it can be repeated after a stop.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, functions as F

from tidemark.functions import id_key, is_blank, parse_iso_utc, payload_keys
from tidemark.operators.routing import route
from tidemark.operators.rules import DEFAULT_NOW, with_first_failure, with_record_checks
from tidemark.sources.quarantine_files import UNKNOWN, quarantine_jsonl_scan
from tidemark.sources.warehouse import Warehouse

KEY = ["pipeline_name", "event_id", "run_id"]
PAIR = ["pipeline_name", "event_id"]
IMPORTED = [*KEY, "occurred_at", "occurred_at_raw", "payload", "failed_rule", "failure_message"]


def file_records(log: DataFrame) -> DataFrame:
    """The record of each key in quarantine files: its first line by path and line number."""
    rows = quarantine_jsonl_scan(log.where(payload_keys(F.col("line")).isNotNull()))
    text = lambda name, default: F.coalesce(F.col(name), F.lit(default)).alias(name)
    rows = rows.select(
        "file_path", "line_no", "pipeline_name", text("event_id", ""), text("run_id", UNKNOWN),
        F.coalesce("occurred_at", F.lit("")).alias("occurred_at_raw"), text("payload", "null"), "failed_rule", text("failure_message", ""))
    rest = [c for c in rows.columns if c not in KEY]
    first = rows.groupBy(*KEY).agg(F.min(F.struct(*rest)).alias("_r")).select(*KEY, "_r.*")
    return first.withColumn("occurred_at", parse_iso_utc(F.col("occurred_at_raw"))).select(*IMPORTED)


def quarantine_file_import(wh: Warehouse, log: DataFrame, run_id: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Append the records of quarantine files that the quarantine table lacks, and return them.

    Blank lines are skipped; lines that aren't one JSON object are kept in ``quarantine_damaged_lines``.
    """
    stored = wh.read("quarantine_events").select(*KEY).distinct()
    damaged = log.where(~is_blank(F.col("line")) & payload_keys(F.col("line")).isNull()).select("file_path", "line_no", "line")
    staged = wh.staged(run_id, [
        ("records", lambda done: file_records(log).join(stored, KEY, "left_anti").select(*IMPORTED)),
        ("damaged", lambda done: damaged),
    ])
    wh.append("quarantine_damaged_lines", staged["damaged"], key=["file_path", "line_no", "line"])
    wh.append("quarantine_events", staged["records"].withColumn("quarantined_at", F.lit(now).cast("timestamp")), key=KEY)
    return staged["records"]


def rejudged(quarantine: DataFrame, bronze: DataFrame, now: datetime, max_age: timedelta) -> DataFrame:
    """Per quarantined ID: the rules its rows still fail, whether it is released and lands, and the row that lands.

    Repeats on a page stay rejected: that rule doesn't depend on the row alone.
    """
    rows = quarantine.select(
        *KEY, "payload", "quarantined_at", F.col("occurred_at_raw").alias("occurred_at"),
        F.when(F.col("failed_rule") == "uniqueness", F.array(F.lit("uniqueness"))).otherwise(F.array().cast("array<string>")).alias("_page"))
    rows = with_first_failure(with_record_checks(rows, now, max_age), max_age)
    rules = F.concat(F.transform("failures", lambda f: f["rule"]), F.col("_page"))
    latest = F.max(F.struct("quarantined_at", "pipeline_name", "run_id", F.col("_ts").alias("occurred_at"), "payload"))
    ids = rows.groupBy("event_id").agg(F.count(F.lit(1)).alias("n_rows"), F.collect_set(rules).alias("_rules"), latest.alias("_l"))
    ids = ids.withColumn("failing_rules", F.array_sort(F.array_distinct(F.flatten("_rules"))))
    ids = ids.withColumn("released", F.size("failing_rules") == 0)
    known = bronze.select("event_id").distinct().withColumn("_known", F.lit(True))
    return ids.join(known, "event_id", "left").select(
        "event_id", "n_rows", "failing_rules", "released", (F.col("released") & F.col("_known").isNull()).alias("landed"),
        "_l.occurred_at", "_l.payload")


def quarantine_rule_replay(
    wh: Warehouse, run_id: str, now: datetime = DEFAULT_NOW, max_age: timedelta = timedelta(days=90)
) -> DataFrame:
    """Land and release every quarantined ID whose rows all pass under ``max_age``; one row per ID.

    Quarantine rows stay for audit; silver subtracts the released keys.
    """
    quarantine = wh.read("quarantine_events")
    staged = wh.staged(run_id, [("ids", lambda done: rejudged(quarantine, wh.read("raw_events"), now, max_age))])["ids"]
    at = F.lit(now).cast("timestamp")
    wh.append("raw_events", staged.where("landed").withColumn("ingested_at", at), key=["event_id"])
    released = quarantine.select(*KEY).distinct().join(staged.where("released").select("event_id"), "event_id", "left_semi")
    wh.append("quarantine_releases", released.withColumn("released_at", at), key=KEY)
    return staged.select("event_id", "n_rows", "failing_rules", "released", "landed")


def retention_report(pairs: DataFrame, feed: DataFrame, bronze: DataFrame, quarantine: DataFrame, now: datetime) -> DataFrame:
    """Per pipeline: IDs kept and archived, feed rows that would return, and landed IDs that silver would then lose."""
    old = pairs.where("archived").select(*PAIR)
    sizes = pairs.groupBy("pipeline_name").agg(
        F.count_if(~F.col("archived")).alias("ids_kept"), F.count_if("archived").alias("ids_archived"))
    sent = feed.groupBy("pipeline_name", id_key(F.col("event_id")).alias("event_id")).agg(F.count(F.lit(1)).alias("n"))
    returned = sent.join(old, PAIR).groupBy("pipeline_name").agg(F.sum("n").alias("returned_rows"))
    rejected = route(feed, pairs.where("not archived"), now).where("outcome = 'quarantined'")
    rejected = rejected.select("pipeline_name", F.col("_key").alias("event_id")).distinct()
    hidden = (
        rejected.join(old, PAIR, "left_semi").join(bronze.select("event_id"), "event_id", "left_semi")
        .join(quarantine.select("event_id"), "event_id", "left_anti").groupBy("pipeline_name").agg(F.count(F.lit(1)).alias("newly_hidden"))
    )
    count = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name)
    return sizes.join(returned, "pipeline_name", "left").join(hidden, "pipeline_name", "left").select(
        "pipeline_name", "ids_kept", "ids_archived", count("returned_rows"), count("newly_hidden"))


def processed_ids_retention(
    wh: Warehouse, run_id: str, now: datetime = DEFAULT_NOW, retention: timedelta = timedelta(days=14)
) -> DataFrame:
    """Move the IDs last processed before the retention window to ``processed_id_archive``; returns the report."""
    processed = wh.read("processed_event_ids")

    def pairs(_):
        latest = processed.groupBy(*PAIR).agg(F.max("processed_at").alias("processed_at"), F.max("run_seq").alias("run_seq"))
        return latest.withColumn("archived", F.col("processed_at") < F.lit(now - retention))

    def report(done):
        return retention_report(done["pairs"], wh.read("feed_events"), wh.read("raw_events"), wh.read("quarantine_events"), now)

    staged = wh.staged(run_id, [("pairs", pairs), ("report", report)])
    wh.append("processed_id_archive", staged["pairs"].where("archived"), key=[*PAIR, "processed_at"])
    wh.processed.replace(staged["pairs"].where("not archived").drop("archived"), run_id)
    return staged["report"]
