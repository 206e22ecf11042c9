"""Release quarantined rows whose current operator fix passes validation.

The current fix of a quarantine key ``(pipeline, event_id, run_id)`` is the
latest by ``fixed_at`` (ties to the larger ``fix_id``).  A fix applies only
when that quarantine row exists.  A passing fix lands the fixed record in
bronze when the ID is new there (first write wins) and releases every
quarantine row of the ID; quarantine rows stay for audit, and silver
subtracts the released keys.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, functions as F

from tidemark.operators.rules import DEFAULT_MAX_AGE, DEFAULT_NOW, with_first_failure, with_record_checks
from tidemark.sources.warehouse import Warehouse

KEY = ["pipeline_name", "event_id", "run_id"]
RESULT_COLUMNS = ["fix_id", "pipeline_name", "event_id", "run_id", "matched", "passed", "failed_rule", "landed"]


def current_fixes(fixes: DataFrame) -> DataFrame:
    best = fixes.groupBy(*KEY).agg(F.max(F.struct("fixed_at", "fix_id", "occurred_at", "payload")).alias("_f"))
    return best.select(*KEY, "_f.fix_id", "_f.occurred_at", "_f.payload")


def replay_plan(fixes: DataFrame, quarantine: DataFrame, bronze: DataFrame, now: datetime = DEFAULT_NOW) -> DataFrame:
    """One row per current fix with matched, passed, failed_rule, landed and the bronze row it would land."""
    cur = current_fixes(fixes)
    keys = quarantine.select(*KEY).distinct().withColumn("matched", F.lit(True))
    cur = cur.join(keys, KEY, "left").withColumn("matched", F.coalesce(F.col("matched"), F.lit(False)))
    as_feed = cur.select("fix_id", *KEY, "matched", "occurred_at", "payload", F.lit(0).cast("long").alias("page_no"),
                         F.lit(0).cast("long").alias("pos"))
    checked = with_first_failure(with_record_checks(as_feed, now, DEFAULT_MAX_AGE), DEFAULT_MAX_AGE)
    passed = F.when(F.col("matched"), F.col("first_rule").isNull())
    checked = checked.withColumn("passed", passed)
    in_bronze = bronze.select("event_id").distinct().withColumn("_in_bronze", F.lit(True))
    checked = checked.join(in_bronze, "event_id", "left")
    winner = checked.where(F.col("passed") & F.col("_in_bronze").isNull()).groupBy("event_id").agg(
        F.min("fix_id").alias("_winner"))
    checked = checked.join(winner, "event_id", "left")
    landed = F.coalesce(F.col("passed") & (F.col("fix_id") == F.col("_winner")), F.lit(False))
    return checked.select(
        "fix_id", *KEY, "matched", "passed", F.col("first_rule").alias("failed_rule"),
        landed.alias("landed"), F.col("_ts").alias("fixed_occurred_at"), F.col("payload").alias("fixed_payload"))


def quarantine_replay(wh: Warehouse, run_id: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Stage the replay, land passing fixes in bronze, and release their IDs' quarantine rows."""
    quarantine = wh.read("quarantine_events")

    def plan(_):
        return replay_plan(wh.read("quarantine_fixes"), quarantine, wh.read("raw_events"), now)

    staged = wh.staged(f"replay-{run_id}", [("plan", plan)])["plan"]
    landed = staged.where(F.col("landed")).select(
        "event_id", F.col("fixed_occurred_at").alias("occurred_at"), F.col("fixed_payload").alias("payload"),
        F.lit(now).cast("timestamp").alias("ingested_at"))
    wh.append("raw_events", landed, key=["event_id"])
    released_ids = staged.where(F.col("passed")).select("event_id").distinct()
    releases = quarantine.select(*KEY).distinct().join(released_ids, "event_id").withColumn(
        "released_at", F.lit(now).cast("timestamp"))
    wh.append("quarantine_releases", releases, key=KEY)
    return staged.select(*RESULT_COLUMNS)
