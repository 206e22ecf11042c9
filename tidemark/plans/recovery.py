"""Jobs that bring a warehouse back to a publishable, complete state without losing rows.

* ``refresh_recovery`` ingests, repairs what would stop the refresh, and publishes gold.
* ``skipped_page_recovery`` ingests stored pages that no saved cursor reaches any more.
* ``dated_backfill`` lands the missing events of a range of days, whatever cursors and processed IDs say.

All stage their decisions under the run's ID first, so a job that was stopped
can be repeated.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, functions as F

from tidemark.functions import id_key, iso_z_text, parse_iso_utc, payload_value, utc_date, value_decimal
from tidemark.operators.models import BRONZE_COLUMNS, daily_event_metrics, with_hidden
from tidemark.operators.routing import route
from tidemark.operators.rules import DEFAULT_NOW, MSG_NOT_A_NUMBER, MSG_NULL_VALUE, UNUSABLE_VALUE
from tidemark.plans.flagship import routed_quarantine_rows
from tidemark.plans.ingest import State, effective_processed, incremental_ingest, new_bronze_rows
from tidemark.plans.refresh import current_gold, medallion_refresh, publish_daily_metrics, silver_view
from tidemark.sources.feed import page_range
from tidemark.sources.warehouse import Warehouse


# Refresh -----------------------------------------------------------------------

def repeated_rows(bronze: DataFrame) -> DataFrame:
    """The distinct bronze rows of IDs stored more than once, with their ``copies`` and which of them is ``first``."""
    repeated = bronze.groupBy("event_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    rows = bronze.join(repeated, "event_id", "left_semi").groupBy(*BRONZE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    order = F.struct("ingested_at", "occurred_at", "payload")
    firsts = rows.groupBy("event_id").agg(F.min(order).alias("_first"))
    return rows.join(firsts, "event_id").withColumn("first", order.eqNullSafe(F.col("_first"))).drop("_first")


def unusable_values(bronze: DataFrame, quarantine: DataFrame, releases: DataFrame | None = None) -> DataFrame:
    """Visible bronze rows with a value that silver can't type, or that is null, with a ``failure_message``."""
    payload, value = F.col("payload"), F.col("_v")
    message = F.when(F.is_variant_null(value), MSG_NULL_VALUE).otherwise(MSG_NOT_A_NUMBER)
    usable = value.isNull() | value_decimal(payload, value).isNotNull()
    rows = bronze.withColumn("_v", payload_value(payload)).select(
        *bronze.columns, message.alias("failure_message"), usable.alias("_dropped"))
    return with_hidden(rows, quarantine, releases).where(~F.col("_hidden")).select(*bronze.columns, "failure_message")


def repair_layers(wh: Warehouse, run_id: str, now: datetime = DEFAULT_NOW) -> None:
    """Leave one bronze row per ID, and quarantine the rows whose value would stop the refresh.

    Removed copies go to ``raw_event_copies``.  Bronze is written anew only if it has any.
    """
    bronze = wh.read("raw_events")

    def kept(repeats: DataFrame) -> DataFrame:
        others = bronze.join(repeats.select("event_id").distinct(), "event_id", "left_anti")
        return others.select(*BRONZE_COLUMNS).unionByName(repeats.where("first").select(*BRONZE_COLUMNS))

    staged = wh.staged(f"{run_id}-repair", [
        ("repeats", lambda done: repeated_rows(bronze)),
        ("unusable", lambda done: unusable_values(kept(done["repeats"]), wh.read("quarantine_events"), wh.read("quarantine_releases"))),
    ])
    repeats = staged["repeats"]
    if not repeats.isEmpty():
        removed = repeats.withColumn("copies", F.col("copies") - F.col("first").cast("long")).where("copies > 0")
        wh.append_batch("raw_event_copies", removed, run_id)
        wh.replace("raw_events", kept(repeats), run_id)
    rejects = staged["unusable"].select(
        *BRONZE_COLUMNS[:3], F.lit(UNUSABLE_VALUE).alias("failed_rule"), "failure_message", F.lit("unknown").alias("pipeline_name"),
        F.lit(run_id).alias("run_id"), F.lit(now).cast("timestamp").alias("quarantined_at"),
        iso_z_text(F.col("occurred_at")).alias("occurred_at_raw"))
    wh.append("quarantine_events", rejects, key=["pipeline_name", "event_id", "run_id"])


def refresh_recovery(wh: Warehouse, run_id: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Ingest, repair bronze, rebuild and test the layers, publish gold and return it.

    Raises if a table test still fails; the gold published before then stays.
    """
    incremental_ingest(wh, run_id, now)
    repair_layers(wh, run_id, now)
    result = medallion_refresh(wh, now)
    if result.error is not None:
        raise result.error
    return current_gold(wh)


# Skipped pages -------------------------------------------------------------------

def skipped_pages(pages: DataFrame, ranges: DataFrame) -> DataFrame:
    """``pipeline_name, page_no, reason`` of the stored pages outside the range that the next run reads."""
    rows = pages.select("pipeline_name", "page_no").distinct().join(
        ranges.select("pipeline_name", "current_cursor", "start_page_no", "end_page_no"), "pipeline_name")
    start, page = F.col("start_page_no"), F.col("page_no")
    reason = (
        F.when(start.isNull() & (F.col("current_cursor") != ""), "expired_cursor")
        .when(page < start, "before_cursor")
        .when(start.isNull() | (page > F.col("end_page_no")), "after_end")
    )
    return rows.withColumn("reason", reason).where("reason is not null").select("pipeline_name", "page_no", "reason")


def skipped_page_recovery(wh: Warehouse, run_id: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Ingest the events on skipped pages that were never handled; one row per skipped page with its counts.

    A pipeline whose cursor is on no stored page any more gets the cursor of a run from the first page.
    """
    wh.processed.create(wh.read("processed_event_ids"))
    state = State.of(wh)

    def routed(done):
        feed = state.feed.join(done["pages"], ["pipeline_name", "page_no"], "left_semi")
        return route(feed, effective_processed(state.processed, state.resets), now, keep=("payload", "occurred_at"))

    def cursors(done):
        expired = done["pages"].where("reason = 'expired_cursor'").select("pipeline_name").distinct()
        fresh = page_range(state.pages, state.checkpoints.limit(0), state.feed).select("pipeline_name", "final_cursor")
        return done["ranges"].select("pipeline_name", "current_seq").join(expired, "pipeline_name").join(fresh, "pipeline_name")

    staged = wh.staged(run_id, [
        ("ranges", lambda done: page_range(state.pages, state.checkpoints, state.feed)),
        ("pages", lambda done: skipped_pages(state.pages, done["ranges"])),
        ("routed", routed),
        ("bronze", lambda done: new_bronze_rows(done["routed"].where("outcome = 'accepted'"), state.bronze, now)),
        ("cursors", cursors),
    ])
    rows, at = staged["routed"], F.lit(now).cast("timestamp")
    rejects = routed_quarantine_rows(rows.where("outcome = 'quarantined'"), run_id, now)
    wh.append("quarantine_events", rejects, key=["pipeline_name", "event_id", "run_id"])
    wh.append("raw_events", staged["bronze"].drop("winner_pipeline"), key=["event_id"])
    handled = rows.where("outcome <> 'duplicate'").select("pipeline_name", F.col("_key").alias("event_id")).distinct()
    seq = staged["ranges"].select("pipeline_name", (F.col("current_seq") + 1).alias("run_seq"))
    wh.append("processed_event_ids", handled.join(seq, "pipeline_name").withColumn("processed_at", at),
              key=["pipeline_name", "event_id", "run_seq"])
    saved = staged["cursors"].select(
        "pipeline_name", F.col("final_cursor").alias("cursor"), at.alias("updated_at"), (F.col("current_seq") + 1).alias("run_seq"))
    wh.append("pipeline_checkpoints", saved, key=["pipeline_name", "run_seq"])

    names = {"records_ingested": "accepted", "records_quarantined": "quarantined", "duplicates_skipped": "duplicate"}
    counts = rows.groupBy("pipeline_name", "page_no").agg(*[F.count_if(F.col("outcome") == o).alias(n) for n, o in names.items()])
    return staged["pages"].join(counts, ["pipeline_name", "page_no"], "left").select(
        "pipeline_name", "page_no", "reason", *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names])


# Days ------------------------------------------------------------------------------

def dated_backfill(wh: Warehouse, from_day: date, to_day: date, run_id: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Land the feed's events of a range of days (both included) that bronze lacks, and rebuild gold.

    One row per day with what landed or was rejected, and its gold before and after.  Cursors stay as they are.
    """
    wh.processed.create(wh.read("processed_event_ids"))
    bronze = wh.read("raw_events")

    def missing(_):
        day = utc_date(parse_iso_utc(F.col("occurred_at")))
        feed = wh.read("feed_events").where(day.between(F.lit(from_day), F.lit(to_day))).withColumn("_id", id_key(F.col("event_id")))
        return feed.join(bronze.select(F.col("event_id").alias("_id")), "_id", "left_anti").drop("_id")

    def routed(done):
        return route(done["missing"], None, now, keep=("payload", "occurred_at"), check_values=True)

    staged = wh.staged(run_id, [
        ("before", lambda done: daily_event_metrics(silver_view(wh))),
        ("missing", missing),
        ("routed", routed),
        ("bronze", lambda done: new_bronze_rows(done["routed"].where("outcome = 'accepted'"), bronze, now)),
    ])
    rows, landed = staged["routed"], staged["bronze"]
    rejects = routed_quarantine_rows(rows.where("outcome = 'quarantined'"), run_id, now)
    wh.append("quarantine_events", rejects, key=["pipeline_name", "event_id", "run_id"])
    wh.append("raw_events", landed.drop("winner_pipeline"), key=["event_id"])
    # The IDs count from the pipeline's newest saved cursor on, so a later reset forgets them like any others.
    seq = wh.read("pipeline_checkpoints").groupBy("pipeline_name").agg(F.max("run_seq").alias("run_seq"))
    handled = rows.where("outcome <> 'duplicate'").select("pipeline_name", F.col("_key").alias("event_id")).distinct()
    wh.append("processed_event_ids", handled.join(seq, "pipeline_name", "left").withColumn("processed_at", F.lit(now).cast("timestamp")),
              key=["pipeline_name", "event_id"])
    after = publish_daily_metrics(wh)

    days = wh.spark.range(1).select(F.explode(F.sequence(F.lit(from_day), F.lit(to_day))).alias("event_date"))
    per_day = lambda found, at, name: found.groupBy(utc_date(F.col(at)).alias("event_date")).agg(F.count(F.lit(1)).alias(name))
    gold = lambda found, when: found.select(
        utc_date(F.col("event_date")).alias("event_date"), F.col("event_count").alias(f"events_{when}"), F.col("total_value").alias(f"total_{when}"))
    for part in (per_day(landed, "occurred_at", "landed"), per_day(rejects, "occurred_at", "quarantined"), gold(staged["before"], "before"), gold(after, "after")):
        days = days.join(part, "event_date", "left")
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("landed", "quarantined", "events_before", "events_after")]
    return days.select("event_date", *counts, "total_before", "total_after")
