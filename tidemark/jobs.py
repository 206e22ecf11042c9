"""Jobs: each query of the engine as a function of ``(spark, folder)``.

``folder`` holds the input tables as ``<name>.parquet``.  Read-only jobs
return a lazy DataFrame.  Jobs that write keep the input folder untouched:
they write into a fresh warehouse folder under the session's checkpoint
folder, layered over the inputs, and return their result as a DataFrame.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.operators import alerts, checks, metrics, models, routing, rules, source_changes
from tidemark.operators.rules import DEFAULT_NOW
from tidemark.plans import ingest, recovery, refresh, replay, upkeep
from tidemark.plans.flagship import feed_to_daily_metrics as _feed_to_daily_metrics
from tidemark.plans.flagship import routed_quarantine_rows
from tidemark.plans.ingest import effective_processed, new_bronze_rows
from tidemark.schemas import QUARANTINE
from tidemark.session import new_work_folder, prepare
from tidemark.sources import feed as feed_src
from tidemark.sources import quarantine_files
from tidemark.sources.bronze import bronze_ordered_scan as _bronze_ordered_scan
from tidemark.sources.tables import TableFolder
from tidemark.sources.warehouse import Warehouse
from tidemark.streaming import jobs as streams


def _tables(spark: SparkSession, folder: str) -> TableFolder:
    prepare(spark)
    return TableFolder(spark, folder)


def _layers(t: TableFolder) -> dict[str, DataFrame]:
    bronze = t.raw_events
    silver = models.silver_events(bronze, t.quarantine_events)
    return {"bronze": bronze, "silver": silver, "gold": models.daily_event_metrics(silver)}


# Quality rules and routing ---------------------------------------------------

def record_failures(spark, folder):
    return rules.record_failures(_tables(spark, folder).feed_events)


def rule_schema(spark, folder):
    return rules.rule_schema(_tables(spark, folder).feed_events)


def rule_required_fields(spark, folder):
    return rules.rule_required_fields(_tables(spark, folder).feed_events)


def rule_freshness(spark, folder):
    return rules.rule_freshness(_tables(spark, folder).feed_events)


def rule_uniqueness(spark, folder):
    return rules.rule_uniqueness(_tables(spark, folder).feed_events)


def quality_suite(spark, folder):
    return rules.quality_suite(_tables(spark, folder).feed_events)


def route_records(spark, folder):
    t = _tables(spark, folder)
    return routing.route_records(t.feed_events, t.processed_event_ids)


def routing_outcome_counts(spark, folder):
    t = _tables(spark, folder)
    return routing.routing_outcome_counts(routing.route_records(t.feed_events, t.processed_event_ids))


def skip_processed_ids(spark, folder):
    t = _tables(spark, folder)
    return routing.skip_processed_ids(t.feed_events, t.processed_event_ids)


def silver_cast_audit(spark, folder):
    t = _tables(spark, folder)
    routed = routing.route(t.feed_events, t.processed_event_ids, keep=("payload",))
    return models.silver_cast_audit(routed.where(F.col("outcome") == "accepted"))


# Feed sources ----------------------------------------------------------------

def paged_feed_scan(spark, folder):
    t = _tables(spark, folder)
    return feed_src.paged_feed_scan(t.feed_pages, t.feed_events)


def incremental_page_range(spark, folder):
    t = _tables(spark, folder)
    return feed_src.incremental_page_range(t.feed_pages, t.pipeline_checkpoints, t.feed_events)


def feed_lateness_quantiles(spark, folder):
    t = _tables(spark, folder)
    return metrics.feed_lateness_quantiles(t.feed_events, t.feed_pages)


def routing_daily_outcomes(spark, folder):
    t = _tables(spark, folder)
    return routing.routing_daily_outcomes(routing.route(t.feed_events, t.processed_event_ids))


def hot_id_report(spark, folder, k: int = 20):
    return routing.hot_id_report(_tables(spark, folder).feed_events, k)


def bronze_ordered_scan(spark, folder):
    return _bronze_ordered_scan(_tables(spark, folder).raw_events)


def payload_schema_drift(spark, folder):
    t = _tables(spark, folder)
    return source_changes.payload_schema_drift(t.feed_events, t.raw_events)


def outdated_event_values(spark, folder):
    """Corrections that landing ignores, for stored events and those that the feed would add."""
    t = _tables(spark, folder)
    routed = routing.route(t.feed_events, t.processed_event_ids, keep=("payload",))
    fresh = new_bronze_rows(routed.where("outcome = 'accepted'"), t.raw_events, DEFAULT_NOW).drop("winner_pipeline")
    return source_changes.outdated_event_values(t.raw_events.unionByName(fresh), t.feed_events, t.feed_pages)


# Silver and gold -------------------------------------------------------------

def payload_key_filter(spark, folder):
    return models.payload_key_filter(_tables(spark, folder).raw_events)


def exclude_quarantined(spark, folder):
    t = _tables(spark, folder)
    return models.exclude_quarantined(t.raw_events, t.quarantine_events)


def silver_events(spark, folder):
    t = _tables(spark, folder)
    return models.silver_events(t.raw_events, t.quarantine_events)


def daily_event_metrics(spark, folder):
    """The daily series, published as the gold table of a warehouse."""
    return refresh.publish_daily_metrics(_warehouse(spark, folder, "gold"))


def gold_restatements(spark, folder):
    t = _tables(spark, folder)
    return models.gold_restatements(t.raw_events, t.quarantine_events)


def silver_exclusion_audit(spark, folder):
    t = _tables(spark, folder)
    return models.silver_exclusion_audit(t.raw_events, t.quarantine_events)


def feed_to_daily_metrics(spark, folder):
    return _feed_to_daily_metrics(_tables(spark, folder).feed_events)


# Table tests and contracts -----------------------------------------------------

def test_unique(spark, folder):
    return checks.test_unique(_layers(_tables(spark, folder)))


def test_not_null(spark, folder):
    return checks.test_not_null(_layers(_tables(spark, folder)))


def layer_test_report(spark, folder):
    return checks.layer_test_report(_layers(_tables(spark, folder)))


def source_freshness(spark, folder):
    return checks.source_freshness(_tables(spark, folder).raw_events)


def duplicate_id_audit(spark, folder):
    return checks.duplicate_id_audit(_tables(spark, folder).raw_events)


def ingest_state_audit(spark, folder):
    t = _tables(spark, folder)
    return checks.ingest_state_audit(t.processed_event_ids, t.raw_events, t.quarantine_events)


def pinned_contract_checks(spark, folder):
    t = _tables(spark, folder)
    return checks.pinned_contract_checks(t.contract_pins, {"orders": t.orders, "customer": t.customer})


# Quarantine reports ------------------------------------------------------------

def quarantine_count(spark, folder, pipeline_name: str | None = None):
    return metrics.quarantine_count(_tables(spark, folder).quarantine_events, pipeline_name)


def quarantine_by_rule(spark, folder, pipeline_name: str | None = None):
    return metrics.quarantine_by_rule(_tables(spark, folder).quarantine_events, pipeline_name)


def quarantine_by_feed(spark, folder):
    return metrics.quarantine_by_feed(_tables(spark, folder).quarantine_events)


def recent_run_ids(spark, folder, k: int = 5, pipeline_name: str | None = None):
    return metrics.recent_run_ids(_tables(spark, folder).quarantine_events, k, pipeline_name)


def recent_row_run_ids(spark, folder, k: int = 5, pipeline_name: str | None = None):
    return metrics.recent_row_run_ids(_tables(spark, folder).quarantine_events, k, pipeline_name)


def quarantine_triage(spark, folder, pipeline_name: str | None = None):
    """Triage of one pipeline; by default the pipeline with the most quarantine rows."""
    q = _tables(spark, folder).quarantine_events
    if pipeline_name is None:
        top = metrics.quarantine_by_feed(q).where(F.col("rank") == 1).select("pipeline_name").first()
        pipeline_name = top["pipeline_name"] if top else ""
    return metrics.quarantine_triage(q, pipeline_name)


def quarantine_summary(spark, folder):
    return metrics.quarantine_summary(_tables(spark, folder).quarantine_events)


def quarantine_daily_volume(spark, folder):
    return metrics.quarantine_daily_volume(_tables(spark, folder).quarantine_events)


def ingestion_volume_per_run(spark, folder):
    t = _tables(spark, folder)
    return metrics.ingestion_volume_per_run(t.raw_events, t.ingest_runs)


def processed_ids_growth(spark, folder):
    return metrics.processed_ids_growth(_tables(spark, folder).processed_event_ids)


# Quarantine files ------------------------------------------------------------

def quarantine_log_torn_lines(spark, folder):
    return quarantine_files.quarantine_log_torn_lines(_tables(spark, folder).quarantine_log)


def quarantine_jsonl_scan(spark, folder):
    return quarantine_files.quarantine_jsonl_scan(_tables(spark, folder).quarantine_log)


def quarantine_file_summary(spark, folder):
    return quarantine_files.quarantine_file_summary(_tables(spark, folder).quarantine_log)


# Alerts and run health ---------------------------------------------------------

def daily_sla_misses(spark, folder):
    return alerts.daily_sla_misses(_tables(spark, folder).ingest_runs)


def alert_zero_records(spark, folder):
    return alerts.alert_zero_records(_tables(spark, folder).ingest_runs)


def alert_quarantine(spark, folder):
    return alerts.alert_quarantine(_tables(spark, folder).ingest_runs)


def alert_consecutive_empty_runs(spark, folder):
    return alerts.alert_consecutive_empty_runs(_tables(spark, folder).ingest_runs)


def alert_quarantine_spike(spark, folder):
    return alerts.alert_quarantine_spike(_tables(spark, folder).ingest_runs)


def alert_stale_checkpoint(spark, folder):
    return alerts.alert_stale_checkpoint(_tables(spark, folder).pipeline_checkpoints)


def monitoring_alerts(spark, folder):
    t = _tables(spark, folder)
    return alerts.monitoring_alerts(t.ingest_runs, t.pipeline_checkpoints)


def quarantine_ratio_gate(spark, folder):
    return alerts.quarantine_ratio_gate(_tables(spark, folder).ingest_runs)


def run_health(spark, folder):
    t = _tables(spark, folder)
    return alerts.run_health(t.ingest_runs, t.pipeline_checkpoints)


def alert_failed_stage(spark, folder):
    t = _tables(spark, folder)
    try:
        refresh = checks.layer_test_report(_layers(t))
        refresh = spark.createDataFrame(refresh.collect(), refresh.schema)
    except Exception as err:  # the refresh report could not be built
        refresh = err
    try:
        contracts = checks.pinned_contract_checks(t.contract_pins, {"orders": t.orders, "customer": t.customer})
        contracts = spark.createDataFrame(contracts.collect(), contracts.schema)
    except Exception as err:  # the contract report could not be built
        contracts = err
    return alerts.alert_failed_stage(t.ingest_runs, refresh, contracts)


# Jobs that write ---------------------------------------------------------------

def _warehouse(spark: SparkSession, folder: str, label: str):
    prepare(spark)
    return Warehouse(spark, new_work_folder(spark, label), base=folder)


def ingestion_summary(spark, folder):
    wh = _warehouse(spark, folder, "ingestion-summary")
    return ingest.ingestion_summary(ingest.State.of(wh))


def incremental_ingest(spark, folder, now: datetime = DEFAULT_NOW, max_pages: int | None = None):
    wh = _warehouse(spark, folder, "incremental-ingest")
    return ingest.incremental_ingest(wh, "incremental-ingest", now, max_pages)


def strict_gate(spark, folder):
    return ingest.strict_gate(ingest.State.of(_warehouse(spark, folder, "strict-gate")))


def strict_ingest(spark, folder):
    return ingest.strict_ingest(_warehouse(spark, folder, "strict-ingest"), "strict-ingest")


def backfill_reset(spark, folder, pipeline_name: str | None = None):
    """Backfill one pipeline; by default the first pipeline by name."""
    wh = _warehouse(spark, folder, "backfill")
    if pipeline_name is None:
        pipeline_name = wh.read("feed_pages").agg(F.min("pipeline_name")).first()[0]
    return ingest.backfill_reset(wh, pipeline_name, "backfill")


def _routed_all(wh, keep=("payload", "occurred_at")):
    return routing.route(wh.read("feed_events"), effective_processed(wh.read("processed_event_ids"), None), keep=keep)


def bronze_idempotent_append(spark, folder):
    wh = _warehouse(spark, folder, "bronze-append")

    def rows(_):
        routed = _routed_all(wh)
        return new_bronze_rows(routed.where(F.col("outcome") == "accepted"), wh.read("raw_events"), DEFAULT_NOW)

    staged = wh.staged("bronze-append", [("rows", rows)])["rows"].drop("winner_pipeline")
    wh.append("raw_events", staged, key=["event_id"])
    return staged


def quarantine_idempotent_append(spark, folder):
    wh = _warehouse(spark, folder, "quarantine-append")
    key = ["pipeline_name", "event_id", "run_id"]

    def rows(_):
        routed = _routed_all(wh)
        q = routed_quarantine_rows(routed.where(F.col("outcome") == "quarantined"), "quarantine-append", DEFAULT_NOW)
        return q.join(wh.read("quarantine_events").select(*key).distinct(), key, "left_anti")

    staged = wh.staged("quarantine-append", [("rows", rows)])["rows"]
    wh.append("quarantine_events", staged, key=key)
    return staged.select(*QUARANTINE.fieldNames())


def processed_ids_union(spark, folder):
    wh = _warehouse(spark, folder, "processed-union")

    def pairs(_):
        routed = _routed_all(wh, keep=())
        handled = routed.where(F.col("outcome").isin("accepted", "quarantined")).select(
            "pipeline_name", F.col("_key").alias("event_id")).distinct()
        old = wh.read("processed_event_ids").select("pipeline_name", "event_id").distinct().withColumn("_old", F.lit(True))
        both = handled.join(old, ["pipeline_name", "event_id"], "full")
        return both.select("pipeline_name", "event_id", F.col("_old").isNull().alias("is_new"))

    staged = wh.staged("processed-union", [("pairs", pairs)])["pairs"]
    new = staged.where(F.col("is_new")).select("pipeline_name", "event_id",
                                               F.lit(DEFAULT_NOW).cast("timestamp").alias("processed_at"))
    wh.append("processed_event_ids", new, key=["pipeline_name", "event_id"])
    return staged


def checkpoint_upsert(spark, folder):
    wh = _warehouse(spark, folder, "checkpoint-upsert")

    def cursors(_):
        rng = feed_src.page_range(wh.read("feed_pages"), wh.read("pipeline_checkpoints"), wh.read("feed_events"))
        return rng.where(F.col("pages_read") > 0).select(
            "pipeline_name", F.col("final_cursor").alias("cursor"), F.lit(DEFAULT_NOW).cast("timestamp").alias("updated_at"),
            (F.col("current_seq") + 1).alias("run_seq"))

    staged = wh.staged("checkpoint-upsert", [("cursors", cursors)])["cursors"]
    wh.append("pipeline_checkpoints", staged, key=["pipeline_name", "run_seq"])
    names = wh.read("pipeline_checkpoints").select("pipeline_name").unionByName(
        wh.read("feed_pages").select("pipeline_name")).distinct()
    cur = feed_src.latest_checkpoints(wh.read("pipeline_checkpoints"))
    return names.join(cur, "pipeline_name", "left").select(
        "pipeline_name", F.coalesce(F.col("cursor"), F.lit("")).alias("cursor"),
        F.coalesce(F.col("run_seq"), F.lit(0)).cast("long").alias("run_seq"))


def quarantine_jsonl_sink(spark, folder):
    wh = _warehouse(spark, folder, "quarantine-files")
    routed = _routed_all(wh)
    lines = quarantine_files.quarantine_lines(routed.where(F.col("outcome") == "quarantined"), "quarantine-files")
    quarantine_files.append_run_lines(wh, lines, "quarantine-files")
    return lines


def file_quarantine_run(spark, folder, run_id: str = "run-1", now: datetime = DEFAULT_NOW):
    """An ingestion run that writes its rejects to files, and the report read back from them."""
    return ingest.file_quarantine_run(_warehouse(spark, folder, "file-mode"), run_id, now)


def medallion_refresh(spark, folder):
    """The refresh's twelve-row test report; gold is published only when every test passes."""
    return refresh.medallion_refresh(_warehouse(spark, folder, "refresh")).report


def daily_batch_run(spark, folder):
    return refresh.daily_batch_run(_warehouse(spark, folder, "daily-batch"), "daily-batch")


def quarantine_replay(spark, folder):
    return replay.quarantine_replay(_warehouse(spark, folder, "replay"), "replay")


def refresh_recovery(spark, folder):
    """Gold, published after bronze was repaired where the refresh would have stopped."""
    return recovery.refresh_recovery(_warehouse(spark, folder, "refresh-recovery"), "recovery")


def skipped_page_recovery(spark, folder):
    return recovery.skipped_page_recovery(_warehouse(spark, folder, "skipped-pages"), "skipped-pages")


def dated_backfill(spark, folder, from_day: date = date(2026, 6, 16), to_day: date = date(2026, 7, 15)):
    return recovery.dated_backfill(_warehouse(spark, folder, "dated-backfill"), from_day, to_day, "dated-backfill")


def quarantine_file_import(spark, folder):
    wh = _warehouse(spark, folder, "file-import")
    return upkeep.quarantine_file_import(wh, wh.read("quarantine_log"), "file-import")


def quarantine_rule_replay(spark, folder):
    return upkeep.quarantine_rule_replay(_warehouse(spark, folder, "rule-replay"), "rule-replay")


def processed_ids_retention(spark, folder):
    return upkeep.processed_ids_retention(_warehouse(spark, folder, "id-retention"), "retention")


# Streaming ---------------------------------------------------------------------

def stream_dedup(spark, folder):
    wh = _warehouse(spark, folder, "stream-dedup")
    return streams.stream_dedup(spark, wh, f"{folder}/feed_events.parquet")


def stream_quarantine_counts(spark, folder):
    wh = _warehouse(spark, folder, "stream-quarantine-counts")
    return streams.stream_quarantine_counts(spark, wh, f"{folder}/quarantine_events.parquet")


def stream_daily_metrics(spark, folder):
    prepare(spark)
    wh = Warehouse(spark, new_work_folder(spark, "stream-daily"), base=None)
    return streams.stream_daily_metrics(spark, wh, f"{folder}/raw_events.parquet", f"{folder}/quarantine_events.parquet")


def stream_ingest(spark, folder):
    wh = _warehouse(spark, folder, "stream-ingest")
    return streams.stream_ingest(spark, wh, f"{folder}/feed_pages.parquet", f"{folder}/feed_events.parquet")
