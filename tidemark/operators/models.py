"""Silver and gold models.

Silver is a lazy view over bronze: rows whose payload has the key
``value``, minus every ID that any pipeline quarantined (and that was not
released), with ``value`` typed as DECIMAL(28,9).  A kept row whose value is
not a number fails the job.  Gold is the daily count, sum and mean of
``event_value`` per UTC day of occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tidemark.functions import (
    payload_has_key,
    payload_keys,
    payload_value,
    utc_date,
    utc_day_start,
    value_decimal,
    value_is_number,
    value_json_type,
)

BRONZE_COLUMNS = ["event_id", "occurred_at", "payload", "ingested_at"]
SILVER_CAST_ERROR = "silver cast failed: event_value is not a number for event_id "


def payload_key_filter(bronze: DataFrame, key: str = "value") -> DataFrame:
    """Bronze rows whose payload is a JSON object with the top-level key."""
    return bronze.where(payload_has_key(payload_keys(F.col("payload")), key))


def hidden_ids(quarantine: DataFrame, releases: DataFrame | None = None) -> DataFrame:
    """Distinct IDs silver hides: quarantined by any pipeline, minus released quarantine rows."""
    q = quarantine.select("pipeline_name", "event_id", "run_id")
    if releases is not None:
        q = q.join(releases.select("pipeline_name", "event_id", "run_id"), ["pipeline_name", "event_id", "run_id"],
                   "left_anti")
    return q.select("event_id").distinct()


def exclude_quarantined(bronze: DataFrame, quarantine: DataFrame, releases: DataFrame | None = None) -> DataFrame:
    """Bronze rows whose ID no pipeline quarantined, in any run."""
    return bronze.join(hidden_ids(quarantine, releases), "event_id", "left_anti").select(*BRONZE_COLUMNS)


def with_hidden(rows: DataFrame, quarantine: DataFrame, releases: DataFrame | None = None) -> DataFrame:
    """Add ``_hidden``: the row's ID is quarantined, or the row itself is ``_dropped``.

    The two make one column, so a filter on it stays above the join.  Moved below, it would parse every payload again.
    """
    hidden = hidden_ids(quarantine, releases).withColumn("_quarantined", F.lit(True))
    return rows.join(hidden, "event_id", "left").withColumn("_hidden", F.coalesce("_quarantined", "_dropped"))


def silver_events(bronze: DataFrame, quarantine: DataFrame, releases: DataFrame | None = None) -> DataFrame:
    """The typed silver view.

    Values are typed before the join with the hidden IDs, so payloads are
    not shuffled.  The check itself sits above that left join, where the
    optimizer cannot move it below the exclusion: only kept rows can fail.
    """
    payload, value = F.col("payload"), F.col("_v")
    typed = bronze.withColumn("_v", payload_value(payload)).select(
        "event_id", "occurred_at", value_decimal(payload, value).alias("event_value"), "ingested_at",
        value_is_number(payload, value).alias("_is_number"), value.isNull().alias("_dropped"))
    kept = with_hidden(typed, quarantine, releases)
    visible = ~F.col("_hidden")
    guard = F.when(visible & ~F.col("_is_number"),
                   F.raise_error(F.concat(F.lit(SILVER_CAST_ERROR), F.col("event_id")))).otherwise(F.lit(True))
    return kept.where(visible).where(guard).select("event_id", "occurred_at", "event_value", "ingested_at")


def daily_event_metrics(silver: DataFrame) -> DataFrame:
    """Gold: per UTC day, rows, sum and mean (half up to 13 places) of event_value."""
    return silver.groupBy(utc_day_start(F.col("occurred_at")).alias("event_date")).agg(
        F.count(F.lit(1)).alias("event_count"),
        F.sum("event_value").cast("decimal(38,9)").alias("total_value"),
        F.avg("event_value").cast("decimal(32,13)").alias("avg_value"),
    )


def gold_restatements(bronze: DataFrame, quarantine: DataFrame) -> DataFrame:
    """How each day of the gold series changed, had gold been rebuilt at the end of every UTC day.

    A bronze row counts from the day it landed until the day its ID was first quarantined.  Each row gives at
    most these two changes; running totals over the changes of an event day are its published values.
    """
    hidden = quarantine.groupBy("event_id").agg(F.min(utc_date(F.col("quarantined_at"))).alias("_until"))
    payload, value = F.col("payload"), F.col("_v")
    typed = bronze.withColumn("_v", payload_value(payload)).where(value.isNotNull()).select(
        "event_id", utc_date(F.col("occurred_at")).alias("event_date"), utc_date(F.col("ingested_at")).alias("_from"),
        value_decimal(payload, value).alias("event_value"), value_is_number(payload, value).alias("_is_number"))
    shown = F.col("_until").isNull() | (F.col("_until") > F.col("_from"))
    guard = F.when(shown & ~F.col("_is_number"),
                   F.raise_error(F.concat(F.lit(SILVER_CAST_ERROR), F.col("event_id")))).otherwise(F.lit(True))
    change = lambda day, sign: F.struct(F.col(day).alias("refresh_day"), F.lit(sign).alias("sign"))
    changes = typed.join(hidden, "event_id", "left").where(shown).where(guard).select(
        "event_date", "event_value",
        F.inline(F.array_compact(F.array(change("_from", 1), F.when(F.col("_until").isNotNull(), change("_until", -1))))))
    by_day = changes.groupBy("event_date", "refresh_day").agg(
        F.sum("sign").alias("count_change"), F.sum(F.when(F.col("event_value").isNotNull(), F.col("sign"))).alias("_values"),
        F.sum(F.when(F.col("sign") > 0, F.col("event_value")).otherwise(-F.col("event_value"))).alias("_amount"))
    days = Window.partitionBy("event_date").orderBy("refresh_day")
    so_far = by_day.select(
        "event_date", "refresh_day", "count_change", F.sum("count_change").over(days).alias("event_count"),
        F.when(F.sum("_values").over(days) > 0, F.sum("_amount").over(days)).cast("decimal(38,9)").alias("total_value"))
    so_far = so_far.withColumn("_before", F.lag("total_value").over(days))
    zero = F.lit(0).cast("decimal(38,9)")
    total_change = (F.coalesce("total_value", zero) - F.coalesce("_before", zero)).cast("decimal(38,9)")
    return so_far.where((F.col("count_change") != 0) | ~F.col("total_value").eqNullSafe(F.col("_before"))).select(
        "event_date", "refresh_day", "event_count", "total_value", "count_change", total_change.alias("total_change"))


def silver_exclusion_audit(bronze: DataFrame, quarantine: DataFrame, releases: DataFrame | None = None) -> DataFrame:
    """Each bronze row silver drops, with the reason and the quarantine's rules and pipelines."""
    q = quarantine
    if releases is not None:
        q = q.join(releases.select("pipeline_name", "event_id", "run_id"), ["pipeline_name", "event_id", "run_id"],
                   "left_anti")
    per_id = q.groupBy("event_id").agg(
        F.array_sort(F.collect_set("failed_rule")).alias("quarantine_rules"),
        F.array_sort(F.collect_set("pipeline_name")).alias("quarantine_pipelines"),
    )
    has_key = payload_has_key(payload_keys(F.col("payload")))
    flagged = bronze.withColumn("_has_key", has_key).join(per_id, "event_id", "left")
    dropped = flagged.where(~F.col("_has_key") | F.col("quarantine_rules").isNotNull())
    no_key = ~F.col("_has_key")
    return dropped.select(
        "event_id", "ingested_at",
        F.when(no_key, F.lit("no_value_key")).otherwise(F.lit("quarantined")).alias("reason"),
        F.when(no_key, F.lit(None)).otherwise(F.col("quarantine_rules")).alias("quarantine_rules"),
        F.when(no_key, F.lit(None)).otherwise(F.col("quarantine_pipelines")).alias("quarantine_pipelines"),
    )


def silver_cast_audit(accepted: DataFrame) -> DataFrame:
    """Accepted feed rows whose present, non-null value silver could not type as a number."""
    v = payload_value(F.col("payload"))
    bad = F.col("_v").isNotNull() & ~value_is_number(F.col("payload"), F.col("_v"))
    return accepted.withColumn("_v", v).where(bad).select(
        "pipeline_name", "page_no", "pos", "event_id",
        value_json_type(F.col("_v")).alias("value_type"),
        F.to_json(F.col("_v")).alias("value_text"),
    )
