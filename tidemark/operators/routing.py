"""Routing of feed rows: accepted, quarantined or duplicate.

Within a pipeline an event ID's occurrences are numbered by arrival
``(page_no, pos)``.  A pair the pipeline has already processed is a
duplicate.  The first occurrence is accepted unless a record rule fails,
in which case it is quarantined under its first failure.  A second
occurrence on the same page as an accepted first is quarantined as
``uniqueness``; every other repeat is a duplicate.

The plan never gathers all copies of one ID in one place: occurrence
numbers come from a window over ``(pipeline, id, page)``, which is bounded
by the page size, and the ID's first page comes from a partially
aggregated ``min``.  Rows meet that first page on ``(pipeline, id, page)``,
the key they are already dealt by, so a hot ID stays spread over its pages.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window, functions as F

from tidemark.functions import id_key, payload_value, utc_date, value_is_number
from tidemark.operators.rules import (
    DEFAULT_MAX_AGE,
    DEFAULT_NOW,
    MSG_NOT_A_NUMBER,
    MSG_PAGE_REPEAT,
    UNUSABLE_VALUE,
    with_first_failure,
    with_record_checks,
)

PARTS = 64  # of a pipeline's rows, where they meet one row per pipeline

ROUTE_COLUMNS = ["pipeline_name", "page_no", "pos", "event_id", "outcome", "failed_rule", "failure_message"]


def processed_keys(processed: DataFrame) -> DataFrame:
    """Distinct ``(pipeline_name, _key)`` pairs of the processed-ID state."""
    key = F.col("_key") if "_key" in processed.columns else id_key(F.col("event_id")).alias("_key")
    return processed.select("pipeline_name", key).distinct()


def route(
    feed: DataFrame,
    processed: DataFrame | None,
    now: datetime = DEFAULT_NOW,
    max_age: timedelta = DEFAULT_MAX_AGE,
    validate: bool = True,
    keep: Sequence[str] = (),
    trusted_ids: DataFrame | None = None,
    check_values: bool = False,
) -> DataFrame:
    """Route feed rows; returns ROUTE_COLUMNS plus ``_key``, ``_ts`` and the ``keep`` columns.

    Rows whose ID is in ``trusted_ids`` (column ``event_id``) skip validation.  With ``check_values`` a value
    that silver could not type rejects a row as well.
    """
    checked = with_first_failure(with_record_checks(feed, now, max_age), max_age)
    if not validate:
        checked = checked.withColumn("first_rule", F.lit(None).cast("string")).withColumn(
            "first_message", F.lit(None).cast("string"))
    if check_values:
        value = F.col("_v")
        bad = F.col("first_rule").isNull() & value.isNotNull() & ~value_is_number(F.col("payload"), value)
        checked = checked.withColumn("_v", payload_value(F.col("payload"))).withColumn("_bad", bad).withColumn(
            "first_message", F.when(F.col("_bad"), F.lit(MSG_NOT_A_NUMBER)).otherwise(F.col("first_message"))).withColumn(
            "first_rule", F.when(F.col("_bad"), F.lit(UNUSABLE_VALUE)).otherwise(F.col("first_rule")))
    if trusted_ids is not None:
        trusted = trusted_ids.select("event_id").distinct().withColumn("_trusted", F.lit(True))
        checked = checked.join(trusted, "event_id", "left")
        skip = F.coalesce(F.col("_trusted"), F.lit(False))
        checked = checked.withColumn("first_rule", F.when(~skip, F.col("first_rule"))).withColumn(
            "first_message", F.when(~skip, F.col("first_message")))
    cols = ["pipeline_name", "page_no", "pos", "event_id", "_key", "_ts", "first_rule", "first_message", *keep]
    in_page = Window.partitionBy("pipeline_name", "_key", "page_no").orderBy("pos")
    numbered = checked.select(
        *cols,
        F.row_number().over(in_page).alias("_rn_page"),
        F.lag(F.col("first_rule").isNull()).over(in_page).alias("_prev_ok"),
    )
    firsts = checked.groupBy("pipeline_name", "_key").agg(F.min("page_no").alias("page_no"))
    if processed is not None:
        seen = processed_keys(processed).withColumn("_seen", F.lit(True))
        firsts = firsts.join(seen, ["pipeline_name", "_key"], "left")
    else:
        firsts = firsts.withColumn("_seen", F.lit(None).cast("boolean"))
    # Rows on later pages match nothing: they are duplicates whether or not the ID was processed before.
    joined = numbered.join(firsts.withColumn("_first", F.lit(True)), ["pipeline_name", "_key", "page_no"], "left")
    on_first_page = F.col("_first").isNotNull()
    is_first = on_first_page & (F.col("_rn_page") == 1)
    is_page_repeat = on_first_page & (F.col("_rn_page") == 2) & F.coalesce(F.col("_prev_ok"), F.lit(False))
    outcome = (
        F.when(F.coalesce(F.col("_seen"), F.lit(False)), F.lit("duplicate"))
        .when(is_first & F.col("first_rule").isNull(), F.lit("accepted"))
        .when(is_first | is_page_repeat, F.lit("quarantined"))
        .otherwise(F.lit("duplicate"))
    )
    routed = joined.withColumn("outcome", outcome)
    quarantined = F.col("outcome") == "quarantined"
    routed = routed.withColumn(
        "failed_rule", F.when(quarantined, F.when(is_first, F.col("first_rule")).otherwise(F.lit("uniqueness")))
    ).withColumn(
        "failure_message",
        F.when(quarantined, F.when(is_first, F.col("first_message")).otherwise(
            F.concat(F.lit(MSG_PAGE_REPEAT), F.col("_key")))),
    )
    return routed.select(*ROUTE_COLUMNS, "_key", "_ts", *keep)


def route_records(
    feed: DataFrame, processed: DataFrame | None, now: datetime = DEFAULT_NOW, max_age: timedelta = DEFAULT_MAX_AGE
) -> DataFrame:
    """Label every feed row accepted, quarantined or duplicate, with the rejection's rule and message."""
    return route(feed, processed, now, max_age).select(*ROUTE_COLUMNS)


def routing_outcome_counts(routed: DataFrame) -> DataFrame:
    """Rows and distinct IDs per pipeline, outcome and failed rule ('' when not quarantined)."""
    return routed.groupBy(
        "pipeline_name", "outcome", F.coalesce(F.col("failed_rule"), F.lit("")).alias("failed_rule")
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(id_key(F.col("event_id"))).alias("n_ids"),
    )


def routing_daily_outcomes(routed: DataFrame) -> DataFrame:
    """Rows per pipeline, outcome and UTC event day; rows without a valid time have a null day.

    ``n_stale`` counts the rows quarantined for their age.
    """
    return routed.groupBy("pipeline_name", utc_date(F.col("_ts")).alias("event_day"), "outcome").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("failed_rule") == "freshness").alias("n_stale"))


def hot_id_report(feed: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` event IDs with the most feed rows, and their weight in each pipeline that has them."""
    counts = feed.groupBy("pipeline_name", id_key(F.col("event_id")).alias("event_id")).agg(F.count(F.lit(1)).alias("n"))
    order = [F.desc("id_rows"), F.asc("event_id")]
    top = counts.groupBy("event_id").agg(F.sum("n").alias("id_rows")).orderBy(*order).limit(k)
    top = top.withColumn("id_rank", F.row_number().over(Window.orderBy(*order)).cast("long"))
    sizes = feed.groupBy("pipeline_name").agg(F.count(F.lit(1)).alias("_rows"))
    return counts.join(F.broadcast(top), "event_id").join(sizes, "pipeline_name").select(
        "id_rank", "event_id", "pipeline_name", "n", "id_rows", (F.col("n") / F.col("_rows")).alias("pipeline_share"))


def skip_processed_ids(feed: DataFrame, processed: DataFrame) -> DataFrame:
    """Drop feed rows whose exact (pipeline, ID) pair was processed, counting the drops per pipeline.

    A null ID matches nothing and is kept.
    """
    pairs = processed.select("pipeline_name", "event_id").distinct()
    # One row per page first, then rows meet their own page: a hot ID is never gathered whole.
    pages = feed.select("pipeline_name", "event_id", "page_no").distinct().join(pairs, ["pipeline_name", "event_id"])
    flagged = feed.select("pipeline_name", "page_no", "pos", "event_id").join(
        pages.withColumn("_hit", F.lit(True)), ["pipeline_name", "event_id", "page_no"], "left")
    skipped = flagged.groupBy("pipeline_name").agg(F.count_if(F.col("_hit").isNotNull()).alias("skipped_in_pipeline"))
    # A pipeline's count goes to many parts of its rows, so a large pipeline stays spread.
    part = F.pmod("page_no", F.lit(PARTS)).cast("int")
    skipped = skipped.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    kept = flagged.where(F.col("_hit").isNull()).withColumn("_part", part)
    return kept.join(skipped, ["pipeline_name", "_part"]).select(
        "pipeline_name", "page_no", "pos", "event_id", F.col("skipped_in_pipeline").cast("long"))
