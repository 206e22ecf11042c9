"""Quality rules over feed rows.

Per record: ``schema`` (non-blank ID, non-blank valid ISO time, object
payload), ``required_fields`` (payload has top-level key ``value``) and
``freshness`` (not older than the window).  Per batch: the same rules over a
group of rows plus ``uniqueness`` of IDs.  Batch messages list offending IDs
up to a cap; the counts carry the full numbers.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, functions as F

from tidemark.functions import (
    first_k_joined,
    id_key,
    is_blank,
    parse_iso_utc,
    payload_has_key,
    payload_is_object,
    payload_keys,
)
from tidemark.functions.messages import MESSAGE_ID_CAP
from tidemark.schemas import FAILURE

DEFAULT_NOW = datetime(2026, 7, 15, 12, 0, 0, tzinfo=timezone.utc)
DEFAULT_MAX_AGE = timedelta(days=30)
REQUIRED_KEYS = ("value",)

MSG_ID_BLANK = "event_id must be non-empty"
MSG_TIME_BLANK = "occurred_at must be non-empty"
MSG_TIME_FORMAT = "occurred_at must be an ISO-8601 timestamp"
MSG_NOT_OBJECT = "payload must be an object"
MSG_SCHEMA_OK = "record schema is valid"
MSG_REQUIRED_OK = "required payload fields present"
MSG_REQUIRED_BAD = "missing required payload fields for: "
MSG_UNIQUE_OK = "event_id values are unique"
MSG_UNIQUE_BAD = "duplicate event_id values: "
MSG_FRESH_OK = "events are within freshness window"
MSG_PAGE_REPEAT = "duplicate event_id in page: "

# A value that silver can't type is no record failure, but jobs that must end in a clean silver reject it.
UNUSABLE_VALUE = "silver_value"
MSG_NOT_A_NUMBER = "value is not a number"
MSG_NULL_VALUE = "value is null"


def stale_message_prefix(max_age: timedelta) -> str:
    return f"stale events beyond {max_age.days} days: "


def with_record_checks(
    feed: DataFrame,
    now: datetime = DEFAULT_NOW,
    max_age: timedelta = DEFAULT_MAX_AGE,
    required: tuple[str, ...] = REQUIRED_KEYS,
) -> DataFrame:
    """Add the per-record rule columns.

    ``_key`` (ID for matching), ``_ts`` (parsed UTC time), ``_schema_msg``
    (first schema hit or NULL), ``_missing`` and ``_stale`` (booleans).
    The payload is parsed once, for its key list.
    """
    cutoff = now - max_age
    keys = payload_keys(F.col("payload"))
    df = feed.withColumn("_key", id_key(F.col("event_id"))).withColumn("_ts", parse_iso_utc(F.col("occurred_at")))
    df = df.withColumn("_keys", keys)
    schema_msg = (
        F.when(is_blank(F.col("event_id")), F.lit(MSG_ID_BLANK))
        .when(is_blank(F.col("occurred_at")), F.lit(MSG_TIME_BLANK))
        .when(F.col("_ts").isNull(), F.lit(MSG_TIME_FORMAT))
        .when(~payload_is_object(F.col("_keys")), F.lit(MSG_NOT_OBJECT))
    )
    missing = F.lit(False)
    for key in required:
        missing = missing | ~payload_has_key(F.col("_keys"), key)
    return (
        df.withColumn("_schema_msg", schema_msg)
        .withColumn("_missing", missing)
        .withColumn("_stale", F.coalesce(F.col("_ts") < F.lit(cutoff), F.lit(False)))
        .drop("_keys")
    )


def _failures_column(max_age: timedelta) -> Column:
    def item(cond: Column, rule: str, message: Column) -> Column:
        return F.when(cond, F.struct(F.lit(rule).alias("rule"), message.alias("message")))

    return F.array_compact(F.array(
        item(F.col("_schema_msg").isNotNull(), "schema", F.col("_schema_msg")),
        item(F.col("_missing"), "required_fields", F.concat(F.lit(MSG_REQUIRED_BAD), F.col("_key"))),
        item(F.col("_stale"), "freshness", F.concat(F.lit(stale_message_prefix(max_age)), F.col("_key"))),
    )).cast(f"array<{FAILURE.simpleString()}>")


def with_first_failure(checked: DataFrame, max_age: timedelta = DEFAULT_MAX_AGE) -> DataFrame:
    """Add ``failures`` and the first failure's ``first_rule`` and ``first_message``."""
    df = checked.withColumn("failures", _failures_column(max_age))
    first = F.try_element_at(F.col("failures"), F.lit(1))
    return df.withColumn("first_rule", first["rule"]).withColumn("first_message", first["message"])


def record_failures(feed: DataFrame, now: datetime = DEFAULT_NOW, max_age: timedelta = DEFAULT_MAX_AGE) -> DataFrame:
    """Every failing rule of each feed row, in rule order, and the first one."""
    df = with_first_failure(with_record_checks(feed, now, max_age), max_age)
    return df.select("pipeline_name", "page_no", "pos", "failures", "first_rule", "first_message")


def rule_schema(feed: DataFrame) -> DataFrame:
    """The envelope check of each feed row."""
    df = with_record_checks(feed)
    return df.select(
        "pipeline_name", "page_no", "pos", F.lit("schema").alias("rule"),
        F.col("_schema_msg").isNull().alias("passed"),
        F.coalesce(F.col("_schema_msg"), F.lit(MSG_SCHEMA_OK)).alias("message"),
    )


def _batch_rule(
    flagged: DataFrame,
    keys: list[str],
    flag: str,
    rule: str,
    ok_message: str,
    bad_prefix: str,
    count_name: str,
) -> DataFrame:
    """A batch result per group: passed, message listing the first flagged IDs, and the count."""
    counts = flagged.groupBy(*keys).agg(F.count_if(F.col(flag)).alias(count_name))
    ids = first_k_joined(
        flagged.where(F.col(flag)), keys, [F.col("page_no"), F.col("pos")], F.col("_key"), "_ids"
    )
    out = counts.join(ids, keys, "left")
    passed = F.col(count_name) == 0
    return out.select(
        *keys, F.lit(rule).alias("rule"), passed.alias("passed"),
        F.when(passed, F.lit(ok_message)).otherwise(F.concat(F.lit(bad_prefix), F.col("_ids"))).alias("message"),
        F.col(count_name),
    )


def rule_required_fields(feed: DataFrame, keys: tuple[str, ...] = ("pipeline_name",)) -> DataFrame:
    """Per group: every row's payload has the required keys."""
    flagged = with_record_checks(feed)
    return _batch_rule(flagged, list(keys), "_missing", "required_fields", MSG_REQUIRED_OK, MSG_REQUIRED_BAD, "n_missing")


def rule_freshness(
    feed: DataFrame,
    now: datetime = DEFAULT_NOW,
    max_age: timedelta = DEFAULT_MAX_AGE,
    keys: tuple[str, ...] = ("pipeline_name",),
) -> DataFrame:
    """Per group: no valid event time is older than the window."""
    flagged = with_record_checks(feed, now, max_age)
    return _batch_rule(
        flagged, list(keys), "_stale", "freshness", MSG_FRESH_OK, stale_message_prefix(max_age), "n_stale"
    )


def rule_uniqueness(feed: DataFrame, keys: tuple[str, ...] = ("pipeline_name",)) -> DataFrame:
    """Per group: no event ID repeats; lists repeated IDs once each, by code point."""
    keys = list(keys)
    per_id = feed.groupBy(*keys, id_key(F.col("event_id")).alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
    groups = feed.select(*keys).distinct()
    repeated = per_id.where(F.col("_n") > 1)
    counts = groups.join(repeated.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_repeated")), keys, "left")
    counts = counts.withColumn("n_repeated", F.coalesce(F.col("n_repeated"), F.lit(0)).cast("long"))
    ids = first_k_joined(repeated, keys, [F.col("_key")], F.col("_key"), "_ids")
    out = counts.join(ids, keys, "left")
    passed = F.col("n_repeated") == 0
    return out.select(
        *keys, F.lit("uniqueness").alias("rule"), passed.alias("passed"),
        F.when(passed, F.lit(MSG_UNIQUE_OK)).otherwise(F.concat(F.lit(MSG_UNIQUE_BAD), F.col("_ids"))).alias("message"),
        "n_repeated",
    )


def page_results(feed: DataFrame, now: datetime = DEFAULT_NOW, max_age: timedelta = DEFAULT_MAX_AGE) -> DataFrame:
    """``pipeline_name, page_no, results``: everything the suite says about a page, in order.

    A page is bounded, so its rows meet in one group, and one pass over the feed yields all results.
    """
    columns = ["pos", "_key", "_schema_msg", "_missing", "_stale"]
    pages = with_record_checks(feed, now, max_age).groupBy("pipeline_name", "page_no").agg(
        F.sort_array(F.collect_list(F.struct(*columns))).alias("_rows"))
    # Each sorted ID meets the next one.  Both lists are arguments, not looked up per element, so a page is sorted
    # a fixed number of times wherever the optimizer moves this.
    ids = F.sort_array(F.col("_rows")["_key"])
    repeats = F.zip_with(ids, F.slice(ids, 2, F.size(ids)), lambda a, b: F.when(a == b, a))
    pages = pages.select(
        "pipeline_name", "page_no", "_rows",
        F.transform(F.filter("_rows", lambda r: r["_missing"]), lambda r: r["_key"]).alias("_missing"),
        F.array_compact(F.array_distinct(repeats)).alias("_repeated"),
        F.transform(F.filter("_rows", lambda r: r["_stale"]), lambda r: r["_key"]).alias("_stale"))

    def result(rule: str, passed: Column, ok: str, bad: Column) -> Column:
        return F.struct(F.lit(rule).alias("rule"), passed.alias("passed"), F.when(passed, F.lit(ok)).otherwise(bad).alias("message"))

    def over_page(rule: str, ids: str, ok: str, prefix: str) -> Column:
        first = F.array_join(F.slice(ids, 1, MESSAGE_ID_CAP), ", ")
        return result(rule, F.size(ids) == 0, ok, F.concat(F.lit(prefix), first))

    records = F.transform("_rows", lambda r: result("schema", r["_schema_msg"].isNull(), MSG_SCHEMA_OK, r["_schema_msg"]))
    whole = F.array(
        over_page("required_fields", "_missing", MSG_REQUIRED_OK, MSG_REQUIRED_BAD),
        over_page("uniqueness", "_repeated", MSG_UNIQUE_OK, MSG_UNIQUE_BAD),
        over_page("freshness", "_stale", MSG_FRESH_OK, stale_message_prefix(max_age)))
    return pages.select("pipeline_name", "page_no", F.concat(records, whole).alias("results"))


def quality_suite(feed: DataFrame, now: datetime = DEFAULT_NOW, max_age: timedelta = DEFAULT_MAX_AGE) -> DataFrame:
    """The full suite per page: a schema result per record, then the three batch rules.

    Record rows take ordinals 1..n in ``pos`` order; the batch rows follow
    as required_fields, uniqueness and freshness.
    """
    # No page is without results; the outer form spares a filter that would compute them twice.
    rows = page_results(feed, now, max_age).select("pipeline_name", "page_no", F.posexplode_outer("results").alias("_at", "_r"))
    return rows.select("pipeline_name", "page_no", (F.col("_at") + 1).cast("long").alias("ordinal"), "_r.rule", "_r.passed", "_r.message")
