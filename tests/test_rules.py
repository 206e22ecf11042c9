from datetime import datetime, timezone

from pyspark.sql import functions as F

from tests.helpers import feed, value
from tidemark.functions import is_blank, parse_iso_utc
from tidemark.operators import rules

T = "2026-07-01T10:00:00Z"


def test_iso_grammar_and_offsets(spark):
    cases = {
        "2026-07-01T10:00:00Z": datetime(2026, 7, 1, 10, 0),
        "2026-07-01T10:00:00": datetime(2026, 7, 1, 10, 0),
        "2026-07-01 10:00:00": datetime(2026, 7, 1, 10, 0),
        "2026-07-01": datetime(2026, 7, 1),
        "2026-07-01T10:00Z": datetime(2026, 7, 1, 10, 0),
        "2026-07-01T23:30:00-02:00": datetime(2026, 7, 2, 1, 30),
        "2026-07-01T10:00:00+05:30": datetime(2026, 7, 1, 4, 30),
        "2026-07-01T10:00:00.1234567Z": datetime(2026, 7, 1, 10, 0, 0, 123456),
        "2026-07-01T10:00:00.5": datetime(2026, 7, 1, 10, 0, 0, 500000),
        "2026-02-30T10:00:00Z": None,
        "2026-07-01T24:00:00Z": None,
        "2026-07-01T10:00:60Z": None,
        "20260701T100000Z": None,
        " 2026-07-01T10:00:00Z ": None,
        "2026-7-1": None,
        "junk": None,
        "1782900000": None,
        "2026-07-01Z": None,
        "0000-01-01": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.t for r in df.select("s", parse_iso_utc(F.col("s")).alias("t")).collect()}
    assert got == cases


def test_blank_covers_unicode_white_space(spark):
    texts = ["", " ", "\t", " ", "　", "\x1c", " a ", "x"]
    df = spark.createDataFrame([(t,) for t in texts] + [(None,)], "s string")
    got = {r.s: r.b for r in df.select("s", is_blank(F.col("s")).alias("b")).collect()}
    assert got == {"": True, " ": True, "\t": True, " ": True, "　": True, "\x1c": True,
                   " a ": False, "x": False, None: True}


def test_record_failures_order_and_messages(spark):
    rows = [
        ("p", 0, 0, "ok", T, value(1)),
        ("p", 0, 1, "\t", T, value(1)),
        ("p", 0, 2, "t1", "", value(1)),
        ("p", 0, 3, "t2", "junk", value(1)),
        ("p", 0, 4, "a1", T, "[1,2]"),
        ("p", 0, 5, "m1", T, "{}"),
        ("p", 0, 6, "s1", "2020-01-01T00:00:00Z", "{}"),
        ("p", 0, 7, "n1", T, '{"value": null}'),
        ("p", 0, 8, "d1", T, '{"value": 1, "value": 2}'),
        ("p", 0, 9, "e1", T, None),
        ("p", 0, 10, "b1", "2026-06-15T12:00:00Z", value(1)),
        ("p", 0, 11, "b2", "2026-06-15T11:59:59Z", value(1)),
        ("p", 0, 12, "f1", "2027-01-01T00:00:00Z", value(1)),
        ("p", 0, 13, None, T, value(1)),
    ]
    out = {r.pos: r for r in rules.record_failures(feed(spark, rows)).collect()}
    assert out[0].failures == [] and out[0].first_rule is None
    assert out[1].first_message == "event_id must be non-empty"
    assert out[2].first_message == "occurred_at must be non-empty"
    assert out[3].first_message == "occurred_at must be an ISO-8601 timestamp"
    assert [f.rule for f in out[4].failures] == ["schema", "required_fields"]
    assert out[4].first_message == "payload must be an object"
    assert out[5].first_rule == "required_fields"
    assert out[5].first_message == "missing required payload fields for: m1"
    assert [f.rule for f in out[6].failures] == ["required_fields", "freshness"]
    assert out[6].failures[1].message == "stale events beyond 30 days: s1"
    assert out[7].failures == [] and out[8].failures == []
    assert out[9].first_message == "payload must be an object"
    assert out[10].failures == []
    assert out[11].first_rule == "freshness"
    assert out[12].failures == []
    assert out[13].first_message == "event_id must be non-empty"


def test_batch_rules_cap_lists_and_count_all(spark):
    rows = [("p", i // 50, i % 50, f"id-{i:03d}", T, "{}") for i in range(150)]
    rows += [("q", 0, 0, "x", T, value(1)), ("q", 0, 1, "x", T, value(2)), ("q", 0, 2, "y", T, value(3))]
    df = feed(spark, rows)
    req = {r.pipeline_name: r for r in rules.rule_required_fields(df).collect()}
    assert req["p"].n_missing == 150 and not req["p"].passed
    ids = req["p"].message.split(": ", 1)[1].split(", ")
    assert ids == [f"id-{i:03d}" for i in range(100)]
    assert req["q"].passed and req["q"].message == "required payload fields present"
    uniq = {r.pipeline_name: r for r in rules.rule_uniqueness(df).collect()}
    assert uniq["q"].message == "duplicate event_id values: x" and uniq["q"].n_repeated == 1
    assert uniq["p"].passed and uniq["p"].message == "event_id values are unique"


def test_quality_suite_ordinals(spark):
    rows = [("p", 0, 0, "a", T, value(1)), ("p", 0, 1, "a", T, "{}"), ("p", 1, 0, "b", T, value(1))]
    suite = rules.quality_suite(feed(spark, rows)).orderBy("page_no", "ordinal").collect()
    page0 = [(r.ordinal, r.rule, r.passed) for r in suite if r.page_no == 0]
    assert page0 == [(1, "schema", True), (2, "schema", True), (3, "required_fields", False),
                     (4, "uniqueness", False), (5, "freshness", True)]
    page1 = [(r.ordinal, r.rule) for r in suite if r.page_no == 1]
    assert page1 == [(1, "schema"), (2, "required_fields"), (3, "uniqueness"), (4, "freshness")]


def test_now_is_a_parameter(spark):
    rows = [("p", 0, 0, "old", "2020-01-01T00:00:00Z", value(1))]
    now = datetime(2020, 1, 2, tzinfo=timezone.utc)
    out = rules.record_failures(feed(spark, rows), now=now).collect()
    assert out[0].failures == []
