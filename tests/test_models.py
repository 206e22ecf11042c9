from datetime import datetime
from decimal import Decimal

import pytest


from tidemark import schemas
from tests.helpers import feed, value
from tidemark.operators import checks, models

TS = datetime(2026, 7, 1, 10, 0)
ING = datetime(2026, 7, 2, 3, 0)


def bronze(spark, rows):
    return spark.createDataFrame([(i, o or TS, p, ING) for i, p, o in rows], schemas.BRONZE)


def quarantine(spark, ids):
    return spark.createDataFrame(
        [(i, TS, "{}", rule, "m", pipe, "r1", ING, "t", 0, 0) for i, rule, pipe in ids], schemas.QUARANTINE)


def test_value_typing_rules(spark):
    rows = [("a", '{"value": 12.5}', None), ("b", '{"value": "12.5"}', None), ("c", '{"value": null}', None),
            ("d", '{"value": 2.669e-01}', None), ("e", '{"value": 1, "value": 7}', None),
            ("f", '{"value": 1.0000000005}', None), ("g", '[1,2]', None), ("h", '{"other": 1}', None),
            ("i", '["value"]', None)]
    out = {r.event_id: r.event_value for r in models.silver_events(bronze(spark, rows), quarantine(spark, [])).collect()}
    assert out == {"a": Decimal("12.5"), "b": Decimal("12.5"), "c": None, "d": Decimal("0.2669"),
                   "e": Decimal("7"), "f": Decimal("1.000000001")}


@pytest.mark.parametrize("payload", ['{"value": "abc"}', '{"value": true}', '{"value": {"a": 1}}',
                                     '{"value": 123456789012345678901234567}'])
def test_non_numbers_fail_silver(spark, payload):
    with pytest.raises(Exception, match="not a number"):
        models.silver_events(bronze(spark, [("x", payload, None)]), quarantine(spark, [])).collect()


def test_quarantined_bad_value_is_hidden_not_failed(spark):
    b = bronze(spark, [("x", '{"value": "abc"}', None), ("y", '{"value": 4}', None)])
    out = models.silver_events(b, quarantine(spark, [("x", "uniqueness", "other-pipeline")])).collect()
    assert [r.event_id for r in out] == ["y"]


def test_gold_counts_nulls_and_uses_utc_days(spark):
    rows = [("a", '{"value": null}', datetime(2026, 7, 1, 1)), ("b", '{"value": 4}', datetime(2026, 7, 1, 2)),
            ("c", '{"value": 1}', datetime(2026, 7, 2, 1, 30)), ("c", '{"value": 2}', datetime(2026, 7, 2, 1, 30))]
    gold = models.daily_event_metrics(models.silver_events(bronze(spark, rows), quarantine(spark, [])))
    got = {r.event_date: (r.event_count, r.total_value, r.avg_value) for r in gold.collect()}
    assert got == {datetime(2026, 7, 1): (2, Decimal("4"), Decimal("4")),
                   datetime(2026, 7, 2): (2, Decimal("3"), Decimal("1.5"))}


def test_exclusion_audit_partitions_bronze(spark):
    b = bronze(spark, [("a", '{"value": 1}', None), ("b", "{}", None), ("c", '{"value": 2}', None)])
    q = quarantine(spark, [("c", "schema", "p2"), ("c", "freshness", "p1")])
    audit = {r.event_id: r for r in models.silver_exclusion_audit(b, q).collect()}
    assert audit["b"].reason == "no_value_key" and audit["b"].quarantine_rules is None
    assert audit["c"].reason == "quarantined" and audit["c"].quarantine_rules == ["freshness", "schema"]
    assert audit["c"].quarantine_pipelines == ["p1", "p2"]
    assert len(audit) + models.silver_events(b, q).count() == b.count()


def test_layer_tests_find_repeats_and_nulls(spark):
    b = bronze(spark, [("a", '{"value": 1}', None), ("a", '{"value": 1}', None), ("n", '{"value": null}', None)])
    silver = models.silver_events(b, quarantine(spark, []))
    layers = {"bronze": b, "silver": silver, "gold": models.daily_event_metrics(silver)}
    report = {(r.table_name, r.column_name, r.test): r for r in checks.layer_test_report(layers).collect()}
    assert len(report) == 12
    assert report[("bronze", "event_id", "unique")].failures == 1
    assert report[("silver", "event_value", "not_null")].failures == 1
    assert report[("gold", "event_date", "unique")].passed
    with pytest.raises(checks.LayerTestsFailed):
        checks.raise_for_failed_tests(checks.layer_test_report(layers))
    uniq = checks.test_unique(layers).collect()
    assert {(r.table_name, r.value, r.n) for r in uniq} == {("bronze", "a", 2), ("silver", "a", 2)}


def test_pinned_contracts(spark):
    pins = spark.createDataFrame(
        [("orders", "orders@1.0", "t", ING), ("customers", "customers@1.0", "t", ING), ("lineitem", "lineitem", "t", ING),
         ("suppliers", "supplier@2.0", "t", ING), ("x", "x@", "t", ING), ("y", "y@9.9", "t", ING)], schemas.CONTRACT_PINS)
    orders = spark.createDataFrame([(1, 10), (2, 11), (2, None)], "o_orderkey long, o_custkey long")
    customer = spark.createDataFrame([(10,)], "c_custkey long")
    out = {(r.dataset, r.check_name): r for r in checks.pinned_contract_checks(pins, {"orders": orders, "customer": customer}).collect()}
    assert out[("orders", "o_orderkey unique")].failures == 2
    assert out[("orders", "o_custkey not_null")].failures == 1
    assert out[("orders", "o_custkey references")].failures == 1
    assert out[("customers", "c_custkey unique")].passed
    assert out[("lineitem", "pin")].failures is None and not out[("lineitem", "pin")].passed
    assert ("suppliers", "pin") in out and ("x", "pin") in out
    assert out[("y", "contract")].version == "9.9"


def test_source_freshness_boundary(spark):
    b = spark.createDataFrame([("a", TS, "{}", datetime(2026, 7, 14, 12, 0))], schemas.BRONZE)
    r = checks.source_freshness(b).first()
    assert r.age_seconds == 86400 and r.passed
    empty = spark.createDataFrame([], schemas.BRONZE)
    assert not checks.source_freshness(empty).first().passed



def test_long_exponent_numbers_keep_every_digit(spark):
    b = bronze(spark, [("a", '{"value": 1.234567890123456789e9}', None), ("b", '{"value": "-2.5E-1"}', None)])
    out = {r.event_id: r.event_value for r in models.silver_events(b, quarantine(spark, [])).collect()}
    assert out == {"a": Decimal("1234567890.123456789"), "b": Decimal("-0.25")}


@pytest.mark.parametrize("text", ["+5", ".5", "5.", "05", " 5", ""])
def test_text_that_is_no_json_number_fails_silver(spark, text):
    with pytest.raises(Exception, match="not a number"):
        models.silver_events(bronze(spark, [("x", '{"value": "%s"}' % text, None)]), quarantine(spark, [])).collect()


def test_cast_audit_names_each_type_silver_rejects(spark):
    payloads = ['{"value": "abc"}', '{"value": true}', '{"value": {"a": 1}}', '{"value": [1]}', '{"value": 1e30}',
                '{"value": 1}', '{"value": "2"}', '{"value": null}', '{"other": 1}']
    accepted = feed(spark, [("p", 0, i, f"e{i}", "2026-07-01", p) for i, p in enumerate(payloads)])
    got = {r.event_id: r.value_type for r in models.silver_cast_audit(accepted).collect()}
    assert got == {"e0": "string", "e1": "boolean", "e2": "object", "e3": "array", "e4": "number"}


def test_silver_join_carries_no_payload(spark):
    silver = models.silver_events(bronze(spark, []), quarantine(spark, []))
    plan = silver._jdf.queryExecution().optimizedPlan().toString()
    above_join = plan[:plan.index("Join LeftOuter")]
    assert "payload" not in above_join and "from_json" not in above_join


def test_null_keys_count_as_nulls_not_repeats(spark):
    b = bronze(spark, [(None, '{"value": 1}', None), (None, '{"value": 2}', None)])
    silver = models.silver_events(b, quarantine(spark, []))
    report = checks.layer_test_report({"bronze": b, "silver": silver, "gold": models.daily_event_metrics(silver)}).collect()
    failures = {(r.table_name, r.column_name, r.test): r.failures for r in report if r.failures}
    assert failures == {("bronze", "event_id", "not_null"): 2, ("silver", "event_id", "not_null"): 2}
