from datetime import datetime

from tidemark import schemas
from tidemark.operators import alerts, metrics


def qrows(spark, rows):
    return spark.createDataFrame(
        [(e, None, "{}", rule, "m", pipe, run, t, "x", page, pos) for e, rule, pipe, run, t, page, pos in rows],
        schemas.QUARANTINE)


def test_summary_scenario(spark):
    q = qrows(spark, [("bad-1", "required_fields", "demo", "run-1", datetime(2026, 7, 1), 0, 0),
                      ("bad-1", "schema", "demo", "run-2", datetime(2026, 7, 2), 0, 0)])
    out = {(r.dimension, r.key): (r.n, r.rank) for r in metrics.quarantine_summary(q).collect()}
    assert out[("total", None)] == (2, 1)
    assert out[("rule", "required_fields")] == (1, 1) and out[("rule", "schema")] == (1, 2)
    assert out[("pipeline", "demo")] == (2, 1)
    assert out[("recent_run", "run-2")] == (1, 1) and out[("recent_run", "run-1")] == (1, 2)


def test_recent_runs_two_meanings(spark):
    rows = [("a", "schema", "p", "r1", datetime(2026, 7, 1), 0, 0)]
    rows += [(f"b{i}", "schema", "p", "r2", datetime(2026, 7, 2), 0, i) for i in range(5)]
    q = qrows(spark, rows)
    assert [r.run_id for r in metrics.recent_run_ids(q).orderBy("rank").collect()] == ["r2", "r1"]
    assert [r.run_id for r in metrics.recent_row_run_ids(q).orderBy("rank").collect()] == ["r2"]


def runs(spark, rows):
    out = []
    for seq, ingested, quarantined in rows:
        status = "failed" if ingested is None else "succeeded"
        out.append(("p", f"run-{seq}", seq, datetime(2026, 7, seq), datetime(2026, 7, seq), status, 1, ingested, 0,
                    quarantined, ingested, "c", None if ingested is not None else "boom"))
    return spark.createDataFrame(out + out[:1], schemas.RUNS)


def test_streak_of_five_gives_three_alerts_and_failures_do_not_break_it(spark):
    r = runs(spark, [(1, 0, 0), (2, 0, 0), (3, None, None), (4, 0, 0), (5, 0, 0), (6, 0, 0), (7, 5, 0)])
    got = sorted(a.run_id for a in alerts.alert_consecutive_empty_runs(r).collect())
    assert got == ["run-4", "run-5", "run-6"]
    assert len(alerts.alert_zero_records(r).collect()) == 5


def test_spike_needs_history_floor_and_factor(spark):
    r = runs(spark, [(1, 10, 1), (2, 10, 1), (3, 10, 1), (4, 10, 30), (5, 10, 0), (6, 10, 0), (7, 10, 0), (8, 10, 20)])
    got = {a.run_id: a.message for a in alerts.alert_quarantine_spike(r).collect()}
    assert got["run-4"] == "Quarantined 30 record(s), 30.0 times the recent mean"
    assert "run-8" in got and set(got) == {"run-4", "run-8"}


def test_ratio_gate_and_health(spark):
    r = runs(spark, [(1, 0, 0), (2, 0, 4), (3, 3, 1)])
    gate = {g.run_id: (g.ratio, g.passed) for g in alerts.quarantine_ratio_gate(r).collect()}
    assert gate == {"run-1": (None, True), "run-2": (1.0, False), "run-3": (0.25, True)}
    cps = spark.createDataFrame([("p", "c9", datetime(2026, 7, 14, 11, 0), 3)], schemas.CHECKPOINTS)
    h = alerts.run_health(r, cps).first()
    assert (h.runs, h.empty_runs, h.records_quarantined, h.current_cursor) == (3, 2, 5, "c9")
    stale = alerts.alert_stale_checkpoint(cps).first()
    assert stale.message == "No checkpoint update for 25 hours"
