from tests.helpers import feed, processed, value
from tests.oracle import assert_same
from tidemark.operators import routing
from tidemark.reference_sql import reference_sql
from tidemark.sources.tables import TableFolder

T = "2026-07-01T10:00:00Z"


def outcomes(df):
    return {(r.page_no, r.pos): (r.outcome, r.failed_rule) for r in df.collect()}


def test_three_copies_on_one_page(spark):
    rows = [("p", 0, i, "x", T, value(i)) for i in range(3)]
    got = outcomes(routing.route_records(feed(spark, rows), None))
    assert got == {(0, 0): ("accepted", None), (0, 1): ("quarantined", "uniqueness"), (0, 2): ("duplicate", None)}


def test_invalid_then_valid_copy(spark):
    rows = [("p", 0, 0, "x", T, "{}"), ("p", 0, 1, "x", T, value(1))]
    got = outcomes(routing.route_records(feed(spark, rows), None))
    assert got == {(0, 0): ("quarantined", "required_fields"), (0, 1): ("duplicate", None)}


def test_copy_on_next_page_and_processed_ids(spark):
    rows = [("p", 0, 0, "x", T, value(1)), ("p", 1, 0, "x", T, value(1)), ("p", 1, 1, "seen", T, value(1)),
            ("q", 0, 0, "seen", T, value(1)), ("p", 2, 0, None, T, value(1)), ("p", 2, 1, None, T, value(1))]
    df = routing.route_records(feed(spark, rows), processed(spark, [("p", "seen")]))
    got = {(r.pipeline_name, r.page_no, r.pos): r.outcome for r in df.collect()}
    assert got[("p", 0, 0)] == "accepted" and got[("p", 1, 0)] == "duplicate"
    assert got[("p", 1, 1)] == "duplicate" and got[("q", 0, 0)] == "accepted"
    assert got[("p", 2, 0)] == "quarantined" and got[("p", 2, 1)] == "duplicate"


def test_page_repeat_message(spark):
    rows = [("p", 0, 0, "dup", T, value(1)), ("p", 0, 1, "dup", T, value(2))]
    r = [x for x in routing.route_records(feed(spark, rows), None).collect() if x.pos == 1][0]
    assert r.failure_message == "duplicate event_id in page: dup"


def test_counts_add_up(spark, sf001):
    t = TableFolder(spark, sf001)
    counts = routing.routing_outcome_counts(routing.route_records(t.feed_events, t.processed_event_ids))
    assert sum(r.n for r in counts.collect()) == t.feed_events.count()


def test_route_records_matches_reference_sql(spark, sf001, data_root):
    import os

    for folder in (sf001, os.path.join(data_root, "odd")):
        t = TableFolder(spark, folder)
        assert_same(routing.route_records(t.feed_events, t.processed_event_ids), folder, reference_sql("route_records"))
