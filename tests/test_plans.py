"""Plan shape checks: what must hold for the jobs to scale."""

import pytest

from tidemark import jobs
from tidemark.operators.routing import route
from tidemark.plans.recovery import unusable_values
from tidemark.sources.tables import TableFolder

READ_ONLY = [
    "record_failures", "rule_schema", "rule_required_fields", "rule_freshness", "rule_uniqueness", "quality_suite",
    "route_records", "routing_outcome_counts", "skip_processed_ids", "silver_cast_audit", "paged_feed_scan",
    "incremental_page_range", "feed_lateness_quantiles", "payload_key_filter", "exclude_quarantined", "silver_events",
    "daily_event_metrics", "silver_exclusion_audit", "test_unique", "test_not_null", "layer_test_report",
    "source_freshness", "duplicate_id_audit", "pinned_contract_checks", "quarantine_count", "quarantine_by_rule",
    "recent_run_ids", "recent_row_run_ids", "quarantine_daily_volume", "ingestion_volume_per_run",
    "processed_ids_growth", "quarantine_log_torn_lines", "quarantine_jsonl_scan", "monitoring_alerts",
    "quarantine_ratio_gate", "run_health", "ingestion_summary", "strict_gate",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_cross_joins_or_python_rows(spark, sf001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf001))
    for bad in ("NestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad


def test_routing_never_windows_a_whole_id(spark, sf001):
    plan = plan_of(jobs.route_records(spark, sf001))
    windows = [line for line in plan.splitlines() if "windowspecdefinition" in line]
    assert windows and all("page_no" in line.split("windowspecdefinition(")[1].split(",")[2] for line in windows)


def test_message_lists_are_cut_before_the_shuffle(spark, sf001):
    plan = plan_of(jobs.rule_freshness(spark, sf001))
    assert plan.count("WindowGroupLimit") >= 2


def test_scans_read_only_needed_columns(spark, sf001):
    plan = plan_of(jobs.quarantine_by_rule(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "failed_rule" in scan and "payload" not in scan


def parsing_filters(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "Filter " in line and ("from_json" in line or "lambdafunction" in line)]


def test_suite_results_are_computed_once(spark, sf001):
    assert not parsing_filters(plan_of(jobs.quality_suite(spark, sf001)))


def test_gate_results_are_computed_once(spark, sf001):
    assert not parsing_filters(plan_of(jobs.strict_gate(spark, sf001)))


def test_value_checks_parse_a_payload_once(spark, sf001):
    plan = plan_of(route(TableFolder(spark, sf001).feed_events, None, check_values=True))
    assert plan.count("from_json") < 10


def test_silver_and_its_repair_parse_a_payload_once(spark, sf001):
    tables = TableFolder(spark, sf001)
    assert not parsing_filters(plan_of(jobs.silver_events(spark, sf001)))
    assert not parsing_filters(plan_of(unusable_values(tables.raw_events, tables.quarantine_events)))
