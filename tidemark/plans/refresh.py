"""Silver and gold refresh, and the daily chain of ingest, refresh and contracts.

Silver is a temporary view over the warehouse tables.  Gold is computed,
tested together with bronze and silver, and only then published as the
newest version of the gold table, so a failed refresh leaves the previous
gold in place.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, functions as F

from tidemark.operators.checks import LayerTestsFailed, layer_test_report, pinned_contract_checks
from tidemark.operators.models import daily_event_metrics, silver_events
from tidemark.operators.rules import DEFAULT_NOW
from tidemark.plans.ingest import incremental_ingest
from tidemark.sources.warehouse import Warehouse

GOLD = "gold_daily_event_metrics"


@dataclass
class RefreshResult:
    report: DataFrame
    published: bool
    error: Exception | None = None


def silver_view(wh: Warehouse, name: str = "silver_events") -> DataFrame:
    """Register silver as a view over bronze, quarantine and releases, and return it."""
    silver = silver_events(wh.read("raw_events"), wh.read("quarantine_events"), wh.read("quarantine_releases"))
    silver.createOrReplaceTempView(name)
    return wh.spark.table(name)


def current_gold(wh: Warehouse) -> DataFrame | None:
    """The newest published gold, whether a refresh or a stream wrote it."""
    return wh.published(GOLD)


def publish_daily_metrics(wh: Warehouse) -> DataFrame:
    """Rebuild gold from bronze and quarantine, replace the published table in full, and return it."""
    wh.publish(GOLD, daily_event_metrics(silver_view(wh)))
    return current_gold(wh)


def medallion_refresh(wh: Warehouse, now: datetime = DEFAULT_NOW) -> RefreshResult:
    """Rebuild silver and gold, run the twelve table tests, and publish gold only if all pass.

    A silver value that is not a number raises before any test runs.
    """
    silver = silver_view(wh)
    gold = daily_event_metrics(silver)
    staged_gold = f"{wh.root}/_staging/gold/{uuid.uuid4().hex}"
    gold.write.parquet(staged_gold)
    staged = wh.spark.read.parquet(staged_gold)
    report = layer_test_report({"bronze": wh.read("raw_events"), "silver": silver, "gold": staged})
    rows = report.collect()
    report = wh.spark.createDataFrame(rows, report.schema)
    failed = [r.asDict() for r in rows if not r["passed"]]
    if failed:
        return RefreshResult(report, False, LayerTestsFailed(failed))
    wh.publish(GOLD, staged)
    return RefreshResult(report, True)


def daily_batch_run(wh: Warehouse, run_id: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Ingest, refresh, then contracts; a stage runs only after the previous one succeeded."""
    results: list[tuple[str, int, str, str | None]] = []
    stages = ["ingest", "refresh", "contracts"]
    failed = False
    for ordinal, stage in enumerate(stages, start=1):
        if failed:
            results.append((stage, ordinal, "skipped", None))
            continue
        try:
            if stage == "ingest":
                incremental_ingest(wh, run_id, now).count()
            elif stage == "refresh":
                res = medallion_refresh(wh, now)
                if res.error is not None:
                    raise res.error
            else:
                checks = pinned_contract_checks(
                    wh.read("contract_pins"), {"orders": wh.base_table("orders"), "customer": wh.base_table("customer")})
                bad = checks.where(~F.col("passed")).select("dataset", "check_name").collect()
                if bad:
                    raise RuntimeError("contract checks failed: " + ", ".join(
                        f"{r['dataset']} {r['check_name']}" for r in bad))
            results.append((stage, ordinal, "succeeded", None))
        except Exception as err:  # the stage failed; later stages are skipped
            failed = True
            results.append((stage, ordinal, "failed", str(err)))
    return wh.spark.createDataFrame(results, "stage string, ordinal bigint, status string, message string")
