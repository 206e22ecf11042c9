"""Table tests over bronze, silver and gold, bronze audits and pinned dataset contracts."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.functions import iso_z_text
from tidemark.operators.rules import DEFAULT_NOW

# The twelve table tests: unique keys, then required columns, per layer.
UNIQUE_COLUMNS = [("bronze", "event_id"), ("silver", "event_id"), ("gold", "event_date")]
NOT_NULL_COLUMNS = [
    ("bronze", "event_id"), ("bronze", "occurred_at"), ("bronze", "payload"),
    ("silver", "event_id"), ("silver", "occurred_at"), ("silver", "event_value"),
    ("gold", "event_date"), ("gold", "event_count"), ("gold", "total_value"),
]


class LayerTestsFailed(RuntimeError):
    """Raised after the test report is produced when any table test failed."""

    def __init__(self, failed: list):
        self.failed = failed
        names = ", ".join(f"{r['test']} on {r['table_name']}.{r['column_name']}" for r in failed)
        super().__init__(f"{len(failed)} table test(s) failed: {names}")


def test_unique(layers: dict[str, DataFrame]) -> DataFrame:
    """Repeated non-null values of the unique-key columns, with their row counts."""
    parts = []
    for table, column in UNIQUE_COLUMNS:
        df = layers[table]
        col = F.col(column)
        text = iso_z_text(col) if dict(df.dtypes)[column].startswith("timestamp") else col.cast("string")
        parts.append(
            df.where(col.isNotNull()).groupBy(text.alias("value")).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1)
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "n")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def test_not_null(layers: dict[str, DataFrame]) -> DataFrame:
    """Null counts of the nine required columns; one aggregate pass per table."""
    parts = []
    for table in ("bronze", "silver", "gold"):
        cols = [c for t, c in NOT_NULL_COLUMNS if t == table]
        counts = layers[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("nulls")) for c in cols
        ])).alias("_s"))
        parts.append(stacked.select(F.lit(table).alias("table_name"), "_s.column_name", "_s.nulls"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def layer_test_report(layers: dict[str, DataFrame]) -> DataFrame:
    """All twelve tests: failures is the number of repeated values or of null rows.

    Each layer is read once: rows and nulls are counted per key, then over all keys.
    """
    parts = []
    for table, key in UNIQUE_COLUMNS:
        required = [c for t, c in NOT_NULL_COLUMNS if t == table]
        per_key = layers[table].groupBy(F.col(key).alias("_key")).agg(
            F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(c).isNull()).alias(c) for c in required if c != key])
        nulls = {c: F.sum(c) for c in required if c != key} | {key: F.sum(F.when(F.col("_key").isNull(), F.col("_n")))}
        repeated = F.count_if(F.col("_key").isNotNull() & (F.col("_n") > 1))
        found = [(key, "unique", repeated), *((c, "not_null", nulls[c]) for c in required)]
        totals = per_key.agg(*[F.coalesce(count, F.lit(0)).cast("long").alias(f"_{i}") for i, (_, _, count) in enumerate(found)])
        parts.append(totals.select(F.lit(table).alias("table_name"), F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.lit(test).alias("test"), F.col(f"_{i}").alias("failures"))
            for i, (c, test, _) in enumerate(found)]))))
    return reduce(DataFrame.unionByName, parts).withColumn("passed", F.col("failures") == 0)


def raise_for_failed_tests(report: DataFrame) -> list:
    """Collect the (twelve-row) report and raise LayerTestsFailed if any test failed."""
    rows = report.collect()
    failed = [r.asDict() for r in rows if not r["passed"]]
    if failed:
        raise LayerTestsFailed(failed)
    return rows


def source_freshness(bronze: DataFrame, now: datetime = DEFAULT_NOW, max_age: timedelta = timedelta(hours=24)) -> DataFrame:
    """Age of the newest bronze row; passes when at most ``max_age`` (empty bronze fails)."""
    newest = bronze.agg(F.max("ingested_at").alias("newest_ingested_at"))
    age = F.lit(int(now.timestamp() * 1_000_000)) - F.unix_micros(F.col("newest_ingested_at"))
    return newest.select(
        "newest_ingested_at", F.floor(age / 1_000_000).cast("long").alias("age_seconds"),
        F.coalesce(age <= F.lit(max_age // timedelta(microseconds=1)), F.lit(False)).alias("passed"),
    )


def duplicate_id_audit(bronze: DataFrame) -> DataFrame:
    """Bronze IDs on more than one row, with the row count and distinct payload count."""
    return bronze.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("payload").alias("n_payloads")
    ).where(F.col("n") > 1)


# Known dataset contracts: (name, version) -> (table, checks).  A check is
# (check_name, kind, column[, referenced table, referenced column]).
CONTRACTS = {
    ("orders", "1.0"): ("orders", [
        ("o_orderkey not_null", "not_null", "o_orderkey"),
        ("o_orderkey unique", "unique", "o_orderkey"),
        ("o_custkey not_null", "not_null", "o_custkey"),
        ("o_custkey references", "references", "o_custkey", "customer", "c_custkey"),
    ]),
    ("customers", "1.0"): ("customer", [
        ("c_custkey not_null", "not_null", "c_custkey"),
        ("c_custkey unique", "unique", "c_custkey"),
    ]),
}


def split_pins(pins: DataFrame) -> DataFrame:
    """A pin ``name@version`` split at its last '@'; valid when both parts are set and name equals dataset."""
    has_at = F.instr(F.col("pin"), "@") > 0
    name = F.when(has_at, F.regexp_extract(F.col("pin"), r"^(.*)@[^@]*$", 1))
    version = F.when(has_at, F.regexp_extract(F.col("pin"), r"@([^@]*)$", 1))
    df = pins.select("dataset", "pin", name.alias("contract"), version.alias("version"))
    valid = has_at & (F.col("contract") != "") & (F.col("version") != "") & (F.col("contract") == F.col("dataset"))
    return df.withColumn("valid", F.coalesce(valid, F.lit(False)))


def contract_check_results(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Failures of every check of every known contract; one small aggregate per check."""
    parts = []
    for (contract, version), (table, checks) in CONTRACTS.items():
        df = tables[table]
        for check in checks:
            check_name, kind, column = check[:3]
            if kind == "not_null":
                failures = df.agg(F.count_if(F.col(column).isNull()).alias("failures"))
            elif kind == "unique":
                failures = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n")) \
                    .where(F.col("_n") > 1).agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("failures"))
            else:
                ref_table, ref_col = check[3], check[4]
                ref = tables[ref_table].select(F.col(ref_col).alias(column)).where(F.col(column).isNotNull())
                failures = df.select(column).where(F.col(column).isNotNull()).join(ref, column, "left_anti") \
                    .agg(F.count(F.lit(1)).alias("failures"))
            parts.append(failures.select(
                F.lit(contract).alias("contract"), F.lit(version).alias("version"),
                F.lit(check_name).alias("check_name"), F.col("failures").cast("long")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def pinned_contract_checks(pins: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Every check of each valid known pin, and one failing row for each invalid or unknown pin."""
    spark = pins.sparkSession
    split = split_pins(pins)
    known = spark.createDataFrame([k for k in CONTRACTS], "contract string, version string").withColumn("_known", F.lit(True))
    split = split.join(known, ["contract", "version"], "left")
    results = contract_check_results(spark, tables)
    good = split.where(F.col("valid") & F.col("_known").isNotNull()).join(results, ["contract", "version"]).select(
        "dataset", "contract", "version", "check_name", "failures", (F.col("failures") == 0).alias("passed"))
    bad = split.where(~F.col("valid") | F.col("_known").isNull()).select(
        "dataset", "contract", "version",
        F.when(~F.col("valid"), F.lit("pin")).otherwise(F.lit("contract")).alias("check_name"),
        F.lit(None).cast("long").alias("failures"), F.lit(False).alias("passed"))
    return good.unionByName(bad)


def ingest_state_audit(processed: DataFrame, bronze: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Where the processed IDs and the stored events disagree, after a stopped run or a reset.

    ``lost``: marked as processed but stored nowhere, so it is skipped for ever.  ``retried``: quarantined
    but not marked, so it will be judged again.  ``unclaimed``: in bronze, but marked by no pipeline.
    """
    pair = ["pipeline_name", "event_id"]
    marked = processed.groupBy(*pair).agg(F.min("processed_at").alias("since"))
    rejected = quarantine.groupBy(*pair).agg(F.min("quarantined_at").alias("since"))
    landed = bronze.groupBy("event_id").agg(F.min("ingested_at").alias("since"))
    lost = marked.join(landed, "event_id", "left_anti").join(rejected, pair, "left_anti")
    retried = rejected.join(marked, pair, "left_anti")
    unclaimed = landed.join(marked, "event_id", "left_anti").withColumn("pipeline_name", F.lit(None).cast("string"))
    found = [("lost", lost), ("retried", retried), ("unclaimed", unclaimed)]
    return reduce(DataFrame.unionByName, [df.select(F.lit(name).alias("problem"), *pair, "since") for name, df in found])
