"""Append-only Parquet tables layered over a read-only base folder, and tables published in versions.

A table is the base folder's ``<name>.parquet`` (if any) plus the batches
appended under ``<root>/<name>/``.  Nothing is rewritten or deleted: keyed
appends skip keys already present, so a retried write adds nothing twice.
Extra columns of appended rows (such as the ``run_seq`` of processed IDs)
read as NULL on base rows.

A repair may replace such a table: its rows then are those of the newest
complete replacement plus what was appended after it.  The earlier files stay.

A table that is rebuilt each time, such as gold, is a row of numbered versions.
Batch and streaming writers publish into the same row, and readers take the
newest complete version.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tidemark import schemas
from tidemark.sources.processed_ids import ProcessedIds

# Columns appended rows carry beyond the table's base schema.
EXTRA_COLUMNS = {
    "processed_event_ids": [T.StructField("run_seq", T.LongType())],
}


def table_schema(name: str) -> T.StructType:
    base = schemas.TABLES[name]
    return T.StructType(list(base.fields) + EXTRA_COLUMNS.get(name, []))


class Staged(dict):
    """Staged frames by name; ``fresh`` is False when an earlier attempt of the run is reused."""

    fresh: bool = True


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, base: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base.rstrip("/") if base else None
        self.processed = ProcessedIds(self, "processed_event_ids", table_schema("processed_event_ids"))

    # file system -----------------------------------------------------------
    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def exists(self, path: str) -> bool:
        fs, p = self._fs_path(path)
        return bool(fs.exists(p))

    def list_dirs(self, path: str) -> list[str]:
        fs, p = self._fs_path(path)
        if not fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())

    def touch(self, path: str) -> None:
        fs, p = self._fs_path(path)
        fs.create(p, True).close()

    # tables ------------------------------------------------------------------
    def location(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str, exclude_batch: str | None = None) -> DataFrame:
        """The table's rows; ``exclude_batch`` leaves out one committed batch (the state before it)."""
        if name == self.processed.name and self.processed.exists():
            return self.processed.read()
        schema = table_schema(name)
        parts = []
        whole = self._whole(name)
        if whole:
            parts.append(self.spark.read.schema(schema).parquet(f"{self.location(name)}_whole/{whole}"))
        elif self.base and self.exists(f"{self.base}/{name}.parquet"):
            # The declared schema saves a footer-reading job; columns the
            # files lack read as NULL.
            parts.append(self.spark.read.schema(schema).parquet(f"{self.base}/{name}.parquet"))
        if self.exists(self._tail(name)):
            parts.append(self.spark.read.schema(schema).parquet(self._tail(name)))
        batches = self._committed_batches(name, exclude_batch)
        if batches:
            parts.append(self.spark.read.schema(schema).parquet(*batches))
        if not parts:
            return self.spark.createDataFrame([], schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def base_table(self, name: str) -> DataFrame:
        """A table of the base folder that the warehouse never writes, such as a shared dataset."""
        return self.spark.read.parquet(f"{self.base}/{name}.parquet")

    def append(self, name: str, rows: DataFrame, key: list[str] | None = None) -> None:
        """Append rows; with ``key``, rows whose key is already stored are skipped."""
        schema = table_schema(name)
        out = rows.select(*[
            (F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields])
        if key:
            out = out.join(self.read(name).select(*key).distinct(), key, "left_anti")
        if name == self.processed.name and self.processed.exists():
            self.processed.append(out)
            return
        out.write.mode("append").parquet(self._tail(name))

    def _whole(self, name: str) -> str | None:
        """The newest complete replacement of a table."""
        root = f"{self.location(name)}_whole"
        return next((v for v in reversed(self.list_dirs(root)) if self.exists(f"{root}/{v}/_SUCCESS")), None)

    def _tail(self, name: str) -> str:
        """Where appended rows go: a folder of its own after each replacement."""
        whole = self._whole(name)
        return f"{self.location(name)}_since/{whole}" if whole else self.location(name)

    def replace(self, name: str, rows: DataFrame, writer: str) -> None:
        """Make ``rows`` the whole table; a ``writer`` that repeats its replacement changes nothing.

        No other job may append to the table meanwhile.
        """
        root = f"{self.location(name)}_whole"
        versions = self.list_dirs(root)
        if any(v.split("-", 1)[1] == writer and self.exists(f"{root}/{v}/_SUCCESS") for v in versions):
            return
        number = max((int(v[1:].split("-")[0]) for v in versions), default=0) + 1
        columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in table_schema(name)]
        rows.select(*columns).write.parquet(f"{root}/v{number:010d}-{writer}")

    def append_batch(self, name: str, rows: DataFrame, batch_key: str) -> None:
        """Append a batch of rows exactly once per ``batch_key``, for tables without a row key.

        The batch is written to its own attempt folder; Spark's ``_SUCCESS``
        marks it complete, readers take the first complete attempt, and a
        replayed batch that already has one writes nothing.
        """
        bdir = f"{self._tail(name)}/_batches/{batch_key}"
        # A batch that a replacement has taken in counts as well.
        for root in {self.location(name), *(f"{self.location(name)}_since/{v}" for v in self.list_dirs(f"{self.location(name)}_since"))}:
            for attempt in self.list_dirs(f"{root}/_batches/{batch_key}"):
                if self.exists(f"{root}/_batches/{batch_key}/{attempt}/_SUCCESS"):
                    return
        schema = table_schema(name)
        out = rows.select(*[
            (F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields])
        out.write.parquet(f"{bdir}/attempt-{uuid.uuid4().hex[:12]}")

    def _committed_batches(self, name: str, exclude: str | None = None) -> list[str]:
        bdir = f"{self._tail(name)}/_batches"
        paths = []
        for key in self.list_dirs(bdir):
            if key == exclude:
                continue
            for attempt in self.list_dirs(f"{bdir}/{key}"):
                if self.exists(f"{bdir}/{key}/{attempt}/_SUCCESS"):
                    paths.append(f"{bdir}/{key}/{attempt}")
                    break
        return paths

    def has(self, name: str) -> bool:
        """Whether anything was ever appended to a table that has no rows in the base folder."""
        return self.exists(self.location(name))

    # versions ----------------------------------------------------------------
    def _versions(self, name: str) -> list[str]:
        return [v for v in self.list_dirs(self.location(name)) if v.startswith("v")]

    def publish(self, name: str, rows: DataFrame, writer: str | None = None) -> None:
        """Make ``rows`` the newest version of a table.

        A ``writer`` that may repeat a version, such as a stream's batch, gives it a name; under one name only
        the first complete version counts.
        """
        versions = self._versions(name)
        if writer and any(v.endswith(f"-{writer}") and self.exists(f"{self.location(name)}/{v}/_SUCCESS") for v in versions):
            return
        number = max((int(v[1:].split("-")[0]) for v in versions), default=0) + 1
        rows.write.parquet(f"{self.location(name)}/v{number:010d}-{writer or uuid.uuid4().hex[:12]}")

    def published(self, name: str) -> DataFrame | None:
        """The newest complete version, if there is any."""
        for version in reversed(self._versions(name)):
            if self.exists(f"{self.location(name)}/{version}/_SUCCESS"):
                return self.spark.read.schema(table_schema(name)).parquet(f"{self.location(name)}/{version}")
        return None

    # staging -----------------------------------------------------------------
    def staged(self, run_id: str, build: list) -> Staged:
        """Write each step of ``build`` once per run and read it back.

        ``build`` is a list of ``(name, make)``; ``make`` receives the frames
        staged so far.  A retry reuses the first complete attempt; an
        incomplete attempt is left in place and a new one is written beside it.
        """
        run_dir = f"{self.root}/_staging/{run_id}"
        for attempt in self.list_dirs(run_dir):
            if self.exists(f"{run_dir}/{attempt}/_COMPLETE"):
                reused = Staged({n: self.spark.read.parquet(f"{run_dir}/{attempt}/{n}") for n, _ in build})
                reused.fresh = False
                return reused
        attempt_dir = f"{run_dir}/attempt-{uuid.uuid4().hex[:12]}"
        done = Staged()
        for name, make in build:
            make(done).write.parquet(f"{attempt_dir}/{name}")
            done[name] = self.spark.read.parquet(f"{attempt_dir}/{name}")
        self.touch(f"{attempt_dir}/_COMPLETE")
        return done
