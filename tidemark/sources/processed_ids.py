"""The IDs that every pipeline has handled: a set that only grows, stored so that runs join it without moving it.

Only retention replaces it, by a new store beside the old one.  The table is bucketed by pipeline and ID.  A run shuffles its own IDs into
the same buckets and meets the stored ones where they lie.  The first use
brings in the rows of the plain table that the warehouse starts from.
"""

from __future__ import annotations

import hashlib
import uuid
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, functions as F, types as T

from tidemark.functions.text import id_key

if TYPE_CHECKING:
    from tidemark.sources.warehouse import Warehouse

KEY = ["pipeline_name", "event_id"]
_DONE = "_IMPORTED"


class ProcessedIds:
    def __init__(self, wh: Warehouse, name: str, schema: T.StructType):
        self.wh, self.name, self.schema = wh, name, schema

    def _folder(self) -> str | None:
        """The newest complete store, if there is one; a write that was stopped leaves a folder without its mark."""
        root = self.wh.location(f"{self.name}_by_id")
        return next((f"{root}/{d}" for d in reversed(self._stores()) if self.wh.exists(f"{root}/{d}/{_DONE}")), None)

    def _stores(self) -> list[str]:
        """All stores, oldest first: ``buckets-<how many>-<version>-<writer>``."""
        return sorted(self.wh.list_dirs(self.wh.location(f"{self.name}_by_id")), key=lambda d: int(d.split("-")[2]))

    def exists(self) -> bool:
        return self._folder() is not None

    def _table(self, folder: str) -> str:
        """The catalog name of the store, declared in this session with its buckets."""
        name = f"{self.name}_{hashlib.sha256(folder.encode()).hexdigest()[:16]}"
        if not self.wh.spark.catalog.tableExists(name):
            buckets = int(folder.rsplit("/", 1)[1].split("-")[1])
            columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in self.schema)
            by = f"CLUSTERED BY ({', '.join(KEY)}) INTO {buckets} BUCKETS"
            self.wh.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet {by} LOCATION '{folder}'")
        self.wh.spark.catalog.refreshTable(name)  # other sessions append as well
        return name

    def _write(self, rows: DataFrame, folder: str) -> None:
        buckets = int(folder.rsplit("/", 1)[1].split("-")[1])
        out = rows.select(*[(id_key(F.col(f.name)) if f.name == "event_id" else F.col(f.name)).alias(f.name) for f in self.schema])
        out.repartition(buckets, *KEY).write.insertInto(self._table(folder))

    def create(self, rows: DataFrame) -> None:
        """Store ``rows`` unless the store exists; it gets as many buckets as the session has shuffle partitions."""
        if not self.exists():
            self.replace(rows, uuid.uuid4().hex[:12])

    def replace(self, rows: DataFrame, writer: str) -> None:
        """Make ``rows`` the whole set; a ``writer`` that repeats its replacement changes nothing."""
        root, stores = self.wh.location(f"{self.name}_by_id"), self._stores()
        if any(d.split("-", 3)[3] == writer and self.wh.exists(f"{root}/{d}/{_DONE}") for d in stores):
            return
        version = max((int(d.split("-")[2]) for d in stores), default=0) + 1
        buckets = int(self.wh.spark.conf.get("spark.sql.shuffle.partitions"))
        folder = f"{root}/buckets-{buckets:05d}-{version:06d}-{writer}"
        self._write(rows, folder)
        self.wh.touch(f"{folder}/{_DONE}")

    def read(self) -> DataFrame:
        """The stored rows; ``_key`` is the ID as it is matched, which keeps joins on the buckets."""
        return self.wh.spark.table(self._table(self._folder())).withColumn("_key", F.col("event_id"))

    def append(self, rows: DataFrame) -> None:
        self._write(rows, self._folder())
