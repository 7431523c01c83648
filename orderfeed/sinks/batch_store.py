"""Append-only batch store: every output table of a run, committed together.

Each table lives under ``<root>/<table>/batch_id=<b>/attempt=<a>/``. A run
writes all its tables into a fresh attempt folder and then writes the commit
marker ``<root>/_commits/batch_id=<b>/attempt=<a>/`` last. Readers see, for
each batch, only the latest committed attempt, so:

* a crash before the marker leaves nothing visible (partial files are ignored);
* replaying a batch (same batch id) replaces its rows for every reader at the
  moment its new marker lands, instead of appending a second copy;
* nothing is ever deleted or overwritten in place.

Works on any Hadoop file system that Spark writes Parquet and JSON to.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderfeed.operators.lookup import bounded_broadcast

COMMITS = "_commits"
"""Folder of commit markers under the store root."""


class BatchStore:
    """Tables of committed batches under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def new_attempt(self) -> str:
        """A fresh attempt id; ids of later attempts sort after earlier ones."""
        now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        return f"t{now}-{uuid.uuid4().hex[:12]}"

    def write(self, table: str, df: DataFrame, batch_id: str, attempt: str) -> None:
        """Write one table's rows of a batch attempt (not visible until committed)."""
        path = f"{self.table_path(table)}/batch_id={batch_id}/attempt={attempt}"
        df.write.mode("errorifexists").parquet(path)

    def attempt_counts(self, tables: list[str], batch_id: str, attempt: str) -> dict[str, int]:
        """Row counts of the tables written by one attempt, read back in one job."""
        parts = [
            self.spark.read.parquet(f"{self.table_path(t)}/batch_id={batch_id}/attempt={attempt}")
            .agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table_name"), "rows")
            for t in tables
        ]
        union = parts[0]
        for p in parts[1:]:
            union = union.unionByName(p)
        return {r["table_name"]: r["rows"] for r in union.collect()}

    def commit(self, batch_id: str, attempt: str, counts: dict[str, int]) -> None:
        """Write the commit marker, the last step of a batch."""
        rows = [(batch_id, attempt, t, int(n)) for t, n in sorted(counts.items())]
        marker = self.spark.createDataFrame(rows, "batch_id string, attempt string, table_name string, rows bigint")
        marker.coalesce(1).write.mode("errorifexists").json(
            f"{self.root}/{COMMITS}/batch_id={batch_id}/attempt={attempt}"
        )

    def _has_commits(self) -> bool:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{COMMITS}")
        return path.getFileSystem(conf).exists(path)

    def committed(self) -> DataFrame:
        """Every batch's latest committed attempt, and its first: ``(batch_id, attempt, first_attempt)``."""
        schema = "batch_id string, attempt string, table_name string, rows bigint"
        if not self._has_commits():
            return self.spark.createDataFrame([], "batch_id string, attempt string, first_attempt string")
        markers = self.spark.read.schema(schema).json(f"{self.root}/{COMMITS}").select("batch_id", "attempt").distinct()
        return markers.groupBy("batch_id").agg(F.max("attempt").alias("attempt"), F.min("attempt").alias("first_attempt"))

    def has(self, batch_id: str) -> bool:
        """Whether an attempt of this batch has been committed."""
        return not self.committed().filter(F.col("batch_id") == batch_id).isEmpty()

    def attempt_rows(self, table: str, batch_id: str, attempt: str) -> DataFrame:
        """What one attempt wrote, committed or not."""
        return self.spark.read.parquet(f"{self.table_path(table)}/batch_id={batch_id}/attempt={attempt}")

    def read(self, table: str, schema: str, before_batch: str | None = None) -> DataFrame:
        """Rows of ``table`` in committed batches, optionally only those that ``before_batch`` found when it first ran.

        ``schema`` is the table's declared schema; the batch and attempt
        columns are added. An empty store gives an empty table.
        """
        full = f"{schema}, batch_id string, attempt string"
        committed = self.committed()
        if before_batch is not None:
            own = committed.filter(F.col("batch_id") == before_batch).select("first_attempt").first()
            committed = committed.filter(F.col("first_attempt") < own[0] if own else F.col("batch_id") != before_batch)
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(self.table_path(table))
        if not p.getFileSystem(conf).exists(p):
            return self.spark.createDataFrame([], full)
        data = self.spark.read.schema(full).option("basePath", self.table_path(table)).parquet(self.table_path(table))
        return data.join(bounded_broadcast(committed), ["batch_id", "attempt"], "left_semi")
