"""Copy committed batch tables into a relational store.

JDBC appends are not transactional across tables and may be retried, so each
table is appended with only the rows whose key is not stored yet: re-running
an export after a partial failure adds exactly what is missing.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EXPORT_KEYS = {
    "stored_orders": ["id"],
    "order_items": ["purchase_order_id", "sku"],
    "file_ledger": ["id"],
    "file_ledger_items": ["purchase_order_file_id", "row_no"],
    "rejected_lines": ["path", "row_no"],
    "file_dispositions": ["source"],
    "alerts": ["subject", "key", "detail"],
}
"""Key columns of each exported table."""

NO_SUCH_TABLE = re.compile(r"42X05|42P01|42S02|ORA-00942|does not exist|doesn't exist|Invalid object name|no such table", re.I)
"""How databases report a missing table, by SQL state or in words."""


def _exists(spark: SparkSession, url: str, table: str, options: dict[str, str]) -> bool:
    try:
        spark.read.format("jdbc").option("url", url).option("query", f"SELECT 1 AS x FROM {table} WHERE 1 = 0") \
            .options(**options).load().collect()
        return True
    except Exception as error:
        if NO_SUCH_TABLE.search(str(error)):
            return False
        raise


def append_new(spark: SparkSession, df: DataFrame, url: str, table: str, keys: Sequence[str],
               options: dict[str, str] | None = None, batchsize: int = 10_000) -> None:
    """Append the rows of ``df`` whose ``keys`` are not yet in ``table``."""
    options = options or {}
    rows = df
    if _exists(spark, url, table, options):
        stored = (
            spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**options).load()
            .select(*keys).distinct()
        )
        rows = df.join(stored, list(keys), "left_anti")
    rows.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", str(batchsize)) \
        .options(**options).mode("append").save()


def export_batch(spark: SparkSession, result, url: str, options: dict[str, str] | None = None,
                 table_names: dict[str, str] | None = None) -> None:
    """Append one committed import batch (an ``ImportResult``) to relational tables."""
    names = table_names or {}
    for table, keys in EXPORT_KEYS.items():
        df = result.table(table)
        if table == "rejected_lines":
            df = df.withColumn("missing_columns", F.concat_ws(",", "missing_columns"))
        append_new(spark, df, url, names.get(table, table), keys, options)
