"""Relational store (in-process Derby): the table loader and the batch export."""

import uuid

from pyspark.sql import functions as F

from orderfeed.plans import import_jobs as IJ
from orderfeed.sinks.batch_store import BatchStore
from orderfeed.sinks.jdbc_export import export_batch
from orderfeed.sources.tables import Tables

from .compare import assert_same, spark_rows

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def derby_url():
    return f"jdbc:derby:memory:orderfeed{uuid.uuid4().hex[:8]};create=true"


def test_loader_reads_relational_tables_like_parquet(spark, sf001):
    url = derby_url()
    parquet = Tables(spark, sf001)
    for name in ["dropshippers", "purchase_orders"]:
        parquet.load(name).write.format("jdbc").option("url", url).option("dbtable", name).options(**DERBY).save()
    jdbc = Tables(spark, url, kind="jdbc", options=DERBY)
    for name in ["dropshippers", "purchase_orders"]:
        assert jdbc.load(name).schema == parquet.load(name).schema
        assert_same(spark_rows(jdbc.load(name)), spark_rows(parquet.load(name)))
    where = F.col("id") < 10
    assert_same(spark_rows(jdbc.load("dropshippers", where)), spark_rows(parquet.load("dropshippers", where)))


def test_export_is_idempotent(spark, sf0001, tmp_path):
    url = derby_url()
    result = IJ.import_files(spark, Tables(spark, sf0001), BatchStore(spark, str(tmp_path / "out")), "b1")
    export_batch(spark, result, url, DERBY)
    export_batch(spark, result, url, DERBY)
    stored = spark.read.format("jdbc").option("url", url).option("dbtable", "stored_orders").options(**DERBY).load()
    assert stored.count() == result.counts["stored_orders"]
    items = spark.read.format("jdbc").option("url", url).option("dbtable", "order_items").options(**DERBY).load()
    assert items.count() == result.counts["order_items"]
