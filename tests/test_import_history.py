"""Several imports into the same tables, and lookups that change between runs."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from orderfeed.plans import file_jobs, import_jobs
from orderfeed.sinks.batch_store import BatchStore
from orderfeed.sources.tables import Tables
from orderfeed.streaming.incremental import import_incremental

from .compare import assert_same, spark_rows


def copy_tables(source: str, to: str) -> str:
    for name in os.listdir(source):
        if os.path.getsize(os.path.join(source, name)) < 20_000_000:
            shutil.copy(os.path.join(source, name), to)
    return str(to)


def test_successive_imports_keep_both_batches(spark, sf0001):
    orders = import_jobs.successive_imports(spark, sf0001)
    assert orders.select("batch").distinct().count() == 2
    assert orders.count() == orders.select("purchase_order_number").distinct().count()


def test_unnamed_imports_do_not_replace_each_other(spark, sf0001, tmp_path):
    out = str(tmp_path / "out")
    first = import_jobs.import_batch(spark, sf0001, out)
    before = first.count()
    import_jobs.import_batch(spark, sf0001, out)
    store = BatchStore(spark, out)
    assert store.committed().count() == 2
    assert store.read("stored_orders", import_jobs.OUTPUT_SCHEMAS["stored_orders"]).count() == before > 0


def test_changed_replay_is_noticed(spark, sf0001, tmp_path):
    tables, store = Tables(spark, sf0001), BatchStore(spark, str(tmp_path / "out"))
    files = tables.load("inbound_files")
    first = import_jobs.import_files(spark, tables, store, "b")
    second = import_jobs.import_files(spark, tables, store, "b", inbound=files.filter(F.xxhash64("path") % 2 == 0))
    with pytest.raises(RuntimeError, match="changed table"):
        import_jobs.compare_attempts(store, first, second)


def test_new_files_show_and_streams_read_folders(spark, sf0001, tmp_path):
    folder = copy_tables(sf0001, tmp_path)
    path = os.path.join(folder, "inbound_files.parquet")
    whole = spark_rows(import_incremental(spark, folder))
    files = spark.read.parquet(path).toPandas()
    os.rename(path, str(tmp_path / "whole"))
    halves = [files.iloc[: len(files) // 2], files.iloc[len(files) // 2 :]]
    os.mkdir(path)
    halves[0].to_parquet(os.path.join(path, "a.parquet"), coerce_timestamps="us")
    few = file_jobs.file_verdicts(spark, folder).count()
    halves[1].to_parquet(os.path.join(path, "b.parquet"), coerce_timestamps="us")
    assert file_jobs.file_verdicts(spark, folder).count() > few
    assert_same(spark_rows(import_incremental(spark, folder)), whole)
