"""The import run continuously over newly landed files.

A file stream feeds ``foreachBatch``; every micro-batch is one import batch
(id ``epoch-<n>``) in the :class:`BatchStore`, run with per-file semantics in
arrival order (modification time, then path): a file name is a duplicate of
any earlier valid file, orders are assembled per file, and a PO number stored
by an earlier file (or already in the order history) is reported instead of
stored again.

State lives in two places only: the stream checkpoint (which files were
taken) and the batch store (the ledger and stored orders that later batches
read). A micro-batch that is replayed after a crash writes a new attempt of
the same batch id and reads history without its own earlier attempt, so it
lands exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderfeed import DEFAULT_RUN_TS
from orderfeed.plans.import_jobs import import_files
from orderfeed.session import scratch_dir
from orderfeed.sinks.batch_store import BatchStore
from orderfeed.sources.tables import SCHEMAS, Tables, spread


def table_stream(spark: SparkSession, folder: str, name: str = "inbound_files", max_files: int | None = None) -> DataFrame:
    """Landed-file rows read as a stream from table ``name`` in ``folder``, one Parquet file or a folder of them."""
    reader = spark.readStream.schema(SCHEMAS["inbound_files"])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}.parquet")
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if store.exists(path) and store.getFileStatus(path).isDirectory():
        return reader.parquet(str(path))
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(folder)


def start_import_stream(spark: SparkSession, tables: Tables, store: BatchStore, files: DataFrame, checkpoint: str,
                        run_ts: str = DEFAULT_RUN_TS, allow_list: DataFrame | None = None,
                        on_table_written: Callable[[int, str], None] | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Start the incremental import over the streaming DataFrame ``files``.

    ``on_table_written(epoch, table)`` is called after each output table of a
    micro-batch is written and before the batch commits; a failure raised
    there stops the stream with that micro-batch uncommitted.
    The configuration lookups are built (and size-checked) once for the
    stream and reused by every micro-batch.
    """
    from orderfeed.operators.catalog import Catalog

    catalog = Catalog(tables)

    def per_batch(batch: DataFrame, epoch: int) -> None:
        batch = spread(batch).persist()
        try:
            hook = (lambda t: on_table_written(epoch, t)) if on_table_written else None
            import_files(spark, tables, store, f"epoch-{epoch:010d}", run_ts, inbound=batch,
                         allow_list=allow_list, per_file=True, on_table_written=hook, catalog=catalog)
        finally:
            batch.unpersist()

    writer = files.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


class IncrementalImport:
    """An incremental import with its store and checkpoint folders."""

    def __init__(self, spark: SparkSession, tables_dir: str, out_dir: str | None = None, run_ts: str = DEFAULT_RUN_TS):
        self.spark = spark
        self.tables = Tables(spark, tables_dir)
        root = out_dir or scratch_dir(spark, "incremental")
        self.store = BatchStore(spark, f"{root}/store")
        self.checkpoint = f"{root}/checkpoint"
        self.run_ts = run_ts

    def run(self, files: DataFrame | None = None, **kw) -> None:
        """Take every file available now, then return."""
        files = files if files is not None else table_stream(self.spark, self.tables.root)
        q = start_import_stream(self.spark, self.tables, self.store, files, self.checkpoint, self.run_ts, **kw)
        try:
            q.awaitTermination()
        finally:
            q.stop()

    def table(self, name: str) -> DataFrame:
        from orderfeed.plans.import_jobs import OUTPUT_SCHEMAS

        return self.store.read(name, OUTPUT_SCHEMAS[name]).drop("batch_id", "attempt")


def import_incremental(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Every order stored by the incremental import once it has taken all landed files."""
    job = IncrementalImport(spark, tables_dir, out_dir, run_ts)
    job.run()
    return job.table("stored_orders")


class SimulatedCrash(RuntimeError):
    """Raised on purpose to stop a stream in the middle of writing a micro-batch."""


def resume_import(spark: SparkSession, tables_dir: str, out_dir: str | None = None, run_ts: str = DEFAULT_RUN_TS,
                  crash_after_tables: int = 3) -> DataFrame:
    """Stop the incremental import mid-write, restart it from its checkpoint, return every stored order.

    The first start fails after ``crash_after_tables`` output tables of its
    first micro-batch are written (before the commit marker); the restart
    replays that micro-batch and takes the rest.
    """
    job = IncrementalImport(spark, tables_dir, out_dir, run_ts)
    written = []

    def crash(epoch: int, table: str) -> None:
        written.append(table)
        if len(written) == crash_after_tables:
            raise SimulatedCrash(f"stopped after writing {table} of micro-batch {epoch}")

    try:
        job.run(on_table_written=crash)
    except Exception as e:
        if "SimulatedCrash" not in str(e) and not isinstance(e, SimulatedCrash):
            raise
    job.run()
    return job.table("stored_orders")


def stream_order_dedup(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """For each PO number (lower-cased) seen in the stream: the file that first carried it and how many repeat it.

    ``first_path`` is NULL when the order history already held the number.
    """
    job = IncrementalImport(spark, tables_dir, out_dir)
    job.run()
    seen = job.table("order_sightings")
    prior = job.tables.load("purchase_orders").select(
        F.lower("purchase_order_number").alias("purchase_order_key")
    ).distinct().withColumn("prior", F.lit(True))
    firsts = seen.groupBy("purchase_order_key").agg(
        F.min_by("path", F.struct("modification_time", "path")).alias("first"),
        F.count_distinct("path").alias("files"),
    )
    j = firsts.join(prior, "purchase_order_key", "left")
    held = F.col("prior").isNotNull()
    return j.select(
        F.col("purchase_order_key").alias("purchase_order_number"),
        F.when(~held, F.col("first")).alias("first_path"),
        F.when(held, F.col("files")).otherwise(F.col("files") - 1).alias("repeats"),
    )
