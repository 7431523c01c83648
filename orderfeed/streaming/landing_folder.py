"""The import as a standing service on a landing folder.

A file stream over the folder itself would cut a backlog between files of the same
age in any order, and never see empty or hidden files. So each scan of the folder is
first written down in an arrival log, all kinds of files in one order, and the stream
reads that log. However many files are taken at a time, and wherever the service stops
and starts again, every file has the same turn.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderfeed import DEFAULT_RUN_TS
from orderfeed.operators.catalog import Catalog
from orderfeed.plans.import_jobs import OUTPUT_SCHEMAS, import_files
from orderfeed.session import scratch_dir
from orderfeed.sinks.archive import locate_files, move_files
from orderfeed.sources.landing import list_landing, read_files
from orderfeed.streaming.incremental import IncrementalImport

ARRIVALS = "path string, modification_time timestamp_ntz, length bigint, stretch int, part bigint"
"""The arrival log: files of a scan in stretches of its order, and these in parts."""


class FolderImport(IncrementalImport):
    """An incremental import of all files that land under ``landing_root``.

    Files that a scan finds together go by modification time, then path; those of a
    later scan come after them, even if they are older. They are imported and committed
    together, or at most ``max_files`` at a time if that is given: each import reads all
    earlier ones, so the work on a backlog grows with the number of its cuts. With ``archive``, files move to their logs after
    each commit.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, landing_root: str, out_dir: str | None = None,
                 run_ts: str = DEFAULT_RUN_TS, max_files: int | None = None, archive: bool = False):
        out_dir = out_dir or scratch_dir(spark, "landing-import")
        super().__init__(spark, tables_dir, out_dir, run_ts)
        self.landing_root, self.max_files, self.archive = landing_root, max_files, archive
        self.log = f"{out_dir}/arrivals"

    def _noted(self) -> DataFrame:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.log)
        if not path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
            return self.spark.createDataFrame([], ARRIVALS)
        return self.spark.read.schema(ARRIVALS).parquet(self.log)

    def note_arrivals(self) -> int:
        """Scan the folder and add the files not noted before to the arrival log; returns how many.

        A file sent again under its old name is new by its modification time.
        """
        scan = f"{scratch_dir(self.spark, 'scan')}/files"
        known = self._noted().select("path", "modification_time")
        list_landing(self.spark, self.landing_root).join(known, ["path", "modification_time"], "left_anti").write.parquet(scan)
        new = self.spark.read.parquet(scan)
        found, order = new.count(), ["modification_time", "path"]
        if found:
            if self.max_files:
                place = F.row_number().over(Window.partitionBy("stretch").orderBy(*order)) - 1
                stretches = new.repartitionByRange(-(-found // self.max_files), *order).withColumn("stretch", F.spark_partition_id())
                noted = stretches.withColumn("part", F.floor(place / self.max_files))
            else:
                noted = new.withColumns({"stretch": F.lit(0), "part": F.lit(0).cast("bigint")})
            noted.select("path", "modification_time", "length", "stretch", "part").write.mode("append").parquet(self.log)
        return found

    def run(self, files: DataFrame | None = None, on_table_written: Callable[[int, str], None] | None = None, **options) -> None:
        """Take every file that is in the folder now, then return; ``options`` are those of ``plan_import``."""
        if files is not None:
            raise ValueError("files come from the landing folder")
        catalog = Catalog(self.tables)

        def take(arrivals: DataFrame, epoch: int) -> None:
            arrivals = arrivals.persist()
            try:
                for stretch, part in sorted(map(tuple, arrivals.select("stretch", "part").distinct().collect())):
                    batch_id = f"scan-{epoch:010d}-{stretch:06d}-{part:06d}"
                    if not self.store.has(batch_id):  # else only its files may be left to move
                        some = arrivals.filter((F.col("stretch") == stretch) & (F.col("part") == part))
                        hook = (lambda t: on_table_written(epoch, t)) if on_table_written else None
                        import_files(self.spark, self.tables, self.store, batch_id, self.run_ts, inbound=read_files(some, self.landing_root),
                                     per_file=True, catalog=catalog, on_table_written=hook, **options)
                    if self.archive:
                        move_files(self._judged().filter(F.col("batch_id") == batch_id), self.landing_root)
            finally:
                arrivals.unpersist()

        self.note_arrivals()
        if self._noted().isEmpty():
            return
        stream = self.spark.readStream.schema(ARRIVALS).parquet(self.log).writeStream.foreachBatch(take)
        query = stream.option("checkpointLocation", self.checkpoint).trigger(availableNow=True).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def watch(self, seconds: float, stop: Callable[[], bool] = lambda: False, **options) -> None:
        """Take files as they arrive, looking every so many ``seconds``, until ``stop`` says so."""
        while not stop():
            self.run(**options)
            time.sleep(seconds)

    def _judged(self) -> DataFrame:
        return self.store.read("file_dispositions", OUTPUT_SCHEMAS["file_dispositions"])

    def files(self) -> DataFrame:
        """Each judged file: ``path``, ``scan`` (from 1), ``reason``, ``location`` and the number of ``orders`` stored from it.

        Orders are counted in imports run with ``trace=True``.
        """
        judged = self._judged()
        places = locate_files(judged.select(F.col("source").alias("path")), judged, self.landing_root)
        trace = self.store.read("order_trace", OUTPUT_SCHEMAS["order_trace"]).filter("outcome = 'stored'")
        orders = trace.groupBy(F.col("path").alias("source")).agg(F.count("*").alias("orders"))
        scan = F.split_part("batch_id", F.lit("-"), F.lit(2)).cast("int") + 1
        return judged.join(places.select("source", "location"), "source").join(orders, "source", "left").select(
            F.col("source").alias("path"), scan.alias("scan"), "reason", "location", F.coalesce("orders", F.lit(0)).alias("orders"))
