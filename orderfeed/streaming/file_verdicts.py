"""Landed files judged as they arrive, without importing them.

Two streams share the work. The first applies every rule that a file can be judged by
alone and stores one small row per file. The second reads these rows and keeps, as keyed
state, the first valid file of each name. A micro-batch touches only the names in it, and
a name that most files share is combined before it is shuffled. Which file of a name came
first depends on its arrival alone, so neither the cuts between micro-batches nor a stop
and a replay change a verdict.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderfeed.operators import file_rules as R
from orderfeed.plans.file_jobs import FileRun
from orderfeed.session import scratch_dir
from orderfeed.sources.tables import SCHEMAS, Tables, few_splits
from orderfeed.streaming.incremental import table_stream

JUDGED = "path string, file_name string, modification_time timestamp_ntz, pre_dup_reason string, reason string"
FIRSTS = "_name string, _first struct<modification_time: timestamp_ntz, path: string>"


class FileVerdicts:
    """Verdicts of a stream of landed files, kept with the streams' checkpoints under ``out_dir``."""

    def __init__(self, spark: SparkSession, tables_dir: str, out_dir: str | None = None):
        self.spark, self.tables = spark, Tables(spark, tables_dir)
        self.root = out_dir or scratch_dir(spark, "verdicts")

    def run(self, files: DataFrame) -> None:
        """Judge every file of the stream ``files`` that is there now, then return."""
        columns = [c.split()[0] for c in JUDGED.split(", ")]
        judged = FileRun(self.spark, self.tables, inbound=files, arrival_order=True).ruled.select(*columns)
        self._finish(judged.writeStream.format("parquet").option("path", f"{self.root}/judged"), "judged")
        if not self._exists("judged"):
            return
        rows = self.spark.readStream.schema(JUDGED).parquet(f"{self.root}/judged")
        firsts = R.first_per_name(rows, F.col("reason").isNull(), ["modification_time", "path"])

        def note(changed: DataFrame, epoch: int) -> None:
            changed.write.mode("append").parquet(f"{self.root}/firsts")  # a name's least row counts, so repeats do no harm

        self._finish(firsts.writeStream.outputMode("update").foreachBatch(note), "firsts")

    def verdicts(self) -> DataFrame:
        """Each judged file: ``path``, ``valid`` and ``reason`` (NULL when valid)."""
        firsts = self._stored("firsts", FIRSTS).groupBy("_name").agg(F.min("_first").alias("_first"))
        settled = R.settle_by_arrival(self._stored("judged", JUDGED), firsts=firsts)
        return settled.select("path", F.col("reason").isNull().alias("valid"), "reason")

    def _finish(self, writer, name: str) -> None:
        query = writer.option("checkpointLocation", f"{self.root}/checkpoints/{name}").trigger(availableNow=True).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _exists(self, name: str) -> bool:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path)

    def _stored(self, name: str, schema: str) -> DataFrame:
        if not self._exists(name):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}")


def stream_file_verdicts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Verdicts of landed files validated as a stream, duplicates judged against earlier valid files."""
    job = FileVerdicts(spark, tables_dir, out_dir)
    files = table_stream(spark, tables_dir)
    if few_splits(spark.read.schema(SCHEMAS["inbound_files"]).parquet(job.tables.path("inbound_files"))):
        files = files.repartition(spark.sparkContext.defaultParallelism)
    job.run(files)
    return job.verdicts()
